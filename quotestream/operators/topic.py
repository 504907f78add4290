"""Reports over topic records: redelivery, lateness, volume and hot keys.

Every report aggregates with map-side partial aggregation; hot keys only
make one partial row per task larger, never one task's input.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestream.functions.json import consumer_schema, parse_field, utf8
from quotestream.functions.time import day_date, day_index, epoch_ms, hour_index, hour_start
from quotestream.functions.urls import has_api_key

RECORD_ID = ["topic", "partition", "offset"]
SOURCE_URL_SCHEMA = T.StructType([T.StructField("sourceUrl", T.StringType())])


def redelivered_records(messages: DataFrame) -> DataFrame:
    """Record identities seen two or more times, with their copy count."""
    return (messages.groupBy(*RECORD_ID)
            .agg(F.count(F.lit(1)).alias("copies"), F.first("key").alias("key"))
            .where(F.col("copies") >= 2)
            .select(*RECORD_ID, "copies", utf8("key").alias("coin_key")))


def dedupe_records(messages: DataFrame) -> DataFrame:
    """One row per record identity; copies agree in every column."""
    return messages.dropDuplicates(RECORD_ID).select("key", "value", *RECORD_ID, "timestamp")


def with_lag(messages: DataFrame) -> DataFrame:
    """Records with broker time ``kafka_ts_ms`` and ``lag_ms`` behind the
    value's integer ingestTimestamp (null when absent or unreadable)."""
    ingested = parse_field(utf8("value"), consumer_schema(["ingestTimestamp"]))
    ts = epoch_ms("timestamp")
    return messages.select(ts.alias("kafka_ts_ms"), (ts - ingested).alias("lag_ms"))


def late_record_report(messages: DataFrame, limit_ms: int = 3_600_000) -> DataFrame:
    """Per broker hour: records, records with a lag, late ones and the worst lag."""
    lagged = with_lag(messages)
    return (lagged.groupBy(hour_index("kafka_ts_ms").alias("h")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("lag_ms").alias("with_lag"),
        F.count_if(F.col("lag_ms") > F.lit(limit_ms)).alias("late"),
        F.max("lag_ms").alias("max_lag_ms"),
    ).select(hour_start("h").alias("ts"), "records", "with_lag", "late", "max_lag_ms"))


def ingest_lag_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per broker hour: exact count and approximate 50/95/99th lag percentiles."""
    lagged = with_lag(messages).where(F.col("lag_ms").isNotNull())
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return (lagged.groupBy(hour_index("kafka_ts_ms").alias("h"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(hour_start("h").alias("ts"), "n", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms")))


def topic_volume_hourly(messages: DataFrame) -> DataFrame:
    """Per partition and broker hour: records, null keys, distinct keys, bytes.

    Grouping first by (partition, hour, key) collapses each key's records
    map-side, so counting distinct keys needs no second pass over records.
    """
    by_key = messages.groupBy(
        "partition", hour_index(epoch_ms("timestamp")).alias("h"), "key"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("value")).alias("b"))
    return (by_key.groupBy("partition", "h").agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count("key").alias("distinct_keys"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("value_bytes"),
    ).select("partition", hour_start("h").alias("ts"), "records", "null_keys", "distinct_keys", "value_bytes"))


def message_share_by_coin(messages: DataFrame, k: int = 20) -> DataFrame:
    """The k keys with the most records and their share of all records."""
    total = messages.agg(F.count(F.lit(1))).scalar()
    counts = (messages.where(F.col("key").isNotNull())
              .groupBy(utf8("key").alias("coin_key")).agg(F.count(F.lit(1)).alias("records")))
    order = [F.col("records").desc(), F.col("coin_key").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select("coin_key", "records",
                      (F.col("records") / total).alias("share"),
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def approx_distinct_coins_hourly(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per broker hour: exact keyed records and an HLL++ estimate of distinct coins."""
    keyed = messages.where(F.col("key").isNotNull())
    return (keyed.groupBy(hour_index(epoch_ms("timestamp")).alias("h")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(utf8("key"), rsd).alias("approx_coins"),
    ).select(hour_start("h").alias("ts"), "records", "approx_coins"))


def credential_leaks(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Per source and UTC day: rows, and rows whose URL carries an API key."""
    url = parse_field(utf8("value"), SOURCE_URL_SCHEMA)
    r = responses.select(F.lit("market_responses").alias("source"),
                         day_index("fetched_ts_ms").alias("d"), F.col("url").alias("u"))
    m = messages.select(F.lit("market_messages").alias("source"),
                        day_index(epoch_ms("timestamp")).alias("d"), url.alias("u"))
    both = r.unionByName(m)
    return (both.groupBy("source", "d").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(has_api_key("u"), F.lit(False))).alias("leaking"),
    ).select("source", day_date("d").alias("day"), "rows", "leaking"))

