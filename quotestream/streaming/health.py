"""Health of the feed: distinct coins and delays, by minute, hour and day.

Each micro-batch stores one summary for every minute of broker time it touches:
a distinct-count sketch of the coins and a quantile sketch of the delays. Sketches
merge without loss, so hours and days are answered from the minutes, late records
join their own minute, and the topic is read once. A replayed batch overwrites
the summaries it wrote before.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.functions.json import consumer_schema, parse_field, utf8
from quotestream.functions.time import epoch_ms, floor_div
from quotestream.schemas import FEED_HEALTH_SCHEMA
from quotestream.sources.sinks import read_or_empty
from quotestream.streaming.runner import start

MINUTE_MS = 60_000
#: Length in milliseconds of each span that is reported.
SPANS = {"minute": MINUTE_MS, "hour": 60 * MINUTE_MS, "day": 24 * 60 * MINUTE_MS}
#: Accuracy of the sketches: distinct counts are off by about 0.6%, ranks by 0.3%.
COIN_BITS, LAG_ITEMS = 15, 1000


def minute_summaries(records: DataFrame) -> DataFrame:
    """Mergeable summaries of topic records for each minute of broker time. The
    delay is that from fetch to broker; records without a fetch time have none."""
    fetched = parse_field(utf8("value"), consumer_schema(["ingestTimestamp"]))
    rows = records.select("key", epoch_ms("timestamp").alias("t"), fetched.alias("fetched"))
    return rows.select("key", (floor_div("t", MINUTE_MS) * MINUTE_MS).alias("minute_ms"), (F.col("t") - F.col("fetched")).alias("lag")).groupBy(
        "minute_ms").agg(F.count("*").alias("records"), F.count("lag").alias("n_lags"),
                         F.hll_sketch_agg("key", COIN_BITS).alias("coins"),
                         F.expr(f"kll_sketch_agg_bigint(lag, {LAG_ITEMS})").alias("lags"))


def write_health_batch(path: str):
    """``foreachBatch``: store the batch's summaries under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        minute_summaries(batch).coalesce(1).write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")

    return write


def start_feed_health(records: DataFrame, path: str, checkpoint: str, available_now: bool = False, processing_time: str = "60 seconds"):
    """Keep the summaries below ``path`` up to date with a stream of topic records."""
    return start(records.writeStream.foreachBatch(write_health_batch(path)), checkpoint, available_now, processing_time)


def read_feed_health(spark: SparkSession, path: str) -> DataFrame:
    """Records, distinct coins and median and 99th percentile delay of each
    minute, hour and day, merged from the stored summaries."""
    stored = read_or_empty(spark, path, FEED_HEALTH_SCHEMA)
    spans = F.explode(F.array(*[F.struct(F.lit(name).alias("span"), F.lit(ms).alias("ms")) for name, ms in SPANS.items()]))
    start_ms = F.col("minute_ms") - F.pmod("minute_ms", "s.ms")
    merged = (stored.withColumn("s", spans).groupBy("s.span", start_ms.alias("start_ms")).agg(
        F.sum("records").alias("records"), F.sum("n_lags").alias("n_lags"),
        F.hll_sketch_estimate(F.hll_union_agg("coins")).alias("approx_coins"), F.expr("kll_merge_agg_bigint(lags)").alias("lags")))
    quantiles = F.when(F.col("n_lags") > 0, F.expr("kll_sketch_get_quantile_bigint(lags, array(0.5D, 0.99D))"))
    return merged.withColumn("q", quantiles).select(
        "span", F.timestamp_millis("start_ms").alias("ts"), "records", "approx_coins", "n_lags",
        F.get("q", F.lit(0)).alias("p50_ms"), F.get("q", F.lit(1)).alias("p99_ms"))
