"""Incremental maintenance of Silver and Gold: upsert hourly prices with new
ticks and refresh only the features whose frames saw a change.

The mergeable Silver table keeps, next to each coin-hour's values, the
identity of the tick they came from (tick time, partition, offset and copy
rank), so a merge can decide which tick is last without rereading Bronze.
Both tables are partitioned by UTC day and only the days holding touched
coin-hours are rewritten, with dynamic partition overwrite: new ticks
cluster in recent days, so an update costs the size of those days, not of
the table's history. Rows about to be written are first checkpointed, so a
table is never read while it is being overwritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.functions.time import hour_index, hour_start
from quotestream.operators.features import features_hourly
from quotestream.operators.silver import bronze_clock, message_clock
from quotestream.operators.ticks import parse_ticks, valid_ticks
from quotestream.schemas import FEATURE_COLUMNS, FEATURE_TABLE_SCHEMA, MERGEABLE_SILVER_SCHEMA, SILVER_COLUMNS
from quotestream.sources.sinks import read_or_empty
from quotestream.sources.workspace import checkpoint_root

VALUES = {"price": "current_price", "market_cap": "market_cap", "volume": "total_volume"}
ORDER = ["t_ms", "kafka_partition", "kafka_offset", "copy_rank"]
MERGEABLE_COLUMNS = ["coin_id", "h", "ts", "price", "market_cap", "volume"] + ORDER
DAY = "day"


def with_day(df: DataFrame) -> DataFrame:
    """Add the UTC day partition of the hour index ``h``."""
    return df.withColumn(DAY, F.floor(F.col("h") / 24).cast("bigint"))


def candidates(ticks: DataFrame) -> DataFrame:
    """Per coin and hour, the last of these ticks, with its identity."""
    if "processing_ts_ms" in ticks.columns:
        ticks = ticks.withColumn("copy_rank", -F.col("processing_ts_ms"))
    else:
        ticks = ticks.withColumn("copy_rank", F.lit(0).cast("bigint"))
    best = F.max_by(F.struct(*[F.col(s).alias(d) for d, s in VALUES.items()], *ORDER),
                    F.struct(*[F.col(c) for c in ORDER]))
    return (ticks.groupBy("coin_id", hour_index("t_ms").alias("h")).agg(best.alias("x"))
            .select("coin_id", "h", hour_start("h").alias("ts"), *[F.col(f"x.{c}").alias(c) for c in
                                                                      list(VALUES) + ORDER]))


def bronze_candidates(bronze: DataFrame) -> DataFrame:
    return candidates(bronze_clock(bronze))


def message_candidates(messages: DataFrame) -> DataFrame:
    fields = ["id", "symbol", "name", "current_price", "market_cap", "total_volume", "ingestTimestamp"]
    return candidates(message_clock(valid_ticks(parse_ticks(messages, fields=fields))))


def reduce_last(rows: DataFrame) -> DataFrame:
    """One row per (coin, h): the greatest by tick identity."""
    best = F.max_by(F.struct(*[c for c in MERGEABLE_COLUMNS if c not in ("coin_id", "h")]),
                    F.struct(*ORDER))
    return rows.groupBy("coin_id", "h").agg(best.alias("x")).select("coin_id", "h", "x.*").select(
        *MERGEABLE_COLUMNS)


def write_day_partitions(df: DataFrame, path: str) -> None:
    """Overwrite the day partitions present in ``df``; other days stay."""
    (with_day(df).hint("rebalance", DAY).sortWithinPartitions(DAY, "coin_id", "h")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY).parquet(path))


def days_of(df: DataFrame) -> DataFrame:
    return with_day(df).select(DAY).distinct()


def read_mergeable(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, MERGEABLE_SILVER_SCHEMA).select(*MERGEABLE_COLUMNS)


def read_days(spark: SparkSession, path: str, days: DataFrame, columns, schema=None) -> DataFrame:
    """Rows of the given day partitions only (the semi-join on the partition
    column prunes the other days' files)."""
    table = read_or_empty(spark, path, schema or MERGEABLE_SILVER_SCHEMA)
    return table.join(days, DAY, "left_semi").select(*columns)


def upsert_silver(spark: SparkSession, path: str, fresh: DataFrame, exists: bool = True,
                  report_changes: bool = True) -> DataFrame | None:
    """Merge candidate rows into the mergeable Silver table at ``path``.

    Only days with new rows are rewritten. With ``report_changes``, returns
    the coin-hours whose values changed or were added (coin_id, h),
    checkpointed before the table is rewritten.
    """
    checkpoint_root(spark)
    fresh = fresh.checkpoint()
    days = days_of(fresh)
    old = read_days(spark, path, days, MERGEABLE_COLUMNS) if exists else None
    merged = reduce_last(fresh if old is None else old.unionByName(fresh)).checkpoint()
    if not report_changes:
        write_day_partitions(merged, path)
        return None
    if old is None:
        changed = merged.select("coin_id", "h")
    else:
        o = old.select("coin_id", "h", *[F.col(c).alias(f"old_{c}") for c in VALUES])
        j = merged.join(o, ["coin_id", "h"], "left")
        same = F.lit(True)
        for c in VALUES:
            same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
        changed = j.where(F.col("old_price").isNull() & F.col("old_market_cap").isNull()
                          & F.col("old_volume").isNull() | ~same).select("coin_id", "h")
    changed = changed.checkpoint()
    write_day_partitions(merged, path)
    return changed


def build_mergeable_silver(bronze: DataFrame, path: str) -> None:
    """Write the full mergeable Silver table from Bronze."""
    with_day(reduce_last(bronze_candidates(bronze))).hint("rebalance", DAY).write.mode("overwrite").partitionBy(
        DAY).parquet(path)


def public_silver_table(spark: SparkSession, path: str) -> DataFrame:
    return read_mergeable(spark, path).select(*SILVER_COLUMNS)


FEATURE_TABLE_COLUMNS = FEATURE_COLUMNS + ["h"]


def build_features_table(spark: SparkSession, silver_path: str, path: str) -> None:
    silver = read_mergeable(spark, silver_path)
    with_day(features_hourly(silver).select(*FEATURE_TABLE_COLUMNS)).hint("rebalance", DAY).write.mode(
        "overwrite").partitionBy(DAY).parquet(path)


def refresh_features(spark: SparkSession, silver_path: str, features_path: str, changed: DataFrame,
                     horizon: int = 72) -> None:
    """Recompute features only for coin-hours within ``horizon`` hours after
    a changed hour, reading only the Silver rows their frames need, and
    rewrite the days holding them."""
    checkpoint_root(spark)
    span = horizon - 1
    affected = changed.select("coin_id", F.explode(F.sequence("h", F.col("h") + span)).alias("h")).distinct()
    needed = changed.select("coin_id", F.explode(F.sequence(F.col("h") - span, F.col("h") + span)).alias("h")
                            ).distinct()
    window_rows = read_days(spark, silver_path, days_of(needed), MERGEABLE_COLUMNS).join(
        needed, ["coin_id", "h"], "left_semi")
    recomputed = (features_hourly(window_rows).join(affected, ["coin_id", "h"], "left_semi")
                  .select(*FEATURE_TABLE_COLUMNS))
    days = days_of(affected)
    kept = (read_days(spark, features_path, days, FEATURE_TABLE_COLUMNS, FEATURE_TABLE_SCHEMA)
            .join(affected, ["coin_id", "h"], "left_anti"))
    rows = kept.unionByName(recomputed).checkpoint()
    write_day_partitions(rows, features_path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, FEATURE_TABLE_SCHEMA).select(*FEATURE_COLUMNS)
