"""Silver: one row per coin and UTC hour, from the hour's last tick.

The last tick of an hour is the greatest by (tick time, partition, offset).
Price, market cap and volume all come from that one tick. Redelivered copies
of a tick share its identity and values, so they change nothing. The grouping
runs with map-side partial aggregation, so each task ships at most one row per
coin-hour to the shuffle, however hot a coin is.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.functions.time import hour_index, hour_start, plausible_ms, tick_time
from quotestream.schemas import SILVER_COLUMNS


def bronze_clock(bronze: DataFrame) -> DataFrame:
    """Bronze ticks with their tick time ``t_ms``: first non-null of ingest,
    broker and processing time."""
    return bronze.withColumn("t_ms", tick_time())


def message_clock(ticks: DataFrame) -> DataFrame:
    """Parsed topic ticks with ``t_ms``: ingest time, else broker time."""
    return ticks.withColumn("t_ms", F.coalesce(plausible_ms("ingest_ts_ms"), "kafka_ts_ms"))


def tick_order(ticks: DataFrame, t: str = "t_ms"):
    """Ordering of ticks: (time, partition, offset). When Bronze holds copies
    of one record under the same key, the earliest processed copy ranks last,
    so it is the one chosen, as when replayed copies are repaired away."""
    cols = [F.col(t), F.col("kafka_partition"), F.col("kafka_offset")]
    if "processing_ts_ms" in ticks.columns:
        cols.append((-F.col("processing_ts_ms")).alias("copy_rank"))
    return F.struct(*cols)


def original_ticks(bronze: DataFrame, *columns: str) -> DataFrame:
    """One row per Kafka record (partition, offset): the copy processed first,
    with its tick time ``t_ms`` and the named columns. Only these are read and
    shuffled. Map-side partial aggregation drops local copies before the
    shuffle."""
    first = F.min_by(F.struct(tick_time().alias("t_ms"), *columns), F.col("processing_ts_ms"))
    return (bronze.groupBy("kafka_partition", "kafka_offset").agg(first.alias("x"))
            .select("x.*", "kafka_partition", "kafka_offset"))


def last_tick_per_hour(ticks: DataFrame, values: dict, t: str = "t_ms") -> DataFrame:
    """Per coin and UTC hour, the named values of the hour's last tick.

    ``ticks`` has coin_id, ``t``, kafka_partition and kafka_offset. Returns
    coin_id, ``h`` (hour index), ``ts`` (hour start) and one column per value.
    """
    last = F.max_by(
        F.struct(*[F.col(src).alias(dst) for dst, src in values.items()]),
        tick_order(ticks, t),
    )
    grouped = ticks.groupBy("coin_id", hour_index(t).alias("h")).agg(last.alias("last"))
    return grouped.select("coin_id", "h", hour_start("h").alias("ts"),
                          *[F.col(f"last.{dst}").alias(dst) for dst in values])


def prices_hourly(ticks: DataFrame, t: str = "t_ms") -> DataFrame:
    """Silver rows (coin_id, h, ts, price, market_cap, volume) from ticks."""
    return last_tick_per_hour(
        ticks, {"price": "current_price", "market_cap": "market_cap", "volume": "total_volume"}, t)


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """Silver over Bronze ticks, with the internal hour index ``h``."""
    return prices_hourly(bronze_clock(bronze))


def public_silver(silver: DataFrame) -> DataFrame:
    """The Silver table's published columns."""
    return silver.select(*SILVER_COLUMNS)
