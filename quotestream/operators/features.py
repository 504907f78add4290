"""Gold features over Silver: returns, moving averages, volatility, z-scores,
and the top movers of the latest 24 hours.

Frames count hours, not rows: every window orders by the hour index ``h`` and
uses a range frame, so gaps in a coin's series shorten frames instead of
reaching further back. Windows partition by coin over Silver, which holds at
most one row per coin and hour, so a hot coin's partition is no larger than
any other's.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.schemas import FEATURE_COLUMNS, TOP_MOVER_COLUMNS

DEFAULT_TOP_K = 10


def by_coin():
    return Window.partitionBy("coin_id").orderBy("h")


def one_hour_return() -> Column:
    """price(h) / price(h-1) - 1; null when hour h-1 has no row or price 0."""
    w = by_coin()
    prev_price = F.lag("price").over(w)
    prev_h = F.lag("h").over(w)
    return F.when(prev_h == F.col("h") - 1, F.try_divide(F.col("price"), prev_price) - 1)


def with_returns(silver: DataFrame) -> DataFrame:
    """Silver rows with ``ret_1h``."""
    return silver.withColumn("ret_1h", one_hour_return())


def with_volatility(returns: DataFrame, hours: int = 24) -> DataFrame:
    """Add ``vol_24h`` and ``zscore_1h`` over the frame [h-23, h]."""
    frame = by_coin().rangeBetween(-(hours - 1), 0)
    vol = F.stddev_samp("ret_1h").over(frame)
    mean = F.avg("ret_1h").over(frame)
    return returns.withColumns({
        "vol_24h": vol,
        "zscore_1h": F.when(F.col("ret_1h").isNotNull(), F.try_divide(F.col("ret_1h") - mean, vol)),
    })


def features_hourly(silver: DataFrame) -> DataFrame:
    """All hourly features over Silver (keeps the internal ``h``)."""
    w = by_coin()
    with_ma = with_returns(silver).withColumns({
        "ma_24": F.avg("price").over(w.rangeBetween(-23, 0)),
        "ma_72": F.avg("price").over(w.rangeBetween(-71, 0)),
    })
    return with_volatility(with_ma)


def public_features(features: DataFrame) -> DataFrame:
    return features.select(*FEATURE_COLUMNS)


def window_movers(recent: DataFrame, end_h: Column, group: list[str] | None = None) -> DataFrame:
    """Per coin (and group), the 24-hour move over Silver rows in [E-24, E].

    ``recent`` must already hold only rows in that span and, if volatility is
    wanted, a ``ret_1h`` column; ``end_h`` is E for each row.
    """
    keys = (group or []) + ["coin_id"]
    aggs = [
        F.count(F.lit(1)).alias("n_hours"),
        F.min_by("price", "h").alias("first_price"),
        F.max_by("price", "h").alias("last_price"),
    ]
    if "ret_1h" in recent.columns:
        aggs.append(F.stddev_samp(F.when(F.col("h") >= end_h - 23, F.col("ret_1h"))).alias("vol_24h"))
    moved = recent.groupBy(*keys).agg(*aggs)
    return moved.withColumn("ret_24h", F.try_divide(F.col("last_price"), F.col("first_price")) - 1)


def mover_order(prefix: list | None = None) -> list[Column]:
    """Largest absolute 24-hour return first (NaN above any number, nulls
    last), then coin id."""
    return (prefix or []) + [F.abs(F.col("ret_24h")).desc_nulls_last(), F.col("coin_id").asc()]


def top_movers(silver: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k coins with the largest absolute return over the latest 24 hours.

    H, the latest Silver hour, is a scalar subquery; only the last 25 hours
    of Silver reach the window and the aggregation.
    """
    latest = silver.agg(F.max("h")).scalar()
    recent = silver.where(F.col("h") >= latest - 24)
    moved = window_movers(with_returns(recent), latest)
    return moved.orderBy(*mover_order()).limit(k).select(*TOP_MOVER_COLUMNS)
