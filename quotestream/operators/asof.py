"""As-of join: each row with the latest row of another table at or before it.

Spark has no as-of join. Both tables are put into one, and within a key, in order
of time, the latest right row is carried forward to every left row. A key with
few rows is one window. A hot key, found by its measured share, is cut into spans
of time that hold about as many rows each, so a burst gets more spans than a lull;
rows before a span's first right row take the last one of the spans before it,
from a table with one row for each span.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestream.operators.hot_keys import fair_share, hot_keys, key_hash
from quotestream.operators.silver import original_ticks
from quotestream.sources.workspace import materialize


def _cuts(rows: DataFrame, keys: list[str], hot_share: float) -> DataFrame:
    """(hot_key, cuts): the times at which the rows of each hot key are cut. All
    keys together have fewer than ``2 / hot_share`` cuts."""
    spark, steps = rows.sparkSession, math.ceil(1 / hot_share)
    parts = [(key, math.ceil(share / hot_share)) for key, share in hot_keys(rows, keys, hot_share).items()]
    hot = F.broadcast(spark.createDataFrame([p for p in parts if p[1] > 1], "hot_key long, parts int"))
    ranks = ", ".join(f"{i / steps}D" for i in range(1, steps + 1))
    times = (rows.select(key_hash(rows, keys).alias("hot_key"), "t").join(hot, "hot_key").groupBy("hot_key", "parts")
             .agg(F.expr(f"kll_sketch_get_quantile_bigint(kll_sketch_agg_bigint(t, 2000), array({ranks}))").alias("times")))
    found = times.select("hot_key", F.expr(f"array_distinct(transform(sequence(1, parts - 1), i -> times[i * {steps} div parts - 1]))"))
    # fixed here, since another run of the sketch could cut elsewhere
    return spark.createDataFrame(found.collect() if parts else [], "hot_key long, cuts array<bigint>")


def asof_join(left: DataFrame, right: DataFrame, on: list[str], left_time: str, right_time: str, ties: list[str],
              hot_share: float | None = None) -> DataFrame:
    """Every row of ``left`` with ``match``: the right row, as a struct, that is
    last by (``right_time``, ``ties``) among those with equal ``on`` and a time
    not after ``left_time``; null if there is none. Times are whole numbers; a
    null key or time matches nothing. The rows don't depend on which keys are hot."""
    def side(df: DataFrame, time: str, tie: list, l, r) -> DataFrame:
        return df.select(*on, F.col(time).cast("bigint").alias("t"), F.struct(*tie).alias("tie"), l.alias("l"), r.alias("r"))

    known = right.dropna(subset=[*on, right_time])
    rows = (side(known, right_time, ties, F.lit(None).cast(left.schema), F.struct(*right.columns))
            .union(side(left, left_time, [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in ties],
                        F.struct(*left.columns), F.lit(None).cast(right.schema))))
    cuts = F.broadcast(_cuts(rows, on, hot_share or fair_share(rows)))
    spans = (rows.withColumn("hot_key", key_hash(rows, on)).join(cuts, "hot_key", "left")
             .withColumn("span", F.coalesce(F.size(F.filter("cuts", lambda c: c < F.col("t"))), F.lit(0))))

    # at the same time, right rows come first
    so_far = (Window.partitionBy(*on, "span").orderBy("t", F.col("l").isNotNull(), "tie")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = spans.withColumn("m", F.last("r", ignorenulls=True).over(so_far)).where("l IS NOT NULL")

    last = F.max_by("r", F.when(F.col("r").isNotNull(), F.struct("t", "tie")))
    before = Window.partitionBy(*on).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (spans.where("cuts IS NOT NULL").groupBy(*on, "span").agg(last.alias("r"))
               .select(*[F.col(c).alias(f"k_{c}") for c in on], F.col("span").alias("k_span"),
                       F.last("r", ignorenulls=True).over(before).alias("earlier")))
    same = F.col("span") == F.col("k_span")
    for c in on:
        same = same & (F.col(c) == F.col(f"k_{c}"))
    return carried.join(earlier, same, "left").select("l.*", F.coalesce("m", "earlier").alias("match"))


def price_in_benchmark_units(bronze: DataFrame, benchmark: str = "orbitcoin", hot_share: float | None = None) -> DataFrame:
    """Every other coin's tick in units of the benchmark coin's latest price."""
    # read several times: to find hot keys, to cut them and to join
    ticks = materialize(original_ticks(bronze, "coin_id", "current_price").withColumn("market", F.lit(0)))
    is_benchmark = F.col("coin_id") == F.lit(benchmark)
    quotes = ticks.where(is_benchmark).select("market", "t_ms", "kafka_partition", "kafka_offset", "current_price")
    joined = asof_join(ticks.where(~is_benchmark), quotes, ["market"], "t_ms", "t_ms", ["kafka_partition", "kafka_offset"], hot_share)
    price = F.col("match.current_price")
    return joined.select("kafka_partition", "kafka_offset", "coin_id", "t_ms", "current_price", price.alias("bench_price"),
                         F.try_divide(F.col("current_price"), price).alias("price_in_bench"),
                         (F.col("t_ms") - F.col("match.t_ms")).alias("bench_age_ms"))


def match_trades_to_quotes(trades: DataFrame, bronze: DataFrame, hot_share: float | None = None) -> DataFrame:
    """Every trade once, with its coin's latest quote at or before it, the
    quote's age and how far the trade's price is from it."""
    single = trades.dropDuplicates(["trade_id"]).select("trade_id", "coin_id", "trade_ts_ms", "price")
    quotes = original_ticks(bronze, "coin_id", "current_price")
    joined = asof_join(single, quotes, ["coin_id"], "trade_ts_ms", "t_ms", ["kafka_partition", "kafka_offset"], hot_share)
    quote = F.col("match.current_price")
    return joined.select("trade_id", "coin_id", "trade_ts_ms", "price", quote.alias("quote_price"),
                         (F.col("trade_ts_ms") - F.col("match.t_ms")).alias("quote_age_ms"),
                         (F.try_divide(F.col("price"), quote) - 1).alias("deviation"))
