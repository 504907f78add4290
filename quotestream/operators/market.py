"""Market reports over Bronze ticks and Silver hours.

Tick-level reports (OHLC, daily summaries, quantiles) first keep one row per
Kafka record (the copy processed first; copies collapse map-side before the
shuffle), then aggregate per coin and period with partial aggregation, so
the second shuffle carries one row per coin-period per task. Hour-level
reports work on Silver, which is already one row per coin and hour and far
smaller than the ticks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.functions.time import day_date, day_index, hour_index, hour_start
from quotestream.operators.features import by_coin, mover_order, window_movers, with_returns, with_volatility
from quotestream.operators.silver import bronze_clock, last_tick_per_hour, original_ticks, tick_order

TICK_ORDER = ["t_ms", "kafka_partition", "kafka_offset"]


def _order() -> Column:
    return F.struct(*[F.col(c) for c in TICK_ORDER])


def distinct_ticks(bronze: DataFrame, period: str, *columns: str) -> DataFrame:
    """Coin and named columns of Bronze ticks, with ``t_ms`` and a period index ``p`` (hour or day), one
    row per (kafka_partition, kafka_offset): the copy processed first."""
    t = original_ticks(bronze, "coin_id", *columns)
    return t.withColumn("p", hour_index("t_ms") if period == "hour" else day_index("t_ms"))


def hourly_ohlc(bronze: DataFrame) -> DataFrame:
    """Open, high, low, close and tick count per coin and UTC hour."""
    ticks = distinct_ticks(bronze, "hour", "current_price").where(~F.isnan("current_price"))
    return (ticks.groupBy("coin_id", "p").agg(
        F.min_by("current_price", _order()).alias("open"),
        F.max("current_price").alias("high"),
        F.min("current_price").alias("low"),
        F.max_by("current_price", _order()).alias("close"),
        F.count(F.lit(1)).alias("n_ticks"),
    ).select("coin_id", hour_start("p").alias("ts"), "open", "high", "low", "close", "n_ticks"))


def daily_coin_summary(bronze: DataFrame) -> DataFrame:
    """Per coin and UTC day: OHLC, tick and hour counts, last cap and volume."""
    ticks = distinct_ticks(bronze, "day", "current_price", "market_cap", "total_volume").where(~F.isnan("current_price"))

    def last_non_null(c: str) -> Column:
        present = F.col(c).isNotNull()
        return F.max_by(F.when(present, F.col(c)), F.when(present, _order()))

    return (ticks.groupBy("coin_id", "p").agg(
        F.min_by("current_price", _order()).alias("open"),
        F.max("current_price").alias("high"),
        F.min("current_price").alias("low"),
        F.max_by("current_price", _order()).alias("close"),
        F.count(F.lit(1)).alias("n_ticks"),
        # at most 24 hours per coin-day
        F.size(F.collect_set(hour_index("t_ms"))).cast("bigint").alias("n_hours"),
        last_non_null("market_cap").alias("last_market_cap"),
        last_non_null("total_volume").alias("last_volume"),
    ).select("coin_id", day_date("p").alias("day"), "open", "high", "low", "close",
             "n_ticks", "n_hours", "last_market_cap", "last_volume"))


def approx_price_quantiles_daily(bronze: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th price percentiles per coin and UTC day.

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    of the data whose rank error is at most n / accuracy.
    """
    ticks = distinct_ticks(bronze, "day", "current_price").where(~F.isnan("current_price"))
    q = F.percentile_approx("current_price", [0.05, 0.5, 0.95], accuracy)
    return (ticks.groupBy("coin_id", "p").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("coin_id", day_date("p").alias("day"), "n",
                    F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")))


def market_summary_hourly(silver: DataFrame) -> DataFrame:
    """Per hour: coins quoted, total cap and 24-hour volume, the largest coin."""
    mc = F.col("market_cap")
    # Largest cap first (NaN counts as largest), ties to the smaller coin id.
    key = F.when(mc.isNotNull(), F.struct(
        F.when(F.isnan(mc), F.lit(float("-inf"))).otherwise(-mc).alias("k"), F.col("coin_id")))
    return (silver.groupBy("h").agg(
        F.count(F.lit(1)).alias("n_coins"),
        F.sum("market_cap").alias("total_market_cap"),
        F.sum("volume").alias("total_volume"),
        F.min(key).alias("top"),
    ).select(hour_start("h").alias("ts"), "n_coins", "total_market_cap", "total_volume",
             F.col("top.coin_id").alias("top_coin_id")))


def market_cap_dominance_hourly(silver: DataFrame) -> DataFrame:
    """Each coin's share of the hour's total market cap and its rank by share."""
    capped = silver.where(F.col("market_cap").isNotNull())
    hour = Window.partitionBy("h")
    total = F.sum("market_cap").over(hour)
    shared = capped.withColumn("share", F.try_divide(F.col("market_cap"), total))
    return shared.select(
        "coin_id", "ts", "market_cap", "share",
        F.rank().over(hour.orderBy(F.col("share").desc_nulls_first())).cast("int").alias("share_rank"))


def market_breadth_hourly(silver: DataFrame) -> DataFrame:
    """Per hour: coins that rose, fell, stayed flat or had no one-hour return."""
    r = F.col("ret_1h")
    has = r.isNotNull() & ~F.isnan(r)
    return (with_returns(silver).groupBy("h").agg(
        F.count_if(has & (r > 0)).alias("advancers"),
        F.count_if(has & (r < 0)).alias("decliners"),
        F.count_if(has & (r == 0)).alias("unchanged"),
        F.count_if(~has).alias("no_return"),
    ).select(hour_start("h").alias("ts"), "advancers", "decliners", "unchanged", "no_return"))


def rank_moves_24h(bronze: DataFrame) -> DataFrame:
    """Market-cap rank of each coin in the latest hour against a day earlier. A
    record's first copy decides, also on whether it has a rank at all."""
    ticks = original_ticks(bronze, "coin_id", "market_cap_rank").withColumn("h", hour_index("t_ms"))
    latest = ticks.agg(F.max("h")).scalar()
    ranked = ticks.where(F.col("market_cap_rank").isNotNull()
                         & ((F.col("h") == latest) | (F.col("h") == latest - 24)))

    order = tick_order(ranked)

    def rank_at(is_hour: Column) -> Column:
        return F.max_by(F.when(is_hour, F.col("market_cap_rank")), F.when(is_hour, order))

    moved = ranked.groupBy("coin_id").agg(
        rank_at(F.col("h") == latest - 24).alias("rank_before"),
        rank_at(F.col("h") == latest).alias("rank_now"),
    ).where(F.col("rank_before").isNotNull() & F.col("rank_now").isNotNull())
    return moved.withColumn("move", (F.col("rank_before") - F.col("rank_now")).cast("int"))


def volume_weighted_prices_hourly(trades: DataFrame) -> DataFrame:
    """Per coin and hour of trading, the price that the average coin changed
    hands at. Repeated rows of a trade count once; trades without a positive,
    finite price and quantity don't count."""
    def usable(c: str) -> Column:
        return (F.col(c) > 0) & (F.col(c) < float("inf"))  # NaN is above infinity

    single = trades.where(usable("price") & usable("quantity")).dropDuplicates(["trade_id"])
    value, volume = F.sum(F.col("price") * F.col("quantity")), F.sum("quantity")
    return (single.groupBy("coin_id", hour_index("trade_ts_ms").alias("h"))
            .agg(volume.alias("volume"), value.alias("value_usd"), F.count("*").alias("n_trades"))
            .select("coin_id", hour_start("h").alias("ts"), (F.col("value_usd") / F.col("volume")).alias("vwap"),
                    "volume", "value_usd", "n_trades"))


def coin_hours(bronze: DataFrame) -> DataFrame:
    """Distinct (coin_id, h) pairs: the hours in which each coin has a tick."""
    return bronze_clock(bronze).select("coin_id", hour_index("t_ms").alias("h")).distinct()


def listing_churn_hourly(bronze: DataFrame) -> DataFrame:
    """Coins entering and leaving the hourly listing, every hour after the first.

    Each coin-hour counts toward its own hour (present, and entered when the
    coin was absent the hour before) and, when the coin is absent the hour
    after, toward the next hour as an exit. One aggregation over those
    contributions gives every hour's counts; hours without ticks come from
    the span of hours and get zeros.
    """
    w = by_coin()
    marked = coin_hours(bronze).withColumns({
        "e": F.coalesce(F.lag("h").over(w) != F.col("h") - 1, F.lit(True)).cast("int"),
        "x": F.coalesce(F.lead("h").over(w) != F.col("h") + 1, F.lit(True)).cast("int"),
    })
    contributions = marked.select(F.inline(F.array(
        F.struct(F.col("h").alias("h"), F.lit(1).alias("present"), F.col("e").alias("entered"),
                 F.lit(0).alias("exited")),
        F.struct((F.col("h") + 1).alias("h"), F.lit(0).alias("present"), F.lit(0).alias("entered"),
                 F.col("x").alias("exited")))))
    per_hour = contributions.groupBy("h").agg(
        F.sum("present").cast("bigint").alias("n_coins"), F.sum("entered").cast("bigint").alias("entered"),
        F.sum("exited").cast("bigint").alias("exited"),
        F.max(F.col("present")).alias("any_present"))
    span = per_hour.where(F.col("any_present") == 1).agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    hours = span.where("hi > lo").select(F.explode(F.sequence(F.col("lo") + 1, F.col("hi"))).alias("h"))
    return (hours.join(per_hour, "h", "left")
            .select(hour_start("h").alias("ts"),
                    F.coalesce("n_coins", F.lit(0)).cast("bigint").alias("n_coins"),
                    F.coalesce("entered", F.lit(0)).cast("bigint").alias("entered"),
                    F.coalesce("exited", F.lit(0)).cast("bigint").alias("exited")))


def series_gap_report(bronze: DataFrame) -> DataFrame:
    """Per coin: span, hours present and missing, and the longest gap."""
    present = coin_hours(bronze)
    gap = F.col("h") - F.lag("h").over(by_coin()) - 1
    return (present.withColumn("gap", gap).groupBy("coin_id").agg(
        F.min("h").alias("lo"), F.max("h").alias("hi"), F.count(F.lit(1)).alias("hours_present"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_hours"),
    ).select("coin_id", hour_start("lo").alias("first_ts"), hour_start("hi").alias("last_ts"),
             "hours_present",
             (F.col("hi") - F.col("lo") + 1 - F.col("hours_present")).alias("hours_missing"),
             F.col("longest_gap_hours").cast("bigint").alias("longest_gap_hours")))


def price_spike_alerts(silver: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Coin-hours whose one-hour return is extreme against the last 24 hours."""
    z = F.col("zscore_1h")
    scored = with_volatility(with_returns(silver))
    return (scored.where(z.isNotNull() & ~F.isnan(z) & (F.abs(z) >= F.lit(threshold)))
            .select("coin_id", "ts", "price", "ret_1h", "zscore_1h",
                    F.when(F.col("ret_1h") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction")))


def sector_index_hourly(silver: DataFrame, listing: DataFrame) -> DataFrame:
    """Per category and hour: coins, total market cap and mean one-hour return.

    The listing is a dimension of one row per coin; the join leaves the
    choice of strategy to the optimizer, which broadcasts it while its
    measured size stays under the broadcast threshold.
    """
    cats = listing.select("coin_id", "category")
    joined = with_returns(silver).join(cats, "coin_id", "left")
    r = F.col("ret_1h")
    return (joined.withColumn("category", F.coalesce("category", F.lit("uncategorized")))
            .groupBy("category", "h").agg(
                F.count(F.lit(1)).alias("n_coins"),
                F.sum("market_cap").alias("total_market_cap"),
                F.avg(F.when(~F.isnan(r), r)).alias("mean_ret_1h"))
            .select("category", hour_start("h").alias("ts"), "n_coins", "total_market_cap", "mean_ret_1h"))


def daily_top_movers(silver: DataFrame, k: int = 10) -> DataFrame:
    """For each UTC day, the k largest absolute 24-hour moves ending at the
    day's last Silver hour E.

    A Silver hour h can only fall in the window [E-24, E] of its own day or
    the next one, so each row is matched against those two days' ends with
    an equi-join instead of a range join.
    """
    ends = silver.groupBy((F.col("h") / 24).cast("bigint").alias("d")).agg(F.max("h").alias("e"))
    rows = silver.withColumn("d", F.explode(F.array(
        F.floor(F.col("h") / 24).cast("bigint"), F.floor(F.col("h") / 24).cast("bigint") + 1)))
    inside = (rows.join(ends, "d")
              .where((F.col("h") >= F.col("e") - 24) & (F.col("h") <= F.col("e"))))
    moved = window_movers(inside.select("d", "e", "coin_id", "h", "price"), F.col("e"), group=["d"])
    w = Window.partitionBy("d").orderBy(*mover_order())
    ranked = moved.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(day_date("d").alias("day"), F.col("rank").cast("int"), "coin_id", "n_hours",
                         "first_price", "last_price", "ret_24h")


def unlisted_coin_report(bronze: DataFrame, listing: DataFrame) -> DataFrame:
    """Bronze coins missing from the listing, with row counts and broker-time span.

    Bronze is aggregated per coin first, so the anti-join sees one row per
    coin instead of every tick.
    """
    per_coin = bronze.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("kafka_ts_ms").alias("first_kafka_ts_ms"),
        F.max("kafka_ts_ms").alias("last_kafka_ts_ms"))
    return per_coin.join(listing.select("coin_id"), "coin_id", "left_anti")


def processing_delay_hourly(bronze: DataFrame) -> DataFrame:
    """Per Bronze partition hour: rows, rows whose tick hour is earlier, worst
    processing delay behind broker time."""
    part_h = hour_index(F.unix_millis(F.make_timestamp(
        "year", "month", "day", "hour", F.lit(0), F.lit(0), F.lit("UTC"))))
    t = bronze_clock(bronze).withColumn("ph", part_h)
    return (t.groupBy("ph").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(hour_index("t_ms") < F.col("ph")).alias("earlier_tick_hour"),
        F.max(F.col("processing_ts_ms") - F.col("kafka_ts_ms")).alias("max_delay_ms"),
    ).select(hour_start("ph").alias("ts"), "rows", "earlier_tick_hour", "max_delay_ms"))


def silver_gap_fill_hourly(silver: DataFrame) -> DataFrame:
    """Every hour of each coin's span, with missing hours carrying the last
    known price forward and marked ``filled``.

    The hour grid is generated per coin from its first to its last Silver
    hour (one row per output row), joined to Silver, and a running
    ``last(..., ignorenulls)`` per coin carries prices into the gaps.
    """
    spans = silver.groupBy("coin_id").agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    grid = spans.select("coin_id", F.explode(F.sequence("lo", "hi")).alias("h"))
    joined = grid.join(silver.select("coin_id", "h", "price", F.lit(True).alias("present")),
                       ["coin_id", "h"], "left")
    carried = F.last("price", ignorenulls=True).over(
        by_coin().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.select("coin_id", hour_start("h").alias("ts"), carried.alias("price"),
                         F.col("present").isNull().alias("filled"))


def volume_profile_daily(bronze: DataFrame) -> DataFrame:
    """Per coin and UTC day: smallest, largest and last reported trailing
    24-hour volume and the spread between the extremes, over distinct ticks
    with a volume. Volumes are trailing totals, so they are compared, never
    summed."""
    ticks = distinct_ticks(bronze, "day", "total_volume").where(F.col("total_volume").isNotNull())
    return (ticks.groupBy("coin_id", "p").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.min("total_volume").alias("min_volume"),
        F.max("total_volume").alias("max_volume"),
        F.max_by("total_volume", _order()).alias("last_volume"),
    ).select("coin_id", day_date("p").alias("day"), "n_ticks", "min_volume", "max_volume", "last_volume",
             (F.col("max_volume") - F.col("min_volume")).alias("spread")))


def _counts(c: str) -> Column:
    """Positive and finite; NaN is above infinity."""
    return (F.col(c) > 0) & (F.col(c) < float("inf"))


def market_index_hourly(bronze: DataFrame) -> DataFrame:
    """Market index weighted by market cap and chained from hour to hour, so
    that only coins quoted in both hours move it.

    Each coin-hour knows its coin's previous one; sums by pair of hours then
    hold all that the index needs, without joining prices with themselves."""
    ticks = original_ticks(bronze, "coin_id", "current_price", "market_cap")
    silver = last_tick_per_hour(ticks, {"price": "current_price", "cap": "market_cap"}).where(_counts("price") & _counts("cap"))
    before = silver.select("h", *[F.lag(c).over(by_coin()).alias(f"last_{c}") for c in ("h", "cap", "price")], "price")
    growth = F.col("last_cap") * (F.col("price") / F.col("last_price") - 1)
    pairs = before.groupBy("h", "last_h").agg(
        F.count("last_h").alias("n"), F.sum("last_cap").alias("cap"), F.sum(growth).alias("growth"))
    hours = pairs.groupBy("h").agg(F.collect_list(F.struct("last_h", "n", "cap", "growth")).alias("pairs"))
    # one row per hour is left, so a single ordered window is small
    in_order = Window.orderBy("h")
    members = F.get(F.filter("pairs", lambda x: x["last_h"] == F.col("p")), F.lit(0))
    returns = hours.withColumn("p", F.lag("h").over(in_order)).select(
        "h", F.coalesce(members["n"], F.lit(0)).alias("n_members"),
        F.coalesce(members["growth"] / members["cap"], F.lit(0.0)).alias("index_return"))
    return returns.select(hour_start("h").alias("ts"), "n_members", "index_return",
                          (100 * F.exp(F.sum(F.log1p("index_return")).over(in_order))).alias("index_level"))


def reported_change_audit(bronze: DataFrame, limit: float = 5.0) -> DataFrame:
    """Per coin, how far the API's reported 24-hour change lies from the change
    in its hourly prices, in percentage points; ``n_off`` counts hours beyond
    ``limit``."""
    ticks = original_ticks(bronze, "coin_id", "current_price", "price_change_percentage_24h")
    silver = last_tick_per_hour(ticks, {"price": "current_price", "reported": "price_change_percentage_24h"})
    compared = (silver.withColumn("base", F.first("price").over(by_coin().rangeBetween(-24, -24)))
                .where(_counts("price") & _counts("base") & F.col("reported").isNotNull() & ~F.isnan("reported")))
    diff = F.abs(100 * (F.col("price") / F.col("base") - 1) - F.col("reported"))
    return compared.select("coin_id", diff.alias("diff")).groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg("diff").alias("mean_diff"), F.max("diff").alias("max_diff"),
        F.count_if(F.col("diff") > limit).alias("n_off"))
