"""Market report jobs over the stored Bronze ticks and coin listing.

Each job reads the tables it needs from ``tables_dir`` and returns the report
as a DataFrame. The ``*_SQL`` constants state the same reports in DuckDB SQL
over the tables registered as views; tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.operators import asof, market, risk
from quotestream.operators.joins import skew_join
from quotestream.operators.silver import silver_from_bronze
from quotestream.duckdb_sql import BRONZE_CLOCK_SQL, ORIGINAL_TICKS_SQL, RETURNS_SQL, silver_from_bronze_sql
from quotestream.sources.tables import read_table
from quotestream.sources.workspace import new_work_dir


def _bronze(spark, tables_dir):
    return read_table(spark, tables_dir, "bronze_ticks")


def _silver(spark, tables_dir):
    return silver_from_bronze(_bronze(spark, tables_dir))


def silver_gap_fill_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly prices over each coin's whole span, gaps filled with the last known price and flagged."""
    return market.silver_gap_fill_hourly(_silver(spark, tables_dir))


def market_index_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly market index weighted by market cap and chain-linked, starting at 100."""
    return market.market_index_hourly(_bronze(spark, tables_dir))


def reported_change_audit_job(spark: SparkSession, tables_dir: str, limit: float = 5.0) -> DataFrame:
    """Per coin, the API's reported 24-hour price change against the change in our hourly prices."""
    return market.reported_change_audit(_bronze(spark, tables_dir), limit)


def volume_profile_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin and UTC day: smallest, largest and last trailing 24-hour volume and their spread."""
    return market.volume_profile_daily(_bronze(spark, tables_dir))


def hourly_ohlc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low and close price and tick count per coin and UTC hour, each Kafka record
    counted once; NaN prices are ignored.
    """
    return market.hourly_ohlc(_bronze(spark, tables_dir))


def daily_coin_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin and UTC day: OHLC, distinct ticks and hours, and the last non-null market cap
    and 24-hour volume.
    """
    return market.daily_coin_summary(_bronze(spark, tables_dir))


def approx_price_quantiles_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th price percentiles per coin and UTC day, from bounded
    sketches.
    """
    return market.approx_price_quantiles_daily(_bronze(spark, tables_dir))


def market_summary_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-market view per UTC hour: coins quoted, total cap and 24-hour volume (summed
    across coins only), largest coin.
    """
    return market.market_summary_hourly(_silver(spark, tables_dir))


def market_cap_dominance_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin's share of the hour's total market cap and its rank by share (ties share a
    rank).
    """
    return market.market_cap_dominance_hourly(_silver(spark, tables_dir))


def market_breadth_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour, how many coins rose, fell, stayed flat or had no one-hour return."""
    return market.market_breadth_hourly(_silver(spark, tables_dir))


def rank_moves_24h_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market-cap rank of each coin in the latest hour against the same hour a day earlier."""
    return market.rank_moves_24h(_bronze(spark, tables_dir))


def listing_churn_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coins entering and leaving the hourly listing against the previous hour, for every hour
    after the first.
    """
    return market.listing_churn_hourly(_bronze(spark, tables_dir))


def series_gap_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin: span of its hourly series, hours present and missing, and the longest gap."""
    return market.series_gap_report(_bronze(spark, tables_dir))


def price_spike_alerts_job(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Coin-hours whose one-hour return has an absolute z-score of at least the threshold
    against the coin's last 24 hours.
    """
    return market.price_spike_alerts(_silver(spark, tables_dir), threshold)


def sector_index_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing category and hour: coins, total market cap and mean one-hour return."""
    return market.sector_index_hourly(_silver(spark, tables_dir), read_table(spark, tables_dir, "coin_listing"))


def daily_top_movers_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each UTC day, the k coins with the largest absolute 24-hour return ending at that
    day's last hour.
    """
    return market.daily_top_movers(_silver(spark, tables_dir), k)


def unlisted_coin_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze coins missing from the coin listing, which enrichment joins would drop or blank."""
    return market.unlisted_coin_report(_bronze(spark, tables_dir), read_table(spark, tables_dir, "coin_listing"))


def bronze_processing_delay_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Bronze partition hour: rows, rows processed after their tick's hour, and the worst
    processing delay.
    """
    return market.processing_delay_hourly(_bronze(spark, tables_dir))


def benchmark_correlation_24h_job(spark: SparkSession, tables_dir: str,
                                  benchmark: str = risk.DEFAULT_BENCHMARK) -> DataFrame:
    """Rolling 24-hour correlation of each coin's hourly returns with the benchmark coin's."""
    return risk.benchmark_correlation_24h(_silver(spark, tables_dir), benchmark)


def return_correlation_matrix_job(spark: SparkSession, tables_dir: str, min_hours: int = 24) -> DataFrame:
    """Correlation of hourly returns for every pair of coins with enough common hours."""
    return risk.return_correlation_matrix(_silver(spark, tables_dir), min_hours)


def ewma_volatility_job(spark: SparkSession, tables_dir: str, lam: float = 0.94) -> DataFrame:
    """Exponentially weighted volatility of each coin's hourly returns, updated hour by hour."""
    return risk.ewma_volatility(_silver(spark, tables_dir), lam)


def max_drawdown_per_coin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each coin's hourly price, with when it peaked and
    bottomed.
    """
    return risk.max_drawdown_per_coin(_silver(spark, tables_dir))


def price_in_benchmark_units_job(spark: SparkSession, tables_dir: str,
                                 benchmark: str = risk.DEFAULT_BENCHMARK) -> DataFrame:
    """Every tick's price in units of the benchmark coin's latest price at or before it (as-of
    join).
    """
    return asof.price_in_benchmark_units(_bronze(spark, tables_dir), benchmark)


def match_trades_to_quotes_job(spark: SparkSession, tables_dir: str, hot_share: float | None = None) -> DataFrame:
    """Every trade against its coin's latest quote before it, to find bad prints and stale quotes."""
    return asof.match_trades_to_quotes(read_table(spark, tables_dir, "trades"), _bronze(spark, tables_dir), hot_share)


def volume_weighted_prices_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly price of each coin weighted by traded volume, written as a table."""
    path = new_work_dir(spark, "volume_weighted_prices")
    market.volume_weighted_prices_hourly(read_table(spark, tables_dir, "trades")).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# DuckDB statements of the same reports.

_CLOCK = BRONZE_CLOCK_SQL
_ORD = "(t_ms, kafka_partition, kafka_offset)"
_SILVER = silver_from_bronze_sql()


def _hts(h: str) -> str:
    return f"(TIMESTAMP '1970-01-01' + to_hours(CAST({h} AS BIGINT)))"


def _day(d: str) -> str:
    return f"(DATE '1970-01-01' + CAST({d} AS INTEGER))"


_DISTINCT_TICKS = f"""SELECT * FROM ({ORIGINAL_TICKS_SQL}) WHERE CAST(current_price AS VARCHAR) <> 'nan'"""

HOURLY_OHLC_SQL = f"""WITH t AS ({_DISTINCT_TICKS})
SELECT coin_id, {_hts('t_ms // 3600000')} AS ts,
       arg_min(current_price, {_ORD}) AS open, max(current_price) AS high,
       min(current_price) AS low, arg_max(current_price, {_ORD}) AS close, count(*) AS n_ticks
FROM t GROUP BY coin_id, t_ms // 3600000"""

DAILY_COIN_SUMMARY_SQL = f"""WITH t AS ({_DISTINCT_TICKS})
SELECT coin_id, {_day('t_ms // 86400000')} AS day,
       arg_min(current_price, {_ORD}) AS open, max(current_price) AS high,
       min(current_price) AS low, arg_max(current_price, {_ORD}) AS close, count(*) AS n_ticks,
       count(DISTINCT t_ms // 3600000) AS n_hours,
       arg_max(market_cap, {_ORD}) FILTER (WHERE market_cap IS NOT NULL) AS last_market_cap,
       arg_max(total_volume, {_ORD}) FILTER (WHERE total_volume IS NOT NULL) AS last_volume
FROM t GROUP BY coin_id, t_ms // 86400000"""

MARKET_SUMMARY_HOURLY_SQL = f"""WITH s AS ({_SILVER})
SELECT {_hts('h')} AS ts, count(*) AS n_coins, sum(market_cap) AS total_market_cap,
       sum(volume) AS total_volume,
       arg_min(coin_id, (-market_cap, coin_id)) FILTER (WHERE market_cap IS NOT NULL) AS top_coin_id
FROM s GROUP BY h"""

MARKET_CAP_DOMINANCE_HOURLY_SQL = f"""WITH s AS ({_SILVER}),
c AS (SELECT *, sum(market_cap) OVER (PARTITION BY h) AS total FROM s WHERE market_cap IS NOT NULL),
sh AS (SELECT *, CASE WHEN total <> 0 THEN market_cap / total END AS share FROM c)
SELECT coin_id, ts, market_cap, share,
       CAST(1 + (SELECT count(*) FROM sh o WHERE o.h = sh.h AND o.share > sh.share) AS INTEGER) AS share_rank
FROM sh"""

MARKET_BREADTH_HOURLY_SQL = f"""WITH s AS ({_SILVER}), r AS (SELECT *, {RETURNS_SQL} AS ret_1h FROM s)
SELECT {_hts('h')} AS ts,
       count(*) FILTER (WHERE ret_1h > 0 AND ret_1h <> 'nan'::DOUBLE) AS advancers,
       count(*) FILTER (WHERE ret_1h < 0) AS decliners,
       count(*) FILTER (WHERE ret_1h = 0) AS unchanged,
       count(*) FILTER (WHERE ret_1h IS NULL OR ret_1h = 'nan'::DOUBLE) AS no_return
FROM r GROUP BY h"""

RANK_MOVES_24H_SQL = f"""WITH t AS (SELECT *, t_ms // 3600000 AS h FROM ({ORIGINAL_TICKS_SQL})),
lim AS (SELECT max(h) AS hh FROM t),
r AS (SELECT coin_id,
        arg_max(market_cap_rank, (t_ms, kafka_partition, kafka_offset)) FILTER (WHERE h = hh - 24) AS rank_before,
        arg_max(market_cap_rank, (t_ms, kafka_partition, kafka_offset)) FILTER (WHERE h = hh) AS rank_now
      FROM t, lim WHERE market_cap_rank IS NOT NULL GROUP BY coin_id)
SELECT coin_id, rank_before, rank_now, CAST(rank_before - rank_now AS INTEGER) AS move
FROM r WHERE rank_before IS NOT NULL AND rank_now IS NOT NULL"""

LISTING_CHURN_HOURLY_SQL = f"""WITH p AS (SELECT DISTINCT coin_id, {_CLOCK} // 3600000 AS h FROM bronze_ticks),
hours AS (SELECT unnest(range(min(h) + 1, max(h) + 1)) AS h FROM p)
SELECT {_hts('hours.h')} AS ts,
  (SELECT count(*) FROM p WHERE p.h = hours.h) AS n_coins,
  (SELECT count(*) FROM p WHERE p.h = hours.h AND NOT EXISTS
      (SELECT 1 FROM p q WHERE q.coin_id = p.coin_id AND q.h = hours.h - 1)) AS entered,
  (SELECT count(*) FROM p WHERE p.h = hours.h - 1 AND NOT EXISTS
      (SELECT 1 FROM p q WHERE q.coin_id = p.coin_id AND q.h = hours.h)) AS exited
FROM hours"""

SERIES_GAP_REPORT_SQL = f"""WITH p AS (SELECT DISTINCT coin_id, {_CLOCK} // 3600000 AS h FROM bronze_ticks),
g AS (SELECT *, h - lag(h) OVER (PARTITION BY coin_id ORDER BY h) - 1 AS gap FROM p)
SELECT coin_id, {_hts('min(h)')} AS first_ts, {_hts('max(h)')} AS last_ts, count(*) AS hours_present,
       max(h) - min(h) + 1 - count(*) AS hours_missing, coalesce(max(gap), 0) AS longest_gap_hours
FROM g GROUP BY coin_id"""

_FEATURE_CTE = f"""s AS ({_SILVER}), r AS (SELECT *, {RETURNS_SQL} AS ret_1h FROM s),
f AS (SELECT *,
        stddev_samp(ret_1h) OVER w24 AS vol_24h,
        CASE WHEN ret_1h IS NOT NULL AND stddev_samp(ret_1h) OVER w24 <> 0
             THEN (ret_1h - avg(ret_1h) OVER w24) / stddev_samp(ret_1h) OVER w24 END AS zscore_1h,
        avg(price) OVER w24 AS ma_24,
        avg(price) OVER (PARTITION BY coin_id ORDER BY h RANGE BETWEEN 71 PRECEDING AND CURRENT ROW) AS ma_72
      FROM r WINDOW w24 AS (PARTITION BY coin_id ORDER BY h RANGE BETWEEN 23 PRECEDING AND CURRENT ROW))"""

PRICE_SPIKE_ALERTS_SQL = f"""WITH {_FEATURE_CTE}
SELECT coin_id, ts, price, ret_1h, zscore_1h, CASE WHEN ret_1h > 0 THEN 'up' ELSE 'down' END AS direction
FROM f WHERE zscore_1h IS NOT NULL AND zscore_1h <> 'nan'::DOUBLE AND abs(zscore_1h) >= 3"""

FEATURES_HOURLY_SQL = f"""WITH {_FEATURE_CTE}
SELECT coin_id, ts, price, market_cap, volume, ret_1h, ma_24, ma_72, vol_24h, zscore_1h FROM f"""

SECTOR_INDEX_HOURLY_SQL = f"""WITH s AS ({_SILVER}), r AS (SELECT *, {RETURNS_SQL} AS ret_1h FROM s)
SELECT coalesce(l.category, 'uncategorized') AS category, {_hts('r.h')} AS ts, count(*) AS n_coins,
       sum(r.market_cap) AS total_market_cap,
       avg(r.ret_1h) FILTER (WHERE r.ret_1h <> 'nan'::DOUBLE) AS mean_ret_1h
FROM r LEFT JOIN coin_listing l ON l.coin_id = r.coin_id
GROUP BY coalesce(l.category, 'uncategorized'), r.h"""

_MOVERS = """count(*) AS n_hours, arg_min(price, h) AS first_price, arg_max(price, h) AS last_price"""

TOP_MOVERS_24H_SQL = f"""WITH s AS ({_SILVER}), r AS (SELECT *, {RETURNS_SQL} AS ret_1h FROM s),
lim AS (SELECT max(h) AS hh FROM s),
m AS (SELECT coin_id, {_MOVERS}, stddev_samp(ret_1h) FILTER (WHERE h >= hh - 23) AS vol_24h
      FROM r, lim WHERE h >= hh - 24 GROUP BY coin_id)
SELECT coin_id, n_hours, first_price, last_price,
       CASE WHEN first_price <> 0 THEN last_price / first_price - 1 END AS ret_24h, vol_24h
FROM m ORDER BY abs(ret_24h) DESC NULLS LAST, coin_id LIMIT 10"""

DAILY_TOP_MOVERS_SQL = f"""WITH s AS ({_SILVER}),
e AS (SELECT h // 24 AS d, max(h) AS e FROM s GROUP BY h // 24),
m AS (SELECT e.d, s.coin_id, {_MOVERS} FROM e JOIN s ON s.h BETWEEN e.e - 24 AND e.e GROUP BY e.d, s.coin_id),
r AS (SELECT *, CASE WHEN first_price <> 0 THEN last_price / first_price - 1 END AS ret_24h FROM m),
k AS (SELECT *, row_number() OVER (PARTITION BY d ORDER BY abs(ret_24h) DESC NULLS LAST, coin_id) AS rank FROM r)
SELECT {_day('d')} AS day, CAST(rank AS INTEGER) AS rank, coin_id, n_hours, first_price, last_price, ret_24h
FROM k WHERE rank <= 10"""

UNLISTED_COIN_REPORT_SQL = """SELECT coin_id, count(*) AS rows, min(kafka_ts_ms) AS first_kafka_ts_ms,
       max(kafka_ts_ms) AS last_kafka_ts_ms
FROM bronze_ticks b WHERE NOT EXISTS (SELECT 1 FROM coin_listing l WHERE l.coin_id = b.coin_id)
GROUP BY coin_id"""

BRONZE_PROCESSING_DELAY_HOURLY_SQL = f"""SELECT make_timestamp(year, month, day, hour, 0, 0) AS ts, count(*) AS rows,
  count(*) FILTER (WHERE {_CLOCK} // 3600000 < epoch(make_timestamp(year, month, day, hour, 0, 0)) // 3600) AS earlier_tick_hour,
  max(processing_ts_ms - kafka_ts_ms) AS max_delay_ms
FROM bronze_ticks GROUP BY year, month, day, hour"""

_RETURNS_CLEAN = f"""s AS ({_SILVER}),
r AS (SELECT *, {RETURNS_SQL} AS ret_1h FROM s),
c AS (SELECT coin_id, ts, h, CASE WHEN ret_1h <> 'nan'::DOUBLE THEN ret_1h END AS x FROM r)"""

BENCHMARK_CORRELATION_24H_SQL = f"""WITH {_RETURNS_CLEAN},
b AS (SELECT h, x AS y FROM c WHERE coin_id = 'orbitcoin'),
j AS (SELECT c.coin_id, c.ts, c.h, CASE WHEN b.y IS NOT NULL THEN c.x END AS x,
             CASE WHEN c.x IS NOT NULL THEN b.y END AS y
      FROM c LEFT JOIN b ON b.h = c.h WHERE c.coin_id <> 'orbitcoin'),
w AS (SELECT coin_id, ts, count(x) OVER w AS n_pairs, corr(x, y) OVER w AS c,
             stddev_pop(x) OVER w AS sx, stddev_pop(y) OVER w AS sy
      FROM j WINDOW w AS (PARTITION BY coin_id ORDER BY h RANGE BETWEEN 23 PRECEDING AND CURRENT ROW))
SELECT coin_id, ts, n_pairs,
       CASE WHEN n_pairs >= 3 AND sx > 0 AND sy > 0 AND c <> 'nan'::DOUBLE THEN c END AS corr FROM w"""

RETURN_CORRELATION_MATRIX_SQL = f"""WITH {_RETURNS_CLEAN},
v AS (SELECT coin_id, h, x FROM c WHERE x IS NOT NULL),
p AS (SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS n_hours, corr(a.x, b.x) AS c,
             min(a.x) = max(a.x) OR min(b.x) = max(b.x) AS flat
      FROM v a JOIN v b ON a.h = b.h AND a.coin_id < b.coin_id GROUP BY a.coin_id, b.coin_id)
SELECT coin_a, coin_b, n_hours, CASE WHEN NOT flat AND c <> 'nan'::DOUBLE THEN c END AS corr
FROM p WHERE n_hours >= 24"""

MAX_DRAWDOWN_PER_COIN_SQL = f"""WITH s AS ({_SILVER}), v AS (SELECT coin_id, h, price FROM s WHERE price > 0 AND price <> 'nan'::DOUBLE),
p AS (SELECT a.coin_id, b.price / a.price - 1 AS dd, a.h AS ph, b.h AS th
      FROM v a JOIN v b ON a.coin_id = b.coin_id AND a.h <= b.h)
SELECT coin_id, arg_min(dd, (dd, th, ph)) AS max_drawdown,
       {_hts('arg_min(ph, (dd, th, ph))')} AS peak_ts, {_hts('arg_min(th, (dd, th, ph))')} AS trough_ts
FROM p GROUP BY coin_id"""

PRICE_IN_BENCHMARK_UNITS_SQL = f"""WITH t AS (SELECT coin_id, t_ms, kafka_partition, kafka_offset, current_price
               FROM ({ORIGINAL_TICKS_SQL})),
b AS (SELECT t_ms AS bt, current_price AS bp, kafka_partition AS bpn, kafka_offset AS bo FROM t WHERE coin_id = 'orbitcoin'),
o AS (SELECT * FROM t WHERE coin_id <> 'orbitcoin'),
m AS (SELECT o.*, (SELECT arg_max(struct_pack(bt := bt, bp := bp), (bt, bpn, bo)) FROM b WHERE b.bt <= o.t_ms) AS lb FROM o)
SELECT kafka_partition, kafka_offset, coin_id, t_ms, current_price, lb.bp AS bench_price,
       CASE WHEN lb.bp <> 0 THEN current_price / lb.bp END AS price_in_bench,
       t_ms - lb.bt AS bench_age_ms
FROM m"""



def skew_join_listing_job(spark: SparkSession, tables_dir: str, how: str = "inner", hot_share: float | None = None) -> DataFrame:
    """Bronze ticks joined to the coin listing; coins that hold a large share of the ticks are found and split."""
    left = _bronze(spark, tables_dir).select("kafka_partition", "kafka_offset", "processing_ts_ms",
                                             "coin_id", "current_price")
    right = read_table(spark, tables_dir, "coin_listing").select(
        "coin_id", F.col("symbol").alias("listing_symbol"), "category", "platform")
    return skew_join(left, right, "coin_id", how, hot_share).select(
        "kafka_partition", "kafka_offset", "processing_ts_ms", "coin_id", "current_price",
        "listing_symbol", "category", "platform")


SKEW_JOIN_LISTING_SQL = """SELECT b.kafka_partition, b.kafka_offset, b.processing_ts_ms, b.coin_id, b.current_price,
       l.symbol AS listing_symbol, l.category, l.platform
FROM bronze_ticks b JOIN coin_listing l ON l.coin_id = b.coin_id"""

SILVER_GAP_FILL_HOURLY_SQL = f"""WITH s AS ({_SILVER}),
g AS (SELECT coin_id, unnest(range(min(h), max(h) + 1)) AS h FROM s GROUP BY coin_id),
j AS (SELECT g.coin_id, g.h, s.price, s.coin_id IS NULL AS filled FROM g LEFT JOIN s ON s.coin_id = g.coin_id AND s.h = g.h)
SELECT coin_id, {_hts('h')} AS ts,
       last_value(price IGNORE NULLS) OVER (PARTITION BY coin_id ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price,
       filled
FROM j"""

VOLUME_PROFILE_DAILY_SQL = f"""SELECT coin_id, {_day('t_ms // 86400000')} AS day, count(*) AS n_ticks,
       min(total_volume) AS min_volume, max(total_volume) AS max_volume,
       arg_max(total_volume, {_ORD}) AS last_volume, max(total_volume) - min(total_volume) AS spread
FROM ({ORIGINAL_TICKS_SQL}) WHERE total_volume IS NOT NULL
GROUP BY coin_id, t_ms // 86400000"""


def _original_silver_sql(values: str) -> str:
    """Per coin and hour, values of the last tick, each Kafka record counted once."""
    return f"""SELECT coin_id, t_ms // 3600000 AS h, {values}
  FROM (SELECT *, (t_ms, kafka_partition, kafka_offset) AS ord FROM ({ORIGINAL_TICKS_SQL})) GROUP BY ALL"""


MARKET_INDEX_HOURLY_SQL = f"""WITH s AS (
  SELECT * FROM ({_original_silver_sql("arg_max_null(current_price, ord) AS price, arg_max_null(market_cap, ord) AS cap")})
  WHERE price > 0 AND price < 'inf'::DOUBLE AND cap > 0 AND cap < 'inf'::DOUBLE),
hours AS (SELECT h, lag(h) OVER (ORDER BY h) AS p FROM (SELECT DISTINCT h FROM s)),
r AS (SELECT h, count(b.cap) AS n_members, coalesce(sum(b.cap * (a.price / b.price - 1)) / sum(b.cap), 0) AS index_return
      FROM hours JOIN s a USING (h) LEFT JOIN s b ON b.coin_id = a.coin_id AND b.h = p GROUP BY h)
SELECT TIMESTAMP '1970-01-01' + to_hours(h) AS ts, n_members, index_return,
       100 * product(1 + index_return) OVER (ORDER BY h) AS index_level FROM r"""

REPORTED_CHANGE_AUDIT_SQL = f"""WITH s AS (
  {_original_silver_sql("arg_max_null(current_price, ord) AS price, arg_max_null(price_change_percentage_24h, ord) AS reported")}),
d AS (SELECT a.coin_id, abs(100 * (a.price / b.price - 1) - a.reported) AS diff
      FROM s a JOIN s b ON b.coin_id = a.coin_id AND b.h = a.h - 24
      WHERE a.price > 0 AND a.price < 'inf'::DOUBLE AND b.price > 0 AND b.price < 'inf'::DOUBLE AND NOT isnan(a.reported))
SELECT coin_id, count(*) AS n_hours, avg(diff) AS mean_diff, max(diff) AS max_diff,
       count(*) FILTER (WHERE diff > 5) AS n_off FROM d GROUP BY coin_id"""

PRICES_HOURLY_SQL = f"""SELECT coin_id, TIMESTAMP '1970-01-01' + to_hours(h) AS ts, price, market_cap, volume FROM ({_original_silver_sql(
    "arg_max_null(current_price, ord) AS price, arg_max_null(market_cap, ord) AS market_cap, arg_max_null(total_volume, ord) AS volume")})"""

MATCH_TRADES_TO_QUOTES_SQL = f"""WITH q AS (SELECT coin_id, t_ms, arg_max_null(current_price, (kafka_partition, kafka_offset)) AS quote_price
           FROM ({ORIGINAL_TICKS_SQL}) GROUP BY coin_id, t_ms)
SELECT trade_id, t.coin_id, trade_ts_ms, price, quote_price, trade_ts_ms - t_ms AS quote_age_ms,
       CASE WHEN quote_price <> 0 THEN price / quote_price - 1 END AS deviation
FROM (SELECT DISTINCT ON (trade_id) * FROM trades) t ASOF LEFT JOIN q ON q.coin_id = t.coin_id AND q.t_ms <= t.trade_ts_ms"""

VOLUME_WEIGHTED_PRICES_HOURLY_SQL = """SELECT coin_id, TIMESTAMP '1970-01-01' + to_hours(trade_ts_ms // 3600000) AS ts,
       sum(price * quantity) / sum(quantity) AS vwap, sum(quantity) AS volume, sum(price * quantity) AS value_usd, count(*) AS n_trades
FROM (SELECT DISTINCT ON (trade_id) * FROM trades)
WHERE price > 0 AND quantity > 0 AND isfinite(price) AND isfinite(quantity) GROUP BY coin_id, trade_ts_ms // 3600000"""
