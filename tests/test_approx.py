"""Approximate reports stay within their stated error against exact
brute-force answers, and the raw landing table reparses to the same ticks."""

import math

from quotestream.catalog import JOBS
from quotestream.operators.ticks import parse_valid_ticks
from quotestream.functions.time import MS_PER_DAY, MS_PER_HOUR
from quotestream.sources.tables import read_table


def _rank_ok(values, got, q):
    """got is a value of the group whose rank is within 0.01 * n of ceil(q * n)."""
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_ingest_lag_quantiles(spark, data_root):
    tables = f"{data_root}/odd"
    got = {r.ts: r for r in JOBS["ingest_lag_quantiles"](spark, tables).collect()}
    lags = {}
    from quotestream.operators.topic import with_lag
    from quotestream.functions.time import hour_start
    from pyspark.sql import functions as F
    rows = (with_lag(read_table(spark, tables, "market_messages")).where("lag_ms IS NOT NULL")
            .select(hour_start(F.floor(F.col("kafka_ts_ms") / MS_PER_HOUR)).alias("ts"), "lag_ms").collect())
    for r in rows:
        lags.setdefault(r.ts, []).append(r.lag_ms)
    assert set(got) == set(lags)
    for ts, vals in lags.items():
        assert got[ts].n == len(vals)
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            assert _rank_ok(vals, getattr(got[ts], col), q)


def test_price_quantiles(spark, data_root):
    tables = f"{data_root}/odd"
    got = {(r.coin_id, r.day): r for r in JOBS["approx_price_quantiles_daily"](spark, tables).collect()}
    ticks = {}
    for r in read_table(spark, tables, "bronze_ticks").collect():
        if r.current_price != r.current_price:  # NaN
            continue
        t = r.ingest_ts_ms if r.ingest_ts_ms is not None else r.kafka_ts_ms
        ticks[(r.kafka_partition, r.kafka_offset)] = (r.coin_id, t // MS_PER_DAY, r.current_price)
    groups = {}
    for coin, d, p in ticks.values():
        groups.setdefault((coin, d), []).append(p)
    import datetime as dt
    expected = {(c, dt.date(1970, 1, 1) + dt.timedelta(days=d)): v for (c, d), v in groups.items()}
    assert set(got) == set(expected)
    for k, vals in expected.items():
        assert got[k].n == len(vals)
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert _rank_ok(vals, getattr(got[k], col), q)


def test_approx_distinct_coins(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r.ts: r for r in JOBS["approx_distinct_coins_hourly"](spark, tables).collect()}
    exact = {}
    import datetime as dt
    for r in read_table(spark, tables, "market_messages").where("key IS NOT NULL").collect():
        ms = int(r.timestamp.timestamp() * 1000)
        h = dt.datetime(1970, 1, 1) + dt.timedelta(hours=ms // MS_PER_HOUR)
        exact.setdefault(h, []).append(bytes(r.key))
    assert set(got) == set(exact)
    for h, keys in exact.items():
        n = len(set(keys))
        assert got[h].records == len(keys)
        assert math.floor(0.95 * n) <= got[h].approx_coins <= math.ceil(1.05 * n)


def test_raw_landing_reparses_to_the_same_ticks(spark, data_root):
    tables = f"{data_root}/sf0.001"
    raw = JOBS["land_raw_messages"](spark, tables)
    messages = read_table(spark, tables, "market_messages")
    assert raw.count() == messages.count()
    from pyspark.sql import functions as F
    again = raw.select(F.col("payload").cast("binary").alias("value"), F.col("kafka_partition").alias("partition"),
                       F.col("kafka_offset").alias("offset"), F.col("kafka_ts").alias("timestamp"))
    from tests.helpers import assert_same_rows
    assert_same_rows(parse_valid_ticks(again).collect(), parse_valid_ticks(messages).collect())
