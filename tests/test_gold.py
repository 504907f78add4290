"""Silver, Gold and risk analytics on small series built by hand, against
the worked example and brute-force computations."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotestream.operators.features import features_hourly, top_movers
from quotestream.operators.silver import silver_from_bronze
from quotestream.schemas import BRONZE_SCHEMA

H0 = 1_748_822_400_000  # 2025-06-02 00:00 UTC, in ms
MIN = 60_000


def bronze(spark, ticks):
    """Bronze rows from (coin, minutes after H0, price) tuples (made up for tests)."""
    rows = []
    for i, (coin, minutes, price) in enumerate(ticks):
        t = H0 + minutes * MIN
        rows.append((coin, coin[:3], coin.title(), float(price), 1.0e9, 1, 5.0e8, 0.0, 0, i, t, t, t + 500,
                     2025, 6, 2, 0))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_features_worked_example(spark):
    # 90 at 00:10 and 100 at 00:50 (last wins), 110, 99, hour 3 missing, 120
    ticks = [("coin", 10, 90), ("coin", 50, 100), ("coin", 90, 110), ("coin", 150, 99), ("coin", 270, 120)]
    silver = silver_from_bronze(bronze(spark, ticks))
    rows = features_hourly(silver).orderBy("h").collect()
    assert [r.price for r in rows] == [100, 110, 99, 120]
    assert rows[0].ret_1h is None and rows[3].ret_1h is None
    assert math.isclose(rows[1].ret_1h, 0.1) and math.isclose(rows[2].ret_1h, -0.1)
    assert [round(r.ma_24, 6) for r in rows] == [100, 105, 103, 107.25]
    assert [r.ma_72 for r in rows] == [r.ma_24 for r in rows]
    assert rows[1].vol_24h is None and round(rows[2].vol_24h, 6) == 0.141421
    assert round(rows[3].vol_24h, 6) == 0.141421
    assert round(rows[2].zscore_1h, 6) == -0.707107 and rows[3].zscore_1h is None
    top = top_movers(silver).collect()[0]
    assert top.n_hours == 4 and math.isclose(top.ret_24h, 0.2) and round(top.vol_24h, 6) == 0.141421


def test_silver_ignores_row_order_and_copies(spark):
    ticks = [("a", m, 100 + m) for m in range(0, 600, 7)]
    df = bronze(spark, ticks)
    once = sorted(silver_from_bronze(df).collect())
    twice = sorted(silver_from_bronze(df.unionByName(df).orderBy(F.rand(7))).collect())
    assert once == twice


def _series(spark, n_coins=5, hours=60, seed=3):
    rnd = random.Random(seed)
    ticks = []
    for c in range(n_coins):
        price = 100.0
        for h in range(hours):
            if rnd.random() < 0.15:  # gaps
                continue
            price *= 1 + rnd.gauss(0, 0.02)
            ticks.append((f"coin{c}", h * 60 + 30, price))
    # a constant series: zero variance
    ticks += [("flat", h * 60 + 30, 5.0) for h in range(hours)]
    return silver_from_bronze(bronze(spark, ticks))


def _returns(rows):
    out = {}
    by = {}
    for r in rows:
        by.setdefault(r.coin_id, {})[r.h] = r.price
    for coin, ph in by.items():
        out[coin] = {h: p / ph[h - 1] - 1 for h, p in ph.items() if h - 1 in ph and ph[h - 1] != 0}
    return out


def test_silver_and_reports_do_not_depend_on_the_session_zone(spark, data_root):
    from quotestream.catalog import JOBS
    tables = f"{data_root}/odd"
    old = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results[zone] = {name: sorted(map(repr, JOBS[name](spark, tables).collect()))
                             for name in ("build_prices_hourly", "daily_coin_summary", "listing_churn_hourly")}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results["UTC"] == results["Asia/Kolkata"] == results["America/Los_Angeles"]


def test_only_the_first_copy_of_a_record_counts(spark, tmp_path):
    """Copies of one record that differ in hour, coin, price and rank, made up here."""
    from quotestream.operators.market import rank_moves_24h
    from quotestream.plans import gold
    day, hour = 24 * 3_600_000, 3_600_000
    #        coin, time, price, rank, offset, processed
    rows = [("a", day + 5, 1.0, 3, 1, 10), ("a", day + hour + 5, 9.0, 7, 1, 20),  # a later copy in another hour
            ("b", day + 6, 2.0, None, 2, 10), ("b", day + 6, 2.0, 3, 2, 20),      # ranked only in the later copy
            ("c", day + 7, 4.0, 5, 3, 10), ("x", day + 7, 4.0, 5, 3, 20),         # another coin in the later copy
            ("a", 5, 1.5, 4, 4, 10), ("b", 6, 2.5, 4, 5, 10), ("x", 7, 4.0, 1, 6, 10)]
    bronze_rows = spark.createDataFrame(
        [(c, "s", "n", p, 1.0, r, 2.0, None, 0, o, t, t, done, 1970, 1, 2, 0) for c, t, p, r, o, done in rows], BRONZE_SCHEMA)
    bronze_rows.write.parquet(str(tmp_path / "bronze_ticks.parquet"))
    silver = gold.prices_hourly_job(spark, str(tmp_path)).collect()
    assert sorted((r.coin_id, r.ts.day, r.ts.hour, r.price) for r in silver) == [
        ("a", 1, 0, 1.5), ("a", 2, 0, 1.0), ("b", 1, 0, 2.5), ("b", 2, 0, 2.0), ("c", 2, 0, 4.0), ("x", 1, 0, 4.0)]
    assert sorted(map(tuple, rank_moves_24h(bronze_rows).collect())) == [("a", 4, 3, 1)]
