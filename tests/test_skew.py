"""Hot keys are found and split, and no row changes for it. All rows are made up here."""

import random

import pytest
from pyspark.sql import functions as F

from quotestream.operators.asof import asof_join, match_trades_to_quotes, price_in_benchmark_units
from quotestream.operators.hot_keys import hot_keys, key_hash
from quotestream.operators.joins import SALT, salted_sides, skew_join


@pytest.fixture(scope="module")
def sides(spark):
    """One key with most rows, a null key, repeated rows, unmatched keys on both sides."""
    left = spark.createDataFrame([("hot", i % 5) for i in range(3000)] + [("cold", 1), ("cold", 1), ("none", 2)]
                                 + [(None, i) for i in range(500)] + [(f"c{i}", i) for i in range(500)], "coin_id string, v int")
    right = spark.createDataFrame([("hot", "h"), ("hot", "h2"), ("cold", "c"), ("unused", "u"), (None, "n")]
                                  + [(f"c{i}", "x") for i in range(0, 500, 2)], "coin_id string, tag string")
    return left, right


def test_only_keys_above_the_share_are_hot(spark, sides):
    left, _ = sides
    names = {r.h: r.coin_id for r in left.select("coin_id", key_hash(left, ["coin_id"]).alias("h")).distinct().collect()}
    found = {names[k]: share for k, share in hot_keys(left, ["coin_id"], 0.1).items()}
    assert found.keys() == {"hot", None} and found["hot"] == pytest.approx(3000 / 4003, abs=0.01)
    assert hot_keys(left.limit(0), ["coin_id"], 0.1) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("share", [None, 0.01, 0.2, 1.0])
def test_skew_join_equals_the_plain_join(sides, how, share):
    left, right = sides
    assert sorted(skew_join(left, right, "coin_id", how, share).collect(), key=repr) == sorted(left.join(right, "coin_id", how).collect(), key=repr)


def test_join_types_that_would_repeat_rows_are_refused(sides):
    with pytest.raises(ValueError):
        skew_join(*sides, "coin_id", "full")


def test_keys_of_other_types_still_meet(spark):
    left = spark.createDataFrame([(0.0, 7, i) for i in range(50)] + [(-0.0, 7, i) for i in range(50)], "a double, b int, v int")
    right = spark.createDataFrame([(-0.0, 7, "x"), (0.0, 7, "y"), (0.0, 1 << 40, "z")], "a double, b long, tag string")
    assert skew_join(left, right, ["a", "b"], "inner", 0.05).count() == left.join(right, ["a", "b"]).count() == 200


def test_splitting_shrinks_the_largest_task_and_copies_only_hot_rows(sides):
    left, right = sides
    salted, copied = salted_sides(left, right, ["coin_id"], 0.05)

    def largest(df, *keys):
        return df.groupBy(*keys).count().agg(F.max("count")).first()[0]

    assert largest(left, "coin_id") == 3000
    assert largest(salted, "coin_id", SALT) < 3000 / 4
    copies = {r.tag: r["count"] for r in copied.groupBy("tag").count().collect()}
    assert copies["h"] > 4 and copies["c"] == copies["u"] == 1 and copies["x"] == 250


@pytest.fixture(scope="module")
def ticks(spark):
    """Most rows in one coin, most of those within one second; several at the same time."""
    choose = random.Random(5)
    rows = [("hot" if i % 3 else f"c{i % 7}", choose.choice([choose.randrange(100_000), 50_000 + choose.randrange(1000)]), i % 4, i) for i in range(900)]
    return [r[:3] + (float(r[3]),) for r in rows], [(c, t + choose.choice([-1, 0, 0, 5]), i) for i, (c, t, _, _) in enumerate(rows[::2])]


@pytest.mark.parametrize("share", [1.0, 0.2, 0.02])
def test_asof_join_matches_brute_force_however_it_is_cut(spark, ticks, share):
    quotes, trades = ticks
    trades = [*trades, ("unquoted", 5, -1), (None, 5, -2), ("hot", None, -3)]
    right = spark.createDataFrame([*quotes, (None, 1, 1, 1.0), ("hot", None, 1, 1.0)], "coin string, t long, seq int, price double")
    left = spark.createDataFrame(trades, "coin string, at long, id int")
    got = asof_join(left, right, ["coin"], "at", "t", ["seq", "price"], share).collect()
    assert len(got) == len(trades)
    for r in got:
        earlier = [q[1:] for q in quotes if q[0] == r.coin and r["at"] is not None and q[1] <= r["at"]]
        assert (r.match and (r.match.t, r.match.seq, r.match.price)) == (max(earlier) if earlier else None)


def bronze(spark, rows):
    """Bronze rows from (coin, tick time, price, offset, processing time)."""
    return spark.createDataFrame([(c, p, 0, o, t, t, done) for c, t, p, o, done in rows],
                                 "coin_id string, current_price double, kafka_partition int, kafka_offset long, kafka_ts_ms long, ingest_ts_ms long, processing_ts_ms long")


def test_trades_meet_the_first_copy_of_a_quote(spark):
    quotes = bronze(spark, [("a", 10, 2.0, 1, 100), ("a", 10, 99.0, 1, 200), ("a", 20, 0.0, 2, 100), ("a", 30, float("nan"), 3, 100)])
    trades = spark.createDataFrame([(1, "a", 9, 1.0), (2, "a", 10, 3.0), (2, "a", 10, 3.0), (3, "a", 25, 3.0), (4, "a", 99, 1.0), (5, "A", 99, None)],
                                   "trade_id long, coin_id string, trade_ts_ms long, price double")
    got = {r.trade_id: (r.quote_price, r.quote_age_ms, r.deviation) for r in match_trades_to_quotes(trades, quotes).collect()}
    assert got[1] == got[5] == (None, None, None) and got[2] == (2.0, 0, 0.5) and got[3] == (0.0, 5, None)
    assert len(got) == 5 and got[4][0] != got[4][0] and got[4][1] == 69


def test_prices_in_benchmark_units_match_brute_force(spark):
    choose = random.Random(6)
    rows = [("orbitcoin" if i % 5 == 0 else f"c{i % 7}", choose.randrange(50_000), 100 + choose.random(), i, 1) for i in range(400)]
    quotes = sorted((t, o, p) for c, t, p, o, _ in rows if c == "orbitcoin")
    for share in (1.0, 0.03):
        got = {r.kafka_offset: r.bench_price for r in price_in_benchmark_units(bronze(spark, rows), hot_share=share).collect()}
        assert got == {o: next((q[2] for q in reversed(quotes) if q[0] <= t), None) for c, t, _, o, _ in rows if c != "orbitcoin"}
