"""Fetching pages, snapshot messages and credential handling."""

import json
import time

from pyspark.sql import functions as F

from quotestream.functions.urls import has_api_key, strip_api_key
from quotestream.operators.ticks import parse_valid_ticks
from quotestream.operators.snapshots import record_key, snapshot_messages
from quotestream.schemas import MESSAGE_SCHEMA, REQUEST_SCHEMA, RESPONSE_SCHEMA
from quotestream.sources.http import fetch_each, fetch_one, fetch_pages


class ScriptedTransport:
    """A fake API answering with a fixed list of statuses (made up for tests)."""

    def __init__(self, statuses):
        self.statuses = list(statuses)
        self.calls = 0

    def __call__(self, url, headers, timeout):
        status = self.statuses[min(self.calls, len(self.statuses) - 1)]
        self.calls += 1
        if status is None:
            raise OSError("connection reset")
        assert "api_key" not in url
        return status, "[]" if status == 200 else '{"error": "nope"}'


def test_retries_until_success_then_stops():
    t = ScriptedTransport([429, 500, 200])
    res = fetch_one("https://x.example/markets", t, attempts=3, delay_s=0, timeout=1, sleep=lambda s: None)
    assert (res["status"], res["attempts"], res["error"]) == (200, 3, None) and t.calls == 3


def test_three_failures_give_one_error_row():
    res = fetch_one("https://x.example/markets", ScriptedTransport([401]), 3, 0, 1, sleep=lambda s: None)
    assert res["status"] == 401 and res["attempts"] == 3 and res["error"] == "HTTP 401"
    res = fetch_one("https://x.example/markets", ScriptedTransport([None]), 3, 0, 1, sleep=lambda s: None)
    assert res["status"] is None and res["body"] is None and "connection reset" in res["error"]


def test_other_requests_run_while_some_wait_for_their_next_try():
    """Forty refused requests wait together, not one after the other."""
    slept = []
    began = time.monotonic()
    out = list(fetch_each(({"url": f"https://x.example/{i}"} for i in range(40)), ScriptedTransport([500]), 3, 0.2, 1,
                          sleep=lambda s: (slept.append(s), time.sleep(s))))
    assert [r["attempts"] for r in out] == [3] * 40 and {r["url"] for r in out} == {f"https://x.example/{i}" for i in range(40)}
    assert 0.4 <= time.monotonic() - began and sum(slept) < 1


def always_ok(url, headers, timeout):
    return 200, json.dumps([{"id": "quartzite", "symbol": "qtz", "name": "Quartzite", "current_price": 1.0}])


def test_fetch_pages_gives_one_row_per_request(spark):
    import datetime as dt
    ts = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
    reqs = spark.createDataFrame(
        [(i, 7, i + 1, 30, "USD", "market_cap_desc", "24h", None if i % 2 else "en", ts) for i in range(5)],
        REQUEST_SCHEMA)
    out = fetch_pages(reqs, transport=always_ok, delay_s=0, max_concurrent=3).collect()
    assert sorted(r.request_id for r in out) == list(range(5))
    assert all(r.status == 200 and r.attempts == 1 and "vs_currency=usd" in r.url for r in out)


def responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


# a made-up coin, with a quoted number, an integer that no double holds, and fields the API may add
ELEMENT = {"id": "quartzite", "symbol": "qtz", "name": "Quartzite", "current_price": 0.375,
           "market_cap": 12.99999999999, "market_cap_rank": 412, "total_volume": "12.7",
           "fully_diluted_valuation": 9007199254740993, "ath": "12d", "atl": True, "extra": {"x": 1}}


def test_snapshot_messages_types_keys_and_nulls(spark):
    url = "https://api.example/markets?vs_currency=usd&api_key=SECRET&page=1"  # made-up credential
    body = json.dumps([ELEMENT, {"symbol": "nokey"}, {"id": None, "name": "null id"}, {"id": 42}, 7])
    rows = responses(spark, [
        (1, 1, url, 1749000000000, 200, 1, body, None),
        (1, 2, url, 1749000000000, 200, 1, "[]", None),
        (1, 3, url, 1749000000000, 200, 1, '[{"id": "cut', None),
        (1, 4, url, 1749000000000, 429, 3, '{"status": 429}', "HTTP 429"),
        (1, 5, url, 1749000000000, None, 3, None, "timeout"),
    ])
    out = snapshot_messages(rows, "markets.snapshots").collect()
    assert len(out) == 4  # the object elements of the one usable body
    assert sorted(r.key or "" for r in out) == ["", "", "", "quartzite"]  # no id, null id, numeric id
    assert all(r.topic == "markets.snapshots" and (r.poll_id, r.page) == (1, 1) for r in out)
    tick = next(json.loads(r.value) for r in out if r.key == "quartzite")
    assert tick["market_cap"] == 12 and tick["total_volume"] == 12
    assert tick["fully_diluted_valuation"] == 9007199254740993
    assert tick["high_24h"] is None and "high_24h" in tick and "extra" not in tick
    assert tick["ath"] is None and tick["atl"] is None  # neither reads as a number
    assert tick["ingestTimestamp"] == 1749000000000
    assert tick["sourceUrl"] == "https://api.example/markets?vs_currency=usd&page=1"


def test_snapshot_message_round_trip(spark):
    body = json.dumps([ELEMENT])
    rows = responses(spark, [(1, 1, "https://api.example/m?page=1", 1749000000000, 200, 1, body, None)])
    msg = snapshot_messages(rows, "t").select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"))
    tick = parse_valid_ticks(spark.createDataFrame(msg.rdd, MESSAGE_SCHEMA)).collect()[0]
    assert (tick.coin_id, tick.symbol, tick.name, tick.current_price) == ("quartzite", "qtz", "Quartzite", 0.375)
    assert tick.market_cap == 12.0 and tick.ingest_ts_ms == 1749000000000


def test_record_key_of_malformed_json_is_null(spark):
    df = spark.createDataFrame([('{"id": "cut-off',), ('{"x":1}',), ('{"id":"opaline"}',)], "v string")
    assert [r[0] for r in df.select(record_key(F.col("v"))).collect()] == [None, None, "opaline"]


def test_api_key_detection_and_removal(spark):
    urls = ["https://a.example/m?api_key=K1", "https://a.example/m?x=1&API_KEY=K2&y=2",
            "https://a.example/m?x=1&api_key=K3", "https://a.example/m?x=1#api_key=not-a-param",
            "https://a.example/m?my_api_key=1", None]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = df.select(has_api_key("u").alias("k"), strip_api_key("u").alias("s")).collect()
    assert [r.k for r in got] == [True, True, True, False, False, None]
    assert [r.s for r in got][:3] == ["https://a.example/m", "https://a.example/m?x=1&y=2", "https://a.example/m?x=1"]


def test_published_messages_match_the_stored_elements(spark, data_root):
    """Every object element of every usable stored response is published once,
    with its fields typed by the wire schema (checked against DuckDB)."""
    from quotestream.catalog import JOBS
    from tests.helpers import assert_same_rows, duck
    tables = f"{data_root}/odd"
    out = JOBS["publish_snapshot_messages"](spark, tables).collect()
    got = []
    for r in out:
        v = json.loads(r.value)
        got.append((r.poll_id, r.page, r.key, v["id"] if isinstance(v["id"], str) else None, v["symbol"],
                    v["current_price"], v["market_cap"], v["total_volume"], v["market_cap_rank"],
                    v["ingestTimestamp"], v["sourceUrl"]))
    expected = duck(tables).execute(r"""
      WITH e AS (
        SELECT poll_id, page, fetched_ts_ms, url, json_extract(j, '$[' || i || ']') AS e
        FROM (SELECT *, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS i
              FROM (SELECT *, try_cast(body AS JSON) AS j FROM market_responses)
              WHERE status = 200 AND json_type(j) = 'ARRAY')
        WHERE json_type(json_extract(j, '$[' || i || ']')) = 'OBJECT')
      SELECT poll_id, page,
             CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END,
             CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END,
             json_extract_string(e, '$.symbol'),
             TRY_CAST(json_extract_string(e, '$.current_price') AS DOUBLE),
             CAST(trunc(TRY_CAST(json_extract_string(e, '$.market_cap') AS DECIMAL(38, 10))) AS BIGINT),
             CAST(trunc(TRY_CAST(json_extract_string(e, '$.total_volume') AS DECIMAL(38, 10))) AS BIGINT),
             CAST(trunc(TRY_CAST(json_extract_string(e, '$.market_cap_rank') AS DECIMAL(38, 10))) AS INTEGER),
             fetched_ts_ms,
             regexp_replace(regexp_replace(regexp_replace(url, '(?i)&api_key(=[^&#]*)?', '', 'g'),
                            '(?i)\?api_key(=[^&#]*)?&', '?'), '(?i)\?api_key(=[^&#]*)?$', '')
      FROM e""").fetchall()
    assert_same_rows(got, expected)


def test_stripping_keys_keeps_every_other_parameter(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    name = st.sampled_from(["page", "per_page", "order", "api_key", "API_Key", "my_api_key", "locale"])
    value = st.text(alphabet="abc123_-", min_size=0, max_size=5)
    params = st.lists(st.tuples(name, value), min_size=0, max_size=5)
    cases = []

    @settings(max_examples=60, deadline=None)
    @given(params)
    def collect(ps):
        cases.append(ps)

    collect()
    urls = ["https://api.example/m" + ("?" + "&".join(f"{k}={v}" for k, v in ps) if ps else "") for ps in cases]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r[0] for r in df.select(strip_api_key("u")).collect()]
    for ps, out in zip(cases, got):
        kept = [(k, v) for k, v in ps if k.lower() != "api_key"]
        want = "https://api.example/m" + ("?" + "&".join(f"{k}={v}" for k, v in kept) if kept else "")
        assert out == want
