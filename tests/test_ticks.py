"""Parsing, validation, reject reasons and time partitions of topic records."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from quotestream.operators.ticks import classify_records, parse_ticks, parse_valid_ticks, with_processing_time
from quotestream.schemas import MESSAGE_SCHEMA
from quotestream.sources.kafka import ConsumerSettings, offset_range_options, select_offset_range


def messages(spark, values):
    """Kafka-shaped records holding the given value texts (made up for tests)."""
    ts = dt.datetime(2025, 6, 2, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)
    rows = [(None, None if v is None else v.encode("utf-8"), "markets.snapshots", 0, i, ts)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


# a made-up coin; every field has a value of its own
FULL = {"id": "quartzite", "symbol": "qtz", "name": "Quartzite", "current_price": 0.375,
        "market_cap": 91_000_002, "market_cap_rank": 412, "total_volume": 77_123,
        "price_change_percentage_24h": -11.25, "unknown_field": [1, {"a": None}], "ingestTimestamp": 1748865599001}


def test_full_tick_decodes_with_types_and_lineage(spark):
    row = parse_valid_ticks(messages(spark, [json.dumps(FULL)])).collect()[0]
    assert (row.coin_id, row.symbol, row.name) == (FULL["id"], FULL["symbol"], FULL["name"])
    for column, field in (("current_price", "current_price"), ("market_cap", "market_cap"),
                          ("market_cap_rank", "market_cap_rank"), ("total_volume", "total_volume"),
                          ("price_change_percentage_24h", "price_change_percentage_24h"), ("ingest_ts_ms", "ingestTimestamp")):
        assert row[column] == FULL[field]
    assert (row.kafka_partition, row.kafka_offset) == (0, 0)
    # broker time in epoch milliseconds, truncated
    assert row.kafka_ts_ms == 1748865600123


def test_only_one_complete_object_with_typed_fields_counts(spark):
    whole = json.dumps(FULL)
    # all made up: trailing text, two objects, wrong types, a quoted NaN, repeated names
    values = [whole + " xyz", whole + "," + whole, whole + "]", json.dumps({**FULL, "id": 123}), json.dumps({**FULL, "name": {"en": "Q"}}),
              json.dumps({**FULL, "current_price": "NaN"}), '{"x": 1, "x": 2}', "", whole + " "]
    rows = classify_records(messages(spark, values)).orderBy("kafka_offset").collect()
    assert [r.reject_reason for r in rows] == ["malformed", "malformed", "malformed", "missing_id", "missing_name",
                                               "missing_price", "missing_id", "malformed", None]


def test_missing_null_and_mistyped_fields_are_null(spark):
    values = [
        json.dumps({"id": "dogecoin", "symbol": "doge", "current_price": None, "market_cap_rank": 10}),
        json.dumps({"id": "x", "symbol": "x", "name": "X", "current_price": "1.5", "market_cap": 12.7,
                    "unknown": {"deep": [1, 2]}}),
        "{\"id\": \"cut-off",  # a record cut off mid-text, made up for the test
    ]
    rows = parse_ticks(messages(spark, values)).orderBy("kafka_offset").collect()
    assert rows[0].name is None and rows[0].current_price is None and rows[0].market_cap_rank == 10
    assert rows[1].current_price is None and rows[1].market_cap == 12.7
    assert all(getattr(rows[2], c) is None for c in ("coin_id", "symbol", "name", "current_price"))


def test_validity_rule_keeps_blank_names_and_odd_prices(spark):
    base = {"id": "c", "symbol": "s", "name": "N", "current_price": 1.0}
    values = [json.dumps({**base, "name": " "}), json.dumps({**base, "current_price": 0}),
              json.dumps({**base, "current_price": -1}), json.dumps({**base, "id": ""}),
              json.dumps({**base, "symbol": None}), json.dumps({k: v for k, v in base.items() if k != "name"}),
              json.dumps({**base, "current_price": None})]
    kept = parse_valid_ticks(messages(spark, values)).select("kafka_offset").collect()
    assert sorted(r[0] for r in kept) == [0, 1, 2]


def test_processing_partitions_are_utc_in_any_session_zone(spark):
    df = spark.createDataFrame([(1704067199999,), (1704067200000,), (None,)], "t long")
    rows = with_processing_time(df, F.col("t")).orderBy("t").collect()
    assert [(r.year, r.month, r.day, r.hour) for r in rows if r.t] == [(2023, 12, 31, 23), (2024, 1, 1, 0)]
    missing = [r for r in rows if r.t is None][0]  # falls back to the current time
    assert missing.processing_ts_ms is not None and missing.year >= 2024


def test_consumer_settings_refuse_missing_values():
    ConsumerSettings("broker:9092", "markets.snapshots", "bronze")
    for bad in [("", "t", "g"), ("b", None, "g"), ("b", "t", "  ")]:
        with pytest.raises(ValueError):
            ConsumerSettings(*bad)


def test_offset_ranges(spark):
    values = [json.dumps({"id": str(i)}) for i in range(10)]
    m = messages(spark, values)
    got = select_offset_range(m, {0: (3, 6)}).select("offset").collect()
    assert sorted(r[0] for r in got) == [3, 4, 5]
    assert select_offset_range(m, {0: ("earliest", "latest")}).count() == 10
    assert select_offset_range(m, {1: ("earliest", "latest")}).count() == 0
    opts = offset_range_options("markets.snapshots", {0: ("earliest", 7)})
    assert json.loads(opts["startingOffsets"]) == {"markets.snapshots": {"0": -2}}
    assert json.loads(opts["endingOffsets"]) == {"markets.snapshots": {"0": 7}}


def test_kafka_source_and_sink_options():
    from quotestream.sources.kafka import producer_options
    s = ConsumerSettings("broker:9092", "markets.snapshots", "bronze", starting_offsets="earliest",
                         max_offsets_per_trigger=50_000)
    opts = s.source_options()
    assert opts["subscribe"] == "markets.snapshots" and opts["kafka.group.id"] == "bronze"
    assert opts["startingOffsets"] == "earliest" and opts["failOnDataLoss"] == "false"
    assert opts["maxOffsetsPerTrigger"] == "50000"
    assert not any(k.startswith("kafka.auto.offset") or k == "kafka.enable.auto.commit" for k in opts)
    p = producer_options("broker:9092")
    assert (p["kafka.compression.type"], p["kafka.batch.size"], p["kafka.linger.ms"]) == ("snappy", "16384", "5")
    assert p["topic"] == "markets.snapshots"
    with pytest.raises(ValueError):
        ConsumerSettings("b", "t", "g", starting_offsets="yesterday")
