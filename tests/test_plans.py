"""Assertions on physical plans: one JSON parse per record, Python only in
the three jobs that need it, filters and column pruning reaching the scan."""

import pytest

from quotestream.catalog import JOBS
from quotestream.operators.ticks import parse_valid_ticks
from quotestream.sources.kafka import select_offset_range
from quotestream.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PYTHON_JOBS = {"fetch_market_pages", "ewma_volatility", "return_correlation_matrix"}
# jobs that run streams or write tables when called; their plans are checked elsewhere
WRITING_JOBS = {"stream_landed_responses", "publish_snapshot_messages", "stream_bronze_ingest",
                "bronze_batch_counts", "land_raw_messages", "quality_metrics_60s", "stream_latest_prices",
                "stream_prices_hourly", "bronze_incremental_load", "bronze_replay_dedupe", "compact_bronze_files",
                "merge_prices_hourly", "features_incremental_update", "build_prices_hourly",
                "build_features_hourly", "build_top_movers_24h", "export_gold_tables"}


def plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # show whole filter lists
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_topic_values_are_parsed_once(spark, data_root):
    messages = read_table(spark, f"{data_root}/sf0.001", "market_messages")
    p = plan(parse_valid_ticks(messages))
    assert p.count("from_json") == 1


@pytest.mark.parametrize("name", sorted(set(JOBS) - WRITING_JOBS - PYTHON_JOBS))
def test_no_python_evaluation(spark, data_root, name):
    p = plan(JOBS[name](spark, f"{data_root}/sf0.001"))
    assert not any(node in p for node in PYTHON_NODES)


def test_offset_ranges_reach_the_scan(spark, data_root):
    messages = read_table(spark, f"{data_root}/sf0.001", "market_messages")
    p = plan(select_offset_range(messages, {3: (10, 20)}))
    assert "PushedFilters: [IsNotNull(partition), IsNotNull(offset), EqualTo(partition,3)" in p
    assert "GreaterThanOrEqual(offset,10)" in p and "LessThan(offset,20)" in p


def test_scans_read_only_needed_columns(spark, data_root):
    p = plan(JOBS["unlisted_coin_report"](spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<coin_id:string,kafka_ts_ms:bigint>" in p
    p = plan(JOBS["topic_volume_hourly"](spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<key:binary,value:binary,partition:int,timestamp:timestamp>" in p
