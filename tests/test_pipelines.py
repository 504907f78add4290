"""Streams and table maintenance: restarts, replays, file limits, idempotent
reruns and compaction layout."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from quotestream.operators.features import features_hourly, public_features
from quotestream.plans import gold, incremental as inc, pipelines
from quotestream.sources.sinks import read_bronze
from quotestream.sources.tables import read_table
from tests.helpers import assert_same_rows


def _land(df, folder, name):
    """Land a small DataFrame as one Parquet file directly in ``folder``."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    os.makedirs(folder, exist_ok=True)
    rows = df.collect() if hasattr(df, "collect") else df[0]
    schema = df.schema if hasattr(df, "schema") else df[1]
    table = pa.Table.from_pylist([r.asDict() for r in rows], schema=_arrow_schema(schema))
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _arrow_schema(schema):
    import pyarrow as pa
    kinds = {"BinaryType": pa.binary(), "StringType": pa.string(), "IntegerType": pa.int32(),
             "LongType": pa.int64(), "TimestampType": pa.timestamp("us", tz="UTC"), "DoubleType": pa.float64()}
    return pa.schema([(f.name, kinds[type(f.dataType).__name__]) for f in schema.fields])


def test_incremental_load_twice_appends_once(spark, data_root, tmp_path):
    target = str(tmp_path / "bronze")
    first = pipelines.bronze_incremental_load_job(spark, f"{data_root}/sf0.001", target)
    n = first.count()
    assert n > 0
    again = pipelines.bronze_incremental_load_job(spark, f"{data_root}/sf0.001", target)
    assert again.count() == 0 and read_bronze(spark, target).count() == n


def test_silver_merge_is_idempotent(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    path = str(tmp_path / "silver")
    inc.build_mergeable_silver(read_table(spark, tables, "bronze_ticks"), path)
    fresh = inc.message_candidates(read_table(spark, tables, "market_messages"))
    inc.upsert_silver(spark, path, fresh)
    once = inc.public_silver_table(spark, path).collect()
    changed = inc.upsert_silver(spark, path, fresh)
    assert changed.count() == 0
    assert_same_rows(inc.public_silver_table(spark, path).collect(), once)


def test_gold_export_reads_back_equal(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    report = {r.table_name: r for r in gold.export_gold_tables_job(spark, tables, 2, str(tmp_path)).collect()}
    features = gold.gold_features_query(spark, tables)
    back = spark.read.parquet(str(tmp_path / "features_hourly"))
    assert back.columns == features.columns
    assert_same_rows(back.collect(), features.collect())
    assert report["features_hourly"].row_count == features.count() and report["features_hourly"].files <= 2
    assert report["top_movers_24h"].row_count == gold.gold_top_movers_query(spark, tables).count()


def test_incremental_features_equal_full_rebuild(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    silver, features = str(tmp_path / "silver"), str(tmp_path / "features")
    inc.build_mergeable_silver(read_table(spark, tables, "bronze_ticks"), silver)
    inc.build_features_table(spark, silver, features)
    changed = inc.upsert_silver(spark, silver, inc.message_candidates(read_table(spark, tables, "market_messages")))
    inc.refresh_features(spark, silver, features, changed)
    full = public_features(features_hourly(inc.read_mergeable(spark, silver)))
    assert_same_rows(inc.read_features(spark, features).collect(), full.collect())


def test_churn_of_a_single_hour_is_empty(spark, data_root):
    from quotestream.operators.market import listing_churn_hourly
    bronze = spark.read.parquet(f"{data_root}/sf0.001/bronze_ticks.parquet")
    one = bronze.withColumn("ingest_ts_ms", F.lit(1748865600123))
    assert listing_churn_hourly(one).count() == 0
    # a clock in nanoseconds must not stop the job
    assert listing_churn_hourly(bronze.withColumn("ingest_ts_ms", F.col("ingest_ts_ms") * 1000000)).count() >= 0
