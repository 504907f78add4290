"""Purged credentials, backfilled prices and the inventory of Bronze."""

import os
import re

import pytest
from pyspark.sql import functions as F

from quotestream.functions.urls import purge_api_keys_bytes
from quotestream.plans import pipelines
from quotestream.sources.sinks import write_bronze
from quotestream.sources.tables import read_table

LEAK = re.compile(rb"""(?i)([?&])api_key=[^&#"\\\s]*""")


def purge_step_by_step(value: bytes) -> bytes:
    while found := LEAK.search(value):
        before, after = value[:found.start()], value[found.end():]
        value = before + (b"?" + after[1:] if found[1] == b"?" and after[:1] == b"&" else after)
    return value


def test_keys_are_purged_as_one_at_a_time_from_the_left(spark):
    # the keys are made up for the test
    pieces = [b"?api_key=K", b"&api_key=k", b"&API_KEY=", b"&page=1", b"#", b"?", b"&", b'"', b"\xff\xc3\xa9", b" x", b"api_key=z"]
    values = [a + b + c + d for a in pieces for b in pieces for c in pieces for d in pieces]
    df = spark.createDataFrame([(bytearray(v),) for v in [*values, b""]], "value binary")
    for row in df.select("value", purge_api_keys_bytes("value").alias("purged")).collect():
        assert bytes(row["purged"]) == purge_step_by_step(bytes(row["value"])), bytes(row["value"])


def test_backfill_keeps_topic_rows_and_fills_only_gaps(spark, data_root):
    rows = pipelines.backfill_prices_from_responses_job(spark, f"{data_root}/odd").cache()
    assert rows.groupBy("coin_id", "ts").count().where("count > 1").isEmpty()
    assert {r[0] for r in rows.select("source").distinct().collect()} == {"topic", "response"}
    assert rows.where("source = 'response' AND (market_cap <> floor(market_cap) OR price IS NULL)").isEmpty()


@pytest.fixture
def awkward_bronze(spark, data_root):
    """A few rows of coins whose ids need escaping in a path or look like numbers."""
    rows = read_table(spark, f"{data_root}/odd", "bronze_ticks").limit(40).checkpoint()
    return rows.withColumn("coin_id", F.element_at(F.array(*map(F.lit, ["a:b", "007", "c+d %"])),
                                                   F.pmod("kafka_offset", F.lit(3)).cast("int") + 1)).checkpoint()


def test_small_rows_in_many_directories_are_written_by_several_tasks(spark, awkward_bronze, tmp_path):
    path = str(tmp_path / "bronze")
    write_bronze(awkward_bronze.withColumn("hour", F.pmod("kafka_offset", F.lit(24)).cast("int")), path)
    tasks = {re.match(r"part-(\d+)", f)[1] for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    assert len(tasks) > 1
