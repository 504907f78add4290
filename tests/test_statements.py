"""Every job with a DuckDB statement returns exactly the statement's rows, on
the regular tables and on the small tables with nulls, copies and repeated
keys."""

import pytest

from quotestream.catalog import JOBS, STATEMENTS
from tests.helpers import assert_same_rows, duck

DATASETS = ["sf0.01", "odd"]
# Jobs that write the hour-by-coin Bronze layout (thousands of directories)
# run on the odd tables only, which carry the replayed copies they handle.
LAYOUT_JOBS = {"bronze_replay_dedupe", "compact_bronze_files"}


# DuckDB result type -> Spark type of the same values
DUCK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
              "BOOLEAN": "boolean", "DATE": "date", "TIMESTAMP": "timestamp_ntz",
              "TIMESTAMP WITH TIME ZONE": "timestamp", "BLOB": "binary", "VARCHAR[]": "array<string>"}


@pytest.fixture(scope="module")
def utc_spark(spark):
    # instants are compared in UTC; computed hour and day values never
    # depend on the session zone (checked separately in the tick tests)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(utc_spark, data_root, dataset, name):
    if name in LAYOUT_JOBS and dataset != "odd":
        pytest.skip("layout job: checked on the odd tables")
    tables = f"{data_root}/{dataset}"
    df = JOBS[name](utc_spark, tables)
    rel = duck(tables).sql(STATEMENTS[name])
    assert df.columns == rel.columns
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        DUCK_TYPES.get(str(t), str(t)) for t in rel.types]
    assert_same_rows([tuple(r) for r in df.collect()], rel.fetchall())
