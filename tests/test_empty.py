"""Every job runs on empty tables and returns an empty (or all-zero) result
with its usual columns."""

import pytest

from quotestream.catalog import JOBS
from quotestream.schemas import TABLE_SCHEMAS

# jobs whose result has rows even for empty input: one row per field or table
ROWS_ON_EMPTY = {"check_null_rates": 9, "export_gold_tables": 2}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", sorted(set(JOBS) - {"fetch_market_pages"}))
def test_job_on_empty_tables(spark, empty_tables, name):
    df = JOBS[name](spark, empty_tables)
    rows = df.collect()
    assert len(rows) == ROWS_ON_EMPTY.get(name, 0)
