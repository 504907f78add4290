"""Read the pipeline's stored tables under their declared schemas."""

import os

from pyspark.sql import DataFrame, SparkSession

from quotestream.schemas import TABLE_SCHEMAS
from quotestream.sources.files import stream_files


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table: ``<dir>/<name>.parquet``, or ``<dir>/<name>``."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    if tables_dir.startswith(("/", "file:")) and not os.path.exists(path.replace("file:", "")):
        alt = os.path.join(tables_dir, name)
        if os.path.exists(alt.replace("file:", "")):
            return alt
    return path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the pipeline's tables with its schema given explicitly."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one of the pipeline's stored tables as a file stream."""
    return stream_files(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name],
                        max_files_per_trigger=max_files_per_trigger)
