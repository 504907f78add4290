"""Intermediate tables in the session's shared checkpoint folder."""

from pyspark.sql import DataFrame

from quotestream.sources.workspace import new_work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back: its lineage ends
    there, and a lost executor costs only what it had not yet written."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
