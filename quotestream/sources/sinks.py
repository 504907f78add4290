"""Parquet sinks: Bronze, Silver and Gold tables and their compact exports."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.schemas import (BRONZE_COLUMNS, BRONZE_PARTITIONS, BRONZE_SCHEMA, SILVER_COLUMNS,
                                 SILVER_SCHEMA)

DEFAULT_MAX_RECORDS_PER_FILE = 100_000


def by_directory(ticks: DataFrame, partition_cols: list[str], max_records_per_file: int) -> DataFrame:
    """Rows dealt to tasks by the directory they are written to.

    Most directories hold few rows, so writing takes time for each file rather
    than for each row: the number of tasks is explicit, as adaptive execution
    would join them by size until a few write all files. A directory with more
    rows than a file holds is cut into as many parts as it needs files, one to a
    task; to find these few directories, the rows of each are counted first.
    """
    n, most = int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(max_records_per_file)
    large = ticks.groupBy(*partition_cols).agg(F.ceil(F.count(F.lit(1)) / most).alias("files")).where("files > 1")
    part = F.pmod("kafka_offset", "files")  # null in all other directories
    return ticks.join(F.broadcast(large), partition_cols, "left").repartition(n, *partition_cols, part).select(*ticks.columns)


def write_bronze(ticks: DataFrame, path: str, mode: str = "append",
                 max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
                 partition_cols: list[str] | None = None, compression: str = "snappy") -> None:
    """Write typed ticks partitioned by UTC year, month, day, hour and coin.
    Each directory is written by one task, or by several if it is large, and
    ``maxRecordsPerFile`` caps every file."""
    cols = partition_cols or BRONZE_PARTITIONS
    (by_directory(ticks, cols, max_records_per_file).sortWithinPartitions(*cols)
     .write.mode(mode).partitionBy(*cols)
     .option("maxRecordsPerFile", int(max_records_per_file))
     .option("compression", compression)
     .parquet(path))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table this package writes, under its declared schema; a table
    that nothing has been written to yet reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read a Bronze table back with its schema, so partition values such as
    coin id '007' stay text. Its hours are named to Spark, which then lists the
    coins of all of them in one job instead of one job for each hour."""
    hours = "/".join(f"{c}=*" for c in BRONZE_PARTITIONS[:-1])
    try:
        table = spark.read.schema(BRONZE_SCHEMA).option("basePath", path).parquet(f"{path}/{hours}")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        table = read_or_empty(spark, path, BRONZE_SCHEMA)  # new, or partitioned otherwise
    return table.select(*BRONZE_COLUMNS)


def write_silver(silver: DataFrame, path: str,
                 max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE) -> None:
    """Overwrite the Silver table partitioned by coin: one file per coin up to
    the file cap, rows ordered by hour."""
    (silver.select(*SILVER_COLUMNS)
     .repartition("coin_id").sortWithinPartitions("coin_id", "ts")
     .write.mode("overwrite").partitionBy("coin_id")
     .option("maxRecordsPerFile", int(max_records_per_file))
     .parquet(path))


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)
