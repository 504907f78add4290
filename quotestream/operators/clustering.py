"""Bronze in few large files that filters on time or on coin can skip.

Rows are laid out along a Z-order curve of processing hour and coin id: the bits of
a row's place in time and of its place in the alphabet take turns, so a file covers
a short stretch of both. Places are shares of the rows, not of the range of values,
so a busy hour or a hot coin gets as many files as it fills.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestream.functions.time import hour_index
from quotestream.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA

#: Bits of each place, which allows for 4 ** 10 cells.
PLACE_BITS = 10
#: Planned files for each full one: range partitions differ in size, and none may exceed a file.
SPARE_FILES = 1.3


def _places(rows: DataFrame, value: str, place: str) -> DataFrame:
    """(value, place): the share of rows before each value, in 2 ** PLACE_BITS
    steps. There is one row for each hour or coin."""
    counts = rows.groupBy(value).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return counts.select(value, F.floor(before * (1 << PLACE_BITS) / F.sum("n").over(Window.partitionBy())).alias(place))


def _interleaved(a: str, b: str) -> Column:
    """The bits of two places, taking turns from the highest down."""
    bits = [F.shiftleft(F.shiftright(c, i).bitwiseAND(1), 2 * i + high) for i in range(PLACE_BITS) for high, c in ((1, a), (0, b))]
    return sum(bits[1:], bits[0])


def cluster_table(bronze: DataFrame, target_path: str, max_rows: int = 100_000) -> None:
    """Write ``bronze`` in the clustered layout to a new location, with at most
    ``max_rows`` rows in a file. Readers of the old table are not disturbed."""
    rows = bronze.select(*BRONZE_COLUMNS).withColumn("h", hour_index("processing_ts_ms"))
    n_files = max(1, round(SPARE_FILES * rows.count() / max_rows))
    placed = (rows.join(_places(rows, "h", "time_place"), "h").join(_places(rows, "coin_id", "coin_place"), "coin_id")
              .withColumn("cell", _interleaved("time_place", "coin_place")))
    # within a cell, time and offset let a large one be cut anywhere
    (placed.repartitionByRange(n_files, "cell", "processing_ts_ms", "kafka_partition", "kafka_offset")
     .sortWithinPartitions("coin_id", "processing_ts_ms").select(*BRONZE_COLUMNS)
     .write.option("maxRecordsPerFile", int(max_rows)).parquet(target_path))


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """The clustered table, with the file that holds each row as ``data_file``."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(path).select("*", F.col("_metadata.file_name").alias("data_file"))
