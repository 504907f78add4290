"""Topic records into Bronze exactly once, however late a copy arrives.

Most redelivered records follow the first copy closely. The stream remembers
which records arrived within the last hour, on the clock of arrival: on that
clock no record is ever late, so none is lost, and what is remembered stays
bounded. A copy that comes later belongs to a record with an old broker time. Such
records are looked up in the identities that earlier batches have loaded, of
which only the days that occur in the batch are read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.functions.time import MS_PER_DAY, floor_div
from quotestream.operators.ticks import parse_ticks, valid_ticks, with_processing_time
from quotestream.schemas import BRONZE_COLUMNS, IDENTITY_SCHEMA
from quotestream.sources.sinks import DEFAULT_MAX_RECORDS_PER_FILE, read_or_empty
from quotestream.streaming.bronze import dealt_out, write_bronze_batch
from quotestream.streaming.runner import start

IDENTITY = ["topic", "kafka_partition", "kafka_offset"]
REMEMBERED_MINUTES = 60


def unique_stream(records: DataFrame, minutes: int = REMEMBERED_MINUTES) -> DataFrame:
    """Valid, stamped ticks without the copies that arrive within ``minutes``."""
    ticks = with_processing_time(valid_ticks(parse_ticks(dealt_out(records), keep=("topic",))))
    return (ticks.withColumn("arrived", F.current_timestamp()).withWatermark("arrived", f"{int(minutes)} minutes")
            .dropDuplicatesWithinWatermark(IDENTITY).drop("arrived"))


def write_unique_batch(spark: SparkSession, path: str, identities: str, minutes: int = REMEMBERED_MINUTES,
                       max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE):
    """``foreachBatch``: append the records that no earlier batch has loaded,
    then their identities. Both writes replace what an earlier try of the same
    batch left, and only earlier batches are looked up, so a replay adds nothing."""
    write_ticks = write_bronze_batch(path, max_records_per_file)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("kafka_day", floor_div("kafka_ts_ms", MS_PER_DAY)).persist()
        try:
            # half of the time remembered is left for clocks that differ
            old = F.col("kafka_ts_ms") < F.col("processing_ts_ms") - minutes * 30_000
            days = [r.kafka_day for r in batch.where(old).select("kafka_day").distinct().collect()]
            loaded = read_or_empty(spark, identities, IDENTITY_SCHEMA).where(F.col("kafka_day").isin(days) & (F.col("batch_id") < batch_id))
            fresh = batch.join(loaded.select(*IDENTITY), IDENTITY, "left_anti")
            write_ticks(fresh.select(*BRONZE_COLUMNS), batch_id)
            (fresh.select(*IDENTITY, "kafka_day", F.lit(int(batch_id)).cast("bigint").alias("batch_id"))
             .repartition("kafka_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("kafka_day", "batch_id").parquet(identities))
        finally:
            batch.unpersist()

    return write


def start_unique_ingest(records: DataFrame, path: str, identities: str, checkpoint: str, available_now: bool = False,
                        processing_time: str = "10 seconds", minutes: int = REMEMBERED_MINUTES):
    """Start the load of Bronze from a streaming topic DataFrame, each record once."""
    write = write_unique_batch(records.sparkSession, path, identities, minutes)
    return start(unique_stream(records, minutes).writeStream.outputMode("append").foreachBatch(write), checkpoint, available_now, processing_time)
