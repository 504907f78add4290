"""Landing streams: response files copied into a table, and every topic
record stored unparsed."""

from pyspark.sql import DataFrame

from quotestream.operators.bronze import raw_records
from quotestream.streaming.runner import start


def start_copy(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False,
               processing_time: str = "10 seconds"):
    """Append a stream to a Parquet folder through the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("path", path).outputMode("append")
    return start(writer, checkpoint, available_now, processing_time)


def start_raw_landing(records: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Store every topic record unparsed, malformed ones included, with its
    lineage and load time. By default reads everything available, then stops."""
    return start_copy(raw_records(records), path, checkpoint, available_now)
