"""Landed responses to topic messages, continuously.

The sink is Spark's Kafka writer with the producer's batching settings; each
micro-batch is delivered at least once, keyed by coin id. Where no broker is
configured the same records are appended to a Parquet folder in Kafka's
shape (with poll and page lineage), through the file sink, which commits
each batch exactly once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.operators.snapshots import snapshot_messages
from quotestream.sources.kafka import DEFAULT_TOPIC, producer_options
from quotestream.streaming.runner import start

PRODUCER_CHECKPOINT_INTERVAL = "30 seconds"


def start_publish(responses: DataFrame, checkpoint: str, topic: str = DEFAULT_TOPIC,
                  bootstrap_servers: str | None = None, files_path: str | None = None,
                  available_now: bool = False, processing_time: str = PRODUCER_CHECKPOINT_INTERVAL):
    """Publish keyed messages from a stream of landed responses."""
    messages = snapshot_messages(responses, topic)
    if bootstrap_servers:
        opts = producer_options(bootstrap_servers, topic)
        writer = (messages.select(F.col("key").cast("binary").alias("key"),
                                  F.col("value").cast("binary").alias("value"))
                  .writeStream.format("kafka").options(**opts))
    else:
        if not files_path:
            raise ValueError("either bootstrap_servers or files_path is required")
        writer = messages.writeStream.format("parquet").option("path", files_path).outputMode("append")
    return start(writer, checkpoint, available_now, processing_time)
