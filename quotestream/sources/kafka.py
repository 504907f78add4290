"""The markets topic: consumer and producer settings, readers and ranges.

The same parse runs whether records come from the Kafka source, from a
bounded offset range replayed in batch, or from Kafka-shaped files.
"""

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TOPIC = "markets.snapshots"

# Producer settings: snappy compression, 16,384-byte batches, 5 ms linger.
PRODUCER_COMPRESSION = "snappy"
PRODUCER_BATCH_BYTES = 16384
PRODUCER_LINGER_MS = 5


@dataclass(frozen=True)
class ConsumerSettings:
    """Where the consumer reads: servers, topic and group are required.

    Construction fails with ``ValueError`` when any of them is missing or
    empty, so a misconfigured job refuses to start before touching data.
    """

    bootstrap_servers: str
    topic: str
    group_id: str
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = False
    max_offsets_per_trigger: int | None = None
    extra: dict = field(default_factory=dict)

    def __post_init__(self):
        for name in ("bootstrap_servers", "topic", "group_id"):
            value = getattr(self, name)
            if value is None or not str(value).strip():
                raise ValueError(f"consumer setting '{name}' is required")
        if self.starting_offsets not in ("earliest", "latest") and not self.starting_offsets.startswith("{"):
            raise ValueError("starting_offsets must be 'earliest', 'latest' or a JSON offset map")

    def source_options(self) -> dict:
        """Options of Spark's Kafka source. Lost offsets are tolerated."""
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "kafka.group.id": self.group_id,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.max_offsets_per_trigger:
            # bounds each micro-batch, so a backlog is worked off in steps
            opts["maxOffsetsPerTrigger"] = str(int(self.max_offsets_per_trigger))
        opts.update(self.extra)
        return opts


def read_topic_stream(spark: SparkSession, settings: ConsumerSettings) -> DataFrame:
    """The topic as a streaming DataFrame of Kafka records."""
    return spark.readStream.format("kafka").options(**settings.source_options()).load()


def producer_options(bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> dict:
    """Options of Spark's Kafka sink with the producer's batching settings."""
    if not bootstrap_servers or not topic:
        raise ValueError("producer needs bootstrap servers and a topic")
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.compression.type": PRODUCER_COMPRESSION,
        "kafka.batch.size": str(PRODUCER_BATCH_BYTES),
        "kafka.linger.ms": str(PRODUCER_LINGER_MS),
    }


def offset_range_options(topic: str, ranges: dict) -> dict:
    """``startingOffsets``/``endingOffsets`` for a bounded batch read.

    ``ranges`` maps partition -> (start, end): start inclusive, end exclusive,
    or 'earliest' / 'latest' for the topic's ends. Kafka encodes earliest as
    -2 and latest as -1.
    """
    start, end = {}, {}
    for p, (lo, hi) in ranges.items():
        start[str(p)] = -2 if lo == "earliest" else int(lo)
        end[str(p)] = -1 if hi == "latest" else int(hi)
    return {
        "assign": json.dumps({topic: sorted(int(p) for p in ranges)}),
        "startingOffsets": json.dumps({topic: start}),
        "endingOffsets": json.dumps({topic: end}),
        "failOnDataLoss": "false",
    }


def read_topic_range(spark: SparkSession, bootstrap_servers: str, topic: str, ranges: dict) -> DataFrame:
    """A bounded offset range of the topic, read from Kafka in one batch."""
    opts = offset_range_options(topic, ranges)
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .options(**opts).load())


def select_offset_range(records: DataFrame, ranges: dict) -> DataFrame:
    """The records of a stored topic copy that lie in per-partition ranges.

    Behaves like ``read_topic_range``: partitions not named are not read
    and offsets missing inside a range are simply absent. The predicates are
    plain comparisons, so they reach the Parquet scan.
    """
    if not ranges:
        return records.where(F.lit(False))
    cond = None
    for p, (lo, hi) in ranges.items():
        c = F.col("partition") == F.lit(int(p))
        if lo != "earliest":
            c = c & (F.col("offset") >= F.lit(int(lo)))
        if hi != "latest":
            c = c & (F.col("offset") < F.lit(int(hi)))
        cond = c if cond is None else (cond | c)
    return records.where(cond)
