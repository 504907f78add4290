"""From a price back to the topic record behind it.

Records are stored in order of partition and offset, with a Bloom filter over
their identities in every row group of the Parquet files. Looking up a batch of
identities then reads only row groups that may hold one of them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestream.functions.json import object_field, parse_objects, utf8
from quotestream.functions.urls import strip_api_key
from quotestream.operators.silver import last_tick_per_hour, message_clock
from quotestream.operators.ticks import parse_ticks, valid_ticks
from quotestream.schemas import MESSAGE_SCHEMA

IDENTITY = ["topic", "partition", "offset"]
RECORD_STORE_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("identity", T.LongType())])
#: Identities that are compared with the Bloom filters; a larger batch touches
#: most row groups anyway and is joined to all of them.
MAX_FILTERED = 256
ROW_GROUP_BYTES = 8 << 20
#: Records of a row group, for the size of its Bloom filter.
ROW_GROUP_RECORDS = 50_000


def _identity() -> Column:
    return F.xxhash64(*IDENTITY)


def store_records(messages: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write each topic record once, ready for ``find_records``."""
    (messages.dropDuplicates(IDENTITY).withColumn("identity", _identity())
     .repartitionByRange(*IDENTITY).sortWithinPartitions(*IDENTITY)
     .write.option("parquet.block.size", int(row_group_bytes)).option("parquet.bloom.filter.enabled#identity", "true")
     .option("parquet.bloom.filter.expected.ndv#identity", ROW_GROUP_RECORDS).parquet(path))


def stored_candidates(spark: SparkSession, path: str, identities: DataFrame) -> DataFrame:
    """The stored records that may be among ``identities``."""
    stored = spark.read.schema(RECORD_STORE_SCHEMA).parquet(path)
    wanted = identities.select(_identity().alias("identity")).distinct().limit(MAX_FILTERED + 1).collect()
    if len(wanted) > MAX_FILTERED:
        return stored
    # single comparisons, since only these are checked against Bloom filters
    return stored.where(reduce(lambda a, b: a | b, [F.col("identity") == r.identity for r in wanted], F.lit(False)))


def find_records(spark: SparkSession, path: str, identities: DataFrame) -> DataFrame:
    """The rows of ``identities`` (topic, partition, offset and any others), each
    with the key, value and timestamp of its record."""
    return identities.join(stored_candidates(spark, path, identities).drop("identity"), IDENTITY)


def extreme_prices(messages: DataFrame) -> DataFrame:
    """Two rows for each coin, its highest and lowest hourly price, with the
    identity of the record that gave it. The earliest of equal hours counts."""
    ticks = message_clock(valid_ticks(parse_ticks(messages, ["id", "symbol", "name", "current_price", "ingestTimestamp"], keep=("topic",))))
    hours = last_tick_per_hour(ticks, {"price": "current_price", "topic": "topic", "partition": "kafka_partition", "offset": "kafka_offset"})
    row = F.struct("ts", "price", *IDENTITY)
    found = hours.groupBy("coin_id").agg(F.max_by(row, F.struct("price", -F.col("h"))).alias("high"), F.min_by(row, F.struct("price", "h")).alias("low"))
    both = F.explode(F.array(*[F.struct(F.lit(e).alias("extreme"), F.col(e).alias("x")) for e in ("high", "low")])).alias("e")
    return found.select("coin_id", both).select("coin_id", "e.extreme", "e.x.*")


def trace_extremes(spark: SparkSession, path: str, extremes: DataFrame) -> DataFrame:
    """``extremes`` with what their records say about the price."""
    schema = T.StructType([T.StructField("last_updated", T.StringType()), T.StructField("high_24h", T.DoubleType()),
                           T.StructField("low_24h", T.DoubleType()), T.StructField("sourceUrl", T.StringType())])
    found = find_records(spark, path, extremes).withColumn("j", parse_objects(utf8("value"), schema))
    last_updated, high, low, url = (object_field("j", schema, name) for name in schema.fieldNames())
    return found.select("coin_id", "extreme", "ts", "price", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                        F.col("timestamp").alias("kafka_ts"), last_updated.alias("last_updated"), high.alias("high_24h"), low.alias("low_24h"),
                        strip_api_key(url).alias("source_url"))
