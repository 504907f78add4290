"""Market snapshots to keyed topic messages.

A landed response with status 200 and a JSON array body gives one message
per object element: the element's 24 API fields typed by the wire schema
(quoted numbers read as numbers, integer fields truncated toward zero,
unknown fields dropped, nulls written explicitly), plus the fetch time and
the source URL with any API key removed. The key is the element's id when
it is a JSON string, so each coin's messages keep their order on one topic
partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestream.functions.json import variant_int, variant_number, variant_string
from quotestream.functions.urls import strip_api_key
from quotestream.operators.responses import coin_elements
from quotestream.schemas import WIRE_FIELDS


def wire_field(e: Column, name: str, dtype: T.DataType) -> Column:
    path = f"$.{name}"
    if isinstance(dtype, T.StringType):
        return F.try_variant_get(e, path, "string").alias(name)
    if isinstance(dtype, T.DoubleType):
        return variant_number(e, path).alias(name)
    if isinstance(dtype, T.IntegerType):
        return variant_int(e, path, "int").alias(name)
    return variant_int(e, path, "bigint").alias(name)


def wire_struct(e: Column, fetched_ts_ms: Column, url: Column) -> Column:
    """The wire tick of one element, as a struct in wire field order."""
    return F.struct(*[wire_field(e, n, t) for n, t in WIRE_FIELDS],
                    fetched_ts_ms.alias("ingestTimestamp"), strip_api_key(url).alias("sourceUrl"))


def to_wire_json(tick: Column) -> Column:
    """Serialise a wire tick, writing null fields explicitly."""
    return F.to_json(tick, {"ignoreNullFields": "false"})


def snapshot_messages(responses: DataFrame, topic: str) -> DataFrame:
    """One keyed message per coin element of each usable response row."""
    e = coin_elements(responses)
    return e.select(
        "poll_id", "page", F.lit(topic).alias("topic"),
        variant_string("e", "$.id").alias("key"),
        to_wire_json(wire_struct(F.col("e"), F.col("fetched_ts_ms"), F.col("url"))).alias("value"))


def record_key(value: Column) -> Column:
    """Key of an already serialised tick: its ``id`` text; null when the JSON
    is malformed or has no id."""
    return F.get_json_object(value, "$.id")
