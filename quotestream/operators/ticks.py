"""Topic records to typed ticks: parse, validate, classify rejects, stamp.

One transform serves the batch loader and the stream: ``parse_ticks`` keeps
the Kafka lineage (partition, offset, broker time) next to the parsed fields,
and ``valid_ticks`` applies the loader's validity rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestream.functions.json import consumer_schema, is_json, object_field, parse_objects, utf8
from quotestream.functions.time import epoch_ms, utc_parts
from quotestream.schemas import PARSED_TICK_COLUMNS

# Reject reasons in the order they are tested.
REJECT_REASONS = ["malformed", "missing_id", "missing_symbol", "missing_name", "missing_price"]

# Wire field name -> Bronze column name.
FIELD_NAMES = {
    "id": "coin_id",
    "symbol": "symbol",
    "name": "name",
    "current_price": "current_price",
    "market_cap": "market_cap",
    "market_cap_rank": "market_cap_rank",
    "total_volume": "total_volume",
    "price_change_percentage_24h": "price_change_percentage_24h",
    "ingestTimestamp": "ingest_ts_ms",
}


def parse_ticks(messages: DataFrame, fields=None, keep_text: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each topic record's value into Bronze-named tick fields.

    ``messages`` has the Kafka columns ``value``, ``partition``, ``offset`` and
    ``timestamp``; those in ``keep`` stay as they are. Every input row gives one
    output row. The value is parsed
    once: the parse sits under a generator, so later filters on the parsed
    fields cannot be pushed below it and copy the parse.
    """
    wanted = list(FIELD_NAMES) if fields is None else list(fields)
    text, schema = utf8("value"), consumer_schema(wanted)
    rec = F.struct(
        parse_objects(text, schema).alias("j"),
        *([text.alias("payload")] if keep_text else []), *keep,
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        epoch_ms("timestamp").alias("kafka_ts_ms"),
    )
    parsed = messages.select(F.inline(F.array(rec)))
    cols = [object_field("j", schema, w).alias(FIELD_NAMES[w]) for w in FIELD_NAMES if w in wanted]
    extra = ["payload"] if keep_text else []
    return parsed.select(*cols, *extra, *keep, "kafka_partition", "kafka_offset", "kafka_ts_ms")


def non_empty(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(""))


def is_valid_tick() -> Column:
    """The loader's rule: id, symbol and name non-null and non-empty (no
    trimming), price non-null. Zero, negative and NaN prices pass."""
    return (non_empty("coin_id") & non_empty("symbol") & non_empty("name")
            & F.col("current_price").isNotNull())


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the ticks that pass the validity rule."""
    return ticks.where(is_valid_tick())


def parse_valid_ticks(messages: DataFrame) -> DataFrame:
    """Topic records to typed valid ticks with lineage, in Bronze order."""
    return valid_ticks(parse_ticks(messages)).select(*PARSED_TICK_COLUMNS)


def reject_reason(payload: str = "payload") -> Column:
    """First failing check of a parsed record, or null when it is valid.

    ``malformed`` when the value is not valid JSON; only a record whose id
    did not parse can be malformed, so only those are re-checked.
    """
    malformed = F.when(F.col("coin_id").isNull(), ~is_json(F.col(payload))).otherwise(F.lit(False))
    return (F.when(malformed, F.lit("malformed"))
            .when(~non_empty("coin_id"), F.lit("missing_id"))
            .when(~non_empty("symbol"), F.lit("missing_symbol"))
            .when(~non_empty("name"), F.lit("missing_name"))
            .when(F.col("current_price").isNull(), F.lit("missing_price")))


def classify_records(messages: DataFrame) -> DataFrame:
    """Parsed records with their ``reject_reason`` (null when valid)."""
    ticks = parse_ticks(messages, fields=["id", "symbol", "name", "current_price"], keep_text=True)
    return ticks.withColumn("reject_reason", reject_reason())


def with_processing_time(ticks: DataFrame, processing_ts_ms: Column | int | None = None) -> DataFrame:
    """Stamp ticks with processing time (given, else the batch's current time;
    a given clock that is null also falls back to the current time) and the
    UTC year, month, day and hour partitions derived from it."""
    now = F.unix_millis(F.current_timestamp())
    if processing_ts_ms is None:
        clock = now
    elif isinstance(processing_ts_ms, Column):
        clock = F.coalesce(processing_ts_ms, now)
    else:
        clock = F.lit(int(processing_ts_ms)).cast("bigint")
    stamped = ticks.withColumn("processing_ts_ms", clock)
    return stamped.withColumns(utc_parts(F.col("processing_ts_ms")))
