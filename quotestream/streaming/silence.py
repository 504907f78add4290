"""Alerts for coins that stop arriving on the topic.

For each coin the stream keeps the spans of broker time in which it arrived
without a longer break than the limit. The gaps between spans, and the time since
the last one, are its silences. A late record joins or extends spans, whatever
order records come in, so the result is that of all records at once. Each
micro-batch compares the silences before and after it and logs the difference: an
alert is raised when its silence first shows, while the coin is still silent, and
never again; it ends when the coin is back, or is withdrawn when a late record
fills the gap. The table has one row for each silence, not for each record.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestream.functions.json import utf8
from quotestream.functions.time import floor_div
from quotestream.schemas import ACTIVITY_SCHEMA, ALERT_SCHEMA
from quotestream.sources.sinks import read_or_empty
from quotestream.streaming.runner import start
from quotestream.streaming.slots import SlotTable

DEFAULT_LIMIT_MINUTES = 60
MINUTE_US = 60_000_000


def activity(records: DataFrame, limit_us: int) -> DataFrame:
    """First and last arrival of each coin within stretches as long as the
    limit, which no break in them can exceed. Records without a key have a row
    too: they tell how far the topic has come."""
    at = F.unix_micros("timestamp")
    return (records.select(utf8("key").alias("coin_id"), at.alias("us")).groupBy("coin_id", floor_div("us", limit_us))
            .agg(F.min("us").alias("first_us"), F.max("us").alias("last_us")).select(*ACTIVITY_SCHEMA.fieldNames()))


def merge_spans(spans: DataFrame, limit_us: int) -> DataFrame:
    """Spans of one coin joined where the break between them is within the limit."""
    by_coin = Window.partitionBy("coin_id").orderBy("first_us", "last_us")
    reached = F.max("last_us").over(by_coin.rowsBetween(Window.unboundedPreceding, -1))
    starts = (F.col("first_us") - reached > limit_us).cast("int")
    return (spans.withColumn("new", F.coalesce(starts, F.lit(0))).withColumn("span", F.sum("new").over(by_coin))
            .groupBy("coin_id", "span").agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us")))


def silences(spans: DataFrame, limit_us: int) -> DataFrame:
    """Every silence longer than the limit, up to the topic's latest record."""
    latest = spans.agg(F.max("last_us").alias("latest_us"))  # one row
    resumed = F.lead("first_us").over(Window.partitionBy("coin_id").orderBy("first_us"))
    gaps = (spans.withColumn("resumed_us", resumed).where("coin_id IS NOT NULL").join(F.broadcast(latest))
            .withColumn("silent_us", F.coalesce("resumed_us", "latest_us") - F.col("last_us")).where(F.col("silent_us") > limit_us))

    def time(us: Column) -> Column:
        return F.timestamp_micros(us)

    return gaps.select("coin_id", time(F.col("last_us")).alias("last_seen"), time(F.col("last_us") + limit_us).alias("alert_ts"),
                       time(F.col("resumed_us")).alias("resumed"), floor_div("silent_us", 1000).alias("silent_ms"))


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Alerts raised, ended by the coin's return or withdrawn between two states."""
    key = ["coin_id", "last_seen"]
    states = before.select(*key, F.struct("resumed").alias("old")).join(after.select(*key, F.struct("resumed").alias("new")), key, "full")
    event = (F.when(F.col("old").isNull(), F.lit("raised")).when(F.col("new").isNull(), F.lit("withdrawn"))
             .when(F.col("old.resumed").isNull() & F.col("new.resumed").isNotNull(), F.lit("resumed")))
    return states.select(*key, event.alias("event")).where("event IS NOT NULL")


def write_silence_batch(spark: SparkSession, path: str, alerts_path: str, limit_minutes: int = DEFAULT_LIMIT_MINUTES):
    """``foreachBatch``: bring the coins' spans up to date and log what changed
    about alerts. A replayed batch rewrites both as they were."""
    table, limit_us = SlotTable(spark, path, ACTIVITY_SCHEMA), int(limit_minutes * MINUTE_US)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        after = table.replace(batch_id, lambda old: merge_spans(old.union(activity(batch, limit_us)), limit_us))
        changes = alert_changes(silences(table.read(below=batch_id), limit_us), silences(after, limit_us))
        changes.coalesce(1).write.mode("overwrite").parquet(f"{alerts_path}/batch_id={int(batch_id)}")

    return write


def start_silence_alerts(records: DataFrame, path: str, alerts_path: str, checkpoint: str, limit_minutes: int = DEFAULT_LIMIT_MINUTES,
                         available_now: bool = False, processing_time: str = "60 seconds"):
    """Watch a stream of topic records for coins that fall silent."""
    write = write_silence_batch(records.sparkSession, path, alerts_path, limit_minutes)
    return start(records.select("key", "timestamp").writeStream.foreachBatch(write), checkpoint, available_now, processing_time)


def read_silences(spark: SparkSession, path: str, limit_minutes: int = DEFAULT_LIMIT_MINUTES) -> DataFrame:
    """All silences so far, with the time at which the coin came back, if it did."""
    return silences(SlotTable(spark, path, ACTIVITY_SCHEMA).read(), int(limit_minutes * MINUTE_US))


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The log of alerts: raised, resumed or withdrawn, with the batch."""
    return read_or_empty(spark, path, ALERT_SCHEMA)
