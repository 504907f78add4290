"""API responses against the topic: what was fetched but never arrived, and
prices that stored responses can still supply."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestream.functions.json import variant_int, variant_number, variant_string
from quotestream.functions.time import hour_index, hour_start
from quotestream.operators.responses import coin_elements
from quotestream.operators.silver import last_tick_per_hour, message_clock, original_ticks
from quotestream.operators.ticks import non_empty, parse_ticks

BACKFILLED_COLUMNS = ["coin_id", "ts", "price", "market_cap", "volume", "source"]


def source_topic_reconciliation(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Per hour, how many coins the API returned and how many reached the
    topic, with those on one side only. Each coin counts once an hour; copies
    go before the shuffle."""
    fetched = coin_elements(responses).select(
        hour_index("fetched_ts_ms").alias("h"), variant_string("e", "$.id").alias("coin_id"), F.lit(True).alias("fetched"))
    published = message_clock(parse_ticks(messages, fields=["id", "ingestTimestamp"])).select(
        hour_index("t_ms").alias("h"), "coin_id", F.lit(False).alias("fetched"))
    coins = (fetched.unionByName(published).where(non_empty("coin_id")).groupBy("h", "coin_id")
             .agg(F.max("fetched").alias("f"), F.max(~F.col("fetched")).alias("p")))
    hours = coins.groupBy("h").agg(
        F.count_if("f").alias("fetched"), F.count_if("p").alias("published"),
        F.count_if(F.col("f") & ~F.col("p")).alias("lost"), F.count_if(F.col("p") & ~F.col("f")).alias("unsourced"))
    # one row per hour is left, so a single window is small
    topic_hour, every = F.when(F.col("published") > 0, F.col("h")), Window.partitionBy()
    inside = F.col("h").between(F.min(topic_hour).over(every), F.max(topic_hour).over(every))
    return hours.select(hour_start("h").alias("ts"), "fetched", "published", "lost", "unsourced",
                        F.coalesce(inside, F.lit(False)).alias("in_topic_span"))


def topic_prices(bronze: DataFrame) -> DataFrame:
    """Silver rows of Bronze ticks with the hour index ``h``, replayed copies left out first."""
    values = {"price": "current_price", "market_cap": "market_cap", "volume": "total_volume"}
    return last_tick_per_hour(original_ticks(bronze, "coin_id", *values.values()), values)


def response_prices(responses: DataFrame) -> DataFrame:
    """Per coin and hour of fetching, the last price that responses carry, with
    market cap and volume cut to whole numbers."""
    def whole(field: str):
        # what exceeds a long is whole already
        return F.coalesce(variant_int("e", field).cast("double"), variant_number("e", field))

    quotes = coin_elements(responses).select(
        variant_string("e", "$.id").alias("coin_id"), variant_string("e", "$.symbol").alias("symbol"),
        variant_string("e", "$.name").alias("name"), variant_number("e", "$.current_price").alias("price"),
        whole("$.market_cap").alias("market_cap"), whole("$.total_volume").alias("volume"),
        "fetched_ts_ms", "poll_id", "page", "element_index")
    usable = quotes.where(non_empty("coin_id") & non_empty("symbol") & non_empty("name") & F.col("price").isNotNull())
    values = ["price", "market_cap", "volume"]
    last = F.max_by(F.struct(*values), F.struct("fetched_ts_ms", "poll_id", "page", "element_index", *values))
    return (usable.groupBy("coin_id", hour_index("fetched_ts_ms").alias("h")).agg(last.alias("last"))
            .select("coin_id", hour_start("h").alias("ts"), "last.*"))


def fill_from_responses(silver: DataFrame, responses: DataFrame) -> DataFrame:
    """Coin-hours that responses know and ``silver`` lacks."""
    return response_prices(responses).join(silver.select("coin_id", "ts"), ["coin_id", "ts"], "left_anti")
