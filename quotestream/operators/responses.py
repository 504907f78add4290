"""Landed API responses: choosing usable pages, auditing fetches and
profiling the coin elements they carry.

Bodies are read as ``VARIANT`` so that each field's JSON type (missing,
null, string, integer, number) can be inspected, and quoted numbers read as
numbers, without a hand-written parser.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestream.functions.json import (NUMBER, is_number_type, json_array, variant_number, variant_string,
                                        variant_type)
from quotestream.functions.time import day_date, day_index

NUMERIC_PROFILE_FIELDS = [
    "current_price", "market_cap", "market_cap_rank", "total_volume", "high_24h", "low_24h",
    "price_change_percentage_24h", "circulating_supply", "total_supply", "max_supply",
]
# Fields profiled, in the API's order.
PROFILE_FIELDS = [
    "id", "symbol", "name", "current_price", "market_cap", "market_cap_rank", "total_volume",
    "high_24h", "low_24h", "price_change_percentage_24h", "circulating_supply", "total_supply",
    "max_supply", "last_updated",
]


def with_usability(responses: DataFrame) -> DataFrame:
    """Responses with ``elements`` (array<variant>) in place of the body,
    ``usable`` (status 200 with a JSON array as body), ``n_elements`` and
    ``copy_id``, a hash that verbatim copies of a row share.

    Each body is parsed once: the parse sits under a generator, so no filter
    or column above it can copy it. An element may repeat a field name.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    row = F.struct(*[c for c in responses.columns if c != "body"], F.xxhash64(*responses.columns).alias("copy_id"),
                   F.when(F.col("status") == 200, json_array("body")).alias("elements"))
    return responses.select(F.inline(F.array(row))).withColumns(
        {"usable": F.col("elements").isNotNull(), "n_elements": F.when(F.col("elements").isNotNull(), F.size("elements")).cast("int")})


def latest_response_per_page(responses: DataFrame) -> DataFrame:
    """One response per (poll_id, page): the latest usable one, else the latest."""
    r = with_usability(responses)
    chosen = r.groupBy("poll_id", "page").agg(F.max_by(
        F.struct("fetched_ts_ms", "status", "attempts", "usable", "n_elements"),
        F.struct("usable", "fetched_ts_ms")).alias("c"))
    return chosen.select("poll_id", "page", "c.fetched_ts_ms", "c.status", "c.attempts", "c.usable", "c.n_elements")


def poll_completeness(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per planned request: answered, chosen status, elements, and full page."""
    chosen = latest_response_per_page(responses).select(
        "poll_id", "page", "status", "usable", "n_elements", F.lit(True).alias("responded"))
    joined = requests.select("request_id", "poll_id", "page", "per_page").join(
        chosen, ["poll_id", "page"], "left")
    return joined.select(
        "request_id", "poll_id", "page", "per_page",
        F.coalesce("responded", F.lit(False)).alias("responded"), "status", "n_elements",
        F.coalesce(F.col("usable") & (F.col("n_elements") == F.col("per_page")), F.lit(False)).alias("complete"))


def fetch_outcome_summary(responses: DataFrame) -> DataFrame:
    """Daily counts of fetch outcomes with retries and empty bodies."""
    outcome = F.coalesce(F.col("status").cast("string"), F.lit("io_error"))
    return (responses.groupBy(day_index("fetched_ts_ms").alias("d"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.count_if(F.col("body") == "[]").alias("empty_bodies"),
        F.avg("attempts").alias("mean_attempts"),
    ).select(day_date("d").alias("day"), "outcome", "responses", "retried", "empty_bodies", "mean_attempts"))


def request_outcomes(landed: DataFrame) -> DataFrame:
    """What became of each polled request: ``ok`` with the object elements of its
    page, ``unanswered`` if no answer came in time, or ``failed``."""
    objects = F.size(F.filter("elements", lambda e: F.try_variant_get(e, "$", "map<string,variant>").isNotNull()))
    outcome = (F.when(F.col("usable"), F.lit("ok"))
               .when(F.col("status").isNull() & F.col("error").startswith("TimeoutError"), F.lit("unanswered"))
               .otherwise(F.lit("failed")))
    return with_usability(landed).select(
        "request_id", "poll_id", "page", outcome.alias("outcome"), F.when(F.col("usable"), F.col("fetched_ts_ms")).alias("fetched_ts_ms"),
        F.when(F.col("usable"), objects).otherwise(F.lit(0)).alias("n_ticks"))


def unanswered_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Planned requests with no landed response of any kind."""
    answered = responses.select("poll_id", "page").distinct()
    return (requests.join(answered, ["poll_id", "page"], "left_anti")
            .select("request_id", "poll_id", "page", "scheduled_ts"))


def coin_elements(responses: DataFrame) -> DataFrame:
    """Object elements of usable bodies, one row per element with its 0-based
    ``element_index`` and the response's poll, page, fetch time and copy_id."""
    # failures go before the scan hands their bodies over
    r = with_usability(responses.where("status = 200")).where("usable")
    elems = r.select("poll_id", "page", "fetched_ts_ms", "url", "copy_id",
                     F.posexplode("elements").alias("element_index", "e"))
    # an element is an object when it reads as a map (no walk of its values)
    return (elems.where(F.try_variant_get("e", "$", "map<string,variant>").isNotNull())
            .withColumn("element_index", F.col("element_index").cast("int")))


def response_field_profile(responses: DataFrame) -> DataFrame:
    """Per API field over all elements: missing, null, blank, quoted-number
    and non-positive counts.

    Each field's JSON type and text are read once per element in a
    projection; the per-field flags are then unpivoted with ``inline`` and
    counted with partial aggregation (14 groups).
    """
    elems = coin_elements(responses)
    cols = []
    for i, name in enumerate(PROFILE_FIELDS):
        cols.append(variant_type("e", f"$.{name}").alias(f"t{i}"))
        cols.append(F.try_variant_get("e", f"$.{name}", "string").alias(f"s{i}"))
        if name in NUMERIC_PROFILE_FIELDS:
            cols.append(variant_number("e", f"$.{name}").alias(f"n{i}"))
    typed = elems.select(*cols)
    per_field = []
    for i, name in enumerate(PROFILE_FIELDS):
        numeric = name in NUMERIC_PROFILE_FIELDS
        t = F.col(f"t{i}")
        s = F.when(t == "STRING", F.col(f"s{i}"))
        per_field.append(F.struct(
            F.lit(name).alias("field_name"),
            t.isNull().alias("missing"),
            (t == "VOID").alias("is_null"),
            (s.isNotNull() & s.rlike(r"(?U)^\s*$")).alias("blank"),
            ((s.isNotNull() & _reads_as_number(s)) if numeric else F.lit(False)).alias("quoted"),
            ((is_number_type(t) & (F.col(f"n{i}") <= 0)) if numeric else F.lit(False)).alias("non_positive"),
        ))
    flat = typed.select(F.inline(F.array(*per_field)))

    def n(c: str) -> Column:
        return F.count_if(F.coalesce(F.col(c), F.lit(False)))

    return flat.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("elements"), n("missing").alias("missing"), n("is_null").alias("nulls"),
        n("blank").alias("blank"), n("quoted").alias("quoted_numbers"), n("non_positive").alias("non_positive"))


def _reads_as_number(s: Column) -> Column:
    """True when a JSON string's text reads as a number."""
    return s.rlike(NUMBER)


def rank_sequence_check(responses: DataFrame) -> DataFrame:
    """Per usable page with elements: are its market-cap ranks a clean run?"""
    r = with_usability(responses.where("status = 200")).where(F.col("usable") & (F.col("n_elements") > 0))
    ranks = F.filter(F.transform("elements", lambda e: F.when(
        F.schema_of_variant(F.try_variant_get(e, "$.market_cap_rank", "variant")).isin(
            "TINYINT", "SMALLINT", "INT", "BIGINT"),
        F.try_variant_get(e, "$.market_cap_rank", "bigint"))), lambda x: x.isNotNull())
    out = r.select("poll_id", "page", "fetched_ts_ms", "n_elements", "copy_id", ranks.alias("ranks"))
    out = out.dropDuplicates(["poll_id", "page", "fetched_ts_ms", "copy_id"])
    n_ranked = F.size("ranks")
    lo, hi = F.array_min("ranks"), F.array_max("ranks")
    contiguous = ((n_ranked == F.col("n_elements")) & (F.size(F.array_distinct("ranks")) == n_ranked)
                  & (hi - lo + 1 == n_ranked))
    return out.select("poll_id", "page", "fetched_ts_ms", "n_elements", n_ranked.cast("int").alias("n_ranked"),
                      lo.cast("int").alias("min_rank"), hi.cast("int").alias("max_rank"),
                      F.coalesce(contiguous, F.lit(False)).alias("contiguous"))


def price_band_violations(responses: DataFrame) -> DataFrame:
    """Elements whose current price lies outside their reported 24-hour band."""
    e = coin_elements(responses)
    p, lo, hi = (variant_number("e", "$.current_price"), variant_number("e", "$.low_24h"),
                 variant_number("e", "$.high_24h"))
    v = e.select("copy_id", "poll_id", "page", "fetched_ts_ms", "element_index",
                 variant_string("e", "$.id").alias("coin_id"),
                 p.alias("current_price"), lo.alias("low_24h"), hi.alias("high_24h"))
    known = F.col("current_price").isNotNull() & F.col("low_24h").isNotNull() & F.col("high_24h").isNotNull()
    side = (F.when(F.col("current_price") < F.col("low_24h"), F.lit("below"))
            .when(F.col("current_price") > F.col("high_24h"), F.lit("above")))
    found = v.where(known).withColumn("side", side).where(F.col("side").isNotNull())
    return found.dropDuplicates(["poll_id", "page", "fetched_ts_ms", "element_index", "copy_id"]).drop("copy_id")


SUPPLY_FIELDS = ["circulating_supply", "total_supply", "max_supply", "ath", "ath_change_percentage"]


def latest_supply_snapshot(responses: DataFrame) -> DataFrame:
    """Latest supply and all-time-high figures per coin id."""
    e = coin_elements(responses)
    coin = variant_string("e", "$.id")
    vals = e.select(coin.alias("coin_id"), "fetched_ts_ms", "poll_id", "page", "element_index",
                    *[variant_number("e", f"$.{f}").alias(f) for f in SUPPLY_FIELDS]).where(
        F.col("coin_id").isNotNull() & (F.col("coin_id") != ""))
    last = vals.groupBy("coin_id").agg(F.max_by(
        F.struct("fetched_ts_ms", *SUPPLY_FIELDS),
        F.struct("fetched_ts_ms", "poll_id", "page", "element_index")).alias("x"))
    return last.select(
        "coin_id", F.col("x.fetched_ts_ms").alias("as_of_ms"), "x.circulating_supply", "x.total_supply",
        "x.max_supply",
        F.try_divide(F.col("x.circulating_supply"), F.col("x.max_supply")).alias("supply_ratio"),
        "x.ath", "x.ath_change_percentage")


def symbol_collisions(listing: DataFrame) -> DataFrame:
    """Normalised ticker symbols shared by two or more coin ids."""
    norm = F.lower(F.regexp_replace("symbol", r"(?U)^\s+|\s+$", ""))
    grouped = listing.groupBy(norm.alias("symbol_norm")).agg(F.collect_set("coin_id").alias("ids"))
    return (grouped.where(F.size("ids") >= 2)
            .select("symbol_norm", F.size("ids").cast("bigint").alias("n_coins"),
                    F.array_sort("ids").alias("coin_ids")))
