"""Which fields the market API sends, day by day, and what changed.

Coin elements are walked level by level, as many times as fields are nested. Of an
array's plain members only their types go on, so long arrays stay short.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.functions.time import day_date, day_index
from quotestream.operators.responses import coin_elements
from quotestream.sources.workspace import materialize


def json_type(v: Column) -> Column:
    """The JSON type of a variant value."""
    name = F.schema_of_variant(v)
    return (F.when(name == "STRING", F.lit("string")).when(name == "BOOLEAN", F.lit("boolean")).when(name == "VOID", F.lit("null"))
            .when(name.startswith("OBJECT"), F.lit("object")).when(name.startswith("ARRAY"), F.lit("array")).otherwise(F.lit("number")))


def _children(nodes: DataFrame) -> DataFrame:
    """(id, d, path, type, v) of all fields and members one level below objects
    and arrays; plain members of an array come once for each type, without v."""
    fields = (nodes.where("type = 'object'")
              .select("id", "d", "path", F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("key", "v"))
              .select("id", "d", F.concat("path", F.when(F.col("path") != "", F.lit(".")).otherwise(F.lit("")), "key").alias("path"), "v"))
    members = (nodes.where("type = 'array'").select("id", "d", F.concat("path", F.lit("[]")).alias("path"),
                                                    F.try_variant_get("v", "$", "array<variant>").alias("members"))
               .withColumn("types", F.transform("members", json_type)))
    nested = F.col("type").isin("object", "array")
    plain = members.select("id", "d", "path", F.explode(F.array_distinct("types")).alias("type"), F.lit(None).cast("variant").alias("v"))
    inner = members.select("id", "d", "path", F.explode("members").alias("v")).withColumn("type", json_type(F.col("v")))
    return (fields.withColumn("type", json_type(F.col("v"))).select("id", "d", "path", "type", "v")
            .union(plain.where(~nested)).union(inner.where(nested).select("id", "d", "path", "type", "v")))


def field_types(responses: DataFrame) -> DataFrame:
    """(d, path, elements, types): per day and field path, how many coin
    elements have it and with which JSON types."""
    elements = coin_elements(responses).select(F.monotonically_increasing_id().alias("id"), day_index("fetched_ts_ms").alias("d"),
                                               F.lit("").alias("path"), F.lit("object").alias("type"), F.col("e").alias("v"))
    levels = [materialize(elements)]
    while not levels[-1].isEmpty():
        levels.append(materialize(_children(levels[-1].where("type IN ('object', 'array')"))))
    seen = reduce(DataFrame.union, [level.select("id", "d", "path", "type") for level in levels[1:]], levels[0].select("id", "d", "path", "type").limit(0))
    return (seen.groupBy("d", "path", "id").agg(F.collect_set("type").alias("types")).groupBy("d", "path")
            .agg(F.count("*").alias("elements"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types")))


def schema_drift_daily(responses: DataFrame) -> DataFrame:
    """Each day's field paths against those of the latest earlier day with data:
    added, retyped, the same, or dropped."""
    found = materialize(field_types(responses))  # one row for each day and path from here on
    days = found.select("d").distinct()
    days = days.select("d", F.lag("d").over(Window.orderBy("d")).alias("previous"))
    first = found.groupBy("path").agg(F.min("d").alias("first_d"))
    now = found.join(days, "d")
    before = (found.select(F.col("d").alias("previous"), "path", F.col("types").alias("old_types")).join(days.where("previous IS NOT NULL"), "previous"))
    both = now.drop("previous").join(before.drop("previous"), ["d", "path"], "full").join(days, "d").join(first, "path")

    def known(types: str) -> Column:
        return F.array_remove(types, "null")

    retyped = (F.size(known("types")) > 0) & (F.size(known("old_types")) > 0) & (known("types") != known("old_types"))
    change = (F.when(F.col("types").isNull(), F.lit("dropped")).when(F.col("previous").isNull(), F.lit("same"))
              .when(F.col("old_types").isNull(), F.lit("added")).when(retyped, F.lit("retyped")).otherwise(F.lit("same")))
    return both.select(day_date("d").alias("day"), "path", F.coalesce("types", F.array().cast("array<string>")).alias("types"),
                       F.coalesce("elements", F.lit(0)).cast("bigint").alias("elements"), day_date("first_d").alias("first_day"), change.alias("change"))
