"""Mixing sources to target weights over the course of training.

Each source has a schedule: its weight as a piecewise linear function of
training time, from 0 to 1. The schedule's integral says how many words of the
source training has asked for by any time; inverted, it says when the next
document of the source is due. Documents of a source queue in the order of a
hash, so reruns agree, and start over when a source is used more than once.

Running totals come in two steps, so no source is ever sorted in one task:
totals of hash ranges first, then the documents inside each range.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestream.llm.storage import saved

#: (time, weight) corners; their means over time are 3, 1 and 2.
SCHEDULES = [[(0.0, 4.0), (1.0, 2.0)], [(0.0, 0.5), (1.0, 1.5)], [(0.0, 1.0), (0.5, 3.0), (1.0, 1.0)]]
#: Words of the mix, as a share of all words.
SHARE = 1.5
#: A source is used up after so many passes.
MAX_PASSES = 2
#: Documents in one hash range, on average.
RANGE_DOCS = 4096
_HASH_BITS = 62


def _pieces(schedule: list[tuple[float, float]]) -> list[tuple[float, float, float, float]]:
    """(demand so far, time, weight, slope) at the start of each linear piece,
    and as a last entry the total demand."""
    pieces, demand = [], 0.0
    for (t, w), (later, then) in zip(schedule, schedule[1:]):
        pieces.append((demand, t, w, (then - w) / (later - t)))
        demand += (w + then) / 2 * (later - t)
    return [*pieces, (demand, 1.0, 0.0, 0.0)]


def _by_rank(rank: Column, values: list[Column]) -> Column:
    """The schedules take turns: the source of rank i gets number i modulo n."""
    return F.element_at(F.array(*values), (rank % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, schedules: list = SCHEDULES, share: float = SHARE,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """From (source, words) to each source's words to take. Sources in order
    of their names' code points, null last, take turns in the schedules. What a
    source can't deliver within ``max_passes`` goes to the others by weight.

    The windows below see one row for each source."""
    pieces = [_pieces(s) for s in schedules]
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    capped = ranked.withColumns({"weight": _by_rank(F.col("rank"), [F.lit(p[-1][0]) for p in pieces]),
                                 "cap": F.col("words") * F.lit(float(max_passes))})
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    # sources fill up in order of cap / weight; the level of the rest is the highest one on the way
    level = (F.sum("words").over(whole) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (capped.withColumn("level", level)
            .withColumn("target", F.least("cap", F.max("level").over(whole) * F.col("weight")))
            .select("source", F.col("words").alias("source_size"), "rank", "target"))


def _due(done: Column, rank: Column, schedules: list) -> Column:
    """The training time by which a share ``done`` of a source is asked for."""
    pieces = [F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(piece, ("demand", "time", "weight", "slope"))])
                        for piece in _pieces(s)]) for s in schedules]
    all_pieces = _by_rank(rank, pieces)
    asked = F.element_at(all_pieces, -1)["demand"] * F.greatest(F.lit(0.0), F.least(F.lit(1.0), done))
    piece = F.element_at(F.filter(F.slice(all_pieces, F.lit(1), F.size(all_pieces) - 1), lambda p: p["demand"] <= asked), -1)
    rest = asked - piece["demand"]
    speed = piece["weight"] + F.sqrt(F.greatest(F.lit(0.0), piece["weight"] ** 2 + 2 * piece["slope"] * rest))
    return piece["time"] + F.when(rest > 0, 2 * rest / speed).otherwise(0.0)


def training_plan(docs: DataFrame, schedules: list = SCHEDULES, share: float = SHARE,
                  max_passes: int = MAX_PASSES, keep: list[str] | None = None) -> DataFrame:
    """For each row of ``docs`` (doc_id, text, source and any others; those in
    ``keep``, or all, stay in the struct ``doc``): its size in words, its source's size and
    target, the training times at which it is used (``positions``), the words
    taken that way, and a queue value in [0, 1) for those left out.

    Null and empty texts have size 0, and are used if their turn comes. Rows
    with equal doc_id and size are interchangeable; each has its own turn."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    queue = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _HASH_BITS)
    bits = max(0, math.ceil(math.log2(max(1, docs.count()) / RANGE_DOCS)))
    # null is a source too, and must join: it is the one with an empty name
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = docs.select(F.struct(*(keep or docs.columns)).alias("doc"), F.col("doc_id").alias("id"), name.alias("name"),
                       size.alias("size"), queue.alias("queue"), F.shiftright(queue, _HASH_BITS - bits).alias("range"))

    ranges = saved(rows.groupBy("name", "range").agg(F.sum("size").alias("words")), "ranges")
    sizes = ranges.groupBy("name").agg(F.sum("words").alias("words")).select(
        F.expr("if(name = '', null, substring(name, 2))").alias("source"), "words")
    targets = source_targets(sizes, schedules, share, max_passes).withColumn("name", name).drop("source")
    so_far = Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0))).drop("words")
              .join(targets, "name"))

    inside = Window.partitionBy("name", "range").orderBy("queue", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(starts, ["name", "range"]).withColumn(
        "start", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    begins = F.array(*[F.col("start") + F.col("source_size") * i for i in range(max_passes)])
    # a document is used if more than half of it fits below the target
    used = F.filter(begins, lambda b: b + F.col("size") / 2 < F.col("target"))
    return placed.select(
        "doc", "size", "source_size", "target", (F.size(used) * F.col("size")).alias("taken"),
        F.transform(used, lambda b: _due(b / F.col("target"), F.col("rank"), schedules)).alias("positions"),
        (F.col("queue") / F.lit(float(1 << _HASH_BITS))).alias("queue"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The training run itself: every use of every document, as a row with the
    columns of ``docs``, range-sorted by its place in training time."""
    plan = training_plan(docs, **settings)
    return plan.select("doc", F.explode("positions").alias("position")).orderBy("position").select("doc.*")


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and when each document is used, in the order of first use,
    when sources are mixed to time-varying weights of 3, 1 and 2 on average."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    first = F.coalesce(F.get("positions", F.lit(0)), 1 + F.col("queue"))
    return training_plan(docs, keep=["doc_id"]).orderBy(first).select(
        "doc.doc_id", "size", "source_size", "target", "taken", "positions")
