"""Personal data: patterns, and the words around them that give them away.

Patterns find e-mail addresses, IP addresses, card and phone numbers: the
protected entities. Removing them is not enough when a word next to them, such
as a rare name, identifies them just as well. How much a word t reveals about
an entity e is estimated from the documents that hold them, as pointwise mutual
information, log2(p(e | t) / p(e)), and measured against all the information in
e, -log2(p(e)). Words that reveal more than a share of it are treated like the
entities in every document that holds e: the strongest are removed, the others
generalised.

Most entities stand in one document, so p(e | t) is smoothed: each word counts as
if it stood in one more document, which holds e as often as any document does.

Everything is a DataFrame expression. Positions count code points.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestream.llm.storage import saved

#: Kinds in order, with patterns that never look twice at a character they can't use.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORD = r"[\p{L}\p{N}]{3,}"
#: Shares of an entity's information from which a word is generalised, or removed.
GENERALISE_SHARE = 0.8
REMOVE_SHARE = 0.95
_SPAN = "struct<start: int, rank: int, kind: string, end: int, value: string>"


def _luhn(digits: Column) -> Column:
    backwards = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (i % 2 + 1))
    return F.aggregate(backwards, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _located(text: Column, pattern: str, found: Column, kind: str, rank: int) -> Column:
    """The valid ones among the matches ``found`` of a pattern, as spans: a match
    starts where the text between it and the one before ends. A match that fails
    its check leaves the list as it is, so texts full of numbers cost no copies."""
    between = F.transform(F.split(text, pattern, -1), F.length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def add(so_far: Column, pair: Column) -> Column:
        begin = so_far["at"] + pair["gap"]
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"))
        longer = F.concat(so_far["spans"], F.array(span)).cast(f"array<{_SPAN}>")
        return F.struct(end.alias("at"), F.when(_is_valid(kind, pair["value"]), longer).otherwise(so_far["spans"]).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, add, lambda x: x["spans"])).otherwise(F.array().cast(f"array<{_SPAN}>"))


def with_entities(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with a column ``entities``: an array of spans
    (start, rank, kind, end, value) by start, then kind. Matches of a kind never
    overlap; those that fail its check are dropped. A null text has none."""
    whole = docs.withColumn("text", F.coalesce("text", F.lit("")))
    found = whole.withColumns({f"_{k}": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in PATTERNS.items()})
    spans = [_located(F.col("text"), p, F.col(f"_{k}"), k, i) for i, (k, p) in enumerate(PATTERNS.items())]
    return found.select(*whole.columns, F.array_sort(F.concat(*spans)).alias("entities"))


def _replaced(spans: str, by: Callable[[Column], Column]) -> Column:
    """The column ``text`` with something else in place of each span. Where
    spans overlap, the earlier one covers both."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def put(so_far: Column, s: Column) -> Column:
        kept = F.substring(F.col("text"), so_far["at"] + 1, s["start"] - so_far["at"])
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= so_far["at"], F.concat(so_far["text"], kept, by(s))).otherwise(so_far["text"]).alias("text"))

    return F.aggregate(spans, start, put, lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def _held_words(found: DataFrame) -> DataFrame:
    """(doc_id, text_hash, entity, term): each document's entities with each word
    that it has outside of them."""
    return (found.select("doc_id", F.xxhash64("text").alias("text_hash"),
                         F.explode(F.array_distinct(F.transform("entities", lambda e: F.xxhash64(e["kind"], e["value"])))).alias("entity"),
                         _words(_replaced("entities", lambda e: F.lit(" "))).alias("words"))
            .select("doc_id", "text_hash", "entity", F.explode("words").alias("term")))


def _word_places(found: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, end, value) of every word of each text. Places add
    up over rows, so a long text costs no more for each word than a short one."""
    run = r"[\p{L}\p{N}]+"
    words, gaps = F.regexp_extract_all("text", F.lit(run), F.lit(0)), F.transform(F.split("text", run, -1), F.length)
    rows = (found.withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "text_hash"])
            .select("doc_id", "text_hash", F.posexplode(F.arrays_zip(words.alias("value"), F.slice(gaps, 1, F.size(words)).alias("gap"))).alias("i", "w")))
    length = F.length("w.value")
    end = F.sum(F.col("w.gap") + length).over(Window.partitionBy("doc_id", "text_hash").orderBy("i")).cast("int")
    return rows.select("doc_id", "text_hash", end.alias("end"), F.col("w.value").alias("value")).withColumn("start", F.col("end") - F.length("value"))


def disclosures(found: DataFrame, docs: DataFrame, share: float = GENERALISE_SHARE) -> DataFrame:
    """(entity, term, share) for words that reveal an entity, wherever in its
    documents they stand outside of entities. ``found`` are the documents with
    entities; all of ``docs`` say how common a word is."""
    held = found.select(F.array_distinct(F.transform("entities", lambda e: F.xxhash64(e["kind"], e["value"]))).alias("held"),
                        _words(_replaced("entities", lambda e: F.lit(" "))).alias("words"))
    entities = held.select(F.explode("held").alias("entity")).groupBy("entity").agg(F.count("*").alias("n_e"))
    pairs = (held.select(F.explode("held").alias("entity"), "words").select("entity", F.explode("words").alias("term"))
             .groupBy("entity", "term").agg(F.count("*").alias("n_te")))
    words = docs.select(F.explode(F.transform(_words(F.col("text")), lambda w: F.xxhash64(w))).alias("word"))
    common = words.groupBy("word").agg(F.count("*").alias("n_t"))
    n = F.lit(max(2, docs.count())).cast("double")
    # what n_te and n_t alone rule out, for any n_e from n_te to n, needn't be joined further
    possible = (F.col("n_te") + 1) / (F.col("n_t") + 1) >= F.pow(F.col("n_te") / n, F.lit(1 - share))
    any_document = F.col("n_e") / n
    told = F.log2((F.col("n_te") + any_document) / (F.col("n_t") + 1) / any_document)
    return (pairs.withColumn("word", F.xxhash64("term")).join(common, "word").where(possible).drop("word").join(entities, "entity")
            .withColumn("share", F.least(F.lit(1.0), told / F.greatest(-F.log2(any_document), F.lit(1e-9))))
            .where(F.col("share") >= share).select("entity", "term", "share"))


def personal_data(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, the entities, and
    ``spans``, which also holds revealing words, as kind ``generalise`` or
    ``remove``. Rows without a doc_id get entities only. Other columns are
    ignored; repeated rows are treated alike."""
    marked = with_entities(docs.select("doc_id", "text"))
    # only texts with entities are needed further on
    marked = saved(marked.withColumn("text", F.when(F.size("entities") > 0, F.col("text"))), "entities")
    found = marked.where("text IS NOT NULL")
    telling = disclosures(found, docs)
    # joined on entity and word, so a document meets only words that it has, however many others hold its entities
    terms = (_held_words(found).join(telling, ["entity", "term"]).groupBy("doc_id", "text_hash", "term").agg(F.max("share").alias("share")))
    removed = F.col("share") >= REMOVE_SHARE - 1e-12
    span = F.struct("start", F.when(removed, len(PATTERNS) + 1).otherwise(len(PATTERNS)).alias("rank"),
                    F.when(removed, "remove").otherwise("generalise").alias("kind"), "end", "value")
    revealing = (_word_places(found).withColumn("term", F.lower("value")).join(terms, ["doc_id", "text_hash", "term"])
                 .groupBy("doc_id", "text_hash").agg(F.collect_list(span).cast(f"array<{_SPAN}>").alias("revealing")))
    return (marked.withColumn("text_hash", F.xxhash64("text")).join(revealing, ["doc_id", "text_hash"], "left")
            .select("doc_id", "text", "entities", F.array_sort(F.concat("entities", F.coalesce("revealing", F.array().cast(f"array<{_SPAN}>")))).alias("spans")))


def sanitised(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents with personal data, made safe: an entity
    or a generalised word becomes its kind in brackets, a removed word nothing.
    Where spans overlap, the earlier one covers both."""
    tag = lambda s: F.when(s["kind"] == "remove", "").when(s["kind"] == "generalise", "[word]").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
    return personal_data(docs).where(F.size("spans") > 0).select("doc_id", _replaced("spans", tag).alias("text"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data or words that reveal it."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", *[count(k) for k in PATTERNS], F.sha2(listed(F.col("entities")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
