"""Near-duplicate documents by SimHash and ball hashing.

A fingerprint sums up a text's word shingles in 64 bits; documents link when
their fingerprints differ in few bits. To find all links without comparing all
pairs, every distinct fingerprint emits the variants in the ball of half the
radius around it, and two balls of linked fingerprints always meet in a variant.
An odd radius leaves half a bit over: for that, the variants are taken once for
each block of bits, with the block blanked. One differing bit lies in some
block; blanked there, the others halve evenly.
"""

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotestream.llm.components import connected_components
from quotestream.llm.storage import saved

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Blocks of bits that an odd radius blanks in turn.
BLOCKS = 4
#: Words of a text that are shingled at once.
RUN_WORDS = 1 << 18
#: Larger groups of colliding fingerprints are searched one by one.
SMALL_GROUP = 8


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a whole text: a bit is 1 if it is 1 in more than
    half of the shingles' hashes. Words are runs of anything but ASCII white
    space, with A-Z in lower case. A text of fewer words is one shingle; one
    without words has fingerprint 0."""
    rest, carried, total, ones = (text or "").encode().lower(), [], 0, np.zeros(64, np.int64)
    while rest:
        words = rest.split(None, RUN_WORDS)
        rest = words.pop() if len(words) > RUN_WORDS else b""
        words = carried + words
        if len(words) < shingle_words:
            shingles = [b" ".join(words)] if words and not rest and not total else []
        else:
            joined, ends = b" ".join(words), list(accumulate(len(w) + 1 for w in words))
            shingles = [joined[a:b - 1] for a, b in zip([0, *ends], ends[shingle_words - 1:])]
        carried = words[max(0, len(words) - shingle_words + 1):]
        if shingles:
            hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles))
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int32)
            total += len(hashes)
    return sum(1 << int(i) for i in np.flatnonzero(2 * ones > total))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) for each row; the bits are a signed long."""
    schema = docs.select("doc_id", F.lit(0).cast("long").alias("bits")).schema

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(each, schema)


def ball(max_distance: int, blocks: int = BLOCKS) -> list[tuple[int, int]]:
    """(bits to keep, bits to flip) of each variant of half the radius."""
    every = (1 << 64) - 1
    width = 64 // blocks
    keeps = [every ^ (((1 << width) - 1) << (i * width)) for i in range(blocks)] if max_distance % 2 else [every]
    return [(keep, sum(1 << i for i in flips)) for keep in keeps for n in range(max_distance // 2 + 1)
            for flips in combinations([i for i in range(64) if keep >> i & 1], n)]


def _reach(group: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that hold together whatever is linked in one group: each
    fingerprint is named once, when it is first reached."""
    left = np.unique(group)
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_distance
            found, left = left[near], left[~near]
            yield from zip(repeat(at), found)
            reached += list(found)


def _group_links(keys: np.ndarray, bits: np.ndarray, max_distance: int) -> np.ndarray:
    """Links among fingerprints with equal neighbouring keys."""
    edges = np.flatnonzero(np.diff(keys)) + 1
    firsts, sizes = np.concatenate([[0], edges]), np.diff(np.concatenate([[0], edges, [len(keys)]]))
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    found = [np.array([pair for i in np.flatnonzero(sizes > SMALL_GROUP)
                       for pair in _reach(bits[firsts[i]:firsts[i] + sizes[i]], max_distance)], np.uint64).reshape(-1, 2)]
    for step in range(1, SMALL_GROUP):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        pairs = np.stack([bits[at], bits[at + step]], axis=1)
        distance = np.bitwise_count(pairs[:, 0] ^ pairs[:, 1])
        found.append(pairs[(distance > 0) & (distance <= max_distance)])
    return np.unique(np.sort(np.concatenate(found), axis=1), axis=0)


def links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """From distinct fingerprints (bits) to links (a, b) that connect whatever
    differs in at most ``max_distance`` bits."""
    signed = [tuple(x - (1 << 64) if x >> 63 else x for x in v) for v in ball(max_distance)]
    variants = F.explode(F.array(*[F.struct(F.lit(k).cast("long").alias("keep"), F.lit(f).cast("long").alias("flip"))
                                   for k, f in signed]))
    keyed = (distinct.select("bits", variants.alias("v"))
             .select(F.col("bits").bitwiseAND(F.col("v.keep")).bitwiseXOR(F.col("v.flip")).alias("key"), "bits")
             .repartition("key").sortWithinPartitions("key"))

    def collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in (*batches, None):
            if batch is not None:
                keys = np.concatenate([keys, batch.column("key").to_numpy()])
                bits = np.concatenate([bits, batch.column("bits").to_numpy().view(np.uint64)])
            if not len(keys):
                continue
            whole = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
            if whole:
                found = _group_links(keys[:whole], bits[:whole], max_distance).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])
                keys, bits = keys[whole:], bits[whole:]

    return keyed.mapInArrow(collisions, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): its fingerprint as 16
    hexadecimal digits and its component, named by the smallest doc_id that
    links reach. Texts that are null, empty or blank share fingerprint 0 and
    link like any other. A null doc_id gets the smallest other one of its
    component, or null. Extra columns are ignored."""
    marked = saved(fingerprints(docs, shingle_words), "fingerprints")
    smallest = marked.groupBy("bits").agg(F.min("doc_id").alias("smallest"))
    reached = connected_components(links(smallest.select("bits"), max_distance))
    grouped = (smallest.join(reached.withColumnRenamed("node", "bits"), "bits", "left")
               .withColumn("component", F.coalesce("component", "bits")))
    named = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    classes = grouped.join(named, "component").select("bits", "component_id")
    return marked.join(classes, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one document of each component, the one with the smallest doc_id;
    its repeated rows count once. Rows without a doc_id can't be told apart
    and stay. All columns are kept."""
    first = (near_duplicates(docs, shingle_words, max_distance).where("doc_id = component_id")
             .select("doc_id").distinct())
    return (docs.join(first, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
            .union(docs.where("doc_id IS NULL")))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, by three-word shingles and
    fingerprints that differ in at most three bits."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
