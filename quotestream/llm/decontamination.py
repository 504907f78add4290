"""Test items that leaked into training documents, also edited or paraphrased.

Runs of a few words (seeds) that an item shares with a document say where to
look; a Smith-Waterman alignment of the item with that place decides. Every seed
is followed, so an edited copy is found by whatever it kept, also if the corpus
holds other copies. Places that share too few words with the item to reach the
score in any order, such as those of common phrases, are never aligned.

Words are runs of letters and digits in any case, so punctuation and line ends
don't matter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotestream.llm.storage import saved
from quotestream.llm.text import mix, slices, word_hashes

SEED_WORDS = 3
#: Share of an item's words that an alignment must match, net of edits.
MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
#: Items searched for at once. A larger test set takes further passes.
BLOCK_ITEMS = 20_000
_TABLE_BITS = 22


def seed_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place in the text of each run of ``size`` words; a
    shorter text is one seed of all its words."""
    seeds, sizes = np.zeros(len(words), np.uint64), np.diff(firsts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(words)) - firsts[text]
    with np.errstate(over="ignore"):
        for i in range(size):
            ahead = np.concatenate([words[i:], np.zeros(min(i, len(words)), np.uint64)])[:len(words)]
            seeds = mix(seeds * np.uint64(31) + np.where(place + i < sizes[text], ahead, np.uint64(0)))
    whole = (place + size <= sizes[text]) | (place == 0)
    return seeds[whole], text[whole], place[whole]


class SeedTable:
    """Which of many hashes belong to a set: a bit table first, then a search."""

    def __init__(self, hashes: np.ndarray):
        self._hashes, self._table = np.unique(hashes), np.zeros(1 << _TABLE_BITS, bool)
        self._table[(self._hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(self._table[(hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)])
        near = np.minimum(np.searchsorted(self._hashes, hashes[at]), len(self._hashes) - 1)
        return at[self._hashes[near] == hashes[at]]


def align(item: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best local alignment of an item with each of several places (one a
    row): its score, and the column in which it ends."""
    above = np.zeros((len(places), places.shape[1] + 1), np.float32)
    best, end = np.zeros(len(places), np.float32), np.zeros(len(places), np.int64)
    slope = np.float32(GAP) * np.arange(places.shape[1] + 1, dtype=np.float32)
    for word in item:
        row = np.zeros_like(above)
        row[:, 1:] = np.maximum(above[:, :-1] + np.where(places == word, MATCH, MISMATCH), above[:, 1:] + GAP)
        # gaps in the item: the best score to the left, less a gap for each column since
        row = np.maximum(np.maximum.accumulate(np.maximum(row, 0) - slope, axis=1) + slope, 0)
        top = row.max(axis=1)
        end = np.where(top > best, row.argmax(axis=1), end)
        best, above = np.maximum(best, top), row
    return best, end


def shared_words(item: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many words an item has in common with each of several places (one a
    row), in any order. No alignment matches more."""
    own, often = np.unique(item, return_counts=True)
    near = np.minimum(np.searchsorted(own, places), len(own) - 1)
    row, column = np.nonzero(own[near] == places)
    held = np.bincount(row * len(own) + near[row, column], minlength=len(places) * len(own))
    return np.minimum(held.reshape(len(places), len(own)), often).sum(axis=1)


def _found_schema(docs: DataFrame) -> StructType:
    number = F.lit(0).cast("long")
    return docs.select("doc_id", number.alias("item_id"), F.lit(0.0).alias("score"), number.alias("first_word"),
                       number.alias("last_word")).schema


def leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """One row (doc_id, item_id, score, first_word, last_word) for each item
    found in a row of ``docs``: its best alignment, as a share of the item's
    length, and the place in the document, in words. Items come as (item_id,
    text); null, empty and wordless ones are never found, nor is anything in
    such documents. Equal items are found alike; repeated rows repeat."""
    known = items.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    n_blocks, found = -(-known.count() // BLOCK_ITEMS), None
    for block in range(n_blocks):
        part = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        one = _leaks_of(docs, part.orderBy("item_id", "text").toArrow(), min_score)
        found = one if found is None else found.union(one)
    return docs.sparkSession.createDataFrame([], _found_schema(docs)) if found is None else found


def _leaks_of(docs: DataFrame, items: pa.Table, min_score: float) -> DataFrame:
    spark = docs.sparkSession
    item_words, item_firsts = word_hashes(items.column("text").combine_chunks())
    seeds, item, place = seed_hashes(item_words, item_firsts, SEED_WORDS)
    order = np.argsort(seeds, kind="stable")
    seeds, item, place = (x[order] for x in (seeds, item, place))
    names = items.column("item_id").to_numpy(zero_copy_only=False) if len(items) else np.zeros(0)
    shared = spark.sparkContext.broadcast((SeedTable(seeds), seeds, item, place, item_words, item_firsts, names))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seeds, item, place, item_words, item_firsts, names = shared.value
        for batch in batches:
            for at, some in slices(batch.column("text")) if len(seeds) else ():
                words, firsts = word_hashes(some)
                there, text, where = seed_hashes(words, firsts, SEED_WORDS)
                hits = table.find(there)
                low, high = np.searchsorted(seeds, there[hits]), np.searchsorted(seeds, there[hits], "right")
                hits, nth = np.repeat(hits, high - low), np.arange((high - low).sum())
                nth = nth - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
                # where the item would begin; one alignment sees all hits that lie within half an item of each other
                sizes = np.diff(item_firsts)[item[nth]]
                begin = where[hits] - place[nth]
                spots = np.unique(np.stack([item[nth], text[hits], begin // np.maximum(1, sizes // 2)]), axis=1)
                rows = []
                for i in np.unique(spots[0]):
                    mine = item_words[item_firsts[i]:item_firsts[i + 1]]
                    half = max(1, len(mine) // 2)
                    doc, start = spots[1:, spots[0] == i]
                    for k in range(0, len(doc), 4096):
                        d, s = doc[k:k + 4096], start[k:k + 4096] * half - half
                        span = s[:, None] + np.arange(len(mine) + 3 * half + 1)
                        inside = (span >= 0) & (span < np.diff(firsts)[d][:, None])
                        window = np.where(inside, words[np.where(inside, firsts[d][:, None] + span, 0)], np.uint64(0))
                        likely = shared_words(mine, window) * MATCH >= min_score * len(mine)
                        if not likely.any():
                            continue
                        d, s = d[likely], s[likely]
                        score, end = align(mine, window[likely])
                        rows += [(int(at + a), int(names[i]), float(v) / len(mine), max(0, int(b + e) - len(mine)), int(b + e))
                                 for a, b, e, v in zip(d, s, end, score / MATCH) if v >= min_score * len(mine)]
                best: dict = {}
                for row in rows:
                    if row[:2] not in best or (-row[2], row[3]) < (-best[row[:2]][2], best[row[:2]][3]):
                        best[row[:2]] = row
                if best:
                    columns = list(zip(*sorted(best.values())))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(columns[0])), *map(pa.array, columns[1:])],
                        ["doc_id", "item_id", "score", "first_word", "last_word"])

    return docs.select("doc_id", "text").mapInArrow(search, _found_schema(docs))


def drop_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents in which no item was found, with their columns; those
    without a doc_id stay."""
    hit = saved(leaks(docs, items, min_score).select("doc_id").distinct(), "leaks")
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)


def leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, and how well it aligns."""
    return leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
