"""Phrases whose words stand together more often than chance.

Phrases are counted by vertical partitioning, as in the suffix tree builder ERA
(Mansour et al., 2011). Every position of the corpus starts a suffix, cut off
after ``max_words`` words. Suffixes are grouped by their first words so that no
group exceeds a memory budget: rare beginnings share a group, a frequent one is
split by the word that follows. Each group is then built on its own, as a tree
of depth ``max_words``, and a phrase's count is the sum of the leaves below it.

No phrase is more frequent than a pair of words in it. Positions where a word or
pair is too rare therefore end a suffix early. Which words and pairs are frequent
is looked up in bitmaps of a fixed size, where a shared bit only costs some extra
work: every count that is returned is exact.

Text is lower-cased in ASCII only and split into pieces at ``.,;:!?`` and line
ends, and pieces into words at spaces and tabs. Phrases never cross pieces. Null
texts are empty and a null language is ``und``. Repeated rows count as often as
they occur; extra columns are ignored; an empty table gives no phrases.
"""

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestream.llm.arrow import batches_of, rows_of
from quotestream.llm.storage import saved
from quotestream.llm.text import buffers, mix, slices

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
#: Suffixes of one group, before equal ones are merged.
GROUP_SUFFIXES = 1 << 20
#: Bits of the bitmaps of frequent words and pairs, and of the classes of prefixes, as powers of two.
BITMAP, CLASSES = 24, 16

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_WORD = ~_BREAK & ~np.isin(np.arange(256), [0x20, 0x09])
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Words:
    """All words of some texts, in order: ``keys`` tells apart language and
    word, ``joined`` whether a word and the next one stand in one piece."""

    def __init__(self, texts: pa.Array, langs: list[str]):
        data, offsets = buffers(texts)
        data = _LOWER[data]
        inside, begins = np.zeros(len(data) + 2, bool), np.zeros(len(data) + 1, bool)
        inside[1:-1] = _WORD[data]
        begins[offsets] = True  # a word ends with its text
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | begins[:-1]))
        self._ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | begins[1:])) + 1
        lengths = self._ends - self.starts
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, _STEP, np.uint64))
            letters = (data[np.repeat(self.starts, lengths) + place].astype(np.uint64) + np.uint64(1)) * powers[place]
            hashes = np.add.reduceat(letters, np.cumsum(lengths) - lengths) if len(lengths) else np.zeros(0, np.uint64)
            self._text = np.searchsorted(offsets, self.starts, "right") - 1
            named = {x: int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in {*langs}}
            self.keys = mix(mix(hashes) + np.array([named[x] for x in langs], np.uint64)[self._text])
        breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])[self.starts]
        self.joined = (np.diff(breaks) == 0) & (np.diff(self._text) == 0)
        self._bytes, self._langs = data.tobytes(), langs

    def word(self, i: int) -> str:
        return self._bytes[self.starts[i]:self._ends[i]].decode()

    def lang(self, i: int) -> str:
        return self._langs[self._text[i]]


def _next(so_far: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The hash of a phrase that goes on with one more word."""
    with np.errstate(over="ignore"):
        return mix(so_far * _STEP + keys)


def _over_words(docs: DataFrame, rows: Callable[[_Words], Iterator[tuple]], schema: pa.Schema, names: str) -> DataFrame:
    """The rows that ``rows`` makes of the words of each run of texts."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for at, texts in slices(batch.column("text")):
                yield from rows(_Words(texts, langs[at:at + len(texts)]))

    return docs.mapInArrow(lambda batches: batches_of(each(batches), schema, 1 << 16), names)


def _top_bits(key: str, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def _bitmap(keys: DataFrame) -> np.ndarray:
    """One bit for the top bits of each ``key``: 2 MB, whatever the table's size."""
    at = _top_bits("key", BITMAP) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    bits = np.zeros(((1 << BITMAP) // 32768, 4096), np.uint8)
    for part, found in parts.collect():
        bits[part - 1] = np.frombuffer(found, np.uint8)
    return bits.reshape(-1)


def _held(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - BITMAP)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, phrase, key, n) for every word."""
    def rows(words: _Words) -> Iterator[tuple]:
        keys, at, n = np.unique(words.keys, return_index=True, return_counts=True)
        return zip(map(words.lang, at), map(words.word, at), keys.view(np.int64).tolist(), n.tolist())

    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("key", pa.int64()), ("n", pa.int64())])
    found = _over_words(docs, rows, schema, "lang string, phrase string, key long, n long")
    return found.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))


def _count_pairs(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(key, n) for every pair of neighbouring frequent words."""
    def rows(words: _Words) -> Iterator[tuple]:
        held = _held(frequent, words.keys)
        at = np.flatnonzero(words.joined & held[:-1] & held[1:])
        keys, n = np.unique(_next(words.keys[at], words.keys[at + 1]), return_counts=True)
        return zip(keys.view(np.int64).tolist(), n.tolist())

    found = _over_words(docs, rows, pa.schema([("key", pa.int64()), ("n", pa.int64())]), "key long, n long")
    return found.groupBy("key").agg(F.sum("n").alias("n"))


def _groups(pairs: DataFrame, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """For each class of prefixes its first group and the number of groups it
    is split into, so that a group holds about ``budget`` suffixes."""
    sizes = np.zeros(1 << CLASSES, np.int64)
    for part, n in pairs.groupBy(_top_bits("key", CLASSES)).agg(F.sum("n")).collect():
        sizes[part] = n
    return (np.cumsum(sizes) - sizes) // budget, np.maximum(1, -(-sizes // budget))


def _suffixes(docs: DataFrame, frequent: np.ndarray, first: np.ndarray, split: np.ndarray, max_words: int) -> DataFrame:
    """(part, lang, suffix, n): the suffixes that begin with a frequent pair.
    Every word is followed by a space, so that equal beginnings sort together."""
    def rows(words: _Words) -> Iterator[tuple]:
        keys, n = words.keys, len(words.keys)
        goes_on = np.zeros(n + max_words, bool)
        pairs = _next(keys[:-1], keys[1:])
        goes_on[:max(n - 1, 0)] = words.joined & _held(frequent, pairs)
        at = np.flatnonzero(goes_on)
        whole, length, more = keys[at], np.ones(len(at), np.int64), np.ones(len(at), bool)
        for k in range(1, max_words):
            more = more & goes_on[at + k - 1]
            whole = np.where(more, _next(whole, keys[np.minimum(at + k, n - 1)]), whole)
            length += more
        _, one, counts = np.unique(whole, return_index=True, return_counts=True)
        at, length = at[one], length[one]
        kind = (pairs[at] >> np.uint64(64 - CLASSES)).astype(np.int64)
        third = np.where(length > 2, keys[np.minimum(at + 2, n - 1)], 0) if n else at
        part = first[kind] + (third % split[kind].astype(np.uint64)).astype(np.int64)
        for p, i, size, count in zip(part.tolist(), at.tolist(), length.tolist(), counts.tolist()):
            yield p, words.lang(i), "".join(words.word(j) + " " for j in range(i, i + size)), count

    schema = pa.schema([("part", pa.int64()), ("lang", pa.string()), ("suffix", pa.string()), ("n", pa.int64())])
    return _over_words(docs, rows, schema, "part long, lang string, suffix string, n long")


def _tree_counts(rows: Iterator[tuple], min_count: int) -> Iterator[tuple]:
    """Phrases and counts from sorted suffixes. Only the path to the current
    leaf is held: a node that is left passes its count on to its parent."""
    tree, path = None, []

    def leave(depth: int) -> Iterator[tuple]:
        while len(path) > depth:
            phrase = " ".join(word for word, _ in path)
            _, n = path.pop()
            if path:
                path[-1][1] += n
                if n >= min_count or len(path) == 1:  # a pair may be split over several groups
                    yield tree[1], phrase, n

    for part, lang, suffix, n in rows:
        words, shared = suffix.split(" ")[:-1], 0
        if tree == (part, lang):
            while shared < min(len(words), len(path)) and path[shared][0] == words[shared]:
                shared += 1
        yield from leave(shared)
        tree = part, lang
        path += [[w, 0] for w in words[shared:]]
        path[-1][1] += n
    yield from leave(0)


def count_phrases(docs: DataFrame, words: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                  group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """(lang, phrase, n) for all phrases of 2 to ``max_words`` words that occur
    at least ``min_count`` times; ``words`` has those words that do."""
    pairs = saved(_count_pairs(docs, _bitmap(words)).where(F.col("n") >= min_count), "phrase-pairs")
    suffixes = _suffixes(docs, _bitmap(pairs), *_groups(pairs, group_suffixes), max_words)
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
    counted = (suffixes.repartition("part").sortWithinPartitions("part", "lang", "suffix")
               .mapInArrow(lambda batches: batches_of(_tree_counts(rows_of(batches), min_count), schema), "lang string, phrase string, n long"))
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _part(start, size) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def _exact(c: str, digits: int = 15) -> Column:
    return F.col(c).cast(f"decimal({digits},0)")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP,
                 swallowed_percent: int = 100, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Each language's ``top`` phrases: lang, rank, phrase, its count a, the
    counts l and r of the two parts at its weakest cut, the language's words n
    and the score 1000 * a * n / (l * r), rounded down.

    A phrase inside a longer frequent one is left out if the longer one makes up
    ``swallowed_percent`` of its occurrences. Ties go to the earlier cut, the
    more frequent phrase and then the first one in byte order."""
    docs = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    words = saved(count_words(docs), "phrase-words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.where(F.col("n") >= min_count)
    phrases = saved(count_phrases(docs, frequent, min_count, max_words, group_suffixes), "phrases")
    counts = frequent.select("lang", "phrase", "n").union(phrases)

    listed = phrases.withColumn("words", F.split("phrase", " "))
    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1),
                      i -> array_join(slice(words, i, n), ' '))))""")
    longer = (listed.where("size(words) > 2").select("lang", "n", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longest")))
    kept = (listed.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longest").isNull() | (100 * F.col("longest") < swallowed_percent * F.col("n"))))

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"),
                       _part(F.col("k") + 1, F.size("words")).alias("right"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .join(totals, "lang")
              .withColumns({"above": _exact("a") * F.lit(1000).cast("decimal(4,0)") * _exact("total", 16), "below": _exact("l") * _exact("r")})
              .withColumn("score", F.expr("above div below")))
    weakest = (scored.groupBy("lang", "phrase", "a", F.col("total").alias("n"))
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))

    best = [F.desc("score"), F.desc("a"), "phrase"]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)  # so that no task ranks a whole language
    short = weakest.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    return (short.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
