"""Documents that share most of their word shingles.

The join is a T-occurrence search: two sets are similar enough if one of them
stands in enough of the inverted lists of the other's shingles. DivideSkip (Li,
Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches", 2008) merges the short lists with a heap and looks the survivors up
in the long ones by binary search.

A task needs all lists of a query, so sets that may link are brought together
first, and no pair is lost. Two linked sets of bounded size differ in at most d
shingles. Dealt by hash over d + 1 bins, these leave one bin equal in both, so
each set is marked with a hash of every bin, and sets that share a mark get into
one group. (A bin that is empty in both proves nothing; its shingles are dealt
anew.) Equal sets are searched once. A group that is too large for a task is cut
into blocks, and each pair of blocks is searched together.

A text is lower-cased in ASCII only and split at ASCII white space. Fewer words
than a shingle has make one shingle of all of them; null, empty and blank texts
have none and link with nothing. A row without a doc_id belongs to the component
of documents equal to it, if there are any. Extra columns are ignored.
"""

from collections.abc import Iterator
from heapq import merge
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm.arrow import batches_of, rows_of
from quotestream.llm.components import connected_components
from quotestream.llm.storage import saved
from quotestream.llm.text import NOT_SPACE, mix, slices, word_hashes

SHINGLE_WORDS = 3
#: Shingles in both of two linked documents, in percent of those in either.
PERCENT = 90
#: Shingles of the sets in one block.
BLOCK_SHINGLES = 1 << 22
#: Shingles that share bins of their own, so that an empty bin costs little.
PART_SHINGLES = 64
DEALS = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as ascending hashes, one text after
    the other, and how many each text has."""
    words, firsts = word_hashes(pc.ascii_lower(texts), NOT_SPACE, lower=False)
    n_words = np.diff(firsts)
    owner = np.repeat(np.arange(len(n_words)), np.where(n_words, np.maximum(n_words - shingle_words + 1, 1), 0))
    size = np.minimum(n_words, shingle_words)[owner]
    at = firsts[owner] + np.arange(len(owner)) - np.searchsorted(owner, owner)
    with np.errstate(over="ignore"):
        hashes = size.astype(np.uint64)
        for k in range(shingle_words):
            more = size > k
            hashes[more] = mix(hashes[more] * _STEP + words[at[more] + k])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(n_words))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        ends = np.cumsum(sizes)
        return total[ends] - total[ends - sizes]


def _keys(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """128 bits that tell sets apart."""
    with np.errstate(over="ignore"):
        return np.stack([_sums(mix(hashes), sizes), _sums(mix(hashes * _STEP + np.uint64(1)), sizes)], axis=1)


def size_classes(largest: int, percent: int) -> np.ndarray:
    """The smallest size of each class. Linked sets are of one class or of
    neighbouring ones."""
    firsts = [1]
    while firsts[-1] <= largest:
        firsts.append(firsts[-1] * 100 ** 3 // percent ** 3 + 1)
    return np.array([*firsts, firsts[-1] * 100 ** 3 // percent ** 3 + 1])


def marks(hashes: np.ndarray, sizes: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Marks, and the set of each. Two different sets that link share a mark."""
    firsts = size_classes(int(sizes.max(initial=1)), percent)
    own = np.searchsorted(firsts, sizes, "right") - 1
    found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for higher in (0, 1):  # a set may link with larger ones of the next class, and shares that one's bins
        kind = own + higher
        top = firsts[np.minimum(kind + 1, len(firsts) - 1)] - 1
        differ = 2 * top * (100 - percent) // (100 + percent)
        parts = np.maximum(1, top // PART_SHINGLES)
        bins = differ // parts + 1  # some part has at most an average share of the differences
        takes = (sizes > 0) & (differ > 0)
        if higher:
            takes &= 100 * sizes >= percent * firsts[np.minimum(kind, len(firsts) - 1)]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        left = takes[owner]
        tokens, owner = hashes[left], owner[left]
        start = np.cumsum(np.where(takes, parts, 0)) - np.where(takes, parts, 0)  # a set's first part
        part = start[owner] + (mix(tokens) % parts[owner].astype(np.uint64)).astype(np.int64)
        for deal in range(DEALS):
            if not len(tokens):
                break
            with np.errstate(over="ignore"):
                dealt = mix(tokens * _STEP + np.uint64(deal))
                names, part_at = np.unique(part, return_inverse=True)
                holder = np.zeros(len(names), np.int64)
                holder[part_at] = owner
                width = bins[holder]
                begin = np.cumsum(width) - width
                cell = begin[part_at] + (dealt % width[part_at].astype(np.uint64)).astype(np.int64)
                sums = np.zeros(width.sum(), np.uint64)
                np.add.at(sums, cell, mix(dealt))
                full = np.bincount(cell, minlength=len(sums)) > 0
                of = np.repeat(np.arange(len(names)), width)
                place = ((names - start[holder])[of] << 32) + np.arange(len(sums)) - begin[of]
                named = mix(mix(sums + place.astype(np.uint64)) + (kind[holder][of] * DEALS + deal).astype(np.uint64))
            found.append(named[full])
            owners.append(holder[of][full])
            again = (np.bincount(of[~full], minlength=len(names)) > 0)[part_at]
            tokens, owner, part = tokens[again], owner[again], part[again]
        else:
            found.append(mix(kind[owner].astype(np.uint64)))  # a part with fewer shingles than bins
            owners.append(owner)
    return np.concatenate(found), np.concatenate(owners)


def _lists(values: np.ndarray, owners: np.ndarray, n: int) -> pa.Array:
    """A list for each of ``n`` owners."""
    order = np.argsort(owners, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values[order].view(np.int64)))


def _marked_sets(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, key, node, marks, near). Of sets that share a mark
    within one run of texts only the first keeps it, and the others name that
    one as ``near``, so a frequent mark is rare in the shuffle."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                hashes, sizes = shingle_sets(texts, shingle_words)
                keys = _keys(hashes, sizes)
                nodes = keys[:, 0]
                found, owner = marks(hashes, sizes, percent)
                _, first, same = np.unique(found, return_index=True, return_inverse=True)
                pairs = np.stack([owner, owner[first[same]]], axis=1)
                pairs = np.unique(pairs[nodes[pairs[:, 0]] != nodes[pairs[:, 1]]], axis=0)
                key = pa.array(np.ascontiguousarray(keys).view("V16").ravel().tolist(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(sizes), key, pa.array(nodes.view(np.int64)),
                     _lists(found[first], owner[first], len(sizes)), _lists(nodes[pairs[:, 1]], pairs[:, 0], len(sizes))],
                    ["doc_id", "n_shingles", "key", "node", "marks", "near"])

    return docs.select("doc_id", "text").mapInArrow(
        each, f"doc_id {id_type}, n_shingles long, key binary, node long, marks array<long>, near array<long>")


def _groups(sets: DataFrame) -> DataFrame:
    """(node, component) of all sets that marks connect."""
    marked = sets.select(F.explode("marks").alias("mark"), "node").repartition("mark").sortWithinPartitions("mark")

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_mark, last_node = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            mark = np.concatenate([last_mark, batch.column("mark").to_numpy()])
            node = np.concatenate([last_node, batch.column("node").to_numpy()])
            first = np.searchsorted(mark, mark)  # the first row with the same mark
            pairs = np.unique(np.stack([node, node[first]], axis=1)[first != np.arange(len(mark))], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            last_mark, last_node = mark[-1:], node[first[-1:]]

    near = sets.select(F.col("node").alias("a"), F.explode("near").alias("b"))
    return connected_components(marked.mapInArrow(shared, "a long, b long").union(near))


class _Index:
    """Inverted lists of some of the sets."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        tokens = np.concatenate([sets[i] for i in members])
        owners = np.repeat(members, [len(sets[i]) for i in members])
        order = np.argsort(tokens, kind="stable")  # owners stay ascending within a list
        self._terms, starts = np.unique(tokens[order], return_index=True)
        self._ends, self._owners = np.append(starts, len(tokens)), owners[order]
        self.n_members = len(members)

    def _list(self, term: int) -> np.ndarray:
        return self._owners[self._ends[term]:self._ends[term + 1]]

    def search(self, query: np.ndarray, needed: int, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Living members that stand in at least ``needed`` lists of the query's
        shingles, and in how many."""
        at = np.minimum(np.searchsorted(self._terms, query), len(self._terms) - 1)
        lists = at[self._terms[at] == query]
        if len(lists) < needed:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        lists = lists[np.argsort(self._ends[lists + 1] - self._ends[lists], kind="stable")]
        # whoever reaches the number stands in one list more than there are long ones
        short, long = lists[:len(lists) - needed + 1], lists[len(lists) - needed + 1:]
        ids, counts = np.unique(np.fromiter(merge(*[self._list(t).tolist() for t in short]), np.int64), return_counts=True)
        ids, counts = ids[alive[ids]], counts[alive[ids]]
        for left, term in zip(range(len(long) - 1, -1, -1), long):
            if not len(ids):
                break
            owners = self._list(term)
            counts = counts + (owners[np.minimum(np.searchsorted(owners, ids), len(owners) - 1)] == ids)
            able = counts + left >= needed
            ids, counts = ids[able], counts[able]
        return ids, counts


def links(sets: list[np.ndarray], percent: int = PERCENT) -> Iterator[tuple[int, int]]:
    """Pairs that connect whatever is linked. A set that has been reached is not
    searched for again, so a group of near copies costs one search of them all."""
    sizes, alive = np.array([len(s) for s in sets]), np.ones(len(sets), bool)
    index, reached, start = _Index(sets, np.arange(len(sets))), [], 0
    n_alive = len(sets)
    while n_alive:
        if reached:
            at = reached.pop()
        else:
            start += int(np.argmax(alive[start:]))
            at, alive[start], n_alive = start, False, n_alive - 1
        if n_alive and 2 * n_alive < index.n_members:
            index = _Index(sets, np.flatnonzero(alive))
        ids, shared = index.search(sets[at], -(-percent * len(sets[at]) // 100), alive)
        found = ids[100 * shared >= percent * (len(sets[at]) + sizes[ids] - shared)].tolist()
        alive[found] = False
        n_alive -= len(found)
        reached += found
        yield from ((at, i) for i in found)


def _search(members: DataFrame, docs: DataFrame, shingle_words: int, percent: int, block_shingles: int) -> DataFrame:
    """Links (a, b) between the keys of ``members`` (first, key, n, component)."""
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / block_shingles).alias("blocks"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks"))
    others = F.expr("filter(sequence(0, blocks - 1), i -> i <> block OR blocks = 1)")
    texts = (members.join(blocks, "component").withColumn("block", block)
             .join(docs.select(F.col("doc_id").alias("first"), "text"), "first"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, some in slices(batch.column("text")):
                hashes, sizes = shingle_sets(some, shingle_words)
                found = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(hashes.view(np.int64)))
                rows = batch.slice(at, len(some))
                same = pa.array([bytes(k) == held for k, held in zip(_keys(hashes, sizes), rows.column("key").to_pylist())], pa.bool_())
                yield pa.RecordBatch.from_arrays([*rows.select(["component", "blocks", "block", "key"]).columns, found],
                                                 ["component", "blocks", "block", "key", "tokens"]).filter(same)

    found = (texts.select("component", "blocks", "block", "key", "text")
             .mapInArrow(tokens, "component long, blocks long, block long, key binary, tokens array<long>")
             .withColumn("other", F.explode(others))
             .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "key", "tokens")
             .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "key"))
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = ((*ids, np.array(tokens.values).view(np.uint64)) for batch in batches for *ids, tokens in
                zip(*[c.to_pylist() for c in batch.columns[:4]], batch.column("tokens")))
        for _, group in groupby(rows, lambda r: r[:3]):
            *_, keys, sets = zip(*group)
            yield from ((keys[a], keys[b]) for a, b in links([*sets], percent))

    return found.mapInArrow(lambda batches: batches_of(search(batches), schema), "a binary, b binary")


def linked_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                     block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): the number of its
    distinct shingles and its component, named by the smallest doc_id that links
    reach."""
    sets = saved(_marked_sets(docs, shingle_words, percent), "shingle-sets")
    classes = saved(sets.where("n_shingles > 0").groupBy("key", "node")
                    .agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n")), "shingle-classes")
    members = classes.join(_groups(sets), "node").select("first", "key", "n", "component")
    found = connected_components(_search(members, docs, shingle_words, percent, block_shingles))
    reached = classes.select("key", "first").join(found.withColumnsRenamed({"node": "key"}), "key")
    names = reached.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = reached.join(names, "component").select("key", "smallest")
    named = classes.select("key", "first").join(linked, "key", "left").select("key", F.coalesce("smallest", "first").alias("component_id"))
    own = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return sets.where("n_shingles > 0").join(named, "key").select("doc_id", "n_shingles", "component_id").union(own)


def shingle_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents that share at least 90% of their three-word
    shingles."""
    return linked_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
