"""A Merkle manifest of a document table, and proofs for many documents at once.

Each source has a tree over its documents in ascending ``doc_id``; the roots of
these trees, in order of source, are the leaves of a tree over all sources. A
node is the SHA-256 of its up to three children. Whoever knows the root can
tell from a document and its proof, the digests beside its path upwards, whether
the document is still as it was.

Proofs are made by octopus multiproof. Neighbouring documents share most of
their paths, so a block of them is proved together: it works out the smallest
set of nodes that its own documents don't give, fetches each of these once,
derives all nodes in between and reads every document's proof off the result.

Nulls are told apart from empty texts and come first in any order. Rows that
share a ``doc_id`` are told apart by source and content. An empty table has no
root. Extra columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.llm.arrow import batches_of, rows_of
from quotestream.llm.storage import saved

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
FANOUT = 3
#: Levels that one task builds above a run of neighbouring nodes.
SUBTREE_LEVELS = 9
#: Documents that are proved together.
BLOCK_DOCUMENTS = 8192
#: The tree over all sources. A source's own tree is named "=" and the source, or "" for null.
TOP = "/"

NODES = "tree string, level int, at long, n long, digest string"
PROOFS = """leaf string, subroot string, root string, proof array<struct<before: string, after: string>>,
    folded_root string, verified boolean"""


@dataclass
class Manifest:
    """``leaves`` has a row for each document: doc_id, copy, leaf, its tree, its
    place ``at`` among the tree's ``n`` leaves, the tree's place ``tree_at``
    among ``trees`` and its ``place`` among all documents. ``nodes`` has the
    digests of all nodes."""
    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def digest(children) -> str:
    return sha256("".join(children).encode()).hexdigest()


def _leaf() -> Column:
    """Each field as its length in bytes, a colon and its text, or "-" for null."""
    texts = [F.col(c).cast("string") for c in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _leaves(docs: DataFrame) -> DataFrame:
    """(doc_id, tree, leaf, copy); rows with equal doc_id are numbered by copy."""
    leaves = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
                         _leaf().alias("leaf"))
    return leaves.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("tree", "leaf")))


def _in_order(rows: DataFrame, place: str, *order: str) -> DataFrame:
    """``rows`` with their position, from 0, in ascending order. Each task
    numbers its own stretch; only the stretches' sizes are added up in one."""
    at = F.monotonically_increasing_id()  # the task's number, then 33 bits for the row's
    rows = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", at), place)
    sizes = rows.groupBy(F.shiftright("row", 33).alias("part")).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (rows.withColumn("part", F.shiftright("row", 33)).join(sizes.select("part", before.alias("before")), "part")
            .withColumn(place, F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1)).drop("part", "before", "row"))


def _subtrees(nodes: DataFrame, level: int, levels: int) -> DataFrame:
    """The ``levels`` levels above all nodes of a level, fewer where a tree ends."""
    span = FANOUT ** levels
    runs = nodes.withColumn("run", F.floor(F.col("at") / span)).repartition("tree", "run").sortWithinPartitions("tree", "at")
    schema = pa.schema([("tree", pa.string()), ("level", pa.int32()), ("at", pa.int64()), ("n", pa.int64()), ("digest", pa.string())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (tree, run, n), members in groupby(rows_of(batches), lambda r: (r[0], r[1] // span, r[2])):
            found, at = [r[3] for r in members], run * span
            for up in range(1, levels + 1):
                if n == 1:
                    break
                found, at, n = [digest(found[i:i + FANOUT]) for i in range(0, len(found), FANOUT)], at // FANOUT, -(-n // FANOUT)
                yield from ((tree, level + up, at + i, n, d) for i, d in enumerate(found))

    return runs.select("tree", "at", "n", "digest").mapInArrow(lambda batches: batches_of(build(batches), schema), NODES)


def _grow(leaves: DataFrame, levels: int) -> DataFrame:
    """All nodes of the trees over ``leaves`` (tree, at, n, digest)."""
    level, tables = 0, [leaves.select("tree", F.lit(0).alias("level"), "at", "n", "digest")]
    top = tables[0].where("n > 1")
    while not top.isEmpty():
        tables.append(saved(_subtrees(top, level, levels), "merkle-nodes"))
        level += levels
        top = tables[-1].where((F.col("level") == level) & (F.col("n") > 1))
    return reduce(DataFrame.union, tables)


def build_manifest(docs: DataFrame, subtree_levels: int = SUBTREE_LEVELS) -> Manifest:
    """The manifest of all rows of ``docs`` (doc_id, source, lang, n_chars, text)."""
    # digests are saved before they are sorted, since sorting by range reads its input twice
    ordered = saved(_in_order(saved(_leaves(docs), "merkle-leaves"), "place", "tree", "doc_id", "copy"), "merkle-order")
    trees = _in_order(ordered.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("n")), "tree_at", "tree")
    trees = saved(trees, "merkle-trees")
    n_trees = trees.count()
    leaves = ordered.join(trees, "tree").select("doc_id", "copy", "leaf", "tree", (F.col("place") - F.col("first")).alias("at"),
                                                "n", "tree_at", F.lit(n_trees).cast("long").alias("trees"), "place")
    nodes = _grow(leaves.select("tree", "at", "n", F.col("leaf").alias("digest")), subtree_levels)
    roots = nodes.where("n = 1").join(trees.select("tree", "tree_at"), "tree")
    above = _grow(roots.select(F.lit(TOP).alias("tree"), F.col("tree_at").alias("at"), F.lit(n_trees).cast("long").alias("n"),
                               "digest"), subtree_levels)
    root = above.where("n = 1").first()
    return Manifest(leaves, nodes.union(above), root and root.digest)


def missing_nodes(n: int, at: np.ndarray) -> Iterator[tuple[int, int]]:
    """(level, position) of the fewest nodes that, with the leaves ``at`` of a
    tree of ``n``, give the tree's root."""
    level = 0
    while n > 1:
        parents = np.unique(at // FANOUT)
        children = (parents[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        yield from ((level, int(c)) for c in np.setdiff1d(children[children < n], at))
        at, n, level = parents, -(-n // FANOUT), level + 1


def _paths(n: int, leaves: dict[int, str], fetched: dict[tuple[int, int], str]) -> tuple[str, dict[int, tuple]]:
    """A tree's root, and for each of ``leaves`` the digests before and after
    its path on every level. Nodes that leaves share are derived once."""
    known, runs, level = leaves, [], 0
    while n > 1:
        run = {p: [known.get(c) or fetched[level, c] for c in range(p * FANOUT, min(n, (p + 1) * FANOUT))]
               for p in {c // FANOUT for c in known}}
        runs.append((known, run))
        known, n, level = {p: digest(children) for p, children in run.items()}, -(-n // FANOUT), level + 1
    paths = {0: ()}
    for nodes, run in reversed(runs):
        paths = {c: (("".join(run[c // FANOUT][:c % FANOUT]), "".join(run[c // FANOUT][c % FANOUT + 1:])), *paths[c // FANOUT])
                 for c in nodes}
    return known[0], paths


def _prove(rows: list[tuple], root: str) -> Iterator[tuple]:
    """Proofs of one block, from its fetched nodes and its documents."""
    fetched, trees = {}, {}
    for tree, level, at, n, tree_at, n_trees, node, doc_id, claimed in rows:
        if level is not None:
            fetched.setdefault(tree, {})[level, at] = node
        elif tree is not None:
            trees.setdefault((tree, n, tree_at, n_trees), {})[at] = node
    proved = {key: _paths(key[1], leaves, fetched.get(key[0], {})) for key, leaves in trees.items()}
    above = {}
    if trees:
        _, above = _paths(next(iter(trees))[3], {key[2]: subroot for key, (subroot, _) in proved.items()}, fetched.get(TOP, {}))
    for tree, level, at, n, tree_at, n_trees, node, doc_id, claimed in rows:
        if level is None and tree is None:
            yield doc_id, None, None, root, None, None, False
        elif level is None:
            subroot, paths = proved[tree, n, tree_at, n_trees]
            proof = paths[at] + above[tree_at]
            folded = reduce(lambda d, beside: digest((beside[0], d, beside[1])), proof, claimed)
            yield doc_id, node, subroot, root, proof, folded, folded == root


def audit(docs: DataFrame, manifest: Manifest, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Prove each row of ``docs`` as it is now against the manifest.

    Returns doc_id, the manifest's ``leaf`` and ``subroot`` for it, the
    ``root``, its ``proof`` (digests before and after its path, from the leaf
    up), the root that its present content gives with that proof, and whether
    both agree. A row whose doc_id the manifest lacks has no proof and fails."""
    held = manifest.leaves.withColumnsRenamed({"doc_id": "held_id", "copy": "held_copy", "tree": "held_tree", "leaf": "node"})
    now = _leaves(docs).withColumnRenamed("leaf", "claimed").drop("tree")
    unknown = -F.lit(1) - F.pmod(F.xxhash64("doc_id", "copy"), F.lit(1024))
    found = now.join(held, F.col("doc_id").eqNullSafe(F.col("held_id")) & (F.col("copy") == F.col("held_copy")), "left")
    rows = saved(found.select(
        F.coalesce(F.floor(F.col("place") / block_documents), unknown).alias("block"), "place", F.col("held_tree").alias("tree"),
        F.lit(None).cast("int").alias("level"), "at", "n", "tree_at", "trees", "node", "doc_id", "claimed"), "merkle-audit")
    wanted_schema = pa.schema([("block", pa.int64()), ("tree", pa.string()), ("level", pa.int32()), ("at", pa.int64())])

    def want(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block, members in groupby(rows_of(batches), lambda r: r[0]):
            trees, above = {}, {}
            for _, tree, at, n, tree_at, n_trees in members:
                trees.setdefault((tree, n), set()).add(at)
                above.setdefault((TOP, n_trees), set()).add(tree_at)
            for (tree, n), at in (trees | above).items():
                yield from ((block, tree, level, c) for level, c in missing_nodes(n, np.array([*at])))

    wanted = (rows.where("place IS NOT NULL").select("block", "tree", "at", "n", "tree_at", "trees")
              .repartition("block").sortWithinPartitions("block")
              .mapInArrow(lambda batches: batches_of(want(batches), wanted_schema), "block long, tree string, level int, at long"))
    nothing = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("place", "n", "tree_at", "trees", "doc_id", "claimed")]
    fetched = (wanted.join(manifest.nodes.select("tree", "level", "at", F.col("digest").alias("node")), ["tree", "level", "at"])
               .select("block", "tree", "level", "at", "node", *nothing).select(rows.columns))
    root, id_field = manifest.root, rows.select("doc_id").schema
    schema = pa.schema([("doc_id", pa.from_numpy_dtype(np.int64)), *[(c, pa.string()) for c in ("leaf", "subroot", "root")],
                        ("proof", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))),
                        ("folded_root", pa.string()), ("verified", pa.bool_())])

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, members in groupby(rows_of(batches), lambda r: r[0]):
            yield from _prove([r[1:] for r in members], root)

    return (rows.union(fetched).repartition("block").sortWithinPartitions("block", "place")
            .select("block", "tree", "level", "at", "n", "tree_at", "trees", "node", "doc_id", "claimed")
            .mapInArrow(lambda batches: batches_of(prove(batches), schema, 1024), f"doc_id {id_field[0].dataType.simpleString()}, {PROOFS}"))
