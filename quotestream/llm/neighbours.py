"""Approximate nearest neighbours with learned partitions.

A neighbour graph over a bounded sample is cut into parts of equal size with
few edges between them, and a small network learns which part a vector belongs
to, and in which parts a query's neighbours lie. Every row goes to its most
probable part; a query visits several, and its neighbours there are ranked by
their exact inner products.

A long vector can have a large inner product with queries that point elsewhere. For
learning and routing, rows therefore get one more component that makes all of them
equally long, and queries a zero: then the nearest by angle are those with the
largest inner products.

Parts are searched in blocks of bounded size on both sides, so one popular part,
or one very common vector, is the work of many tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestream.llm.storage import saved

#: Vectors that the partition is learned from.
SAMPLE_ROWS = 8192
#: A part has about so many rows, as far as the sample can tell that many parts apart.
PART_ROWS = 4096
MAX_PARTS = 256
GRAPH_NEIGHBOURS = 12
HIDDEN = 64
#: A query visits parts until their probabilities reach this sum, and three at least.
VISITED_SHARE = 0.995
BLOCK_ROWS = 8192
BLOCK_QUERIES = 2048
NEIGHBOURS = 20
QUERY_EVERY = 20


def _halves(vectors: np.ndarray, rows: np.ndarray, depth: int) -> list[np.ndarray]:
    """Balanced first parts: halve along the main direction, again and again."""
    if not depth:
        return [rows]
    centred = vectors[rows] - vectors[rows].mean(axis=0)
    direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    order = rows[np.argsort(centred @ direction, kind="stable")]
    return [p for half in np.array_split(order, 2) for p in _halves(vectors, half, depth - 1)]


def extended_rows(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Rows of length 1: as a share of the longest, and what is missing."""
    x = vectors / longest
    return np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))])


def extended_queries(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros(len(vectors))])


def partition_graph(vectors: np.ndarray, depth: int, rounds: int = 12) -> np.ndarray:
    """A balanced partition of the neighbour graph into 2**depth parts: rows move
    to the part that holds most of their neighbours while it has room."""
    n, parts = len(vectors), 1 << depth
    near = np.empty((n, min(GRAPH_NEIGHBOURS, n - 1)), np.int64)
    for i in range(0, n, 1024):
        scores = vectors[i:i + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(i, i + len(scores))] = -np.inf
        near[i:i + 1024] = np.argpartition(-scores, near.shape[1] - 1, axis=1)[:, :near.shape[1]]
    part = np.empty(n, np.int64)
    for i, rows in enumerate(_halves(vectors, np.arange(n), depth)):
        part[rows] = i
    room = np.full(parts, math.ceil(1.1 * n / parts)) - np.bincount(part, minlength=parts)
    for _ in range(rounds):
        votes = np.zeros((n, parts), np.int32)
        np.add.at(votes, (np.repeat(np.arange(n), near.shape[1]), part[near].ravel()), 1)
        np.add.at(votes, (near.ravel(), np.repeat(part, near.shape[1])), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), part]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if room[best[i]] > 0:
                room[best[i]] -= 1
                room[part[i]] += 1
                part[i] = best[i]
                moved += 1
        if not moved:
            break
    return part


@dataclass
class Router:
    """A network with one hidden layer from an extended vector to parts."""
    weights: list[np.ndarray]

    @classmethod
    def fit(cls, vectors: np.ndarray, wanted: np.ndarray, epochs: int = 30, seed: int = 7) -> "Router":
        """Learn the ``wanted`` probabilities of all parts for each vector."""
        random = np.random.default_rng(seed)
        size = [vectors.shape[1], HIDDEN, wanted.shape[1]]
        w = [a for i, o in zip(size, size[1:]) for a in (random.normal(0, (2 / i) ** 0.5, (i, o)), np.zeros(o))]
        first, second, step = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w], 0
        for _ in range(epochs):
            for at in np.array_split(random.permutation(len(vectors)), -(-len(vectors) // 256)):
                step += 1
                x = vectors[at]
                hidden = np.maximum(x @ w[0] + w[1], 0)
                error = (cls._softmax(hidden @ w[2] + w[3]) - wanted[at]) / len(at)
                back = (error @ w[2].T) * (hidden > 0)
                for i, g in enumerate((x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
                    first[i] += 0.1 * (g - first[i])
                    second[i] += 0.001 * (g * g - second[i])
                    w[i] -= 0.005 * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
        return cls(w)

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        e = np.exp(x - x.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return self._softmax(np.maximum(x @ self.weights[0] + self.weights[1], 0) @ self.weights[2] + self.weights[3])

    def visits(self, vectors: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, part) for all parts that each vector visits."""
        p = self.probabilities(vectors)
        order = np.argsort(-p, axis=1, kind="stable")
        before = np.cumsum(np.take_along_axis(p, order, axis=1), axis=1) - np.take_along_axis(p, order, axis=1)
        row, nth = np.nonzero((before < share) | (np.arange(p.shape[1]) < 3))
        return row, order[row, nth]


def learn_partition(sample: np.ndarray, n_rows: int, longest: float) -> Router:
    depth = max(0, round(math.log2(max(1, min(n_rows / PART_ROWS, MAX_PARTS, len(sample) / 32)))))
    rows, queries = extended_rows(sample, longest), extended_queries(sample)
    part = np.eye(1 << depth)[partition_graph(rows, depth) if depth else np.zeros(len(rows), np.int64)]
    near = np.empty_like(part)
    for i in range(0, len(queries), 1024):  # where the neighbours of each sampled vector lie, were it a query
        scores = queries[i:i + 1024] @ rows.T
        scores[np.arange(len(scores)), np.arange(i, i + len(scores))] = -np.inf
        k = min(GRAPH_NEIGHBOURS, len(rows))
        near[i:i + 1024] = part[np.argpartition(-scores, k - 1, axis=1)[:, :k]].mean(axis=1)
    return Router.fit(np.concatenate([rows, queries]), np.concatenate([part, near]))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple:
    """(query, row, score) of each query's k best rows, ties to smaller ids."""
    found = []
    for i in range(0, len(queries), 256):
        scores = queries[i:i + 256] @ rows.T
        scores[query_ids[i:i + 256, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), -np.inf)
        # matrix products may differ in the last bits, so near ties are scored anew, each in the same way
        q, r = np.nonzero((scores >= least[:, None] - 1e-9 * (1 + np.abs(least[:, None]))) & np.isfinite(scores)) \
            if len(ids) > k else np.nonzero(np.isfinite(scores))
        exact = np.concatenate([(queries[i + q[a:a + 65536]] * rows[r[a:a + 65536]]).sum(axis=1) for a in range(0, len(q), 65536)] or [np.zeros(0)])
        order = np.lexsort([ids[r], -exact, q])
        nth = np.arange(len(q)) - np.searchsorted(q, q)
        kept = order[nth < k]
        found.append((query_ids[i + q[kept]], ids[r[kept]], exact[kept]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, share: float = VISITED_SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score) for the k rows with the largest inner
    products found for each query. ``vectors`` has vec_id and embedding, of one
    length. Rows without an id, and vectors that are null, zero or hold nulls or
    non-finite numbers, take no part; rows that repeat an id count once."""
    spark = vectors.sparkSession
    numbers = F.col("embedding").cast("array<double>")
    usable = (vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL")
              .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0))
              .select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("embedding"), is_query.alias("is_query"))
              .dropDuplicates(["vec_id"]))
    usable = saved(usable, "vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    n_rows, longest = usable.agg(F.count("*"), F.max(length)).first()
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    if not n_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router = spark.sparkContext.broadcast(learn_partition(_matrix(sample.column(0).combine_chunks()), n_rows, longest))

    def placed(visiting: bool):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    x = _matrix(batch.column("embedding"))
                    row, part = (router.value.visits(extended_queries(x), share) if visiting
                                 else (np.arange(len(x)), router.value.probabilities(extended_rows(x, longest)).argmax(axis=1)))
                    yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(part)], ["vec_id", "embedding", "part"])
        return place

    schema = "vec_id long, embedding array<double>, part long"
    rows = usable.select("vec_id", "embedding").mapInArrow(placed(False), schema)
    queries = usable.where("is_query").select("vec_id", "embedding").mapInArrow(placed(True), schema)

    def blocks(df: DataFrame, size: int) -> Column:
        """Number of blocks by part; one small number for each part."""
        counts = {r["part"]: -(-r["count"] // size) for r in df.groupBy("part").count().collect()}
        return F.coalesce(F.get(F.lit([counts.get(i, 1) for i in range(MAX_PARTS)]), F.col("part")), F.lit(1))

    row_blocks, query_blocks = blocks(rows, BLOCK_ROWS), blocks(queries, BLOCK_QUERIES)
    own = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), (n - 1).cast("int")))
    rows = rows.select("*", own(row_blocks).alias("r"), every(query_blocks).alias("q"))
    queries = queries.select("*", every(row_blocks).alias("r"), own(query_blocks).alias("q"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(left) or not len(right):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        sides = [x for t in (left, right) for x in (t.column("vec_id").to_numpy(), _matrix(t.column("embedding").combine_chunks()))]
        return pa.table([pa.array(x) for x in best_in_block(*sides, k)], names)

    keys = ["part", "r", "q"]
    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % QUERY_EVERY == 0)
