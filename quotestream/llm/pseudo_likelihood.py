"""Masked pseudo-likelihood: how well each word fits between its neighbours.

A window network predicts the class of a masked word from the classes of the
words on both sides; the word's share of its class does the rest. A document's
score is the sum of these conditional log-probabilities over all its words.

The network sees words only by class, so all it can learn from a corpus is how
often each class stands between each two others. Spark counts that over every
window of every document; training on the counts equals training on the corpus,
and its cost depends on the number of classes alone.

Words are told apart by a hash with 2**16 values. Class 0 stands for the place
before the first and after the last word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm.text import slices, word_hashes

WORD_BITS = 16
CLASSES = 64
#: So many of the commonest words are a class of their own.
OWN_CLASS = 40
EMBEDDING = 24
HIDDEN = 48
STEPS = 400


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, firsts = word_hashes(texts)
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), firsts


def _neighbours(classes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes to the left and right of each word of each text."""
    left, right = np.zeros_like(classes), np.zeros_like(classes)
    left[1:], right[:-1] = classes[:-1], classes[1:]
    starts = firsts[:-1][np.diff(firsts) > 0]
    left[starts] = 0
    right[np.concatenate([starts[1:], firsts[-1:]])[:len(starts)] - 1] = 0
    return left, right


def word_classes(counts: np.ndarray) -> np.ndarray:
    """A class from 1 to CLASSES for each word: the commonest have their own,
    the others share the rest so that each class covers as much of the corpus."""
    order = np.argsort(-counts, kind="stable")
    classes = np.empty(len(counts), np.int64)
    classes[order[:OWN_CLASS]] = np.arange(1, OWN_CLASS + 1)
    rest = order[OWN_CLASS:]
    before = np.cumsum(counts[rest]) - counts[rest]
    classes[rest] = OWN_CLASS + 1 + before * (CLASSES - OWN_CLASS) // max(1, counts[rest].sum())
    return np.minimum(classes, CLASSES)


@dataclass
class WindowModel:
    classes: np.ndarray
    #: Log-probability of each word within its class.
    within: np.ndarray
    #: The network's log-probabilities for [left, right, class - 1].
    between: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of words and summed log-probability of each text."""
        sizes, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, some in slices(texts):
            words, firsts = _words(some)
            classes = self.classes[words]
            each = self.between[(*_neighbours(classes, firsts), classes - 1)] + self.within[words]
            text = np.repeat(np.arange(len(some)), np.diff(firsts))
            sizes.append(np.diff(firsts))
            sums.append(np.bincount(text, each, len(some)))
        return np.concatenate(sizes), np.concatenate(sums)


def train_network(windows: np.ndarray, seed: int = 7) -> np.ndarray:
    """Fit the network to counts [left, right, class - 1] with Adam and return
    its log-probabilities for every window."""
    random = np.random.default_rng(seed)
    n = windows.shape[0]
    left, right = (x.ravel() for x in np.indices((n, n)))
    counts = windows.reshape(n * n, -1).astype(float)
    seen = np.flatnonzero(counts.sum(axis=1))
    totals, share = counts[seen].sum(axis=1, keepdims=True), 1 / max(1.0, counts.sum())
    w = [random.normal(0, 0.3, (n, EMBEDDING)), random.normal(0, 0.3, (n, EMBEDDING)),
         random.normal(0, EMBEDDING ** -0.5, (2 * EMBEDDING, HIDDEN)), np.zeros(HIDDEN),
         random.normal(0, HIDDEN ** -0.5, (HIDDEN, n - 1)), np.log((counts.sum(axis=0) + 1) / (counts.sum() + n - 1))]
    first, second = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w]

    def forward(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = np.concatenate([w[0][left[at]], w[1][right[at]]], axis=1)
        hidden = np.tanh(inputs @ w[2] + w[3])
        odds = hidden @ w[4] + w[5]
        odds -= odds.max(axis=1, keepdims=True)
        return inputs, hidden, odds - np.log(np.exp(odds).sum(axis=1, keepdims=True))

    for step in range(1, STEPS + 1):
        inputs, hidden, log_p = forward(seen)
        error = (np.exp(log_p) * totals - counts[seen]) * share
        back = (error @ w[4].T) * (1 - hidden * hidden)
        to_inputs = back @ w[2].T
        sides = [np.zeros_like(w[0]), np.zeros_like(w[1])]
        np.add.at(sides[0], left[seen], to_inputs[:, :EMBEDDING])
        np.add.at(sides[1], right[seen], to_inputs[:, EMBEDDING:])
        for i, g in enumerate((*sides, inputs.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
            first[i] += 0.1 * (g - first[i])
            second[i] += 0.01 * (g * g - second[i])
            w[i] -= 0.02 * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-9)
    return np.concatenate([forward(at)[2] for at in np.array_split(np.arange(n * n), 16)]).reshape(windows.shape)


def _counted(docs: DataFrame, size: int, cells) -> np.ndarray:
    """Sum over all texts of how often each of ``size`` cells occurs. Tasks add
    up their own texts first; at most ``size`` sums reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, some in slices(batch.column(0)):
                total += np.bincount(cells(some), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["cell", "n"])

    sums = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[sums.column("cell").to_numpy()] = sums.column("n").to_numpy()
    return out


def train(docs: DataFrame) -> WindowModel:
    """Learn from every window of every text."""
    counts = _counted(docs, 1 << WORD_BITS, lambda texts: _words(texts)[0])
    classes = word_classes(counts)
    shared, n = docs.sparkSession.sparkContext.broadcast(classes), CLASSES + 1

    def windows(texts: pa.Array) -> np.ndarray:
        words, firsts = _words(texts)
        of = shared.value[words]
        left, right = _neighbours(of, firsts)
        return (left * n + right) * CLASSES + of - 1

    between = train_network(_counted(docs, n * n * CLASSES, windows).reshape(n, n, CLASSES))
    # one more of each word, so that words unseen here have a probability too
    within = np.log(counts + 1) - np.log(np.bincount(classes, counts + 1, n)[classes])
    return WindowModel(classes, within, between)


def pseudo_likelihood(docs: DataFrame, model: WindowModel) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_words, log_likelihood
    and its mean per word. A text without words, or null, has 0 words, log
    likelihood 0 and no mean. Extra columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0.0).alias("log_likelihood")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums = shared.value.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(sums)], ["doc_id", "n_words", "log_likelihood"])

    return docs.select("doc_id", "text").mapInArrow(score, schema).withColumn(
        "mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))


def pseudo_likelihood_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a network trained on all of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return pseudo_likelihood(docs, train(docs))
