"""Toxicity scores from a recurrent network over overlapping windows.

The network learns from a bounded sample of labelled documents, on the Spark
driver; every document is then scored on the executors, over all its windows.
A document is as toxic as its worst window. Only labels of whole documents are
known, so training goes twice over the sample: first every window has its
document's label, then only those windows of toxic documents count that the
first pass found worse than nearly all clean windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm.recurrent import Lexicon, WindowNetwork
from quotestream.llm.text import slices, word_hashes

WINDOW_WORDS = 32
STRIDE_WORDS = 16
#: Bounds of the training sample: documents of each label, and their characters.
SAMPLE_DOCS = 1500
SAMPLE_CHARS = 10_000
#: Features beside the word itself: its first 4 and 6 bytes and its last 4.
AFFIXES = (4, 6, -4)
#: A feature counts if one in so many sampled documents has it, and six at least.
RARE = 250
#: One sampled document in so many is kept from training, to calibrate the scores.
CALIBRATE = 4
MAX_FEATURES = 20_000
BATCH_WINDOWS = 1024
#: A small sample is gone over again until the network has made so many steps.
MIN_STEPS = 80
THRESHOLD = 0.7


def windows(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and texts of all overlapping windows, given where each
    text's words start; a text without words has none."""
    sizes = np.diff(firsts)
    counts = np.where(sizes > 0, np.maximum(1, -(-(sizes - STRIDE_WORDS) // STRIDE_WORDS)), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = firsts[text] + nth * STRIDE_WORDS
    return starts, np.minimum(starts + WINDOW_WORDS, firsts[text + 1]), text


@dataclass
class ToxicityModel:
    lexicons: list[Lexicon]
    network: WindowNetwork
    slope: float = 1.0
    shift: float = 0.0

    def features(self, hashes: np.ndarray) -> np.ndarray:
        return np.stack([known(hashes[:, i]) for i, known in enumerate(self.lexicons)], axis=1)

    def worst(self, texts: pa.Array) -> np.ndarray:
        """The highest log-odds among each text's windows; without any, -inf."""
        out = np.full(len(texts), -np.inf)
        for at, some in slices(texts):
            hashes, firsts = word_hashes(some, affixes=AFFIXES)
            starts, ends, text = windows(firsts)
            if len(starts):
                np.maximum.at(out, at + text, self.network.log_odds(self.features(hashes), starts, ends, WINDOW_WORDS))
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-self.slope * self.worst(texts) - self.shift))


def _lexicon(hashes: np.ndarray, docs: np.ndarray, min_docs: float) -> Lexicon:
    """Features in at least ``min_docs`` documents, the most common first."""
    order = np.lexsort([docs, hashes])
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(hashes[order]) != 0) | (np.diff(docs[order]) != 0)
    found, counts = np.unique(hashes[order][fresh], return_counts=True)
    best = np.lexsort([found, -counts])[:MAX_FEATURES]
    return Lexicon(found[best[counts[best] >= min_docs]])


def train(texts: pa.Array, labels: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Fit the network to whole labelled texts, and its scores to their labels."""
    random = np.random.default_rng(seed)
    hashes, firsts = word_hashes(texts, affixes=AFFIXES)
    docs = np.repeat(np.arange(len(labels)), np.diff(firsts))
    lexicons = [_lexicon(hashes[:, i], docs, max(6, len(labels) / RARE)) for i in range(hashes.shape[1])]
    model = ToxicityModel(lexicons, WindowNetwork([len(x.hashes) for x in lexicons], seed))
    features = model.features(hashes)
    del hashes, docs  # the largest arrays by far, on the driver
    starts, ends, text = windows(firsts)

    def batches(chosen: np.ndarray) -> Iterator[tuple]:
        n = -(-len(chosen) // BATCH_WINDOWS)
        for _ in range(-(-MIN_STEPS // n)):
            for at in np.array_split(random.permutation(chosen), n):
                words = starts[at] + np.arange(WINDOW_WORDS)[:, None]
                inside = words < ends[at]
                yield features[np.where(inside, words, starts[at])], inside, labels[text[at]].astype(np.float32)

    apart = random.random(len(labels)) < 1 / CALIBRATE
    learned = ~apart[text]
    toxic, clean = np.flatnonzero(learned & (labels[text] == 1)), np.flatnonzero(learned & (labels[text] == 0))
    if len(toxic) and len(clean):
        model.network.fit(batches(np.concatenate([toxic, clean])))
        log_odds = model.network.log_odds(features, starts, ends, WINDOW_WORDS)
        worst = np.full(len(labels), -np.inf)
        np.maximum.at(worst, text, log_odds)
        usual = np.quantile(log_odds[clean], 0.995)
        sure = toxic[(log_odds[toxic] > usual) | (log_odds[toxic] == worst[text[toxic]])]
        model.network.fit(batches(np.concatenate([sure, clean])), rate=0.005)
        model.slope, model.shift = _calibrated(model.worst(texts.filter(pa.array(apart))), labels[apart])
    return model


def _calibrated(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from log-odds to labels."""
    known = np.isfinite(log_odds)
    if not 0 < labels[known].sum() < known.sum():
        return 1.0, 0.0
    middle, spread = log_odds[known].mean(), log_odds[known].std() + 1e-6
    x, y = np.stack([(log_odds[known] - middle) / spread, np.ones(known.sum())], axis=1), labels[known]
    at = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ at))
        # the light pull towards 0 keeps the slope finite when the labels part cleanly
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (p - y) + 0.1 * at)
    slope = max(float(at[0]) / spread, 0.01)
    return slope, float(at[1]) - slope * middle


def held_out(doc_id) -> F.Column:
    """Documents whose labels are never learned from, to measure accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from at most SAMPLE_DOCS documents of each label, chosen by a hash
    among those that aren't held out and have at most SAMPLE_CHARS characters."""
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").where(~held_out("doc_id")).select("doc_id", "toxic")
    chosen = [known.where(F.col("toxic") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS) for v in (0, 1)]
    # a bounded number of ids, so it may be sent to every executor
    sample = (docs.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text")
              .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").orderBy("doc_id").toArrow())
    return train(sample.column("text").combine_chunks(), sample.column("toxic").to_numpy())


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1 for each whole text. A
    null text, or one without a letter or digit, scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.withColumn("toxicity", F.lit(0.0)).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = pa.array(shared.value.score(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(scored, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with their columns."""
    scores = toxicity_scores(docs.select(F.struct(*docs.columns).alias("doc"), "text"), train_on(docs, labels))
    return scores.where(F.col("toxicity") < threshold).select("doc.*")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, and whether its label was held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train_on(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scores = toxicity_scores(docs, model)
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
