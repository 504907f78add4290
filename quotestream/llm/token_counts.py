"""Token totals that are kept up to date by changes alone.

Every batch of changes becomes signed entries: a new document adds its tokens,
a deleted one takes away what it had added, a revised one does both. The
entries' sums by source, language and tokenizer version are the batch's rollup,
and the totals are the sums of all rollups, so no batch reads the corpus anew.

A batch counts once, however often it is sent. Each attempt writes to a folder
of its own; of a batch's finished attempts the first by name counts, and an
unfinished one is never read.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm.storage import saved
from quotestream.llm.tokens import encoder

KEYS = ["source", "lang", "tokenizer"]
ENTRIES = "doc_id long, source string, lang string, tokenizer string, docs long, tokens long"
ROLLUPS = "source string, lang string, tokenizer string, docs long, tokens long"


def count_tokens(docs: DataFrame, path: str, version: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) for each row of ``docs``; null
    and empty texts have no tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(ends) for _, _, ends in encoder(path).encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "source", "lang"]).columns,
                                              pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))], ["doc_id", "source", "lang", "tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", "text")
            .mapInArrow(count, "doc_id long, source string, lang string, tokens long").withColumn("tokenizer", F.lit(version)))


class TokenRollup:
    """Token totals below one folder of shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def _finished(self, table: str) -> dict[str, str]:
        """The attempt that counts for each batch."""
        hadoop = self._spark.sparkContext._jvm.org.apache.hadoop.fs
        pattern = hadoop.Path(f"{self._path}/{table}/*/*/_SUCCESS")
        found = pattern.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        attempts = sorted(str(f.getPath().getParent()) for f in found)
        return {a.rsplit("/", 2)[1]: a for a in reversed(attempts)}

    def _read(self, table: str, schema: str) -> DataFrame:
        paths = [*self._finished(table).values()]
        return self._spark.read.schema(schema).parquet(*paths) if paths else self._spark.createDataFrame([], schema)

    def apply(self, batch: str, changes: DataFrame) -> None:
        """Commit a batch named by letters, digits and hyphens. ``changes`` has
        one row for each changed document: doc_id, source, lang, tokenizer and
        its tokens now, or null tokens if it is deleted. Of several rows for one
        document and tokenizer the one with most tokens counts, ties going to
        the last source and language. Deleting an unknown document changes nothing; rows without a
        doc_id are ignored."""
        if not batch.replace("-", "").isalnum():
            raise ValueError(f"not a name for a batch: {batch!r}")
        if batch not in self._finished("entries"):
            last = F.max(F.struct("tokens", "source", "lang")).alias("last")
            # saved, since both the new entries and the search for old ones read it, and counting tokens is slow
            new = saved(changes.where("doc_id IS NOT NULL").groupBy("doc_id", "tokenizer").agg(last)
                        .select("doc_id", "last.source", "last.lang", "tokenizer", "last.tokens"), "token-changes")
            added = new.where("tokens IS NOT NULL").select("doc_id", *KEYS, F.lit(1).cast("long").alias("docs"), "tokens")
            # what the changed documents have added so far, with the opposite sign
            held = (self._read("entries", ENTRIES).join(new.select("doc_id", "tokenizer"), ["doc_id", "tokenizer"], "left_semi")
                    .groupBy("doc_id", *KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs <> 0")
                    .select("doc_id", *KEYS, (-F.col("docs")).alias("docs"), (-F.col("tokens")).alias("tokens")))
            added.union(held).write.parquet(f"{self._path}/entries/{batch}/{uuid.uuid4().hex}")
        if batch not in self._finished("rollups"):
            entries = self._spark.read.schema(ENTRIES).parquet(self._finished("entries")[batch])
            (entries.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
             .write.parquet(f"{self._path}/rollups/{batch}/{uuid.uuid4().hex}"))

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version."""
        return (self._read("rollups", ROLLUPS).groupBy(*KEYS)
                .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs <> 0"))
