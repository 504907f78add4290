"""Token files: a corpus as entropy-coded token ids, written and read in
parallel.

Documents are range-partitioned by the requested order, so each task writes
one contiguous stretch of the token stream. A file is a Parquet table whose
rows are *segments*: the documents' ids and lengths, one frequency table and
the independent blocks coded with it. Spark's committer makes a lost task's
files invisible, and its rerun writes the same segments.

Null text counts as empty, so such a document holds only the end id. Documents
with equal order keys stand in the order of a hash of their text; null keys
come first. Extra columns are ignored. No document gives a table without rows.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestream.llm import rans
from quotestream.llm.tokens import encoder, tokenizer_file
from quotestream.sources.workspace import new_work_dir

#: Ids in a segment, except that a document is never split between segments.
SEGMENT_IDS = 1 << 21
BLOCK_IDS = 1 << 19

SEGMENTS = """part int, first_id long, n_ids long, docs array<long>, doc_ids array<long>, frequencies binary,
    blocks array<struct<n_ids: int, crc32: long, words: binary, states: binary, places: array<long>>>"""
DOCUMENTS = "doc_id long, part int, first_id long, n_tokens long, ids_crc32 long"


def _segment(part: int, first: int, docs: list, sizes: list[int], ids: np.ndarray) -> dict:
    table = rans.FrequencyTable.of(ids)
    return {"part": part, "first_id": first, "n_ids": len(ids), "docs": docs, "doc_ids": sizes,
            "frequencies": table.pack(),
            "blocks": [rans.encode(ids[i:i + BLOCK_IDS], table) for i in range(0, len(ids), BLOCK_IDS)]}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      order_by: list[str | Column] | None = None) -> None:
    """Encode each document's whole ``text``, end it with ``end_id`` and write
    the ids of all documents, in the order of ``order_by`` (default: doc_id)."""
    keys = {f"key{i}": F.col(c) if isinstance(c, str) else c for i, c in enumerate(order_by or ["doc_id"])}
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[c.alias(k) for k, c in keys.items()])
               .repartitionByRange(*keys)
               .sortWithinPartitions(*keys, F.xxhash64("text"))
               .select("doc_id", "text"))
    schema = pa.schema([
        ("part", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("docs", pa.list_(pa.int64())),
        ("doc_ids", pa.list_(pa.int64())), ("frequencies", pa.binary()),
        ("blocks", pa.list_(pa.struct([("n_ids", pa.int32()), ("crc32", pa.int64()), ("words", pa.binary()),
                                       ("states", pa.binary()), ("places", pa.list_(pa.int64()))])))])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, names, sizes, found, held = TaskContext.get().partitionId(), 0, [], [], [], 0
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for at, ids, ends in encoder(tokenizer).encode(batch.column("text")):
                found.append(np.insert(ids, ends[1:], end_id))
                sizes += (np.diff(ends) + 1).tolist()
                names += doc_ids[at:at + len(ends) - 1]
                held += len(found[-1])
                if held >= SEGMENT_IDS:
                    yield pa.RecordBatch.from_pylist([_segment(part, first, names, sizes, np.concatenate(found))], schema)
                    first, names, sizes, found, held = first + held, [], [], [], 0
        if found:
            yield pa.RecordBatch.from_pylist([_segment(part, first, names, sizes, np.concatenate(found))], schema)

    ordered.mapInArrow(segments, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it),
    n_tokens (with the end id), ids_crc32 and, if asked for, the ids."""
    files = spark.read.schema(SEGMENTS).parquet(path)
    schema = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("first_id", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), *[("ids", pa.list_(pa.int64()))] * with_ids])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                decoder = rans.Decoder(rans.FrequencyTable.unpack(row["frequencies"]))
                ids = np.concatenate([decoder.checked(b) for b in row["blocks"]]).astype("<u4")
                ends = np.cumsum([0, *row["doc_ids"]])
                each = [ids[a:b] for a, b in zip(ends, ends[1:])]
                columns = [row["docs"], [row["part"]] * len(each), row["first_id"] + ends[:-1], row["doc_ids"],
                           [zlib.crc32(x.data) for x in each], *[[x.tolist() for x in each]] * with_ids]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each writing task
    starts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (files.mapInArrow(documents, DOCUMENTS + ", ids array<long>" * with_ids).join(starts, "part")
            .select("doc_id", (F.col("before") + F.col("first_id")).alias("start"), "n_tokens", "ids_crc32",
                    *["ids"] * with_ids))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token files in ascending doc_id order, read back: where
    each document starts, how many ids it has and their checksum."""
    path = new_work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer_file())
    return read_token_files(spark, path)
