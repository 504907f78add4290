"""From raw documents to token files: the stages of a training corpus.

Each stage works on all that the one before it kept. ``run`` writes a stage's
result to the session's shared checkpoint folder and reads it back for the next
one, so a lost executor repeats at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from quotestream.llm import decontamination, mixing, simhash, token_files, toxicity
from quotestream.llm.storage import saved
from quotestream.llm.tokens import tokenizer_file
from quotestream.sources.workspace import new_work_dir


def toxicity_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the table ``labels`` finds toxic go."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id stays."""
    return simhash.drop_near_duplicates(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold an item of the table ``benchmark``, edited or not, go."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources are brought to their weights: documents are left out, used once
    or repeated, and stand in the order in which training meets them."""
    return mixing.mix_documents(docs)


def token_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents in the order in which they are stored; one
    row for each document tells where its ids lie."""
    path = new_work_dir(spark, "corpus-tokens")
    # a stored table keeps its order in its files' names and rows; another frame has none but that of ids
    stored = docs.inputFiles()
    order = ["_metadata.file_name", "_metadata.row_index"] if stored else ["doc_id"]
    token_files.write_token_files(docs, path, tokenizer_file(), order_by=order)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("toxicity", toxicity_stage),
    ("near-duplicates", near_duplicate_stage),
    ("decontamination", decontamination_stage),
    ("source mix", mixing_stage),
    ("token files", token_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
