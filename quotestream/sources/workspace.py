"""Shared working folders for checkpoints, landed tables and stream state.

Jobs that write intermediate tables or stream checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``, which must be shared
storage visible to every executor. Only when the session has none (a local
session, as in tests) does this module create a local folder and register it
as the checkpoint directory.
"""

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and not spark.conf.get("spark.master", "").startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="quotestream-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        try:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
        except Exception:
            # sessions without a SparkContext handle (Spark Connect)
            spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame
    reading it, cutting its lineage.

    Used where a job reads one intermediate result (such as Silver, far
    smaller than the ticks it comes from) more than once, so the expensive
    plan below it runs once and a lost executor never forces recomputing it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
