"""Small tables that a stream rewrites with every micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestream.sources.sinks import read_or_empty
from quotestream.sources.workspace import materialize

SLOTS = 2


class SlotTable:
    """A table that alternates between two slots, so that its storage doesn't
    grow and readers never see it half-written.

    A batch combines the newest complete version before it with its own rows and
    rewrites the slot that does not hold that version, so a replayed batch, also
    one after empty batches, rebuilds the same rows. Every row carries its version
    and the version's row count, which tell a complete slot from one being
    rewritten."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self._spark, self._path, self._columns = spark, path, schema.fieldNames()
        self._schema = T.StructType([*schema.fields, T.StructField("version", T.LongType()), T.StructField("n_rows", T.LongType()),
                                     T.StructField("slot", T.IntegerType())])

    def _stored(self) -> DataFrame:
        return read_or_empty(self._spark, self._path, self._schema)

    def _newest(self, below: int | None = None):
        """(slot, version) of the newest version whose rows are all there,
        optionally below a number; None when there is none."""
        versions = (self._stored().groupBy("slot", "version").agg(F.count("*").alias("n"), F.max("n_rows").alias("n_rows"))
                    .where(F.col("n") == F.col("n_rows")))
        if below is not None:
            versions = versions.where(F.col("version") < below)
        return versions.orderBy(F.desc("version")).select("slot", "version").first()

    def read(self, below: int | None = None) -> DataFrame:
        """The newest version, optionally below a number; no rows before the first."""
        newest = self._newest(below)
        found = F.lit(False) if newest is None else (F.col("slot") == newest.slot) & (F.col("version") == newest.version)
        return self._stored().where(found).select(*self._columns)

    def replace(self, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Store what ``merge`` makes of the version before ``batch_id``, and return it."""
        before = self._newest(below=batch_id)
        rows = materialize(merge(self.read(below=batch_id)).select(*self._columns))
        (rows.withColumns({"version": F.lit(int(batch_id)).cast("bigint"), "n_rows": F.lit(rows.count()).cast("bigint"),
                           "slot": F.lit(0 if before is None else SLOTS - 1 - before.slot)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(self._path))
        return rows
