"""Find the keys that hold a large share of a table's rows.

Shares come from a frequent-items sketch: a summary of bounded size that each
task builds over its own rows and that merges into one, so a key is found
however its rows are spread. There are at most ``1 / share`` keys above a share,
so what the driver gets is small whatever the table's size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Items that the sketch follows for each key it may return; its error is a small part of the share.
ITEMS_PER_KEY = 16
MAX_ITEMS = 1_000_000


def fair_share(df: DataFrame) -> float:
    """One shuffle partition's part of the rows."""
    return 1 / max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def key_hash(df: DataFrame, keys: list[str], types: list[T.DataType] | None = None) -> Column:
    """One number for the key columns, equal for all keys that a join calls
    equal. ``types`` are those of the table that the other hashes come from."""
    columns = []
    for key, dtype in zip(keys, types or [df.schema[k].dataType for k in keys]):
        c = F.col(key) if df.schema[key].dataType == dtype else F.col(key).try_cast(dtype)
        # a join takes -0.0 and 0.0 for the same key
        columns.append(c + F.lit(0.0).cast(dtype) if isinstance(dtype, (T.FloatType, T.DoubleType)) else c)
    return F.xxhash64(*columns)


def hot_keys(df: DataFrame, keys: list[str], share: float) -> dict[int, float]:
    """The hashes of all keys with at least ``share`` of the rows, and their
    shares. Only the key columns are read."""
    n_keys = int(1 / share) + 1
    items = min(MAX_ITEMS, ITEMS_PER_KEY * n_keys)
    hashes = df.select(key_hash(df, keys).alias("key"))
    rows, top = hashes.agg(F.count("*"), F.expr(f"approx_top_k(key, {min(n_keys, items)}, {items})")).first()
    return {item: count / rows for item, count in top if count >= share * rows}
