"""Equi-joins that stay balanced when some keys hold a large share of the rows.

``skew_join`` finds these keys by itself and returns exactly the rows of the
plain join. A hot key's left rows are spread over several tasks by a hash of
their columns (not ``rand()``, so retried tasks agree), and only the right rows
of that key are copied to each of them. All other rows are joined as they are.
Right and full joins are refused: copies would repeat their unmatched rows.
Adaptive execution's own skew splitting composes with it.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.operators.hot_keys import fair_share, hot_keys, key_hash

SALT, SALTS, KEY = "__salt", "__salts", "__key"
JOIN_TYPES = ("inner", "left", "left_outer", "left_semi", "left_anti")


def salted_sides(left: DataFrame, right: DataFrame, keys: list[str], hot_share: float) -> tuple[DataFrame, DataFrame]:
    """Both sides with a salt: rows of a hot key get as many salts as it holds
    shares of ``hot_share``, all others have salt 0."""
    salts = [(key, math.ceil(share / hot_share)) for key, share in hot_keys(left, keys, hot_share).items()]
    # at most 1 / hot_share rows, whatever the size of the tables
    table = F.broadcast(left.sparkSession.createDataFrame(salts, f"{KEY} long, {SALTS} int"))
    types = [left.schema[k].dataType for k in keys]

    def with_salts(df: DataFrame, salt) -> DataFrame:
        found = df.withColumn(KEY, key_hash(df, keys, types)).join(table, KEY, "left")
        return found.withColumn(SALT, salt).drop(KEY, SALTS)

    n = F.coalesce(F.col(SALTS), F.lit(1))
    return (with_salts(left, F.pmod(F.xxhash64(*left.columns), n).cast("int")),
            with_salts(right, F.explode(F.sequence(F.lit(0), n - 1))))


def skew_join(left: DataFrame, right: DataFrame, on, how: str = "inner", hot_share: float | None = None) -> DataFrame:
    """``left.join(right, on, how)``, with keys above ``hot_share`` of the left
    rows split. By default that is what one shuffle partition should hold."""
    keys = [on] if isinstance(on, str) else list(on)
    if how not in JOIN_TYPES:
        raise ValueError(f"join type must be one of {JOIN_TYPES}")
    left, right = salted_sides(left, right, keys, hot_share or fair_share(left))
    return left.join(right, keys + [SALT], how).drop(SALT)
