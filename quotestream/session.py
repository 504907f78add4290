"""Session settings the jobs are designed for."""

from pyspark.sql import SparkSession

# Adaptive execution re-plans from measured sizes: it coalesces small
# shuffle partitions, splits skewed join and rebalance partitions, and
# broadcasts join sides only once their real size is known to be small.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings that the session leaves unset."""
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
