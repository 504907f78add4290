"""quotestream: a Spark-native market-data pipeline.

Market snapshots from a REST listing API become keyed topic messages; topic
records are parsed, validated and landed as a time-partitioned Bronze table;
hourly Silver prices and Gold features, movers and market reports are derived
from Bronze with DataFrame jobs that scale with the data.
"""

__version__ = "0.1.0"
