"""Silver and Gold jobs over Bronze ticks and topic records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.operators import forecast
from quotestream.operators.features import (DEFAULT_TOP_K, features_hourly, public_features,
                                            top_movers)
from quotestream.operators.reconciliation import topic_prices
from quotestream.operators.silver import message_clock, prices_hourly, public_silver, silver_from_bronze
from quotestream.operators.ticks import parse_ticks, valid_ticks
from quotestream.duckdb_sql import RETURNS_SQL, VALID_TICK_SQL, parsed_messages_sql
from quotestream.schemas import FEATURE_COLUMNS, TOP_MOVER_COLUMNS
from quotestream.sources.sinks import read_silver, write_silver
from quotestream.sources.tables import read_table
from quotestream.sources.workspace import materialize, new_work_dir

log = logging.getLogger(__name__)


def silver_over_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver (with hour index) computed from the stored Bronze ticks."""
    bronze = read_table(spark, tables_dir, "bronze_ticks")
    return silver_from_bronze(bronze)


def silver_over_messages(messages: DataFrame) -> DataFrame:
    """Silver (with hour index) from topic records: parse, validate, then take
    each hour's last tick by (ingest or broker time, partition, offset)."""
    fields = ["id", "symbol", "name", "current_price", "market_cap", "total_volume", "ingestTimestamp"]
    ticks = valid_ticks(parse_ticks(messages, fields=fields))
    return prices_hourly(message_clock(ticks))


def forecast_volatility_24h_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility of each coin's next 24 hours, forecast for the latest hours
    whose outcome is known by a model trained on earlier ones. The model and its
    errors beside a constant forecast's are saved with the run."""
    work = new_work_dir(spark, "volatility_forecast")
    silver = materialize(topic_prices(read_table(spark, tables_dir, "bronze_ticks")))
    latest = silver.agg(F.max("h")).first()[0]
    training, test = forecast.split_by_time(materialize(forecast.volatility_rows(silver)), latest or 0)
    constant = training.agg(F.avg("next_vol_24h")).first()[0]
    if constant is None:  # no training rows
        return test.withColumn("predicted_vol_24h", F.lit(None).cast("double")).select(*forecast.FORECAST_COLUMNS)
    model = forecast.train(training)
    model.write().save(f"{work}/model")
    forecasts = forecast.predict(model, test)
    errors = materialize(forecast.forecast_errors(forecasts, constant))
    errors.write.parquet(f"{work}/errors")
    log.info("volatility forecast: %s", errors.first())
    return forecasts.select(*forecast.FORECAST_COLUMNS)


def prices_hourly_job(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                      max_records_per_file: int = 100_000) -> DataFrame:
    """Build Silver from Bronze, overwrite it partitioned by coin, return it. Of
    a record's replayed copies only the one processed first counts."""
    out = out_path or new_work_dir(spark, "prices_hourly")
    write_silver(public_silver(topic_prices(read_table(spark, tables_dir, "bronze_ticks"))), out, max_records_per_file)
    return read_silver(spark, out)


def features_hourly_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Build features_hourly over Silver and overwrite the Gold table."""
    out = out_path or new_work_dir(spark, "features_hourly")
    public_features(features_hourly(silver_over_bronze(spark, tables_dir))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*FEATURE_COLUMNS)


def top_movers_job(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K,
                   out_path: str | None = None) -> DataFrame:
    """Build top_movers_24h over Silver and overwrite the Gold table."""
    out = out_path or new_work_dir(spark, "top_movers_24h")
    top_movers(materialize(silver_over_bronze(spark, tables_dir)), k).coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*TOP_MOVER_COLUMNS)


def top_movers_from_messages_job(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """End to end from topic records to the top 24-hour movers."""
    messages = read_table(spark, tables_dir, "market_messages")
    return top_movers(materialize(silver_over_messages(messages)), k)


def gold_features_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """features_hourly as a query, without writing."""
    return public_features(features_hourly(silver_over_bronze(spark, tables_dir)))


def gold_top_movers_query(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """top_movers_24h as a query, without writing."""
    return top_movers(materialize(silver_over_bronze(spark, tables_dir)), k)


def export_gold_tables_job(spark: SparkSession, tables_dir: str, n_files: int = 1,
                           out_root: str | None = None) -> DataFrame:
    """Export compact Parquet copies of both Gold tables.

    Each table is overwritten in its own directory with at most ``n_files``
    files; the returned rows report each copy's row and file counts, read
    back from what was written.
    """
    root = out_root or new_work_dir(spark, "gold_export")
    tables = {
        "features_hourly": gold_features_query(spark, tables_dir),
        "top_movers_24h": gold_top_movers_query(spark, tables_dir),
    }
    reports = []
    for name, df in tables.items():
        path = f"{root}/{name}"
        # a shuffle, so that only the write runs in few tasks, not the windows before it
        df.repartition(int(n_files)).write.mode("overwrite").parquet(path)
        back = spark.read.parquet(path)
        reports.append(back.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.col("_metadata.file_path")).cast("int").alias("files"),
        ))
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


def _top_movers_from_messages_sql() -> str:
    parsed = parsed_messages_sql(["id", "symbol", "name", "current_price", "ingestTimestamp"])
    return f"""WITH t AS (
  SELECT *, coalesce(ingest_ts_ms, kafka_ts_ms) AS t_ms FROM ({parsed}) WHERE {VALID_TICK_SQL}
), s AS (
  SELECT coin_id, t_ms // 3600000 AS h,
         arg_max_null(current_price, (t_ms, kafka_partition, kafka_offset)) AS price
  FROM t GROUP BY coin_id, h
), r AS (SELECT *, {RETURNS_SQL} AS ret_1h FROM s),
lim AS (SELECT max(h) AS hh FROM s),
m AS (
  SELECT coin_id, count(*) AS n_hours, arg_min(price, h) AS first_price, arg_max(price, h) AS last_price,
         stddev_samp(CASE WHEN h >= hh - 23 THEN ret_1h END) AS vol_24h
  FROM r, lim WHERE h >= hh - 24 GROUP BY coin_id
)
SELECT coin_id, n_hours, first_price, last_price,
       CASE WHEN first_price <> 0 THEN last_price / first_price - 1 END AS ret_24h, vol_24h
FROM m ORDER BY abs(ret_24h) DESC NULLS LAST, coin_id LIMIT 10"""


# DuckDB statement of the top movers computed from topic records.
TOP_MOVERS_FROM_MESSAGES_SQL = _top_movers_from_messages_sql()
