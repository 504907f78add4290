"""Jobs that run the streaming pipelines, Bronze maintenance and incremental
Silver and Gold updates over a folder of stored tables.

Streams read the stored tables as landed files, run until everything
available is processed (``availableNow``) and return what their sink holds.
Outputs, checkpoints and intermediate tables go to a fresh folder under the
session's shared checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.functions.urls import purge_api_keys, purge_api_keys_bytes
from quotestream.operators import bronze as bronze_ops, clustering, reconciliation
from quotestream.duckdb_sql import (BRONZE_CLOCK_SQL, ORIGINAL_TICKS_SQL, VALID_TICK_SQL, features_sql,
                                    parsed_messages_sql)
from quotestream.plans import incremental as inc
from quotestream.schemas import BRONZE_COLUMNS, BRONZE_PARTITIONS, RESPONSE_SCHEMA
from quotestream.sources.files import DEFAULT_MAX_FILES_PER_TRIGGER
from quotestream.sources.http import fetch_pages
from quotestream.sources.kafka import DEFAULT_TOPIC
from quotestream.sources.sinks import read_bronze, write_bronze
from quotestream.sources.tables import read_table, stream_table
from quotestream.sources.workspace import new_work_dir
from quotestream.streaming.bronze import batch_counts, read_quarantine, start_bronze_ingest
from quotestream.streaming.health import read_feed_health, start_feed_health
from quotestream.streaming.landing import start_copy, start_raw_landing
from quotestream.streaming.publish import start_publish
from quotestream.streaming.runner import run_to_end, start
from quotestream.streaming.serving import (read_latest_prices, read_quality_metrics, start_latest_prices,
                                           start_quality_metrics)
from quotestream.streaming.silence import read_silences, start_silence_alerts
from quotestream.streaming.unique import start_unique_ingest

INCREMENTAL_COLUMNS = ["coin_id", "symbol", "name", "current_price", "market_cap", "market_cap_rank",
                       "total_volume", "price_change_percentage_24h", "kafka_partition", "kafka_offset",
                       "kafka_ts_ms", "ingest_ts_ms"]


def stream_landed_responses_job(spark: SparkSession, tables_dir: str,
                                max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Landed response files read as a stream (bounded files per trigger) into a table."""
    work = new_work_dir(spark, "landed_responses")
    src = stream_table(spark, tables_dir, "market_responses", max_files_per_trigger)
    run_to_end(start_copy(src, f"{work}/table", f"{work}/checkpoint", available_now=True))
    return spark.read.schema(RESPONSE_SCHEMA).parquet(f"{work}/table")


def publish_snapshot_messages_job(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Landed responses turned into keyed JSON messages, one per coin element, as a stream."""
    work = new_work_dir(spark, "publish")
    src = stream_table(spark, tables_dir, "market_responses")
    run_to_end(start_publish(src, f"{work}/checkpoint", topic, files_path=f"{work}/messages",
                             available_now=True))
    return spark.read.parquet(f"{work}/messages").select("poll_id", "page", "topic", "key", "value")


def stream_bronze_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records parsed, validated, stamped and appended to Bronze as a restartable stream."""
    work = new_work_dir(spark, "bronze_stream")
    src = stream_table(spark, tables_dir, "market_messages")
    run_to_end(start_bronze_ingest(src, f"{work}/bronze", f"{work}/checkpoint", available_now=True))
    return read_bronze(spark, f"{work}/bronze")


def stream_bronze_with_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records streamed into Bronze, with every rejected one kept in a quarantine table; returns the latter."""
    work = new_work_dir(spark, "bronze_routed")
    src = stream_table(spark, tables_dir, "market_messages")
    run_to_end(start_bronze_ingest(src, f"{work}/bronze", f"{work}/checkpoint", available_now=True,
                                   quarantine_path=f"{work}/quarantine"))
    return read_quarantine(spark, f"{work}/quarantine")


def bronze_batch_counts_job(spark: SparkSession, tables_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the topic into Bronze (one landed file per trigger by default)
    and report how many valid rows each micro-batch wrote."""
    work = new_work_dir(spark, "bronze_batches")
    src = stream_table(spark, tables_dir, "market_messages", max_files_per_trigger)
    run_to_end(start_bronze_ingest(src, f"{work}/bronze", f"{work}/checkpoint", available_now=True))
    return batch_counts(spark, f"{work}/bronze")


def land_raw_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record stored unparsed with lineage and load time."""
    work = new_work_dir(spark, "raw_messages")
    src = stream_table(spark, tables_dir, "market_messages")
    run_to_end(start_raw_landing(src, f"{work}/raw", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/raw").select(
        "coin_key", "payload", "topic", "kafka_partition", "kafka_offset", "kafka_ts", "ingest_ts_ms", "ingest_ts")


def quality_metrics_60s_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute data-quality counts of the topic, stored per micro-batch and summed on read."""
    work = new_work_dir(spark, "quality")
    src = stream_table(spark, tables_dir, "market_messages")
    run_to_end(start_quality_metrics(src, f"{work}/metrics", f"{work}/checkpoint", available_now=True))
    return read_quality_metrics(spark, f"{work}/metrics")


def stream_feed_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct coins and delays of the topic by minute, hour and day, from stored per-minute summaries."""
    work = new_work_dir(spark, "feed_health")
    src = stream_table(spark, tables_dir, "market_messages")
    run_to_end(start_feed_health(src, f"{work}/summaries", f"{work}/checkpoint", available_now=True))
    return read_feed_health(spark, f"{work}/summaries")


def stream_bronze_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records streamed into Bronze with each record exactly once, however late a copy arrives."""
    work = new_work_dir(spark, "bronze_unique")
    src = stream_table(spark, tables_dir, "market_messages")
    run_to_end(start_unique_ingest(src, f"{work}/bronze", f"{work}/identities", f"{work}/checkpoint", available_now=True))
    return read_bronze(spark, f"{work}/bronze")


def silent_coin_alerts_job(spark: SparkSession, tables_dir: str, limit_minutes: int = 60) -> DataFrame:
    """Every time a coin stopped arriving on the topic for longer than the limit, and when it came back."""
    work = new_work_dir(spark, "silent_coins")
    src = stream_table(spark, tables_dir, "market_messages")
    run_to_end(start_silence_alerts(src, f"{work}/activity", f"{work}/alerts", f"{work}/checkpoint", limit_minutes, available_now=True))
    return read_silences(spark, f"{work}/activity", limit_minutes)


def stream_latest_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin's latest valid tick, kept current by micro-batches."""
    work = new_work_dir(spark, "latest_prices")
    src = stream_table(spark, tables_dir, "market_messages")
    run_to_end(start_latest_prices(src, f"{work}/serving", f"{work}/checkpoint", available_now=True))
    return read_latest_prices(spark, f"{work}/serving")


def write_silver_batch(spark: SparkSession, path: str):
    """``foreachBatch``: upsert the batch's hourly candidates into Silver."""
    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = inc.message_candidates(batch)
        if batch.isEmpty():
            return
        inc.upsert_silver(spark, path, fresh, report_changes=False)

    return write


def stream_prices_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly Silver prices maintained continuously from the topic."""
    work = new_work_dir(spark, "silver_stream")
    src = stream_table(spark, tables_dir, "market_messages")
    writer = src.writeStream.foreachBatch(write_silver_batch(spark, f"{work}/silver"))
    run_to_end(start(writer, f"{work}/checkpoint", available_now=True))
    return inc.public_silver_table(spark, f"{work}/silver")


def bronze_incremental_load_job(spark: SparkSession, tables_dir: str, target_path: str | None = None) -> DataFrame:
    """Append topic records beyond Bronze's loaded offsets to ``target_path``.

    Loaded offsets come from the stored Bronze table and from whatever an
    earlier run appended to the target, so a second run appends nothing.
    Returns the rows appended by this run.
    """
    target = target_path or new_work_dir(spark, "bronze_incremental")
    stored = read_table(spark, tables_dir, "bronze_ticks").select("kafka_partition", "kafka_offset")
    loaded = stored.unionByName(read_bronze(spark, target).select("kafka_partition", "kafka_offset"))
    fresh = bronze_ops.incremental_ticks(read_table(spark, tables_dir, "market_messages"), loaded)
    stamped = bronze_ops.stamp_bronze(fresh).checkpoint()
    write_bronze(stamped, target, mode="append")
    return stamped.select(*INCREMENTAL_COLUMNS)


def bronze_replay_dedupe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load Bronze into its partitioned layout, repair it in place, read it back."""
    path = new_work_dir(spark, "bronze_repair")
    write_bronze(read_table(spark, tables_dir, "bronze_ticks"), path, mode="overwrite")
    bronze_ops.repair_bronze_table(spark, path).collect()
    return read_bronze(spark, path)


def compact_bronze_files_job(spark: SparkSession, tables_dir: str, max_records_per_file: int = 100_000) -> DataFrame:
    """Load Bronze as small files, up to two per partition, compact it into a
    new location, and return the compacted table read back."""
    work = new_work_dir(spark, "bronze_compaction")
    # dealt by partition: else each task would add a file to every partition
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (read_table(spark, tables_dir, "bronze_ticks").repartition(n, *BRONZE_PARTITIONS, F.pmod("kafka_offset", F.lit(2)))
     .write.mode("overwrite").partitionBy(*BRONZE_PARTITIONS).parquet(f"{work}/small"))
    bronze_ops.compact_table(spark, f"{work}/small", f"{work}/compacted", max_records_per_file)
    return read_bronze(spark, f"{work}/compacted").select(*BRONZE_COLUMNS)


def cluster_bronze_files_job(spark: SparkSession, tables_dir: str, max_rows: int = 100_000) -> DataFrame:
    """Bronze rewritten into few large files in which filters on time or on coin skip most data."""
    path = new_work_dir(spark, "bronze_clustered")
    clustering.cluster_table(read_table(spark, tables_dir, "bronze_ticks"), path, max_rows)
    return clustering.read_clustered(spark, path)


def bronze_partition_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load Bronze into its partitioned layout and list each directory's rows, files and bytes."""
    path = new_work_dir(spark, "bronze_inventory")
    write_bronze(read_table(spark, tables_dir, "bronze_ticks"), path, mode="overwrite")
    return bronze_ops.partition_inventory(spark, path)


def purge_stored_credentials_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write topic records and API responses anew without the API keys in their URLs; returns the records."""
    work = new_work_dir(spark, "purged")
    messages = read_table(spark, tables_dir, "market_messages")
    messages.withColumn("value", purge_api_keys_bytes("value")).write.parquet(f"{work}/market_messages")
    (read_table(spark, tables_dir, "market_responses")
     .withColumns({c: purge_api_keys(c) for c in ("url", "body", "error")}).write.parquet(f"{work}/market_responses"))
    return spark.read.schema(messages.schema).parquet(f"{work}/market_messages")


def backfill_prices_from_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly Silver from the topic, completed with prices of stored responses.

    Each source has its own directory, so filling never touches topic rows and
    a second run replaces its own."""
    path = new_work_dir(spark, "silver_backfill")
    (reconciliation.topic_prices(read_table(spark, tables_dir, "bronze_ticks")).drop("h")
     .write.parquet(f"{path}/source=topic"))
    topic = spark.read.parquet(f"{path}/source=topic")
    (reconciliation.fill_from_responses(topic, read_table(spark, tables_dir, "market_responses"))
     .write.mode("overwrite").parquet(f"{path}/source=response"))
    return spark.read.parquet(path).select(*reconciliation.BACKFILLED_COLUMNS)


def merge_prices_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver over stored Bronze, then upserted with the topic's ticks."""
    work = new_work_dir(spark, "silver_merge")
    silver = f"{work}/silver"
    inc.build_mergeable_silver(read_table(spark, tables_dir, "bronze_ticks"), silver)
    inc.upsert_silver(spark, silver, inc.message_candidates(read_table(spark, tables_dir, "market_messages")),
                      report_changes=False)
    return inc.public_silver_table(spark, silver)


def features_incremental_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold features refreshed after a Silver merge, only where frames changed."""
    work = new_work_dir(spark, "features_refresh")
    silver, features = f"{work}/silver", f"{work}/features"
    inc.build_mergeable_silver(read_table(spark, tables_dir, "bronze_ticks"), silver)
    inc.build_features_table(spark, silver, features)
    changed = inc.upsert_silver(spark, silver, inc.message_candidates(read_table(spark, tables_dir, "market_messages")))
    inc.refresh_features(spark, silver, features, changed)
    return inc.read_features(spark, features).drop("market_cap", "volume")


def fetch_market_pages_job(spark: SparkSession, tables_dir: str, max_concurrent: int = 8) -> DataFrame:
    """Fetch every planned page of ``fetch_requests`` from the market API."""
    return fetch_pages(read_table(spark, tables_dir, "fetch_requests"), max_concurrent=max_concurrent)


# ---------------------------------------------------------------------------
# DuckDB statements of what the pipelines leave in their sinks.

_PARSED = parsed_messages_sql()
_HOUR_TS = "(TIMESTAMP '1970-01-01' + to_hours(CAST(h AS BIGINT)))"
_MESSAGE_TICKS = f"""SELECT coin_id, current_price, market_cap, total_volume, kafka_partition, kafka_offset,
       coalesce(ingest_ts_ms, kafka_ts_ms) AS t_ms, 0 AS copy_rank FROM ({_PARSED}) WHERE {VALID_TICK_SQL}"""
_BRONZE_TICKS = f"""SELECT coin_id, current_price, market_cap, total_volume, kafka_partition, kafka_offset,
       {BRONZE_CLOCK_SQL} AS t_ms, -processing_ts_ms AS copy_rank FROM bronze_ticks"""


def _silver_sql(ticks: str) -> str:
    """Silver rows (coin_id, h, ts, price, market_cap, volume) over a tick SELECT."""
    return f"""SELECT coin_id, h, {_HOUR_TS} AS ts,
       arg_max_null(current_price, (t_ms, kafka_partition, kafka_offset, copy_rank)) AS price,
       arg_max_null(market_cap, (t_ms, kafka_partition, kafka_offset, copy_rank)) AS market_cap,
       arg_max_null(total_volume, (t_ms, kafka_partition, kafka_offset, copy_rank)) AS volume
FROM (SELECT *, t_ms // 3600000 AS h FROM ({ticks})) GROUP BY coin_id, h"""


_MERGED_SILVER = _silver_sql(f"{_BRONZE_TICKS} UNION ALL {_MESSAGE_TICKS}")

STREAM_LANDED_RESPONSES_SQL = "SELECT * FROM market_responses"

COMPACT_BRONZE_FILES_SQL = "SELECT * FROM bronze_ticks"

BRONZE_REPLAY_DEDUPE_SQL = f"SELECT * EXCLUDE (t_ms, copy_no) FROM ({ORIGINAL_TICKS_SQL})"

BRONZE_BATCH_COUNTS_SQL = (f"SELECT CAST(0 AS BIGINT) AS batch_id, count(*) AS valid_rows "
                           f"FROM ({_PARSED}) WHERE {VALID_TICK_SQL}")

MERGE_PRICES_HOURLY_SQL = f"SELECT coin_id, ts, price, market_cap, volume FROM ({_MERGED_SILVER})"

STREAM_PRICES_HOURLY_SQL = f"SELECT coin_id, ts, price, market_cap, volume FROM ({_silver_sql(_MESSAGE_TICKS)})"

FEATURES_INCREMENTAL_UPDATE_SQL = f"SELECT * EXCLUDE (market_cap, volume) FROM ({features_sql(_MERGED_SILVER)})"

STREAM_LATEST_PRICES_SQL = f"""SELECT coin_id, x.t_ms, x.current_price, x.market_cap, x.market_cap_rank,
       x.kafka_partition, x.kafka_offset FROM (
  SELECT coin_id, arg_max_null(struct_pack(t_ms, current_price, market_cap, market_cap_rank, kafka_partition,
                                           kafka_offset), (t_ms, kafka_partition, kafka_offset)) AS x
  FROM (SELECT *, coalesce(ingest_ts_ms, kafka_ts_ms) AS t_ms FROM ({_PARSED}) WHERE {VALID_TICK_SQL})
  GROUP BY coin_id)"""

_REJECT_REASON = """CASE WHEN j IS NULL THEN 'malformed'
             WHEN coin_id IS NULL OR coin_id = '' THEN 'missing_id'
             WHEN symbol IS NULL OR symbol = '' THEN 'missing_symbol'
             WHEN name IS NULL OR name = '' THEN 'missing_name'
             WHEN current_price IS NULL THEN 'missing_price' END"""

QUALITY_METRICS_60S_SQL = f"""SELECT to_timestamp((kafka_ts_ms // 60000) * 60) AS window_start, count(*) AS total_rows,
       count(*) FILTER (WHERE r IS NULL) AS valid_rows,
       count(*) FILTER (WHERE r = 'malformed') AS malformed, count(*) FILTER (WHERE r = 'missing_id') AS missing_id,
       count(*) FILTER (WHERE r = 'missing_symbol') AS missing_symbol,
       count(*) FILTER (WHERE r = 'missing_name') AS missing_name,
       count(*) FILTER (WHERE r = 'missing_price') AS missing_price
FROM (SELECT kafka_ts_ms,
        {_REJECT_REASON} AS r
      FROM ({_PARSED})) GROUP BY kafka_ts_ms // 60000"""

_NEW_RECORDS = """(SELECT * FROM market_messages r WHERE NOT EXISTS (
    SELECT 1 FROM bronze_ticks b WHERE b.kafka_partition = r."partition" AND r."offset" <= b.kafka_offset))"""

BRONZE_INCREMENTAL_LOAD_SQL = f"""SELECT DISTINCT ON (kafka_partition, kafka_offset)
       coin_id, symbol, name, current_price, market_cap, market_cap_rank, total_volume,
       price_change_percentage_24h, kafka_partition, kafka_offset, kafka_ts_ms, ingest_ts_ms
FROM ({parsed_messages_sql(source=_NEW_RECORDS)}) WHERE {VALID_TICK_SQL}"""

STREAM_BRONZE_WITH_QUARANTINE_SQL = f"""SELECT * FROM (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts_ms, {_REJECT_REASON} AS reject_reason, value
  FROM ({parsed_messages_sql()})) WHERE reject_reason IS NOT NULL"""

SILENT_COIN_ALERTS_SQL = """WITH m AS (SELECT decode(key) AS coin_id, "timestamp" AS ts FROM market_messages),
s AS (SELECT DISTINCT coin_id, ts AS last_seen, lead(ts) OVER (PARTITION BY coin_id ORDER BY ts) AS resumed, (SELECT max(ts) FROM m) AS latest
      FROM (SELECT DISTINCT * FROM m WHERE coin_id IS NOT NULL))
SELECT coin_id, last_seen, last_seen + INTERVAL 60 MINUTE AS alert_ts, resumed,
       (epoch_us(coalesce(resumed, latest)) - epoch_us(last_seen)) // 1000 AS silent_ms
FROM s WHERE coalesce(resumed, latest) - last_seen > INTERVAL 60 MINUTE"""
