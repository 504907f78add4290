"""Shared SQL text for the DuckDB statements that state what queries return.

The statements read the stored tables as views under their own names and
restate each query's rules independently of the Spark code, so tests can
compare the two. This module holds the common pieces: reading topic values
as JSON with wrong-typed fields null, and the tick clocks.
"""

# JSON type names DuckDB reports for numbers.
_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"
_INTEGER_TYPES = "('UBIGINT', 'BIGINT')"

# Per consumer field: how a correctly typed value is read, else null.
_FIELD_SQL = {
    "id": "CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS coin_id",
    "symbol": "CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol",
    "name": "CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name",
    "current_price": f"CASE WHEN json_type(j, '$.current_price') IN {_NUMBER_TYPES} THEN CAST(json_extract(j, '$.current_price') AS DOUBLE) END AS current_price",
    "market_cap": f"CASE WHEN json_type(j, '$.market_cap') IN {_NUMBER_TYPES} THEN CAST(json_extract(j, '$.market_cap') AS DOUBLE) END AS market_cap",
    "market_cap_rank": f"CASE WHEN json_type(j, '$.market_cap_rank') IN {_INTEGER_TYPES} THEN CAST(json_extract(j, '$.market_cap_rank') AS INTEGER) END AS market_cap_rank",
    "total_volume": f"CASE WHEN json_type(j, '$.total_volume') IN {_NUMBER_TYPES} THEN CAST(json_extract(j, '$.total_volume') AS DOUBLE) END AS total_volume",
    "price_change_percentage_24h": f"CASE WHEN json_type(j, '$.price_change_percentage_24h') IN {_NUMBER_TYPES} THEN CAST(json_extract(j, '$.price_change_percentage_24h') AS DOUBLE) END AS price_change_percentage_24h",
    "ingestTimestamp": f"CASE WHEN json_type(j, '$.ingestTimestamp') IN {_INTEGER_TYPES} THEN CAST(json_extract(j, '$.ingestTimestamp') AS BIGINT) END AS ingest_ts_ms",
}

CONSUMER_FIELDS = list(_FIELD_SQL)


def parsed_messages_sql(fields=None, source: str = "market_messages") -> str:
    """SELECT of topic records with parsed consumer fields and lineage."""
    cols = ",\n    ".join(_FIELD_SQL[f] for f in (fields or CONSUMER_FIELDS))
    return f"""SELECT
    {cols},
    kafka_partition, kafka_offset, kafka_ts_ms, payload, j, topic, value
  FROM (SELECT topic, value, try_cast(decode(value) AS JSON) AS j, decode(value) AS payload,
               "partition" AS kafka_partition, "offset" AS kafka_offset,
               epoch_us("timestamp") // 1000 AS kafka_ts_ms
        FROM {source})"""


VALID_TICK_SQL = ("coin_id IS NOT NULL AND coin_id <> '' AND symbol IS NOT NULL AND symbol <> '' "
                  "AND name IS NOT NULL AND name <> '' AND current_price IS NOT NULL")

BRONZE_CLOCK_SQL = "coalesce(ingest_ts_ms, kafka_ts_ms, processing_ts_ms)"


def hour_start_sql(ms: str) -> str:
    return f"(TIMESTAMP '1970-01-01' + to_hours(({ms}) // 3600000))"


def silver_from_bronze_sql(extra: str = "") -> str:
    """Silver rows (coin_id, h, ts, price, market_cap, volume) over bronze_ticks."""
    return f"""SELECT coin_id, h, {hour_start_sql('h * 3600000')} AS ts,
         arg_max_null(current_price, ord) AS price, arg_max_null(market_cap, ord) AS market_cap,
         arg_max_null(total_volume, ord) AS volume{extra}
  FROM (SELECT *, {BRONZE_CLOCK_SQL} AS t_ms, {BRONZE_CLOCK_SQL} // 3600000 AS h,
               ({BRONZE_CLOCK_SQL}, kafka_partition, kafka_offset, -processing_ts_ms) AS ord
        FROM bronze_ticks)
  GROUP BY coin_id, h"""


RETURNS_SQL = """CASE WHEN lag(h) OVER (PARTITION BY coin_id ORDER BY h) = h - 1
         AND lag(price) OVER (PARTITION BY coin_id ORDER BY h) <> 0
       THEN price / lag(price) OVER (PARTITION BY coin_id ORDER BY h) - 1 END"""


# One row per Kafka record of bronze_ticks: the copy processed first.
ORIGINAL_TICKS_SQL = f"""SELECT *, {BRONZE_CLOCK_SQL} AS t_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY processing_ts_ms) AS copy_no
  FROM bronze_ticks) WHERE copy_no = 1"""


def features_sql(silver_sql: str) -> str:
    """The hourly features over a Silver SELECT (coin_id, h, ts, price, ...)."""
    return f"""WITH s AS ({silver_sql}),
r AS (SELECT *, {RETURNS_SQL} AS ret_1h FROM s),
f AS (SELECT *,
        stddev_samp(ret_1h) OVER w24 AS vol_24h,
        CASE WHEN ret_1h IS NOT NULL AND stddev_samp(ret_1h) OVER w24 <> 0
             THEN (ret_1h - avg(ret_1h) OVER w24) / stddev_samp(ret_1h) OVER w24 END AS zscore_1h,
        avg(price) OVER w24 AS ma_24,
        avg(price) OVER (PARTITION BY coin_id ORDER BY h RANGE BETWEEN 71 PRECEDING AND CURRENT ROW) AS ma_72
      FROM r WINDOW w24 AS (PARTITION BY coin_id ORDER BY h RANGE BETWEEN 23 PRECEDING AND CURRENT ROW))
SELECT coin_id, ts, price, market_cap, volume, ret_1h, ma_24, ma_72, vol_24h, zscore_1h FROM f"""
