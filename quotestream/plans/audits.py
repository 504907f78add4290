"""Audit and quality jobs over topic records, landed responses, requests and
the coin listing. ``*_SQL`` constants state the same results in DuckDB SQL
over the tables registered as views."""

from pyspark.sql import DataFrame, SparkSession

from quotestream.operators import drift, lineage, quality, reconciliation, responses, topic
from quotestream.operators.ticks import parse_valid_ticks
from quotestream.duckdb_sql import CONSUMER_FIELDS, VALID_TICK_SQL, parsed_messages_sql
from quotestream.sources.kafka import DEFAULT_TOPIC, ConsumerSettings, select_offset_range
from quotestream.sources.tables import read_table
from quotestream.sources.workspace import materialize, new_work_dir
from quotestream.streaming.serving import classified_by_minute

# Consumer settings used when a job runs against a stored copy of the topic.
STORED_TOPIC_SETTINGS = {"bootstrap_servers": "localhost:9092", "topic": DEFAULT_TOPIC,
                         "group_id": "quotestream-bronze"}


def _messages(spark, tables_dir):
    return read_table(spark, tables_dir, "market_messages")


def _responses(spark, tables_dir):
    return read_table(spark, tables_dir, "market_responses")


def parse_valid_ticks_batch_job(spark: SparkSession, tables_dir: str, settings: dict | None = None) -> DataFrame:
    """The consumer's parse over a static copy of the topic.

    The consumer settings are validated first, exactly as for the stream, so
    missing servers, topic or group refuse to start.
    """
    ConsumerSettings(**(settings or STORED_TOPIC_SETTINGS))
    return parse_valid_ticks(_messages(spark, tables_dir))


def split_rejected_ticks_job(spark: SparkSession, tables_dir: str, mode: str = "flag",
                             bronze_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Every topic record with its reject reason (null when valid). In mode ``reject``, valid ticks
    are also appended to ``bronze_path`` and the others to ``quarantine_path``.
    """
    if mode == "reject":
        quality.write_routed(_messages(spark, tables_dir), bronze_path, quarantine_path)
    return quality.flag_rejects(_messages(spark, tables_dir))


def quality_alerts_60s_job(spark: SparkSession, tables_dir: str, max_reject_share: float = 0.05) -> DataFrame:
    """Minutes of broker time whose share of rejected topic records exceeds the limit, for paging."""
    return quality.quality_alerts(classified_by_minute(_messages(spark, tables_dir)), max_reject_share)


def check_null_rates_job(spark: SparkSession, tables_dir: str, limit_pct: float = 10,
                         raise_on_failure: bool = False) -> DataFrame:
    """Share of nulls of each consumer field against the limit, before validation; optionally
    raises.
    """
    return quality.check_null_rates(_messages(spark, tables_dir), limit_pct, raise_on_failure)


def replay_topic_range_job(spark: SparkSession, tables_dir: str, ranges: dict | None = None) -> DataFrame:
    """Replay per-partition offset ranges of the stored topic; by default both
    ends are open on every partition."""
    m = _messages(spark, tables_dir)
    return m if ranges is None else select_offset_range(m, ranges)


def redelivered_record_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records delivered more than once, with their copy count."""
    return topic.redelivered_records(_messages(spark, tables_dir))


def dedupe_topic_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic record identity, collapsing redelivered copies."""
    return topic.dedupe_records(_messages(spark, tables_dir))


def late_record_report_job(spark: SparkSession, tables_dir: str, limit_ms: int = 3_600_000) -> DataFrame:
    """Per broker hour: records, records with a known fetch time, late ones and the worst lag."""
    return topic.late_record_report(_messages(spark, tables_dir), limit_ms)


def ingest_lag_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and tail delay from fetch to broker per hour."""
    return topic.ingest_lag_quantiles(_messages(spark, tables_dir))


def topic_volume_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, null and distinct keys, and bytes per topic partition and broker hour."""
    return topic.topic_volume_hourly(_messages(spark, tables_dir))


def message_share_by_coin_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k coins with the most topic records and their share of all records."""
    return topic.message_share_by_coin(_messages(spark, tables_dir), k)


def approx_distinct_coins_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate count of distinct coins quoted per broker hour."""
    return topic.approx_distinct_coins_hourly(_messages(spark, tables_dir))


def credential_leak_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and day: stored rows whose URL still carries an API key."""
    return topic.credential_leaks(_responses(spark, tables_dir), _messages(spark, tables_dir))


def source_topic_reconciliation_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, coins that the API returned against those that reached the topic."""
    return reconciliation.source_topic_reconciliation(read_table(spark, tables_dir, "market_responses"),
                                                      read_table(spark, tables_dir, "market_messages"))


def latest_response_per_page_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landed response per poll and page: the latest usable one, else the latest."""
    return responses.latest_response_per_page(_responses(spark, tables_dir))


def poll_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every planned page request: whether a usable response landed and whether the page
    was full.
    """
    return responses.poll_completeness(read_table(spark, tables_dir, "fetch_requests"), _responses(spark, tables_dir))


def fetch_outcome_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of fetch outcomes by status, with retries and empty bodies."""
    return responses.fetch_outcome_summary(_responses(spark, tables_dir))


def unanswered_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned page requests with no landed response of any kind, to re-issue."""
    return responses.unanswered_requests(read_table(spark, tables_dir, "fetch_requests"), _responses(spark, tables_dir))


def api_schema_drift_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, which fields the market API sent, with their types, and which it added, dropped or retyped."""
    return drift.schema_drift_daily(read_table(spark, tables_dir, "market_responses"))


def trace_extreme_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin's highest and lowest hourly price with the topic record behind it, to tell real extremes from bad quotes."""
    path = new_work_dir(spark, "record_store")
    messages = read_table(spark, tables_dir, "market_messages")
    lineage.store_records(messages, path)
    return lineage.trace_extremes(spark, path, materialize(lineage.extreme_prices(messages)))


def response_field_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per API field over all coin elements of usable responses: missing, null, blank, quoted-
    number and non-positive counts.
    """
    return responses.response_field_profile(_responses(spark, tables_dir))


def rank_sequence_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each usable response page carries a clean run of market-cap ranks."""
    return responses.rank_sequence_check(_responses(spark, tables_dir))


def price_band_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin elements whose price lies outside their own reported 24-hour band."""
    return responses.price_band_violations(_responses(spark, tables_dir))


def latest_supply_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest supply and all-time-high figures per coin from the full API fields."""
    return responses.latest_supply_snapshot(_responses(spark, tables_dir))


def symbol_collision_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker symbols shared by several coin ids, after trimming and lower-casing."""
    return responses.symbol_collisions(read_table(spark, tables_dir, "coin_listing"))


# ---------------------------------------------------------------------------
# DuckDB statements.

_PARSED = parsed_messages_sql()
_KTS = 'epoch_us("timestamp") // 1000'
_LEAK = r"'(?i)^[^#]*\?([^#]*&)?api_key(=|&|#|$)'"


def _hts(h: str) -> str:
    return f"(TIMESTAMP '1970-01-01' + to_hours(CAST({h} AS BIGINT)))"


def _day(d: str) -> str:
    return f"(DATE '1970-01-01' + CAST({d} AS INTEGER))"


PARSE_VALID_TICKS_BATCH_SQL = f"""SELECT coin_id, symbol, name, current_price, market_cap, market_cap_rank, total_volume,
       price_change_percentage_24h, ingest_ts_ms, kafka_partition, kafka_offset, kafka_ts_ms
FROM ({_PARSED}) WHERE {VALID_TICK_SQL}"""

SPLIT_REJECTED_TICKS_SQL = f"""SELECT kafka_partition, kafka_offset, coin_id,
  CASE WHEN j IS NULL THEN 'malformed'
       WHEN coin_id IS NULL OR coin_id = '' THEN 'missing_id'
       WHEN symbol IS NULL OR symbol = '' THEN 'missing_symbol'
       WHEN name IS NULL OR name = '' THEN 'missing_name'
       WHEN current_price IS NULL THEN 'missing_price' END AS reject_reason
FROM ({_PARSED})"""

_NULL_COL = {"ingestTimestamp": "ingest_ts_ms", "id": "coin_id"}

CHECK_NULL_RATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {_NULL_COL.get(f, f)} IS NULL) AS nulls,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {_NULL_COL.get(f, f)} IS NULL) / count(*) END AS null_pct,
       100 * count(*) FILTER (WHERE {_NULL_COL.get(f, f)} IS NULL) <= 10 * count(*) AS passed
FROM ({_PARSED})""" for f in CONSUMER_FIELDS)

REPLAY_TOPIC_RANGE_SQL = 'SELECT key, value, topic, "partition", "offset", "timestamp" FROM market_messages'

REDELIVERED_RECORD_REPORT_SQL = """SELECT topic, "partition", "offset", count(*) AS copies, decode(any_value(key)) AS coin_key
FROM market_messages GROUP BY topic, "partition", "offset" HAVING count(*) >= 2"""

DEDUPE_TOPIC_RECORDS_SQL = """SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM market_messages"""

_LAGGED = f"""SELECT {_KTS} AS k,
  CASE WHEN json_type(try_cast(decode(value) AS JSON), '$.ingestTimestamp') IN ('UBIGINT', 'BIGINT')
       THEN {_KTS} - CAST(json_extract(try_cast(decode(value) AS JSON), '$.ingestTimestamp') AS BIGINT) END AS lag_ms
FROM market_messages"""

LATE_RECORD_REPORT_SQL = f"""SELECT {_hts('k // 3600000')} AS ts, count(*) AS records, count(lag_ms) AS with_lag,
       count(*) FILTER (WHERE lag_ms > 3600000) AS late, max(lag_ms) AS max_lag_ms
FROM ({_LAGGED}) GROUP BY k // 3600000"""

TOPIC_VOLUME_HOURLY_SQL = f"""SELECT "partition", {_hts(f'{_KTS} // 3600000')} AS ts, count(*) AS records,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(DISTINCT key) AS distinct_keys,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM market_messages GROUP BY "partition", {_KTS} // 3600000"""

MESSAGE_SHARE_BY_COIN_SQL = """WITH c AS (SELECT decode(key) AS coin_key, count(*) AS records FROM market_messages
           WHERE key IS NOT NULL GROUP BY decode(key)),
t AS (SELECT count(*) AS n FROM market_messages),
r AS (SELECT coin_key, records, records / n AS share,
             CAST(row_number() OVER (ORDER BY records DESC, coin_key) AS INTEGER) AS rank FROM c, t)
SELECT * FROM r WHERE rank <= 20"""

CREDENTIAL_LEAK_REPORT_SQL = f"""SELECT 'market_responses' AS source, {_day('fetched_ts_ms // 86400000')} AS day, count(*) AS rows,
       count(*) FILTER (WHERE regexp_matches(url, {_LEAK})) AS leaking
FROM market_responses GROUP BY fetched_ts_ms // 86400000
UNION ALL
SELECT 'market_messages', {_day(f'{_KTS} // 86400000')}, count(*),
       count(*) FILTER (WHERE regexp_matches(json_extract_string(try_cast(decode(value) AS JSON), '$.sourceUrl'), {_LEAK}))
FROM market_messages GROUP BY {_KTS} // 86400000"""

_USABLE = """SELECT *, coalesce(status = 200 AND json_type(try_cast(body AS JSON)) = 'ARRAY', false) AS usable,
       CASE WHEN status = 200 AND json_type(try_cast(body AS JSON)) = 'ARRAY'
            THEN CAST(json_array_length(try_cast(body AS JSON)) AS INTEGER) END AS n_elements
FROM market_responses"""

_CHOSEN = f"""SELECT poll_id, page, arg_max_null(fetched_ts_ms, (usable, fetched_ts_ms)) AS fetched_ts_ms,
       arg_max_null(status, (usable, fetched_ts_ms)) AS status,
       arg_max_null(attempts, (usable, fetched_ts_ms)) AS attempts,
       arg_max_null(usable, (usable, fetched_ts_ms)) AS usable,
       arg_max_null(n_elements, (usable, fetched_ts_ms)) AS n_elements
FROM ({_USABLE}) GROUP BY poll_id, page"""

LATEST_RESPONSE_PER_PAGE_SQL = _CHOSEN

POLL_COMPLETENESS_SQL = f"""SELECT q.request_id, q.poll_id, q.page, q.per_page, c.poll_id IS NOT NULL AS responded,
       c.status, c.n_elements, coalesce(c.usable AND c.n_elements = q.per_page, false) AS complete
FROM fetch_requests q LEFT JOIN ({_CHOSEN}) c ON c.poll_id = q.poll_id AND c.page = q.page"""

FETCH_OUTCOME_SUMMARY_SQL = f"""SELECT {_day('fetched_ts_ms // 86400000')} AS day, coalesce(CAST(status AS VARCHAR), 'io_error') AS outcome,
       count(*) AS responses, count(*) FILTER (WHERE attempts > 1) AS retried,
       count(*) FILTER (WHERE body = '[]') AS empty_bodies, avg(attempts) AS mean_attempts
FROM market_responses GROUP BY fetched_ts_ms // 86400000, coalesce(CAST(status AS VARCHAR), 'io_error')"""

UNANSWERED_REQUESTS_SQL = """SELECT request_id, poll_id, page, scheduled_ts FROM fetch_requests q
WHERE NOT EXISTS (SELECT 1 FROM market_responses r WHERE r.poll_id = q.poll_id AND r.page = q.page)"""


def _elements_sql(distinct: bool) -> str:
    src = "(SELECT DISTINCT * FROM market_responses)" if distinct else "market_responses"
    return f"""SELECT poll_id, page, fetched_ts_ms, CAST(i AS INTEGER) AS element_index, json_extract(j, '$[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS i
        FROM (SELECT *, try_cast(body AS JSON) AS j FROM {src}) WHERE status = 200 AND json_type(j) = 'ARRAY')
  WHERE json_type(json_extract(j, '$[' || i || ']')) = 'OBJECT'"""


_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def _profile_sql(field: str, numeric: bool) -> str:
    t = f"json_type(e, '$.{field}')"
    s = f"json_extract_string(e, '$.{field}')"
    quoted = f"count(*) FILTER (WHERE {t} = 'VARCHAR' AND TRY_CAST({s} AS DOUBLE) IS NOT NULL)" if numeric else "0"
    nonpos = (f"count(*) FILTER (WHERE {t} IN {_NUM} AND CAST(json_extract(e, '$.{field}') AS DOUBLE) <= 0)"
              if numeric else "0")
    return f"""SELECT '{field}' AS field_name, count(*) AS elements, count(*) FILTER (WHERE {t} IS NULL) AS missing,
       count(*) FILTER (WHERE {t} = 'NULL') AS nulls,
       count(*) FILTER (WHERE {t} = 'VARCHAR' AND regexp_matches({s}, '^\\s*$')) AS blank,
       CAST({quoted} AS BIGINT) AS quoted_numbers, CAST({nonpos} AS BIGINT) AS non_positive
FROM ({_elements_sql(False)})"""


RESPONSE_FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(f, f in responses.NUMERIC_PROFILE_FIELDS) for f in responses.PROFILE_FIELDS)

RANK_SEQUENCE_CHECK_SQL = f"""WITH u AS (SELECT DISTINCT * FROM market_responses),
a AS (SELECT poll_id, page, fetched_ts_ms, try_cast(body AS JSON) AS j FROM u
      WHERE status = 200 AND json_type(try_cast(body AS JSON)) = 'ARRAY' AND json_array_length(try_cast(body AS JSON)) > 0),
e AS (SELECT poll_id, page, fetched_ts_ms, json_array_length(j) AS n, j, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS i FROM a),
k AS (SELECT *, CASE WHEN json_type(j, '$[' || i || '].market_cap_rank') IN ('UBIGINT', 'BIGINT')
                     THEN CAST(json_extract(j, '$[' || i || '].market_cap_rank') AS BIGINT) END AS rk FROM e)
SELECT poll_id, page, fetched_ts_ms, CAST(any_value(n) AS INTEGER) AS n_elements, CAST(count(rk) AS INTEGER) AS n_ranked,
       CAST(min(rk) AS INTEGER) AS min_rank, CAST(max(rk) AS INTEGER) AS max_rank,
       coalesce(count(rk) = any_value(n) AND count(DISTINCT rk) = count(rk) AND max(rk) - min(rk) + 1 = count(rk), false) AS contiguous
FROM k GROUP BY poll_id, page, fetched_ts_ms"""


def _num(field: str) -> str:
    return (f"CASE WHEN json_type(e, '$.{field}') IN {_NUM} OR json_type(e, '$.{field}') = 'VARCHAR' "
            f"THEN TRY_CAST(json_extract_string(e, '$.{field}') AS DOUBLE) END")


PRICE_BAND_VIOLATIONS_SQL = f"""WITH v AS (
  SELECT poll_id, page, fetched_ts_ms, element_index,
         CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END AS coin_id,
         {_num('current_price')} AS current_price, {_num('low_24h')} AS low_24h, {_num('high_24h')} AS high_24h
  FROM ({_elements_sql(True)}))
SELECT *, CASE WHEN current_price < low_24h THEN 'below' ELSE 'above' END AS side FROM v
WHERE current_price IS NOT NULL AND low_24h IS NOT NULL AND high_24h IS NOT NULL
  AND (current_price < low_24h OR current_price > high_24h)"""

LATEST_SUPPLY_SNAPSHOT_SQL = f"""WITH v AS (
  SELECT json_extract_string(e, '$.id') AS coin_id, fetched_ts_ms, poll_id, page, element_index,
         {_num('circulating_supply')} AS circulating_supply, {_num('total_supply')} AS total_supply,
         {_num('max_supply')} AS max_supply, {_num('ath')} AS ath, {_num('ath_change_percentage')} AS ath_change_percentage
  FROM ({_elements_sql(False)}) WHERE json_type(e, '$.id') = 'VARCHAR' AND json_extract_string(e, '$.id') <> ''),
l AS (SELECT coin_id, arg_max_null(struct_pack(fetched_ts_ms, circulating_supply, total_supply, max_supply, ath, ath_change_percentage),
                                   (fetched_ts_ms, poll_id, page, element_index)) AS x FROM v GROUP BY coin_id)
SELECT coin_id, x.fetched_ts_ms AS as_of_ms, x.circulating_supply, x.total_supply, x.max_supply,
       CASE WHEN x.max_supply <> 0 THEN x.circulating_supply / x.max_supply END AS supply_ratio,
       x.ath, x.ath_change_percentage FROM l"""

SYMBOL_COLLISION_REPORT_SQL = r"""SELECT lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol_norm,
       count(DISTINCT coin_id) AS n_coins, list_sort(list(DISTINCT coin_id)) AS coin_ids
FROM coin_listing GROUP BY lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) HAVING count(DISTINCT coin_id) >= 2"""

QUALITY_ALERTS_60S_SQL = f"""WITH c AS (
  SELECT kafka_ts_ms // 60000 AS m,
         CASE WHEN j IS NULL OR coin_id IS NULL OR coin_id = '' OR symbol IS NULL OR symbol = ''
                   OR name IS NULL OR name = '' OR current_price IS NULL THEN 1 ELSE 0 END AS bad
  FROM ({_PARSED})),
w AS (SELECT to_timestamp(m * 60) AS window_start, count(*) AS total_rows, CAST(sum(bad) AS BIGINT) AS rejected FROM c GROUP BY m)
SELECT window_start, total_rows, rejected, rejected / total_rows AS reject_share FROM w
WHERE rejected / total_rows > 0.05"""

SOURCE_TOPIC_RECONCILIATION_HOURLY_SQL = f"""WITH b AS (
  SELECT fetched_ts_ms // 3600000 AS h, try_cast(body AS JSON) AS j FROM market_responses WHERE status = 200),
e AS (SELECT h, unnest(json_extract(j, '$[*]')) AS e FROM b WHERE json_type(j) = 'ARRAY'),
f AS (SELECT DISTINCT h, json_extract_string(e, '$.id') AS id FROM e WHERE json_type(e, '$.id') = 'VARCHAR'),
p AS (SELECT DISTINCT coalesce(ingest_ts_ms, kafka_ts_ms) // 3600000 AS h, coin_id AS id
      FROM ({parsed_messages_sql(["id", "ingestTimestamp"])})),
c AS (SELECT h, f.id AS f, p.id AS p FROM (SELECT * FROM f WHERE id <> '') f
      FULL JOIN (SELECT * FROM p WHERE id <> '') p USING (h, id))
SELECT TIMESTAMP '1970-01-01' + to_hours(h) AS ts, count(f) AS fetched, count(p) AS published,
       count(*) FILTER (WHERE p IS NULL) AS lost, count(*) FILTER (WHERE f IS NULL) AS unsourced,
       coalesce(h BETWEEN (SELECT min(h) FROM c WHERE p IS NOT NULL) AND (SELECT max(h) FROM c WHERE p IS NOT NULL),
                false) AS in_topic_span FROM c GROUP BY h"""

_TRACED_SQL = parsed_messages_sql(["id", "symbol", "name", "current_price", "ingestTimestamp"], "(SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM market_messages)")

TRACE_EXTREME_PRICES_SQL = f"""WITH t AS (SELECT *, coalesce(ingest_ts_ms, kafka_ts_ms) AS t_ms FROM ({_TRACED_SQL}) WHERE {VALID_TICK_SQL}),
h AS (SELECT DISTINCT ON (coin_id, t_ms // 3600000) *, t_ms // 3600000 AS h FROM t ORDER BY coin_id, t_ms // 3600000, t_ms DESC, kafka_partition DESC, kafka_offset DESC),
e AS (SELECT DISTINCT ON (coin_id) *, 'high' AS extreme FROM h ORDER BY coin_id, current_price DESC, h),
l AS (SELECT DISTINCT ON (coin_id) *, 'low' AS extreme FROM h ORDER BY coin_id, current_price, h)
SELECT coin_id, extreme, TIMESTAMP '1970-01-01' + to_hours(h) AS ts, current_price AS price, kafka_partition, kafka_offset,
       make_timestamptz(kafka_ts_ms * 1000) AS kafka_ts,
       CASE WHEN json_type(j, '$.last_updated') = 'VARCHAR' THEN json_extract_string(j, '$.last_updated') END AS last_updated,
       CASE WHEN json_type(j, '$.high_24h') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.high_24h') AS DOUBLE) END AS high_24h,
       CASE WHEN json_type(j, '$.low_24h') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.low_24h') AS DOUBLE) END AS low_24h,
       regexp_replace(regexp_replace(json_extract_string(j, '$.sourceUrl'), '&api_key=[^&]*', ''), '\\?api_key=[^&]*&?', '?') AS source_url
FROM (SELECT * FROM e UNION ALL SELECT * FROM l)"""
