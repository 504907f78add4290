"""Fixed schemas of every table and message the pipeline reads or writes.

Schemas are always declared, never inferred, so that a coin id such as
``007`` stays text and a missing JSON field becomes null instead of changing
the table's shape.
"""

from pyspark.sql import types as T

# Kafka-shaped topic record, as the Kafka source returns it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# The nine fields the consumer reads from each message value.
CONSUMER_SCHEMA = T.StructType([
    T.StructField("ingestTimestamp", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("market_cap_rank", T.IntegerType()),
    T.StructField("total_volume", T.DoubleType()),
    T.StructField("price_change_percentage_24h", T.DoubleType()),
])

# The 24 fields of one coin element of the market listing API, under their
# wire names, with the types the producer serialises. The four integer money
# fields are BIGINT on the wire.
WIRE_FIELDS = [
    ("id", T.StringType()),
    ("symbol", T.StringType()),
    ("name", T.StringType()),
    ("current_price", T.DoubleType()),
    ("market_cap", T.LongType()),
    ("market_cap_rank", T.IntegerType()),
    ("fully_diluted_valuation", T.LongType()),
    ("total_volume", T.LongType()),
    ("high_24h", T.DoubleType()),
    ("low_24h", T.DoubleType()),
    ("price_change_24h", T.DoubleType()),
    ("price_change_percentage_24h", T.DoubleType()),
    ("market_cap_change_24h", T.LongType()),
    ("market_cap_change_percentage_24h", T.DoubleType()),
    ("circulating_supply", T.DoubleType()),
    ("total_supply", T.DoubleType()),
    ("max_supply", T.DoubleType()),
    ("ath", T.DoubleType()),
    ("ath_change_percentage", T.DoubleType()),
    ("ath_date", T.StringType()),
    ("atl", T.DoubleType()),
    ("atl_change_percentage", T.DoubleType()),
    ("atl_date", T.StringType()),
    ("last_updated", T.StringType()),
]

WIRE_TICK_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in WIRE_FIELDS]
    + [T.StructField("ingestTimestamp", T.LongType()),
       T.StructField("sourceUrl", T.StringType())]
)

# Typed Bronze tick: 13 fields and the four UTC processing-time partitions.
BRONZE_FIELDS_SCHEMA = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("market_cap_rank", T.IntegerType()),
    T.StructField("total_volume", T.DoubleType()),
    T.StructField("price_change_percentage_24h", T.DoubleType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts_ms", T.LongType()),
    T.StructField("ingest_ts_ms", T.LongType()),
    T.StructField("processing_ts_ms", T.LongType()),
])

TIME_PARTITIONS = ["year", "month", "day", "hour"]
BRONZE_PARTITIONS = TIME_PARTITIONS + ["coin_id"]

BRONZE_SCHEMA = T.StructType(
    BRONZE_FIELDS_SCHEMA.fields
    + [T.StructField(c, T.IntegerType()) for c in TIME_PARTITIONS]
)

BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# Columns of a parsed tick before it is stamped with processing time.
PARSED_TICK_COLUMNS = [
    "coin_id", "symbol", "name", "current_price", "market_cap",
    "market_cap_rank", "total_volume", "price_change_percentage_24h",
    "ingest_ts_ms", "kafka_partition", "kafka_offset", "kafka_ts_ms",
]

# One landed HTTP response (or failure) of a listing page request.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_ts_ms", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

# One planned page request of the market listing.
REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("vs_currency", T.StringType()),
    T.StructField("order_by", T.StringType()),
    T.StructField("price_change_window", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("scheduled_ts", T.TimestampType()),
])

# The coin dimension.
LISTING_SCHEMA = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("genesis_date", T.DateType()),
    T.StructField("homepage", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("max_supply", T.DoubleType()),
])

# Silver: one row per coin and UTC hour.
SILVER_SCHEMA = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

FEATURE_COLUMNS = SILVER_COLUMNS + ["ret_1h", "ma_24", "ma_72", "vol_24h", "zscore_1h"]

TOP_MOVER_COLUMNS = ["coin_id", "n_hours", "first_price", "last_price", "ret_24h", "vol_24h"]

# Single trades from trading venues.
TRADE_SCHEMA = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("coin_id", T.StringType()),
    T.StructField("trade_ts_ms", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("side", T.StringType()),
])

TABLE_SCHEMAS = {
    "market_messages": MESSAGE_SCHEMA,
    "market_responses": RESPONSE_SCHEMA,
    "fetch_requests": REQUEST_SCHEMA,
    "coin_listing": LISTING_SCHEMA,
    "bronze_ticks": BRONZE_SCHEMA,
    "trades": TRADE_SCHEMA,
}

# Mergeable Silver: Silver values with the identity of the tick they came
# from, partitioned by UTC day index.
MERGEABLE_SILVER_SCHEMA = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("h", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("t_ms", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("copy_rank", T.LongType()),
    T.StructField("day", T.LongType()),
])

# Stored features: the Gold columns plus hour index and day partition.
FEATURE_TABLE_SCHEMA = T.StructType(
    [f for f in MERGEABLE_SILVER_SCHEMA.fields if f.name in SILVER_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in ("ret_1h", "ma_24", "ma_72", "vol_24h", "zscore_1h")]
    + [T.StructField("h", T.LongType()), T.StructField("day", T.LongType())]
)

# Per-batch partial quality counts, partitioned by batch id.
QUALITY_COUNTS_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampType())]
    + [T.StructField(c, T.LongType()) for c in ("total_rows", "valid_rows", "malformed", "missing_id",
                                                "missing_symbol", "missing_name", "missing_price")]
    + [T.StructField("batch_id", T.LongType())]
)

# Latest tick per coin.
LATEST_TICK_SCHEMA = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("t_ms", T.LongType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("market_cap_rank", T.IntegerType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
])

# Bronze written by the stream: one directory level per micro-batch.
STREAM_BRONZE_SCHEMA = T.StructType(BRONZE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])

#: Rejected topic records as they came, with the reason.
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()), T.StructField("kafka_ts_ms", T.LongType()),
    T.StructField("reject_reason", T.StringType()), T.StructField("value", T.BinaryType()),
])

#: One mergeable summary of the topic for each minute of broker time and micro-batch.
FEED_HEALTH_SCHEMA = T.StructType([
    T.StructField("minute_ms", T.LongType()), T.StructField("records", T.LongType()), T.StructField("n_lags", T.LongType()),
    T.StructField("coins", T.BinaryType()), T.StructField("lags", T.BinaryType()), T.StructField("batch_id", T.LongType()),
])

#: Which topic records the stream has loaded, by the day and batch they came in.
IDENTITY_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()), T.StructField("kafka_day", T.LongType()), T.StructField("batch_id", T.LongType()),
])

#: Spans of broker time in which a coin kept arriving, in microseconds.
ACTIVITY_SCHEMA = T.StructType([
    T.StructField("coin_id", T.StringType()), T.StructField("first_us", T.LongType()), T.StructField("last_us", T.LongType()),
])

#: What happened to alerts of silent coins, by micro-batch.
ALERT_SCHEMA = T.StructType([
    T.StructField("coin_id", T.StringType()), T.StructField("last_seen", T.TimestampType()), T.StructField("event", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])
