"""Catalog of the pipeline's jobs and of the DuckDB statements that state
what many of them return.

``JOBS`` maps each job name to a function of ``(spark, tables_dir)``.
``STATEMENTS`` maps job names to DuckDB SQL over the stored tables registered
as views under their own names; tests run both and compare.
"""

from quotestream.plans import audits, gold, pipelines, polling, reports

JOBS = {
    "approx_distinct_coins_hourly": audits.approx_distinct_coins_hourly_job,
    "approx_price_quantiles_daily": reports.approx_price_quantiles_daily_job,
    "benchmark_correlation_24h": reports.benchmark_correlation_24h_job,
    "bronze_batch_counts": pipelines.bronze_batch_counts_job,
    "bronze_incremental_load": pipelines.bronze_incremental_load_job,
    "bronze_processing_delay_hourly": reports.bronze_processing_delay_hourly_job,
    "bronze_replay_dedupe": pipelines.bronze_replay_dedupe_job,
    "build_features_hourly": gold.features_hourly_job,
    "build_prices_hourly": gold.prices_hourly_job,
    "build_top_movers_24h": gold.top_movers_job,
    "check_null_rates": audits.check_null_rates_job,
    "compact_bronze_files": pipelines.compact_bronze_files_job,
    "credential_leak_report": audits.credential_leak_report_job,
    "daily_coin_summary": reports.daily_coin_summary_job,
    "daily_top_movers": reports.daily_top_movers_job,
    "dedupe_topic_records": audits.dedupe_topic_records_job,
    "ewma_volatility": reports.ewma_volatility_job,
    "export_gold_tables": gold.export_gold_tables_job,
    "features_incremental_update": pipelines.features_incremental_update_job,
    "fetch_market_pages": pipelines.fetch_market_pages_job,
    "fetch_outcome_summary": audits.fetch_outcome_summary_job,
    "hourly_ohlc": reports.hourly_ohlc_job,
    "quality_alerts_60s": audits.quality_alerts_60s_job,
    "silver_gap_fill_hourly": reports.silver_gap_fill_hourly_job,
    "ingest_lag_quantiles": audits.ingest_lag_quantiles_job,
    "land_raw_messages": pipelines.land_raw_messages_job,
    "late_record_report": audits.late_record_report_job,
    "latest_response_per_page": audits.latest_response_per_page_job,
    "latest_supply_snapshot": audits.latest_supply_snapshot_job,
    "listing_churn_hourly": reports.listing_churn_hourly_job,
    "market_breadth_hourly": reports.market_breadth_hourly_job,
    "market_cap_dominance_hourly": reports.market_cap_dominance_hourly_job,
    "market_summary_hourly": reports.market_summary_hourly_job,
    "max_drawdown_per_coin": reports.max_drawdown_per_coin_job,
    "merge_prices_hourly": pipelines.merge_prices_hourly_job,
    "message_share_by_coin": audits.message_share_by_coin_job,
    "parse_valid_ticks_batch": audits.parse_valid_ticks_batch_job,
    "poll_completeness": audits.poll_completeness_job,
    "poll_market_continuously": polling.poll_market_continuously_job,
    "price_band_violations": audits.price_band_violations_job,
    "price_in_benchmark_units": reports.price_in_benchmark_units_job,
    "price_spike_alerts": reports.price_spike_alerts_job,
    "publish_snapshot_messages": pipelines.publish_snapshot_messages_job,
    "quality_metrics_60s": pipelines.quality_metrics_60s_job,
    "rank_moves_24h": reports.rank_moves_24h_job,
    "rank_sequence_check": audits.rank_sequence_check_job,
    "redelivered_record_report": audits.redelivered_record_report_job,
    "replay_topic_range": audits.replay_topic_range_job,
    "response_field_profile": audits.response_field_profile_job,
    "return_correlation_matrix": reports.return_correlation_matrix_job,
    "sector_index_hourly": reports.sector_index_hourly_job,
    "series_gap_report": reports.series_gap_report_job,
    "skew_join_listing": reports.skew_join_listing_job,
    "split_rejected_ticks": audits.split_rejected_ticks_job,
    "stream_bronze_ingest": pipelines.stream_bronze_ingest_job,
    "stream_landed_responses": pipelines.stream_landed_responses_job,
    "stream_latest_prices": pipelines.stream_latest_prices_job,
    "stream_prices_hourly": pipelines.stream_prices_hourly_job,
    "symbol_collision_report": audits.symbol_collision_report_job,
    "top_movers_from_messages": gold.top_movers_from_messages_job,
    "topic_volume_hourly": audits.topic_volume_hourly_job,
    "unanswered_requests": audits.unanswered_requests_job,
    "volume_profile_daily": reports.volume_profile_daily_job,
    "unlisted_coin_report": reports.unlisted_coin_report_job,
    "stream_bronze_with_quarantine": pipelines.stream_bronze_with_quarantine_job,
    "forecast_volatility_24h": gold.forecast_volatility_24h_job,
    "bronze_partition_inventory": pipelines.bronze_partition_inventory_job,
    "purge_stored_credentials": pipelines.purge_stored_credentials_job,
    "backfill_prices_from_responses": pipelines.backfill_prices_from_responses_job,
    "market_index_hourly": reports.market_index_hourly_job,
    "reported_change_audit": reports.reported_change_audit_job,
    "source_topic_reconciliation_hourly": audits.source_topic_reconciliation_hourly_job,
    "match_trades_to_quotes": reports.match_trades_to_quotes_job,
    "volume_weighted_prices_hourly": reports.volume_weighted_prices_hourly_job,
    "stream_feed_health": pipelines.stream_feed_health_job,
    "stream_bronze_unique": pipelines.stream_bronze_unique_job,
    "silent_coin_alerts": pipelines.silent_coin_alerts_job,
    "cluster_bronze_files": pipelines.cluster_bronze_files_job,
    "api_schema_drift_daily": audits.api_schema_drift_daily_job,
    "trace_extreme_prices": audits.trace_extreme_prices_job,
}

STATEMENTS = {
    "bronze_batch_counts": pipelines.BRONZE_BATCH_COUNTS_SQL,
    "benchmark_correlation_24h": reports.BENCHMARK_CORRELATION_24H_SQL,
    "bronze_incremental_load": pipelines.BRONZE_INCREMENTAL_LOAD_SQL,
    "bronze_processing_delay_hourly": reports.BRONZE_PROCESSING_DELAY_HOURLY_SQL,
    "bronze_replay_dedupe": pipelines.BRONZE_REPLAY_DEDUPE_SQL,
    "build_features_hourly": reports.FEATURES_HOURLY_SQL,
    "build_prices_hourly": reports.PRICES_HOURLY_SQL,
    "build_top_movers_24h": reports.TOP_MOVERS_24H_SQL,
    "check_null_rates": audits.CHECK_NULL_RATES_SQL,
    "compact_bronze_files": pipelines.COMPACT_BRONZE_FILES_SQL,
    "credential_leak_report": audits.CREDENTIAL_LEAK_REPORT_SQL,
    "daily_coin_summary": reports.DAILY_COIN_SUMMARY_SQL,
    "daily_top_movers": reports.DAILY_TOP_MOVERS_SQL,
    "dedupe_topic_records": audits.DEDUPE_TOPIC_RECORDS_SQL,
    "features_incremental_update": pipelines.FEATURES_INCREMENTAL_UPDATE_SQL,
    "fetch_outcome_summary": audits.FETCH_OUTCOME_SUMMARY_SQL,
    "hourly_ohlc": reports.HOURLY_OHLC_SQL,
    "quality_alerts_60s": audits.QUALITY_ALERTS_60S_SQL,
    "silver_gap_fill_hourly": reports.SILVER_GAP_FILL_HOURLY_SQL,
    "late_record_report": audits.LATE_RECORD_REPORT_SQL,
    "latest_response_per_page": audits.LATEST_RESPONSE_PER_PAGE_SQL,
    "latest_supply_snapshot": audits.LATEST_SUPPLY_SNAPSHOT_SQL,
    "listing_churn_hourly": reports.LISTING_CHURN_HOURLY_SQL,
    "market_breadth_hourly": reports.MARKET_BREADTH_HOURLY_SQL,
    "market_cap_dominance_hourly": reports.MARKET_CAP_DOMINANCE_HOURLY_SQL,
    "market_summary_hourly": reports.MARKET_SUMMARY_HOURLY_SQL,
    "max_drawdown_per_coin": reports.MAX_DRAWDOWN_PER_COIN_SQL,
    "merge_prices_hourly": pipelines.MERGE_PRICES_HOURLY_SQL,
    "message_share_by_coin": audits.MESSAGE_SHARE_BY_COIN_SQL,
    "parse_valid_ticks_batch": audits.PARSE_VALID_TICKS_BATCH_SQL,
    "poll_completeness": audits.POLL_COMPLETENESS_SQL,
    "poll_market_continuously": polling.POLL_MARKET_CONTINUOUSLY_SQL,
    "price_band_violations": audits.PRICE_BAND_VIOLATIONS_SQL,
    "price_in_benchmark_units": reports.PRICE_IN_BENCHMARK_UNITS_SQL,
    "price_spike_alerts": reports.PRICE_SPIKE_ALERTS_SQL,
    "quality_metrics_60s": pipelines.QUALITY_METRICS_60S_SQL,
    "rank_moves_24h": reports.RANK_MOVES_24H_SQL,
    "rank_sequence_check": audits.RANK_SEQUENCE_CHECK_SQL,
    "redelivered_record_report": audits.REDELIVERED_RECORD_REPORT_SQL,
    "replay_topic_range": audits.REPLAY_TOPIC_RANGE_SQL,
    "response_field_profile": audits.RESPONSE_FIELD_PROFILE_SQL,
    "return_correlation_matrix": reports.RETURN_CORRELATION_MATRIX_SQL,
    "sector_index_hourly": reports.SECTOR_INDEX_HOURLY_SQL,
    "series_gap_report": reports.SERIES_GAP_REPORT_SQL,
    "skew_join_listing": reports.SKEW_JOIN_LISTING_SQL,
    "split_rejected_ticks": audits.SPLIT_REJECTED_TICKS_SQL,
    "stream_landed_responses": pipelines.STREAM_LANDED_RESPONSES_SQL,
    "stream_latest_prices": pipelines.STREAM_LATEST_PRICES_SQL,
    "stream_prices_hourly": pipelines.STREAM_PRICES_HOURLY_SQL,
    "symbol_collision_report": audits.SYMBOL_COLLISION_REPORT_SQL,
    "top_movers_from_messages": gold.TOP_MOVERS_FROM_MESSAGES_SQL,
    "topic_volume_hourly": audits.TOPIC_VOLUME_HOURLY_SQL,
    "unanswered_requests": audits.UNANSWERED_REQUESTS_SQL,
    "volume_profile_daily": reports.VOLUME_PROFILE_DAILY_SQL,
    "unlisted_coin_report": reports.UNLISTED_COIN_REPORT_SQL,
    "market_index_hourly": reports.MARKET_INDEX_HOURLY_SQL,
    "stream_bronze_with_quarantine": pipelines.STREAM_BRONZE_WITH_QUARANTINE_SQL,
    "reported_change_audit": reports.REPORTED_CHANGE_AUDIT_SQL,
    "source_topic_reconciliation_hourly": audits.SOURCE_TOPIC_RECONCILIATION_HOURLY_SQL,
    "match_trades_to_quotes": reports.MATCH_TRADES_TO_QUOTES_SQL,
    "volume_weighted_prices_hourly": reports.VOLUME_WEIGHTED_PRICES_HOURLY_SQL,
    "silent_coin_alerts": pipelines.SILENT_COIN_ALERTS_SQL,
    "trace_extreme_prices": audits.TRACE_EXTREME_PRICES_SQL,
}
