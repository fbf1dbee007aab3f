"""Each exactly specified analysis against its DuckDB statement over the whole tables."""

import os

import pytest

from millrace import catalog
from millrace.plans import anagrams, drift, licences, logs, sale_messages, sales, telemetry, words

from tests.helpers import duck, rows_of, same_rows

PAIRS = [
    (catalog.anagram_groups, anagrams.ANAGRAM_GROUPS_SQL),
    (catalog.anagram_groups_top200, anagrams.ANAGRAM_GROUPS_TOP200_SQL),
    (catalog.anagram_groups_distinct, anagrams.ANAGRAM_GROUPS_DISTINCT_SQL),
    (catalog.anagram_class_size_counts, anagrams.ANAGRAM_CLASS_SIZE_COUNTS_SQL),
    (catalog.licence_records, licences.LICENCE_RECORDS_SQL),
    (catalog.federation_totals_by_code, licences.FEDERATION_TOTALS_BY_CODE_SQL),
    (catalog.federation_totals, licences.FEDERATION_TOTALS_SQL),
    (catalog.federation_totals_top10, licences.FEDERATION_TOTALS_TOP10_SQL),
    (catalog.licence_distribution, licences.LICENCE_DISTRIBUTION_SQL),
    (catalog.department_row_counts, licences.DEPARTMENT_ROW_COUNTS_SQL),
    (catalog.federation_department_shares, licences.FEDERATION_DEPARTMENT_SHARES_SQL),
    (catalog.federation_code_name_conflicts, licences.FEDERATION_CODE_NAME_CONFLICTS_SQL),
    (catalog.licence_rejected_lines, licences.LICENCE_REJECTED_LINES_SQL),
    (catalog.region_licence_totals, licences.REGION_LICENCE_TOTALS_SQL),
    (catalog.federation_totals_csv_export, licences.FEDERATION_TOTALS_SQL),
    (catalog.log_error_counts, logs.LOG_ERROR_COUNTS_SQL),
    (catalog.log_error_code_counts, logs.LOG_ERROR_CODE_COUNTS_SQL),
    (catalog.log_level_counts, logs.LOG_LEVEL_COUNTS_SQL),
    (catalog.log_source_level_counts, logs.LOG_SOURCE_LEVEL_COUNTS_SQL),
    (catalog.log_error_lines, logs.LOG_ERROR_LINES_SQL),
    (catalog.log_unparsed_error_lines, logs.LOG_UNPARSED_ERROR_LINES_SQL),
    (catalog.log_error_top_messages, logs.LOG_ERROR_TOP_MESSAGES_SQL),
    (catalog.stream_log_error_counts, logs.LOG_ERROR_COUNTS_SQL),
    (catalog.premium_training_rows, sales.PREMIUM_TRAINING_ROWS_SQL),
    (catalog.sale_records_typed, sales.SALE_RECORDS_TYPED_SQL),
    (catalog.seller_revenue, sales.SELLER_REVENUE_SQL),
    (catalog.premium_labels, sales.PREMIUM_LABELS_SQL),
    (catalog.seller_name_index, sales.SELLER_NAME_INDEX_SQL),
    (catalog.seller_name_variants, sales.SELLER_NAME_VARIANTS_SQL),
    (catalog.duplicate_transactions, sales.DUPLICATE_TRANSACTIONS_SQL),
    (catalog.sale_row_count, sales.SALE_ROW_COUNT_SQL),
    (catalog.seller_premium_rates, sales.SELLER_PREMIUM_RATES_SQL),
    (catalog.seller_revenue_csv_export, sales.SELLER_REVENUE_SQL),
    (catalog.scooter_readings, telemetry.SCOOTER_READINGS_SQL),
    (catalog.scooter_rejected_messages, telemetry.SCOOTER_REJECTED_MESSAGES_SQL),
    (catalog.stream_zone_battery, telemetry.STREAM_ZONE_BATTERY_SQL),
    (catalog.stream_scooter_reading_counts, telemetry.STREAM_SCOOTER_READING_COUNTS_SQL),
    (catalog.sale_messages_parsed, sale_messages.SALE_MESSAGES_PARSED_SQL),
    (catalog.sale_messages_rejected, sale_messages.SALE_MESSAGES_REJECTED_SQL),
    (catalog.stream_word_counts, sale_messages.STREAM_WORD_COUNTS_SQL),
    (catalog.stream_seller_amounts, sale_messages.STREAM_SELLER_AMOUNTS_SQL),
    (catalog.stop_word_list, words.STOP_WORD_LIST_SQL),
    (catalog.word_frequencies, words.WORD_FREQUENCIES_SQL),
    (catalog.word_frequencies_top20, words.WORD_FREQUENCIES_TOP20_SQL),
    (catalog.raw_token_counts, words.RAW_TOKEN_COUNTS_SQL),
    (catalog.document_word_counts, words.DOCUMENT_WORD_COUNTS_SQL),
    (catalog.vocabulary_size, words.VOCABULARY_SIZE_SQL),
    (catalog.stop_word_occurrences, words.STOP_WORD_OCCURRENCES_SQL),
    (catalog.zone_low_battery_counts, telemetry.ZONE_LOW_BATTERY_COUNTS_SQL),
    (catalog.federation_age_band_totals, licences.FEDERATION_AGE_BAND_TOTALS_SQL),
    (catalog.seller_daily_revenue, sales.SELLER_DAILY_REVENUE_SQL),
    (catalog.log_error_hourly_counts, logs.LOG_ERROR_HOURLY_COUNTS_SQL),
    (catalog.scooter_zone_moves, telemetry.SCOOTER_ZONE_MOVES_SQL),
    (catalog.stream_zone_battery_hourly, telemetry.STREAM_ZONE_BATTERY_HOURLY_SQL),
    (catalog.stream_scooter_status, telemetry.STREAM_SCOOTER_STATUS_SQL),
    (catalog.zone_low_battery_alerts, telemetry.ZONE_LOW_BATTERY_ALERTS_SQL),
    (catalog.seller_revenue_running, sale_messages.SELLER_REVENUE_RUNNING_SQL),
    (catalog.log_error_incidents, logs.LOG_ERROR_INCIDENTS_SQL),
    (catalog.document_keywords, words.DOCUMENT_KEYWORDS_SQL),
    (catalog.sales_ledger, sales.SALES_LEDGER_SQL),
    (catalog.licence_export_drift, licences.LICENCE_EXPORT_DRIFT_SQL),
    (catalog.log_error_followers, logs.LOG_ERROR_FOLLOWERS_SQL),
    (catalog.scooter_silences, telemetry.SCOOTER_SILENCES_SQL),
    (catalog.scooter_charge_schedule, telemetry.SCOOTER_CHARGE_SCHEDULE_SQL),
    (catalog.sales_feed_reconciliation, sale_messages.SALES_FEED_RECONCILIATION_SQL),
    (catalog.premium_feed_drift, drift.PREMIUM_FEED_DRIFT_SQL),
    (catalog.licence_register, licences.LICENCE_REGISTER_SQL),
    (catalog.word_collocations, words.WORD_COLLOCATIONS_SQL),
]

# Results whose row order is part of the answer.
ORDERED = {catalog.word_frequencies, catalog.anagram_groups, catalog.federation_totals,
           catalog.federation_totals_by_code, catalog.seller_revenue, catalog.licence_distribution,
           catalog.federation_totals_csv_export, catalog.seller_revenue_csv_export,
           catalog.stream_zone_battery, catalog.anagram_groups_top200, catalog.federation_totals_top10,
           catalog.word_frequencies_top20, catalog.log_error_top_messages}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
def test_matches_duckdb(spark, data_root, folder, fn, sql):
    tables = os.path.join(data_root, folder)
    df = fn(spark, tables)
    got = rows_of(df)
    cols, expected = duck(tables, sql)
    assert df.columns == cols
    assert same_rows(got, expected)
    if fn in ORDERED:
        assert got == expected
