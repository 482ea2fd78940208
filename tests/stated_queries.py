"""Maps each query that has an exact expected result to its DuckDB reference SQL."""

from platewatch.plans import (
    cleaning,
    cleaning_sql,
    establishments,
    establishments_sql,
    extract,
    extract_sql,
    fail_rates,
    fail_rates_sql,
    geocoding,
    geocoding_sql,
    geography,
    geography_sql,
    licenses,
    licenses_sql,
    profiles,
    profiles_sql,
    publishing,
    publishing_sql,
    recovery,
    recovery_sql,
    refresh,
    refresh_sql,
    reports,
    reports_sql,
    standardize,
    standardize_sql,
    violations,
    violations_sql,
)
from platewatch.streaming import (
    histories,
    histories_sql,
    ingest,
    ingest_sql,
    summaries,
    summaries_sql,
)

REFERENCE_QUERIES = {
    extract.extract_paged_feeds: extract_sql.LANDED_RECORDS,
    extract.extract_resume_after_stop: extract_sql.RECORDS_PER_RUN,
    extract.feed_download_status: extract_sql.FEED_STATES,
    cleaning.clean_inspections: cleaning_sql.CLEANED_INSPECTIONS,
    cleaning.clean_and_geocode_inspections: cleaning_sql.GEOCODED_INSPECTIONS,
    cleaning.dedupe_keep_first: cleaning_sql.DEDUPLICATED_RECORDS,
    cleaning.quarantine_dropped_records: cleaning_sql.DROPPED_RECORDS,
    cleaning.cleaning_funnel: cleaning_sql.RULE_FUNNEL,
    cleaning.recoverable_inspections: cleaning_sql.LOST_TO_DEDUPLICATION,
    standardize.type_and_normalize_fields: standardize_sql.TYPED_FIELDS,
    standardize.standardize_cities: standardize_sql.STANDARD_CITIES,
    standardize.city_counts_before_after: standardize_sql.CITY_COUNTS,
    standardize.city_threshold_effects: standardize_sql.THRESHOLD_EFFECTS,
    standardize.standardize_inspection_types: standardize_sql.STANDARD_INSPECTION_TYPES,
    standardize.classify_facility_types: standardize_sql.FACILITY_CATEGORIES,
    standardize.parse_violation_lists: standardize_sql.VIOLATION_LISTS,
    standardize.backfill_missing_zips: standardize_sql.FILLED_ZIPS,
    geocoding.backfill_coordinates: geocoding_sql.FILLED_COORDINATES,
    geocoding.geocode_worklist: geocoding_sql.UNRESOLVED_ADDRESSES,
    geocoding.geocode_with_live_service: geocoding_sql.REQUESTED_ADDRESSES,
    refresh.refresh_inspections: refresh_sql.REFRESHED_INSPECTIONS,
    publishing.publish_partitioned_by_year: publishing_sql.YEAR_PARTITIONS,
    publishing.upsert_cleaned_inspections: publishing_sql.MERGED_INSPECTIONS,
    publishing.diff_handoff_against_published: publishing_sql.HANDOFF_DIFFERENCES,
    publishing.maintain_report_counts: publishing_sql.COUNTS_BEFORE_AND_AFTER,
    reports.report_zip_result_map: reports_sql.ZIP_RESULT_MAP,
    reports.report_inspections_by_year: reports_sql.INSPECTIONS_BY_YEAR,
    reports.report_fail_rate_ranking: reports_sql.FAIL_RATE_RANKING,
    reports.report_result_distribution: reports_sql.RESULT_DISTRIBUTION,
    reports.report_top_inspection_types: reports_sql.TOP_INSPECTION_TYPES,
    reports.zip_filter_options: reports_sql.ZIP_OPTIONS,
    reports.zip_result_counts: reports_sql.ZIP_RESULT_CELLS,
    reports.zip_result_percent: reports_sql.ZIP_RESULT_PERCENTAGES,
    reports.fail_rate_threshold_range: reports_sql.BUSINESSES_BY_THRESHOLD,
    profiles.profile_columns: profiles_sql.COLUMN_PROFILES,
    profiles.profile_value_counts: profiles_sql.RANKED_VALUE_COUNTS,
    profiles.profile_feed_fields: profiles_sql.FEED_FIELDS,
    profiles.preview_first_records: profiles_sql.FIRST_RECORDS,
    profiles.audit_duplicate_conflicts: profiles_sql.DUPLICATE_CONFLICTS,
    profiles.audit_fail_without_violations: profiles_sql.UNEXPLAINED_FAILURES,
    fail_rates.worst_businesses_per_zip: fail_rates_sql.WORST_BUSINESSES_PER_ZIP,
    fail_rates.facility_category_fail_rates: fail_rates_sql.YEARLY_CATEGORY_RATES,
    fail_rates.rolling_zip_fail_rate: fail_rates_sql.ROLLING_ZIP_RATES,
    fail_rates.chain_branch_fail_rates: fail_rates_sql.BRANCH_RATES,
    geography.map_grid_fail_rates: geography_sql.GRID_FAIL_RATES,
    geography.nearest_zip_centroid: geography_sql.CENTROID_DISTANCES,
    geography.nearby_failed_businesses: geography_sql.FAILING_NEIGHBOURS,
    geography.failure_hotspots: geography_sql.HOTSPOTS,
    violations.common_violations: violations_sql.CODE_RANKING,
    violations.violation_item_table: violations_sql.PARSED_VIOLATION_ITEMS,
    violations.violation_code_titles: violations_sql.CODE_TITLE_HISTORY,
    violations.violation_code_pairs: violations_sql.CODE_COOCCURRENCE,
    violations.top_violations_by_facility: violations_sql.TOP_CODES_BY_FACILITY,
    violations.repeat_violations: violations_sql.REPEAT_VIOLATIONS,
    violations.violation_comment_terms: violations_sql.COMMENT_TERMS,
    violations.frequent_violation_sets: violations_sql.FREQUENT_CODE_SETS,
    licenses.failed_inspection_follow_up: licenses_sql.FOLLOW_UPS,
    licenses.failure_streaks: licenses_sql.STREAKS,
    licenses.license_current_status: licenses_sql.LICENSE_REGISTER,
    licenses.license_attribute_history: licenses_sql.ATTRIBUTE_HISTORY,
    licenses.result_transitions: licenses_sql.TRANSITIONS,
    licenses.time_to_failure_curves: licenses_sql.SURVIVAL_CURVES,
    recovery.recover_missing_licenses: recovery_sql.RECOVERED_LICENSES,
    establishments.address_turnover: establishments_sql.SUCCESSIONS,
    establishments.business_name_variants: establishments_sql.NAME_VARIANTS,
    establishments.resolve_establishments: establishments_sql.ESTABLISHMENTS,
    ingest.stream_land_feed_pages: ingest_sql.PAGE_ATTEMPTS,
    ingest.stream_dedupe_first_copy: ingest_sql.DEDUPLICATED_STREAM_RECORDS,
    ingest.stream_clean_and_publish: cleaning_sql.CLEANED_INSPECTIONS,
    summaries.stream_fail_rate_ranking: summaries_sql.FAIL_RATES,
    summaries.stream_zip_result_map: summaries_sql.YEARLY_ZIP_MAP,
    summaries.stream_weekly_outcomes: summaries_sql.WEEKLY_OUTCOMES,
    summaries.stream_feed_quality: summaries_sql.DAILY_QUALITY,
    histories.stream_open_failures: histories_sql.OPEN_FAILURES,
    histories.stream_inspection_episodes: histories_sql.EPISODES,
}
