"""Check that every job with a SQL equivalent matches DuckDB's result on the same input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from erario.plans import (
    audits,
    audits_sql,
    budgets,
    budgets_sql,
    currency,
    currency_sql,
    current_ledger,
    current_ledger_sql,
    delivery_checks,
    delivery_checks_sql,
    etl,
    etl_sql,
    exploration,
    exploration_sql,
    history,
    history_sql,
    incremental,
    incremental_sql,
    line_checks,
    line_checks_sql,
    master_data,
    master_data_sql,
    publishing,
    publishing_sql,
    release,
    release_sql,
    reports,
    reports_sql,
    steps,
    steps_sql,
    zone_builds,
    zone_builds_sql,
)
from erario.streaming import ingestion, loads, streams_sql, totals
from tests.comparing import assert_matches_sql

SQL_BY_TRANSFORM = {
    zone_builds.land_export_files: zone_builds_sql.LANDED_FILES,
    zone_builds.build_raw_expenses: zone_builds_sql.RAW_EXPENSES,
    zone_builds.build_raw_revenues: zone_builds_sql.RAW_REVENUES,
    zone_builds.build_fx_rates: zone_builds_sql.FX_RATES,
    zone_builds.build_trusted_expenses: zone_builds_sql.TRUSTED_EXPENSES,
    zone_builds.build_trusted_revenues: zone_builds_sql.TRUSTED_REVENUES,
    zone_builds.build_consolidated: zone_builds_sql.CONSOLIDATED,
    zone_builds.dedupe_raw_zone: zone_builds_sql.DEDUPLICATED_RAW,
    etl.run_budget_etl: etl_sql.CONSOLIDATED_FROM_FILES,
    etl.resume_budget_etl: etl_sql.RECOVERY_DRILL,
    release.release_checked_exports: release_sql.QUALITY_GATE_RESULTS,
    publishing.answer_from_stored_zones: publishing_sql.ANSWERS_FROM_FILES,
    publishing.publish_open_zones: publishing_sql.PUBLISHED_TABLES,
    reports.top_sources_collected: reports_sql.TOP_SOURCES_COLLECTED,
    reports.top_sources_spent: reports_sql.TOP_SOURCES_SPENT,
    reports.best_margin_sources: reports_sql.BEST_MARGIN_SOURCES,
    reports.bottom_sources_collected: reports_sql.BOTTOM_SOURCES_COLLECTED,
    reports.bottom_sources_spent: reports_sql.BOTTOM_SOURCES_SPENT,
    reports.worst_margin_sources: reports_sql.WORST_MARGIN_SOURCES,
    reports.avg_collected_per_source: reports_sql.AVG_COLLECTED_PER_SOURCE,
    reports.avg_spent_per_source: reports_sql.AVG_SPENT_PER_SOURCE,
    reports.publish_report_pack: reports_sql.REPORT_PACK,
    reports.source_drilldown: reports_sql.SOURCE_DRILLDOWN,
    reports.source_item_statement: reports_sql.SOURCE_ITEM_STATEMENT,
    reports.source_gross_margin: reports_sql.SOURCE_GROSS_MARGIN,
    reports.rank_all_sources: reports_sql.ALL_SOURCE_RANKS,
    reports.consolidate_all_sources: reports_sql.ALL_SOURCE_TOTALS,
    reports.top_items_per_source: reports_sql.TOP_ITEMS_PER_SOURCE,
    reports.expense_item_pareto: reports_sql.EXPENSE_ITEM_PARETO,
    exploration.explore_export_files: exploration_sql.SORTED_TOTALS_FROM_FILES,
    exploration.normalize_amounts: exploration_sql.NORMALIZED_AMOUNTS,
    exploration.preview_export_head: exploration_sql.EXPORT_HEADS,
    exploration.preview_trusted_tail: exploration_sql.TRUSTED_TAILS,
    exploration.profile_trusted_columns: exploration_sql.TRUSTED_COLUMN_PROFILES,
    delivery_checks.validate_export_files: delivery_checks_sql.FILE_VALIDATION,
    delivery_checks.reconcile_export_footers: delivery_checks_sql.FOOTER_RECONCILIATION,
    delivery_checks.duplicate_export_files: delivery_checks_sql.DUPLICATE_FILES,
    delivery_checks.load_completeness: delivery_checks_sql.LOAD_COMPLETENESS,
    delivery_checks.missing_exports: delivery_checks_sql.MISSING_EXPORTS,
    line_checks.quarantine_bad_lines: line_checks_sql.QUARANTINED_LINES,
    line_checks.repair_misread_text: line_checks_sql.ENCODING_ERRORS,
    line_checks.double_booked_lines: line_checks_sql.DUPLICATE_BOOKINGS,
    line_checks.zone_quality_checks: line_checks_sql.CHECK_RESULTS,
    line_checks.reconcile_zones: line_checks_sql.ROW_RECONCILIATION,
    line_checks.total_filter_audit: line_checks_sql.TOTAL_FILTER_AUDIT,
    line_checks.check_subtotals: line_checks_sql.SUBTOTAL_CHECKS,
    line_checks.rounding_drift: line_checks_sql.ROUNDING_DRIFT,
    master_data.source_key_conflicts: master_data_sql.KEY_CONFLICTS,
    master_data.link_source_identities: master_data_sql.SOURCE_IDENTITIES,
    incremental.load_trusted_daily: incremental_sql.LINES_PER_LOAD_DAY,
    incremental.merge_consolidated_increments: incremental_sql.CONSOLIDATED_WITH_LAST_LOAD,
    current_ledger.upsert_restated_exports: current_ledger_sql.CURRENT_LINES,
    current_ledger.merge_new_export_files: current_ledger_sql.FILE_MERGE_OUTCOMES,
    history.restatement_changes: history_sql.RESTATEMENT_CHANGES,
    history.source_name_history: history_sql.SOURCE_NAME_HISTORY,
    history.source_totals_as_known: history_sql.TOTALS_AS_KNOWN,
    currency.fx_daily_calendar: currency_sql.DAILY_RATE_CALENDAR,
    currency.convert_at_month_end_rate: currency_sql.MONTH_END_CONVERSION,
    currency.fx_quote_sensitivity: currency_sql.QUOTE_SENSITIVITY,
    budgets.consolidate_per_budget: budgets_sql.CONSOLIDATED_PER_BUDGET,
    budgets.monthly_source_balance: budgets_sql.MONTHLY_SOURCE_BALANCE,
    budgets.budget_rollup: budgets_sql.BUDGET_ROLLUP,
    budgets.source_year_over_year: budgets_sql.YEAR_OVER_YEAR,
    budgets.deficit_streaks: budgets_sql.DEFICIT_STREAKS,
    budgets.rollup_unit_hierarchy: budgets_sql.UNIT_HIERARCHY_TOTALS,
    audits.amount_outliers: audits_sql.AMOUNT_OUTLIERS,
    audits.sample_lines_for_audit: audits_sql.AUDIT_SAMPLE,
    ingestion.stream_export_ingest: streams_sql.INGESTED_LINES,
    ingestion.stream_trusted_lines: streams_sql.TRUSTED_LINES,
    totals.stream_consolidated: zone_builds_sql.CONSOLIDATED,
    totals.stream_daily_load_totals: streams_sql.DAILY_LOAD_TOTALS,
    loads.stream_current_unit_totals: streams_sql.UNIT_TOTALS,
    loads.stream_pair_ledger_exports: streams_sql.MONTH_READINESS,
    line_checks.amount_notation_audit: line_checks_sql.AMOUNT_NOTATIONS,
    history.source_overstatement: history_sql.SOURCE_OVERSTATEMENT,
    delivery_checks.export_timeliness: delivery_checks_sql.EXPORT_TIMELINESS,
    audits.first_digit_screening: audits_sql.FIRST_DIGIT_SCREENING,
    budgets.revenue_concentration: budgets_sql.REVENUE_CONCENTRATION,
    steps.show_export_records: steps_sql.EXPORT_RECORDS,
    steps.show_named_columns: steps_sql.NAMED_COLUMNS,
    steps.show_export_lines: steps_sql.EXPORT_LINES,
    steps.show_bookings: steps_sql.BOOKINGS,
    steps.show_split_labels: steps_sql.SPLIT_LABELS,
    steps.show_converted_amounts: steps_sql.CONVERTED_AMOUNTS,
    steps.show_expense_totals: steps_sql.EXPENSE_TOTALS,
    steps.show_revenue_totals: steps_sql.REVENUE_TOTALS,
    steps.show_sorted_consolidated: steps_sql.SORTED_CONSOLIDATED,
    steps.show_ranking_inputs: steps_sql.RANKING_INPUTS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare(job, data_dir):
        assert_matches_sql(job(spark, data_dir), SQL_BY_TRANSFORM[job], data_dir)

    cases = [
        (item.callspec.params["job"], item.callspec.params["books"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, fixture_name): pool.submit(
            compare, job, request.getfixturevalue(fixture_name)
        )
        for job, fixture_name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_TRANSFORM, ids=lambda job: job.__name__)
@pytest.mark.parametrize("books", ["sample_dir", "odd_dir", "empty_dir"])
def test_job_matches_sql(comparisons, books, job):
    comparisons[job, books].result()
