"""Test each deterministic plan against its reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

from daybook.plans import (
    analytics,
    analytics_sql,
    audits,
    audits_sql,
    ledger,
    ledger_sql,
    log,
    log_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    summary,
    summary_sql,
)
from daybook.session import setting
from tests.datasets import generate_edge_case_tables
from tests.support import assert_matches_sql, write_tables

EXPECTED_SQL = {
    reports.turnover_report: reports_sql.TURNOVER_REPORT,
    reports.turnover_report_hybrid: reports_sql.TURNOVER_REPORT,
    reports.turnover_report_repriced: reports_sql.TURNOVER_REPORT_REPRICED,
    reports.turnover_report_periods: reports_sql.TURNOVER_REPORT_PERIODS,
    reports.turnover_report_folded_names: reports_sql.TURNOVER_REPORT_FOLDED_NAMES,
    reports.turnover_report_collated_names: reports_sql.TURNOVER_REPORT_COLLATED_NAMES,
    reports.turnover_report_export: reports_sql.TURNOVER_REPORT_EXPORT,
    reports.range_edges: reports_sql.RANGE_EDGES,
    reports.enriched_operations: reports_sql.ENRICHED_OPERATIONS,
    reports.country_type_totals: reports_sql.COUNTRY_TYPE_TOTALS,
    reports.period_turnover: reports_sql.PERIOD_TURNOVER,
    reports.turnover_trend: reports_sql.TURNOVER_TREND,
    reports.rate_revaluation: reports_sql.RATE_REVALUATION,
    reports.user_report: reports_sql.USER_REPORT,
    reports.user_report_export: reports_sql.USER_REPORT_EXPORT,
    reports.user_statements: reports_sql.USER_STATEMENTS,
    reports.requested_user_reports: reports_sql.REQUESTED_USER_REPORTS,
    reports.popular_operations: reports_sql.POPULAR_OPERATIONS,
    reports.popular_operations_export: reports_sql.POPULAR_OPERATIONS_EXPORT,
    reports.popular_operations_periods: reports_sql.POPULAR_OPERATIONS_PERIODS,
    reports.popularity_by_country_day: reports_sql.POPULARITY_BY_COUNTRY_DAY,
    reports.warehouse_reports: reports_sql.WAREHOUSE_REPORTS,
    reports.currency_turnover: reports_sql.CURRENCY_TURNOVER,
    reports.top_users_by_country: reports_sql.TOP_USERS_BY_COUNTRY,
    reports.user_daily_balance: reports_sql.USER_DAILY_BALANCE,
    reports.repeated_operations: reports_sql.REPEATED_OPERATIONS,
    summary.daily_consolidation: summary_sql.DAILY_CONSOLIDATION,
    summary.daily_consolidation_as_of: summary_sql.DAILY_CONSOLIDATION_AS_OF,
    summary.incremental_refresh: summary_sql.INCREMENTAL_REFRESH,
    summary.refresh_bounds: summary_sql.REFRESH_BOUNDS,
    summary.stored_days: summary_sql.STORED_DAYS,
    summary.daily_rebuild: summary_sql.DAILY_REBUILD,
    summary.daily_upsert: summary_sql.DAILY_UPSERT,
    summary.ingest_and_rebuild: summary_sql.INGEST_AND_REBUILD,
    summary.late_operations: summary_sql.LATE_OPERATIONS,
    summary.summary_reconciliation: summary_sql.SUMMARY_RECONCILIATION,
    summary.audit_summary: summary_sql.AUDIT_SUMMARY,
    summary.summary_takeover: summary_sql.CONTINUED_SUMMARY,
    ledger.ledger_scan: ledger_sql.LEDGER_PROFILE,
    ledger.ledger_load: ledger_sql.LEDGER_LOAD,
    ledger.ledger_csv_load: ledger_sql.SOURCE_TABLES_PROFILE,
    ledger.ledger_partitioned_write: ledger_sql.LEDGER_DAY_TOTALS,
    ledger.ledger_incremental_append: ledger_sql.LEDGER_PULLS,
    ledger.ledger_ingest: ledger_sql.INSERTED_OPERATIONS,
    ledger.ingest_quarantine: ledger_sql.REJECTED_REQUESTS,
    ledger.users_upsert: ledger_sql.MERGED_USERS,
    ledger.user_history: ledger_sql.USER_HISTORY,
    log.log_partitioned_write: log_sql.STORED_LOG,
    log.log_retained: log_sql.RETAINED_LOG,
    log.log_ingest: log_sql.LOG_INGEST,
    log.partition_inventory: log_sql.PARTITION_INVENTORY,
    log.retention_plan: log_sql.RETENTION_PLAN,
    log.retention_summary: log_sql.RETENTION_SUMMARY,
    log.log_rotation: log_sql.RETENTION_PLAN,
    log.log_rotation_catch_up: log_sql.ROTATION_RUNS,
    log.log_rotation_during_append: log_sql.ROTATION_DURING_APPEND,
    log.log_digest_before_drop: log_sql.LOG_DIGEST,
    log.scheduled_upkeep: log_sql.UPKEEP_RUNS,
    log.log_payload_keys: log_sql.LOG_PAYLOAD_KEYS,
    log.log_sessions: log_sql.LOG_SESSIONS,
    log.operation_last_check: log_sql.OPERATION_LAST_CHECK,
    log.dormant_users: log_sql.DORMANT_USERS,
    audits.audit_foreign_keys: audits_sql.DANGLING_REFERENCES,
    audits.audit_unique_keys: audits_sql.REPEATED_KEYS,
    audits.audit_domains: audits_sql.DOMAIN_VIOLATIONS,
    audits.audit_json: audits_sql.INVALID_PAYLOADS,
    streams.stream_daily_consolidation: streams_sql.CLOSED_DAYS,
    streams.stream_daily_upsert: streams_sql.LIVE_SUMMARY,
    streams.stream_turnover_report: streams_sql.LIVE_REPORT,
    streams.stream_user_totals: streams_sql.USER_TOTALS,
    streams.stream_popular_operations: streams_sql.HOURLY_POPULARITY,
    streams.stream_users_upsert: streams_sql.CURRENT_USERS,
    streams.stream_log_retention: streams_sql.RETAINED_LOG_DAYS,
    analytics.approx_heavy_users: analytics_sql.HEAVY_USERS,
    analytics.linked_users: analytics_sql.LINKED_USERS,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, tmp_path_factory) -> Iterator[tuple[str, dict]]:
    """Yield the data directory and futures for the selected plans, run concurrently to save time.

    To simulate a large ledger, the edge-case ("awkward") tables span multiple files and automatic
    broadcast joins are disabled, so tables that grow with the ledger are not broadcast.
    """
    if request.param == "sample":
        data_dir = request.getfixturevalue("sample_dir")
    else:
        tables, n_files = (
            (generate_edge_case_tables(), 4) if request.param == "awkward" else ({}, 1)
        )
        data_dir = write_tables(tmp_path_factory.mktemp(request.param), tables, n_files)
    selected_plans = [
        item.callspec.params["plan"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["runs"] == request.param
    ]

    def run_plan(plan):
        return plan(spark, data_dir).toArrow()

    threshold = "-1" if request.param == "awkward" else "10MB"
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        pool = ThreadPoolExecutor(6)
        yield data_dir, {plan: pool.submit(run_plan, plan) for plan in selected_plans}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", EXPECTED_SQL)
def test_plan_matches_reference_sql(runs, plan):
    data_dir, futures = runs
    assert_matches_sql(futures[plan].result(), EXPECTED_SQL[plan], data_dir)
