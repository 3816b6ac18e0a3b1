"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from daybook.operators.periods import PeriodSet
from daybook.plans import analytics, audits, ledger, log, reports, summary
from daybook.plans.defaults import LAST_REFRESH
from daybook.sources.files import read_operations, read_table
from tests.support import get_physical_plan, count_scanned_columns


def find_table_scan(physical_plan: str, table_name: str) -> str:
    (scan,) = re.findall(rf"FileScan .*/{table_name}\.parquet.*", physical_plan)
    return scan


@pytest.mark.parametrize(
    "plan",
    [
        reports.turnover_report,
        reports.enriched_operations,
        reports.turnover_trend,
        reports.rate_revaluation,
        reports.user_statements,
        reports.requested_user_reports,
        reports.popular_operations_periods,
        ledger.user_history,
        log.operation_last_check,
        log.log_sessions,
        log.log_payload_keys,
        audits.audit_json,
        analytics.approx_amount_quantiles,
    ],
)
def test_plan_avoids_cross_joins_python_udfs_and_forced_users_broadcast(
    spark, sample_dir, no_broadcast, plan
):
    physical_plan = get_physical_plan(plan(spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", physical_plan)
    assert not re.search(r"BroadcastHashJoin \[id_user", physical_plan)


def test_ranking_prunes_columns_and_pushes_down_period_filter(spark, sample_dir):
    scan = find_table_scan(
        get_physical_plan(reports.popular_operations(spark, sample_dir)), "operations"
    )
    assert "GreaterThanOrEqual(dt,2019-06-01T14:00)" in scan
    assert "LessThanOrEqual(dt,2019-06-05T14:00)" in scan
    assert scan.endswith("ReadSchema: struct<dt:timestamp_ntz,id_type_oper:bigint>")


def test_user_report_pushes_down_user_filter_to_both_scans(spark, sample_dir):
    physical_plan = get_physical_plan(reports.user_report(spark, sample_dir))
    assert all(
        "EqualTo(id_user,1)" in find_table_scan(physical_plan, table_name)
        for table_name in ("operations", "users")
    )


def test_forecast_scans_only_training_window(spark, sample_dir):
    scan = find_table_scan(
        get_physical_plan(analytics.turnover_forecast(spark, sample_dir)), "operations"
    )
    assert "GreaterThanOrEqual(dt,2019-05-08T00:00)" in scan
    assert "LessThan(dt,2019-06-05T00:00)" in scan


def test_date_filters_are_pushed_down_as_timestamp_bounds(spark, sample_dir):
    periods = PeriodSet(read_table(spark, sample_dir, "report_periods"), LAST_REFRESH)
    unsummarized_df = periods.unstored(read_operations(spark, sample_dir))
    physical_plans = get_physical_plan(unsummarized_df) + get_physical_plan(
        log.log_sessions(spark, sample_dir)
    )
    scans = re.findall(r"FileScan .*/operations\.parquet.*", physical_plans)
    assert len(scans) == 3 and all("GreaterThanOrEqual(dt," in scan for scan in scans)


def test_totals_scan_operations_once_regardless_of_user_count(
    spark, sample_dir, no_broadcast
):
    def compute_totals():
        reports.country_type_totals(spark, sample_dir).collect()

    assert count_scanned_columns(spark, "operations", compute_totals) == [4]


@pytest.mark.parametrize("plan", [reports.enriched_operations, summary.late_operations])
def test_row_level_plans_do_not_shuffle(spark, sample_dir, plan):
    assert not re.search(r"\bExchange", get_physical_plan(plan(spark, sample_dir)))


def test_top_users_applies_partial_limit_before_country_shuffle(spark, sample_dir):
    physical_plan = get_physical_plan(reports.top_users_by_country(spark, sample_dir))
    assert re.search(r"WindowGroupLimit \[id_country.*Partial", physical_plan)
