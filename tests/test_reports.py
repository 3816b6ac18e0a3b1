"""Test report values, row order and edge cases on a ledger small enough to verify by hand."""

import csv
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from daybook import Period
from daybook.functions.calendar import is_in_day_range
from daybook.functions.money import BASE_MEASURES, MEASURES
from daybook.operators.consolidation import build_daily_summary
from daybook.operators.periods import PeriodSet
from daybook.reports import audits, export, turnover
from daybook.reports.activity import sessionize_log
from daybook.reports.popularity import popular_operations
from daybook.reports.statements import user_report
from daybook.reports.turnover import turnover_report, turnover_reports
from daybook.session import setting
from daybook.sources.scratch import materialize
from tests.datasets import PERIOD, SMALL_LEDGER
from tests.support import collect_multiset, june, collect_rows, table


@pytest.fixture(scope="module")
def summary(ledger):
    return materialize(build_daily_summary(ledger))


def parse_amounts(text):
    return tuple(None if amount == "-" else Decimal(amount) for amount in text.split())


def get_grand_total(report):
    return [
        str(total) for (total,) in collect_rows(report.where("level = 2"), "turnover")
    ]


def test_turnover_report_lists_subtotals_after_details(ledger):
    report_rows = collect_rows(turnover_report(ledger, PERIOD))
    assert [(*row[:3], str(row[3])) for row in report_rows] == [
        ("Germany", "deposit", 0, "315.61725"),
        ("Germany", "transfer", 0, "1901.49608"),
        ("Germany", "withdrawal", 0, "189.37035"),
        ("Total for country Germany:", None, 1, "2406.48368"),
        ("Japan", "deposit", 0, "0.00000"),
        ("Total for country Japan:", None, 1, "0.00000"),
        ("Russia", "deposit", 0, "100.00000"),
        ("Russia", "withdrawal", 0, "263.12408"),
        ("Total for country Russia:", None, 1, "363.12408"),
        ("Total for all countries:", None, 2, "2769.60777"),
    ]
    assert report_rows[2][3:] == parse_amounts(
        "189.37035 189.37035 - 4.73425 184.63609 184.63609 -"
    )
    assert report_rows[-1][4:] == parse_amounts(
        "1091.52152 1678.08625 36.60225 2733.00551 1071.7101 1661.29541"
    )


@pytest.mark.parametrize(
    "period, horizon, total",
    [
        pytest.param(str(PERIOD), june(5), ["2769.60777"], id="midnight counts once"),
        pytest.param(str(PERIOD), june(3), ["2769.60777"], id="summary behind"),
        pytest.param(str(PERIOD), None, ["2769.60777"], id="summary empty"),
        pytest.param(
            "2019-06-01T14:00/2019-06-02", june(5), ["300.00000"], id="ends at midnight"
        ),
        pytest.param(
            "2019-06-02T09:00/2019-06-02T11:00", june(5), ["639.02708"], id="in one day"
        ),
        pytest.param("2019-06-02/2019-06-02", june(5), ["200.00000"], id="one instant"),
        pytest.param("2019-06-05/2019-06-01", june(5), [], id="reversed"),
    ],
)
def test_summary_and_raw_operations_cover_period_exactly(
    ledger, summary, period, horizon, total
):
    assert (
        get_grand_total(turnover_report(ledger, Period.parse(period), summary, horizon))
        == total
    )


timestamps_near_operations = st.builds(
    lambda operation, micros: datetime.fromisoformat(operation[1])
    + timedelta(microseconds=micros),
    st.sampled_from(SMALL_LEDGER["operations"]),
    st.sampled_from([0, -1, 1, -86_400_000_000, 86_400_000_000]),
)


@given(
    st.lists(
        st.tuples(timestamps_near_operations, timestamps_near_operations), min_size=40
    ),
    st.integers(1, 6),
)
def test_reports_do_not_depend_on_summary_coverage(spark, ledger, summary, bounds, day):
    periods = table(
        spark, "report_periods", [(i, *pair) for i, pair in enumerate(bounds)]
    )
    stored_summary = summary.where(is_in_day_range("report_date", until=june(day)))
    reports = turnover_reports(ledger, PeriodSet(periods, june(day)), stored_summary)

    rate_by_user = {1: 1, 2: Decimal("63.12345"), 3: 0, 4: Decimal("63.12345")}
    expected = {}
    for _, dt, id_user, _, _, amount in SMALL_LEDGER["operations"]:
        for i, (start, end) in enumerate(bounds):
            if start <= datetime.fromisoformat(dt) <= end:
                expected[i] = (
                    expected.get(i, 0) + Decimal(amount) * rate_by_user[id_user]
                )
    truncated_totals = {
        i: total - total % Decimal("0.00001") for i, total in expected.items()
    }
    assert (
        dict(collect_rows(reports.where("level = 2"), "period_id", "turnover"))
        == truncated_totals
    )


def test_raw_operations_are_read_only_outside_summary_coverage(spark, ledger):
    bounds = [
        (1, "2019-06-01 14:00", "2019-06-02 10:00"),
        (2, "2019-06-02", "2019-06-09"),
    ]
    periods = PeriodSet(table(spark, "report_periods", bounds), horizon=june(5))
    raw_rows = collect_rows(periods.unstored(ledger.operations), "id_operation")
    assert sorted(id_operation for (id_operation,) in raw_rows) == [2, 3, 4, 8, 9, 10]


def test_report_groups_by_name_and_distinguishes_null_names_from_totals(spark, ledger):
    countries = table(spark, "countries", [(1, None), (2, "Germany"), (3, "Germany")])
    report = turnover_report(ledger.using(countries=countries), PERIOD)
    assert collect_rows(report, "name_country", "level") == [
        *[(None, 0)] * 2,
        (None, 1),
        *[("Germany", 0)] * 3,
        ("Total for country Germany:", 1),
        ("Total for all countries:", 2),
    ]


def test_names_can_be_case_normalized_or_collated(spark, ledger):
    ledger_with_variants = ledger.using(
        countries=table(spark, "countries", enumerate(["éa ", "EA", "ΟΔΟΣ"]))
    )
    for normalize_fn, expected in [
        (turnover.folded, ["éa", "ea", "οδος"]),
        (turnover.first_spelling, ["EA", "EA", "ΟΔΟΣ"]),
    ]:
        assert sorted(
            collect_rows(
                turnover.transform_dimension_names(
                    ledger_with_variants, normalize_fn
                ).countries
            )
        ) == [*enumerate(expected)]


def test_move_does_not_affect_sign_and_negative_sums_truncate_toward_zero(
    spark, ledger
):
    operations = table(
        spark, "operations", [(1, "2019-06-02 10:00:00", 2, 3, 0, "-10.12345")]
    )
    total = collect_rows(
        turnover_report(ledger.using(operations=operations), PERIOD), *MEASURES
    )[-1]
    assert total == parse_amounts("-639.02708 - - -8.49906 -630.52802 - -")


def test_user_report_has_both_currencies_and_ends_with_total(ledger):
    report = materialize(user_report(ledger, 2, PERIOD))
    assert collect_rows(report, "id_user", "id_type_oper", "name_oper", "level") == [
        (2, 1, "deposit", 0),
        (2, 2, "withdrawal", 0),
        (2, 3, "transfer", 0),
        (2, None, "Total:", 1),
    ]
    assert collect_rows(report, *MEASURES)[-1] == parse_amounts(
        "38.12345 13.12345 25 0.47564 37.6478 12.9138 24.734"
    )
    assert collect_rows(report, *BASE_MEASURES)[2] == parse_amounts(
        "1901.49608 639.02708 1262.469 25.28989 1876.20619 630.52802 1245.67816"
    )


def test_user_report_is_empty_for_unknown_user(ledger):
    assert collect_rows(user_report(ledger, 99, PERIOD)) == []


def test_popularity_breaks_ties_by_name_and_omits_unused_types(ledger):
    ranking = popular_operations(ledger.operations, ledger.type_opers, PERIOD)
    assert collect_rows(ranking) == [
        (1, "deposit", 3),
        (2, "withdrawal", 3),
        (3, "transfer", 2),
    ]


def test_export_writes_single_file_in_report_order(spark, ledger, tmp_path):
    countries = table(spark, "countries", [(1, ' a,"b"\n'), (2, ""), (3, None)])
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        report = turnover_report(ledger.using(countries=countries), PERIOD).drop(
            "level"
        )
        exported_df = export.export_report(
            report, export.TURNOVER_HEADERS, str(tmp_path / "report")
        )
    (csv_path,) = (tmp_path / "report").glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        header, *csv_rows = csv.reader(csv_file)
    assert header[:4] == ["Country", "Operation type", "Turnover", "Turnover debt"]
    assert csv_rows == [
        ["" if cell is None else str(cell) for cell in row]
        for row in collect_rows(report)
    ]
    assert collect_rows(exported_df, "row_no") == [(row_no,) for row_no in range(11)]


def test_summary_audit_detects_each_injected_error(ledger, summary):
    single_row_df = summary.where(is_in_day_range("report_date", until=june(2)))
    unbalanced_df = single_row_df.withColumns(
        dict.fromkeys(["net", "net_debit"], single_row_df.commission)
    )
    invalid_df = single_row_df.union(unbalanced_df).union(
        single_row_df.replace(1, 99, "id_country")
    )
    assert collect_multiset(audits.audit_daily_summary(invalid_df, ledger)) == {
        (june(1), 3, 1, 1, 0, 1, 1): 1
    }


def test_key_audit_detects_duplicate_operation(ledger):
    tables = {
        "operations": ledger.operations.union(ledger.operations.where("id_user = 3"))
    }
    duplicate_counts = audits.count_duplicate_keys(
        tables, [("operations", "id_operation")]
    )
    assert collect_rows(duplicate_counts) == [("operations", "id_operation", 10, 1, 1)]


def test_multi_day_session_counts_operations_on_days_without_log_rows(spark, ledger):
    log_df = table(
        spark,
        "log_check_user",
        [(f"2019-06-0{day}", 3, 1, None, None, 0) for day in (3, 5)],
    )
    sessions = sessionize_log(log_df, ledger.operations, gap=timedelta(days=2))
    assert collect_rows(sessions, "n_rows", "n_operations") == [(2, 1)]
