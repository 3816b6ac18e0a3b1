"""Refreshing, rebuilding and repairing the stored daily summary."""

from decimal import Decimal

import pytest

from daybook.functions.calendar import is_in_day_range
from daybook.functions.money import MEASURES
from daybook.operators.consolidation import SUMMARY_KEY, build_daily_summary
from daybook.upkeep import summary
from daybook.upkeep.compaction import compact
from daybook.upkeep.ledger import pull_operations
from daybook.upkeep.tables import OPERATIONS, REJECTED_SUMMARY_ROWS, SUMMARY
from daybook.upkeep.takeover import migrate_legacy_summary
from tests.datasets import PERIOD
from tests.support import (
    collect_multiset,
    list_data_files,
    get_partition_dates,
    run_with_crash,
    june,
    collect_rows,
    table,
)


def read_stored_summary(warehouse):
    return collect_multiset(warehouse.table(SUMMARY).read(), *SUMMARY_KEY, *MEASURES)


def recompute_summary(ledger, as_of):
    return collect_multiset(
        build_daily_summary(ledger.where(is_in_day_range("op_date", until=as_of)))
    )


def get_reported_total(warehouse, ledger):
    return collect_rows(
        summary.report_from_summary(warehouse, ledger, PERIOD), "turnover"
    )[-1][0]


@pytest.fixture
def with_latecomer(spark, ledger):
    late_df = table(spark, "operations", [(11, "2019-06-02 08:00:00", 1, 1, 1, "1000")])
    return ledger.using(operations=ledger.operations.union(late_df))


def test_sums_are_stored_with_fourteen_decimal_places(warehouse, ledger):
    summary.refresh_summary(warehouse, ledger, june(5))
    germany_df = warehouse.table(SUMMARY).read().where("id_country = 2")
    assert collect_rows(
        germany_df, "report_date", "commission", "net_debit", "stored_on"
    ) == [
        (june(2), Decimal("25.28989799570325"), Decimal("630.52802960679675"), june(5))
    ]


def test_operation_at_midnight_does_not_close_its_day(warehouse, ledger):
    for day in (2, 5, 6):
        summary.refresh_summary(warehouse, ledger, june(day))
    assert read_stored_summary(warehouse) == recompute_summary(ledger, june(6))


def test_refresh_does_not_rewrite_existing_partitions(
    warehouse, ledger, with_latecomer
):
    summary.refresh_summary(warehouse, ledger, june(3))
    files_before = list_data_files(warehouse.table(SUMMARY))
    for day in (3, 4, 2):
        summary.refresh_summary(warehouse, with_latecomer, june(day))
    assert list_data_files(warehouse.table(SUMMARY)) == files_before


def test_crash_during_refresh_leaves_no_missing_days(warehouse, ledger):
    assert run_with_crash(
        lambda: summary.refresh_summary(warehouse, ledger, june(5)), at_step=1
    )
    assert get_reported_total(warehouse, ledger) == Decimal("2769.60777")
    summary.refresh_summary(warehouse, ledger, june(6))
    assert read_stored_summary(warehouse) == recompute_summary(ledger, june(6))


def test_late_operations_are_included_only_after_rebuild(
    warehouse, ledger, with_latecomer
):
    summary.refresh_summary(warehouse, ledger, june(5))
    assert get_reported_total(warehouse, with_latecomer) == Decimal("2769.60777")
    summary.rebuild_summary(warehouse, with_latecomer, june(2), june(5))
    assert get_reported_total(warehouse, with_latecomer) == Decimal("3769.60777")


def test_report_uses_stored_amounts_and_current_dimension_names(
    spark, warehouse, ledger
):
    summary.refresh_summary(warehouse, ledger, june(5))
    updated_ledger = ledger.using(
        currencies=table(
            spark, "currencies", [(1, "RUB", "1"), (2, "USD", "64.12345")]
        ),
        countries=ledger.countries.replace("Japan", "Nippon"),
    )
    report = collect_rows(
        summary.report_from_summary(warehouse, updated_ledger, PERIOD)
    )
    assert report[-1][3] == Decimal("2769.60777") + 5 + 3
    assert "Nippon" in [row[0] for row in report]


@pytest.mark.parametrize("step", [1, 2])
def test_retried_rebuild_drops_empty_partitions_and_preserves_earlier_ones(
    warehouse, ledger, step
):
    summary.refresh_summary(warehouse, ledger, june(5))
    files_before = list_data_files(warehouse.table(SUMMARY))
    filtered_ledger = ledger.using(users=ledger.users.where("id_user < 3"))

    def rebuild():
        summary.rebuild_summary(warehouse, filtered_ledger, june(2), june(5))

    assert run_with_crash(rebuild, step)
    rebuild()
    files_after = list_data_files(warehouse.table(SUMMARY))
    assert read_stored_summary(warehouse) == recompute_summary(filtered_ledger, june(5))
    assert (
        get_partition_dates(files_after),
        get_partition_dates(files_before & files_after),
    ) == ({june(1), june(2)}, {june(1)})


def test_rebuild_past_high_water_mark_backfills_missing_days(warehouse, ledger):
    summary.refresh_summary(warehouse, ledger, june(2))
    summary.rebuild_summary(warehouse, ledger, june(4), june(5))
    assert read_stored_summary(warehouse) == recompute_summary(ledger, june(5))


def test_upsert_is_idempotent(warehouse, ledger, with_latecomer):
    summary.refresh_summary(warehouse, ledger, june(5))
    files_before = list_data_files(warehouse.table(SUMMARY))
    updates_df = build_daily_summary(with_latecomer).where(
        "report_date = '2019-06-02' AND id_country = 1"
    )
    outcomes_df = summary.upsert_summary(warehouse, updates_df, june(5))
    summary.upsert_summary(warehouse, updates_df, june(5))
    assert dict(collect_rows(outcomes_df, "id_type_oper", "outcome")) == {
        1: "inserted",
        2: "replaced",
    }
    assert read_stored_summary(warehouse) == recompute_summary(with_latecomer, june(5))
    assert get_partition_dates(
        files_before - list_data_files(warehouse.table(SUMMARY))
    ) == {june(2)}


def test_upsert_rejects_dates_past_high_water_mark(warehouse, ledger):
    summary.refresh_summary(warehouse, ledger, june(2))
    out_of_range_df = build_daily_summary(ledger).where("report_date = '2019-06-04'")
    with pytest.raises(ValueError, match="complete only before 2019-06-02"):
        summary.upsert_summary(warehouse, out_of_range_df, june(5))
    assert get_reported_total(warehouse, ledger) == Decimal("2769.60777")


@pytest.fixture
def inherited(spark):
    # Synthetic legacy summary; rows 1, 3 and 4 are intentionally invalid.
    keys = [(june(1), 1, 1), (june(1), 1, 1), (june(3), 9, 9), (june(5), 1, 1)]
    numbered_keys = enumerate(keys, start=1)
    return table(
        spark,
        "stored_summary",
        [(row_id, *key, *[str(row_id)] * 7) for row_id, key in numbered_keys],
    )


@pytest.mark.parametrize("step", [1, 3, 5])
def test_migration_can_be_retried_after_crash(warehouse, ledger, inherited, step):
    assert run_with_crash(
        lambda: migrate_legacy_summary(warehouse, inherited, ledger, june(5)), step
    )
    migrated_df = migrate_legacy_summary(warehouse, inherited, ledger, june(5))
    assert collect_rows(
        migrated_df.where("origin = 'inherited'"), "report_date", "net"
    ) == [(june(1), 2)]
    computed_rows = collect_multiset(
        migrated_df.where("origin = 'computed'").drop("origin")
    )
    assert computed_rows == recompute_summary(
        ledger.where(is_in_day_range("op_date", june(2))), june(5)
    )
    assert sorted(
        collect_rows(warehouse.table(REJECTED_SUMMARY_ROWS).read(), "row_id", "reasons")
    ) == [
        (1, "superseded"),
        (3, "unknown_id_country,unknown_id_type_oper"),
        (4, "open_day"),
    ]


def test_migration_fails_if_summary_is_already_populated(warehouse, ledger, inherited):
    summary.refresh_summary(warehouse, ledger, june(5))
    with pytest.raises(ValueError, match="days of its own"):
        migrate_legacy_summary(warehouse, inherited, ledger, june(5))


def test_ledger_sync_recomputes_only_affected_partitions(
    warehouse, ledger, with_latecomer
):
    pull_operations(warehouse, ledger.operations)
    assert summary.sync_summary_with_ledger(warehouse, ledger, june(5)) == [
        june(1),
        june(2),
        june(4),
    ]
    pull_operations(warehouse, with_latecomer.operations)
    assert run_with_crash(
        lambda: summary.sync_summary_with_ledger(warehouse, ledger, june(5)), at_step=1
    )
    assert summary.sync_summary_with_ledger(warehouse, ledger, june(6)) == [
        june(2),
        june(5),
    ]
    assert compact(warehouse.table(OPERATIONS), before=june(6)) == [june(2)]
    assert summary.sync_summary_with_ledger(warehouse, ledger, june(6)) == []
    assert read_stored_summary(warehouse) == recompute_summary(with_latecomer, june(6))
