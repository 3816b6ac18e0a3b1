"""Test ledger loads, inserts and merges, including crash recovery and idempotent reruns."""

import json
import re
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from daybook.reports.statements import user_report
from daybook.reports.turnover import turnover_report
from daybook.schemas import LEDGER_TABLES
from daybook.sources.files import SchemaError, read_operations
from daybook.sources.scratch import create_small_df
from daybook.sources.warehouse import SourceBatch
from daybook.upkeep import tables
from daybook.upkeep.dimensions import (
    merge_dimension,
    merge_rate_updates,
    merge_user_updates,
)
from daybook.upkeep.ledger import (
    ingest_requests,
    install_ledger,
    pull_operations,
    overwrite_source_table,
)
from daybook.upkeep.nightly import run_maintenance
from daybook.upkeep.per_user import read_per_user
from daybook.upkeep.summary import refresh_summary, report_from_summary
from tests import support
from tests.datasets import PERIOD
from tests.support import (
    collect_multiset,
    list_data_files,
    run_with_crash,
    june,
    get_physical_plan,
    collect_rows,
    table,
)

# Synthetic requests; the last one intentionally fails every field validation.
REQUESTS = [
    (7, "2019-06-05 09:00:00", None, 1, 1, 1, "5"),
    (7, "2019-06-05 09:00:00", None, 1, 1, 1, "5"),
    (6, "2019-06-05 09:00:00", None, 1, 1, 1, "5"),
    (9, "2019-06-05 08:00:00", "2019-06-02 01:02:03", 2, 2, -1, "-0.5"),
    (8, "2019-06-05 08:00:00", "2019-06-31 00:00:00", 99, None, 257, "5 "),
]


def test_install_is_idempotent(spark, warehouse, ledger):
    sources = {name: getattr(ledger, name) for name in LEDGER_TABLES}
    sources["countries"] = table(
        spark, "countries", [(1, "Russia"), (2, "Germany"), (3, "x" * 51)]
    )
    assert run_with_crash(lambda: install_ledger(warehouse, sources), at_step=11)
    counts = {
        name: tuple(row_counts)
        for name, *row_counts in collect_rows(install_ledger(warehouse, sources))
    }
    assert (counts["users"], counts["operations"]) == ((4, 3, 1), (10, 9, 1))

    rejected_rows = collect_rows(
        warehouse.table(tables.REJECTED_LEDGER_ROWS).read().orderBy("table_name")
    )
    reasons = [row[1] for row in rejected_rows]
    assert reasons == ["long_name_country", "unknown_id_user", "unknown_id_country"]
    assert json.loads(rejected_rows[1][2])["id_operation"] == 6
    report_df = turnover_report(tables.open_ledger(warehouse), PERIOD)
    assert collect_rows(report_df) == collect_rows(
        turnover_report(ledger.where("id_user <> 3"), PERIOD)
    )


def test_schema_error_aborts_install_before_any_write(spark, warehouse, ledger):
    sources = {name: getattr(ledger, name).drop("move") for name in LEDGER_TABLES}
    with pytest.raises(SchemaError):
        install_ledger(warehouse, sources)
    assert spark.catalog.listTables(warehouse.database) == []


def test_pull_recovers_from_crash_without_data_loss_or_duplicates(warehouse, ledger):
    pull_operations(warehouse, ledger.operations.where("id_operation <= 4"))
    assert run_with_crash(
        lambda: pull_operations(warehouse, ledger.operations), at_step=1
    )
    assert pull_operations(warehouse, ledger.operations).count() == 6
    assert pull_operations(warehouse, ledger.operations).count() == 0
    stored_df = warehouse.table(tables.OPERATIONS).read()
    assert collect_multiset(stored_df, *ledger.operations.columns) == collect_multiset(
        ledger.operations
    )


def test_write_runs_one_column_pruned_scan_and_one_full_scan(spark, warehouse, ledger):
    def count_columns_per_scan(job, source):
        return support.count_scanned_columns(
            spark, "operations", lambda: job(warehouse, source)
        )

    assert count_columns_per_scan(pull_operations, ledger.operations) == [3, 6]
    sources = {name: getattr(ledger, name) for name in LEDGER_TABLES}
    assert count_columns_per_scan(install_ledger, sources) == [6, 3, 6]


def test_pull_after_insert_is_rejected(spark, warehouse, ledger):
    pull_operations(warehouse, ledger.operations.where("id_operation <= 4"))
    feed_df = table(spark, "operation_feed", REQUESTS)
    staging_dirs = support.list_staging_dirs(spark)
    ingest_requests(warehouse, feed_df, ledger.users, ledger.type_opers)
    assert support.list_staging_dirs(spark) == staging_dirs
    with pytest.raises(ValueError, match="ids of its own"):
        pull_operations(warehouse, ledger.operations)


def test_large_partition_is_split_into_files_by_user_range(
    spark, warehouse, sample_dir
):
    partition_df = read_operations(spark, sample_dir).where("op_date = '2019-06-03'")
    operations_table = warehouse.table(
        replace(tables.OPERATIONS, rows_per_file=partition_df.count() // 8 + 1)
    )
    operations_table.write(partition_df)
    files = list_data_files(operations_table)
    user_ids_by_file = sorted(
        pq.ParquetFile(file).read()["id_user"].to_pylist() for file in files
    )
    user_ids = [
        id_user for file_user_ids in user_ids_by_file for id_user in file_user_ids
    ]
    assert len(files) == 8 and user_ids == sorted(user_ids)


def test_reports_use_partition_pruning_and_predicate_pushdown(warehouse, ledger):
    stored_ledger = ledger.using(
        operations=pull_operations(warehouse, ledger.operations)
    )
    refresh_summary(warehouse, stored_ledger, june(5))
    assert re.search(
        r"operations.*PartitionFilters: .*op_date.*PushedFilters: .*EqualTo\(id_user,2\)",
        get_physical_plan(user_report(stored_ledger, 2, PERIOD)),
    )
    # Corrupt the partitions for full days served from the summary so that reading them would fail.
    for file in list_data_files(warehouse.table(tables.OPERATIONS)):
        if file.parents[1].name in ("op_date=2019-06-02", "op_date=2019-06-04"):
            file.write_bytes(b"not parquet")
    report_df = report_from_summary(warehouse, stored_ledger, PERIOD)
    assert collect_rows(report_df) == collect_rows(turnover_report(ledger, PERIOD))


@pytest.mark.parametrize("step", [1, 3])
def test_each_request_is_inserted_or_quarantined_exactly_once(
    spark, warehouse, ledger, step
):
    pull_operations(warehouse, ledger.operations)
    operations_table = warehouse.table(tables.OPERATIONS)
    files_before = list_data_files(operations_table)

    def ingest():
        feed_df = table(spark, "operation_feed", REQUESTS)
        return ingest_requests(warehouse, feed_df, ledger.users, ledger.type_opers)

    assert run_with_crash(ingest, step)
    assert sorted(
        collect_rows(ingest(), "id_operation", "request_id", "dt", "amount_oper")
    ) == [
        (11, 9, datetime(2019, 6, 2, 1, 2, 3), Decimal("-0.5")),
        (12, 6, datetime(2019, 6, 5, 9), 5),
        (13, 7, datetime(2019, 6, 5, 9), 5),
    ]
    assert ingest().isEmpty()
    assert operations_table.read().count() == 13 and files_before <= list_data_files(
        operations_table
    )
    rejected_df = warehouse.table(tables.REJECTED_REQUESTS).read()
    assert collect_rows(rejected_df, "request_id", "move", "reasons") == [
        (8, 257, "dt,user,type,move,amount")
    ]


def test_user_merge_is_idempotent_and_handles_out_of_order_updates(
    spark, warehouse, ledger
):
    overwrite_source_table(warehouse, "users", ledger.users)
    newer = [
        (2, "2019-06-02", 1, 2, 2),
        (3, "2019-06-02", 5, 1, 1),
        (4, "2019-06-09", 1, None, 9),
    ]
    older = [(9, "2019-06-01", 1, 3, 3)]
    for updates in (newer, newer + older):
        merge_user_updates(
            warehouse,
            table(spark, "user_updates", updates),
            ledger.currencies,
            ledger.countries,
        )
    users = collect_rows(
        tables.open_ledger(warehouse).users, "id_user", "id_currency", "update_id"
    )
    assert sorted(users) == [
        (1, 2, 2),
        (2, 2, None),
        (3, 3, None),
        (4, 2, None),
        (5, 1, 3),
    ]
    rejected_df = warehouse.table(tables.REJECTED_USER_UPDATES).read()
    assert collect_rows(rejected_df, "update_id", "reasons") == [
        (4, "currency,country")
    ]


def test_user_update_appends_only_changed_row_until_compaction(
    spark, warehouse, ledger
):
    overwrite_source_table(
        warehouse, "users", table(spark, "users", [(n, 1, 1) for n in range(100)])
    )
    users_table = warehouse.table(tables.USERS)
    files_before = list_data_files(users_table)
    update_df = table(spark, "user_updates", [(1, "2019-06-01", 7, 2, 2)])
    merge_user_updates(warehouse, update_df, ledger.currencies, ledger.countries)
    (new_file,) = files_before ^ list_data_files(users_table)
    assert pq.read_metadata(new_file).num_rows == 1
    assert collect_multiset(read_per_user(users_table), "id_currency") == {
        (1,): 99,
        (2,): 1,
    }

    run_maintenance(warehouse, june(5), ledger=ledger)
    assert collect_multiset(spark.table(users_table.name), "id_currency") == {
        (1,): 99,
        (2,): 1,
    }
    assert "Aggregate" not in get_physical_plan(read_per_user(users_table))


def test_operation_type_changes_update_names_without_repricing_summary(
    spark, warehouse, ledger
):
    overwrite_source_table(warehouse, "type_opers", ledger.type_opers)
    refresh_summary(warehouse, ledger, june(5))
    change_rows = [
        (1, 3, "overruled", 9),
        (2, 3, "wire", 50),
        *[(3, None, "gift", None)] * 2,
    ]
    change_rows += [(4, 77, "no such type", 1), (5, 4, "x" * 256, 1)]
    schema = (
        "change_id LONG, id_type_oper LONG, name_oper STRING, comission DECIMAL(5,2)"
    )

    def merge():
        changes_df = create_small_df(spark, change_rows, schema)
        return merge_dimension(
            warehouse, "type_opers", changes_df, SourceBatch("changes", 1)
        )

    assert run_with_crash(merge, at_step=3)
    assert sorted(collect_rows(merge()))[2:] == [
        (3, "wire", 50, "updated"),
        (4, "refund", 0, "kept"),
        (5, "gift", None, "inserted"),
    ]
    assert collect_multiset(merge(), "outcome") == {("kept",): 5}
    rejected_df = warehouse.table(tables.REJECTED_CHANGES).read()
    assert sorted(collect_rows(rejected_df, "reasons")) == [
        ("long_name_oper",),
        ("unknown_id_type_oper",),
    ]

    updated_ledger = ledger.using(type_opers=tables.open_ledger(warehouse).type_opers)
    wires_df = report_from_summary(warehouse, updated_ledger, PERIOD).where(
        "name_oper = 'wire'"
    )
    assert collect_rows(wires_df, "commission") == [(Decimal("25.28989"),)]


def test_rate_updates_can_clear_a_rate_but_not_insert_a_currency(
    spark, warehouse, ledger
):
    overwrite_source_table(warehouse, "currencies", ledger.currencies)
    newer = [(2, "2019-06-02", 2, None), (3, "2019-06-02", 9, "1")]
    older = [(1, "2019-06-01", 2, "70"), (4, "2019-06-01", 3, "2")]
    for updates in (newer, older):
        merge_rate_updates(warehouse, table(spark, "rate_updates", updates))
    rates = collect_rows(
        warehouse.table(tables.CURRENCIES).read(), "name_currency", "base_rate"
    )
    assert sorted(rates) == [("RUB", 1), ("USD", None), ("XXX", 2)]
