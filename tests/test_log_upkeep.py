"""Tests for log rotation, digest aggregation and compaction."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from daybook import Warehouse
from daybook.analytics.sketches import estimate_rolling_users
from daybook.plans import log as log_plans
from daybook.plans.log_sql import LOG_DAY_CONTENTS
from daybook.reports.retention import RetentionPolicy
from daybook.sources.files import SchemaError
from daybook.sources.scratch import stage
from daybook.sources.warehouse import SourceBatch, Table
from daybook.upkeep.compaction import compact, file_inventory
from daybook.upkeep.digests import refresh_log_user_digests
from daybook.upkeep.log import (
    append_log,
    appending_log,
    digest_and_rotate,
    drop_expired_partitions,
    import_log,
    ingest_log,
    read_digest,
    rotate_log,
)
from daybook.upkeep.nightly import run_maintenance
from daybook.upkeep.tables import ACTION_USER_DIGESTS, LOG, REJECTED_LOG_ROWS
from tests import support
from tests.support import (
    collect_multiset,
    list_data_files,
    get_partition_dates,
    run_with_crash,
    june,
    collect_rows,
    table,
)

TODAY = june(20)


@pytest.fixture
def entries(spark):
    """Return a factory that builds one log row for each given day of June."""
    return lambda *days: table(
        spark,
        "log_check_user",
        [(datetime(2019, 6, day), 1, 7, "{}", None, 0) for day in days],
    )


def test_rotation_drops_only_expired_partitions(warehouse, entries):
    append_log(warehouse, entries(1, 4, 4, 5, 20, 30))
    files_before = list_data_files(warehouse.table(LOG))
    plan = {
        row[0].day: row[2:]
        for row in collect_rows(rotate_log(warehouse, RetentionPolicy(TODAY)))
    }
    files_after = list_data_files(warehouse.table(LOG))

    assert [plan[day] for day in (4, 5, 23, 30)] == [
        (2, "drop"),
        (1, "keep"),
        (0, "missing"),
        (1, "keep"),
    ]
    assert 24 not in plan
    assert files_after < files_before and get_partition_dates(
        files_before - files_after
    ) == {june(1), june(4)}
    assert (
        rotate_log(warehouse, RetentionPolicy(TODAY)).where("action = 'drop'").isEmpty()
    )
    assert list_data_files(warehouse.table(LOG)) == files_after

    append_log(warehouse, entries(21))
    rotate_log(warehouse, RetentionPolicy(TODAY, keep_days=0))
    assert warehouse.table(LOG).partitions() == [june(20), june(21), june(30)]


def test_rotation_during_concurrent_append_loses_no_rows(warehouse, entries):
    append_log(warehouse, entries(1, 5))
    with ThreadPoolExecutor(1) as pool:
        append_future = pool.submit(append_log, warehouse, entries(1, 2, 5, 20))
        while not append_future.done():
            drop_expired_partitions(warehouse, RetentionPolicy(TODAY))
        append_future.result()
    drop_expired_partitions(warehouse, RetentionPolicy(TODAY))
    assert collect_multiset(warehouse.table(LOG).read(), "log_date") == {
        (june(5),): 2,
        (june(20),): 1,
    }
    assert get_partition_dates(list_data_files(warehouse.table(LOG))) == {
        june(5),
        june(20),
    }


def test_maintenance_defers_compaction_during_append(warehouse, ledger, entries):
    log_table = warehouse.table(LOG)
    for _ in range(2):
        append_log(warehouse, entries(1, 19, 20))
    with appending_log(warehouse, entries(2, 19)):
        run_maintenance(warehouse, TODAY, ledger=ledger)
    assert log_table.batches_per_day() == {
        "2019-06-02": 1,
        "2019-06-19": 3,
        "2019-06-20": 2,
    }
    run_maintenance(warehouse, TODAY, ledger=ledger)
    assert log_table.batches_per_day() == {"2019-06-19": 1, "2019-06-20": 2}
    assert collect_multiset(log_table.read(), "log_date") == {
        (june(19),): 3,
        (june(20),): 2,
    }


def test_large_partition_of_identical_rows_is_written_by_multiple_tasks(
    spark, warehouse
):
    duplicates_df = spark.range(0, 80_000, 1, 8).selectExpr(
        "TIMESTAMP_NTZ '2019-06-01 00:00:00' AS dt"
    )
    append_log(warehouse, stage(duplicates_df))
    assert len(list_data_files(warehouse.table(LOG))) >= 4
    assert warehouse.table(LOG).read().count() == 80_000


def test_negative_retention_is_rejected():
    with pytest.raises(ValueError, match="keep_days"):
        RetentionPolicy(TODAY, keep_days=-1)


@pytest.mark.parametrize("step", [0, 1, 2])
def test_digest_counts_rows_exactly_once_after_crash(warehouse, entries, step):
    append_log(warehouse, entries(1, 1, 4, 5))
    assert run_with_crash(
        lambda: digest_and_rotate(warehouse, RetentionPolicy(TODAY)), step
    )
    append_log(warehouse, entries(2, 4))
    assert compact(warehouse.table(LOG), before=TODAY) == [june(4)]
    digest_and_rotate(warehouse, RetentionPolicy(TODAY))
    counts = sorted(
        collect_rows(read_digest(warehouse), "log_date", "n_rows", "n_users")
    )
    assert counts == [(june(1), 2, 1), (june(2), 1, 1), (june(4), 2, 1)]
    assert get_partition_dates(list_data_files(warehouse.table(LOG))) == {june(5)}


def test_rows_that_arrive_between_digest_and_drop_are_counted(
    warehouse, entries, monkeypatch
):
    def append_then_drop(*args):
        monkeypatch.undo()
        append_log(warehouse, entries(1))
        Table.drop(*args)

    append_log(warehouse, entries(1))
    monkeypatch.setattr(Table, "drop", append_then_drop)
    for _ in range(2):
        digest_and_rotate(warehouse, RetentionPolicy(TODAY))
    assert collect_rows(read_digest(warehouse), "n_rows") == [(2,)]


def test_user_digests_persist_after_rotation_and_count_late_rows_once(
    spark, warehouse, entries
):
    log_rows = [
        (datetime(2019, 6, 1), id_user, 7, None, None, 0) for id_user in range(2, 102)
    ]
    append_log(warehouse, table(spark, "log_check_user", log_rows))
    for day in (1, 19, 19):
        refresh_log_user_digests(warehouse)
        rotate_log(warehouse, RetentionPolicy(TODAY))
        append_log(warehouse, entries(day))
    assert compact(warehouse.table(LOG), before=TODAY) == [june(19)]
    refresh_log_user_digests(warehouse)
    digests = warehouse.table(ACTION_USER_DIGESTS).read()
    assert collect_rows(estimate_rolling_users(digests, TODAY, TODAY, 30)) == [
        (TODAY, 7, 103, 101)
    ]


@pytest.fixture
def export(entries, tmp_path):
    renamed_df = entries(3).selectExpr("INT(id_user) AS who", "id_action AS what", "dt")
    renamed_df.write.parquet(str(tmp_path / "export"))
    return str(tmp_path / "export")


def test_import_applies_column_map(warehouse, export):
    import_log(warehouse, export, {"who": "id_user", "what": "id_action"})
    assert collect_rows(warehouse.table(LOG).read()) == [
        (datetime(2019, 6, 3), 1, 7, *[None] * 3, june(3))
    ]


@pytest.mark.parametrize(
    "column_map, fault",
    [
        ({"who": "id_user"}, "what is not one of its columns"),
        ({"who": "id_user", "what": "id_user"}, "id_user is filled twice"),
        ({"who": "id_user", "what": "dt"}, "dt is filled twice"),
        (
            {"who": "id_user", "what": "id_action", "why": "message"},
            "why is not in the export",
        ),
        ({"who": "id_user", "what": "other_params"}, "other_params must be string"),
    ],
)
def test_import_with_invalid_column_map_writes_nothing(
    warehouse, export, column_map, fault
):
    with pytest.raises(SchemaError, match=fault):
        import_log(warehouse, export, column_map)
    assert not warehouse.holds(LOG)


def test_ingest_quarantines_malformed_payloads_unchanged(spark, warehouse):
    # Synthetic payloads, intentionally malformed for this test.
    raw_rows = [
        ("2019-06-01", 1, 1, "{bad", "NaN", 0),
        ("2019-06-01", 2, 1, "null", None, 0),
    ]
    input_df = table(spark, "log_check_user", raw_rows).drop(
        "dt", "log_date", "message"
    )
    staging_dirs_before = support.list_staging_dirs(spark)
    for _ in range(2):
        counts = ingest_log(
            warehouse, input_df, datetime(2019, 6, 9, 12), SourceBatch("upload", 1)
        )
    assert support.list_staging_dirs(spark) == staging_dirs_before
    loaded_df, rejected_df = (
        warehouse.table(spec).read() for spec in (LOG, REJECTED_LOG_ROWS)
    )
    assert collect_rows(counts) == [(june(9), 2, 1, 1)]
    assert collect_rows(loaded_df, "log_date", "id_user", "message") == [
        (june(9), 2, None)
    ]
    assert collect_rows(rejected_df, "incoming_params", "other_params", "reasons") == [
        ("{bad", "NaN", "incoming_params,other_params")
    ]


@pytest.mark.parametrize("step", [1, 2])
def test_interrupted_compaction_preserves_rows(warehouse, entries, step):
    log_table = warehouse.table(LOG)
    for _ in range(2):
        append_log(warehouse, entries(18, 19, 20))
    expected_rows = collect_multiset(log_table.read())
    files_before = list_data_files(log_table)

    assert run_with_crash(lambda: compact(log_table, before=TODAY), step)
    assert collect_multiset(log_table.read()) == expected_rows
    compact(log_table, before=TODAY)
    assert collect_multiset(log_table.read()) == expected_rows
    assert len(list_data_files(log_table)) == 4 and get_partition_dates(
        files_before & list_data_files(log_table)
    ) == {TODAY}
    assert compact(log_table, before=TODAY) == []


def test_large_partition_of_identical_rows_is_compacted_into_multiple_files(
    warehouse, entries
):
    log_table = warehouse.table(LOG)
    log_table.write(entries(*[1] * 240).repartition(24), laid_out=True)
    ((n_bytes,),) = collect_rows(file_inventory(log_table), "n_bytes")
    compact(log_table, before=TODAY, target_bytes=n_bytes // 4 + 1)
    assert len(list_data_files(log_table)) == 4 and log_table.read().count() == 240


def test_compaction_plan_merges_hourly_files_of_closed_partitions(spark, tmp_path):
    timestamps = [
        datetime(2019, 6, 4, 20) + timedelta(minutes=20 * step) for step in range(18)
    ]
    log_rows = [(dt, None, 1, None, None, 0) for dt in timestamps + timestamps[:2]]
    data_dir = support.write_tables(tmp_path, {"log_check_user": log_rows})
    result = log_plans.log_compaction(spark, data_dir).toArrow().sort_by("log_date")
    support.assert_matches_sql(result.select([0, 1, 2]), LOG_DAY_CONTENTS, data_dir)
    assert result.select([3, 4]).to_pydict() == {
        "files_before": [4, 2],
        "files_after": [1, 2],
    }


@pytest.mark.parametrize("step", [0, 1, 2])
def test_maintenance_retry_after_crash_is_idempotent(
    spark, warehouse, ledger, entries, step
):
    append_log(warehouse, entries(1, 4, 5))

    def run_job():
        return run_maintenance(
            Warehouse(spark, warehouse.database), TODAY, ledger=ledger
        )

    assert run_with_crash(run_job, step)
    assert collect_rows(
        run_job(), "n_summary_rows", "last_stored_day", "n_log_rows"
    ) == [(8, june(5), 1)]
    assert get_partition_dates(list_data_files(warehouse.table(LOG))) == {june(5)}


def test_maintenance_defaults_to_today_and_stored_ledger(warehouse):
    start_date = date.today()
    ((as_of, *metrics),) = collect_rows(run_maintenance(warehouse))
    assert start_date <= as_of <= date.today()
    assert metrics == [0, 0, 0, None, None, 0]
