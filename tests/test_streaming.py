"""Streaming jobs produce the same tables regardless of crash points and micro-batch boundaries."""

from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from daybook.functions.money import MEASURES
from daybook.operators.consolidation import SUMMARY_KEY, build_daily_summary
from daybook.plans import ledger_sql, streams
from daybook.sources.files import read_operations, read_stream
from daybook.sources.scratch import scratch_root
from daybook.streaming import ingestion, summaries
from daybook.streaming.replay import Replay, replay_table
from daybook.streaming.runner import start_stream
from daybook.upkeep import tables
from daybook.upkeep.ledger import overwrite_source_table
from daybook.upkeep.per_user import read_per_user
from daybook.upkeep.summary import refresh_summary
from tests import support
from tests.datasets import SMALL_LEDGER
from tests.support import (
    collect_multiset,
    list_data_files,
    get_partition_dates,
    run_with_crash,
    june,
    collect_rows,
    table,
)

EARLY = SMALL_LEDGER["operations"][:4]
LATER = SMALL_LEDGER["operations"][4:]
BACKDATED_OPERATIONS = [(11, "2019-06-04 08:00:00", 1, 1, 1, "1000")]


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the stream's input directory and run a job from its last checkpoint."""

    def run_batch(table_name, batch, job):
        input_dir = str(tmp_path / "inbox")
        checkpoint_dir = str(tmp_path / "progress")
        if batch:
            table(spark, table_name, batch).write.mode("append").parquet(input_dir)
        start_stream(
            read_stream(spark, input_dir, table_name), job, checkpoint_dir
        ).awaitTermination()

    return run_batch


@pytest.fixture
def replay(deliver):
    """Run batches through a job, crashing the stream during the second batch and restarting it."""

    def run_batches(table_name, batches, job, crash_at_step):
        first, second, *remaining = batches
        deliver(table_name, first, job)
        assert run_with_crash(lambda: deliver(table_name, second, job), crash_at_step)
        for batch in [[], *remaining]:
            deliver(table_name, batch, job)

    return run_batches


@pytest.fixture
def everything(spark, ledger):
    return ledger.using(
        operations=table(spark, "operations", EARLY + LATER + BACKDATED_OPERATIONS)
    )


@pytest.mark.parametrize("n_files", [1, 2, 6])
@pytest.mark.parametrize("in_order", [False, True])
def test_replay_streams_all_rows_without_copying_files(
    spark, tmp_path, n_files, in_order
):
    data_dir = support.write_tables(tmp_path, SMALL_LEDGER, n_files)
    batches = []
    scratch_dir = Path(urlparse(scratch_root(spark)).path)
    paths_before = set(scratch_dir.iterdir())

    def record_ids(operations_df, source_batch):
        batches.append(sorted(row.id_operation for row in operations_df.collect()))

    replay_table(spark, data_dir, "operations", record_ids, 3, in_order)
    assert (
        len(batches) == 3
        and all(batches)
        and sorted(sum(batches, [])) == list(range(1, 11))
    )
    assert not in_order or batches == [[1, 2, 3], [4, 5, 6], [7, 8, 9, 10]]
    assert not any(
        any(path.rglob("*.parquet"))
        for path in set(scratch_dir.iterdir()) - paths_before
    )


def test_replay_resumes_from_checkpoint_after_crash(spark, warehouse, ledger, tmp_path):
    data_dir = support.write_tables(tmp_path, SMALL_LEDGER, n_files=4)

    def run_replay():
        table_replay = Replay(spark, data_dir, "operations", str(tmp_path / "progress"))
        table_replay.send(
            table_replay.by_file(3), summaries.keep_live_summary(warehouse, ledger)
        )

    assert run_with_crash(run_replay, at_step=4)
    run_replay()
    live_df = warehouse.table(tables.LIVE_SUMMARY).read()
    assert collect_multiset(live_df, *SUMMARY_KEY, *MEASURES) == collect_multiset(
        build_daily_summary(ledger)
    )


@pytest.mark.parametrize("step", [1, 3, 4])
def test_each_day_is_stored_once_when_it_closes(warehouse, ledger, replay, step):
    replay(
        "operations",
        [EARLY, LATER, BACKDATED_OPERATIONS],
        summaries.close_days(warehouse, ledger),
        step,
    )
    summary_table = warehouse.table(tables.SUMMARY)
    expected_df = build_daily_summary(ledger.where("op_date < '2019-06-05'"))
    assert collect_multiset(
        summary_table.read(), *SUMMARY_KEY, *MEASURES
    ) == collect_multiset(expected_df)
    assert len(list_data_files(summary_table)) == 3


def test_late_operations_are_included_within_grace_period(
    warehouse, ledger, everything, deliver
):
    refresh_summary(warehouse, ledger, june(2))
    batches = [
        EARLY + LATER,
        [*BACKDATED_OPERATIONS, (12, "2019-06-06 00:00:00", 99, 1, 1, "1")],
    ]
    for batch in batches:
        deliver(
            "operations", batch, summaries.close_days(warehouse, ledger, grace_days=1)
        )
    expected_df = build_daily_summary(everything.where("op_date < '2019-06-05'"))
    assert collect_multiset(
        warehouse.table(tables.SUMMARY).read(), *SUMMARY_KEY, *MEASURES
    ) == collect_multiset(expected_df)


@pytest.mark.parametrize("step", [1, 2])
def test_live_summary_includes_backdated_operations(
    warehouse, everything, replay, step
):
    job = summaries.keep_live_summary(warehouse, everything)
    replay("operations", [LATER, BACKDATED_OPERATIONS + EARLY], job, step)
    live_df = warehouse.table(tables.LIVE_SUMMARY).read()
    assert collect_multiset(live_df, *SUMMARY_KEY, *MEASURES) == collect_multiset(
        build_daily_summary(everything)
    )


def test_running_stream_rewrites_only_affected_partitions(
    spark, warehouse, ledger, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    live_table = warehouse.table(tables.LIVE_SUMMARY)
    ledger.operations.write.parquet(input_dir)
    job = summaries.keep_live_summary(warehouse, ledger)
    stream_df = read_stream(spark, input_dir, "operations")
    query = start_stream(
        stream_df, job, str(tmp_path / "progress"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        files_before = list_data_files(live_table)
        table(spark, "operations", BACKDATED_OPERATIONS).write.mode("append").parquet(
            input_dir
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert get_partition_dates(files_before ^ list_data_files(live_table)) == {june(4)}


@pytest.mark.parametrize("step", [1, 4])
def test_live_report_combines_stream_with_stored_summary(
    warehouse, ledger, replay, step
):
    refresh_summary(warehouse, ledger, june(5))
    job = summaries.publish_live_report(
        warehouse, ledger, first_day=june(2), live_from=june(5)
    )
    replay("operations", [EARLY + LATER[-1:], LATER[:-1]], job, step)
    total_df = warehouse.table(tables.LIVE_REPORT).read().where("level = 2")
    assert collect_rows(total_df, "turnover") == [(Decimal("2769.60777") - 100 + 7000,)]


def test_user_totals_count_a_redelivered_batch_once(warehouse, ledger, replay):
    def process_twice(operations_df, source_batch):
        for _ in range(2):
            summaries.keep_user_totals(warehouse, ledger)(operations_df, source_batch)

    replay("operations", [LATER, EARLY], process_twice, 1)
    totals_df = read_per_user(warehouse.table(tables.USER_TOTALS)).where("id_user = 2")
    assert collect_rows(totals_df, "n_operations", "turnover", "base_commission") == [
        (4, Decimal("38.12345"), Decimal("30.02415674570325"))
    ]


def test_late_operations_update_hourly_ranking(warehouse, ledger, replay):
    late_operations = [(n, "2019-06-02 10:59:59", 1, 2, 1, "1") for n in (11, 12)]
    job = summaries.rank_hours(warehouse, ledger)
    replay("operations", [EARLY, late_operations], job, 2)
    hour_df = (
        warehouse.table(tables.HOURLY_POPULARITY).read().where("hour(hour_start) = 10")
    )
    ranking = sorted(collect_rows(hour_df, "popularity", "name_oper", "n_operations"))
    assert ranking == [(1, "withdrawal", 2), (2, "transfer", 1)]


def test_requests_are_deduplicated_across_batches(warehouse, ledger, replay):
    # Synthetic requests; the last one has an intentionally invalid amount.
    first, second, invalid = (
        (n, "2019-06-05 09:00:00", None, 1, 1, 1, amount)
        for n, amount in enumerate("12x")
    )
    job = ingestion.insert_requests(warehouse, ledger)
    replay("operation_feed", [[second, invalid], [first, second, invalid]], job, 3)
    inserted_df = warehouse.table(tables.OPERATIONS).read()
    assert sorted(collect_rows(inserted_df, "id_operation", "request_id")) == [
        (1, 1),
        (2, 0),
    ]
    assert collect_rows(
        warehouse.table(tables.REJECTED_REQUESTS).read(), "request_id"
    ) == [(2,)]


def test_streaming_ingest_matches_batch_insert_except_for_ids(spark, sample_dir):
    inserted = streams.stream_ledger_ingest(spark, sample_dir).toArrow()
    expected_sql = (
        f"SELECT * EXCLUDE (id_operation) FROM ({ledger_sql.INSERTED_OPERATIONS})"
    )
    support.assert_matches_sql(
        inserted.drop_columns("id_operation"), expected_sql, sample_dir
    )
    ids = inserted["id_operation"].to_pylist()
    (max_existing_id,) = max(
        collect_rows(read_operations(spark, sample_dir), "id_operation")
    )
    assert len(set(ids)) == len(ids) and min(ids) > max_existing_id


def test_older_update_does_not_overwrite_newer_update(warehouse, ledger, replay):
    overwrite_source_table(warehouse, "users", ledger.users)
    newer = (1, "2019-06-02", 1, 2, 2)
    older = (2, "2019-06-01", 1, 3, 3)
    job = ingestion.apply_user_updates(warehouse, ledger)
    replay("user_updates", [[newer], [older]], job, 3)
    users_df = read_per_user(warehouse.table(tables.USERS))
    assert users_df.count() == 4
    assert collect_rows(users_df.where("id_user = 1"), "id_currency", "update_id") == [
        (2, 1)
    ]


@pytest.mark.parametrize("step", [1, 2])
def test_log_partitions_expire_as_current_date_advances(warehouse, replay, step):
    def make_log_rows(*days):
        return [(f"2019-06-{day:02} 12:00:00", 1, 1, None, None, 0) for day in days]

    run_dates = iter([june(17), june(20), june(20)])
    job = ingestion.ingest_log_stream(warehouse, today=lambda: next(run_dates))
    replay(
        "log_check_user",
        [make_log_rows(1, 2, 5, 5), make_log_rows(4, 5, 30)],
        job,
        step,
    )
    log_table = warehouse.table(tables.LOG)
    assert collect_multiset(log_table.read(), "log_date") == {
        (june(5),): 3,
        (june(30),): 1,
    }
    assert get_partition_dates(list_data_files(log_table)) == {june(5), june(30)}
