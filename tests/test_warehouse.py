"""Table writes are atomic regardless of where a crash occurs."""

import pytest

from daybook import Warehouse
from daybook.sources.layout import TableSpec
from daybook.sources.scratch import create_small_df
from daybook.sources.warehouse import ConflictError, SourceBatch
from tests.support import (
    list_data_files,
    get_partition_dates,
    run_with_crash,
    june,
    collect_rows,
)

NOTES_SPEC = TableSpec("notes", "note STRING, day DATE", "day")


@pytest.fixture
def notes(spark):
    return lambda **day_by_note: create_small_df(
        spark,
        [(note, june(day)) for note, day in day_by_note.items()],
        NOTES_SPEC.columns,
    )


@pytest.fixture
def stored(warehouse, notes):
    table = warehouse.table(NOTES_SPEC)
    table.write(notes(a=1, b=2, c=3), marks={"version": 1})
    return table


def concat_sorted_notes(df):
    return "".join(sorted(note for (note,) in collect_rows(df, "note")))


def test_append_preserves_existing_rows_in_partition(stored, notes):
    snapshot_df = stored.read()
    stored.write(notes(d=3, e=4))
    assert concat_sorted_notes(stored.read()) == "abcde"
    assert concat_sorted_notes(snapshot_df) == "abc"
    assert concat_sorted_notes(stored.read(after_batch=1)) == "de"
    assert stored.partitions() == [june(1), june(2), june(3), june(4)]


def test_partition_overwrite_replaces_only_listed_partitions(spark, stored, notes):
    files_before = list_data_files(stored)
    stored.write(notes(x=2), replacing=[june(2), june(3)])
    assert concat_sorted_notes(spark.table(stored.name)) == "ax"
    assert get_partition_dates(files_before & list_data_files(stored)) == {june(1)}


@pytest.mark.parametrize(
    "step, visible, version", [(0, "abc", 1), (1, "abc", 1), (2, "acxy", 2)]
)
def test_write_is_atomic_on_crash(spark, stored, notes, step, visible, version):
    assert run_with_crash(
        lambda: stored.write(notes(x=2, y=9), [june(2)], marks={"version": 2}), step
    )
    assert (concat_sorted_notes(stored.read()), stored.mark("version")) == (
        visible,
        version,
    )
    assert (june(9) in stored.partitions()) == ("y" in visible)

    stored.write(notes(z=5))
    assert (
        concat_sorted_notes(stored.read())
        == concat_sorted_notes(spark.table(stored.name))
        == visible + "z"
    )
    assert len(list_data_files(stored)) == len(visible) + 1


def test_orphan_files_not_registered_in_catalog_are_ignored(spark, stored, notes):
    table_dir = next(iter(list_data_files(stored))).parents[2]
    with pytest.raises(Exception, match="lost"):
        stored.write(
            stored.read().selectExpr("STRING(raise_error('lost')) AS note", "day")
        )
    notes(x=2).drop("day").write.parquet(f"{table_dir}/day=2019-06-02/batch_no=2")

    stored.write(notes(z=2))
    assert concat_sorted_notes(stored.read()) == "abcz"


def test_replaced_rows_are_hidden_before_they_are_dropped(
    spark, stored, notes, monkeypatch
):
    original_sql = spark.sql

    def fail_on_drop(statement, *args):
        if " DROP " in statement:
            raise ConnectionError
        return original_sql(statement, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(spark, "sql", fail_on_drop)
        stored.write(notes(x=2), replacing=[june(1), june(2)])
    assert (concat_sorted_notes(stored.read()), stored.partitions()) == (
        "cx",
        [june(2), june(3)],
    )
    stored.write(notes())
    assert len(list_data_files(stored)) == 2


@pytest.mark.parametrize("later_finishes_first", [False, True])
def test_only_one_of_two_concurrent_writes_commits(
    spark, stored, notes, later_finishes_first
):
    earlier_write = stored.begin(notes(x=1, y=4))
    later_write = stored.begin(notes(z=1))
    if later_finishes_first:
        stored.publish(later_write)
    with pytest.raises(ConflictError):
        stored.publish(earlier_write)
    if not later_finishes_first:
        stored.publish(later_write)
    assert (
        concat_sorted_notes(stored.read())
        == concat_sorted_notes(spark.table(stored.name))
        == "abcz"
    )
    stored.write(notes(x=1, y=4))
    assert concat_sorted_notes(stored.read()) == "abcxyz"


def test_files_from_superseded_write_are_ignored(spark, stored, notes, monkeypatch):
    def inject_concurrent_write(spec, df):
        monkeypatch.undo()
        stored.write(notes(z=1))
        return df

    monkeypatch.setattr(TableSpec, "lay_out", inject_concurrent_write)
    superseded_write = stored.begin(notes(x=1, y=4))
    assert (concat_sorted_notes(stored.read()), stored.partitions()[-1]) == (
        "abcz",
        june(3),
    )
    with pytest.raises(ConflictError):
        stored.publish(superseded_write)
    assert concat_sorted_notes(spark.table(stored.name)) == "abcz"


def test_merge_does_not_overwrite_concurrent_write(stored, notes):
    def combine_with_concurrent_write(existing_df, new_df):
        stored.write(notes(z=2))
        return existing_df.union(new_df)

    with pytest.raises(ConflictError):
        stored.merge(notes(x=2), combine_with_concurrent_write)
    assert concat_sorted_notes(stored.read()) == "abcz"


def test_source_batch_is_written_exactly_once(stored, notes):
    for batch_id, note in [(0, "x"), (0, "x"), (1, "y"), (1, "y")]:
        stored.write(notes(**{note: 1}), once=SourceBatch("feed", batch_id))
    stored.write(notes(z=1), once=SourceBatch("/progress/hourly", 0))
    assert concat_sorted_notes(stored.read()) == "abcxyz"
    with pytest.raises(ValueError, match="is at delivery 1"):
        stored.write(notes(x=1), once=SourceBatch("feed", 0))


def test_overwrite_with_empty_df_truncates_unpartitioned_table(warehouse, notes):
    unpartitioned_table = warehouse.table(TableSpec("plain", NOTES_SPEC.columns))
    unpartitioned_table.write(notes(a=1))
    unpartitioned_table.overwrite(unpartitioned_table.read().union(notes(b=2)))
    assert concat_sorted_notes(unpartitioned_table.read()) == "ab"
    unpartitioned_table.overwrite(notes())
    assert concat_sorted_notes(
        unpartitioned_table.read()
    ) == "" and not list_data_files(unpartitioned_table)


def test_tables_persist_across_spark_sessions(spark, warehouse, stored):
    reopened_table = Warehouse(spark.newSession(), warehouse.database).table(NOTES_SPEC)
    assert (
        concat_sorted_notes(reopened_table.read()),
        reopened_table.mark("version"),
    ) == ("abc", 1)


def test_write_to_non_daybook_table_is_rejected(spark, warehouse, notes):
    notes(a=1).write.saveAsTable(f"{warehouse.database}.notes")
    with pytest.raises(ValueError, match="not a Daybook table"):
        warehouse.table(NOTES_SPEC).write(notes(b=2))
    assert concat_sorted_notes(spark.table(f"{warehouse.database}.notes")) == "a"
