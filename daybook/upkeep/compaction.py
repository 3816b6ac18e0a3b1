"""Compaction of the small files and batch subpartitions created by frequent appends."""

from contextlib import suppress
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import is_in_day_range, is_in_days
from daybook.operators.joins import join_small
from daybook.sources.scratch import create_small_df, stage, staging_scope
from daybook.sources.warehouse import ConflictError, Table
from daybook.upkeep.per_user import PerUserSpec, compact_changes

TARGET_FILE_BYTES = 128 * 2**20


def file_inventory(table: Table) -> DataFrame:
    """Return the file count (``n_files``) and total size (``n_bytes``) of each date partition."""
    files_by_day = _list_files(table.read(), table.spec.partition_by).groupBy(
        table.spec.partition_by
    )
    return files_by_day.agg(
        F.expr("count(*) AS n_files"), F.expr("sum(file_size) AS n_bytes")
    )


def compact(
    table: Table, before: date, target_bytes: int = TARGET_FILE_BYTES
) -> list[date]:
    """Compact partitions older than ``before`` whose file count can be at least halved.

    Whole input files are bin-packed into output files, so a large partition is written by many
    tasks even if its rows are identical. Files are replaced atomically. Returns the dates of the
    rewritten partitions.
    """
    is_closed = is_in_day_range(table.spec.partition_by, until=before)
    return _rewrite_partitions(
        table, is_closed, f"n_files >= 2 * ceil(n_bytes / {target_bytes})", target_bytes
    )


def merge_batches(table: Table, before: date) -> None:
    """Merge the batches of each date partition older than ``before`` into one.

    A table without date partitions is merged into a single batch. This limits catalog growth to
    one partition per day. Only partitions with multiple batches are read. On a write conflict, the
    merge is deferred to the next call.
    """
    based_on = table.last_batch()
    partition_col = table.spec.partition_by
    fragmented_days = [
        day for day, count in table.batches_per_day().items() if count > 1
    ]
    with suppress(ConflictError):
        if isinstance(table.spec, PerUserSpec):
            compact_changes(table)
        elif fragmented_days and not partition_col:
            df = table.with_batches().hint("rebalance")
            table.overwrite(df, based_on=based_on, optional=True)
        elif closed_days := [
            day for day in map(date.fromisoformat, fragmented_days) if day < before
        ]:
            _rewrite_partitions(
                table, is_in_days(partition_col, closed_days), "true", TARGET_FILE_BYTES
            )


def _rewrite_partitions(
    table: Table, partition_filter: Column, rewrite_condition: str, target_bytes: int
) -> list[date]:
    based_on = table.last_batch()
    partition_col = table.spec.partition_by
    existing_df = table.with_batches().where(partition_filter)
    with staging_scope(table.spark):
        file_bins_df = stage(
            _list_files(existing_df, partition_col)
            .selectExpr(
                partition_col,
                "file_path",
                f"sum(file_size) OVER (PARTITION BY {partition_col} ORDER BY file_path) - file_size AS start",
                f"sum(file_size) OVER (PARTITION BY {partition_col}) AS n_bytes",
                f"count(*) OVER (PARTITION BY {partition_col}) AS n_files",
            )
            .where(rewrite_condition)
            .selectExpr(
                partition_col, "file_path", f"INT(start DIV {target_bytes}) AS file_no"
            )
        )
        output_file_counts = dict(
            file_bins_df.groupBy(partition_col).agg(F.max("file_no") + 1).collect()
        )
        if output_file_counts:
            task_offsets = list(
                zip(
                    output_file_counts,
                    accumulate(output_file_counts.values(), initial=0),
                )
            )
            offsets_df = create_small_df(
                table.spark, task_offsets, f"{partition_col} DATE, task INT"
            )
            df = existing_df.where(
                is_in_days(partition_col, output_file_counts)
            ).select("*", "_metadata.file_path")
            df = join_small(
                join_small(df, file_bins_df.drop(partition_col), "file_path"),
                offsets_df,
                partition_col,
            )
            repartitioned_df = df.repartitionById(
                sum(output_file_counts.values()), F.expr("task + file_no")
            )
            table.write(
                repartitioned_df,
                output_file_counts,
                based_on=based_on,
                laid_out=True,
                optional=True,
            )
    return sorted(output_file_counts)


def _list_files(df: DataFrame, partition_col: str) -> DataFrame:
    return df.select(
        partition_col, "_metadata.file_path", "_metadata.file_size"
    ).distinct()
