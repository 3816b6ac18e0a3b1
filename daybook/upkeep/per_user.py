"""Merge-on-read tables with one row per user, where write cost scales with the size of the change.

Changes are appended, and each user's rows are merged at read time. The merge groups by the key
that readers already join on. The daily maintenance job compacts the appended rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from daybook.sources.layout import TableSpec
from daybook.sources.warehouse import SourceBatch, Table


@dataclass(frozen=True, kw_only=True)
class PerUserSpec(TableSpec):
    """Table spec whose associative, commutative ``combine`` reduces rows to one per user."""

    combine: Callable[[DataFrame], DataFrame]
    sort_by: tuple[str, ...] = ("id_user",)


def overwrite_per_user(table: Table, df: DataFrame, **options) -> None:
    """Overwrite the table with ``df``, which must have one row per user."""
    table.overwrite(df, marks={"has_changes": False}, **options)


def merge_per_user(
    table: Table, changes_df: DataFrame, once: SourceBatch | None = None
) -> None:
    """Append one row per changed user, without reading or rewriting existing rows."""
    table.write(changes_df, marks={"has_changes": True}, once=once)


def read_per_user(table: Table) -> DataFrame:
    """Return one row per user, merging any uncompacted changes."""
    df = table.read()
    return (
        table.spec.combine(df).select(*df.columns) if table.mark("has_changes") else df
    )


def compact_changes(table: Table) -> None:
    """Rewrite the table with one row per user if it has uncompacted changes."""
    base_batch = table.last_batch()
    if table.mark("has_changes"):
        overwrite_per_user(
            table, read_per_user(table), based_on=base_batch, optional=True
        )
