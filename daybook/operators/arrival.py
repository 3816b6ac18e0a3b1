"""Infer arrival dates of operations, as opposed to event dates, to detect late-arriving data.

Ids increase in arrival order, and the ledger's high-water mark at any point is the latest event
date among earlier operations. This running maximum can only advance at a day's first operation, so
it is derived from one row per day without sorting or shuffling the operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import to_sql_literal


class DayChange(NamedTuple):
    """An operation that advanced the high-water mark to a later day."""

    id_operation: int
    day: date


@dataclass(frozen=True)
class ArrivalClock:
    """The ledger's event date high-water mark as a function of ``id_operation``."""

    opening_day: date | None
    changes: tuple[DayChange, ...]

    @classmethod
    def of(cls, operations: DataFrame, opening_day: date | None = None) -> ArrivalClock:
        """Build a clock from ``operations``, starting the high-water mark at ``opening_day``."""
        first_ids = operations.groupBy("op_date").agg(F.min("id_operation")).collect()
        changes, max_day = [], opening_day
        for day, id_operation in sorted(first_ids, key=lambda row: row[1]):
            if max_day is None or day > max_day:
                changes.append(DayChange(id_operation, day))
                max_day = day
        return cls(opening_day, tuple(changes))

    @property
    def latest_day(self) -> date | None:
        """The high-water mark after the last operation."""
        return self.changes[-1].day if self.changes else self.opening_day

    def arrival_day(self) -> Column:
        """Return the high-water mark just before each operation arrived, or null if not yet set."""
        return F.expr(_binary_search_sql(self.changes, self.opening_day))

    def is_late(self, grace_days: int = 0) -> Column:
        """Return a predicate for operations arriving more than ``grace_days`` after ``op_date``."""
        return F.coalesce(
            self.arrival_day() > F.date_add("op_date", grace_days), F.lit(False)
        )

    def arrived_before(self, day: date) -> Column:
        """Return a predicate for operations that arrived before ``day`` began."""
        boundary = next((change for change in self.changes if change.day >= day), None)
        return F.expr(f"id_operation < {boundary.id_operation}" if boundary else "true")


def _binary_search_sql(changes: tuple[DayChange, ...], initial_day: date | None) -> str:
    """Build a binary search over the day changes as nested SQL ``IF`` expressions."""
    if not changes:
        return to_sql_literal(initial_day) if initial_day else "CAST(NULL AS DATE)"
    mid = len(changes) // 2
    right_sql = _binary_search_sql(changes[mid + 1 :], changes[mid].day)
    left_sql = _binary_search_sql(changes[:mid], initial_day)
    return f"IF(id_operation > {changes[mid].id_operation}, {right_sql}, {left_sql})"


def find_late_operations(operations: DataFrame) -> DataFrame:
    """Return the operations that arrived after their event date, with the number of days late."""
    return (
        operations.withColumn("arrival_day", ArrivalClock.of(operations).arrival_day())
        .where("arrival_day > op_date")
        .selectExpr(
            "id_operation",
            "dt",
            "id_user",
            "arrival_day",
            "datediff(arrival_day, op_date) AS days_late",
        )
    )
