"""Single-pass aggregation over many overlapping periods.

A direct range join would duplicate each operation for every period that contains it. Instead, the
timeline is split at every midnight and every period boundary. Each resulting slice is entirely
inside or outside any period, and each operation belongs to exactly one slice. Operations are
pre-aggregated per slice, and only those aggregates are joined to the periods.
"""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import (
    ceil_day,
    is_in_day_range,
    to_sql_literal,
    midnight,
    is_in_days,
)
from daybook.operators.joins import join_small
from daybook.sources.scratch import materialize

_BOUNDARY_DAYS_EXPR = "explode(array(CAST(dt_from AS DATE), CAST(dt_to AS DATE)))"


class PeriodSet:
    """A set of ``(period_id, dt_from, dt_to)`` periods with inclusive bounds.

    Days before ``horizon`` can be read from stored daily aggregates; without a horizon, none can.
    Periods with reversed or null bounds are treated as empty.
    """

    def __init__(self, periods: DataFrame, horizon: date | None = None) -> None:
        self.horizon = horizon
        end_exclusive = (
            f"least(CAST(dt_to AS DATE), {to_sql_literal(horizon or date.min)})"
        )
        has_full_days = "dt_from <= dt_to AND first_day <= last_day"
        self.periods = periods.withColumns(
            {
                "first_day": ceil_day("dt_from"),
                "last_day": F.expr(f"date_sub({end_exclusive}, 1)"),
            }
        ).withColumns(
            {
                column: F.expr(f"IF({has_full_days}, {column}, NULL)")
                for column in ("first_day", "last_day")
            }
        )
        self._usable = self.periods.where("dt_from <= dt_to")

    def unstored(self, operations: DataFrame) -> DataFrame:
        """Return the operations that at least one period cannot read from stored aggregates.

        These fall on a partial day at a period boundary, or on or after the horizon.
        """
        horizon = self.horizon or date.min
        partial_days = (
            self._usable.withColumn("op_date", F.expr(_BOUNDARY_DAYS_EXPR))
            .where("(op_date BETWEEN first_day AND last_day) IS NOT TRUE")
            .select("op_date", "dt_from", "dt_to")
        )
        boundary_operations = join_small(
            operations.where(
                is_in_days("op_date", (day for day in self._end_days if day < horizon))
            ),
            partial_days,
            "op_date",
            "semi",
            condition="dt >= dt_from AND dt <= dt_to",
        )
        return boundary_operations.unionByName(
            operations.where(is_in_day_range("op_date", horizon))
        )

    def slice(self, operations: DataFrame) -> DataFrame:
        """Filter operations to the periods' overall date range and add ``slice_start``."""
        operations_in_range = operations.where(
            f"op_date >= {to_sql_literal(min(self._end_days, default=date.max))}"
            f" AND op_date <= {to_sql_literal(max(self._end_days, default=date.min))}"
        )
        is_in_slice = "dt >= slice_start AND (slice_end IS NULL OR dt < slice_end)"
        return (
            join_small(
                operations_in_range,
                self._cuts(),
                "op_date",
                "left",
                condition=is_in_slice,
            )
            .withColumn("slice_start", F.coalesce("slice_start", midnight("op_date")))
            .drop("slice_end")
        )

    def spread(self, slice_aggregates: DataFrame) -> DataFrame:
        """Join each per-slice aggregate to every period that contains its ``slice_start``.

        Adds ``period_id`` and an ``on_stored_day`` flag, which is true if that period can read the
        slice's day from stored aggregates.
        """
        slice_aggregates = materialize(
            slice_aggregates.withColumn("day", F.expr("CAST(slice_start AS DATE)"))
        )
        min_day, max_day = (
            day or date.min
            for day in slice_aggregates.selectExpr("min(day)", "max(day)").first()
        )
        period_days = (
            self._usable.selectExpr(
                "*",
                f"greatest(CAST(dt_from AS DATE), {to_sql_literal(min_day)}) AS from_day",
                f"least(CAST(dt_to AS DATE), {to_sql_literal(max_day)}) AS to_day",
            )
            .where("from_day <= to_day")
            .withColumn("day", F.expr("explode(sequence(from_day, to_day))"))
        )
        # Use a shuffle hash join to prevent a broadcast: Spark's size estimate ignores the explode.
        return (
            slice_aggregates.join(period_days.hint("shuffle_hash"), "day")
            .where("slice_start >= dt_from AND slice_start <= dt_to")
            .selectExpr(
                "period_id",
                "(day BETWEEN first_day AND last_day) IS TRUE AS on_stored_day",
                *slice_aggregates.columns,
            )
        )

    def combine(self, stored: DataFrame, raw: DataFrame) -> DataFrame:
        """Combine each period's full days from ``stored`` with its remaining slices from ``raw``.

        ``stored`` has the columns of ``raw``, with ``report_date`` in place of ``slice_start``.
        """
        stored = stored.withColumn("slice_start", midnight("report_date")).select(
            *raw.columns
        )
        slice_aggregates = stored.withColumn("is_stored", F.lit(True)).unionByName(
            raw.withColumn("is_stored", F.lit(False))
        )
        return self.spread(slice_aggregates).where("is_stored = on_stored_day")

    @cached_property
    def _end_days(self) -> list[date]:
        """The distinct dates on which a period starts or ends."""
        return [
            day
            for (day,) in self._usable.selectExpr(_BOUNDARY_DAYS_EXPR)
            .distinct()
            .collect()
        ]

    def _cuts(self) -> DataFrame:
        """Return the slices starting at a period boundary. Each day's last slice has a null end."""
        slice_starts = self._usable.selectExpr(
            "explode(array(dt_from, dt_to + INTERVAL 1 MICROSECOND)) AS slice_start"
        )
        next_start = (
            "lead(slice_start) OVER (PARTITION BY op_date ORDER BY slice_start)"
        )
        return (
            slice_starts.withColumn("op_date", F.expr("CAST(slice_start AS DATE)"))
            .withColumn("slice_end", F.expr(next_start))
            .where("slice_start IS DISTINCT FROM slice_end")
        )
