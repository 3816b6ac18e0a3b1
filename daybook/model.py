"""``Ledger`` and ``Period``, the two inputs to nearly every job."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import DAY, is_in_day_range, to_sql_literal


def with_day(df: DataFrame, column: str) -> DataFrame:
    """Add the date of ``dt`` as ``column``, unless it already exists, e.g. as a partition column."""
    return (
        df
        if column in df.columns
        else df.withColumn(column, F.expr("CAST(dt AS DATE)"))
    )


@dataclass(frozen=True)
class Ledger:
    """The operations fact table and its four dimension tables.

    ``operations`` always has ``op_date``, the date of ``dt``. Time filters also reference it, which
    enables partition pruning when the operations are partitioned by day.
    """

    operations: DataFrame
    users: DataFrame
    currencies: DataFrame
    countries: DataFrame
    type_opers: DataFrame

    def __post_init__(self) -> None:
        object.__setattr__(self, "operations", with_day(self.operations, "op_date"))

    def using(self, **tables: DataFrame) -> Ledger:
        """Return a copy of the ledger with the given tables replaced."""
        return replace(self, **tables)

    def where(self, condition: Column | str) -> Ledger:
        """Return a copy of the ledger with its operations filtered by ``condition``."""
        return self.using(operations=self.operations.where(condition))


@dataclass(frozen=True)
class Period:
    """A time interval with inclusive bounds. It is empty if ``start`` is after ``end``."""

    start: datetime
    end: datetime

    @classmethod
    def parse(cls, text: str) -> Period:
        """Read an ISO 8601 interval such as ``2019-06-01T14:00/2019-06-05T14:00``."""
        start, end = text.split("/")
        return cls(datetime.fromisoformat(start), datetime.fromisoformat(end))

    def __str__(self) -> str:
        return f"{self.start.isoformat()}/{self.end.isoformat()}"

    def covers(self, day_column: str = "op_date") -> Column:
        """Return a predicate for ``dt`` in the period; ``day_column`` enables partition pruning."""
        return F.expr(
            f"dt >= {to_sql_literal(self.start)} AND dt <= {to_sql_literal(self.end)}"
            f" AND {day_column} >= {to_sql_literal(self.start.date())}"
            f" AND {day_column} <= {to_sql_literal(self.end.date())}"
        )

    def on_whole_day(self, day_column: str, cutoff_date: date | None) -> Column:
        """Return a predicate for days fully within the period and before ``cutoff_date``.

        It is always false if ``cutoff_date`` is None. Midnight belongs to the day it starts, so
        rows from these days never overlap with the rest of the period.
        """
        if cutoff_date is None or self.start.date() >= cutoff_date:
            return F.lit(False)
        first_day = (
            self.start.date()
            if self.start.time() == time.min
            else self.start.date() + DAY
        )
        return is_in_day_range(day_column, first_day, min(self.end.date(), cutoff_date))
