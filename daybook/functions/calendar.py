"""Calendar arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``F.lit(datetime)``, ``date_trunc`` and ``unix_timestamp`` all convert through a time zone and shift
timestamps that fall in a daylight-saving gap. The functions here avoid that conversion.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)


def to_sql_literal(value: datetime | date | timedelta | int) -> str:
    """Format a naive datetime, date, duration or integer as a Spark SQL literal."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError(f"ledger times carry no time zone, got {value}")
        return f"TIMESTAMP_NTZ '{value}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, timedelta):
        return f"INTERVAL '{value.total_seconds():f}' SECOND"
    return f"{value:d}"


def is_in_days(column: str, days: Iterable[date]) -> Column:
    """Check whether ``column`` is one of ``days``; false if ``days`` is empty.

    Consecutive days are collapsed into ranges. Spark can rewrite a range, unlike an IN list, as
    bounds on the timestamp a date column was cast from, enabling predicate pushdown to Parquet.
    """
    ordinals = {day.toordinal() for day in days}
    starts, ends = (
        [
            to_sql_literal(date.fromordinal(day))
            for day in sorted(ordinals)
            if day + step not in ordinals
        ]
        for step in (-1, 1)
    )
    ranges = (
        f"{column} >= {start} AND {column} <= {end}" for start, end in zip(starts, ends)
    )
    return F.expr(" OR ".join(ranges) or "false")


def is_in_day_range(
    column: str, start: date | None = None, until: date | None = None
) -> Column:
    """Check whether a date is in ``[start, until)``. A missing bound leaves that side unbounded."""
    lower = f"{column} >= {to_sql_literal(start)}" if start else "true"
    upper = f"{column} < {to_sql_literal(until)}" if until else "true"
    return F.expr(f"{lower} AND {upper}")


def explode_days(start: date, end: date) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive."""
    return F.expr(
        f"explode(sequence({to_sql_literal(start)}, {to_sql_literal(end)}, INTERVAL 1 DAY))"
    )


def midnight(day: str) -> Column:
    """Return the timestamp at the start of ``day``."""
    return F.expr(f"CAST({day} AS TIMESTAMP_NTZ)")


def ceil_day(timestamp: str) -> Column:
    """Return the date of the first midnight at or after ``timestamp``."""
    return F.expr(f"date_add(CAST({timestamp} - INTERVAL 1 MICROSECOND AS DATE), 1)")


def hour_start(timestamp: str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return F.expr(
        f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + hour({timestamp}) * INTERVAL 1 HOUR"
    )


def time_slot(timestamp: str, width: timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` that contains ``timestamp``."""
    return F.expr(
        f"({timestamp} - {to_sql_literal(datetime.min)}) DIV {to_sql_literal(width)}"
    )


def partition_label(day: str) -> Column:
    """Return the log partition label: ``P`` plus the epoch seconds of the midnight ending ``day``."""
    return F.expr(f"concat('P', (unix_date({day}) + 1L) * 86400)")
