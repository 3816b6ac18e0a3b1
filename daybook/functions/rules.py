"""Parsing and validation rules for untrusted input. None of them raises on an invalid value."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.calendar import to_sql_literal

# The formats and timestamp range that the ledger accepts.
AMOUNT_PATTERN = r"\A-?[0-9]{1,14}([.][0-9]{1,5})?\z"
TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
EARLIEST_TIME = datetime(1970, 1, 1, 0, 0, 1)
LATEST_TIME = datetime(2038, 1, 19, 3, 14, 7)


def parse_amount(text: str) -> Column:
    """Parse ``text`` as an amount. Return null if it is malformed or needs trimming or rounding."""
    return F.expr(
        f"IF({text} RLIKE r'{AMOUNT_PATTERN}', try_cast({text} AS DECIMAL(19,5)), NULL)"
    )


def parse_time(text: str) -> Column:
    """Parse ``text`` as ``YYYY-MM-DD hh:mm:ss``. Return null if it is malformed or out of range."""
    parsed = f"try_cast({text} AS TIMESTAMP_NTZ)"
    in_range = f"{parsed} BETWEEN {to_sql_literal(EARLIEST_TIME)} AND {to_sql_literal(LATEST_TIME)}"
    return F.expr(f"IF({text} RLIKE r'{TIME_PATTERN}' AND {in_range}, {parsed}, NULL)")


def failed_checks(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the failed checks, in order; empty if none failed."""
    return F.concat_ws(
        ",",
        *(F.when(condition, name) for name, condition in failure_conditions.items()),
    )
