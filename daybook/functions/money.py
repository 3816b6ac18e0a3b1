"""Exact decimal arithmetic for monetary amounts.

An amount has 5 decimal places, a fee 4 and a rate 5, so a fee in the base currency needs 14.
Spark silently reduces the scale whenever a result's precision would exceed 38 digits, so every
product here casts its operands to stay within 38. Values are exact below 10**23; beyond that
the casts raise an error.

The functions take column names or SQL expressions.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURES = (
    "turnover",
    "turnover_debit",
    "turnover_credit",
    "commission",
    "net",
    "net_debit",
    "net_credit",
)
BASE_MEASURES = tuple(f"base_{measure}" for measure in MEASURES)

# The value of ``move`` for money leaving and entering an account.
DIRECTIONS = {"debit": -1, "credit": 1}

EXACT_DECIMAL_TYPE = "DECIMAL(38,14)"
REPORT_DECIMAL_TYPE = "DECIMAL(30,5)"


def commission(amount: str, percent: str) -> Column:
    """Return the fee on ``amount``. A null percentage means no fee."""
    return _multiply_by_fraction(amount, f"coalesce({percent}, 0) * 0.01")


def net_amount(amount: str, percent: str) -> Column:
    """Return ``amount`` net of the fee."""
    return _multiply_by_fraction(amount, f"1 - coalesce({percent}, 0) * 0.01")


def _multiply_by_fraction(amount: str, fraction: str) -> Column:
    return F.expr(f"CAST({amount} AS DECIMAL(31,5)) * CAST({fraction} AS DECIMAL(6,4))")


def to_base(amount: str, rate: str) -> Column:
    """Convert an amount with a scale of up to 9 to the base currency. A null rate is treated as 0.

    A single product would leave room for only 13 integer digits, so the integer and fractional
    parts are converted separately.
    """
    amount = f"CAST({amount} AS DECIMAL(36,9))"
    rate = f"CAST(coalesce({rate}, 0) AS DECIMAL(15,5))"
    integer_product = f"CAST(floor({amount}) * {rate} AS DECIMAL(28,5))"
    return F.expr(
        f"{integer_product} + CAST({amount} - floor({amount}) AS DECIMAL(9,9)) * {rate}"
    )


def amount_for_direction(amount: str, direction: str) -> Column:
    """Return ``amount`` for movements in the given direction, and null otherwise."""
    return F.expr(f"IF(move = {DIRECTIONS[direction]}, {amount}, NULL)")


def subtract_exact(left: str, right: str) -> Column:
    """Return ``left - right`` at scale 14. A plain subtraction would reduce the scale to 13."""
    return F.expr(f"CAST({left} AS DECIMAL(37,14)) - CAST({right} AS DECIMAL(37,14))")


def is_exact_sum(total: str, *parts: str) -> Column:
    """Return whether ``parts`` sum to ``total`` at scale 14, or null if any input is null.

    A plain sum would reduce the scale to 13, so integer and fractional parts are summed separately.
    """
    terms = [total, *parts]
    integer_diff = " - ".join(
        f"IF({term} < 0, ceil({term}), floor({term}))" for term in terms
    )
    fraction_diff = " - ".join(f"CAST({term} % 1 AS DECIMAL(14,14))" for term in terms)
    return F.expr(
        f"IF(abs({integer_diff}) > {len(terms)}, false, INT({integer_diff}) + {fraction_diff} = 0)"
    )


def truncate_amount(amount: str) -> Column:
    """Truncate toward zero to the 5 decimal places used in reports. Apply once, after summing."""
    return F.expr(
        f"CAST(IF({amount} < 0, ceil({amount}, 5), floor({amount}, 5)) AS {REPORT_DECIMAL_TYPE})"
    )


def sums(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate per column, aliased to its name. An all-null column sums to null."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def exact_columns_ddl(names: Iterable[str]) -> str:
    """Return DDL column definitions that store measures without loss of precision."""
    return ", ".join(f"{name} {EXACT_DECIMAL_TYPE}" for name in names)
