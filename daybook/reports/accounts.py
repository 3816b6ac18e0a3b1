"""Reports across all accounts. Operations are pre-aggregated by user before any join."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import money
from daybook.functions.calendar import to_sql_literal
from daybook.functions.money import DIRECTIONS, REPORT_DECIMAL_TYPE
from daybook.model import Ledger
from daybook.operators.ordered import aggregate_preceding_rows
from daybook.operators.pricing import filter_known_keys, aggregate_by_user


def currency_turnover(ledger: Ledger) -> DataFrame:
    """Compute turnover and commission per currency, in that currency and in the base currency.

    ``unpriced`` flags currencies with a null or zero rate, which base-currency reports show as zero.
    """
    measures = ["turnover", "commission", "base_turnover", "base_commission"]
    currency_totals = (
        aggregate_by_user(ledger)
        .groupBy("id_currency")
        .agg(F.expr("count(*) AS n_users"), *money.sums(["n_operations", *measures]))
    )
    return (
        ledger.currencies.join(currency_totals, "id_currency", "left")
        .withColumns(
            {name: money.truncate_amount(f"coalesce({name}, 0)") for name in measures}
        )
        .selectExpr(
            "id_currency",
            "name_currency",
            "coalesce(base_rate, 0) = 0 AS unpriced",
            "coalesce(n_operations, 0) AS n_operations",
            "coalesce(n_users, 0) AS n_users",
            *measures,
        )
    )


def top_users_by_country(ledger: Ledger, top_n: int) -> DataFrame:
    """Return each country's ``top_n`` users by turnover, along with the country's total turnover.

    The country total is ranked ahead of its users, so one pass yields both. Spark applies the
    limit before the shuffle, so even the largest country shuffles only a few rows per task.
    """
    measures = ["turnover", "commission", "net"]
    totals = (
        filter_known_keys(aggregate_by_user(ledger), ledger.countries, "id_country")
        .groupingSets(
            [["id_country", "id_user"], ["id_country"]], "id_country", "id_user"
        )
        .agg(
            *money.sums(["n_operations"]),
            *(F.expr(f"sum(base_{name}) AS {name}") for name in measures),
        )
        .withColumn("is_user", F.expr("id_user IS NOT NULL"))
    )
    rank_window = Window.partitionBy("id_country").orderBy(
        "is_user", F.desc("turnover"), "id_user"
    )
    return (
        totals.withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n + 1)
        .withColumn("country_turnover", F.first("turnover").over(rank_window))
        .where("position > 1")
        .withColumns(
            {
                name: money.truncate_amount(name)
                for name in [*measures, "country_turnover"]
            }
        )
        .selectExpr(
            "id_country",
            "position - 1 AS place",
            "id_user",
            "n_operations",
            *measures,
            "country_turnover",
        )
    )


def daily_balances(operations: DataFrame) -> DataFrame:
    """Compute each account's debits, credits and running balance per active day, in its currency."""
    daily_totals = operations.groupBy("id_user", "op_date").agg(
        F.expr("count(*) AS n_operations"),
        *(
            F.expr(
                f"CAST(sum(IF(move = {move}, amount_oper, 0)) AS {REPORT_DECIMAL_TYPE}) AS {direction}"
            )
            for direction, move in DIRECTIONS.items()
        ),
    )
    running_window = "PARTITION BY id_user ORDER BY op_date ROWS UNBOUNDED PRECEDING"
    return daily_totals.selectExpr(
        "*",
        f"CAST(sum(credit - debit) OVER ({running_window}) AS {REPORT_DECIMAL_TYPE}) AS balance",
    )


def find_repeated_operations(operations: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find operations at most ``max_gap`` after one with the same user, type, direction and amount."""
    match_keys = ["id_user", "id_type_oper", "move", "amount_oper"]
    bookings = operations.selectExpr(*match_keys, "struct(dt, id_operation) AS booking")
    return (
        aggregate_preceding_rows(
            bookings, match_keys, ["booking"], {"previous": ("max", "booking")}
        )
        .where(f"booking.dt <= previous.dt + {to_sql_literal(max_gap)}")
        .selectExpr(
            "booking.id_operation",
            "id_user",
            "booking.dt",
            "previous.id_operation AS previous_id",
            "previous.dt AS previous_dt",
        )
    )
