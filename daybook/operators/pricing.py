"""Compute the seven turnover, commission and net measures from operations.

Fees and exchange rates are constant per operation type and currency, so they are applied after the
amounts are summed. Scanning the operations then costs one decimal addition per row, and the result
is exactly the same as pricing each row.

All joins are inner joins: operations with an unknown user, type or currency are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import money
from daybook.functions.money import BASE_MEASURES, DIRECTIONS, MEASURES
from daybook.model import Ledger
from daybook.operators.joins import fits_broadcast, join_small, lookup


def with_users(operations: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user's currency and country to each operation."""
    users = users.select("id_user", "id_currency", "id_country")
    return lookup(operations, users, "id_user", spread_by="id_operation")


def with_rates(df: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add ``base_rate`` by joining on ``id_currency``."""
    return join_small(df, currencies.select("id_currency", "base_rate"), "id_currency")


def filter_known_keys(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` exists in ``dimension``."""
    return join_small(df, dimension.select(key), key, "semi")


def sum_amounts(operations: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate operations by ``group_keys``, type and direction to price each group once."""
    return operations.groupBy(*group_keys, "id_type_oper", "move").agg(
        F.expr("sum(amount_oper) AS amount_oper"),
        F.expr("count(*) AS n_operations"),
        F.expr("max(dt) AS last_dt"),
    )


def with_measures(
    amounts: DataFrame, type_opers: DataFrame, rate_column: str | None = None
) -> DataFrame:
    """Add ``name_oper`` and the seven measures to individual or pre-aggregated operations.

    Measures are in the user's currency, or converted using ``rate_column`` if it is given.
    """
    priced = join_small(amounts, type_opers, "id_type_oper").withColumns(
        {
            "turnover": F.expr("amount_oper"),
            "commission": money.commission("amount_oper", "comission"),
            "net": money.net_amount("amount_oper", "comission"),
        }
    )
    if rate_column:
        priced = priced.withColumns(
            {
                name: money.to_base(name, rate_column)
                for name in ("turnover", "commission", "net")
            }
        )
    return priced.withColumns(
        {
            f"{name}_{direction}": money.amount_for_direction(name, direction)
            for name in ("turnover", "net")
            for direction in DIRECTIONS
        }
    )


def sum_measures(partial_sums: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Sum the measures by ``group_keys``."""
    return partial_sums.groupBy(*group_keys).agg(*money.sums(MEASURES))


def aggregate_by_country_type(
    ledger: Ledger, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_operations`` and exact base-currency measures by country, type and ``extra_keys``.

    If the users table is too large to broadcast, operations are pre-aggregated per user, which also
    removes skew. With ``extra_keys`` that would barely reduce the row count, so it is skipped.
    """
    group_keys = [*extra_keys, "id_country", "id_currency"]
    users = ledger.users.select("id_user", "id_currency", "id_country")
    if extra_keys or fits_broadcast(users):
        amounts = sum_amounts(with_users(ledger.operations, users), group_keys)
    else:
        amounts = (
            sum_amounts(ledger.operations, ["id_user"])
            .join(users, "id_user")
            .groupBy(*group_keys, "id_type_oper", "move")
            .agg(*money.sums(["amount_oper", "n_operations"]))
        )
    return price_by_country(with_rates(amounts, ledger.currencies), ledger, extra_keys)


def price_by_country(
    amounts: DataFrame, ledger: Ledger, extra_keys: Sequence[str]
) -> DataFrame:
    """Like ``aggregate_by_country_type``, for summed amounts with a country and ``base_rate``."""
    amounts = filter_known_keys(amounts, ledger.countries, "id_country")
    return (
        with_measures(amounts, ledger.type_opers, "base_rate")
        .groupBy(*extra_keys, "id_country", "id_type_oper")
        .agg(*money.sums(["n_operations", *MEASURES]))
    )


def aggregate_by_user(ledger: Ledger) -> DataFrame:
    """Return per-user ``n_operations``, ``last_dt`` and exact user- and base-currency measures."""
    amounts = sum_amounts(ledger.operations, ["id_user"])
    user_totals = (
        with_measures(amounts, ledger.type_opers)
        .groupBy("id_user")
        .agg(
            F.expr("max(last_dt) AS last_dt"), *money.sums(["n_operations", *MEASURES])
        )
    )
    users = ledger.users.select("id_user", "id_currency", "id_country")
    return with_base_measures(
        with_rates(user_totals.join(users, "id_user"), ledger.currencies)
    )


def merge_user_sums(partial_sums: DataFrame) -> DataFrame:
    """Merge partial ``aggregate_by_user`` results into one row per user."""
    sum_exprs = money.sums(["n_operations", *MEASURES, *BASE_MEASURES])
    return partial_sums.groupBy("id_user").agg(
        F.expr("max(last_dt) AS last_dt"), *sum_exprs
    )


def with_base_measures(totals: DataFrame) -> DataFrame:
    """Add the ``base_`` measures by converting user-currency totals at their ``base_rate``."""
    return totals.withColumns(
        {f"base_{name}": money.to_base(name, "base_rate") for name in MEASURES}
    )


def enrich_operations(ledger: Ledger) -> DataFrame:
    """Enrich each operation with dimension names and exact base-currency measures."""
    currencies = ledger.currencies.select("id_currency", "name_currency", "base_rate")
    enriched = with_users(ledger.operations, ledger.users)
    enriched = join_small(enriched, currencies, "id_currency")
    enriched = join_small(enriched, ledger.countries, "id_country")
    return with_measures(enriched, ledger.type_opers, "base_rate").select(
        "id_operation",
        "dt",
        "id_user",
        "name_country",
        "name_currency",
        "name_oper",
        *MEASURES,
    )


def with_base_value(ledger: Ledger) -> DataFrame:
    """Return each priced operation with ``value``, its base-currency amount as a double."""
    operations = filter_known_keys(ledger.operations, ledger.type_opers, "id_type_oper")
    rates = ledger.currencies.selectExpr(
        "id_currency", "CAST(coalesce(base_rate, 0) AS DOUBLE) AS base_rate"
    )
    enriched = with_rates(with_users(operations, ledger.users), rates)
    return enriched.withColumn(
        "value", F.expr("CAST(amount_oper AS DOUBLE) * base_rate")
    )
