"""Compare turnover at historical exchange rates with turnover at the latest rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import money
from daybook.model import Ledger
from daybook.operators import changes, pricing
from daybook.operators.joins import SMALL_TABLE_BYTES, join_small

_CURRENCY_DAY_KEY = ["id_currency", "op_date"]


def revalue_turnover(ledger: Ledger, rate_updates: DataFrame) -> DataFrame:
    """Compute ``turnover_then``, ``turnover_now`` and their ``difference`` per currency and day.

    Each operation is joined only to the rate changes for its currency and day. Operations before
    the day's first change use the opening rate, which is looked up after aggregation.
    """
    rate_updates = pricing.filter_known_keys(
        rate_updates, ledger.currencies, "id_currency"
    )
    operations = pricing.with_users(ledger.operations, ledger.users)
    in_interval = "dt >= valid_from AND (valid_to IS NULL OR dt < valid_to)"
    amounts = (
        join_small(
            operations,
            _build_rate_intervals(rate_updates),
            _CURRENCY_DAY_KEY,
            "left",
            condition=in_interval,
        )
        .groupBy(*_CURRENCY_DAY_KEY, "valid_from", "changed_rate")
        .agg(F.expr("sum(amount_oper) AS amount"), F.expr("count(*) AS n_operations"))
    )
    with_opening_rates = changes.join_as_of_day_end(
        amounts,
        "op_date - 1",
        ledger.currencies,
        rate_updates,
        "id_currency",
        ["base_rate"],
        broadcast_bytes=SMALL_TABLE_BYTES,
    )
    historical_turnover = with_opening_rates.withColumn(
        "turnover_then",
        money.to_base("amount", "IF(valid_from IS NULL, base_rate, changed_rate)"),
    )
    latest_rates = changes.update_currency_rates(ledger.currencies, rate_updates)
    return (
        pricing.with_rates(historical_turnover.drop("base_rate"), latest_rates)
        .withColumn("turnover_now", money.to_base("amount", "base_rate"))
        .groupBy("id_currency", F.expr("op_date AS report_date"))
        .agg(*money.sums(["n_operations", "turnover_then", "turnover_now"]))
        .withColumn("difference", money.subtract_exact("turnover_now", "turnover_then"))
    )


def _build_rate_intervals(rate_updates: DataFrame) -> DataFrame:
    """Build an intraday validity interval for each rate change. Each day's last is open-ended."""
    rate_changes = rate_updates.selectExpr(
        "*", "changed_at AS valid_from", "CAST(changed_at AS DATE) AS op_date"
    )
    return changes.latest(
        rate_changes, [*_CURRENCY_DAY_KEY, "valid_from"], ["base_rate"]
    ).selectExpr(
        *_CURRENCY_DAY_KEY,
        "valid_from",
        "lead(valid_from) OVER (PARTITION BY id_currency, op_date ORDER BY valid_from) AS valid_to",
        "base_rate AS changed_rate",
    )
