"""Build and reconcile the daily summary: seven exact sums per day, country and operation type."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import money
from daybook.functions.calendar import is_in_day_range
from daybook.functions.money import MEASURES
from daybook.model import Ledger
from daybook.operators import pricing
from daybook.operators.arrival import ArrivalClock
from daybook.operators.changes import USER_ATTRIBUTE_COLUMNS, join_as_of_day_end
from daybook.operators.joins import SMALL_TABLE_BYTES, lookup
from daybook.sources.scratch import materialize, stage

SUMMARY_KEY = ["report_date", "id_country", "id_type_oper"]


def build_daily_summary(ledger: Ledger, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Summarize all operations in ``ledger`` using its current rates and user attributes."""
    return _select_summary_columns(
        pricing.aggregate_by_country_type(ledger, ["op_date", *extra_keys]), extra_keys
    )


def build_point_in_time_summary(
    ledger: Ledger, valid_user_updates: DataFrame, rate_updates: DataFrame
) -> DataFrame:
    """Build the daily summary using the rates and user attributes as of the end of each day."""
    # Pre-aggregating by user and day would add a shuffle and barely reduce the row count.
    with_user_attributes = join_as_of_day_end(
        ledger.operations,
        "op_date",
        ledger.users,
        valid_user_updates,
        "id_user",
        USER_ATTRIBUTE_COLUMNS,
        spread_by="id_operation",
    )
    operations = pricing.filter_known_keys(
        with_user_attributes, ledger.type_opers, "id_type_oper"
    )
    currency_totals = join_as_of_day_end(
        pricing.sum_amounts(operations, ["op_date", *USER_ATTRIBUTE_COLUMNS]),
        "op_date",
        ledger.currencies,
        pricing.filter_known_keys(rate_updates, ledger.currencies, "id_currency"),
        "id_currency",
        ["base_rate"],
        broadcast_bytes=SMALL_TABLE_BYTES,
    )
    return _select_summary_columns(
        pricing.price_by_country(currency_totals, ledger, ["op_date"])
    )


def split_by_lateness(ledger: Ledger, as_of: date) -> tuple[DataFrame, DataFrame]:
    """Return the on-time summary and its late-arrival corrections for the days before ``as_of``.

    The first DataFrame excludes late-arriving operations, as the nightly runs did. The second has
    the full totals for only the keys affected by a late operation.
    """
    is_late = ArrivalClock.of(ledger.operations).is_late()
    flagged = ledger.using(operations=ledger.operations.withColumn("is_late", is_late))
    summary = materialize(
        build_daily_summary(
            flagged.where(is_in_day_range("op_date", until=as_of)), ["is_late"]
        )
    )
    corrections = (
        summary.groupBy(*SUMMARY_KEY)
        .agg(F.expr("bool_or(is_late) AS is_late"), *money.sums(MEASURES))
        .where("is_late")
    )
    return summary.where("NOT is_late").drop("is_late"), corrections.drop("is_late")


def detect_summary_drift(
    ledger: Ledger, current_users: DataFrame, as_of: date
) -> DataFrame:
    """Reconcile the summary that nightly runs stored before ``as_of`` with a recomputation.

    Those runs missed late-arriving operations and used only ``ledger.users``. Each operation is
    joined to both versions of its user at once, so both summaries are computed in a single pass.
    """
    previous_columns = {f"earlier_{name}": name for name in USER_ATTRIBUTE_COLUMNS}
    previous_users = ledger.users.select("id_user", *USER_ATTRIBUTE_COLUMNS).toDF(
        "id_user", *previous_columns
    )
    versions = current_users.select("id_user", *USER_ATTRIBUTE_COLUMNS).join(
        previous_users, "id_user", "full"
    )

    is_late = ArrivalClock.of(ledger.operations).is_late()
    operations = ledger.operations.where(
        is_in_day_range("op_date", until=as_of)
    ).withColumn("is_late", is_late)
    joined = lookup(operations, stage(versions), "id_user", spread_by="id_operation")
    keys = ["op_date", "is_late", *USER_ATTRIBUTE_COLUMNS, *previous_columns]
    actual = stage(pricing.sum_amounts(joined, keys).drop("last_dt"))
    stored = (
        actual.where("NOT is_late")
        .drop(*USER_ATTRIBUTE_COLUMNS)
        .withColumnsRenamed(previous_columns)
    )

    def build_summary(amounts: DataFrame) -> DataFrame:
        amounts_with_rates = pricing.with_rates(amounts, ledger.currencies)
        return _select_summary_columns(
            pricing.price_by_country(amounts_with_rates, ledger, ["op_date"])
        )

    return reconcile(build_summary(stored), build_summary(actual))


def reconcile(stored: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the keys whose turnover differs: ``missing`` from storage, ``extra`` or ``changed``."""
    stored = stored.selectExpr(*SUMMARY_KEY, "turnover AS stored_turnover")
    actual = actual.selectExpr(*SUMMARY_KEY, "turnover AS actual_turnover")
    return (
        stored.join(actual, SUMMARY_KEY, "full")
        .where("stored_turnover IS DISTINCT FROM actual_turnover")
        .selectExpr(
            *SUMMARY_KEY,
            """CASE WHEN stored_turnover IS NULL THEN 'missing'
                    WHEN actual_turnover IS NULL THEN 'extra'
                    ELSE 'changed' END AS status""",
            "stored_turnover",
            "actual_turnover",
        )
    )


def _select_summary_columns(
    totals: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    return totals.withColumnRenamed("op_date", "report_date").select(
        *SUMMARY_KEY, *extra_keys, *MEASURES
    )
