"""Plans for ledger reports: turnover by country and type, user statements and popularity."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.calendar import DAY
from daybook.functions.money import MEASURES, REPORT_DECIMAL_TYPE
from daybook.model import Period
from daybook.operators import pricing
from daybook.operators.consolidation import build_daily_summary
from daybook.operators.periods import PeriodSet
from daybook.plans.defaults import LAST_REFRESH, PERIOD, TODAY, USER_ID
from daybook.reports import (
    accounts,
    export,
    popularity,
    revaluation,
    statements,
    trends,
    turnover,
)
from daybook.reports.stored import export_stored_report
from daybook.schemas import LEDGER_TABLES
from daybook.sources.files import (
    load_ledger,
    read_validated,
    read_operations,
    read_table,
)
from daybook.sources.scratch import scratch_path
from daybook.sources.warehouse import Warehouse
from daybook.upkeep.dimensions import merge_rate_updates
from daybook.upkeep.ledger import install_ledger, overwrite_source_table
from daybook.upkeep.summary import horizon, refresh_summary, report_from_summary
from daybook.upkeep.tables import CURRENCIES, SUMMARY, open_ledger

# The metric column selected from each exported report for the combined overview.
PRIMARY_METRICS = {
    "turnover": "turnover",
    "user": "turnover",
    "popular": "n_operations",
}


def turnover_report(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Sum turnover, commission and net by country and type, with subtotals and a grand total."""
    return turnover.turnover_report(load_ledger(spark, data_dir), period)


def turnover_report_hybrid(
    spark: SparkSession, data_dir: str, period: Period = PERIOD, as_of: date = TODAY
) -> DataFrame:
    """Build the turnover report from the daily summary, using raw operations for partial days."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh_summary(warehouse, ledger, as_of)
    return report_from_summary(warehouse, ledger, period)


def turnover_report_repriced(
    spark: SparkSession, data_dir: str, period: Period = PERIOD, as_of: date = TODAY
) -> DataFrame:
    """Build the turnover report after an exchange rate update.

    Days already in the summary keep the old rates; raw operations use the new ones.
    """
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh_summary(warehouse, ledger, as_of)
    overwrite_source_table(warehouse, "currencies", ledger.currencies)
    merge_rate_updates(warehouse, read_table(spark, data_dir, "rate_updates"))
    repriced_ledger = ledger.using(currencies=warehouse.table(CURRENCIES).read())
    return report_from_summary(warehouse, repriced_ledger, period)


def turnover_report_periods(
    spark: SparkSession, data_dir: str, as_of: date = LAST_REFRESH
) -> DataFrame:
    """Build the turnover report for each requested period, even if the summary is stale."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh_summary(warehouse, ledger, as_of)
    summary = warehouse.table(SUMMARY)
    periods = PeriodSet(read_table(spark, data_dir, "report_periods"), horizon(summary))
    return turnover.turnover_reports(ledger, periods, summary.read())


def turnover_report_folded_names(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Build the turnover report, ignoring case and trailing spaces when grouping by name."""
    ledger = turnover.transform_dimension_names(
        load_ledger(spark, data_dir), turnover.folded
    )
    return turnover.turnover_report(ledger, period)


def turnover_report_collated_names(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Build the turnover report, ignoring case, accents and trailing spaces in names.

    Each group is labeled with a spelling that occurs in the source data.
    """
    ledger = turnover.transform_dimension_names(
        load_ledger(spark, data_dir), turnover.first_spelling
    )
    return turnover.turnover_report(ledger, period)


def turnover_report_export(
    spark: SparkSession, data_dir: str, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Export the turnover report to CSV and return its header and data rows as strings."""
    report = turnover_report(spark, data_dir, period)
    return export.export_report(
        report, export.TURNOVER_HEADERS, _resolve_export_folder(spark, folder)
    )


def range_edges(
    spark: SparkSession, data_dir: str, as_of: date = LAST_REFRESH
) -> DataFrame:
    """Return each period's summary date range and counts of summarized and raw operations."""
    periods = PeriodSet(read_table(spark, data_dir, "report_periods"), as_of)
    return turnover.summarize_period_coverage(read_operations(spark, data_dir), periods)


def enriched_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each operation with dimension names and its exact value, commission and net."""
    return pricing.enrich_operations(load_ledger(spark, data_dir))


def country_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact control totals for the whole ledger by country ID and type ID."""
    ledger = load_ledger(spark, data_dir)
    return turnover.with_names(
        pricing.aggregate_by_country_type(ledger), ledger
    ).select(
        "id_country",
        "id_type_oper",
        "name_country",
        "name_oper",
        "n_operations",
        *MEASURES,
    )


def period_turnover(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Roll up the stored daily summary into weekly and monthly totals by country and type."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh_summary(warehouse, ledger, as_of)
    return trends.period_turnover(warehouse.table(SUMMARY).read(), ledger)


def turnover_trend(
    spark: SparkSession, data_dir: str, as_of: date = TODAY, days: int = 30
) -> DataFrame:
    """Compute daily turnover per country for the given number of days before ``as_of``.

    Includes the day-over-day change and rolling sums.
    """
    ledger = load_ledger(spark, data_dir)
    start_date = as_of - days * DAY
    end_date = as_of - DAY
    return trends.turnover_trend(
        build_daily_summary(ledger), ledger.countries, start_date, end_date
    )


def rate_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare turnover at the latest and historical exchange rates, by currency and day."""
    rate_updates = read_table(spark, data_dir, "rate_updates")
    return revaluation.revalue_turnover(load_ledger(spark, data_dir), rate_updates)


def user_report(
    spark: SparkSession, data_dir: str, id_user: int = USER_ID, period: Period = PERIOD
) -> DataFrame:
    """Aggregate a user's measures by type in the account and base currencies, with a total."""
    return statements.user_report(load_ledger(spark, data_dir), id_user, period)


def user_report_export(
    spark: SparkSession,
    data_dir: str,
    id_user: int = USER_ID,
    period: Period = PERIOD,
    folder: str = "",
) -> DataFrame:
    """Export a user's report to CSV and return its header and data rows as strings."""
    report = user_report(spark, data_dir, id_user, period)
    return export.export_report(
        report, export.STATEMENT_HEADERS, _resolve_export_folder(spark, folder)
    )


def user_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a statement for each user and calendar month."""
    return statements.monthly_statements(load_ledger(spark, data_dir))


def requested_user_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a statement for the user and period in each queued request."""
    requests = read_table(spark, data_dir, "statement_requests")
    return statements.build_requested_statements(load_ledger(spark, data_dir), requests)


def popular_operations(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Rank operation types by frequency within a period."""
    operation_types = read_table(spark, data_dir, "type_opers")
    return popularity.popular_operations(
        read_operations(spark, data_dir), operation_types, period
    )


def popular_operations_export(
    spark: SparkSession, data_dir: str, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Export the popularity ranking to CSV and return its header and data rows as strings."""
    report = popular_operations(spark, data_dir, period)
    return export.export_report(
        report, export.POPULARITY_HEADERS, _resolve_export_folder(spark, folder)
    )


def popular_operations_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank operation types by frequency within each requested period."""
    return popularity.popular_operations_by_period(
        read_operations(spark, data_dir),
        read_table(spark, data_dir, "type_opers"),
        PeriodSet(read_table(spark, data_dir, "report_periods")),
    )


def popularity_by_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank operation types by frequency per country and day, with the previous day's rank."""
    return popularity.popularity_by_country_day(load_ledger(spark, data_dir))


def warehouse_reports(
    spark: SparkSession,
    data_dir: str,
    id_user: int = USER_ID,
    period: Period = PERIOD,
    as_of: date = TODAY,
    folder: str = "",
) -> DataFrame:
    """Initialize a warehouse, export all three reports, and return their primary metrics."""
    warehouse, folder = Warehouse.scratch(spark), _resolve_export_folder(spark, folder)
    install_ledger(
        warehouse,
        {name: read_validated(spark, data_dir, name) for name in LEDGER_TABLES},
    )
    refresh_summary(warehouse, open_ledger(warehouse), as_of)
    overviews = (
        export_stored_report(
            warehouse, report, period, id_user, f"{folder}/{report}"
        ).selectExpr(
            f"'{report}' AS report",
            "row_no",
            "name_oper",
            f"CAST(IF(row_no > 0, {metric_col}, NULL) AS {REPORT_DECIMAL_TYPE}) AS figure",
        )
        for report, metric_col in PRIMARY_METRICS.items()
    )
    return reduce(DataFrame.union, overviews)


def currency_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum turnover and commission per currency, including amounts with no exchange rate."""
    return accounts.currency_turnover(load_ledger(spark, data_dir))


def top_users_by_country(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top users by turnover in each country."""
    return accounts.top_users_by_country(load_ledger(spark, data_dir), places)


def user_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily debits, credits and running balance in its own currency."""
    return accounts.daily_balances(read_operations(spark, data_dir))


def repeated_operations(
    spark: SparkSession, data_dir: str, seconds: int = 60
) -> DataFrame:
    """Find likely duplicate submissions: matching operations at most ``seconds`` apart."""
    operations = read_operations(spark, data_dir)
    return accounts.find_repeated_operations(operations, timedelta(seconds=seconds))


def _resolve_export_folder(spark: SparkSession, folder: str) -> str:
    return folder or scratch_path(spark, "export")
