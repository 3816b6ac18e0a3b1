"""Plans that build, refresh, repair and audit the daily summary."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.calendar import is_in_day_range
from daybook.functions.money import MEASURES
from daybook.model import Ledger, Period
from daybook.operators import arrival, changes, consolidation
from daybook.operators.consolidation import SUMMARY_KEY
from daybook.plans.defaults import LAST_REFRESH, PERIOD, TODAY
from daybook.reports import audits, turnover
from daybook.sources.files import (
    load_ledger,
    read_validated,
    read_operations,
    read_table,
)
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import Warehouse
from daybook.upkeep import summary
from daybook.upkeep.ledger import ingest_requests, pull_operations
from daybook.upkeep.tables import SUMMARY
from daybook.upkeep.takeover import migrate_legacy_summary

REFRESH_DAYS = (
    date(2019, 5, 20),
    date(2019, 5, 21),
    date(2019, 5, 21),
    date(2019, 5, 24),
    TODAY,
)
REBUILD_FROM = date(2019, 5, 28)


def daily_consolidation(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Backfill the summary with seven exact sums per closed day, country and operation type."""
    warehouse = Warehouse.scratch(spark)
    summary.refresh_summary(warehouse, load_ledger(spark, data_dir), as_of)
    return _read_stored_summary(warehouse)


def daily_consolidation_as_of(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Rebuild a lost summary using the rates and user attributes as of each day's close."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    user_updates = read_table(spark, data_dir, "user_updates")
    rate_updates = read_table(spark, data_dir, "rate_updates")
    summary.rebuild_point_in_time_summary(
        warehouse, ledger, user_updates, rate_updates, as_of
    )
    return _read_stored_summary(warehouse)


def incremental_refresh(
    spark: SparkSession, data_dir: str, run_days: Sequence[date] = REFRESH_DAYS
) -> DataFrame:
    """Refresh the summary on each run day, using only the operations that had arrived by then."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    clock = arrival.ArrivalClock.of(ledger.operations)
    for day in run_days:
        summary.refresh_summary(warehouse, ledger.where(clock.arrived_before(day)), day)
    return _read_stored_summary(warehouse, "stored_on")


def refresh_bounds(
    spark: SparkSession,
    data_dir: str,
    last_refresh: date = LAST_REFRESH,
    as_of: date = TODAY,
) -> DataFrame:
    """Dry-run a refresh and return the date range and operation count it would process."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    summary.refresh_summary(warehouse, ledger, last_refresh)
    return summary.filter_pending_operations(
        warehouse, ledger, as_of
    ).operations.selectExpr(
        "min(op_date) AS first_day",
        "max(op_date) AS last_day",
        "count(*) AS n_operations",
    )


def stored_days(
    spark: SparkSession, data_dir: str, period: Period = PERIOD, as_of: date = TODAY
) -> DataFrame:
    """Return the summary rows for a period's whole days, with current country and type names."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    summary.refresh_summary(warehouse, ledger, as_of)
    is_whole_day = period.on_whole_day(
        "report_date", summary.horizon(warehouse.table(SUMMARY))
    )
    return turnover.with_names(
        _read_stored_summary(warehouse).where(is_whole_day), ledger
    ).select(*SUMMARY_KEY, "name_country", "name_oper", *MEASURES)


def daily_rebuild(
    spark: SparkSession,
    data_dir: str,
    first_day: date = REBUILD_FROM,
    as_of: date = TODAY,
) -> DataFrame:
    """Rebuild the summary from ``first_day`` after user updates, leaving earlier days unchanged."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    summary.refresh_summary(warehouse, ledger, as_of)
    summary.rebuild_summary(
        warehouse, _with_updated_users(ledger, data_dir), first_day, as_of
    )
    return _read_stored_summary(warehouse)


def daily_upsert(spark: SparkSession, data_dir: str, as_of: date = TODAY) -> DataFrame:
    """Upsert corrections into a summary that is missing late-arriving operations."""
    warehouse = Warehouse.scratch(spark)
    on_time, corrections = consolidation.split_by_lateness(
        load_ledger(spark, data_dir), as_of
    )
    summary.append_closed_days(warehouse, on_time, as_of)
    outcomes = summary.upsert_summary(warehouse, corrections, as_of)
    merged = _read_stored_summary(warehouse).join(outcomes, SUMMARY_KEY, "left")
    return merged.selectExpr(
        *SUMMARY_KEY, "coalesce(outcome, 'kept') AS outcome", *MEASURES
    )


def ingest_and_rebuild(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Insert the feed's valid requests, then recompute only the affected closed days."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    pull_operations(warehouse, ledger.operations)
    summary.sync_summary_with_ledger(warehouse, ledger, as_of)
    turnover_before = materialize(_read_daily_turnover(warehouse, "turnover_before"))

    feed = read_table(spark, data_dir, "operation_feed")
    inserted = ingest_requests(warehouse, feed, ledger.users, ledger.type_opers)
    summary.sync_summary_with_ledger(warehouse, ledger, as_of)
    return (
        inserted.where(is_in_day_range("op_date", until=as_of))
        .groupBy(F.expr("op_date AS report_date"))
        .agg(F.expr("count(*) AS n_added"))
        .join(turnover_before, "report_date", "left")
        .join(_read_daily_turnover(warehouse, "turnover_after"), "report_date", "left")
        .fillna(0)
    )


def late_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operations that arrived after their day closed and are missed by refreshes."""
    return arrival.find_late_operations(read_operations(spark, data_dir))


def summary_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return the summary keys that have drifted due to late operations or user updates."""
    ledger = load_ledger(spark, data_dir)
    return consolidation.detect_summary_drift(
        ledger, _with_updated_users(ledger, data_dir).users, as_of
    )


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day of a legacy summary for duplicate keys, unknown ids and inconsistent sums."""
    legacy_summary = read_table(spark, data_dir, "stored_summary")
    return audits.audit_daily_summary(legacy_summary, load_ledger(spark, data_dir))


def summary_takeover(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Migrate a legacy summary, enforcing its primary and foreign keys, and bring it up to date."""
    legacy_summary = read_validated(spark, data_dir, "stored_summary")
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return migrate_legacy_summary(warehouse, legacy_summary, ledger, as_of)


def _read_stored_summary(warehouse: Warehouse, *extra_columns: str) -> DataFrame:
    return (
        warehouse.table(SUMMARY).read().select(*SUMMARY_KEY, *extra_columns, *MEASURES)
    )


def _read_daily_turnover(warehouse: Warehouse, alias: str) -> DataFrame:
    return (
        _read_stored_summary(warehouse)
        .groupBy("report_date")
        .agg(F.expr(f"sum(turnover) AS {alias}"))
    )


def _with_updated_users(ledger: Ledger, data_dir: str) -> Ledger:
    updates = read_table(ledger.users.sparkSession, data_dir, "user_updates")
    valid_updates = changes.get_valid_user_updates(
        updates, ledger.currencies, ledger.countries
    )
    return ledger.using(users=changes.upsert_users(ledger.users, valid_updates))
