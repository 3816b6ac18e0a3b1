"""Maintenance of the daily summary table.

The summary covers closed days only, without gaps. Stored days are not updated automatically: later
rate or user changes and late-arriving operations are only reflected after a rebuild or repair.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import DAY, is_in_day_range, is_in_days
from daybook.model import Ledger, Period
from daybook.operators.changes import get_valid_user_updates
from daybook.operators.consolidation import (
    SUMMARY_KEY,
    build_daily_summary,
    build_point_in_time_summary,
)
from daybook.reports.turnover import turnover_report
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import Table, Warehouse
from daybook.upkeep.tables import OPERATIONS, SUMMARY


def horizon(table: Table) -> date | None:
    """Return the day after the table's latest date partition, or None if the table is empty."""
    days = table.partitions()
    return min(days[-1], date.max - DAY) + DAY if days else None


def stored_on(df: DataFrame, run_date: date) -> DataFrame:
    """Add a ``stored_on`` column containing the run date."""
    return df.withColumn("stored_on", F.lit(run_date))


def filter_pending_operations(
    warehouse: Warehouse, ledger: Ledger, as_of: date
) -> Ledger:
    """Filter the ledger to the operations that a refresh on ``as_of`` would aggregate."""
    return ledger.where(
        is_in_day_range("op_date", horizon(warehouse.table(SUMMARY)), as_of)
    )


def append_closed_days(
    warehouse: Warehouse,
    summary_df: DataFrame,
    as_of: date,
    base_batch: int | None = None,
) -> None:
    """Append ``summary_df``, which must cover every day before ``as_of`` not yet stored."""
    marks = {"refreshed_on": str(as_of)}
    warehouse.table(SUMMARY).write(
        stored_on(summary_df, as_of), marks=marks, based_on=base_batch
    )


def refresh_summary(
    warehouse: Warehouse, ledger: Ledger, as_of: date | None = None
) -> None:
    """Append every day after the latest stored day and before ``as_of`` (default: today).

    The first run is a backfill, and later runs catch up on any missed days.
    """
    as_of = as_of or date.today()
    summary = warehouse.table(SUMMARY)
    base_batch = summary.last_batch()
    first_day = horizon(summary)
    if first_day is None or first_day < as_of:
        summary_df = build_daily_summary(
            ledger.where(is_in_day_range("op_date", first_day, as_of))
        )
        append_closed_days(warehouse, summary_df, as_of, base_batch)


def rebuild_summary(
    warehouse: Warehouse, ledger: Ledger, first_day: date, as_of: date | None = None
) -> None:
    """Recompute closed days from ``first_day`` onward, dropping partitions that end up empty."""
    as_of = as_of or date.today()
    summary = warehouse.table(SUMMARY)
    if (summary.mark("refreshed_on") or "") < str(first_day):
        refresh_summary(warehouse, ledger, min(first_day, as_of))
    summary_df = build_daily_summary(
        ledger.where(is_in_day_range("op_date", first_day, as_of))
    )
    stale_partitions = [day for day in summary.partitions() if first_day <= day < as_of]
    summary.write(stored_on(summary_df, as_of), replacing=stale_partitions)


def rebuild_point_in_time_summary(
    warehouse: Warehouse,
    ledger: Ledger,
    user_updates_df: DataFrame,
    rate_updates_df: DataFrame,
    as_of: date,
) -> None:
    """Overwrite the summary, pricing each day with the users and rates in effect at its close.

    ``ledger`` must contain the users and rates as they were before any of the updates.
    """
    summary_df = build_point_in_time_summary(
        ledger.where(is_in_day_range("op_date", until=as_of)),
        get_valid_user_updates(user_updates_df, ledger.currencies, ledger.countries),
        rate_updates_df,
    )
    warehouse.table(SUMMARY).overwrite(
        stored_on(summary_df, as_of), marks={"refreshed_on": str(as_of)}
    )


def sync_summary_with_ledger(
    warehouse: Warehouse, ledger: Ledger, as_of: date
) -> list[date]:
    """Append newly closed days and recompute days that received operations since the last sync.

    Operations are read from the warehouse, so only batches written since the last sync are scanned
    for new ids; the first call computes every closed day. ``ledger`` supplies the other tables.
    Returns the days computed.
    """
    summary = warehouse.table(SUMMARY)
    operations = warehouse.table(OPERATIONS)
    watermarks = {
        "ledger_batch": operations.last_batch(),
        "ledger_id": operations.mark("last_id"),
    }
    first_pending_day = horizon(summary) or date.min
    days = {day for day in operations.partitions() if first_pending_day <= day < as_of}

    new_ops_df = operations.read(after_batch=summary.mark("ledger_batch") or 0)
    if (last_id := summary.mark("ledger_id")) is not None:
        new_ops_df = new_ops_df.where(f"id_operation > {last_id}")
    days.update(
        operations.touched_by(
            new_ops_df.where(is_in_day_range("op_date", until=first_pending_day))
        )
    )
    if days:
        affected = ledger.using(operations=operations.read()).where(
            is_in_days("op_date", days)
        )
        summary.write(
            stored_on(build_daily_summary(affected), as_of),
            replacing=days,
            marks=watermarks,
        )
    return sorted(days)


def upsert_summary(
    warehouse: Warehouse, updates_df: DataFrame, as_of: date
) -> DataFrame:
    """Upsert ``updates_df`` into the summary by key, leaving all other rows unchanged.

    Raises ``ValueError`` for a day that no refresh has covered, because reports would treat that
    day and all earlier days as complete. Returns the upserted keys with their ``outcome``,
    ``replaced`` or ``inserted``.
    """
    summary = warehouse.table(SUMMARY)
    updates_df = materialize(updates_df)
    refreshed_on = date.fromisoformat(summary.mark("refreshed_on") or str(date.min))
    complete_before = max(refreshed_on, horizon(summary) or date.min)
    if not updates_df.where(is_in_day_range("report_date", complete_before)).isEmpty():
        raise ValueError(
            f"refresh the summary first: it is complete only before {complete_before}"
        )
    existing_df = summary.read().selectExpr(*SUMMARY_KEY, "'replaced' AS outcome")
    outcomes_df = materialize(
        updates_df.select(*SUMMARY_KEY)
        .join(existing_df, SUMMARY_KEY, "left")
        .fillna("inserted")
    )
    summary.merge(
        stored_on(updates_df, as_of),
        lambda target_df, source_df: target_df.join(
            source_df, SUMMARY_KEY, "anti"
        ).unionByName(source_df),
    )
    return outcomes_df


def report_from_summary(
    warehouse: Warehouse, ledger: Ledger, period: Period
) -> DataFrame:
    """Report turnover by country and type, reading full days from the summary where available."""
    summary = warehouse.table(SUMMARY)
    complete_before = horizon(summary)
    return turnover_report(ledger, period, summary.read(), complete_before)
