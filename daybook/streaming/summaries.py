"""Aggregates and rankings updated incrementally from a stream of operations.

Each function returns a batch handler for ``start_stream``. The ``ledger`` supplies the static
dimension tables; its own operations are not read.
"""

from datetime import date

from pyspark.sql import DataFrame

from daybook.functions import money
from daybook.functions.calendar import DAY, is_in_day_range, hour_start
from daybook.functions.money import MEASURES
from daybook.model import Ledger, with_day
from daybook.operators.arrival import ArrivalClock
from daybook.operators.consolidation import SUMMARY_KEY, build_daily_summary
from daybook.operators.pricing import (
    aggregate_by_country_type,
    sum_measures,
    aggregate_by_user,
)
from daybook.reports.popularity import count_by_type, rank_types
from daybook.reports.turnover import roll_up
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import SourceBatch, Warehouse
from daybook.streaming.runner import BatchHandler
from daybook.upkeep import tables
from daybook.upkeep.per_user import merge_per_user
from daybook.upkeep.summary import horizon, stored_on


def close_days(
    warehouse: Warehouse, ledger: Ledger, grace_days: int = 0
) -> BatchHandler:
    """Write each day to the daily summary once, when it closes.

    A day closes when an operation dated more than ``grace_days`` after it arrives. Late data for a
    closed day is dropped. Batches must arrive in id order. Partial aggregates for open days are
    kept in a separate state table.
    """
    summary = warehouse.table(tables.SUMMARY)
    state_table = warehouse.table(tables.OPEN_DAYS)

    def process_batch(operations: DataFrame, source_batch: SourceBatch) -> None:
        if state_table.has_taken(source_batch):
            return
        batch_ledger = ledger.using(operations=operations)
        last_seen_day = state_table.mark("today")
        clock = ArrivalClock.of(
            batch_ledger.operations, last_seen_day and date.fromisoformat(last_seen_day)
        )
        if (today := clock.latest_day) is None:
            return
        first_open_day = today - grace_days * DAY
        new_df = build_daily_summary(batch_ledger.where(~clock.is_late(grace_days)))
        totals_df = materialize(
            sum_measures(state_table.read().unionByName(new_df), SUMMARY_KEY)
        )
        # Write the summary first: the batch can be recomputed until the state table commits.
        if clock.changes:
            closed_df = totals_df.where(
                is_in_day_range("report_date", horizon(summary), first_open_day)
            )
            summary.write(stored_on(closed_df, today))
        open_df = totals_df.where(is_in_day_range("report_date", first_open_day))
        state_table.overwrite(open_df, marks={"today": str(today)}, once=source_batch)

    return process_batch


def keep_live_summary(warehouse: Warehouse, ledger: Ledger) -> BatchHandler:
    """Maintain a daily summary that includes the current day and all late-arriving operations."""
    summary = warehouse.table(tables.LIVE_SUMMARY)

    def merge_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return sum_measures(existing_df.unionByName(new_df), SUMMARY_KEY)

    def process_batch(operations: DataFrame, source_batch: SourceBatch) -> None:
        summary.merge(
            build_daily_summary(ledger.using(operations=operations)),
            merge_totals,
            once=source_batch,
        )

    return process_batch


def publish_live_report(
    warehouse: Warehouse, ledger: Ledger, first_day: date, live_from: date
) -> BatchHandler:
    """After every batch, publish the cumulative report by country and type since ``first_day``.

    Days before ``live_from`` come from the daily summary, and the rest from the stream.
    """
    summary, stream_totals, report = map(
        warehouse.table, (tables.SUMMARY, tables.STREAMED_SUMS, tables.LIVE_REPORT)
    )
    group_keys = ["id_country", "id_type_oper"]

    def process_batch(operations: DataFrame, source_batch: SourceBatch) -> None:
        is_live = is_in_day_range("op_date", max(first_day, live_from))
        new_df = aggregate_by_country_type(
            ledger.using(operations=operations).where(is_live)
        )
        combined_df = stream_totals.read().unionByName(
            new_df.select(*group_keys, *MEASURES)
        )
        stream_totals.overwrite(
            sum_measures(combined_df, group_keys), once=source_batch
        )
        closed_df = summary.read().where(
            is_in_day_range("report_date", first_day, live_from)
        )
        totals_df = stream_totals.read().unionByName(
            closed_df.select(*group_keys, *MEASURES)
        )
        report.overwrite(roll_up(totals_df, ledger), once=source_batch)

    return process_batch


def keep_user_totals(warehouse: Warehouse, ledger: Ledger) -> BatchHandler:
    """Maintain exact lifetime totals per user, in the user's currency and the base currency."""
    totals = warehouse.table(tables.USER_TOTALS)

    def process_batch(operations: DataFrame, source_batch: SourceBatch) -> None:
        merge_per_user(
            totals,
            aggregate_by_user(ledger.using(operations=operations)),
            once=source_batch,
        )

    return process_batch


def rank_hours(warehouse: Warehouse, ledger: Ledger) -> BatchHandler:
    """Maintain a ranking of operation types per clock hour, including late-arriving operations."""
    ranking = warehouse.table(tables.HOURLY_POPULARITY)
    hour_keys = ["op_date", "hour_start"]

    def merge_and_rank(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        counts_df = existing_df.select(*new_df.columns).union(new_df)
        counts_df = counts_df.groupBy(*hour_keys, "id_type_oper").agg(
            *money.sums(["n_operations"])
        )
        return rank_types(counts_df, ledger.type_opers, hour_keys)

    def process_batch(operations: DataFrame, source_batch: SourceBatch) -> None:
        hourly_df = with_day(operations, "op_date").withColumn(
            "hour_start", hour_start("dt")
        )
        ranking.merge(
            count_by_type(hourly_df, hour_keys), merge_and_rank, once=source_batch
        )

    return process_batch
