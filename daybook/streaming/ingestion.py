"""Streaming ingestion into source tables. Each function returns a handler for ``start_stream``."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from daybook.model import Ledger, with_day
from daybook.reports.retention import RETENTION_DAYS, RetentionPolicy
from daybook.sources.warehouse import SourceBatch, Warehouse
from daybook.streaming.runner import BatchHandler
from daybook.upkeep.dimensions import merge_user_updates
from daybook.upkeep.ledger import ingest_requests
from daybook.upkeep.log import drop_expired_partitions
from daybook.upkeep.tables import LOG


def insert_requests(warehouse: Warehouse, ledger: Ledger) -> BatchHandler:
    """Insert valid requests into the ledger, deduplicating them with no time limit."""

    def process_batch(requests: DataFrame, source_batch: SourceBatch) -> None:
        ingest_requests(
            warehouse, requests, ledger.users, ledger.type_opers, source_batch
        )

    return process_batch


def apply_user_updates(warehouse: Warehouse, ledger: Ledger) -> BatchHandler:
    """Upsert into the users table, handling out-of-order and duplicate updates."""

    def process_batch(updates: DataFrame, source_batch: SourceBatch) -> None:
        merge_user_updates(
            warehouse, updates, ledger.currencies, ledger.countries, source_batch
        )

    return process_batch


def ingest_log_stream(
    warehouse: Warehouse,
    today: Callable[[], date] = date.today,
    retention_days: int = RETENTION_DAYS,
) -> BatchHandler:
    """Append unexpired rows from a log stream and drop expired partitions as ``today`` advances."""
    log = warehouse.table(LOG)

    def process_batch(df: DataFrame, source_batch: SourceBatch) -> None:
        retention = RetentionPolicy(today(), retention_days)
        marks = {"kept_from": str(retention.first_day)}
        if log.mark("kept_from") != marks["kept_from"]:
            drop_expired_partitions(warehouse, retention)
        log.write(
            retention.retained(with_day(df, "log_date")), marks=marks, once=source_batch
        )

    return process_batch
