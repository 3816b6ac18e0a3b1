"""Warehouse CLI commands. Each command returns a DataFrame that shows its result."""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame

from daybook.model import Period
from daybook.reports.audits import audit_daily_summary
from daybook.reports.popularity import popular_operations
from daybook.reports.retention import RETENTION_DAYS
from daybook.reports.statements import user_report
from daybook.reports.stored import ReportType, export_stored_report
from daybook.schemas import LEDGER_TABLES
from daybook.sources.files import (
    read_validated,
    read_with_column_map,
    read_operations,
    read_stream,
    read_table,
    table_path,
)
from daybook.sources.warehouse import SourceBatch, Warehouse
from daybook.streaming import ingestion, summaries
from daybook.streaming.runner import start_stream
from daybook.upkeep import compaction, dimensions, tables
from daybook.upkeep.ledger import ingest_requests, install_ledger, pull_operations
from daybook.upkeep.log import ingest_log
from daybook.upkeep.nightly import run_maintenance
from daybook.upkeep.per_user import read_per_user
from daybook.upkeep.summary import rebuild_summary, report_from_summary
from daybook.upkeep.tables import open_ledger
from daybook.upkeep.takeover import migrate_legacy_summary

StreamedTable = Literal[
    "operations",
    "users",
    "log_check_user",
    "daily_summary",
    "live_summary",
    "user_totals",
    "hourly_popularity",
]


def install(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Load the five ledger tables from the data directory, overwriting the stored tables."""
    sources = {
        name: read_validated(warehouse.spark, data_dir, name) for name in LEDGER_TABLES
    }
    return install_ledger(warehouse, sources)


def take_over(
    warehouse: Warehouse, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Migrate the legacy summary in the data directory, and extend it from the stored ledger."""
    legacy_summary = read_validated(warehouse.spark, data_dir, "stored_summary")
    return migrate_legacy_summary(
        warehouse, legacy_summary, open_ledger(warehouse), as_of
    )


def pull(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Incrementally load new operations from the data directory."""
    return pull_operations(warehouse, read_operations(warehouse.spark, data_dir))


def insert(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Insert the valid requests from the operation feed in the data directory."""
    ledger = open_ledger(warehouse)
    feed = read_table(warehouse.spark, data_dir, "operation_feed")
    return ingest_requests(warehouse, feed, ledger.users, ledger.type_opers)


def update_users(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Merge user updates from the data directory into the users table."""
    ledger = open_ledger(warehouse)
    updates = read_table(warehouse.spark, data_dir, "user_updates")
    dimensions.merge_user_updates(
        warehouse, updates, ledger.currencies, ledger.countries
    )
    return read_per_user(warehouse.table(tables.USERS))


def update_rates(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Merge rate updates from the data directory into the currencies table."""
    dimensions.merge_rate_updates(
        warehouse, read_table(warehouse.spark, data_dir, "rate_updates")
    )
    return warehouse.table(tables.CURRENCIES).read()


def change(
    warehouse: Warehouse, table: dimensions.Dimension, changes: str, delivery: int
) -> DataFrame:
    """Upsert countries, currencies or operation types from a Parquet file of changes."""
    updates = warehouse.spark.read.parquet(changes)
    return dimensions.merge_dimension(
        warehouse, table, updates, SourceBatch(f"change {table}", delivery)
    )


def load_log(
    warehouse: Warehouse,
    data_dir: str,
    delivery: int,
    columns: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Append a batch of log rows. Delivery numbers must increase; replaying the last is a no-op."""
    table_name = tables.LOG.name
    log_df = read_with_column_map(
        warehouse.spark, table_path(data_dir, table_name), table_name, dict(columns)
    )
    return ingest_log(warehouse, log_df, once=SourceBatch("load_log", delivery))


def upkeep(
    warehouse: Warehouse, as_of: date | None = None, keep_days: int = RETENTION_DAYS
) -> DataFrame:
    """Refresh the summary, rotate the log and compact appended batches. Schedule this daily."""
    return run_maintenance(warehouse, as_of, keep_days)


def rebuild(
    warehouse: Warehouse, first_day: date, as_of: date | None = None
) -> DataFrame:
    """Recompute the summary starting from the given day."""
    rebuild_summary(warehouse, open_ledger(warehouse), first_day, as_of)
    return warehouse.table(tables.SUMMARY).read()


def audit(warehouse: Warehouse) -> DataFrame:
    """Check each day of the stored summary for duplicate keys, unknown ids and incorrect totals."""
    return audit_daily_summary(
        warehouse.table(tables.SUMMARY).read(), open_ledger(warehouse)
    )


def compact(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Compact small files in the closed daily partitions of the operations and log tables."""
    inventories = []
    for spec in (tables.OPERATIONS, tables.LOG):
        compaction.compact(warehouse.table(spec), before=as_of or date.today())
        files = compaction.file_inventory(warehouse.table(spec)).toDF(
            "day", "n_files", "n_bytes"
        )
        inventories.append(files.selectExpr(f"'{spec.name}' AS table_name", "*"))
    return DataFrame.union(*inventories)


def report(warehouse: Warehouse, period: Period) -> DataFrame:
    """Build the report by country and type from the summary and the stored operations."""
    return report_from_summary(warehouse, open_ledger(warehouse), period)


def statement(warehouse: Warehouse, id_user: int, period: Period) -> DataFrame:
    """Build one user's statement from the stored operations."""
    return user_report(open_ledger(warehouse), id_user, period)


def ranking(warehouse: Warehouse, period: Period) -> DataFrame:
    """Rank operation types by popularity, using the stored operations."""
    ledger = open_ledger(warehouse)
    return popular_operations(ledger.operations, ledger.type_opers, period)


def export(
    warehouse: Warehouse,
    report: ReportType,
    period: Period,
    folder: str,
    id_user: int | None = None,
) -> DataFrame:
    """Export one of the three reports to a new directory as a CSV file with a header."""
    return export_stored_report(warehouse, report, period, id_user, folder)


def stream(
    warehouse: Warehouse,
    table: StreamedTable,
    inbox: str,
    checkpoint: str,
    interval: str = "",
) -> DataFrame:
    """Update a table from files arriving in the inbox directory, once or on a trigger interval."""
    source, spec, make_handler = {
        "operations": ("operation_feed", tables.OPERATIONS, ingestion.insert_requests),
        "users": ("user_updates", tables.USERS, ingestion.apply_user_updates),
        "log_check_user": (
            "log_check_user",
            tables.LOG,
            lambda wh, _: ingestion.ingest_log_stream(wh),
        ),
        "daily_summary": ("operations", tables.SUMMARY, summaries.close_days),
        "live_summary": (
            "operations",
            tables.LIVE_SUMMARY,
            summaries.keep_live_summary,
        ),
        "user_totals": ("operations", tables.USER_TOTALS, summaries.keep_user_totals),
        "hourly_popularity": (
            "operations",
            tables.HOURLY_POPULARITY,
            summaries.rank_hours,
        ),
    }[table]
    target, last_compaction_date = warehouse.table(spec), date.today()

    def process_batch(batch_df: DataFrame, source_batch: SourceBatch) -> None:
        nonlocal last_compaction_date
        # Reopen the ledger so that each micro-batch sees the latest rates and users.
        make_handler(warehouse, open_ledger(warehouse))(batch_df, source_batch)
        # Daily maintenance yields to a busy stream, so the stream compacts its own batches.
        if last_compaction_date != date.today():
            last_compaction_date = date.today()
            compaction.merge_batches(target, before=last_compaction_date)

    stream_df = read_stream(warehouse.spark, inbox, source)
    start_stream(stream_df, process_batch, checkpoint, interval).awaitTermination()
    return read_per_user(target)
