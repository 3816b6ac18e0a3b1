"""Streaming plans that replay a full input table through a job in several micro-batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.money import BASE_MEASURES, MEASURES, truncate_amount
from daybook.operators.consolidation import SUMMARY_KEY
from daybook.plans.defaults import NUM_BATCHES, TODAY
from daybook.plans.ledger import INSERTED_COLUMNS
from daybook.reports.retention import summarize_log_partitions
from daybook.sources.files import load_ledger
from daybook.sources.warehouse import Warehouse
from daybook.streaming import ingestion, summaries
from daybook.streaming.replay import Replay, replay_table
from daybook.upkeep import tables
from daybook.upkeep.ledger import pull_operations, overwrite_source_table
from daybook.upkeep.per_user import read_per_user
from daybook.upkeep.summary import refresh_summary

STREAM_STARTED_ON = date(2019, 6, 1)


def stream_daily_consolidation(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Build the daily summary from a stream, writing each day once when it closes."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = summaries.close_days(warehouse, ledger)
    replay_table(spark, data_dir, "operations", job, batches, in_order=True)
    return warehouse.table(tables.SUMMARY).read().select(*SUMMARY_KEY, *MEASURES)


def stream_daily_upsert(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Upsert a live daily summary from a stream, including today's and backdated operations."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = summaries.keep_live_summary(warehouse, ledger)
    replay_table(spark, data_dir, "operations", job, batches)
    return warehouse.table(tables.LIVE_SUMMARY).read().select(*SUMMARY_KEY, *MEASURES)


def stream_turnover_report(
    spark: SparkSession, data_dir: str, as_of: date = TODAY, batches: int = NUM_BATCHES
) -> DataFrame:
    """Report the month's turnover by country and type from stored closed days and today's stream."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh_summary(warehouse, ledger, as_of)
    job = summaries.publish_live_report(
        warehouse, ledger, as_of.replace(day=1), live_from=as_of
    )
    replay_table(spark, data_dir, "operations", job, batches)
    return warehouse.table(tables.LIVE_REPORT).read()


def stream_user_totals(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Maintain each user's lifetime totals from a stream, in the account and base currencies."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = summaries.keep_user_totals(warehouse, ledger)
    replay_table(spark, data_dir, "operations", job, batches)
    totals = read_per_user(warehouse.table(tables.USER_TOTALS))
    return totals.withColumns(
        {name: truncate_amount(name) for name in MEASURES + BASE_MEASURES}
    )


def stream_popular_operations(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Maintain an hourly ranking of operation types from a stream."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = summaries.rank_hours(warehouse, ledger)
    replay_table(spark, data_dir, "operations", job, batches)
    return warehouse.table(tables.HOURLY_POPULARITY).read().drop("op_date")


def stream_ledger_ingest(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Insert a stream of operation requests into the stored ledger, each exactly once."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    pull_operations(warehouse, ledger.operations)
    operations_table = warehouse.table(tables.OPERATIONS)
    baseline_batch = operations_table.last_batch()
    job = ingestion.insert_requests(warehouse, ledger)
    replay_table(spark, data_dir, "operation_feed", job, batches, in_order=True)
    return operations_table.read(after_batch=baseline_batch).select(*INSERTED_COLUMNS)


def stream_users_upsert(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Upsert a change stream into the users table, recording the update that produced each row."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    overwrite_source_table(warehouse, "users", ledger.users)
    job = ingestion.apply_user_updates(warehouse, ledger)
    replay_table(spark, data_dir, "user_updates", job, batches)
    return read_per_user(warehouse.table(tables.USERS))


def stream_log_retention(
    spark: SparkSession,
    data_dir: str,
    started_on: date = STREAM_STARTED_ON,
    as_of: date = TODAY,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Ingest a log stream into daily partitions, enforcing retention across a multi-day outage."""
    warehouse = Warehouse.scratch(spark)
    replay = Replay(spark, data_dir, tables.LOG.name)
    input_batches = replay.by_file(batches)
    replay.send(
        input_batches[:-1],
        ingestion.ingest_log_stream(warehouse, today=lambda: started_on),
    )
    replay.send(
        input_batches[-1:], ingestion.ingest_log_stream(warehouse, today=lambda: as_of)
    )
    partition_stats = summarize_log_partitions(warehouse.table(tables.LOG).read())
    return partition_stats.select("log_date", "n_rows", "n_users", "payload_bytes")
