"""Plans for writing, rotating and querying the action log."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.calendar import DAY, is_in_day_range, to_sql_literal
from daybook.model import Period
from daybook.plans.defaults import PERIOD, TODAY
from daybook.reports import activity, retention
from daybook.reports.retention import RETENTION_DAYS, RetentionPolicy
from daybook.schemas import SCHEMAS
from daybook.sources.files import load_ledger, read_log, read_operations, read_table
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import Warehouse
from daybook.upkeep.compaction import compact, file_inventory
from daybook.upkeep.log import (
    append_log,
    appending_log,
    digest_and_rotate,
    drop_expired_partitions,
    ingest_log,
    read_digest,
    rotate_log,
)
from daybook.upkeep.nightly import run_maintenance
from daybook.upkeep.tables import LOG

ROTATION_DAYS = (
    date(2019, 5, 26),
    date(2019, 5, 27),
    date(2019, 5, 30),
    date(2019, 5, 30),
    TODAY,
)
DIGEST_DAYS = (date(2019, 6, 1), TODAY)
MAINTENANCE_DAYS = (date(2019, 6, 1), date(2019, 6, 2), TODAY)


def log_partitioned_write(
    spark: SparkSession, data_dir: str, first_write: datetime = PERIOD.start
) -> DataFrame:
    """Create the date-partitioned log from rows before ``first_write``, then append the rest."""
    log = read_log(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    append_log(warehouse, log.where(f"dt < {to_sql_literal(first_write)}"))
    append_log(warehouse, log.where(f"dt >= {to_sql_literal(first_write)}"))
    return _read_stored_log(warehouse)


def log_retained(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TODAY,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Migrate the log to daily partitions, excluding rows expired under the retention policy."""
    warehouse = Warehouse.scratch(spark)
    append_log(
        warehouse, RetentionPolicy(as_of, keep_days).retained(read_log(spark, data_dir))
    )
    return _read_stored_log(warehouse)


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw log rows, rejecting those with invalid JSON payloads."""
    return ingest_log(Warehouse.scratch(spark), read_table(spark, data_dir, LOG.name))


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each log partition with its label, row count, time range and payload size."""
    return retention.summarize_log_partitions(read_log(spark, data_dir)).select(
        "log_date", "partition_label", "n_rows", "first_dt", "last_dt", "payload_bytes"
    )


def retention_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TODAY,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Dry-run a log rotation and return the planned action for each daily partition."""
    return retention.build_retention_plan(
        read_log(spark, data_dir), RetentionPolicy(as_of, keep_days)
    )


def retention_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TODAY,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Dry-run a log rotation and summarize the partitions by action: drop, keep or missing."""
    return retention.summarize_plan(retention_plan(spark, data_dir, as_of, keep_days))


def log_rotation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TODAY,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write the log, drop expired partitions, and report which were dropped, kept or missing."""
    warehouse = Warehouse.scratch(spark)
    append_log(warehouse, read_log(spark, data_dir))
    return rotate_log(warehouse, RetentionPolicy(as_of, keep_days))


def log_rotation_catch_up(
    spark: SparkSession, data_dir: str, run_days: Sequence[date] = ROTATION_DAYS
) -> DataFrame:
    """Append new rows through each run date and rotate the log, returning one row per run."""
    log = read_log(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    runs, start_date = [], None
    for run_no, run_date in enumerate(sorted(run_days), start=1):
        append_log(
            warehouse,
            log.where(is_in_day_range("log_date", start_date, run_date + DAY)),
        )
        start_date = run_date + DAY
        plan = rotate_log(warehouse, RetentionPolicy(run_date))
        runs.append(
            plan.selectExpr(
                f"{run_no} AS run_no", f"{to_sql_literal(run_date)} AS run_date", "*"
            )
        )
    return (
        reduce(DataFrame.union, runs)
        .groupBy("run_no", "run_date")
        .agg(*retention.rotation_totals())
        .selectExpr(
            "run_no",
            "run_date",
            "n_dropped + n_kept - lag(n_kept, 1, 0) OVER (ORDER BY run_no) AS n_appended",
            "dropped_days",
            "n_dropped",
            "n_kept",
        )
    )


def log_rotation_during_append(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Rotate the log during and after an append, returning daily row counts at each step."""
    log = read_log(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(LOG)

    def count_rows_by_day(alias: str) -> DataFrame:
        return materialize(
            table.read().groupBy("log_date").agg(F.count("*").alias(alias))
        )

    append_log(warehouse, log.where("minute(dt) % 2 = 0"))
    before = count_rows_by_day("n_before")
    with appending_log(warehouse, log.where("minute(dt) % 2 = 1")):
        drop_expired_partitions(warehouse, RetentionPolicy(as_of))
    between = count_rows_by_day("n_between")
    drop_expired_partitions(warehouse, RetentionPolicy(as_of))
    after = retention.summarize_log_partitions(table.read())

    daily_stats = log.select("log_date").distinct()
    for counts in (
        before,
        between,
        after.selectExpr("log_date", "n_rows n_after", "payload_bytes"),
    ):
        daily_stats = daily_stats.join(counts, "log_date", "left")
    return daily_stats.fillna(0)


def log_digest_before_drop(
    spark: SparkSession, data_dir: str, run_days: Sequence[date] = DIGEST_DAYS
) -> DataFrame:
    """Rotate the log on each run date, saving counts of deleted rows by action and result."""
    warehouse = Warehouse.scratch(spark)
    append_log(warehouse, read_log(spark, data_dir))
    for run_date in run_days:
        digest_and_rotate(warehouse, RetentionPolicy(run_date))
    return read_digest(warehouse)


def log_compaction(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Write the log as hourly files, then compact the partitions dated before ``as_of``."""
    table = Warehouse.scratch(spark).table(LOG)
    table.write(_repartition_by_hour(read_log(spark, data_dir)), laid_out=True)
    files_before = materialize(
        file_inventory(table).selectExpr("log_date", "n_files AS files_before")
    )
    compact(table, before=as_of)
    files_after = file_inventory(table).selectExpr("log_date", "n_files AS files_after")
    compacted_log = table.read()
    row_counts = (
        compacted_log.groupBy(*compacted_log.columns)
        .count()
        .groupBy("log_date")
        .agg(F.expr("sum(count) AS n_rows"), F.expr("count(*) AS n_distinct_rows"))
    )
    return row_counts.join(files_before, "log_date").join(files_after, "log_date")


def scheduled_upkeep(
    spark: SparkSession, data_dir: str, run_days: Sequence[date] = MAINTENANCE_DAYS
) -> DataFrame:
    """Refresh the summary and rotate the log on each run date, returning one row per run."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    append_log(warehouse, read_log(spark, data_dir))
    return reduce(
        DataFrame.union,
        [run_maintenance(warehouse, run_date, ledger=ledger) for run_date in run_days],
    )


def log_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level payload keys and value types, with first-seen and last-seen times."""
    return activity.profile_payload_keys(read_log(spark, data_dir))


def log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the log by user and count the operations in each session."""
    return activity.sessionize_log(
        read_log(spark, data_dir), read_operations(spark, data_dir)
    )


def operation_last_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each operation to its user's latest check within the lookback window, if any."""
    operations = read_operations(spark, data_dir).select(
        "id_operation", "id_user", "dt"
    )
    return activity.with_last_check(operations, read_log(spark, data_dir))


def dormant_users(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return users with no operations in the period, along with their log activity."""
    users = read_table(spark, data_dir, "users")
    operations = read_operations(spark, data_dir)
    return activity.find_dormant_users(
        users, operations, read_log(spark, data_dir), period
    )


def _read_stored_log(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(LOG).read().select("log_date", *SCHEMAS[LOG.name].names)


def _repartition_by_hour(log: DataFrame) -> DataFrame:
    """Repartition so each task handles one hour of the day and writes one file per date."""
    partitions_per_hour = max(1, log.sparkSession.sparkContext.defaultParallelism // 24)
    partition_id = F.expr(
        f"hour(dt) * {partitions_per_hour} + spark_partition_id() % {partitions_per_hour}"
    )
    return log.withColumn("task", partition_id).repartitionById(
        24 * partitions_per_hour, "task"
    )
