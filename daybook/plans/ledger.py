"""Plans that load the ledger and incrementally update its operations and users."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.money import REPORT_DECIMAL_TYPE
from daybook.operators import changes, validation
from daybook.operators.arrival import ArrivalClock
from daybook.reports.audits import profile_columns
from daybook.schemas import LEDGER_TABLES
from daybook.sources.csv_files import write_csv
from daybook.sources.files import (
    load_ledger,
    read_validated,
    read_operations,
    read_table,
)
from daybook.sources.scratch import scratch_path, stage, staging_scope
from daybook.sources.warehouse import Warehouse
from daybook.upkeep.dimensions import merge_user_updates
from daybook.upkeep.ledger import (
    import_csv,
    ingest_requests,
    install_ledger,
    pull_operations,
    quarantine_requests,
    overwrite_source_table,
)
from daybook.upkeep.per_user import compact_changes
from daybook.upkeep.tables import REJECTED_REQUESTS, SOURCE_TABLES, USERS

INCREMENTAL_LOAD_DAYS = (date(2019, 5, 20), date(2019, 6, 1))

INSERTED_COLUMNS = (
    "id_operation",
    "request_id",
    "dt",
    "id_user",
    "id_type_oper",
    "move",
    "amount_oper",
)


def ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the five ledger tables against their declared schemas and profile every column."""
    return profile_columns(
        {name: read_validated(spark, data_dir, name) for name in LEDGER_TABLES}
    )


def ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five ledger tables, enforcing column constraints and referential integrity."""
    sources = {name: read_validated(spark, data_dir, name) for name in LEDGER_TABLES}
    return install_ledger(Warehouse.scratch(spark), sources)


def ledger_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six source tables to CSV, import them into a warehouse and profile the result."""
    warehouse = Warehouse.scratch(spark)
    export_dir = scratch_path(spark, "csv")
    imported_tables = {}
    for name in SOURCE_TABLES:
        write_csv(read_table(spark, data_dir, name), f"{export_dir}/{name}")
        imported_tables[name] = import_csv(warehouse, name, f"{export_dir}/{name}")
    return profile_columns(imported_tables)


def ledger_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the operations by day and user, and return daily control totals of the written rows."""
    written = pull_operations(
        Warehouse.scratch(spark), read_operations(spark, data_dir)
    )
    return written.groupBy("op_date").agg(
        F.expr("count(*) AS n_operations"),
        F.expr("count(DISTINCT id_user) AS n_users"),
        F.expr("min(dt) AS first_dt"),
        F.expr("max(dt) AS last_dt"),
        F.expr(f"CAST(sum(amount_oper) AS {REPORT_DECIMAL_TYPE}) AS amount_sum"),
    )


def ledger_incremental_append(
    spark: SparkSession,
    data_dir: str,
    pull_days: Sequence[date] = INCREMENTAL_LOAD_DAYS,
) -> DataFrame:
    """Load new operations as of the start of each given day, then the rest; summarize each load."""
    warehouse = Warehouse.scratch(spark)
    operations = read_operations(spark, data_dir)
    clock = ArrivalClock.of(operations)
    snapshots = [
        *(operations.where(clock.arrived_before(day)) for day in pull_days),
        operations,
    ]
    increments = [
        pull_operations(warehouse, snapshot).withColumn("pull_no", F.lit(pull_no))
        for pull_no, snapshot in enumerate(snapshots, start=1)
    ]
    return (
        reduce(DataFrame.union, increments)
        .groupBy("pull_no", "op_date")
        .agg(
            F.expr("count(*) AS n_operations"),
            F.expr("min(id_operation) AS first_id"),
            F.expr("max(id_operation) AS last_id"),
        )
    )


def ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's valid requests into the stored ledger with new operation ids."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    pull_operations(warehouse, ledger.operations)
    feed = read_table(spark, data_dir, "operation_feed")
    inserted = ingest_requests(warehouse, feed, ledger.users, ledger.type_opers)
    return inserted.select(*INSERTED_COLUMNS)


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid requests and return them with their rejection reasons and raw values."""
    warehouse = Warehouse.scratch(spark)
    feed, users, type_opers = (
        read_table(spark, data_dir, name)
        for name in ("operation_feed", "users", "type_opers")
    )
    with staging_scope(spark):
        validated = validation.validate_requests(feed, users, type_opers)
        quarantine_requests(warehouse, stage(validation.filter_rejected(validated)))
    quarantined = warehouse.table(REJECTED_REQUESTS).read()
    return quarantined.select("request_id", "reasons", "n_copies", "dt", "amount_oper")


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert currency and country changes into the users table."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    overwrite_source_table(warehouse, "users", ledger.users)
    updates = read_table(spark, data_dir, "user_updates")
    merge_user_updates(warehouse, updates, ledger.currencies, ledger.countries)
    users_table = warehouse.table(USERS)
    compact_changes(users_table)
    return changes.with_merge_outcome(
        ledger.users, users_table.read(), "id_user", changes.USER_ATTRIBUTE_COLUMNS
    )


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each user's currency and country."""
    ledger = load_ledger(spark, data_dir)
    updates = read_table(spark, data_dir, "user_updates")
    valid_updates = changes.get_valid_user_updates(
        updates, ledger.currencies, ledger.countries
    )
    return changes.build_user_history(ledger.users, valid_updates)
