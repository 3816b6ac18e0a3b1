"""Entry point for the scheduled daily maintenance job."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.model import Ledger
from daybook.reports.retention import RETENTION_DAYS, RetentionPolicy, rotation_totals
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import Warehouse
from daybook.upkeep.compaction import merge_batches
from daybook.upkeep.log import rotate_log
from daybook.upkeep.summary import refresh_summary
from daybook.upkeep.tables import APPENDED_TABLES, SUMMARY, open_ledger


def run_maintenance(
    warehouse: Warehouse,
    as_of: date | None = None,
    retention_days: int = RETENTION_DAYS,
    ledger: Ledger | None = None,
) -> DataFrame:
    """Refresh the summary, rotate the log and compact appended batches.

    ``as_of`` defaults to today and ``ledger`` to the warehouse's ledger. All state is kept in the
    tables, so runs can safely be skipped, retried or interrupted. Returns one row of metrics on
    the changes made and the current table contents.
    """
    as_of = as_of or date.today()
    summary = warehouse.table(SUMMARY)
    previous_batch = summary.last_batch()
    refresh_summary(warehouse, ledger or open_ledger(warehouse), as_of)
    rotation_df = rotate_log(warehouse, RetentionPolicy(as_of, retention_days)).agg(
        *rotation_totals()
    )
    for spec in filter(warehouse.holds, APPENDED_TABLES):
        merge_batches(warehouse.table(spec), before=as_of)

    added_df = summary.read(after_batch=previous_batch).selectExpr("true AS is_added")
    metrics_df = (
        summary.read()
        .select("report_date", "turnover")
        .unionByName(added_df, allowMissingColumns=True)
        .unionByName(rotation_df, allowMissingColumns=True)
    )
    return materialize(
        metrics_df.agg(
            F.lit(as_of).alias("as_of"),
            F.expr("count(is_added) AS n_summary_added"),
            F.expr("max(n_dropped) AS n_log_dropped"),
            F.expr("count(report_date) AS n_summary_rows"),
            F.expr("max(report_date) AS last_stored_day"),
            F.expr("sum(turnover) AS stored_turnover"),
            F.expr("max(n_kept) AS n_log_rows"),
        )
    )
