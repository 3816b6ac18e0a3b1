"""Migration of a legacy daily summary whose source operations are no longer available."""

from datetime import date

from pyspark.sql import DataFrame

from daybook.functions.money import MEASURES
from daybook.model import Ledger
from daybook.operators import validation
from daybook.operators.consolidation import SUMMARY_KEY
from daybook.sources.files import enforce_schema
from daybook.sources.scratch import stage, staging_scope
from daybook.sources.warehouse import SourceBatch, Warehouse
from daybook.upkeep.summary import refresh_summary
from daybook.upkeep.tables import REJECTED_SUMMARY_ROWS, SUMMARY

_MIGRATION_BATCH = SourceBatch("inherited summary", 0)


def migrate_legacy_summary(
    warehouse: Warehouse,
    legacy_df: DataFrame,
    ledger: Ledger,
    as_of: date | None = None,
) -> DataFrame:
    """Load ``legacy_df`` into the empty summary table, then append later days from the ledger.

    Rows are quarantined if their country or type is unknown, their day is not closed on ``as_of``,
    or a row with a higher ``row_id`` supersedes them. The remaining totals are loaded as is, since
    there is no source data to reconcile them against. The load is idempotent.

    Returns the summary with each row's ``origin``, ``inherited`` or ``computed``.
    """
    as_of = as_of or date.today()
    summary = warehouse.table(SUMMARY)
    base_batch = summary.last_batch()
    if not summary.has_taken(_MIGRATION_BATCH):
        if summary.partitions():
            raise ValueError(f"{summary.name} already holds days of its own")
        with staging_scope(warehouse.spark):
            typed_df = enforce_schema(legacy_df, "stored_summary")
            validated_df = stage(
                validation.validate_summary_rows(typed_df, ledger, as_of)
            )
            warehouse.table(REJECTED_SUMMARY_ROWS).overwrite(
                validation.filter_rejected(validated_df)
            )
            summary.write(
                validation.filter_valid(validated_df),
                once=_MIGRATION_BATCH,
                based_on=base_batch,
            )
    refresh_summary(warehouse, ledger, as_of)
    origin_expr = "IF(stored_on IS NULL, 'inherited', 'computed') AS origin"
    return summary.read().selectExpr(*SUMMARY_KEY, origin_expr, *MEASURES)
