"""Daily distinct-user sketches, retained after their source rows are deleted.

Each row is processed once and merged into the sketch for its event date, however late it arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.analytics.sketches import (
    build_country_sketches,
    merge_digests,
    build_user_sketches,
)
from daybook.model import Ledger
from daybook.sources.warehouse import Warehouse
from daybook.upkeep.tables import ACTION_USER_DIGESTS, COUNTRY_USER_DIGESTS, LOG


def update_operation_digests(warehouse: Warehouse, ledger: Ledger) -> None:
    """Merge operations above the id high-water mark into the sketches per day and country."""
    table = warehouse.table(COUNTRY_USER_DIGESTS)
    based_on = table.last_batch()
    last_id = table.mark("last_id")
    unprocessed = (
        ledger if last_id is None else ledger.where(f"id_operation > {last_id}")
    )
    if (
        max_id := unprocessed.operations.agg(F.max("id_operation")).first()[0]
    ) is not None:
        sketches_df = build_country_sketches(
            unprocessed.where(f"id_operation <= {max_id}"), "op_date"
        )
        sketches_df = sketches_df.withColumnRenamed("op_date", "report_date")
        table.merge(
            sketches_df, merge_digests, marks={"last_id": max_id}, based_on=based_on
        )


def append_log_user_digests(warehouse: Warehouse, new_df: DataFrame, **options) -> None:
    """Merge previously unprocessed log rows into the sketches per day and action.

    Accepts the same options as ``Table.write``; pass ``once`` to make retries idempotent.
    """
    sketches_df = build_user_sketches(
        new_df.where("id_user IS NOT NULL"), ["log_date", "id_action"]
    )
    warehouse.table(ACTION_USER_DIGESTS).merge(sketches_df, merge_digests, **options)


def refresh_log_user_digests(warehouse: Warehouse) -> None:
    """Merge log rows added since the last refresh into the sketches. Call before each rotation."""
    log = warehouse.table(LOG)
    table = warehouse.table(ACTION_USER_DIGESTS)
    based_on = table.last_batch()
    last_log_batch = log.last_batch()
    new_df = log.with_batches(table.mark("log_batch") or 0).where(
        f"added_in <= {last_log_batch}"
    )
    append_log_user_digests(
        warehouse, new_df, marks={"log_batch": last_log_batch}, based_on=based_on
    )
