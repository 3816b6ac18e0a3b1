"""Merge changes into the user, currency, country and operation type dimension tables.

Each user and exchange rate records the update that last set it, so merging a duplicate or stale
update has no effect.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators import changes, validation
from daybook.operators.ordered import add_row_numbers
from daybook.schemas import PRIMARY_KEYS, SCHEMAS
from daybook.sources.files import enforce_schema
from daybook.sources.scratch import materialize, staging_scope
from daybook.sources.warehouse import SourceBatch, Warehouse
from daybook.upkeep.per_user import merge_per_user
from daybook.upkeep.tables import (
    CURRENCIES,
    REJECTED_CHANGES,
    REJECTED_USER_UPDATES,
    SOURCE_TABLES,
    USERS,
)

Dimension = Literal["countries", "currencies", "type_opers"]


def merge_user_updates(
    warehouse: Warehouse,
    updates: DataFrame,
    currencies: DataFrame,
    countries: DataFrame,
    once: SourceBatch | None = None,
) -> None:
    """Upsert ``updates`` into the users table and quarantine those with an invalid foreign key."""
    quarantine = warehouse.table(REJECTED_USER_UPDATES)
    with staging_scope(warehouse.spark):
        rejected_df = changes.get_rejected_user_updates(updates, currencies, countries)
        quarantine.write(
            rejected_df.join(quarantine.read(), "update_id", "anti"), once=once
        )

    valid_df = changes.get_valid_user_updates(updates, currencies, countries)
    merge_per_user(warehouse.table(USERS), changes.current_users(valid_df), once)


def merge_rate_updates(warehouse: Warehouse, rate_updates: DataFrame) -> None:
    """Update currencies to their latest rates. Existing daily summaries are not repriced."""
    currencies = warehouse.table(CURRENCIES)
    currencies.overwrite(changes.update_currency_rates(currencies.read(), rate_updates))


def merge_dimension(
    warehouse: Warehouse,
    name: Dimension,
    changes_df: DataFrame,
    once: SourceBatch | None = None,
) -> DataFrame:
    """Upsert rows into one of the three small dimension tables, without cascading to other tables.

    ``changes_df`` has the table's columns and a ``change_id`` that orders the changes. A change
    with a primary key updates that row's name and value, and the latest change wins. Changes
    without one are inserted with consecutive positive ids above the current maximum; pass ``once``
    to make retries idempotent. A change with an overlong name or an unknown id is quarantined.
    Reports show new names immediately, while existing daily summaries keep their rates and fees.

    Returns the merged table with each row's ``outcome``: ``inserted``, ``updated`` or ``kept``.
    """
    enforce_schema(changes_df, name)
    table = warehouse.table(SOURCE_TABLES[name])
    key = PRIMARY_KEYS[name]
    columns = SCHEMAS[name].names
    based_on = table.last_batch()
    existing_df = materialize(table.read())
    value_cols = columns[1:]
    with staging_scope(warehouse.spark):
        validated_df = validation.validate_changes(
            changes_df.select("change_id", *columns), name, existing_df
        )
        rejected_df = validation.to_quarantine_records(
            validation.filter_rejected(validated_df), name
        )
        warehouse.table(REJECTED_CHANGES).write(rejected_df, once=once)

        valid_df = validation.filter_valid(validated_df).distinct()
        first_id = max(existing_df.agg(F.max(key)).first()[0] or 0, 0) + 1
        inserts_df = add_row_numbers(
            valid_df.where(F.isnull(key)), ["change_id", *value_cols], key, first_id
        )
        latest_record = F.expr(
            f"max(struct(is_sent, change_id, {', '.join(value_cols)})) AS last"
        )
        merged_df = (
            valid_df.dropna(subset=key)
            .unionByName(inserts_df)
            .withColumn("is_sent", F.lit(True))
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy(key)
            .agg(
                latest_record,
                *(F.max(c).alias(c) for c in existing_df.drop(*columns).columns),
            )
        )
        table.overwrite(merged_df.select("*", "last.*"), once=once, based_on=based_on)
    return changes.with_merge_outcome(existing_df, table.read(), key, value_cols)
