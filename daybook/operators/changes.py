"""Upserts, as-of joins and version history for changes to users and currency rates.

Conflicts are resolved by last-write-wins on ``changed_at``, with ``update_id`` as the tiebreaker.
A row that was never updated has neither and is superseded by any change. The latest version is
computed with ``max``, so it is unaffected by arrival order or duplicates, and partial aggregation
handles keys with any number of changes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.rules import failed_checks
from daybook.operators.joins import fits_broadcast, flag_unknown_keys, lookup
from daybook.operators.ordered import aggregate_preceding_rows
from daybook.operators.pricing import filter_known_keys
from daybook.session import shuffle_partitions

USER_ATTRIBUTE_COLUMNS = ("id_currency", "id_country")

# A hash join avoids sorting but cannot spill, so use it only up to this many versions per task.
_VERSIONS_PER_TASK = 1_000_000


def latest(
    changes: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return ``keys``, ``changed_at``, ``update_id`` and ``value_cols`` of each key's latest change."""
    latest_change = F.expr(
        f"max(struct(changed_at, update_id, {', '.join(value_cols)})) AS winner"
    )
    return changes.groupBy(*keys).agg(latest_change).select(*keys, "winner.*")


def get_valid_user_updates(
    updates: DataFrame, currencies: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the user updates that reference a known currency and a known country."""
    return filter_known_keys(
        filter_known_keys(updates, currencies, "id_currency"), countries, "id_country"
    )


def get_rejected_user_updates(
    updates: DataFrame, currencies: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the distinct user updates with an unknown currency or country, adding ``reasons``."""
    flagged = flag_unknown_keys(updates, currencies, "id_currency")
    flagged = flag_unknown_keys(flagged, countries, "id_country")
    reasons = failed_checks(
        {
            "currency": F.col("unknown_id_currency"),
            "country": F.col("unknown_id_country"),
        }
    )
    rejected = flagged.withColumn("reasons", reasons).where("reasons <> ''")
    return rejected.select(*updates.columns, "reasons").distinct()


def current_users(versions: DataFrame) -> DataFrame:
    """Return the latest version of each user."""
    return latest(versions, ["id_user"], USER_ATTRIBUTE_COLUMNS)


def upsert_users(users: DataFrame, valid_updates: DataFrame) -> DataFrame:
    """Merge the updates into ``users``, updating existing users and inserting new ones."""
    return current_users(users.unionByName(valid_updates, allowMissingColumns=True))


def update_currency_rates(currencies: DataFrame, rate_updates: DataFrame) -> DataFrame:
    """Apply the latest rates to ``currencies``. Updates can set null but cannot add a currency."""
    versions = currencies.unionByName(rate_updates, allowMissingColumns=True)
    rates = latest(versions, ["id_currency"], ["base_rate"])
    return currencies.select("id_currency", "name_currency").join(rates, "id_currency")


def with_merge_outcome(
    before: DataFrame, after: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Label each row of ``after`` with an ``outcome``: ``inserted``, ``updated`` or ``kept``."""
    values_sql = f"struct({', '.join(value_cols)})"
    return after.join(
        before.selectExpr(key, f"{values_sql} AS earlier"), key, "left"
    ).selectExpr(
        key,
        *value_cols,
        f"""CASE WHEN earlier IS NULL THEN 'inserted'
                 WHEN earlier = {values_sql} THEN 'kept'
                 ELSE 'updated' END AS outcome""",
    )


def join_as_of_day_end(
    df: DataFrame,
    day: str,
    table: DataFrame,
    updates: DataFrame,
    key: str,
    value_cols: Sequence[str],
    *,
    spread_by: str = "*",
    broadcast_bytes: int = -1,
) -> DataFrame:
    """Add the ``value_cols`` in effect for each row's ``key`` as of the end of ``day``.

    ``table`` holds the initial values. Rows whose key did not exist yet are dropped. Each row is
    compared with every version of its key, so updates are first deduplicated to one per key and day
    to bound the fan-out. ``spread_by`` and ``broadcast_bytes`` are passed to ``lookup``.
    """
    changes = table.select(key, *value_cols).unionByName(
        updates, allowMissingColumns=True
    )
    changes = changes.withColumn("first_day", F.expr("CAST(changed_at AS DATE)"))
    n_changes, n_with_key = changes.selectExpr("count(*)", f"count({key})").first()
    # Wrapping the key in a struct makes the join null-safe, at the cost of wider rows.
    needs_null_safe = n_with_key < n_changes and df.schema[key].nullable
    join_key = f"struct({key}) AS join_key" if needs_null_safe else f"{key} AS join_key"
    versions = latest(changes, [key, "first_day"], value_cols).selectExpr(
        join_key,
        "first_day",
        f"lead(first_day) OVER (PARTITION BY {key} ORDER BY first_day) AS replaced_on",
        *value_cols,
    )
    fits_in_memory = n_changes <= _VERSIONS_PER_TASK * shuffle_partitions(
        df.sparkSession
    )
    if fits_in_memory and not fits_broadcast(versions, broadcast_bytes):
        versions = versions.hint("shuffle_hash")
    in_effect = f"(first_day IS NULL OR first_day <= {day}) AND (replaced_on <= {day}) IS NOT TRUE"
    return lookup(
        df.selectExpr("*", join_key),
        versions,
        "join_key",
        condition=in_effect,
        spread_by=spread_by,
        broadcast_bytes=broadcast_bytes,
    ).select(*df.columns, *value_cols)


def build_user_history(users: DataFrame, valid_updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's currency and country.

    Versions cover contiguous ``[valid_from, valid_to)`` intervals, where null means unbounded. An
    update that repeats the current values does not create a new version.
    """
    changes = users.unionByName(valid_updates, allowMissingColumns=True)
    deduplicated = latest(
        changes.withColumn("valid_from", F.col("changed_at")),
        ["id_user", "valid_from"],
        USER_ATTRIBUTE_COLUMNS,
    ).selectExpr(
        "id_user", "valid_from", "struct(valid_from, id_currency, id_country) AS state"
    )
    with_previous = aggregate_preceding_rows(
        deduplicated,
        ["id_user"],
        ["valid_from"],
        {"previous": ("max", "state")},
        key_source=changes,
    )
    versions = with_previous.where(
        "previous IS NULL OR previous.id_currency <> state.id_currency"
        " OR previous.id_country <> state.id_country"
    ).select("id_user", "state.*")
    history = aggregate_preceding_rows(
        versions,
        ["id_user"],
        ["valid_from"],
        {"valid_to": ("min", "valid_from")},
        descending=True,
        key_source=changes,
    )
    return history.select("id_user", "valid_from", "valid_to", *USER_ATTRIBUTE_COLUMNS)
