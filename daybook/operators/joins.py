"""Join helpers with size-checked broadcasting and salting for skewed keys."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.skew import find_hot_keys
from daybook.sources.scratch import stage

# Dimension tables (currencies, countries, types) are tiny, and joins on their keys are heavily
# skewed. They are worth broadcasting up to this size even if the session threshold is lower.
SMALL_TABLE_BYTES = 8 * 2**20

# Above this estimate, such a table's uncompressed size must also be within _MAX_EXPANSION * limit.
_TRUSTED_ESTIMATE_BYTES = 256 * 2**10
_MAX_EXPANSION = 8


def fits_broadcast(table: DataFrame, limit: int = -1) -> bool:
    """Return whether ``table`` is estimated to fit ``limit`` or the session's broadcast threshold.

    Spark's estimate is based on file sizes. It is far too high after a join, so stage join results
    first. It ignores ``explode``, so it is only reliable when the fan-out is small and fixed. It
    also ignores compression, so a table that qualifies only under ``limit`` is scanned to measure
    its uncompressed size, unless it is tiny.
    """
    threshold_conf = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold_conf.strip().lower()
    ).groups()
    threshold = int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
    estimated_bytes = int(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if max(threshold, _TRUSTED_ESTIMATE_BYTES) < estimated_bytes <= limit:
        (uncompressed_bytes,) = table.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()
        return (uncompressed_bytes or 0) <= _MAX_EXPANSION * limit
    return estimated_bytes <= max(limit, threshold)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    condition: str | None = None,
    spread_by: str = "*",
    broadcast_bytes: int = -1,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key. Either side may be large.

    A small table is broadcast to avoid shuffling ``rows``. Otherwise both sides are shuffled once:
    hot keys are salted with the hash of ``spread_by``, and the matching lookup rows are replicated
    for each salt value. The salt is deterministic, so a retried task sends every row to the same
    partition.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. ``condition`` is an extra join predicate.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table, broadcast_bytes):
        return _join(rows, F.broadcast(table), join_keys, how, condition)
    hot_keys = find_hot_keys(rows, join_keys)
    if not hot_keys:
        return _join(rows, table, join_keys, how, condition)
    # Align the join key types: equal values only hash the same if their types match.
    table = table.withColumns(
        {key: F.col(key).try_cast(rows.schema[key].dataType) for key in join_keys}
    )
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(spread_by), hot_keys.pieces()))
    replicated = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), hot_keys.pieces() - 1))
    )
    return _join(salted, replicated, [*join_keys, "salt"], how, condition).drop("salt")


def join_small(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    condition: str | None = None,
) -> DataFrame:
    """Like ``lookup``, for a table that is expected to be small. Its size is still checked."""
    return lookup(
        rows, table, on, how, condition=condition, broadcast_bytes=SMALL_TABLE_BYTES
    )


def _join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    how: str,
    condition: str | None,
) -> DataFrame:
    if condition is None:
        return rows.join(table, join_keys, how)
    key_aliases = {key: f"matched_{key}" for key in join_keys}
    key_condition = " AND ".join(
        f"{key} = {alias}" for key, alias in key_aliases.items()
    )
    join_condition = F.expr(f"{key_condition} AND ({condition})")
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def flag_unknown_keys(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Add an ``unknown_<key>`` flag that is true if the key is null or missing from ``parent``.

    For a large parent table, only the distinct keys are shuffled. Unmatched keys are normally few
    enough to broadcast, so ``rows`` can be flagged without a shuffle.
    """
    parent_keys = parent.select(key)
    if fits_broadcast(parent_keys):
        flagged = rows.join(
            F.broadcast(parent_keys.withColumn("listed", F.lit(True))), key, "left"
        )
        is_unknown = "listed IS NULL"
    else:
        unmatched_keys = stage(
            rows.select(key).distinct().join(parent_keys, key, "anti")
        )
        flagged = join_small(
            rows, unmatched_keys.withColumn("listed", F.lit(True)), key, "left"
        )
        is_unknown = f"{key} IS NULL OR listed IS NOT NULL"
    return flagged.selectExpr(*rows.columns, f"{is_unknown} AS unknown_{key}")
