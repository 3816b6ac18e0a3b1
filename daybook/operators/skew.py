"""Data skew detection: find hot keys with too many rows for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.session import shuffle_partitions

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20

# Splits are hash-partitioned, so keep them well below the partition size to balance the load.
SPLITS_PER_PARTITION = 4
MIN_ROWS_PER_SPLIT = 500


@dataclass(frozen=True)
class HotKeys:
    """Hot keys in ``columns``, identified by hash, with the number of splits for each."""

    columns: Sequence[str]
    pieces_by_hash: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def total_pieces(self) -> int:
        """Return the total number of splits across all hot keys."""
        return sum(self.pieces_by_hash.values())

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.pieces_by_hash)
        return F.expr(f"{_key_hash(self.columns)} IN ({hash_literals})")

    def pieces(self) -> Column:
        """Return the number of splits for each row's key, or 1 if the key is not hot."""
        map_entries = ", ".join(
            f"{key_hash}L, {count}L" for key_hash, count in self.pieces_by_hash.items()
        )
        num_splits = F.expr(f"map({map_entries})[{_key_hash(self.columns)}]")
        return F.when(self.matches(), num_splits).otherwise(1)


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Find the keys that have more rows than the average shuffle partition.

    There are always fewer such keys than partitions. They are estimated from a sample of the key
    columns; sampling affects only partitioning, never a job's results.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    sample_counts = dict(
        df.selectExpr(f"{_key_hash(columns)} AS key_hash")
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("key_hash")
        .count()
        .where(f"count >= {MIN_SAMPLED_ROWS}")
        .orderBy(F.desc("count"))
        .take(num_partitions + 1)
    )
    rows_per_partition = sample_counts.pop(None, 0) / num_partitions
    rows_per_split = max(
        rows_per_partition / SPLITS_PER_PARTITION, MIN_ROWS_PER_SPLIT * SAMPLE_FRACTION
    )
    splits_by_hash = {
        key_hash: math.ceil(count / rows_per_split)
        for key_hash, count in sample_counts.items()
        if count > rows_per_partition
    }
    return HotKeys(columns, splits_by_hash)


def _key_hash(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"
