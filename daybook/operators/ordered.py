"""Running aggregates and row numbering that avoid sorting an entire hot key in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.skew import find_hot_keys
from daybook.sources.scratch import stage

AggregateSpecs = Mapping[str, tuple[str, str]]


def aggregate_preceding_rows(
    df: DataFrame,
    partition_keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: AggregateSpecs,
    *,
    descending: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same key, excluding the current row.

    ``aggregates`` maps each output column to ``(function, input column)``, where the function is
    ``sum``, ``min`` or ``max``. This supports running totals and, using a struct that starts with
    the sort columns, lag and as-of joins. ``order_by`` must be unique within each key.

    Hot keys are range-partitioned into chunks. Each chunk is prefixed with a carry row holding the
    aggregate of all earlier chunks, so the chunks can be processed independently. Pass
    ``key_source`` if the keys are cheaper to sample from another DataFrame than from ``df``.
    """
    direction = "DESC" if descending else "ASC"
    sort_exprs = [f"{column} {direction}" for column in order_by]
    hot_keys = find_hot_keys(df if key_source is None else key_source, partition_keys)
    if not hot_keys:
        return _apply_window_aggregates(df, partition_keys, sort_exprs, aggregates)

    df = df.withColumns(
        {name: F.col(column) for name, (_, column) in aggregates.items()}
    )
    aggregates = {name: (function, name) for name, (function, _) in aggregates.items()}
    range_columns = [
        *partition_keys,
        *(F.desc(column) if descending else column for column in order_by),
    ]
    chunks = stage(
        df.where(hot_keys.matches())
        .repartitionByRange(hot_keys.total_pieces(), *range_columns)
        .withColumn("chunk", F.spark_partition_id())
    )
    chunk_totals = chunks.groupBy(*partition_keys, "chunk").agg(
        *(
            F.expr(f"{function}({name}) AS {name}")
            for function, name in aggregates.values()
        )
    )
    carry_rows = _apply_window_aggregates(
        chunk_totals, partition_keys, ["chunk"], aggregates
    ).withColumn("is_carry", F.lit(True))
    combined = (
        df.where(~hot_keys.matches())
        .unionByName(chunks, allowMissingColumns=True)
        .unionByName(carry_rows, allowMissingColumns=True)
    )
    aggregated = _apply_window_aggregates(
        combined,
        [*partition_keys, "chunk"],
        ["is_carry NULLS LAST", *sort_exprs],
        aggregates,
    )
    return aggregated.where("is_carry IS NULL").drop("chunk", "is_carry")


def _apply_window_aggregates(
    df: DataFrame,
    partition_keys: Sequence[str],
    sort_exprs: Sequence[str],
    aggregates: AggregateSpecs,
) -> DataFrame:
    window_spec = (
        f"PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(sort_exprs)}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return df.withColumns(
        {
            name: F.expr(f"{function}({column}) OVER ({window_spec})")
            for name, (function, column) in aggregates.items()
        }
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str, first: int = 1
) -> DataFrame:
    """Add consecutive global row numbers, sorted by ``order_by`` and starting at ``first``.

    Rows are range-partitioned, numbered within each partition and offset by the row count of all
    earlier partitions. The partitions are staged so that the numbers are stable across reads.
    """
    partitioned = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS serial",
        )
    )
    stats_rows = (
        partitioned.groupBy("range_no").agg(F.count("*"), F.min("serial")).collect()
    )
    partition_stats = {
        partition_id: (row_count, min_id)
        for partition_id, row_count, min_id in stats_rows
    }
    row_counts, min_ids = zip(
        *(
            partition_stats.get(i, (0, 0))
            for i in range(max(partition_stats, default=0) + 1)
        )
    )
    start_numbers = accumulate(row_counts, initial=first)
    offsets = ", ".join(
        f"{start - min_id}L" for start, min_id in zip(start_numbers, min_ids)
    )
    numbered = partitioned.withColumn(
        output_column, F.expr(f"serial + array({offsets})[range_no]")
    )
    return numbered.drop("range_no", "serial")
