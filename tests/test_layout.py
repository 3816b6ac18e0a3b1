"""Test that each write task's rows fit an in-memory sort, regardless of total write size."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from daybook.upkeep import tables


def count_rows_per_write_task(spark, spec, n_rows, n_days):
    """Return the row count of each write task for a single-partition input."""
    input_df = spark.range(0, n_rows, 1, 1).selectExpr(
        f"DATE '2019-06-01' + INT(id % {n_days}) AS {spec.partition_by}",
        *(f"id AS {column}" for column in spec.sort_by),
    )
    task_counts_df = spec.lay_out(input_df).groupBy(F.spark_partition_id()).count()
    return [row_count for _, row_count in task_counts_df.collect()]


@pytest.mark.parametrize(
    ("spec", "n_rows", "limit"),
    [(tables.OPERATIONS, 3_000_000, 2_100_000), (tables.LOG, 1_100_000, 800_000)],
)
def test_oversized_date_partition_is_split_across_tasks(spark, spec, n_rows, limit):
    row_counts = count_rows_per_write_task(spark, spec, n_rows, n_days=1)
    assert sum(row_counts) == n_rows and max(row_counts) <= limit


@pytest.mark.parametrize(
    ("per_day", "expected"), [(900, [900] * 24), (400, [800] * 12)]
)
def test_date_partitions_share_a_task_only_within_row_limit(spark, per_day, expected):
    spec = replace(tables.OPERATIONS, rows_per_file=1_000)
    assert count_rows_per_write_task(spark, spec, 24 * per_day, n_days=24) == expected
