"""Test the skew-resistant operators against plain Spark or Python reference implementations."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from daybook.operators import joins
from daybook.operators.arrival import ArrivalClock, find_late_operations
from daybook.operators.components import connected_components
from daybook.operators.ordered import aggregate_preceding_rows, add_row_numbers
from daybook.operators.skew import find_hot_keys
from daybook.session import setting
from daybook.sources.scratch import create_small_df, stage
from tests.support import collect_multiset, get_physical_plan, collect_rows, table

N_ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 1 and a fifth have a null key."""
    return spark.range(N_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 10 < 3 THEN NULL ELSE id % 997 END AS key",
        f"id * 7919 % {N_ROWS} AS position",
        "nullif(id % 11, 0) AS value",
    )


@pytest.fixture
def fixed_partitions(spark):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        yield


def get_largest_task_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).agg(F.count("*")).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_find_hot_keys_detects_keys_exceeding_partition_size(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert set(collect_rows(skewed.where(hot_keys.matches()), "key")) == {(1,), (None,)}
    assert not find_hot_keys(skewed, ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(500).selectExpr("INT(id) AS key", "concat('n', id) AS name")
    joined_df = joins.lookup(skewed, lookup_df, "key", how, spread_by="id")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, skewed, no_broadcast, fixed_partitions
):
    lookup_df = spark.range(1000).selectExpr("id AS key")
    assert get_largest_task_share(skewed.join(lookup_df, "key", "left")) > 0.33
    assert get_largest_task_share(joins.lookup(skewed, lookup_df, "key", "left")) < 0.25


def test_tables_are_broadcast_only_within_size_limit(spark, skewed):
    small_df, large_df = (
        spark.range(n).selectExpr("id AS key") for n in (1000, 10_000_000)
    )
    for join_fn in (joins.lookup, joins.join_small):
        assert "salt" not in get_physical_plan(join_fn(skewed, small_df, "key", "left"))
        assert "Broadcast" not in get_physical_plan(
            join_fn(skewed, large_df, "key", "left")
        )


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_unknown_keys_are_flagged(spark, skewed, threshold):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        flagged_df = joins.flag_unknown_keys(
            skewed, spark.range(2, 500).toDF("key"), "key"
        )
    assert collect_multiset(flagged_df) == collect_multiset(
        skewed.selectExpr("*", "(key BETWEEN 2 AND 499) IS NOT TRUE")
    )


@pytest.mark.parametrize("direction", ["ASC", "DESC"])
def test_running_aggregate_over_hot_keys_matches_plain_window(skewed, direction):
    aggregations = {
        "total": ("sum", "value"),
        "top": ("max", "value"),
        "least": ("min", "position"),
    }
    actual_df = aggregate_preceding_rows(
        skewed, ["key"], ["position"], aggregations, descending=direction == "DESC"
    )
    window_sql = f"""OVER (PARTITION BY key ORDER BY position {direction}
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    expected_df = skewed.selectExpr(
        "*",
        *(
            f"{agg_fn}({column}) {window_sql}"
            for agg_fn, column in aggregations.values()
        ),
    )
    assert collect_multiset(actual_df) == collect_multiset(expected_df)


def test_running_aggregate_distributes_hot_key_across_partitions(
    skewed, fixed_partitions
):
    aggregated_df = aggregate_preceding_rows(
        skewed, ["key"], ["position"], {"total": ("sum", "value")}
    )
    assert get_largest_task_share(aggregated_df.where("total > 0")) < 0.25


def test_rows_are_numbered_consecutively_across_partitions(skewed, fixed_partitions):
    numbered_df = add_row_numbers(skewed, ["position"], "number", first=2**40)
    assert sorted(collect_rows(numbered_df, "position", "number")) == [
        (i, 2**40 + i) for i in range(N_ROWS)
    ]
    assert get_largest_task_share(numbered_df) < 0.25
    assert add_row_numbers(skewed.where("id < 0"), ["position"], "number").isEmpty()


def collect_groups(node_components):
    groups = {}
    for node, component in node_components:
        groups.setdefault(component, []).append(node)
    return sorted(sorted(group) for group in groups.values())


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(-5, 300)]
    edges += [(1000, node) for node in range(1001, 4000)]
    edges += [tuple(rng.sample(range(5000, 5600), 2)) for _ in range(280)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        component_by_node[a] |= component_by_node[b]
        component_by_node.update(
            dict.fromkeys(component_by_node[b], component_by_node[a])
        )
    actual_df = connected_components(
        create_small_df(spark, [*edges, *edges[:9], (9, 9)], "a LONG, b LONG")
    )
    assert collect_groups(collect_rows(actual_df)) == collect_groups(
        (node, id(component)) for node, component in component_by_node.items()
    )


def test_finds_late_operations_over_ten_year_range(spark):
    rng = random.Random(0)
    day_offsets = [i // 2 - rng.choice([0, 0, 0, 1, 40]) for i in range(7300)]
    timestamps = [
        datetime(2010, 1, 1) + timedelta(days=offset) for offset in day_offsets
    ]
    operations = table(
        spark, "operations", [(i, dt, 1, 1, 1, "1") for i, dt in enumerate(timestamps)]
    )

    expected, max_offset = set(), day_offsets[0]
    for id_operation, offset in enumerate(day_offsets):
        if max_offset > offset:
            expected.add((id_operation, max_offset - offset))
        max_offset = max(max_offset, offset)
    actual_df = find_late_operations(operations.repartition(4))
    assert set(collect_rows(actual_df, "id_operation", "days_late")) == expected


def test_arrival_clock_resumes_from_opening_day(ledger):
    clock = ArrivalClock.of(ledger.operations, opening_day=date(2019, 6, 4))
    assert clock.latest_day == date(2019, 6, 5)
    assert ledger.operations.where(clock.is_late()).count() == 5
    assert ledger.operations.where(clock.is_late(grace_days=2)).count() == 2


def test_small_file_with_large_uncompressed_size_is_not_broadcast(spark):
    def is_broadcastable(padding_width):
        padded_df = spark.range(50_000).selectExpr(
            "xxhash64(id) AS key", f"space({padding_width}) AS padding"
        )
        return joins.fits_broadcast(stage(padded_df), limit=2**20)

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert is_broadcastable(1) and not is_broadcastable(1000)
