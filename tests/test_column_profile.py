"""Test that column profiles are exact and that the data held by each task is bounded."""

import re

import pytest

from daybook.reports.audits import profile_columns
from daybook.sources.files import read_table
from daybook.sources.scratch import create_small_df
from tests.support import get_physical_plan, collect_rows

COUNTRIES_SCHEMA = "id_country BIGINT, name_country STRING"

# Synthetic data: null and duplicate IDs; null, empty, duplicate and near-duplicate names.
EDGE_CASE_COUNTRIES = [
    (1, "a"),
    (1, "a"),
    (1, "A"),
    (2, "a "),
    (3, ""),
    (None, "é🎁"),
    (None, None),
]


def test_profile_distinguishes_nulls_duplicates_and_empty_strings(spark):
    profile_df = profile_columns(
        {"countries": create_small_df(spark, EDGE_CASE_COUNTRIES, COUNTRIES_SCHEMA)}
    )
    assert (
        profile_df.columns
        == "table_name column_name n_rows n_null n_distinct n_chars".split()
    )
    assert collect_rows(profile_df) == [
        ("countries", "id_country", 7, 2, 3, None),
        ("countries", "name_country", 7, 1, 5, 7),
    ]


def test_profiles_every_group_including_null_key(spark):
    countries_df = create_small_df(
        spark, [*EDGE_CASE_COUNTRIES, (4, None)], COUNTRIES_SCHEMA
    )
    profile_df = profile_columns({"countries": countries_df}, by=["id_country"])
    assert collect_rows(profile_df.orderBy("id_country")) == [
        (None, "countries", "name_country", 2, 1, 1, 2),
        (1, "countries", "name_country", 3, 0, 2, 3),
        (2, "countries", "name_country", 1, 0, 1, 2),
        (3, "countries", "name_country", 1, 0, 1, 0),
        (4, "countries", "name_country", 1, 1, 0, 0),
    ]


def test_empty_table_has_zero_counts_and_no_groups(spark):
    tables = {"countries": create_small_df(spark, [], COUNTRIES_SCHEMA)}
    assert collect_rows(profile_columns(tables)) == [
        ("countries", "id_country", 0, 0, 0, None),
        ("countries", "name_country", 0, 0, 0, 0),
    ]
    assert collect_rows(profile_columns(tables, by=["id_country"])) == []


def test_each_column_is_scanned_once_and_aggregated_separately(spark, sample_dir):
    operations_df = read_table(spark, sample_dir, "operations")
    plan = get_physical_plan(profile_columns({"operations": operations_df}))
    scanned_columns = re.findall(r"ReadSchema: struct<(\w+):[^:]*>\n", plan)
    assert sorted(scanned_columns) == sorted(operations_df.columns)
    assert not re.search(r"Expand|keys=\[[^\]]*,", plan)


@pytest.mark.parametrize("tasks_per_core", [2, 5])
def test_high_cardinality_column_is_aggregated_only_in_bounded_partitions(
    spark, tasks_per_core
):
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    users_df = spark.range(n_tasks * 250_000).selectExpr(
        "-id AS id_user", "id % 3 AS id_country"
    )
    plan = get_physical_plan(profile_columns({"users": users_df}))
    assert re.search(
        rf"hashpartitioning\(id_user#\w+, {n_tasks}\).*\n(?!.*Aggregate)", plan
    )
    assert re.search(r"hashpartitioning\(id_country#.*\n.*partial_count", plan)


def test_counts_nulls_and_duplicates_in_high_cardinality_column(spark):
    n_ids = 200_000 * spark.sparkContext.defaultParallelism
    users_df = spark.range(2 * n_ids).selectExpr(f"nullif(id % {n_ids}, 0) AS id_user")
    profile_df = profile_columns({"users": users_df})
    assert collect_rows(profile_df) == [
        ("users", "id_user", 2 * n_ids, 2, n_ids - 1, None)
    ]
