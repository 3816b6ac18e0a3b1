"""Test point-in-time pricing with the user attributes and rates in effect at the end of each day."""

import re
from collections import Counter
from datetime import datetime

import pytest

from daybook import load_ledger
from daybook.operators import changes
from daybook.operators.consolidation import build_point_in_time_summary
from daybook.session import setting
from daybook.sources.files import read_table
from daybook.sources.scratch import create_small_df
from tests.support import collect_multiset, june, get_physical_plan, collect_rows

# Synthetic data: duplicate and null user IDs; duplicate updates; tied, null and midnight timestamps.
USERS = [(1, 10), (2, 20), (2, 21), (2, 21), (3, None), (None, 90), (0, 70)]
UPDATES = [
    (1, datetime(2019, 6, 2), 1, 11),
    (3, datetime(2019, 6, 4, 9), 1, 12),
    (3, datetime(2019, 6, 4, 9), 1, 12),
    (2, datetime(2019, 6, 4, 9), 1, 13),
    (4, datetime(2019, 6, 3, 23, 59, 59), 4, 40),
    (5, datetime(2019, 6, 3, 12), None, 91),
    (6, None, 0, 60),
    (7, datetime(2019, 6, 4, 12), 2, None),
]

DAYS = [None, june(1), june(2), june(3), june(4)]
COUNTRY_BY_DAY = {
    0: [60, 60, 60, 60, 60],
    1: [10, 10, 11, 11, 12],
    2: [21, 21, 21, 21, None],
    3: [None] * 5,
    4: ["unknown", "unknown", "unknown", 40, 40],
    None: [90, 90, 90, 91, 91],
}


def join_country_as_of(df, users=USERS, updates=UPDATES):
    spark = df.sparkSession
    schema = "id_user LONG, id_country LONG"
    users = create_small_df(spark, users, schema)
    updates = create_small_df(
        spark, updates, f"update_id LONG, changed_at TIMESTAMP_NTZ, {schema}"
    )
    return changes.join_as_of_day_end(
        df, "op_date", users, updates, "id_user", ["id_country"]
    )


def get_summary_plan(spark, data_dir):
    updates = (
        read_table(spark, data_dir, name) for name in ("user_updates", "rate_updates")
    )
    return get_physical_plan(
        build_point_in_time_summary(load_ledger(spark, data_dir), *updates)
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
@pytest.mark.parametrize("unlisted", [5, None])
def test_as_of_join_matches_one_effective_version_per_row(spark, threshold, unlisted):
    users = [user for user in USERS if user[0] != unlisted]
    updates = [update for update in UPDATES if update[2] != unlisted]
    lookup_keys = [(user, day) for user in [*COUNTRY_BY_DAY, 5] for day in DAYS]
    input_df = create_small_df(spark, lookup_keys * 2, "id_user LONG, op_date DATE")
    expected = [
        (user, day, country)
        for user, countries in COUNTRY_BY_DAY.items()
        for day, country in zip(DAYS, countries)
        if country != "unknown" and user != unlisted
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        assert collect_multiset(
            join_country_as_of(input_df, users, updates)
        ) == Counter(expected * 2)


def test_as_of_join_returns_no_rows_when_either_side_is_empty(spark):
    input_df = create_small_df(
        spark, [(1, june(1)), (None, june(1))], "id_user LONG, op_date DATE"
    )
    assert collect_rows(join_country_as_of(input_df, users=[], updates=[])) == []
    assert collect_rows(join_country_as_of(input_df.limit(0))) == []


@pytest.mark.parametrize(("hot_user", "country"), [("1", 11), ("NULL", 91)])
def test_skewed_join_key_is_spread_across_partitions(
    spark, no_broadcast, hot_user, country
):
    input_df = spark.range(40_000).selectExpr(
        "id",
        f"IF(id % 4 > 0, {hot_user}, 0L) AS id_user",
        "DATE '2019-06-03' AS op_date",
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        result_df = join_country_as_of(input_df).selectExpr(
            "id_country", "spark_partition_id() AS task"
        )
        assert collect_multiset(result_df, "id_country") == {
            (country,): 30_000,
            (60,): 10_000,
        }
        assert max(collect_multiset(result_df, "task").values()) < 15_000


def test_operations_are_shuffled_once_and_never_sorted(spark, sample_dir, no_broadcast):
    plan = get_summary_plan(spark, sample_dir)
    after_join, _, before_join = plan[: plan.index("FileScan")].partition(
        "ShuffledHashJoin"
    )
    assert "operations.parquet" in re.search("FileScan.*", plan)[0]
    assert before_join.count("Exchange") == 1
    assert not re.search("Sort|Window|Exchange.*join_key", after_join)
    assert "LeftSemi" in before_join and not re.search("Sort|Aggregate", before_join)


def test_falls_back_to_sort_merge_join_when_users_exceed_memory_limit(
    spark, sample_dir, no_broadcast, monkeypatch
):
    monkeypatch.setattr(changes, "_VERSIONS_PER_TASK", 1)
    assert "ShuffledHashJoin" not in get_summary_plan(spark, sample_dir)
