"""Test that bulk statements are aggregated in bounded-size tasks without shuffling the results."""

import re

import pytest
from pyspark.sql import functions as F

from daybook.reports import statements
from tests.support import collect_multiset, get_physical_plan, table

N_USERS = 2_000


@pytest.fixture(scope="module")
def many_users(spark, ledger):
    operations = [(n, "2019-06-02 10:00:00", n, 1, 1, "5") for n in range(N_USERS)]
    return ledger.using(
        operations=table(spark, "operations", operations),
        users=table(spark, "users", [(n, 1, 1) for n in range(N_USERS)]),
    )


def one_request_per_user(ledger):
    requests = [(n, n, "2019-06-01", "2019-06-03") for n in range(N_USERS)]
    spark = ledger.users.sparkSession
    return statements.build_requested_statements(
        ledger, table(spark, "statement_requests", requests)
    )


@pytest.mark.parametrize(
    "report", [statements.monthly_statements, one_request_per_user]
)
def test_statements_are_aggregated_in_bounded_tasks(
    many_users, no_broadcast, monkeypatch, report
):
    assert not re.search(
        r"Exchange hashpartitioning.*name_oper", get_physical_plan(report(many_users))
    )

    monkeypatch.setattr(statements, "_LINES_PER_TASK", 100)
    report_df = report(many_users).withColumn("task", F.spark_partition_id())
    row_counts = collect_multiset(report_df, "task", "level", "turnover")
    assert {(level, turnover) for _, level, turnover in row_counts} == {(0, 5), (1, 5)}
    assert row_counts.total() == 2 * N_USERS and max(row_counts.values()) < 150
