"""Test estimates and models against exact results, reference implementations and injected anomalies."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from daybook.analytics.limits import compute_amount_limits
from daybook.analytics.segments import segment_users
from daybook.analytics.sketches import estimate_active_users
from daybook.analytics.unusual import score_operations
from daybook.operators.periods import PeriodSet
from daybook.plans import analytics, analytics_sql
from daybook.plans.shared_sql import operations_with_country_sql, priced_operations_sql
from daybook.sources.scratch import create_small_df
from daybook.upkeep.digests import update_operation_digests
from daybook.upkeep.summary import horizon
from daybook.upkeep.tables import COUNTRY_USER_DIGESTS
from tests.datasets import SMALL_LEDGER, generate_edge_case_tables
from tests.support import collect_rows, run_duckdb_query, table, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.mark.parametrize(
    "plan",
    [
        analytics.approx_active_users,
        analytics.approx_log_window_users,
        analytics.approx_amount_quantiles,
        analytics.amount_limits,
        analytics.turnover_forecast,
        analytics.user_segments,
        analytics.unusual_operations,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, plan):
    assert collect_rows(plan(spark, write_tables(tmp_path, {}))) == []


def assert_users_within_five_percent(spark, data_dir):
    for plan, sql in [
        (analytics.approx_active_users, analytics_sql.EXACT_ACTIVE_USERS),
        (analytics.approx_log_window_users, analytics_sql.EXACT_WINDOW_USERS),
    ]:
        exact = {row[:3]: row[3] for row in run_duckdb_query(sql, data_dir)}
        estimates = collect_rows(plan(spark, data_dir))
        assert len(estimates) == len(exact) > 0
        assert {row[:3]: row[3] for row in estimates} == pytest.approx(
            exact, rel=0.05, abs=2
        )


def test_distinct_user_estimates_are_within_tolerance_and_row_counts_exact(
    spark, data_dir
):
    assert_users_within_five_percent(spark, data_dir)


def test_distinct_user_estimates_are_within_tolerance_for_saturated_digests(
    spark, tmp_path
):
    visits = [
        (datetime(2019, 6, 1) + timedelta(seconds=3 * i), i % 70_001)
        for i in range(120_000)
    ]
    tables = {
        "countries": [(1, "one"), (2, "two")],
        "users": [(id_user, 1, 1 + (id_user % 9 == 0)) for id_user in range(70_001)],
        "operations": [
            (i, dt, id_user, 1, 1, "1") for i, (dt, id_user) in enumerate(visits)
        ],
        "log_check_user": [
            (dt, id_user, None, None, None, 0) for dt, id_user in visits
        ],
        "report_periods": [(1, "2019-06-01 14:00", "2019-06-04 14:00")],
    }
    assert_users_within_five_percent(spark, write_tables(tmp_path, tables))


def test_distinct_user_estimates_handle_min_and_max_dates(spark, tmp_path):
    tables = SMALL_LEDGER | {
        "operations": [
            (1, datetime.min, 1, 1, 1, "1"),
            (2, datetime.max, 4, 1, 1, "1"),
        ],
        "report_periods": [(1, datetime.min, datetime.max)],
    }
    result_df = analytics.approx_active_users(spark, write_tables(tmp_path, tables))
    assert set(collect_rows(result_df)) == {(1, 1, 2, 2), (1, None, 2, 2)}


def test_incremental_digest_update_counts_backdated_operations(
    spark, warehouse, ledger
):
    times = [
        "2019-06-02",
        "2030-01-01",
        "2019-06-01",
        "2019-06-02",
        "2019-06-03",
        "2019-06-04",
    ]
    operations = [(i, dt, 1 + 3 * (i % 2), 1, 1, "1") for i, dt in enumerate(times)]
    for n_loaded in (2, 6, 6):
        updated_ledger = ledger.using(
            operations=table(spark, "operations", operations[:n_loaded])
        )
        update_operation_digests(warehouse, updated_ledger)
    digests = warehouse.table(COUNTRY_USER_DIGESTS)
    periods_df = table(spark, "report_periods", [(1, "2019-06-01", "2019-06-05")])
    result_df = estimate_active_users(
        updated_ledger, PeriodSet(periods_df, horizon(digests)), digests.read()
    )
    assert set(collect_rows(result_df)) == {(1, 1, 5, 2), (1, None, 5, 2)}


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups_sql = f"""
        SELECT id_country, id_type_oper, list(worth::DOUBLE) FROM {operations_with_country_sql()}
        GROUP BY id_type_oper, ROLLUP (id_country)"""
    values_by_group = {
        row[:2]: np.array(row[2]) for row in run_duckdb_query(groups_sql, data_dir)
    }
    results = collect_rows(analytics.approx_amount_quantiles(spark, data_dir))
    assert len(results) == len(values_by_group)
    for id_country, id_type_oper, n_operations, *estimates in results:
        values = values_by_group[id_country, id_type_oper]
        assert n_operations == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            is_equal = np.isclose(values, estimate, rtol=1e-12, atol=0)
            fraction_below = np.mean((values < estimate) & ~is_equal)
            assert (
                is_equal.any()
                and fraction_below - 0.005
                <= quantile
                <= fraction_below + is_equal.mean() + 0.005
            )


def compute_expected_clipping(values):
    inliers, n_iterations = np.log(values), 0
    while (
        is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
    ).any():
        inliers = inliers[~is_outlier]
        n_iterations = n_iterations + 1
    limits = np.exp(inliers.mean() + np.array([-3, 0, 3]) * inliers.std())
    return pytest.approx((len(values), len(inliers), n_iterations, *limits), rel=1e-9)


def test_amount_limits_match_reference_implementation(spark, data_dir):
    positive_amounts_sql = f"""
        SELECT id_type_oper, list(worth::DOUBLE) FROM {priced_operations_sql()} WHERE worth > 0 GROUP BY 1"""
    expected = {
        key: compute_expected_clipping(x)
        for key, x in run_duckdb_query(positive_amounts_sql, data_dir)
    }
    assert {
        row[0]: row[1:]
        for row in collect_rows(analytics.amount_limits(spark, data_dir))
    } == expected


def test_amount_limits_converge_on_identical_amounts(spark, ledger):
    amounts = {
        1: [100] * 40 + [100 + 4**power for power in range(-2, 6)],
        2: [7],
        3: [5, 6] * 9,
    }
    type_amounts = [(key, str(amount)) for key in amounts for amount in amounts[key]]
    operations = [
        (i, "2019-06-01", 1, key, 1, amount)
        for i, (key, amount) in enumerate(type_amounts)
    ]
    limits = collect_rows(
        compute_amount_limits(
            ledger.using(operations=table(spark, "operations", operations))
        )
    )
    expected = {
        key: compute_expected_clipping(values) for key, values in amounts.items()
    }
    assert {row[0]: row[1:] for row in limits} == expected
    assert max(row[3] for row in limits) >= 5


def test_forecast_matches_least_squares_fit(spark, data_dir):
    daily_totals_sql = f"""
        SELECT id_country, dt::DATE - DATE '2019-05-08' AS day, sum(worth), sum(worth * fee)
        FROM {operations_with_country_sql()} WHERE day BETWEEN 0 AND 27 GROUP BY ALL"""
    observed = defaultdict(lambda: np.zeros((28, 2)))
    for id_country, day, *measures in run_duckdb_query(daily_totals_sql, data_dir):
        observed[id_country][day] = measures
    design_matrix = np.column_stack([np.eye(7)[np.arange(35) % 7], np.arange(35)])

    forecast = collect_rows(analytics.turnover_forecast(spark, data_dir))
    assert len(set(forecast)) == 7 * len(observed)
    for id_country, day, *measures in forecast:
        coefficients = np.linalg.lstsq(design_matrix[:28], observed[id_country])[0]
        expected = design_matrix[28:][(day - date(2019, 6, 5)).days] @ coefficients
        assert measures == pytest.approx(
            expected, abs=1e-9 * abs(observed[id_country]).max()
        )


def test_segments_have_low_variance_and_assign_users_to_nearest_centroid(
    spark, data_dir
):
    users = analytics.user_segments(spark, data_dir).toPandas().sort_values("id_user")
    features_sql = f"""
        SELECT id_user, count(*), avg(abs(worth)), avg((move = 1)::INT)
        FROM {priced_operations_sql()} GROUP BY 1 ORDER BY 1"""
    assert users.iloc[:, :4].to_numpy() == pytest.approx(
        np.array(run_duckdb_query(features_sql, data_dir))
    )

    points = np.column_stack(
        [np.log(users.n_operations), np.log1p(users.mean_value), users.credit_share]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = users.segment.to_numpy() - 1
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert distances[np.arange(len(labels)), labels].sum() <= 0.7 * (points**2).sum()


@pytest.mark.parametrize("n_distinct", [1, 2, 4])
def test_rare_points_among_duplicates_get_separate_segments(spark, n_distinct):
    counts = [1] * 3000 + [2, 1000, 1001][: n_distinct - 1]
    features_df = create_small_df(
        spark,
        [(count, 5.0, 0.5) for count in counts],
        "n_operations LONG, mean_value DOUBLE, credit_share DOUBLE",
    )
    results = sorted(
        set(collect_rows(segment_users(features_df, 4), "n_operations", "segment"))
    )
    assert [segment for _, segment in results] == list(range(1, n_distinct + 1))


def test_segmentation_raises_on_low_explained_variance(spark, monkeypatch):
    monkeypatch.setattr("daybook.analytics.segments._ATTEMPTS", 2)
    grid_points = [
        (count, value, share)
        for count in (1, 9)
        for value in (1, 9)
        for share in (0, 1)
    ]
    features_df = create_small_df(
        spark, grid_points, "n_operations LONG, mean_value LONG, credit_share LONG"
    )
    with pytest.raises(ValueError, match="found no 2 segments"):
        segment_users(features_df, 2, max_unexplained=0.5)


def test_every_priced_operation_gets_a_finite_score(spark, data_dir):
    scored = analytics.unusual_operations(spark, data_dir).toPandas()
    expected = run_duckdb_query(
        f"SELECT id_operation FROM {priced_operations_sql()}", data_dir
    )
    assert sorted(scored.id_operation) == sorted(
        id_operation for (id_operation,) in expected
    )
    assert np.isfinite(scored.score).all() and (scored.score >= 0).all()


def test_injected_anomalies_score_highest(spark, ledger):
    """Each injected operation is anomalous for its user but would be normal for another."""
    rng = random.Random(0)
    operations, log, anomalies = [], [], {}
    for id_user in range(48):
        for day in range(60):
            reason = (
                ("type", "size", "hour", "check")[id_user // 12] if day == 30 else None
            )
            id_type_oper = 1 + (id_user + (reason == "type")) % 3
            amount = 10 ** (1 + (id_user + 2 * (reason == "size")) % 4) * rng.uniform(
                0.8, 1.2
            )
            hour = (4 * id_user + 12 * (reason == "hour")) % 24 + rng.randint(0, 3)
            dt = datetime(2019, 4, 1, hour) + timedelta(days=day)
            if (id_user % 2 == 0) != (reason == "check"):
                log.append((dt - timedelta(seconds=30), id_user, 1, None, None, 0))
            if reason:
                anomalies[len(operations)] = reason
            operations.append(
                (len(operations), dt, id_user, id_type_oper, 1, f"{amount:.2f}")
            )

    synthetic_ledger = ledger.using(
        operations=table(spark, "operations", operations),
        users=table(spark, "users", [(id_user, 1, 1) for id_user in range(48)]),
    )
    scored_df = score_operations(synthetic_ledger, table(spark, "log_check_user", log))
    ranked = collect_rows(
        scored_df.orderBy("score", ascending=False), "id_operation", "main_reason"
    )
    assert dict(ranked[: len(anomalies)]) == anomalies
