"""Distinct user counts, quantiles and heavy hitters without shuffling a row per user or value."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import DAY, is_in_day_range, to_sql_literal
from daybook.model import Ledger
from daybook.operators.joins import join_small
from daybook.operators.periods import PeriodSet
from daybook.operators.pricing import filter_known_keys, with_users, with_base_value
from daybook.sources.scratch import stage

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14

# The KLL sketch is exact up to this many values; beyond that, rank error is within about 0.15%.
QUANTILE_SKETCH_SIZE = 2048
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

USER_BUCKETS = 4096


def build_user_sketches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate by ``keys`` into ``n_rows`` and ``users``, a mergeable sketch of ``id_user``."""
    return df.groupBy(*keys).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"hll_sketch_agg(id_user, {HLL_PRECISION}) AS users"),
    )


def merge_digests(some: DataFrame, others: DataFrame) -> DataFrame:
    """Merge two sets of sketches, built from disjoint rows, into one sketch per key."""
    keys = some.drop("n_rows", "users").columns
    agg_exprs = F.expr("sum(n_rows) AS n_rows"), F.expr("hll_union_agg(users) AS users")
    return some.unionByName(others).groupBy(*keys).agg(*agg_exprs)


def build_country_sketches(ledger: Ledger, group_col: str) -> DataFrame:
    """Build user sketches from the operations, grouped by known country and ``group_col``."""
    sketches = build_user_sketches(
        with_users(ledger.operations, ledger.users), [group_col, "id_country"]
    )
    return filter_known_keys(sketches, ledger.countries, "id_country")


def estimate_active_users(
    ledger: Ledger, periods: PeriodSet, daily_sketches: DataFrame
) -> DataFrame:
    """Count operations and estimate distinct users per period, by country and overall (null).

    Whole days use the stored sketches; operations are read only for the remaining hours.
    """
    unstored = ledger.using(
        operations=periods.slice(periods.unstored(ledger.operations))
    )
    return (
        periods.combine(daily_sketches, build_country_sketches(unstored, "slice_start"))
        .groupingSets(
            [["period_id", "id_country"], ["period_id"]], "period_id", "id_country"
        )
        .agg(F.expr("sum(n_rows) AS n_operations"), _estimate_distinct_users())
    )


def estimate_rolling_users(
    daily_sketches: DataFrame, first_end: date, last_end: date, days: int
) -> DataFrame:
    """Count log rows and estimate distinct users per action over trailing windows of ``days``."""
    window_ends = f"""explode(sequence(greatest(log_date, {to_sql_literal(first_end)}),
                                least(date_add(log_date, {days - 1}), {to_sql_literal(last_end)})))"""
    return (
        daily_sketches.where(
            is_in_day_range("log_date", first_end - (days - 1) * DAY, last_end + DAY)
        )
        .withColumn("window_end", F.expr(window_ends))
        .groupBy("window_end", "id_action")
        .agg(F.expr("sum(n_rows) AS n_rows"), _estimate_distinct_users())
    )


def _estimate_distinct_users() -> Column:
    return F.expr("hll_sketch_estimate(hll_union_agg(users)) AS n_users")


def estimate_amount_quantiles(ledger: Ledger) -> DataFrame:
    """Estimate quantiles of operation values per type, by country and overall (null country).

    Each value is added to one sketch; overall quantiles come from merging the per-country sketches.
    """
    merged_sketch = f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})"
    keys = ["id_country", "id_type_oper"]
    values = with_base_value(ledger)
    sketches = values.groupBy(*keys).agg(
        F.expr("count(*) AS n_operations"),
        F.expr(f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_SIZE}) AS sketch"),
    )
    return (
        filter_known_keys(sketches, ledger.countries, "id_country")
        .groupingSets([keys, ["id_type_oper"]], *keys)
        .agg(
            F.expr("sum(n_operations) AS n_operations"),
            *(
                F.expr(
                    f"kll_sketch_get_quantile_double({merged_sketch}, {quantile}D) AS {name}"
                )
                for name, quantile in QUANTILES.items()
            ),
        )
    )


def find_heavy_hitters(
    operations: DataFrame, type_opers: DataFrame, one_in: int
) -> DataFrame:
    """Find users who account for at least ``1 / one_in`` of a type's operations, with exact counts.

    The first pass counts by user hash bucket, which needs a fixed number of counters. A heavy
    hitter's bucket must also meet the threshold, and at most ``one_in`` buckets per type can, so
    the second pass computes exact counts for only a small fraction of the users.
    """
    bucketed = operations.selectExpr(
        "id_type_oper", "id_user", f"pmod(xxhash64(id_user), {USER_BUCKETS}) AS bucket"
    )
    bucket_counts = filter_known_keys(
        bucketed.groupBy("id_type_oper", "bucket").count(), type_opers, "id_type_oper"
    )
    heavy_buckets = stage(
        bucket_counts.selectExpr(
            "*", "sum(count) OVER (PARTITION BY id_type_oper) AS type_operations"
        )
        .where(f"count * {one_in} >= type_operations")
        .drop("count")
    )
    return (
        join_small(bucketed, heavy_buckets, ["id_type_oper", "bucket"])
        .groupBy("id_type_oper", "id_user")
        .agg(
            F.expr("count(*) AS n_operations"),
            F.expr("max(type_operations) AS type_operations"),
        )
        .where(f"n_operations * {one_in} >= type_operations")
    )
