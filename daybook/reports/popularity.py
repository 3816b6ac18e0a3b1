"""Operation types numbered by how often they occur.

Operations are counted before anything is ranked, so a ranking sorts one row per type.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.model import Ledger, Period
from daybook.operators.joins import join_small
from daybook.operators.periods import PeriodSet
from daybook.operators.pricing import filter_known_keys, with_users


def count_by_type(
    operations: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Count operations by ``group_columns`` and type, as ``n_operations``."""
    return operations.groupBy(*group_columns, "id_type_oper").agg(
        F.expr("count(*) AS n_operations")
    )


def rank_types(
    counts: DataFrame, type_opers: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Rank known types by count within each group, breaking ties by name, then by id."""
    rank_window = Window.partitionBy(*group_columns).orderBy(
        F.desc("n_operations"), "name_oper", "id_type_oper"
    )
    return (
        join_small(counts, type_opers, "id_type_oper")
        .select(*group_columns, "id_type_oper", "name_oper", "n_operations")
        .withColumn("popularity", F.row_number().over(rank_window))
    )


def popular_operations(
    operations: DataFrame, type_opers: DataFrame, period: Period
) -> DataFrame:
    """Rank operation types for one period, most frequent first."""
    ranked = rank_types(count_by_type(operations.where(period.covers())), type_opers)
    return ranked.select("popularity", "name_oper", "n_operations").orderBy(
        "popularity"
    )


def popular_operations_by_period(
    operations: DataFrame, type_opers: DataFrame, periods: PeriodSet
) -> DataFrame:
    """Rank operation types per ``period_id`` in a single pass over the operations."""
    slice_counts = count_by_type(periods.slice(operations), ["slice_start"])
    counts = (
        periods.spread(slice_counts)
        .groupBy("period_id", "id_type_oper")
        .agg(F.expr("sum(n_operations) AS n_operations"))
    )
    return rank_types(counts, type_opers, ["period_id"])


def popularity_by_country_day(ledger: Ledger) -> DataFrame:
    """Rank types per day and country, including each type's rank on the previous calendar day."""
    counts = count_by_type(
        with_users(ledger.operations, ledger.users), ["op_date", "id_country"]
    )
    counts = filter_known_keys(counts, ledger.countries, "id_country")
    ranked = rank_types(
        counts.withColumnRenamed("op_date", "report_date"),
        ledger.type_opers,
        ["report_date", "id_country"],
    )
    previous_day_window = (
        Window.partitionBy("id_country", "id_type_oper")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-1, -1)
    )
    return ranked.withColumn(
        "previous_popularity", F.max("popularity").over(previous_day_window)
    )
