"""Plans for approximate aggregates and models over the ledger and its log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import forecast, limits, links, segments, sketches, unusual
from daybook.operators.consolidation import build_daily_summary
from daybook.operators.periods import PeriodSet
from daybook.plans.defaults import TODAY
from daybook.reports.retention import RetentionPolicy
from daybook.sources.files import load_ledger, read_log, read_operations, read_table
from daybook.sources.warehouse import Warehouse
from daybook.upkeep.digests import append_log_user_digests, update_operation_digests
from daybook.upkeep.summary import horizon
from daybook.upkeep.tables import ACTION_USER_DIGESTS, COUNTRY_USER_DIGESTS


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active users per report period and country from stored daily digests."""
    ledger = load_ledger(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    update_operation_digests(warehouse, ledger)
    digests = warehouse.table(COUNTRY_USER_DIGESTS)
    periods = PeriodSet(read_table(spark, data_dir, "report_periods"), horizon(digests))
    return sketches.estimate_active_users(ledger, periods, digests.read())


def approx_log_window_users(
    spark: SparkSession, data_dir: str, as_of: date = TODAY, days: int = 30
) -> DataFrame:
    """Estimate distinct users per action over rolling windows longer than the log's retention."""
    warehouse = Warehouse.scratch(spark)
    append_log_user_digests(warehouse, read_log(spark, data_dir))
    digests = warehouse.table(ACTION_USER_DIGESTS).read()
    return sketches.estimate_rolling_users(
        digests, RetentionPolicy(as_of).first_day, as_of, days
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of operation values per country and type."""
    return sketches.estimate_amount_quantiles(load_ledger(spark, data_dir))


def approx_heavy_users(
    spark: SparkSession, data_dir: str, one_in: int = 100
) -> DataFrame:
    """Find heavy hitters: users who account for at least ``1 / one_in`` of a type's operations."""
    type_opers = read_table(spark, data_dir, "type_opers")
    return sketches.find_heavy_hitters(
        read_operations(spark, data_dir), type_opers, one_in
    )


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users connected by shared devices and count each group's operations."""
    return links.group_linked_users(
        read_log(spark, data_dir), read_operations(spark, data_dir)
    )


def amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plausible amount limits per operation type to catch mistyped amounts."""
    return limits.compute_amount_limits(load_ledger(spark, data_dir))


def turnover_forecast(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Forecast each country's turnover and commission for the coming week."""
    return forecast.forecast_week(
        build_daily_summary(load_ledger(spark, data_dir)), as_of
    )


def user_segments(spark: SparkSession, data_dir: str, count: int = 4) -> DataFrame:
    """Segment users by operation frequency, amount and direction."""
    return segments.segment_users(
        segments.compute_user_features(load_ledger(spark, data_dir)), count
    )


def unusual_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation's anomaly score against its user's baseline, with the main reason."""
    return unusual.score_operations(
        load_ledger(spark, data_dir), read_log(spark, data_dir)
    )
