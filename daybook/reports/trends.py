"""Weekly, monthly and sliding-window aggregations of the daily summary."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import money
from daybook.functions.calendar import DAY, is_in_day_range, explode_days
from daybook.functions.money import MEASURES
from daybook.model import Ledger
from daybook.reports.turnover import with_names


def period_turnover(summary: DataFrame, ledger: Ledger) -> DataFrame:
    """Aggregate weekly and monthly measures by country and type. Weeks start on Monday."""
    keys = ["grain", "period_start", "id_country", "id_type_oper"]
    totals = (
        summary.selectExpr("*", "explode(array('week', 'month')) AS grain")
        .withColumn("period_start", F.expr("trunc(report_date, grain)"))
        .groupBy(*keys)
        .agg(F.expr("count(*) AS n_days"), *money.sums(MEASURES))
        .withColumns({name: money.truncate_amount(name) for name in MEASURES})
    )
    return with_names(totals, ledger).select(
        *keys, "name_country", "name_oper", "n_days", *MEASURES
    )


def turnover_trend(
    summary: DataFrame, countries: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return daily turnover per country from ``first_day`` to ``last_day``, filling gaps with 0.

    Also includes the day-over-day change, the rolling seven-day sum and the month-to-date total,
    all of which take data before ``first_day`` into account.
    """
    lookback_start = min(first_day - 6 * DAY, first_day.replace(day=1))
    daily_turnover = (
        summary.where(is_in_day_range("report_date", lookback_start, last_day + DAY))
        .groupBy("id_country", "report_date")
        .agg(*money.sums(["turnover"]))
    )
    date_spine = countries.select("id_country").withColumn(
        "report_date", explode_days(lookback_start, last_day)
    )
    country_window = "PARTITION BY id_country ORDER BY report_date"
    month_window = (
        "PARTITION BY id_country, trunc(report_date, 'month') ORDER BY report_date"
    )
    metrics = {
        "turnover": F.col("turnover"),
        "day_change": money.subtract_exact(
            "turnover", f"lag(turnover) OVER ({country_window})"
        ),
        "turnover_7d": F.expr(
            f"sum(turnover) OVER ({country_window} ROWS 6 PRECEDING)"
        ),
        "month_to_date": F.expr(f"sum(turnover) OVER ({month_window})"),
    }
    return (
        date_spine.join(daily_turnover, ["id_country", "report_date"], "left")
        .withColumn("turnover", F.expr("coalesce(turnover, 0)"))
        .withColumns(metrics)
        .where(is_in_day_range("report_date", first_day))
        .withColumns({name: money.truncate_amount(name) for name in metrics})
    )
