"""Seven-day forecast of turnover and commission per country."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import DAY, is_in_day_range, to_sql_literal

_MEASURES = ("turnover", "commission")


def forecast_week(summary: DataFrame, as_of: date, weeks: int = 4) -> DataFrame:
    """Forecast the seven days from ``as_of`` for each country active in the preceding ``weeks``.

    The model is ordinary least squares with an intercept per weekday and a shared linear trend,
    which has a closed form over whole weeks. With centred week indices, the weekly slope is
    ``sum(week * y) / (7 * sum(week**2))``, and a weekday's forecast is its mean plus that slope
    times the forecast week's index. Each forecast is therefore a weighted sum of the training days,
    in which days without operations contribute zero.
    """
    if weeks < 2:
        raise ValueError("a trend needs at least two weeks")
    train_start = as_of - 7 * weeks * DAY
    mean_week = (weeks - 1) / 2
    trend_weight = (weeks - mean_week) / (
        7 * sum((week - mean_week) ** 2 for week in range(weeks))
    )

    day_index = f"datediff(report_date, {to_sql_literal(train_start)})"
    daily_totals = (
        summary.where(is_in_day_range("report_date", train_start, as_of))
        .groupBy("id_country", "report_date")
        .agg(*(F.expr(f"DOUBLE(sum({name})) AS {name}") for name in _MEASURES))
        .selectExpr(
            "*",
            f"{day_index} % 7 AS weekday",
            f"{day_index} DIV 7 - {mean_week}D AS week",
        )
    )
    weight = f"IF(weekday = ahead, 1D / {weeks}, 0) + week * {trend_weight!r}D"
    return (
        daily_totals.selectExpr("*", "explode(sequence(0, 6)) AS ahead")
        .withColumn(
            "forecast_date", F.expr(f"date_add({to_sql_literal(as_of)}, ahead)")
        )
        .groupBy("id_country", "forecast_date")
        .agg(*(F.expr(f"sum(({weight}) * {name}) AS {name}") for name in _MEASURES))
    )
