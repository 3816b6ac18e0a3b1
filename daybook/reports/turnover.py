"""Turnover, commission and net by country and operation type, in the base currency."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions import money
from daybook.functions.money import MEASURES
from daybook.model import Ledger, Period
from daybook.operators.joins import join_small
from daybook.operators.periods import PeriodSet
from daybook.operators.pricing import aggregate_by_country_type

_NAME_COLUMNS = ["name_country", "name_oper"]
_SUM_COLUMNS = ["id_country", "id_type_oper", *MEASURES]


def turnover_report(
    ledger: Ledger,
    period: Period,
    summary: DataFrame | None = None,
    cutoff_date: date | None = None,
) -> DataFrame:
    """Build the report for one period, with subtotals after their details and the grand total last.

    Given a daily ``summary`` that is complete before ``cutoff_date``, full days are read from it
    and only the remainder from raw operations. Summarized days are not repriced.
    """
    ledger = ledger.where(period.covers())
    if summary is None:
        return roll_up(aggregate_by_country_type(ledger), ledger)
    raw_totals = aggregate_by_country_type(
        ledger.where(~period.on_whole_day("op_date", cutoff_date))
    )
    stored_totals = summary.where(period.on_whole_day("report_date", cutoff_date))
    return roll_up(
        raw_totals.select(*_SUM_COLUMNS).union(stored_totals.select(*_SUM_COLUMNS)),
        ledger,
    )


def turnover_reports(
    ledger: Ledger, periods: PeriodSet, summary: DataFrame
) -> DataFrame:
    """Build a report per ``period_id`` from the summary and one scan of the remaining hours."""
    raw_ledger = ledger.using(
        operations=periods.slice(periods.unstored(ledger.operations))
    )
    raw_totals = aggregate_by_country_type(raw_ledger, ["slice_start"]).drop(
        "n_operations"
    )
    return roll_up(periods.combine(summary, raw_totals), ledger, by=["period_id"])


def summarize_period_coverage(operations: DataFrame, periods: PeriodSet) -> DataFrame:
    """Return each period's summarized full days and the operation counts in and outside them."""
    slice_counts = periods.slice(operations).groupBy("slice_start").count()
    period_counts = (
        periods.spread(slice_counts)
        .groupBy("period_id")
        .agg(
            F.expr("sum(count) FILTER (WHERE on_stored_day) AS n_stored"),
            F.expr("sum(count) FILTER (WHERE NOT on_stored_day) AS n_raw"),
        )
    )
    day_ranges = periods.periods.select("period_id", "first_day", "last_day")
    return day_ranges.join(period_counts, "period_id", "left").fillna(
        0, ["n_stored", "n_raw"]
    )


def with_names(totals: DataFrame, ledger: Ledger) -> DataFrame:
    """Join the current country and operation type names to ``totals`` by id."""
    with_countries = join_small(totals, ledger.countries, "id_country")
    return join_small(
        with_countries, ledger.type_opers.drop("comission"), "id_type_oper"
    )


def roll_up(totals: DataFrame, ledger: Ledger, by: Sequence[str] = ()) -> DataFrame:
    """Roll up exact totals keyed by id into a sorted report for each ``by`` group.

    Ids that share a name are merged. ``level`` distinguishes detail rows (0), country subtotals (1)
    and the grand total (2). The name columns cannot, since a name may itself be null.
    """
    label_expr = """CASE level WHEN 0 THEN name_country
                          WHEN 1 THEN concat('Total for country ', name_country, ':')
                          ELSE 'Total for all countries:' END AS name_country"""
    return (
        with_names(totals, ledger)
        .groupingSets(
            [[*by, *_NAME_COLUMNS], [*by, "name_country"], [*by]], *by, *_NAME_COLUMNS
        )
        .agg(
            F.expr(
                "CAST(grouping(name_country) + grouping(name_oper) AS INT) AS level"
            ),
            *money.sums(MEASURES),
        )
        .orderBy(*by, F.expr("level = 2"), "name_country", "level", "name_oper")
        .withColumns({name: money.truncate_amount(name) for name in MEASURES})
        .selectExpr(*by, label_expr, "name_oper", "level", *MEASURES)
    )


def transform_dimension_names(
    ledger: Ledger, normalize: Callable[[str], Column]
) -> Ledger:
    """Return the ledger with country and type names normalized, so that reports merge variants."""
    return ledger.using(
        countries=ledger.countries.withColumn(
            "name_country", normalize("name_country")
        ),
        type_opers=ledger.type_opers.withColumn("name_oper", normalize("name_oper")),
    )


def folded(name: str) -> Column:
    """Lowercase a name column and trim its trailing spaces."""
    return F.lower(F.rtrim(name))


def first_spelling(name: str) -> Column:
    """Return the minimum of the names that match, ignoring case, accents and trailing spaces."""
    return F.expr(
        f"min({name}) OVER (PARTITION BY collate(rtrim({name}), 'UNICODE_CI_AI'))"
    )
