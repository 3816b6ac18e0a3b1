"""User statements: operations by type, plus a total, in the user's and the base currency."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import money
from daybook.functions.money import BASE_MEASURES, MEASURES
from daybook.model import Ledger, Period
from daybook.operators import pricing
from daybook.operators.joins import lookup
from daybook.operators.ordered import aggregate_preceding_rows
from daybook.sources.scratch import stage

_SERIES_KEY = ["id_user", "id_type_oper", "move"]

# The seven exact sums per statement line use far more memory than the shuffled input amounts,
# so tasks are sized by line count rather than by input bytes.
_LINES_PER_TASK = 250_000


def user_report(ledger: Ledger, id_user: int, period: Period) -> DataFrame:
    """Build one user's statement for a period, ordered by operation type id with the total last."""
    is_user = F.col("id_user") == id_user
    operations = ledger.operations.where(is_user & period.covers())
    amounts = pricing.sum_amounts(operations, ["id_user"])
    amounts = amounts.join(ledger.users.where(is_user), "id_user")
    return _build_statements(amounts, ledger, ["id_user"]).orderBy(
        "level", "id_type_oper"
    )


def monthly_statements(ledger: Ledger) -> DataFrame:
    """Build a statement for each user and calendar month that has operations."""
    operations = ledger.operations.withColumn(
        "month_start", F.trunc("op_date", "month")
    )
    amounts = pricing.sum_amounts(operations, ["id_user", "month_start"])
    amounts = _repartition_statements(amounts, "id_user", max_lines=operations.count())
    return _build_statements(
        amounts.join(ledger.users, "id_user"), ledger, ["id_user", "month_start"]
    )


def build_requested_statements(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Build a statement for each ``(statement_id, id_user, dt_from, dt_to)`` that has operations.

    A direct join would pair every request of a high-volume user with each of that user's
    operations. Instead, both bounds of a request are inserted into the user's timeline, and the
    statement is the running total at its end minus the running total at its start. The cost scales
    with the sum of the operation and request counts rather than their product.
    """
    requests = requests.where("dt_from <= dt_to")
    user_ranges = requests.groupBy("id_user").agg(
        F.expr("min(dt_from) AS dt_from"), F.expr("max(dt_to) AS dt_to")
    )
    request_stats = requests.selectExpr("min(dt_from)", "max(dt_to)", "count(*)")
    earliest, latest, n_requests = request_stats.first()
    in_requested_range = Period(earliest, latest).covers() if earliest else F.lit(False)
    operations = ledger.operations.where(in_requested_range)
    operations = pricing.filter_known_keys(
        operations, ledger.type_opers, "id_type_oper"
    )
    operations = stage(
        lookup(operations, user_ranges, "id_user", spread_by="id_operation")
        .where("dt BETWEEN dt_from AND dt_to")
        .select(*_SERIES_KEY, "dt", "id_operation", "amount_oper")
    )
    series = operations.select(*_SERIES_KEY).distinct()
    requests = lookup(
        requests, ledger.users.select("id_user", "id_currency"), "id_user"
    )

    # On timestamp ties, a start bound (side -1) sorts before operations (0) and an end (1) after.
    bounds = lookup(requests, series, "id_user").selectExpr(
        *_SERIES_KEY,
        "statement_id",
        "id_currency",
        "stack(2, -1, dt_from, 1, dt_to) AS (side, dt)",
    )
    timeline = operations.selectExpr("*", "0 AS side", "1 AS n_operations").unionByName(
        bounds, allowMissingColumns=True
    )
    running_totals = aggregate_preceding_rows(
        timeline,
        _SERIES_KEY,
        ["dt", "side", "id_operation", "statement_id"],
        {"amount_so_far": ("sum", "amount_oper"), "n_so_far": ("sum", "n_operations")},
    )
    amounts = (
        running_totals.where("side <> 0")
        .groupBy("statement_id", "id_currency", *_SERIES_KEY)
        .agg(
            F.expr("sum(side * amount_so_far) AS amount_oper"),
            F.expr("sum(side * n_so_far) AS n_operations"),
        )
        .where("n_operations > 0")
    )
    amounts = _repartition_statements(
        amounts, "statement_id", max_lines=n_requests * ledger.type_opers.count()
    )
    return _build_statements(amounts, ledger, ["statement_id", "id_user"])


def _repartition_statements(amounts: DataFrame, key: str, max_lines: int) -> DataFrame:
    """Repartition by ``key`` so that each task can aggregate whole statements in memory."""
    parallelism = amounts.sparkSession.sparkContext.defaultParallelism
    return amounts.repartition(
        max(math.ceil(max_lines / _LINES_PER_TASK), parallelism), key
    )


def _build_statements(
    amounts: DataFrame, ledger: Ledger, keys: Sequence[str]
) -> DataFrame:
    """Build one statement per ``keys`` group from aggregated amounts that include ``id_currency``.

    A statement has a single currency, so conversion happens after aggregation. Each amount is
    exploded into its detail line (level 0) and the total (1). Unlike grouping sets, this avoids a
    shuffle if the amounts are already partitioned by one of the ``keys``.
    """
    lines = (
        pricing.with_measures(amounts, ledger.type_opers)
        .withColumn("level", F.expr("explode(array(0, 1))"))
        .withColumn("id_type_oper", F.expr("IF(level = 0, id_type_oper, NULL)"))
        .withColumn("name_oper", F.expr("IF(level = 0, name_oper, 'Total:')"))
        .groupBy(*keys, "id_currency", "id_type_oper", "name_oper", "level")
        .agg(*money.sums(MEASURES))
    )
    return (
        pricing.with_base_measures(pricing.with_rates(lines, ledger.currencies))
        .withColumns(
            {name: money.truncate_amount(name) for name in MEASURES + BASE_MEASURES}
        )
        .select(*keys, "id_type_oper", "name_oper", "level", *MEASURES, *BASE_MEASURES)
    )
