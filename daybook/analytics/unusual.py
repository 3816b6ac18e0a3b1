"""Anomaly scores that measure how far each operation deviates from its user's profile.

A profile covers four features: operation type, amount relative to the type, time of day, and
whether a check precedes the operation. Scoring is leave-one-out: an operation is compared with the
user's *other* operations, so it cannot mask its own anomaly. Profiles are smoothed with a
population prior worth ``PRIOR_WEIGHT`` operations, which dominates for users with little history.

Each feature yields a surprisal in nats, and the score is their sum.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import sums
from daybook.model import Ledger
from daybook.operators.joins import join_small, lookup
from daybook.operators.pricing import with_base_value
from daybook.reports.activity import with_last_check
from daybook.sources.scratch import stage

PRIOR_WEIGHT = 5
HOURS_PER_DAYPART = 4

# Sizes use a Student's t-distribution, whose heavy tails stop one outlier dominating the score.
DEGREES_OF_FREEDOM = 8
MIN_SIZE_VARIANCE = 0.01

_DAYPART_COLUMNS = [f"in_part_{part}" for part in range(24 // HOURS_PER_DAYPART)]
_COUNT_COLUMNS = ["n", "checked", *_DAYPART_COLUMNS]
_SMOOTHED_TOTAL_SQL = f"(n_total - 1 + {PRIOR_WEIGHT})"


def score_operations(ledger: Ledger, log: DataFrame) -> DataFrame:
    """Return each priced operation with its four surprisals, ``score`` and ``main_reason``."""
    features = stage(_extract_features(ledger, log))
    feature_stats = stage(_aggregate_features(features))
    baselines = stage(_compute_type_baselines(feature_stats))
    profiles = stage(_build_user_profiles(feature_stats, baselines))
    enriched = lookup(
        features, profiles, ["id_user", "id_type_oper"], spread_by="id_operation"
    )
    return _compute_anomaly_scores(join_small(enriched, baselines, "id_type_oper"))


def _extract_features(ledger: Ledger, log: DataFrame) -> DataFrame:
    """Extract each operation's features. Without a rate, ``size`` uses the original currency."""
    operations = with_base_value(ledger).selectExpr(
        "id_operation",
        "id_user",
        "dt",
        "id_type_oper",
        "ln(1 + abs(IF(base_rate = 0, DOUBLE(amount_oper), value))) AS size",
    )
    return with_last_check(operations, log).selectExpr(
        *operations.columns,
        f"INT(hour(dt) DIV {HOURS_PER_DAYPART}) AS daypart",
        "check_dt IS NOT NULL AS is_checked",
    )


def _aggregate_features(features: DataFrame) -> DataFrame:
    return features.groupBy("id_user", "id_type_oper").agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(is_checked) AS checked"),
        *(
            F.expr(f"count_if(daypart = {part}) AS {name}")
            for part, name in enumerate(_DAYPART_COLUMNS)
        ),
        F.expr("sum(size) AS sizes"),
        F.expr("sum(size * size) AS squares"),
    )


def _compute_type_baselines(feature_stats: DataFrame) -> DataFrame:
    """Compute population baselines, one row per type, with shares smoothed to avoid zeros."""
    shares = ", ".join(
        f"({name} + 1) / (n + {len(_DAYPART_COLUMNS)})" for name in _DAYPART_COLUMNS
    )
    return (
        feature_stats.groupBy("id_type_oper")
        .agg(*sums([*_COUNT_COLUMNS, "sizes", "squares"]))
        .selectExpr(
            "id_type_oper",
            "n / sum(n) OVER () AS usual_type_share",
            "(checked + 1) / (n + 2) AS usual_checked_share",
            f"array({shares}) AS usual_daypart_shares",
            "sizes / n AS usual_size",
            f"greatest(squares / n - pow(sizes / n, 2), {MIN_SIZE_VARIANCE}) AS usual_variance",
        )
    )


def _build_user_profiles(feature_stats: DataFrame, baselines: DataFrame) -> DataFrame:
    """Build one row per user and type, including the user's totals across all types.

    An ``excess`` is the residual of a size from its type's mean, which makes types comparable.
    """
    user_window = "OVER (PARTITION BY id_user)"
    return join_small(feature_stats, baselines, "id_type_oper").selectExpr(
        "id_user",
        "id_type_oper",
        "n AS n_of_type",
        f"sum(n) {user_window} AS n_total",
        f"sum(checked) {user_window} AS n_checked",
        f"array({', '.join(f'sum({name}) {user_window}' for name in _DAYPART_COLUMNS)}) AS n_by_daypart",
        f"sum(sizes - n * usual_size) {user_window} AS excesses",
        f"sum(squares - 2 * sizes * usual_size + n * pow(usual_size, 2)) {user_window} AS excess_squares",
    )


def _compute_anomaly_scores(df: DataFrame) -> DataFrame:
    """Score operations that are already joined to their user profile and type baseline."""
    checked = _categorical_surprisal_sql("n_checked", "usual_checked_share")
    unchecked = _categorical_surprisal_sql(
        "n_total - n_checked", "1 - usual_checked_share"
    )
    surprisals = {
        "type": _categorical_surprisal_sql("n_of_type", "usual_type_share"),
        "size": _size_surprisal_sql(),
        "hour": _categorical_surprisal_sql(
            "n_by_daypart[daypart]", "usual_daypart_shares[daypart]"
        ),
        "check": f"IF(is_checked, {checked}, {unchecked})",
    }
    score_structs = ", ".join(
        f"struct({name}_score AS score, '{name}' AS name)" for name in surprisals
    )
    return df.selectExpr(
        "id_operation",
        "id_user",
        "dt",
        "id_type_oper",
        *(
            f"round({surprisal}, 4) AS {name}_score"
            for name, surprisal in surprisals.items()
        ),
    ).selectExpr(
        "*",
        f"round({' + '.join(f'{name}_score' for name in surprisals)}, 4) AS score",
        f"greatest({score_structs}).name AS main_reason",
    )


def _categorical_surprisal_sql(count: str, prior_share: str) -> str:
    """Build SQL for a category's negative log probability; ``count`` includes the scored row."""
    return (
        f"ln({_SMOOTHED_TOTAL_SQL} / ({count} - 1 + {PRIOR_WEIGHT} * ({prior_share})))"
    )


def _size_surprisal_sql() -> str:
    """Build SQL for the size's surprisal relative to the user's leave-one-out expected size."""
    residual = "(size - usual_size)"
    expected = f"((excesses - {residual}) / n_total)"
    user_sum_squares = f"greatest(excess_squares - pow({residual}, 2) - n_total * pow({expected}, 2), 0)"
    variance = f"({user_sum_squares} + {PRIOR_WEIGHT} * usual_variance) / {_SMOOTHED_TOTAL_SQL}"
    z_squared = f"pow({residual} - {expected}, 2) / ({variance} + {MIN_SIZE_VARIANCE})"
    return (
        f"{(DEGREES_OF_FREEDOM + 1) / 2}D * log1p({z_squared} / {DEGREES_OF_FREEDOM})"
    )
