"""Outlier limits for amounts per operation type, computed by sigma clipping on a log scale.

Clipping takes many iterations but only removes values from the two tails. The bulk of each type's
distribution is therefore aggregated to its moments once, and the iterations scan only the few tail
values. If the limits move inside the bulk, the values are split again to keep the result exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.model import Ledger
from daybook.operators.joins import join_small
from daybook.operators.pricing import with_base_value
from daybook.sources.scratch import materialize, create_small_df, stage

SIGMAS = 3
LIMIT_TOLERANCE = 1e-9
BULK_SIGMAS = 2


class _Interval(NamedTuple):
    low: float
    high: float

    def clamped_to(self, outer: _Interval) -> _Interval:
        return _Interval(max(self.low, outer.low), min(self.high, outer.high))


class _Moments(NamedTuple):
    count: int = 0
    mean: float = 0.0
    variance: float = 0.0

    def pooled_with(self, other: _Moments) -> _Moments:
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        weight = other.count / count
        delta = other.mean - self.mean
        variance = (1 - weight) * (
            self.variance + weight * delta**2
        ) + weight * other.variance
        return _Moments(count, self.mean + weight * delta, variance)

    def around(self, sigmas: float, tolerance: float = 0.0) -> _Interval:
        half_width = sigmas * math.sqrt(self.variance) + tolerance
        return _Interval(self.mean - half_width, self.mean + half_width)


@dataclass
class _ClippingState:
    """Clipping state for one operation type. Values within the ``kept`` interval are retained."""

    moments: _Moments
    kept: _Interval
    n_rounds: int = 0
    settled: bool = False

    def observe(self, moments: _Moments) -> None:
        self.settled = moments.count == self.moments.count
        if not self.settled:
            self.moments = moments
            self.kept = moments.around(SIGMAS, LIMIT_TOLERANCE).clamped_to(self.kept)
            self.n_rounds += 1


def compute_amount_limits(ledger: Ledger) -> DataFrame:
    """Compute the typical value and outlier limits per operation type, in the base currency.

    Log values more than three standard deviations from their mean are removed iteratively until
    convergence. ``n_rounds`` counts the iterations that removed at least one value.
    """
    values = stage(
        with_base_value(ledger)
        .where("value > 0")
        .selectExpr("id_type_oper", "ln(value) x")
    )
    states = {
        key: _ClippingState(moments, moments.around(SIGMAS, LIMIT_TOLERANCE))
        for key, moments in _compute_moments(values).items()
    }
    while unconverged := {
        key: state for key, state in states.items() if not state.settled
    }:
        _clip_tails(values, unconverged)

    round_counts = create_small_df(
        values.sparkSession,
        [(key, state.n_rounds) for key, state in states.items()],
        "id_type_oper BIGINT, n_rounds INT",
    )
    clipped_stats = (
        _flag_within_interval(
            values, {key: state.kept for key, state in states.items()}
        )
        .groupBy("id_type_oper")
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr("count_if(inside) AS n_kept"),
            F.expr("avg(x) FILTER (WHERE inside) AS mean"),
            F.expr(f"{SIGMAS} * stddev_pop(x) FILTER (WHERE inside) AS reach"),
        )
    )
    return join_small(clipped_stats, round_counts, "id_type_oper").selectExpr(
        "id_type_oper",
        "n_values",
        "n_kept",
        "n_rounds",
        "exp(mean - reach) AS low_limit",
        "exp(mean) AS typical",
        "exp(mean + reach) AS high_limit",
    )


def _clip_tails(values: DataFrame, states: dict[int, _ClippingState]) -> None:
    """Clip each type until it converges or its limits move inside its bulk interval."""
    bulk = {
        key: s.moments.around(BULK_SIGMAS).clamped_to(s.kept)
        for key, s in states.items()
    }
    flagged = _flag_within_interval(values, bulk)
    bulk_moments = _compute_moments(flagged.where("inside"))
    tails = materialize(flagged.where("NOT inside").drop("inside"))

    while intervals := {
        key: state.kept
        for key, state in states.items()
        if not state.settled and bulk[key].clamped_to(state.kept) == bulk[key]
    }:
        tail_moments = _compute_moments(
            _flag_within_interval(tails, intervals).where("inside")
        )
        for key in intervals:
            inner, outer = (
                stats.get(key, _Moments()) for stats in (bulk_moments, tail_moments)
            )
            states[key].observe(inner.pooled_with(outer))


def _flag_within_interval(
    values: DataFrame, intervals: dict[int, _Interval]
) -> DataFrame:
    """Filter to the given types and flag whether each value is ``inside`` its type's interval."""
    bounds = create_small_df(
        values.sparkSession,
        [(key, *interval) for key, interval in intervals.items()],
        "id_type_oper BIGINT, low DOUBLE, high DOUBLE",
    )
    return join_small(values, bounds, "id_type_oper").selectExpr(
        "id_type_oper", "x", "x >= low AND x <= high AS inside"
    )


def _compute_moments(values: DataFrame) -> dict[int, _Moments]:
    per_type = values.groupBy("id_type_oper").agg(
        F.count("x"), F.avg("x"), F.var_pop("x")
    )
    return {key: _Moments(*moments) for key, *moments in per_type.collect()}
