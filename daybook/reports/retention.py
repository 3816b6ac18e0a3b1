"""Daily partition statistics and retention planning for the log."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import (
    DAY,
    is_in_day_range,
    explode_days,
    to_sql_literal,
    partition_label,
)
from daybook.schemas import PAYLOAD_COLUMNS

RETENTION_DAYS = 15
DAYS_AHEAD = 3


@dataclass(frozen=True)
class RetentionPolicy:
    """Log retention policy that keeps ``as_of``, the ``keep_days`` before it and all later days."""

    as_of: date
    keep_days: int = RETENTION_DAYS

    def __post_init__(self) -> None:
        if self.keep_days < 0:
            raise ValueError(f"keep_days must not be negative, got {self.keep_days}")

    @property
    def first_day(self) -> date:
        """The earliest retained day."""
        return self.as_of - self.keep_days * DAY

    def retained(self, log: DataFrame) -> DataFrame:
        """Return the log rows that have not expired."""
        return log.where(is_in_day_range("log_date", self.first_day))


def summarize_log_partitions(log: DataFrame) -> DataFrame:
    """Return each non-empty partition's label, row and user counts, time range and payload bytes."""
    payload_bytes = " + ".join(
        f"coalesce(octet_length({name}), 0L)" for name in PAYLOAD_COLUMNS
    )
    partition_stats = log.groupBy("log_date").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT id_user) AS n_users"),
        F.expr("min(dt) AS first_dt"),
        F.expr("max(dt) AS last_dt"),
        F.expr(f"sum({payload_bytes}) AS payload_bytes"),
    )
    return partition_stats.withColumn("partition_label", partition_label("log_date"))


def build_retention_plan(log: DataFrame, policy: RetentionPolicy) -> DataFrame:
    """Assign each existing or expected daily partition an ``action``: drop, keep or missing.

    Partitions are expected from the first retained day until ``DAYS_AHEAD`` days after ``as_of``.
    Missing partitions need no setup, since they are created on first write.
    """
    expected_days = explode_days(policy.first_day, policy.as_of + DAYS_AHEAD * DAY)
    date_spine = log.sparkSession.range(0, 1, 1, 1).select(
        expected_days.alias("log_date"), F.lit(0)
    )
    return (
        log.selectExpr("log_date", "1 AS n_rows")
        .union(date_spine)
        .groupBy("log_date")
        .agg(F.expr("sum(n_rows) AS n_rows"))
        .withColumn("partition_label", partition_label("log_date"))
        .selectExpr(
            "log_date",
            "partition_label",
            "n_rows",
            f"""CASE WHEN log_date < {to_sql_literal(policy.first_day)} THEN 'drop'
                     WHEN n_rows = 0 THEN 'missing'
                     ELSE 'keep' END AS action""",
        )
    )


def summarize_plan(plan: DataFrame) -> DataFrame:
    """Summarize a retention plan by action, listing the partitions in date order."""
    labels = "listagg(partition_label, ',') WITHIN GROUP (ORDER BY log_date)"
    return plan.groupBy("action").agg(
        F.expr("count(*) AS n_days"),
        F.expr("sum(n_rows) AS n_rows"),
        F.expr(f"{labels} AS partition_labels"),
    )


def rotation_totals() -> list[Column]:
    """Return aggregates for a retention plan's ``dropped_days`` and dropped and kept row counts."""
    dropped_day = "IF(action = 'drop', CAST(log_date AS STRING), NULL)"
    return [
        F.expr(
            f"listagg({dropped_day}, ',') WITHIN GROUP (ORDER BY log_date) AS dropped_days"
        ),
        F.expr("sum(IF(action = 'drop', n_rows, 0)) AS n_dropped"),
        F.expr("sum(IF(action = 'keep', n_rows, 0)) AS n_kept"),
    ]
