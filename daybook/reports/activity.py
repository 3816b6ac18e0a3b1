"""Reports that correlate the action log with operations."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import to_sql_literal, is_in_days, time_slot
from daybook.functions.json_text import deduplicate_members, get_member_types
from daybook.model import Period
from daybook.operators.joins import lookup
from daybook.operators.ordered import aggregate_preceding_rows
from daybook.schemas import PAYLOAD_COLUMNS
from daybook.sources.scratch import stage

CHECK_VALID_FOR = timedelta(minutes=10)
SESSION_GAP = timedelta(minutes=30)


def find_dormant_users(
    users: DataFrame, operations: DataFrame, log: DataFrame, period: Period
) -> DataFrame:
    """Find users with no operations in the period.

    Each row includes the time of the user's last earlier operation and their log row count for
    the period.
    """
    last_operations = (
        operations.where(Period(datetime.min, period.end).covers())
        .groupBy("id_user")
        .agg(F.expr("max(dt) AS last_operation_dt"))
    )
    log_counts = (
        log.where(period.covers("log_date"))
        .groupBy("id_user")
        .agg(F.expr("count(*) AS n_rows"))
    )
    return (
        users.join(last_operations, "id_user", "left")
        .where(
            f"last_operation_dt IS NULL OR last_operation_dt < {to_sql_literal(period.start)}"
        )
        .join(log_counts, "id_user", "left")
        .selectExpr(
            "id_user",
            "id_country",
            "last_operation_dt",
            "coalesce(n_rows, 0) AS n_log_rows",
        )
    )


def with_last_check(
    operations: DataFrame, log: DataFrame, tolerance: timedelta = CHECK_VALID_FOR
) -> DataFrame:
    """As-of join each operation to the user's latest log row.

    Adds ``check_dt``, ``id_action`` and ``message``, which are null if the user has no log row
    within ``tolerance`` at or before the operation. Timestamp ties are broken by the greatest
    action, then the greatest message. Checks and operations are unioned into one timeline per
    user to avoid a many-to-many join.
    """
    checks = (
        log.where("id_user IS NOT NULL")
        .select("id_user", "dt", "id_action", "message")
        .distinct()
        .selectExpr(
            "id_user", "dt", "struct(dt AS check_dt, id_action, message) AS logged"
        )
    )
    # Checks have a null id_operation, so they sort before operations with the same timestamp.
    timeline = aggregate_preceding_rows(
        operations.unionByName(checks, allowMissingColumns=True),
        ["id_user"],
        ["dt", "id_operation"],
        {"latest": ("max", "logged")},
        key_source=operations.select("id_user").union(log.select("id_user").dropna()),
    )
    recent_check = F.expr(
        f"IF(dt <= latest.check_dt + {to_sql_literal(tolerance)}, latest, NULL)"
    )
    return (
        timeline.where("logged IS NULL")
        .withColumn("latest", recent_check)
        .select(*operations.columns, "latest.*")
    )


def sessionize_log(
    log: DataFrame, operations: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group each user's log rows into sessions and count the operations in each session.

    A session ends after inactivity longer than ``gap``. Time is bucketed into slots of that length.
    A user's rows in one slot always share a session, so the log is pre-aggregated by user, slot and
    action before it is shuffled by user. For the same reason a slot belongs to at most one session,
    so operations can be matched to sessions with an equi-join.
    """
    slots = (
        log.where("id_user IS NOT NULL")
        .groupBy("id_user", time_slot("dt", gap), "id_action")
        .agg(
            F.expr("min(dt) AS first_dt"),
            F.expr("max(dt) AS last_dt"),
            F.expr("count(*) AS n_rows"),
        )
    )
    window_prefix = "PARTITION BY id_user ORDER BY first_dt, id_action ROWS BETWEEN UNBOUNDED PRECEDING"
    previous_event_dt = f"max(last_dt) OVER ({window_prefix} AND 1 PRECEDING)"
    sessions = (
        slots.selectExpr(
            "*",
            f"first_dt > {previous_event_dt} + {to_sql_literal(gap)} AS after_silence",
        )
        .selectExpr(
            "*",
            f"count_if(after_silence) OVER ({window_prefix} AND CURRENT ROW) AS visit",
        )
        .groupBy("id_user", "visit")
        .agg(
            F.expr("min(first_dt) AS session_start"),
            F.expr("max(last_dt) AS session_end"),
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(DISTINCT id_action) AS n_actions"),
        )
        .drop("visit")
    )
    slot_range = F.sequence(
        time_slot("session_start", gap), time_slot("session_end", gap)
    )
    session_slots = stage(sessions.withColumn("slot", F.explode(slot_range)))
    # Prune operations to session dates: the ledger has far more history than the log, and
    # other dates cannot match.
    session_days_expr = (
        "explode(sequence(CAST(session_start AS DATE), CAST(session_end AS DATE)))"
    )
    days = [
        day
        for (day,) in session_slots.selectExpr(session_days_expr).distinct().collect()
    ]
    operations = operations.where(is_in_days("op_date", days))
    session_operations = lookup(
        operations.select("id_operation", "id_user", "dt").withColumn(
            "slot", time_slot("dt", gap)
        ),
        session_slots,
        ["id_user", "slot"],
        spread_by="id_operation",
    ).where("dt BETWEEN session_start AND session_end")
    return (
        session_slots.unionByName(session_operations, allowMissingColumns=True)
        .groupBy(*sessions.columns)
        .agg(F.expr("count(dt) AS n_operations"))
    )


def unpivot_payloads(log: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot each log row into one ``(column_name, payload)`` row per payload column."""
    return log.unpivot(
        list(id_columns), list(PAYLOAD_COLUMNS), "column_name", "payload"
    )


def profile_payload_keys(log: DataFrame) -> DataFrame:
    """Profile the log's top-level JSON keys and value types, with first and last seen times.

    Payloads have few distinct schemas, so rows are aggregated by schema before exploding the keys.
    """
    aggregations = [
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("min(first_dt) AS first_dt"),
        F.expr("max(last_dt) AS last_dt"),
    ]
    return (
        unpivot_payloads(log, "dt")
        .selectExpr("*", "1 AS n_rows", "dt AS first_dt", "dt AS last_dt")
        .withColumn("shape", get_member_types("payload"))
        .groupBy("column_name", "shape")
        .agg(*aggregations)
        .select("*", F.inline(deduplicate_members("shape")))
        .groupBy("column_name", F.expr("key AS key_name"), F.expr("type AS value_type"))
        .agg(*aggregations)
    )
