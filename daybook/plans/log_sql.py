"""DuckDB reference queries for the log plans."""

from daybook.plans.shared_sql import (
    IN_PERIOD,
    PAYLOAD_BYTES,
    PAYLOAD_MEMBERS,
    daily_summary_sql,
    is_json_sql,
    operations_with_country_sql,
)

_PARTITION_LABEL = "'P' || ((log_date - DATE '1970-01-01' + 1) * 86400)"

STORED_LOG = "SELECT dt::DATE AS log_date, * FROM log_check_user"

_DAY_COUNTS = f"(SELECT log_date, count(*) AS n_rows FROM ({STORED_LOG}) GROUP BY ALL)"

RETAINED_LOG = f"{STORED_LOG} WHERE dt >= '2019-05-21'"

LOG_INGEST = f"""
    SELECT dt::DATE AS log_date, count(*) AS n_read,
           count(*) FILTER ({is_json_sql("incoming_params")} IS NOT FALSE
                            AND {is_json_sql("other_params")} IS NOT FALSE) AS n_loaded,
           n_read - n_loaded AS n_rejected
    FROM log_check_user GROUP BY log_date"""

PARTITION_INVENTORY = f"""
    SELECT log_date, {_PARTITION_LABEL} AS partition_label, count(*) AS n_rows, min(dt) AS first_dt,
           max(dt) AS last_dt, {PAYLOAD_BYTES} AS payload_bytes
    FROM ({STORED_LOG}) GROUP BY log_date"""

RETENTION_PLAN = f"""
    SELECT log_date, {_PARTITION_LABEL} AS partition_label, coalesce(n_rows, 0) AS n_rows,
           CASE WHEN log_date < '2019-05-21' THEN 'drop' WHEN n_rows IS NULL THEN 'missing'
                ELSE 'keep' END AS action
    FROM {_DAY_COUNTS}
    FULL JOIN (SELECT DATE '2019-05-21' + range::INT AS log_date FROM range(19)) USING (log_date)"""

RETENTION_SUMMARY = f"""
    SELECT action, count(*) AS n_days, sum(n_rows)::BIGINT AS n_rows,
           string_agg(partition_label, ',' ORDER BY log_date) AS partition_labels
    FROM ({RETENTION_PLAN}) GROUP BY action"""

ROTATION_RUNS = f"""
    WITH runs AS (
        SELECT *, lag(run_date) OVER (ORDER BY run_no) AS previous
        FROM (VALUES (1, DATE '2019-05-26'), (2, DATE '2019-05-27'), (3, DATE '2019-05-30'),
                     (4, DATE '2019-05-30'), (5, DATE '2019-06-05')) runs (run_no, run_date))
    SELECT run_no, run_date,
           coalesce(sum(n_rows) FILTER ((log_date <= previous) IS NOT TRUE), 0)::BIGINT
               AS n_appended,
           string_agg(log_date::VARCHAR, ',' ORDER BY log_date) FILTER (log_date < run_date - 15)
               AS dropped_days,
           coalesce(sum(n_rows) FILTER (log_date < run_date - 15), 0)::BIGINT AS n_dropped,
           coalesce(sum(n_rows) FILTER (log_date >= run_date - 15), 0)::BIGINT AS n_kept
    FROM runs LEFT JOIN {_DAY_COUNTS}
      ON log_date <= run_date AND (log_date < previous - 15) IS NOT TRUE
    GROUP BY run_no, run_date"""

ROTATION_DURING_APPEND = f"""
    SELECT log_date, count(*) FILTER (minute(dt) % 2 = 0) AS n_before,
           count(*) FILTER (minute(dt) % 2 = 1 OR log_date >= '2019-05-21') AS n_between,
           count(*) FILTER (log_date >= '2019-05-21') AS n_after,
           CASE WHEN log_date >= '2019-05-21' THEN {PAYLOAD_BYTES} ELSE 0 END AS payload_bytes
    FROM ({STORED_LOG}) GROUP BY log_date"""

LOG_DIGEST = f"""
    SELECT log_date, id_action, message, count(*) AS n_rows, count(DISTINCT id_user) AS n_users
    FROM ({STORED_LOG}) WHERE log_date < '2019-05-21' GROUP BY ALL"""

LOG_DAY_CONTENTS = f"""
    SELECT log_date, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct_rows
    FROM (SELECT *, count(*) AS copies FROM ({STORED_LOG}) GROUP BY ALL) GROUP BY log_date"""

UPKEEP_RUNS = f"""
    WITH summary AS ({daily_summary_sql(operations_with_country_sql())}),
    calls AS (
        SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS previous
        FROM (VALUES (DATE '2019-06-01'), (DATE '2019-06-02'), (DATE '2019-06-05')) calls (as_of))
    SELECT as_of,
           (SELECT count(*) FROM summary
            WHERE report_date < as_of AND (report_date < previous) IS NOT TRUE) AS n_summary_added,
           (SELECT count(*) FROM log_check_user
            WHERE dt < as_of - 15 AND (dt < previous - 15) IS NOT TRUE) AS n_log_dropped,
           (SELECT count(*) FROM summary WHERE report_date < as_of) AS n_summary_rows,
           (SELECT max(report_date) FROM summary WHERE report_date < as_of) AS last_stored_day,
           (SELECT sum(turnover) FROM summary WHERE report_date < as_of) AS stored_turnover,
           (SELECT count(*) FROM log_check_user WHERE dt >= as_of - 15) AS n_log_rows
    FROM calls"""

LOG_PAYLOAD_KEYS = f"""
    SELECT column_name, key AS key_name,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
                ELSE 'number' END AS value_type,
           count(*) AS n_rows, min(dt) AS first_dt, max(dt) AS last_dt
    FROM {PAYLOAD_MEMBERS} GROUP BY ALL"""

LOG_SESSIONS = """
    WITH marked AS (
        SELECT *, dt > lag(dt) OVER (PARTITION BY id_user ORDER BY dt) + INTERVAL 1800 SECOND
                  AS after_silence
        FROM log_check_user WHERE id_user IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY id_user ORDER BY dt) AS visit
        FROM marked),
    sessions AS (
        SELECT id_user, min(dt) AS session_start, max(dt) AS session_end, count(*) AS n_rows,
               count(DISTINCT id_action) AS n_actions
        FROM numbered GROUP BY id_user, visit)
    SELECT sessions.*, count(id_operation) AS n_operations
    FROM sessions LEFT JOIN operations
      ON operations.id_user = sessions.id_user AND dt BETWEEN session_start AND session_end
    GROUP BY ALL"""

OPERATION_LAST_CHECK = """
    SELECT id_operation, o.id_user, o.dt, c.dt AS check_dt, id_action, message
    FROM operations o LEFT JOIN log_check_user c
      ON c.id_user = o.id_user AND c.dt BETWEEN o.dt - INTERVAL 600 SECOND AND o.dt
    QUALIFY row_number() OVER (
        PARTITION BY id_operation
        ORDER BY c.dt DESC, id_action DESC NULLS LAST, message DESC NULLS LAST) = 1"""

DORMANT_USERS = f"""
    SELECT id_user, id_country,
           (SELECT max(dt) FROM operations
            WHERE operations.id_user = users.id_user AND dt < '2019-06-01 14:00:00')
               AS last_operation_dt,
           (SELECT count(*) FROM log_check_user
            WHERE log_check_user.id_user = users.id_user AND {IN_PERIOD}) AS n_log_rows
    FROM users WHERE id_user NOT IN (SELECT id_user FROM operations WHERE {IN_PERIOD})"""
