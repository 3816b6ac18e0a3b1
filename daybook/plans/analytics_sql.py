"""DuckDB reference queries for the exact results that the analytics plans compute or estimate."""

from daybook.plans.shared_sql import PAYLOAD_MEMBERS

EXACT_ACTIVE_USERS = """
    SELECT period_id, id_country, count(*) AS n_operations, count(DISTINCT id_user) AS n_users
    FROM operations JOIN users USING (id_user) JOIN countries USING (id_country)
    JOIN report_periods ON dt BETWEEN dt_from AND dt_to
    GROUP BY period_id, ROLLUP (id_country)"""

EXACT_WINDOW_USERS = """
    SELECT window_end, id_action, count(*) AS n_rows, count(DISTINCT id_user) AS n_users
    FROM (SELECT DATE '2019-05-21' + range::INT AS window_end FROM range(16))
    JOIN log_check_user ON dt::DATE BETWEEN window_end - 29 AND window_end
    WHERE id_user IS NOT NULL GROUP BY ALL"""

HEAVY_USERS = """
    SELECT id_type_oper, id_user, count(*) AS n_operations,
           sum(count(*)) OVER (PARTITION BY id_type_oper)::BIGINT AS type_operations
    FROM operations JOIN type_opers USING (id_type_oper)
    GROUP BY id_type_oper, id_user QUALIFY n_operations * 100 >= type_operations"""

LINKED_USERS = f"""
    WITH RECURSIVE devices AS MATERIALIZED (
        SELECT DISTINCT id_user, value ->> '$' AS device FROM {PAYLOAD_MEMBERS}
        WHERE column_name = 'incoming_params' AND key = 'device' AND type = 'VARCHAR'
          AND id_user IS NOT NULL AND device <> ''),
    reached (id_user, other) AS (
        SELECT id_user, id_user FROM devices
        UNION
        SELECT reached.id_user, far.id_user
        FROM reached JOIN devices near ON near.id_user = other JOIN devices far USING (device)),
    members AS (
        SELECT id_user, min(other) AS group_id,
               (SELECT count(*) FROM operations WHERE operations.id_user = reached.id_user) AS n
        FROM reached GROUP BY id_user)
    SELECT id_user, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
           sum(n) OVER (PARTITION BY group_id)::BIGINT AS group_operations
    FROM members"""
