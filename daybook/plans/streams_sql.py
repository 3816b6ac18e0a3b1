"""DuckDB reference queries for the final results of the streaming plans."""

from daybook.plans.shared_sql import (
    OPERATION_ARRIVALS,
    ORDER_BY_POPULARITY,
    PAYLOAD_BYTES,
    STATEMENT_SUMS,
    UPDATED_USERS,
    country_report_sql,
    daily_summary_sql,
    operations_with_country_sql,
    priced_operations_sql,
)

CLOSED_DAYS = daily_summary_sql(
    operations_with_country_sql(OPERATION_ARRIVALS),
    "NOT is_late AND dt::DATE < (SELECT max(dt::DATE) FROM operations)",
)

LIVE_SUMMARY = daily_summary_sql(operations_with_country_sql(), "true")

LIVE_REPORT = f"""
    SELECT * EXCLUDE (row_no)
    FROM ({country_report_sql(f"(FROM {operations_with_country_sql()} WHERE dt >= '2019-06-01')")})"""

USER_TOTALS = f"""
    SELECT id_user, count(*) AS n_operations, max(dt) AS last_dt, {STATEMENT_SUMS}
    FROM {priced_operations_sql()} GROUP BY id_user"""

HOURLY_POPULARITY = f"""
    SELECT *, row_number() OVER (PARTITION BY hour_start {ORDER_BY_POPULARITY})::INT AS popularity
    FROM (SELECT date_trunc('hour', dt) AS hour_start, id_type_oper, name_oper,
                 count(*) AS n_operations
          FROM operations JOIN type_opers USING (id_type_oper) GROUP BY ALL)"""

CURRENT_USERS = f"SELECT * FROM {UPDATED_USERS}"

RETAINED_LOG_DAYS = f"""
    SELECT dt::DATE AS log_date, count(*) AS n_rows, count(DISTINCT id_user) AS n_users,
           {PAYLOAD_BYTES} AS payload_bytes
    FROM log_check_user WHERE dt >= '2019-05-21' GROUP BY ALL"""
