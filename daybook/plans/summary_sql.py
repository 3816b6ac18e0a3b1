"""DuckDB reference queries for the results of the summary plans."""

from daybook.functions.money import MEASURES
from daybook.plans.shared_sql import (
    OPERATION_ARRIVALS,
    IN_CLOSED_DAYS,
    EXACT_SUMS,
    PRICING_COLUMNS,
    RATE_HISTORY,
    UPDATED_USERS,
    VALID_USER_UPDATES,
    VALID_REQUESTS,
    daily_summary_sql,
    operations_with_country_sql,
)


def _incremental_refresh_sql(run_days: list[str]) -> str:
    ctes = ["run_0 AS (SELECT DATE '-infinity' AS report_date)"]
    for run_number, day in enumerate(run_days, start=1):
        ctes.append(f"""run_{run_number} AS (
            SELECT dt::DATE AS report_date, id_country, id_type_oper, DATE '{day}' AS stored_on,
                   {EXACT_SUMS}
            FROM {operations_with_country_sql()}
            WHERE dt < '{day}' AND dt::DATE > (SELECT max(report_date) FROM run_{run_number - 1})
              AND (id_operation >= (SELECT min(id_operation) FROM operations WHERE dt >= '{day}'))
                  IS NOT TRUE
            GROUP BY 1, 2, 3
            UNION ALL BY NAME FROM run_{run_number - 1})""")
    return (
        f"WITH {', '.join(ctes)} FROM run_{len(run_days)} WHERE stored_on IS NOT NULL"
    )


DAILY_CONSOLIDATION = daily_summary_sql(operations_with_country_sql())

DAILY_CONSOLIDATION_AS_OF = f"""
    WITH with_user AS (
        SELECT * EXCLUDE (changed_at, update_id)
        FROM operations JOIN (FROM users UNION ALL BY NAME FROM {VALID_USER_UPDATES}) USING (id_user)
        WHERE changed_at IS NULL OR changed_at < dt::DATE + 1
        QUALIFY row_number() OVER (
            PARTITION BY id_operation ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1),
    with_rate AS (
        SELECT *, {PRICING_COLUMNS}
        FROM with_user JOIN {RATE_HISTORY} USING (id_currency)
        JOIN countries USING (id_country) JOIN type_opers USING (id_type_oper)
        WHERE changed_at < dt::DATE + 1
        QUALIFY row_number() OVER (
            PARTITION BY id_operation ORDER BY changed_at DESC, update_id DESC) = 1)
    {daily_summary_sql("with_rate")}"""

INCREMENTAL_REFRESH = _incremental_refresh_sql(
    ["2019-05-20", "2019-05-21", "2019-05-21", "2019-05-24", "2019-06-05"]
)

REFRESH_BOUNDS = f"""
    SELECT min(dt::DATE) AS first_day, max(dt::DATE) AS last_day, count(*) AS n_operations
    FROM operations
    WHERE {IN_CLOSED_DAYS}
      AND (dt::DATE <= (SELECT max(dt::DATE) FROM {operations_with_country_sql()} WHERE dt < '2019-06-03'))
          IS NOT TRUE"""

STORED_DAYS = f"""
    SELECT dt::DATE AS report_date, id_country, id_type_oper, name_country, name_oper, {EXACT_SUMS}
    FROM {operations_with_country_sql()} WHERE dt::DATE BETWEEN '2019-06-02' AND '2019-06-04' GROUP BY ALL"""

DAILY_REBUILD = f"""
    {daily_summary_sql(operations_with_country_sql(), "dt < '2019-05-28'")}
    UNION ALL
    {daily_summary_sql(operations_with_country_sql(users=UPDATED_USERS), f"dt >= '2019-05-28' AND {IN_CLOSED_DAYS}")}"""

DAILY_UPSERT = f"""
    SELECT dt::DATE AS report_date, id_country, id_type_oper,
           CASE WHEN bool_and(is_late) THEN 'inserted' WHEN bool_or(is_late) THEN 'replaced'
                ELSE 'kept' END AS outcome, {EXACT_SUMS}
    FROM {operations_with_country_sql(OPERATION_ARRIVALS)} WHERE {IN_CLOSED_DAYS} GROUP BY ALL"""

INGEST_AND_REBUILD = f"""
    WITH added AS (
        SELECT dt::DATE AS report_date, count(*) AS n_added
        FROM {VALID_REQUESTS} WHERE {IN_CLOSED_DAYS} GROUP BY ALL),
    earlier AS (SELECT dt::DATE AS report_date, sum(worth) AS worth FROM {operations_with_country_sql()} GROUP BY ALL),
    gained AS (
        SELECT dt::DATE AS report_date, sum(worth) AS worth
        FROM {operations_with_country_sql(VALID_REQUESTS)} GROUP BY ALL)
    SELECT report_date, n_added, coalesce(earlier.worth, 0)::DECIMAL(38,14) AS turnover_before,
           (turnover_before + coalesce(gained.worth, 0))::DECIMAL(38,14) AS turnover_after
    FROM added LEFT JOIN earlier USING (report_date) LEFT JOIN gained USING (report_date)"""

LATE_OPERATIONS = f"""
    SELECT id_operation, dt, id_user, arrival_day, (arrival_day - dt::DATE)::INT AS days_late
    FROM {OPERATION_ARRIVALS} WHERE is_late"""

SUMMARY_RECONCILIATION = f"""
    SELECT report_date, id_country, id_type_oper,
           CASE WHEN stored.turnover IS NULL THEN 'missing'
                WHEN actual.turnover IS NULL THEN 'extra'
                ELSE 'changed' END AS status,
           stored.turnover AS stored_turnover, actual.turnover AS actual_turnover
    FROM ({daily_summary_sql(operations_with_country_sql(OPERATION_ARRIVALS), f"{IN_CLOSED_DAYS} AND NOT is_late")}) stored
    FULL JOIN ({daily_summary_sql(operations_with_country_sql(users=UPDATED_USERS))}) actual
    USING (report_date, id_country, id_type_oper)
    WHERE stored.turnover IS DISTINCT FROM actual.turnover"""

AUDIT_SUMMARY = """
    SELECT report_date, count(*) AS n_rows,
           count(*) - count(DISTINCT (id_country, id_type_oper)) AS n_repeated_keys,
           count(*) FILTER (id_country NOT IN (SELECT id_country FROM countries))
               AS n_unknown_countries,
           count(*) FILTER (id_type_oper NOT IN (SELECT id_type_oper FROM type_opers))
               AS n_unknown_types,
           count(*) FILTER (try(commission + net = turnover) IS NOT TRUE) AS n_unbalanced,
           count(*) FILTER ((turnover_debit IS NULL) <> (net_debit IS NULL)
                            OR (turnover_credit IS NULL) <> (net_credit IS NULL)) AS n_one_sided
    FROM stored_summary GROUP BY report_date"""

CONTINUED_SUMMARY = f"""
    WITH inherited AS (
        SELECT report_date, id_country, id_type_oper, 'inherited' AS origin, {", ".join(MEASURES)}
        FROM stored_summary JOIN countries USING (id_country) JOIN type_opers USING (id_type_oper)
        WHERE report_date < '2019-06-05'
        QUALIFY row_number() OVER (
            PARTITION BY report_date, id_country, id_type_oper ORDER BY row_id DESC) = 1)
    FROM inherited
    UNION ALL BY NAME
    SELECT *, 'computed' AS origin FROM ({DAILY_CONSOLIDATION})
    WHERE (report_date <= (SELECT max(report_date) FROM inherited)) IS NOT TRUE"""
