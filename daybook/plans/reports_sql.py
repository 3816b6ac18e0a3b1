"""DuckDB reference queries for the report plans."""

from collections.abc import Mapping

from daybook.plans.shared_sql import (
    ORDER_BY_POPULARITY,
    IN_CLOSED_DAYS,
    TRUNCATED_SUMS,
    EXACT_SUMS,
    EXACT_VALUES,
    IN_PERIOD,
    VALID_LEDGER_CTES,
    LATEST_RATES,
    RATE_HISTORY,
    STATEMENT_SUMS,
    country_report_sql,
    operations_with_country_sql,
    priced_operations_sql,
)
from daybook.reports.export import (
    POPULARITY_HEADERS,
    STATEMENT_HEADERS,
    TURNOVER_HEADERS,
)


def _report_sql(source: str, group_keys: str = "") -> str:
    return f"SELECT * EXCLUDE (row_no) FROM ({country_report_sql(source, group_keys)})"


def _statements_sql(source: str, group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, id_type_oper,
               if(grouping(id_type_oper) = 1, 'Total:', max(name_oper)) AS name_oper,
               grouping(id_type_oper)::INT AS level, {STATEMENT_SUMS}
        FROM {source} GROUP BY {group_keys}, ROLLUP (id_type_oper)"""


def _export_sql(numbered_query: str, headers: Mapping[str, str]) -> str:
    return f"""
        SELECT 0 AS row_no, {", ".join(f"'{header}' AS {column}" for column, header in headers.items())}
        UNION ALL
        SELECT row_no, {", ".join(f"{column}::VARCHAR" for column in headers)} FROM ({numbered_query})"""


def _canonical_names_sql(table: str, column: str) -> str:
    collation_key = f"lower(strip_accents(rtrim({column}, ' ')))"
    return f"(SELECT * REPLACE (min({column}) OVER (PARTITION BY {collation_key}) AS {column}) FROM {table})"


_PERIOD_ROWS = f"(SELECT * FROM {operations_with_country_sql()} WHERE {IN_PERIOD})"

TURNOVER_REPORT = _report_sql(_PERIOD_ROWS)

TURNOVER_REPORT_EXPORT = _export_sql(country_report_sql(_PERIOD_ROWS), TURNOVER_HEADERS)

TURNOVER_REPORT_REPRICED = _report_sql(f"""(
    SELECT * FROM {operations_with_country_sql()} WHERE dt::DATE BETWEEN '2019-06-02' AND '2019-06-04'
    UNION ALL BY NAME
    SELECT * FROM {operations_with_country_sql(rates=LATEST_RATES)}
    WHERE {IN_PERIOD} AND dt::DATE NOT BETWEEN '2019-06-02' AND '2019-06-04')""")

TURNOVER_REPORT_PERIODS = _report_sql(
    f"{operations_with_country_sql()} JOIN report_periods ON dt BETWEEN dt_from AND dt_to",
    "period_id,",
)

TURNOVER_REPORT_FOLDED_NAMES = _report_sql(f"""(
    SELECT * REPLACE (lower(rtrim(name_country, ' ')) AS name_country,
                      lower(rtrim(name_oper, ' ')) AS name_oper)
    FROM {_PERIOD_ROWS})""")

TURNOVER_REPORT_COLLATED_NAMES = _report_sql(f"""
    (SELECT * EXCLUDE (name_country, name_oper) FROM {_PERIOD_ROWS})
    JOIN {_canonical_names_sql("countries", "name_country")} USING (id_country)
    JOIN {_canonical_names_sql("type_opers", "name_oper")} USING (id_type_oper)""")

RANGE_EDGES = """
    WITH midnights AS (
        SELECT *,
               dt_from::DATE + if(dt_from = dt_from::DATE, 0, 1) AS lo,
               CASE WHEN dt_to >= dt_from THEN least(dt_to::DATE, DATE '2019-06-03') END AS hi
        FROM report_periods),
    days AS (
        SELECT *, CASE WHEN lo < hi THEN lo END AS first_day,
               CASE WHEN lo < hi THEN hi - 1 END AS last_day
        FROM midnights)
    SELECT period_id, first_day, last_day,
           count(dt) FILTER (dt::DATE BETWEEN first_day AND last_day) AS n_stored,
           count(dt) - n_stored AS n_raw
    FROM days LEFT JOIN operations ON dt BETWEEN dt_from AND dt_to
    GROUP BY period_id, first_day, last_day"""

ENRICHED_OPERATIONS = f"""
    SELECT id_operation, dt, id_user, name_country, name_currency, name_oper, {EXACT_VALUES}
    FROM {operations_with_country_sql()}"""

COUNTRY_TYPE_TOTALS = f"""
    SELECT id_country, id_type_oper, name_country, name_oper, count(*) AS n_operations, {EXACT_SUMS}
    FROM {operations_with_country_sql()} GROUP BY ALL"""

PERIOD_TURNOVER = f"""
    SELECT grain, date_trunc(grain, dt)::DATE AS period_start, id_country, id_type_oper,
           name_country, name_oper, count(DISTINCT dt::DATE) AS n_days, {TRUNCATED_SUMS}
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM {operations_with_country_sql()} WHERE {IN_CLOSED_DAYS})
    GROUP BY ALL"""

TURNOVER_TREND = f"""
    WITH days AS (
        SELECT id_country, dt::DATE AS day, sum(worth) AS worth FROM {operations_with_country_sql()} GROUP BY ALL),
    calendar AS (
        SELECT id_country, DATE '2019-05-06' + unnest(range(30))::INT AS report_date
        FROM countries),
    sums AS (
        SELECT id_country, report_date,
               coalesce(sum(worth) FILTER (day = report_date), 0) AS today,
               coalesce(sum(worth) FILTER (day = report_date - 1), 0) AS yesterday,
               coalesce(sum(worth) FILTER (day BETWEEN report_date - 6 AND report_date), 0) AS week,
               coalesce(sum(worth) FILTER (
                   day BETWEEN date_trunc('month', report_date) AND report_date), 0) AS month
        FROM calendar LEFT JOIN days USING (id_country) GROUP BY ALL)
    SELECT id_country, report_date,
           trunc(today, 5)::DECIMAL(30,5) AS turnover,
           trunc(today - yesterday, 5)::DECIMAL(30,5) AS day_change,
           trunc(week, 5)::DECIMAL(30,5) AS turnover_7d,
           trunc(month, 5)::DECIMAL(30,5) AS month_to_date
    FROM sums"""

RATE_REVALUATION = f"""
    WITH rated AS (
        SELECT id_currency, dt, amount_oper, coalesce(base_rate, 0) AS rate_then
        FROM operations JOIN users USING (id_user) JOIN {RATE_HISTORY} USING (id_currency)
        WHERE changed_at <= dt
        QUALIFY row_number() OVER (
            PARTITION BY id_operation ORDER BY changed_at DESC, update_id DESC) = 1)
    SELECT id_currency, dt::DATE AS report_date, count(*) AS n_operations,
           sum(amount_oper * rate_then)::DECIMAL(38,14) AS turnover_then,
           sum(amount_oper * coalesce(base_rate, 0))::DECIMAL(38,14) AS turnover_now,
           turnover_now - turnover_then AS difference
    FROM rated JOIN {LATEST_RATES} USING (id_currency) GROUP BY id_currency, report_date"""

USER_REPORT = _statements_sql(
    f"(FROM {priced_operations_sql()} WHERE id_user = 1 AND {IN_PERIOD})", "id_user"
)

USER_REPORT_EXPORT = _export_sql(
    f"""SELECT *, row_number() OVER (ORDER BY level, id_type_oper)::INT AS row_no
        FROM ({USER_REPORT})""",
    STATEMENT_HEADERS,
)

USER_STATEMENTS = _statements_sql(
    f"(SELECT *, date_trunc('month', dt)::DATE AS month_start FROM {priced_operations_sql()})",
    "id_user, month_start",
)

REQUESTED_USER_REPORTS = _statements_sql(
    f"(FROM {priced_operations_sql()} JOIN statement_requests USING (id_user) WHERE dt BETWEEN dt_from AND dt_to)",
    "statement_id, id_user",
)

POPULAR_OPERATIONS = f"""
    SELECT row_number() OVER ({ORDER_BY_POPULARITY})::INT AS popularity, name_oper, n_operations
    FROM (SELECT id_type_oper, name_oper, count(*) AS n_operations
          FROM operations JOIN type_opers USING (id_type_oper) WHERE {IN_PERIOD} GROUP BY ALL)"""

POPULAR_OPERATIONS_EXPORT = _export_sql(
    f"SELECT *, popularity AS row_no FROM ({POPULAR_OPERATIONS})", POPULARITY_HEADERS
)

WAREHOUSE_REPORTS = f"""
    WITH {VALID_LEDGER_CTES}
    SELECT * REPLACE (try_cast(figure AS DECIMAL(30,5)) AS figure)
    FROM (SELECT 'turnover' AS report, row_no, name_oper, turnover AS figure
          FROM ({TURNOVER_REPORT_EXPORT})
          UNION ALL
          SELECT 'user', row_no, name_oper, turnover FROM ({USER_REPORT_EXPORT})
          UNION ALL
          SELECT 'popular', row_no, name_oper, n_operations FROM ({POPULAR_OPERATIONS_EXPORT}))"""

POPULAR_OPERATIONS_PERIODS = f"""
    SELECT *, row_number() OVER (PARTITION BY period_id {ORDER_BY_POPULARITY})::INT AS popularity
    FROM (SELECT period_id, id_type_oper, name_oper, count(*) AS n_operations
          FROM operations JOIN type_opers USING (id_type_oper)
          JOIN report_periods ON dt BETWEEN dt_from AND dt_to GROUP BY ALL)"""

POPULARITY_BY_COUNTRY_DAY = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY report_date, id_country {ORDER_BY_POPULARITY})::INT AS popularity
        FROM (SELECT dt::DATE AS report_date, id_country, id_type_oper, name_oper,
                     count(*) AS n_operations
              FROM operations JOIN users USING (id_user) JOIN countries USING (id_country)
              JOIN type_opers USING (id_type_oper) GROUP BY ALL))
    SELECT today.*, yesterday.popularity AS previous_popularity
    FROM ranked today LEFT JOIN ranked yesterday
      ON yesterday.report_date = today.report_date - 1 AND yesterday.id_country = today.id_country
     AND yesterday.id_type_oper = today.id_type_oper"""

CURRENCY_TURNOVER = f"""
    SELECT id_currency, c.name_currency, coalesce(c.base_rate, 0) = 0 AS unpriced,
           count(id_operation) AS n_operations, count(DISTINCT id_user) AS n_users,
           trunc(coalesce(sum(amount_oper), 0), 5)::DECIMAL(30,5) AS turnover,
           trunc(coalesce(sum(amount_oper * fee), 0), 5)::DECIMAL(30,5) AS commission,
           trunc(coalesce(sum(worth), 0), 5)::DECIMAL(30,5) AS base_turnover,
           trunc(coalesce(sum(worth * fee), 0), 5)::DECIMAL(30,5) AS base_commission
    FROM currencies c LEFT JOIN {priced_operations_sql()} USING (id_currency) GROUP BY ALL"""

TOP_USERS_BY_COUNTRY = f"""
    SELECT id_country,
           row_number() OVER (PARTITION BY id_country ORDER BY sum(worth) DESC, id_user)::INT
               AS place,
           id_user, count(*) AS n_operations,
           trunc(sum(worth), 5)::DECIMAL(30,5) AS turnover,
           trunc(sum(worth * fee), 5)::DECIMAL(30,5) AS commission,
           trunc(sum(worth * (1 - fee)::DECIMAL(6,4)), 5)::DECIMAL(30,5) AS net,
           trunc(sum(sum(worth)) OVER (PARTITION BY id_country), 5)::DECIMAL(30,5)
               AS country_turnover
    FROM {operations_with_country_sql()} GROUP BY id_country, id_user QUALIFY place <= 10"""

USER_DAILY_BALANCE = """
    SELECT *, sum(credit - debit) OVER (PARTITION BY id_user ORDER BY op_date)::DECIMAL(30,5)
              AS balance
    FROM (SELECT id_user, dt::DATE AS op_date, count(*) AS n_operations,
                 coalesce(sum(amount_oper) FILTER (move = -1), 0)::DECIMAL(30,5) AS debit,
                 coalesce(sum(amount_oper) FILTER (move = 1), 0)::DECIMAL(30,5) AS credit
          FROM operations GROUP BY ALL)"""

REPEATED_OPERATIONS = """
    SELECT id_operation, id_user, dt, lag(id_operation) OVER alike AS previous_id,
           lag(dt) OVER alike AS previous_dt
    FROM operations
    WINDOW alike AS (
        PARTITION BY id_user, id_type_oper, move, amount_oper ORDER BY dt, id_operation)
    QUALIFY dt <= previous_dt + INTERVAL 60 SECOND"""
