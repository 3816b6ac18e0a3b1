"""DuckDB reference queries for the ledger plans."""

from collections.abc import Iterable

from pyspark.sql.types import StringType

from daybook.plans.shared_sql import (
    CHECKED_REQUESTS,
    VALID_LEDGER_CTES,
    UPDATED_USERS,
    VALID_USER_UPDATES,
    VALID_REQUESTS,
)
from daybook.schemas import LEDGER_TABLES, SCHEMAS


def _profile_sql(tables: Iterable[str]) -> str:
    column_queries = []
    for table in tables:
        for field in SCHEMAS[table]:
            is_string = field.dataType == StringType()
            n_chars = f"coalesce(sum(length({field.name})), 0)" if is_string else "NULL"
            column_queries.append(f"""
                SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS n_rows,
                       count(*) - count({field.name}) AS n_null,
                       count(DISTINCT {field.name}) AS n_distinct, {n_chars}::BIGINT AS n_chars
                FROM {table}""")
    return " UNION ALL ".join(column_queries)


LEDGER_PROFILE = _profile_sql(LEDGER_TABLES)

SOURCE_TABLES_PROFILE = _profile_sql([*LEDGER_TABLES, "log_check_user"])

LEDGER_LOAD = f"WITH {VALID_LEDGER_CTES}" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM main.{table}) AS n_read,
               count(*) AS n_loaded, (SELECT count(*) FROM main.{table}) - count(*) AS n_rejected
        FROM {table}""" for table in LEDGER_TABLES
)

LEDGER_DAY_TOTALS = """
    SELECT dt::DATE AS op_date, count(*) AS n_operations, count(DISTINCT id_user) AS n_users,
           min(dt) AS first_dt, max(dt) AS last_dt, sum(amount_oper)::DECIMAL(30,5) AS amount_sum
    FROM operations GROUP BY ALL"""

LEDGER_PULLS = """
    WITH cuts AS (
        SELECT min(id_operation) FILTER (dt >= '2019-05-20') AS first_cut,
               min(id_operation) FILTER (dt >= '2019-06-01') AS second_cut
        FROM operations),
    pulled AS (
        SELECT *, CASE WHEN id_operation >= (SELECT second_cut FROM cuts) THEN 3
                       WHEN id_operation >= (SELECT first_cut FROM cuts) THEN 2
                       ELSE 1 END AS pull_no
        FROM operations)
    SELECT pull_no, dt::DATE AS op_date, count(*) AS n_operations,
           min(id_operation) AS first_id, max(id_operation) AS last_id
    FROM pulled GROUP BY ALL"""

INSERTED_OPERATIONS = f"""
    SELECT (SELECT greatest(max(id_operation), 0) FROM operations)
               + row_number() OVER (ORDER BY received_at, request_id) AS id_operation,
           * EXCLUDE (received_at)
    FROM {VALID_REQUESTS}"""

REJECTED_REQUESTS = f"""
    SELECT request_id, reasons, n_copies, dt, amount_oper
    FROM {CHECKED_REQUESTS} WHERE reasons <> ''"""

MERGED_USERS = f"""
    SELECT id_user, merged.id_currency, merged.id_country,
           CASE WHEN users.id_currency IS NULL THEN 'inserted'
                WHEN users.id_currency = merged.id_currency AND users.id_country = merged.id_country
                THEN 'kept' ELSE 'updated' END AS outcome
    FROM {UPDATED_USERS} merged LEFT JOIN users USING (id_user)"""

USER_HISTORY = f"""
    WITH moments AS (
        FROM (FROM users UNION ALL BY NAME FROM {VALID_USER_UPDATES})
        QUALIFY row_number() OVER (PARTITION BY id_user, changed_at ORDER BY update_id DESC) = 1),
    starts AS (
        FROM moments
        QUALIFY [id_currency, id_country] IS DISTINCT FROM lag([id_currency, id_country]) OVER (
            PARTITION BY id_user ORDER BY changed_at NULLS FIRST))
    SELECT id_user, changed_at AS valid_from,
           lead(changed_at) OVER (PARTITION BY id_user ORDER BY changed_at NULLS FIRST) AS valid_to,
           id_currency, id_country
    FROM starts"""
