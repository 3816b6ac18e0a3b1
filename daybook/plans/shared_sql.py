"""DuckDB SQL fragments shared by the reference queries.

The queries are deliberately simple: they price each operation individually and use standard
joins and window functions, so they provide an independent check of the Spark jobs.
"""

from daybook.functions.money import BASE_MEASURES, MEASURES

IN_PERIOD = (
    "dt BETWEEN TIMESTAMP '2019-06-01 14:00:00' AND TIMESTAMP '2019-06-05 14:00:00'"
)
IN_CLOSED_DAYS = "dt < TIMESTAMP '2019-06-05 00:00:00'"
ORDER_BY_POPULARITY = "ORDER BY n_operations DESC, name_oper NULLS FIRST, id_type_oper"

# One expression template per measure. The fee is a fraction of the amount.
_MEASURE_FORMULAS = (
    "{amount}",
    "CASE WHEN move = -1 THEN {amount} END",
    "CASE WHEN move = 1 THEN {amount} END",
    "{amount} * fee",
    "{amount} * (1 - fee)::DECIMAL(6,4)",
    "CASE WHEN move = -1 THEN {amount} * (1 - fee)::DECIMAL(6,4) END",
    "CASE WHEN move = 1 THEN {amount} * (1 - fee)::DECIMAL(6,4) END",
)


def _measures_sql(
    template: str, amount_col: str, aliases: tuple[str, ...] = MEASURES
) -> str:
    return ", ".join(
        f"{template.format(formula.format(amount=amount_col))} AS {alias}"
        for alias, formula in zip(aliases, _MEASURE_FORMULAS)
    )


_TRUNCATED_SUM = "trunc(sum({}), 5)::DECIMAL(30,5)"
EXACT_VALUES = _measures_sql("({})::DECIMAL(38,14)", "worth")
EXACT_SUMS = _measures_sql("sum({})::DECIMAL(38,14)", "worth")
TRUNCATED_SUMS = _measures_sql(_TRUNCATED_SUM, "worth")
STATEMENT_SUMS = f"""
    {_measures_sql(_TRUNCATED_SUM, "amount_oper")}, {_measures_sql(_TRUNCATED_SUM, "worth", BASE_MEASURES)}"""

PRICING_COLUMNS = """
    (amount_oper * coalesce(base_rate, 0))::DECIMAL(32,10) AS worth,
    (coalesce(comission, 0) * 0.01)::DECIMAL(6,4) AS fee"""


def priced_operations_sql(
    operations: str = "operations", users: str = "users", rates: str = "currencies"
) -> str:
    """Build a subquery that adds ``worth`` (base currency amount) and ``fee`` to operations.

    Operations without a matching user, type or currency are excluded.
    """
    return f"""(
        SELECT *, {PRICING_COLUMNS}
        FROM {operations} JOIN {users} USING (id_user) JOIN {rates} USING (id_currency)
        JOIN type_opers USING (id_type_oper))"""


def operations_with_country_sql(
    operations: str = "operations", users: str = "users", rates: str = "currencies"
) -> str:
    """Build a subquery that inner-joins priced operations to countries."""
    return f"(SELECT * FROM {priced_operations_sql(operations, users, rates)} JOIN countries USING (id_country))"


def daily_summary_sql(source: str, predicate: str = IN_CLOSED_DAYS) -> str:
    """Build a query that aggregates priced operations by day, country and type."""
    return f"""
        SELECT dt::DATE AS report_date, id_country, id_type_oper, {EXACT_SUMS}
        FROM {source} WHERE {predicate} GROUP BY ALL"""


def country_report_sql(source: str, group_keys: str = "") -> str:
    """Build a query that rolls up priced operations by country and type.

    ``group_keys`` lists any extra grouping columns and must end with a comma if non-empty.
    """
    return f"""
        SELECT * REPLACE (
            CASE level WHEN 0 THEN name_country
                       WHEN 1 THEN 'Total for country ' || name_country || ':'
                       ELSE 'Total for all countries:' END AS name_country),
            row_number() OVER (
                ORDER BY level = 2, sums.name_country NULLS FIRST, level, name_oper NULLS FIRST
            )::INT AS row_no
        FROM (
            SELECT {group_keys} name_country, name_oper,
                   (grouping(name_country) + grouping(name_oper))::INT AS level, {TRUNCATED_SUMS}
            FROM {source} GROUP BY {group_keys} ROLLUP (name_country, name_oper) HAVING count(*) > 0) sums"""


# CTEs that shadow the five ledger source tables, keeping only rows the warehouse load accepts.
VALID_LEDGER_CTES = """
    countries AS (
        FROM main.countries WHERE id_country >= 0 AND coalesce(length(name_country), 0) <= 50),
    currencies AS (
        FROM main.currencies WHERE id_currency >= 0 AND coalesce(length(name_currency), 0) <= 255),
    type_opers AS (
        FROM main.type_opers WHERE id_type_oper >= 0 AND coalesce(length(name_oper), 0) <= 255),
    users AS (
        FROM main.users SEMI JOIN countries USING (id_country)
        SEMI JOIN currencies USING (id_currency) WHERE id_user >= 0),
    operations AS (
        FROM main.operations SEMI JOIN users USING (id_user)
        SEMI JOIN type_opers USING (id_type_oper) WHERE id_operation >= 0)"""

OPERATION_ARRIVALS = """(
    SELECT *, coalesce(arrival_day > dt::DATE, false) AS is_late
    FROM (SELECT *, max(dt::DATE) OVER (
                  ORDER BY id_operation ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) AS arrival_day
          FROM operations))"""

VALID_USER_UPDATES = """(
    SELECT * FROM user_updates
    WHERE id_currency IN (SELECT id_currency FROM currencies)
      AND id_country IN (SELECT id_country FROM countries))"""

UPDATED_USERS = f"""(
    SELECT id_user, id_currency, id_country, update_id, changed_at
    FROM (FROM users UNION ALL BY NAME FROM {VALID_USER_UPDATES})
    QUALIFY row_number() OVER (
        PARTITION BY id_user ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1)"""

RATE_HISTORY = """(
    SELECT id_currency, base_rate, TIMESTAMP '-infinity' AS changed_at, 0 AS update_id
    FROM currencies
    UNION ALL BY NAME
    SELECT * FROM rate_updates WHERE id_currency IN (SELECT id_currency FROM currencies))"""

LATEST_RATES = f"""(
    SELECT id_currency, base_rate FROM {RATE_HISTORY}
    QUALIFY row_number() OVER (
        PARTITION BY id_currency ORDER BY changed_at DESC, update_id DESC) = 1)"""

CHECKED_REQUESTS = """(
    SELECT *, concat_ws(',',
        CASE WHEN dt IS NOT NULL AND NOT coalesce(
            regexp_full_match(dt, '[0-9]{4}(-[0-9]{2}){2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
            AND try_cast(dt AS TIMESTAMP) BETWEEN '1970-01-01 00:00:01' AND '2038-01-19 03:14:07',
            false) THEN 'dt' END,
        CASE WHEN (id_user IN (SELECT id_user FROM users)) IS NOT TRUE THEN 'user' END,
        CASE WHEN (id_type_oper IN (SELECT id_type_oper FROM type_opers)) IS NOT TRUE
             THEN 'type' END,
        CASE WHEN (move IN (-1, 1)) IS NOT TRUE THEN 'move' END,
        CASE WHEN regexp_full_match(amount_oper, '-?[0-9]{1,14}([.][0-9]{1,5})?') IS NOT TRUE
             THEN 'amount' END) AS reasons
    FROM (SELECT *, count(*) AS n_copies FROM operation_feed GROUP BY ALL))"""

VALID_REQUESTS = f"""(
    SELECT request_id, received_at, coalesce(try_cast(dt AS TIMESTAMP), received_at) AS dt,
           id_user, id_type_oper, try_cast(move AS TINYINT) AS move,
           try_cast(amount_oper AS DECIMAL(19,5)) AS amount_oper
    FROM {CHECKED_REQUESTS} WHERE reasons = '')"""

PAYLOAD_BYTES = """
    sum(coalesce(strlen(incoming_params), 0) + coalesce(strlen(other_params), 0))::BIGINT"""

PAYLOADS = """(
    SELECT *, 'incoming_params' AS column_name, incoming_params AS payload FROM log_check_user
    UNION ALL
    SELECT *, 'other_params', other_params FROM log_check_user)"""


def is_json_sql(column: str) -> str:
    """Build a predicate for strict JSON validation.

    DuckDB's ``json_valid`` alone accepts NaN, Infinity and trailing commas.
    """
    masked_json = rf"""regexp_replace({column}, '"([^"\\]|\\.)*"', '""', 'g')"""
    invalid_pattern = r"(?i)nan|inf|,\s*[]}]"
    return f"(json_valid({column}) AND NOT regexp_matches({masked_json}, '{invalid_pattern}'))"


PAYLOAD_MEMBERS = f"""(
    SELECT objects.*, member.key, member.type, member.value
    FROM (SELECT *, row_number() OVER () AS object_no FROM {PAYLOADS}
          WHERE {is_json_sql("payload")} AND regexp_matches(payload, '^\\s*[{{]')) objects,
         json_each(objects.payload) member
    QUALIFY row_number() OVER (PARTITION BY object_no, member.key ORDER BY member.id DESC) = 1)"""
