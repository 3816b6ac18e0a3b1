"""DuckDB reference queries for the audit plans."""

from daybook.plans.shared_sql import PAYLOADS, is_json_sql

_OPERATION_TABLES = ("operations", "operation_feed")
_USER_TABLES = ("users", "user_updates")
_PARENT_TABLES = {
    "id_user": "users",
    "id_type_oper": "type_opers",
    "id_currency": "currencies",
    "id_country": "countries",
}
_PRIMARY_KEYS = [
    ("operations", "id_operation"),
    *((table, key) for key, table in _PARENT_TABLES.items()),
]
_FOREIGN_KEYS = [
    *(
        (table, key)
        for table in _OPERATION_TABLES
        for key in ("id_user", "id_type_oper")
    ),
    *((table, key) for table in _USER_TABLES for key in ("id_currency", "id_country")),
]
_VALUE_COLUMNS = [
    (table, column) for table in _OPERATION_TABLES for column in ("move", "amount_oper")
]

DANGLING_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS column_name, count({key}) AS n_violations,
               count(DISTINCT {key}) AS n_missing_ids
        FROM {table} WHERE {key} NOT IN (SELECT {key} FROM {_PARENT_TABLES[key]})"""
    for table, key in [*_FOREIGN_KEYS, ("rate_updates", "id_currency")]
)

REPEATED_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               count(DISTINCT {column}) AS n_keys,
               count(DISTINCT {column}) FILTER (copies > 1) AS n_violations,
               count({column}) - n_keys AS n_extra_rows
        FROM (SELECT {column}, count(*) OVER (PARTITION BY {column}) AS copies FROM {table})"""
    for table, column in [
        *_PRIMARY_KEYS,
        ("operation_feed", "request_id"),
        ("user_updates", "update_id"),
        ("countries", "name_country"),
        ("type_opers", "name_oper"),
    ]
)

DOMAIN_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
               count(*) AS n_violations
        FROM {table} WHERE {violation_template.format(column)}"""
    for rule, violation_template, columns in [
        ("not_null", "{} IS NULL", _FOREIGN_KEYS + _VALUE_COLUMNS),
        (
            "unsigned",
            "{} < 0",
            [*_PRIMARY_KEYS, *_FOREIGN_KEYS, ("user_updates", "id_user")],
        ),
        (
            "direction",
            "{} NOT IN (-1, 1)",
            [(table, "move") for table in _OPERATION_TABLES],
        ),
        ("length", "length({}) > 50", [("countries", "name_country")]),
        ("length", "length({}) > 255", [("currencies", "name_currency")]),
        ("length", "length({}) > 255", [("type_opers", "name_oper")]),
    ]
    for table, column in columns
)

INVALID_PAYLOADS = f"""
    SELECT id_action, column_name, count(*) - count(payload) AS n_null,
           count(*) FILTER ({is_json_sql("payload")}) AS n_valid,
           count(payload) - n_valid AS n_violations
    FROM {PAYLOADS} GROUP BY id_action, column_name"""
