"""Declared schemas and constraints of the input tables.

Timestamps are ``timestamp_ntz``: the ledger's wall-clock time, unaffected by the session time zone.
"""

from pyspark.sql.types import (
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from daybook.functions.money import MEASURES

SCHEMAS: dict[str, StructType] = {
    "operations": StructType()
    .add("id_operation", LongType(), nullable=False)
    .add("dt", TimestampNTZType(), nullable=False)
    .add("id_user", LongType(), nullable=False)
    .add("id_type_oper", LongType(), nullable=False)
    .add("move", ByteType(), nullable=False)
    .add("amount_oper", DecimalType(19, 5), nullable=False),
    "users": StructType()
    .add("id_user", LongType(), nullable=False)
    .add("id_currency", LongType(), nullable=False)
    .add("id_country", LongType(), nullable=False),
    "currencies": StructType()
    .add("id_currency", LongType(), nullable=False)
    .add("name_currency", StringType())
    .add("base_rate", DecimalType(15, 5)),
    "countries": StructType()
    .add("id_country", LongType(), nullable=False)
    .add("name_country", StringType()),
    "type_opers": StructType()
    .add("id_type_oper", LongType(), nullable=False)
    .add("name_oper", StringType())
    .add("comission", DecimalType(5, 2)),
    "log_check_user": StructType()
    .add("dt", TimestampNTZType(), nullable=False)
    .add("id_user", LongType())
    .add("id_action", LongType())
    .add("incoming_params", StringType())
    .add("other_params", StringType())
    .add("message", ShortType()),
    "operation_feed": StructType()
    .add("request_id", LongType(), nullable=False)
    .add("received_at", TimestampNTZType(), nullable=False)
    .add("dt", StringType())
    .add("id_user", LongType())
    .add("id_type_oper", LongType())
    .add("move", IntegerType())
    .add("amount_oper", StringType()),
    "user_updates": StructType()
    .add("update_id", LongType(), nullable=False)
    .add("changed_at", TimestampNTZType(), nullable=False)
    .add("id_user", LongType(), nullable=False)
    .add("id_currency", LongType())
    .add("id_country", LongType()),
    "rate_updates": StructType()
    .add("update_id", LongType(), nullable=False)
    .add("changed_at", TimestampNTZType(), nullable=False)
    .add("id_currency", LongType(), nullable=False)
    .add("base_rate", DecimalType(15, 5)),
    "report_periods": StructType()
    .add("period_id", LongType(), nullable=False)
    .add("dt_from", TimestampNTZType())
    .add("dt_to", TimestampNTZType()),
    "statement_requests": StructType()
    .add("statement_id", LongType(), nullable=False)
    .add("id_user", LongType())
    .add("dt_from", TimestampNTZType())
    .add("dt_to", TimestampNTZType()),
    "stored_summary": StructType(
        [
            StructField("row_id", LongType(), nullable=False),
            StructField("report_date", DateType(), nullable=False),
            StructField("id_country", LongType(), nullable=False),
            StructField("id_type_oper", LongType(), nullable=False),
            *(StructField(measure, DecimalType(38, 14)) for measure in MEASURES),
        ]
    ),
}

# The five ledger tables in dependency order, with referenced tables first.
LEDGER_TABLES = ("countries", "currencies", "type_opers", "users", "operations")

PRIMARY_KEYS = {
    "operations": "id_operation",
    "users": "id_user",
    "currencies": "id_currency",
    "countries": "id_country",
    "type_opers": "id_type_oper",
    "operation_feed": "request_id",
    "user_updates": "update_id",
}

# Foreign key targets per table. Each foreign key has the same name as the referenced primary key.
REFERENCED_TABLES = {
    "operations": ("users", "type_opers"),
    "users": ("currencies", "countries"),
    "operation_feed": ("users", "type_opers"),
    "user_updates": ("currencies", "countries"),
    "rate_updates": ("currencies",),
}

# Maximum name lengths, in code points.
MAX_NAME_LENGTHS = {"name_country": 50, "name_currency": 255, "name_oper": 255}

PAYLOAD_COLUMNS = ("incoming_params", "other_params")


def schema_ddl(table: str) -> str:
    """Return an input table's column definitions as DDL for ``CREATE TABLE``."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in SCHEMAS[table]
    )
