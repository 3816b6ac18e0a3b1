"""Ledger and log validation. Each validator adds ``reasons``, which is empty for valid rows."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.json_text import is_invalid_json
from daybook.functions.rules import failed_checks, parse_amount, parse_time
from daybook.model import Ledger
from daybook.operators.consolidation import SUMMARY_KEY
from daybook.operators.joins import flag_unknown_keys, join_small
from daybook.schemas import (
    PRIMARY_KEYS,
    MAX_NAME_LENGTHS,
    PAYLOAD_COLUMNS,
    REFERENCED_TABLES,
    SCHEMAS,
)
from daybook.sources.scratch import stage

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed every check."""
    return validated.where("reasons = ''").drop("reasons")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed a check, with their ``reasons``."""
    return validated.where("reasons <> ''")


def to_quarantine_records(rejected_rows: DataFrame, table_name: str) -> DataFrame:
    """Convert rejected rows from any table to ``table_name``, ``reasons`` and a JSON ``record``."""
    record = F.to_json(F.struct(*rejected_rows.drop("reasons").columns), _JSON_OPTIONS)
    return rejected_rows.select(
        F.lit(table_name).alias("table_name"), "reasons", record.alias("record")
    )


def validate_ledger_rows(
    df: DataFrame, table_name: str, parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Check ledger rows for missing values, negative ids, overlong names and unknown foreign keys."""
    required_columns = [
        field.name for field in SCHEMAS[table_name] if not field.nullable
    ]
    failure_conditions = {
        "missing_value": F.expr(
            " OR ".join(f"{column} IS NULL" for column in required_columns)
        ),
        f"negative_{PRIMARY_KEYS[table_name]}": F.expr(
            f"{PRIMARY_KEYS[table_name]} < 0"
        ),
        **_name_length_checks(df),
    }
    flagged = df
    for parent in REFERENCED_TABLES.get(table_name, ()):
        flagged = flag_unknown_keys(
            flagged, parent_tables[parent], PRIMARY_KEYS[parent]
        )
        failure_conditions[f"unknown_{PRIMARY_KEYS[parent]}"] = F.col(
            f"unknown_{PRIMARY_KEYS[parent]}"
        )
    return flagged.withColumn("reasons", failed_checks(failure_conditions)).select(
        *df.columns, "reasons"
    )


def validate_changes(
    changes: DataFrame, table_name: str, target: DataFrame
) -> DataFrame:
    """Check changes to a small table for overlong names and ids missing from ``target``."""
    key = PRIMARY_KEYS[table_name]
    unknown_key_check = {
        f"unknown_{key}": F.expr(f"{key} IS NOT NULL AND unknown_{key}")
    }
    reasons = failed_checks(_name_length_checks(changes) | unknown_key_check).alias(
        "reasons"
    )
    return flag_unknown_keys(changes, target, key).select(*changes.columns, reasons)


def validate_summary_rows(df: DataFrame, ledger: Ledger, as_of: date) -> DataFrame:
    """Check summary rows for unknown ids and open days, then flag valid rows that are superseded."""
    flagged = flag_unknown_keys(df, ledger.countries, "id_country")
    flagged = flag_unknown_keys(flagged, ledger.type_opers, "id_type_oper")
    failure_conditions = {
        name: F.col(name) for name in ("unknown_id_country", "unknown_id_type_oper")
    }
    failure_conditions["open_day"] = F.col("report_date") >= as_of
    validated = flagged.withColumn("reasons", failed_checks(failure_conditions))
    duplicate_keys = stage(
        filter_valid(validated)
        .groupBy(*SUMMARY_KEY)
        .agg(F.expr("max(row_id) AS last_row_id"), F.expr("count(*) AS n_rows"))
        .where("n_rows > 1")
    )
    return join_small(validated, duplicate_keys, SUMMARY_KEY, "left").selectExpr(
        *df.columns,
        "IF(reasons = '' AND row_id < last_row_id, 'superseded', reasons) AS reasons",
    )


def validate_requests(
    feed: DataFrame, users: DataFrame, type_opers: DataFrame
) -> DataFrame:
    """Validate and deduplicate operation insert requests, counting occurrences in ``n_copies``."""
    flagged = flag_unknown_keys(
        feed.select(*SCHEMAS["operation_feed"].names), users, "id_user"
    )
    flagged = flag_unknown_keys(flagged, type_opers, "id_type_oper")
    reasons = failed_checks(
        {
            "dt": F.expr("dt IS NOT NULL") & parse_time("dt").isNull(),
            "user": F.col("unknown_id_user"),
            "type": F.col("unknown_id_type_oper"),
            "move": F.expr("move IS NULL OR move NOT IN (-1, 1)"),
            "amount": parse_amount("amount_oper").isNull(),
        }
    )
    return (
        flagged.withColumn("reasons", reasons)
        .groupBy(*SCHEMAS["operation_feed"].names, "reasons")
        .agg(F.expr("count(*) AS n_copies"))
    )


def requests_to_operations(requests: DataFrame) -> DataFrame:
    """Convert valid requests to typed operations without ids. ``dt`` defaults to ``received_at``."""
    return requests.withColumns(
        {
            "dt": F.coalesce(parse_time("dt"), "received_at"),
            "move": F.expr("try_cast(move AS TINYINT)"),
            "amount_oper": parse_amount("amount_oper"),
        }
    ).drop("n_copies")


def validate_log_rows(log: DataFrame) -> DataFrame:
    """Validate log rows, listing the payload columns with invalid JSON in ``reasons``."""
    failure_conditions = {column: is_invalid_json(column) for column in PAYLOAD_COLUMNS}
    return log.withColumn("reasons", failed_checks(failure_conditions))


def _name_length_checks(df: DataFrame) -> dict[str, Column]:
    name_columns = MAX_NAME_LENGTHS.keys() & df.columns
    return {
        f"long_{column}": F.length(column) > MAX_NAME_LENGTHS[column]
        for column in name_columns
    }
