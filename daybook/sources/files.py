"""Readers for input tables stored at ``<data_dir>/<table>.parquet``, as a file or a directory."""

from collections import Counter
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from daybook.functions.calendar import to_sql_literal
from daybook.model import Ledger, with_day
from daybook.schemas import LEDGER_TABLES, SCHEMAS


class SchemaError(ValueError):
    """Raised when input columns or types do not match the declared schema."""


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, without opening any file up front."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the operations table and add ``op_date``."""
    return with_day(read_table(spark, data_dir, "operations"), "op_date")


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the action log and add ``log_date``."""
    return with_day(read_table(spark, data_dir, "log_check_user"), "log_date")


def load_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Load the five ledger tables from ``data_dir``."""
    return Ledger(
        **{table: read_table(spark, data_dir, table) for table in LEDGER_TABLES}
    )


def read_validated(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like ``read_table``, but fail if the files have a missing column or a type mismatch."""
    enforce_schema(
        spark.read.option("mergeSchema", True).parquet(table_path(data_dir, table)),
        table,
    )
    return read_table(spark, data_dir, table)


def read_with_column_map(
    spark: SparkSession, path: str, table: str, column_map: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet export of ``table``, renaming its columns according to ``column_map``.

    Integer columns are cast to their declared width. To avoid silently dropping a column or loading
    it as null, fail if a mapped source column is missing, a target name is duplicated, or a target
    name is not in the table's schema. Names must match exactly.
    """
    df, target_schema = (
        spark.read.option("mergeSchema", True).parquet(path),
        SCHEMAS[table],
    )
    target_names = [column_map.get(name, name) for name in df.columns]
    errors = [
        f"{name} is not in the export" for name in column_map if name not in df.columns
    ]
    errors += [
        f"{name} is filled twice"
        for name, count in Counter(target_names).items()
        if count > 1
    ]
    errors += [
        f"{name} is not one of its columns"
        for name in target_names
        if name not in target_schema.names
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    df = df.toDF(*target_names)
    source_types, target_types = (
        {
            field.name: field.dataType
            for field in schema
            if isinstance(field.dataType, IntegralType)
        }
        for schema in (df.schema, target_schema)
    )
    return df.withColumns(
        {
            name: df[name].cast(target_types[name])
            for name in source_types.keys() & target_types
        }
    )


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table``, failing on a missing column or a type mismatch."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.select(*SCHEMAS[table].names)


def apply_defaults(df: DataFrame, table: str, now: datetime) -> DataFrame:
    """Default a missing or null ``dt`` to ``now``, and add missing nullable columns as null."""
    passthrough_columns = [f"`{column}`" for column in df.columns if column != "dt"]
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in SCHEMAS[table]
        if field.nullable and field.name not in df.columns
    ]
    dt_expr = "dt" if "dt" in df.columns else "CAST(NULL AS TIMESTAMP_NTZ)"
    validated = enforce_schema(
        df.selectExpr(*passthrough_columns, *null_exprs, f"{dt_expr} AS dt"), table
    )
    return validated.selectExpr(
        *(
            f"coalesce(dt, {to_sql_literal(now)}) AS dt" if c == "dt" else c
            for c in validated.columns
        )
    )


def read_stream(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Stream Parquet files of ``table`` as they arrive in ``input_dir``."""
    return spark.readStream.schema(SCHEMAS[table]).parquet(input_dir)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a stream, using a glob pattern so that a single file also works."""
    return read_stream(spark, table_path(data_dir, f"{{{table}}}"), table)
