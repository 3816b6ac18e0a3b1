r"""Lossless reading and writing of tables as directories of CSV files.

Fields are quoted as in RFC 4180. As in database dumps, ``\N`` is null, and backslashes, line breaks
and NULs in strings are backslash-escaped. This keeps null, the empty string and a literal ``\N``
distinct, and keeps each record on one line so that Spark can split a large file across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from daybook.schemas import SCHEMAS

_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TABLE_CSV_OPTIONS = CSV_OPTIONS | {
    "header": True,
    "nullValue": r"\N",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` as CSV to ``output_dir``, which must not already exist."""
    escaped_columns = {
        name: _escape_text(name) for name, dtype in df.dtypes if dtype == "string"
    }
    df.withColumns(escaped_columns).write.options(**_TABLE_CSV_OPTIONS).csv(output_dir)


def read_csv(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a CSV export with the declared schema of ``table``.

    Reading fails on a mismatched header, field count or data type, a decimal that would require
    rounding, or a null in a non-nullable column.
    """
    schema = SCHEMAS[table]
    # Spark's decimal parser rounds and drops commas, so read decimals as strings and cast later.
    read_schema = StructType(
        [
            StructField(field.name, StringType()) if _is_decimal(field) else field
            for field in schema
        ]
    )
    df = spark.read.options(**_TABLE_CSV_OPTIONS).csv(
        input_dir, schema=read_schema, mode="FAILFAST", enforceSchema=False
    )
    return df.withColumns({field.name: _parse_field(field, table) for field in schema})


def _is_decimal(field: StructField) -> bool:
    return isinstance(field.dataType, DecimalType)


def _escape_text(column: str) -> Column:
    text = F.replace(column, F.lit("\\"), F.lit("\\\\"))
    for character, escape in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _unescape_text(column: str) -> Column:
    # Mask escaped backslashes first, or the second backslash could be read as starting an escape.
    placeholder = F.lit("\\\n")
    text = F.replace(column, F.lit("\\\\"), placeholder)
    for character, escape in _ESCAPES.items():
        text = F.replace(text, F.lit(escape), F.lit(character))
    return F.replace(text, placeholder, F.lit("\\"))


def _parse_field(field: StructField, table: str) -> Column:
    name, dtype = field.name, field.dataType
    value = _unescape_text(name) if dtype == StringType() else F.col(name)
    if _is_decimal(field):
        value = F.expr(
            rf"""IF({name} NOT RLIKE r'\A-?[0-9]+([.][0-9]{{1,{dtype.scale}}})?\z',
                raise_error(concat('{table}.{name} is malformed: ', {name})),
                CAST({name} AS {dtype.simpleString()}))"""
        )
    return (
        value
        if field.nullable
        else F.coalesce(value, F.raise_error(f"{table}.{name} is null"))
    )
