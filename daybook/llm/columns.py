"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_ID = 2**63 - 1


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words. Splitting on plain spaces is much cheaper than matching each word."""
    return F.array_remove(
        F.split(F.regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def index_range(stop: Column, step: int = 1) -> Column:
    """Return the array ``0, step, ...`` up to but excluding ``stop``; empty unless ``stop > 0``."""
    return F.when(stop > 0, F.sequence(F.lit(0), stop - 1, F.lit(step))).otherwise(
        F.array()
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_pushdown_barrier(**columns: Column) -> Column:
    """Project ``columns`` behind a predicate pushdown barrier so filters do not recompute them."""
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )


def row_key(id_column: str = "doc_id", *content_columns: str) -> Column:
    """Build a join key for rows whose ids may be null or duplicated. It sorts by id, nulls last.

    Rows with the same id and content share a key, so they are treated as one row.
    """
    return F.struct(
        F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(id_column, *(content_columns or ["text"])).alias("variant"),
    )


def nest_input_columns(df: DataFrame, *working_columns: Column | str) -> DataFrame:
    """Select ``working_columns``, nesting the input in a ``row`` struct to avoid name collisions."""
    return df.select(F.struct("*").alias("row"), *working_columns)


def restore_input_columns(
    nested_df: DataFrame, *outputs: str, **computed: Column
) -> DataFrame:
    """Undo ``nest_input_columns`` and add ``outputs`` and ``computed``, replacing same-named columns."""
    new_columns = {name: F.col(name) for name in outputs} | computed
    input_columns = [
        new_columns.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in nested_df.schema["row"].dataType.names
    ]
    return nested_df.select(
        *input_columns, *(value.alias(name) for name, value in new_columns.items())
    )
