"""Data quality checks that count violations of ledger constraints, which Parquet does not enforce."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.json_text import is_json
from daybook.functions.money import DIRECTIONS, is_exact_sum
from daybook.model import Ledger
from daybook.operators.joins import flag_unknown_keys
from daybook.reports.activity import unpivot_payloads
from daybook.schemas import PRIMARY_KEYS, MAX_NAME_LENGTHS, REFERENCED_TABLES

Tables = Mapping[str, DataFrame]

_REQUIRED_OPERATION_COLUMNS = ("id_user", "id_type_oper", "move", "amount_oper")
_REQUIRED_USER_COLUMNS = ("id_currency", "id_country")
_REQUIRED_COLUMNS = {
    "operations": _REQUIRED_OPERATION_COLUMNS,
    "operation_feed": _REQUIRED_OPERATION_COLUMNS,
    "users": _REQUIRED_USER_COLUMNS,
    "user_updates": _REQUIRED_USER_COLUMNS,
}

# All primary keys, plus the name columns that the country and type report groups by.
UNIQUE_COLUMNS = (
    *PRIMARY_KEYS.items(),
    ("countries", "name_country"),
    ("type_opers", "name_oper"),
)

# A key takes far more space in aggregation state than in shuffle data, so tasks are sized by
# key count rather than by input bytes.
_KEYS_PER_TASK = 250_000


def count_dangling_references(
    tables: Tables, references: Mapping[str, Sequence[str]] = REFERENCED_TABLES
) -> DataFrame:
    """Count orphaned rows and distinct missing ids for each foreign key, ignoring nulls."""

    def audit_foreign_key(table: str, parent: str) -> DataFrame:
        key = PRIMARY_KEYS[parent]
        orphan_counts = _value_counts(tables[table], key).join(
            tables[parent], key, "anti"
        )
        return orphan_counts.selectExpr(
            *_table_column_literals(table, key),
            "coalesce(sum(count), 0) AS n_violations",
            "count(*) AS n_missing_ids",
        )

    return _union_all(
        audit_foreign_key(table, parent)
        for table in references
        for parent in references[table]
    )


def count_duplicate_keys(
    tables: Tables, columns: Iterable[tuple[str, str]] = UNIQUE_COLUMNS
) -> DataFrame:
    """Count distinct non-null values, duplicated values and extra rows for each column."""
    return _union_all(
        _value_counts(tables[table], column).selectExpr(
            *_table_column_literals(table, column),
            "count(*) AS n_keys",
            "count_if(count > 1) AS n_violations",
            "coalesce(sum(count - 1), 0) AS n_extra_rows",
        )
        for table, column in columns
    )


def count_domain_violations(tables: Tables) -> DataFrame:
    """Count violations per column and rule, scanning each table once for all its rules."""

    def audit_table(table: str, df: DataFrame) -> DataFrame:
        result_structs = ", ".join(
            f"struct({', '.join(_table_column_literals(table, column))}, '{rule}' AS rule,"
            f" count_if({violation_condition}) AS n_violations)"
            for column in df.columns
            for rule, violation_condition in _domain_rules(table, column).items()
        )
        return df.selectExpr(f"inline(array({result_structs}))")

    return _union_all(audit_table(table, df) for table, df in tables.items())


def audit_payloads(log: DataFrame) -> DataFrame:
    """Count null, valid and malformed JSON payloads per action and payload column."""
    grouped_payloads = (
        unpivot_payloads(log, "id_action")
        .withColumn("is_valid", is_json("payload"))
        .groupBy("id_action", "column_name")
    )
    return grouped_payloads.agg(
        F.expr("count_if(is_valid IS NULL) AS n_null"),
        F.expr("count_if(is_valid) AS n_valid"),
        F.expr("count_if(NOT is_valid) AS n_violations"),
    )


def audit_daily_summary(summary: DataFrame, ledger: Ledger) -> DataFrame:
    """Count rows, duplicate keys, unknown ids and rows with inconsistent sums per summary day.

    A row is *unbalanced* unless commission and net add up to the turnover. It is *one-sided* if a
    direction has a turnover but no net, or vice versa.
    """
    is_one_sided = " OR ".join(
        f"isnull(turnover_{direction}) <> isnull(net_{direction})"
        for direction in DIRECTIONS
    )
    flagged = flag_unknown_keys(summary, ledger.countries, "id_country")
    flagged = flag_unknown_keys(flagged, ledger.type_opers, "id_type_oper")
    return (
        flagged.withColumn("is_balanced", is_exact_sum("turnover", "commission", "net"))
        .groupBy("report_date")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(
                "count(*) - count(DISTINCT id_country, id_type_oper) AS n_repeated_keys"
            ),
            F.expr("count_if(unknown_id_country) AS n_unknown_countries"),
            F.expr("count_if(unknown_id_type_oper) AS n_unknown_types"),
            F.expr("count_if(is_balanced IS NOT TRUE) AS n_unbalanced"),
            F.expr(f"count_if({is_one_sided}) AS n_one_sided"),
        )
    )


def profile_columns(tables: Tables, by: Sequence[str] = ()) -> DataFrame:
    """Count each column's rows, nulls, exact distinct values and, for strings, total code points.

    Compare the profiles of two copies to detect data loss. If ``by`` is given, the remaining
    columns are profiled per group.

    Each column is scanned and aggregated separately, so a task holds only one column's values.
    Pass stored tables, or stage them first, to avoid recomputing the input for each column.
    """

    def profile_column(table: str, df: DataFrame, column: str, dtype: str) -> DataFrame:
        if column == PRIMARY_KEYS.get(table):
            df = _repartition_by_key(df, column)
        value_counts = df.groupBy(*by, column).agg(F.expr("count(*) AS copies"))
        n_chars = (
            f"coalesce(sum(length({column}) * copies), 0)"
            if dtype == "string"
            else "NULL"
        )
        return value_counts.groupBy(*by).agg(
            *map(F.expr, _table_column_literals(table, column)),
            F.expr("coalesce(sum(copies), 0) AS n_rows"),
            F.expr(f"coalesce(sum(IF({column} IS NULL, copies, 0)), 0) AS n_null"),
            F.expr(f"count({column}) AS n_distinct"),
            F.expr(f"BIGINT({n_chars}) AS n_chars"),
        )

    return _union_all(
        profile_column(table, df, column, dtype)
        for table, df in tables.items()
        for column, dtype in df.drop(*by).dtypes
    )


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` so that each task can aggregate its keys in memory.

    Keys are nearly unique, so partial aggregation before the shuffle would only waste memory. If
    one task per core is enough, partitioning is left to Spark.
    """
    num_partitions = math.ceil(df.count() / _KEYS_PER_TASK)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_partitions, key) if num_partitions > parallelism else df


def _domain_rules(table: str, column: str) -> dict[str, str]:
    """Map each of a column's rule names to the SQL predicate that detects a violation."""
    rules = {}
    if column in _REQUIRED_COLUMNS.get(table, ()):
        rules["not_null"] = f"{column} IS NULL"
    if column.startswith("id_"):
        rules["unsigned"] = f"{column} < 0"
    if column == "move":
        rules["direction"] = "move NOT IN (-1, 1)"
    if column in MAX_NAME_LENGTHS:
        rules["length"] = f"length({column}) > {MAX_NAME_LENGTHS[column]}"
    return rules


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.where(f"{column} IS NOT NULL").groupBy(column).count()


def _table_column_literals(table: str, column: str) -> list[str]:
    return [f"'{table}' AS table_name", f"'{column}' AS column_name"]


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
