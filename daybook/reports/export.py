"""Export reports as numbered string rows with a header, for spreadsheets and printing.

These reports have at most one row per pair of names, so a single task numbers and writes them.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.money import BASE_MEASURES, MEASURES
from daybook.sources.csv_files import CSV_OPTIONS
from daybook.sources.scratch import materialize

# Downstream consumers expect these exact headers, including the misspellings.
TURNOVER_HEADERS = {
    "name_country": "Country",
    "name_oper": "Operation type",
    "turnover": "Turnover",
    "turnover_debit": "Turnover debt",
    "turnover_credit": "Turnover credit",
    "commission": "Comission",
    "net": "Users Turnover",
    "net_debit": "Users Turnover debt",
    "net_credit": "Users Turnover credit",
}
STATEMENT_HEADERS = {
    "id_user": "User ID",
    "name_oper": "Operation type",
    "turnover": "Turnover",
    "turnover_debit": "Turnover debt",
    "turnover_credit": "Turnover credit",
    "commission": "Comission",
    "net": "User Turnover",
    "net_debit": "User Turnover debt",
    "net_credit": "User Turnover credit",
}
STATEMENT_HEADERS |= {
    base_measure: f"Rubles {STATEMENT_HEADERS[measure]}"
    for measure, base_measure in zip(MEASURES, BASE_MEASURES)
}
POPULARITY_HEADERS = {
    "popularity": "Popularity",
    "name_oper": "Operation type",
    "n_operations": "Number of operations",
}


def with_header_row(report: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Select a sorted report's ``headers`` columns as strings and prepend a header at ``row_no`` 0."""
    indexed = materialize(report).withColumn(
        "position", F.monotonically_increasing_id()
    )
    data_rows = indexed.selectExpr(
        "row_number() OVER (ORDER BY position) AS row_no",
        *(f"CAST({column} AS STRING) AS {column}" for column in headers),
    )
    header_row = report.sparkSession.range(0, 1, 1, 1).select(
        F.lit(0), *map(F.lit, headers.values())
    )
    return data_rows.union(header_row).repartition(1).sortWithinPartitions("row_no")


def export_report(
    report: DataFrame, headers: Mapping[str, str], export_dir: str
) -> DataFrame:
    """Write a sorted report as a single CSV file in a new directory and return the rows written.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    export_df = with_header_row(report, headers)
    export_df.drop("row_no").write.options(**CSV_OPTIONS).csv(export_dir)
    return export_df


def read_export(
    spark: SparkSession, headers: Mapping[str, str], export_dir: str
) -> DataFrame:
    """Read a CSV file written by ``export_report``, numbering the rows in file order."""
    # Use a null sentinel that matches no real value, so only unquoted empty fields are read as null.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, lineSep="\n", nullValue=uuid.uuid4().hex
    )
    records = reader.csv(
        export_dir, ", ".join(f"{name} STRING" for name in headers), mode="FAILFAST"
    )
    return records.selectExpr("INT(monotonically_increasing_id()) AS row_no", "*")
