"""Helpers for building rows, comparing results and interrupting jobs."""

import itertools
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, TimestampNTZType

from daybook.model import with_day
from daybook.schemas import SCHEMAS
from daybook.session import setting
from daybook.sources.files import table_path
from daybook.sources.scratch import scratch_root
from daybook.sources.warehouse import Table

_PARSERS = {TimestampNTZType: datetime.fromisoformat, DecimalType: Decimal}
_DATE_COLUMNS = {"operations": "op_date", "log_check_user": "log_date"}


def june(day: int) -> date:
    return date(2019, 6, day)


def create_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Rows of an input table. Times and decimals may be given as text."""
    schema = SCHEMAS[name]
    parsers = [_PARSERS.get(type(field.dataType), str) for field in schema]
    records = [
        {
            column: parse(value) if isinstance(value, str) else value
            for column, parse, value in zip(schema.names, parsers, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """The same as a DataFrame; operations and log rows come with their day."""
    frame = spark.createDataFrame(create_arrow_table(name, rows), SCHEMAS[name])
    return with_day(frame, _DATE_COLUMNS[name]) if name in _DATE_COLUMNS else frame


def write_tables(
    folder: Path, tables: Mapping[str, Iterable[tuple]], n_files: int = 1
) -> str:
    """Write a folder of all input tables, each one file or a folder; those not given are empty."""
    for name in SCHEMAS:
        given, path = list(tables.get(name, ())), folder / f"{name}.parquet"
        files = (
            [path / f"part-{no}.parquet" for no in range(n_files)]
            if n_files > 1
            else [path]
        )
        files[0].parent.mkdir(exist_ok=True)
        for no, file in enumerate(files):
            pq.write_table(create_arrow_table(name, given[no::n_files]), file)
    return str(folder)


def collect_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """The rows of a result, in the order in which they are delivered."""
    return [tuple(row) for row in frame.select(*columns or ["*"]).collect()]


def collect_multiset(frame: DataFrame, *columns: str) -> Counter:
    """The rows of a result, regardless of order."""
    return Counter(collect_rows(frame, *columns))


def _connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    """Run a statement in DuckDB, with a view for each input table."""
    with _connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert the same column names, column types and rows, repeats included."""
    with _connect(data_dir) as connection:
        connection.execute(f"CREATE TABLE expected AS {sql}")
        connection.register("actual", result)
        actual_columns, expected_columns, surplus, lacking = (
            connection.execute(statement).fetchall()
            for statement in (
                "SELECT column_name, column_type FROM (DESCRIBE actual)",
                "SELECT column_name, column_type FROM (DESCRIBE expected)",
                "FROM actual EXCEPT ALL FROM expected",
                "FROM expected EXCEPT ALL FROM actual",
            )
        )
    assert actual_columns == expected_columns, (actual_columns, expected_columns)
    assert (
        not surplus and not lacking
    ), f"surplus: {surplus[:3]}, lacking: {lacking[:3]}"


def get_physical_plan(frame: DataFrame) -> str:
    """The plan as ``explain`` prints it, with nothing abbreviated."""
    with setting(frame.sparkSession, "spark.sql.maxMetadataStringLength", "10000"):
        return frame._jdf.queryExecution().executedPlan().toString()


def count_scanned_columns(
    spark: SparkSession, table_name: str, job: Callable[[], object]
) -> list[int]:
    """Run ``job``, and list how many columns each of its scans of an input table read."""
    history = spark._jsparkSession.sharedState().statusStore()

    def executions(n_latest: int) -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        found = history.executionsList(
            max(history.executionsCount() - n_latest, 0), n_latest
        )
        return [found.apply(no) for no in range(found.size())]

    with setting(spark, "spark.sql.maxMetadataStringLength", "10000"):
        spark.range(1).count()
        before = executions(1)[0].executionId()
        job()
    ran = executions(executions(1)[0].executionId() - before)
    scan = rf"FileScan .*/{table_name}\.parquet\].*ReadSchema: (.*)"
    graphs = (
        history.planGraph(execution.executionId()).allNodes() for execution in ran
    )
    steps = (nodes.apply(no).desc() for nodes in graphs for no in range(nodes.size()))
    return [schema.count(":") for step in steps for schema in re.findall(scan, step)]


def list_staging_dirs(spark: SparkSession) -> set[Path]:
    """The intermediate results that lie in the scratch folder."""
    return set(Path(urlparse(scratch_root(spark)).path).glob("stage-*"))


def list_data_files(stored: Table) -> set[Path]:
    """The Parquet files on disk under a table's folder, whether or not the catalog lists them."""
    details = stored.spark.sql(f"DESCRIBE EXTENDED {stored.name}").collect()
    location = next(row.data_type for row in details if row.col_name == "Location")
    return set(Path(urlparse(location).path).rglob("*.parquet"))


def get_partition_dates(files: Iterable[Path]) -> set[date]:
    """The days whose folders hold these files."""
    return {
        date.fromisoformat(file.parents[1].name.partition("=")[2]) for file in files
    }


class Stopped(Exception):
    """Stands for the process dying."""


def run_with_crash(job: Callable[[], object], at_step: int) -> bool:
    """Run ``job``, killing it as it is about to take its n-th step, from 0.

    A table notes its progress before it writes files, after it has written them, and after it has
    dropped those they replace. Each such note is a step, and so is dropping days.
    Returns false if the job finished in fewer steps.
    """
    steps = itertools.count()

    def as_step(method: Callable) -> Callable:
        def take_or_stop(*arguments):
            if next(steps) == at_step:
                raise Stopped
            return method(*arguments)

        return take_or_stop

    with mock.patch.multiple(
        Table, _save=as_step(Table._save), drop=as_step(Table.drop)
    ):
        try:
            job()
        except Stopped:
            return True
        except StreamingQueryException as error:
            assert Stopped.__name__ in str(error), error
            return True
    return False
