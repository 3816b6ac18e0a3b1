"""Ledger ingestion: the initial load, incremental loads and requests to insert operations."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import is_in_days
from daybook.model import with_day
from daybook.operators import validation
from daybook.operators.joins import join_small
from daybook.operators.ordered import add_row_numbers
from daybook.schemas import LEDGER_TABLES
from daybook.sources.csv_files import read_csv
from daybook.sources.files import enforce_schema
from daybook.sources.layout import FilePlan
from daybook.sources.scratch import stage, staging_scope
from daybook.sources.warehouse import SourceBatch, Warehouse
from daybook.upkeep.per_user import overwrite_per_user
from daybook.upkeep.tables import (
    OPERATIONS,
    REJECTED_LEDGER_ROWS,
    REJECTED_REQUESTS,
    SOURCE_TABLES,
    USERS,
)


def overwrite_source_table(
    warehouse: Warehouse, name: str, df: DataFrame, except_for: DataFrame | None = None
) -> DataFrame:
    """Overwrite one of the six source tables with ``df`` and return the stored rows.

    Rows matching one in ``except_for`` are excluded; the ids of excluded operations stay reserved.
    """
    spec, filtered_df = SOURCE_TABLES[name], df
    table = warehouse.table(spec)
    if except_for is not None:
        record = F.struct(*df.columns).alias("record")
        filtered_df = join_small(
            df.select("*", record), except_for.select(record), "record", "anti"
        )
    if spec is USERS:
        overwrite_per_user(table, filtered_df)
    elif spec is OPERATIONS:
        file_plan = FilePlan(spec, with_day(df, "op_date"))
        marks = {"last_id": file_plan.largest("id_operation"), "has_own_ids": False}
        table.overwrite(
            file_plan.lay_out(with_day(filtered_df, "op_date")),
            marks=marks,
            laid_out=True,
        )
    else:
        table.overwrite(
            with_day(filtered_df, spec.partition_by)
            if spec.partition_by
            else filtered_df
        )
    return table.read().select(*df.columns)


def import_csv(warehouse: Warehouse, name: str, csv_dir: str) -> DataFrame:
    """Run ``overwrite_source_table`` on a CSV export.

    A malformed record leaves the table unchanged.
    """
    return overwrite_source_table(
        warehouse, name, read_csv(warehouse.spark, csv_dir, name)
    )


def install_ledger(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Load the five ledger tables in dependency order and quarantine rows that fail validation.

    Each table is validated once, and only its rejected rows are staged. A row that references a
    rejected row is also rejected. Returns the read, loaded and rejected row counts per table.
    """
    sources = {name: enforce_schema(sources[name], name) for name in LEDGER_TABLES}
    quarantine = warehouse.table(REJECTED_LEDGER_ROWS)
    loaded_tables = {}
    quarantine_dfs = []
    with staging_scope(warehouse.spark):
        for name, df in sources.items():
            rejected_df = stage(
                validation.filter_rejected(
                    validation.validate_ledger_rows(df, name, loaded_tables)
                )
            )
            loaded_tables[name] = overwrite_source_table(
                warehouse, name, df, except_for=rejected_df
            )
            quarantine_dfs.append(validation.to_quarantine_records(rejected_df, name))
        quarantine.overwrite(reduce(DataFrame.union, quarantine_dfs))

    loaded_flag_dfs = (
        df.select(F.lit(name), F.lit(True)) for name, df in loaded_tables.items()
    )
    table_names_df = quarantine.spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(loaded_tables)))
    )
    rejected_flags_df = quarantine.read().selectExpr("table_name", "false AS is_loaded")
    return (
        reduce(
            DataFrame.union,
            [
                rejected_flags_df,
                *loaded_flag_dfs,
                table_names_df.selectExpr("*", "NULL"),
            ],
        )
        .groupBy("table_name")
        .agg(
            F.expr("count(is_loaded) AS n_read"),
            F.expr("count_if(is_loaded) AS n_loaded"),
            F.expr("count_if(NOT is_loaded) AS n_rejected"),
        )
    )


def pull_operations(warehouse: Warehouse, source: DataFrame) -> DataFrame:
    """Incrementally load operations above the id high-water mark, regardless of their date.

    The high-water mark is committed together with the rows, so an interrupted load resumes from the
    same point. Raises ``ValueError`` once ``ingest_requests`` has assigned ids, since source ids
    would collide with them. Returns the inserted rows.
    """
    table = warehouse.table(OPERATIONS)
    based_on = table.last_batch()
    last_id = table.mark("last_id")
    if table.mark("has_own_ids"):
        raise ValueError(
            f"{table.name} has assigned ids of its own; install it anew to pull"
        )
    new_df = with_day(source, "op_date")
    new_df = new_df if last_id is None else new_df.where(f"id_operation > {last_id}")
    file_plan = FilePlan(OPERATIONS, new_df)
    if (max_id := file_plan.largest("id_operation")) is not None:
        output_df = file_plan.lay_out(new_df.where(f"id_operation <= {max_id}"))
        table.write(
            output_df, marks={"last_id": max_id}, based_on=based_on, laid_out=True
        )
    return table.read(after_batch=based_on)


def ingest_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    users: DataFrame,
    type_opers: DataFrame,
    once: SourceBatch | None = None,
) -> DataFrame:
    """Append valid ``requests`` to the ledger and quarantine the rest.

    New operations get consecutive positive ids in order of receipt. Each keeps its ``request_id``,
    so redelivered requests are deduplicated however late they arrive. Returns the inserted rows.
    """
    table = warehouse.table(OPERATIONS)
    with staging_scope(warehouse.spark):
        validated_df = stage(validation.validate_requests(requests, users, type_opers))
        quarantine_requests(warehouse, validated_df, once)

        based_on = table.last_batch()
        first_id = max(table.mark("last_id") or 0, 0) + 1
        valid_df = with_day(
            validation.requests_to_operations(validation.filter_valid(validated_df)),
            "op_date",
        )
        new_df = _filter_new_requests(valid_df, table.read(), "op_date")
        numbered_df = add_row_numbers(
            new_df, ["received_at", "request_id"], "id_operation", first_id
        )
        file_plan = FilePlan(OPERATIONS, numbered_df)
        if (max_id := file_plan.largest("id_operation")) is not None:
            output_df = file_plan.lay_out(numbered_df)
            marks = {"last_id": max_id, "has_own_ids": True}
            table.write(
                output_df, marks=marks, once=once, based_on=based_on, laid_out=True
            )
    return table.read(after_batch=based_on)


def quarantine_requests(
    warehouse: Warehouse, validated_df: DataFrame, once: SourceBatch | None = None
) -> None:
    """Quarantine the rejected requests in ``validated_df``, skipping any already quarantined."""
    quarantine = warehouse.table(REJECTED_REQUESTS)
    rejected_df = validation.filter_rejected(validated_df).withColumn(
        "received_on", F.to_date("received_at")
    )
    quarantine.write(
        _filter_new_requests(rejected_df, quarantine.read(), "received_on"), once=once
    )


def _filter_new_requests(
    requests: DataFrame, existing_df: DataFrame, partition_col: str
) -> DataFrame:
    """Return the requests not yet in ``existing_df``.

    Duplicates share a partition date, so only the matching partitions are scanned.
    """
    min_ids_by_day = requests.groupBy(partition_col).agg(F.min("request_id")).collect()
    candidates_df = existing_df.where(
        is_in_days(partition_col, (day for day, _ in min_ids_by_day))
    ).where(f"request_id >= {min((min_id for _, min_id in min_ids_by_day), default=0)}")
    return requests.join(candidates_df.select("request_id"), "request_id", "anti")
