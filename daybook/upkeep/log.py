"""Ingestion and rotation of the action log, which is partitioned by date."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import is_in_day_range
from daybook.functions.money import sums
from daybook.model import with_day
from daybook.operators import validation
from daybook.reports.retention import RetentionPolicy, build_retention_plan
from daybook.sources.files import apply_defaults, read_with_column_map
from daybook.sources.scratch import materialize, stage, staging_scope
from daybook.sources.warehouse import SourceBatch, Warehouse
from daybook.upkeep.tables import LOG, LOG_DIGEST, REJECTED_LOG_ROWS

_DIGEST_KEY = ["log_date", "id_action", "message"]


def append_log(
    warehouse: Warehouse, rows: DataFrame, once: SourceBatch | None = None
) -> None:
    """Append rows to the log, creating date partitions as needed."""
    warehouse.table(LOG).write(with_day(rows, "log_date"), once=once)


@contextmanager
def appending_log(warehouse: Warehouse, rows: DataFrame) -> Iterator[None]:
    """Like ``append_log``, but write the rows on entering the context and commit them on exit."""
    log = warehouse.table(LOG)
    batch_no = log.begin(with_day(rows, "log_date"))
    yield
    log.publish(batch_no)


def import_log(
    warehouse: Warehouse,
    location: str,
    column_map: Mapping[str, str],
    once: SourceBatch | None = None,
) -> None:
    """Append all rows of a Parquet export, mapping it to the log schema with ``column_map``.

    A mapping that would drop or duplicate a column raises an error, and nothing is written.
    """
    df = read_with_column_map(warehouse.spark, location, LOG.name, column_map)
    append_log(warehouse, apply_defaults(df, LOG.name, datetime.now()), once)


def ingest_log(
    warehouse: Warehouse,
    rows: DataFrame,
    now: datetime | None = None,
    once: SourceBatch | None = None,
) -> DataFrame:
    """Append rows with valid JSON payloads and quarantine the rest.

    A missing ``dt`` defaults to ``now``. The log has no primary key, so pass ``once`` to make
    retries idempotent. Returns the read, loaded and rejected row counts per day.
    """
    rows = with_day(apply_defaults(rows, LOG.name, now or datetime.now()), "log_date")
    with staging_scope(warehouse.spark):
        validated_df = stage(validation.validate_log_rows(rows))
        warehouse.table(REJECTED_LOG_ROWS).write(
            validation.filter_rejected(validated_df), once=once
        )
        append_log(warehouse, validation.filter_valid(validated_df), once)
        return materialize(
            validated_df.groupBy("log_date").agg(
                F.expr("count(*) AS n_read"),
                F.expr("count_if(reasons = '') AS n_loaded"),
                F.expr("count_if(reasons <> '') AS n_rejected"),
            )
        )


def drop_expired_partitions(
    warehouse: Warehouse, retention: RetentionPolicy, up_to_batch: int | None = None
) -> list[date]:
    """Drop all expired partitions, including any left by missed runs, and return their dates.

    No data is scanned. An in-progress append is unaffected; the next run drops its expired rows.
    """
    log = warehouse.table(LOG)
    expired_days = [day for day in log.partitions() if day < retention.first_day]
    log.drop(expired_days, up_to_batch)
    return expired_days


def rotate_log(warehouse: Warehouse, retention: RetentionPolicy) -> DataFrame:
    """Drop expired partitions and return the retention plan, with row counts before deletion."""
    plan_df = materialize(build_retention_plan(warehouse.table(LOG).read(), retention))
    drop_expired_partitions(warehouse, retention)
    return plan_df


def digest_and_rotate(warehouse: Warehouse, retention: RetentionPolicy) -> None:
    """Aggregate expiring rows into digest counts per day, action and result, then delete them.

    The digest tracks high-water marks for both the date and the batch in which rows were added.
    Retrying a run that stopped before the deletion therefore never double-counts rows or users,
    even if the log was compacted or appended to in between.
    """
    log = warehouse.table(LOG)
    digest = warehouse.table(LOG_DIGEST)
    based_on = digest.last_batch()
    last_log_batch = log.last_batch()
    previous_cutoff = date.fromisoformat(
        digest.mark("digested_before") or str(date.min)
    )
    cutoff = max(previous_cutoff, retention.first_day)
    in_processed_batch = F.col("added_in") <= (digest.mark("log_batch") or 0)
    digest.write(
        log.with_batches()
        .where(
            is_in_day_range("log_date", until=cutoff)
            & (F.col("added_in") <= last_log_batch)
        )
        .withColumn(
            "is_done",
            is_in_day_range("log_date", until=previous_cutoff) & in_processed_batch,
        )
        .groupBy(*_DIGEST_KEY, "id_user")
        .agg(
            F.expr("count_if(NOT is_done) AS n_rows"),
            F.expr("bool_or(is_done) AS is_known"),
        )
        .where("n_rows > 0")
        .groupBy(*_DIGEST_KEY)
        .agg(
            *sums(["n_rows"]),
            F.expr("count(id_user) FILTER (WHERE NOT is_known) AS n_users")
        ),
        marks={"digested_before": str(cutoff), "log_batch": last_log_batch},
        based_on=based_on,
    )
    drop_expired_partitions(warehouse, retention, up_to_batch=last_log_batch)


def read_digest(warehouse: Warehouse) -> DataFrame:
    """Return the digest, with one row per day, action and result.

    Late rows that arrive after their partition was dropped are added to that day's counts. Their
    users cannot be deduplicated against the deleted rows, so ``n_users`` is then an upper bound.
    """
    digest_df = warehouse.table(LOG_DIGEST).read()
    return digest_df.groupBy(*_DIGEST_KEY).agg(*sums(["n_rows", "n_users"]))
