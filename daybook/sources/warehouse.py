"""Managed Parquet tables in the Spark catalog, with atomic, crash-safe writes.

An insert that spans several date partitions is not atomic, and overwriting a partition deletes it
before the new files are in place. Each write therefore goes to its own ``batch_no`` subpartition
and becomes visible only once that batch is committed in a table property. Replaced and uncommitted
batches are then dropped through the catalog. No job deletes a path directly.

Between writes, the tables can be queried with plain SQL. If two writes overlap, one commits in
full and the other raises ``ConflictError``. Date partitions can be dropped at any time.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.calendar import is_in_days
from daybook.sources.layout import TableSpec
from daybook.sources.scratch import materialize, scratch_path

CommitMarkers = Mapping[str, int | str | None]

_COMMIT_PROPERTY = "daybook.commit"

# The catalog has no compare-and-swap, so this lock serializes commit record updates across threads.
_COMMIT_LOCK = threading.Lock()


class ConflictError(RuntimeError):
    """A write conflicted with a concurrent write. It committed nothing and can be retried."""


class SourceBatch(NamedTuple):
    """A numbered batch from a source, used as an idempotency key for table writes."""

    source: str
    number: int

    @property
    def mark(self) -> str:
        """The source's marker key, hashed as Spark redacts properties with words such as "url"."""
        return f"delivery:{hashlib.sha256(self.source.encode()).hexdigest()[:16]}"


@dataclass(frozen=True)
class _Commit:
    """A commit record, tracking the last committed batch and any uncommitted batches."""

    batch_no: int = 0
    marks: CommitMarkers = field(default_factory=dict)
    replaced: list[str] = field(default_factory=list)
    unfinished: list[int] = field(default_factory=list)
    busy: bool = False

    @property
    def last_begun(self) -> int:
        """The most recently started batch, which is the only one that can still be committed."""
        return max([self.batch_no, *self.unfinished])

    def counts(self, day: str, batch_no: int) -> bool:
        """Return whether a batch in the given date partition is visible to readers."""
        if batch_no < self.batch_no:
            return day not in self.replaced and batch_no not in self.unfinished
        return batch_no == self.batch_no


class Table:
    """A catalog table with atomic writes. It is created if it does not exist."""

    def __init__(self, spark: SparkSession, database: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.name = f"{_quote_identifier(database)}.{_quote_identifier(spec.name)}"
        self._folders = [*filter(None, [spec.partition_by]), "batch_no"]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name}"
            f" ({spec.columns}, added_in BIGINT, batch_no BIGINT)"
            " USING parquet OPTIONS (partitionOverwriteMode 'dynamic')"
            f" PARTITIONED BY ({', '.join(self._folders)})"
            f" TBLPROPERTIES ('{_COMMIT_PROPERTY}' = :commit)",
            {"commit": json.dumps(asdict(_Commit()))},
        )

    def read(self, after_batch: int = 0) -> DataFrame:
        """Return the committed rows, optionally only those added after ``after_batch``.

        Consume the result before a later write replaces the underlying files.
        """
        return self.with_batches(after_batch).drop("added_in", "batch_no")

    def with_batches(self, after_batch: int = 0) -> DataFrame:
        """Like ``read``, with each row's current ``batch_no`` and original ``added_in`` batch."""
        commit = self._load()
        df = self.spark.table(self.name).where(f"batch_no <= {commit.batch_no}")
        if after_batch:
            df = df.where(f"batch_no > {after_batch} AND added_in > {after_batch}")
        if commit.unfinished:
            df = df.where(~F.col("batch_no").isin(commit.unfinished))
        if commit.replaced:
            df = df.where(
                ~self._on(commit.replaced) | F.expr(f"batch_no = {commit.batch_no}")
            )
        return df

    def partitions(self) -> list[date]:
        """Return the non-empty date partitions in ascending order, using only catalog metadata."""
        return sorted(map(date.fromisoformat, self.batches_per_day()))

    def batches_per_day(self) -> Counter[str]:
        """Count the visible batches per day. A table without date partitions uses key ``""``."""
        commit = self._load()
        return Counter(
            day for day, batch_no in self._listing() if commit.counts(day, batch_no)
        )

    def touched_by(self, df: DataFrame) -> list[date]:
        """Return the distinct partition dates in ``df``."""
        return [
            row[0] for row in df.select(self.spec.partition_by).distinct().collect()
        ]

    def last_batch(self) -> int:
        """Return the last committed batch number, or 0 before the first commit."""
        return self._load().batch_no

    def mark(self, name: str) -> int | str | None:
        """Return a progress marker that an earlier write committed together with its rows."""
        return self._load().marks.get(name)

    def has_taken(self, source_batch: SourceBatch | None) -> bool:
        """Return whether ``source_batch`` has already been committed."""
        if (
            source_batch is None
            or (last_number := self.mark(source_batch.mark)) is None
        ):
            return False
        if last_number > source_batch.number:
            raise ValueError(
                f"{self.name} is at delivery {last_number}, but was sent {source_batch}"
            )
        return last_number == source_batch.number

    def write(
        self,
        df: DataFrame,
        replacing: Iterable[date | str] = (),
        *,
        marks: CommitMarkers | None = None,
        once: SourceBatch | None = None,
        based_on: int | None = None,
        laid_out: bool = False,
        optional: bool = False,
    ) -> None:
        """Atomically append ``df`` and remove the existing rows of the ``replacing`` partitions.

        This is ``begin`` followed by ``publish``.
        """
        based_on = self.last_batch() if based_on is None else based_on
        if not self.has_taken(once):
            batch_no = self.begin(
                df, based_on=based_on, laid_out=laid_out, optional=optional
            )
            source_marks = {once.mark: once.number} if once else {}
            self.publish(batch_no, replacing, {**(marks or {}), **source_marks})

    def begin(
        self,
        df: DataFrame,
        *,
        based_on: int | None = None,
        laid_out: bool = False,
        optional: bool = False,
    ) -> int:
        """Write ``df`` as a new uncommitted batch and return its number.

        Columns are matched by name, and missing columns are filled with null. With ``laid_out``,
        ``df`` is written without repartitioning. If ``df`` was derived from this table, pass the
        last batch at read time as ``based_on``; any later commit causes a conflict.

        An in-progress write is indistinguishable from a failed one, so it is aborted in favour of
        this one. An ``optional`` write, such as a compaction, raises ``ConflictError`` instead.
        """
        with _COMMIT_LOCK:
            previous = self._load()
            if based_on not in (None, previous.batch_no) or (
                optional and previous.busy
            ):
                raise ConflictError(f"another job is writing {self.name}")
            batch_no = previous.last_begun + 1
            self._save(
                replace(
                    previous,
                    unfinished=[*previous.unfinished, batch_no],
                    busy=not optional,
                )
            )
        if previous.last_begun > previous.batch_no or previous.replaced:
            self.spark.catalog.recoverPartitions(self.name)
            self._drop_folders(
                lambda day, n: n < batch_no and not previous.counts(day, n)
            )

        batch_df = df if laid_out else self.spec.lay_out(df)
        batch_df = batch_df.withColumn("batch_no", F.lit(batch_no))
        if self.spec.sort_by:
            batch_df = batch_df.sortWithinPartitions(*self._folders, *self.spec.sort_by)
        column_map = {"added_in": "batch_no"} | {
            column: column for column in batch_df.columns
        }
        exprs = (
            f"{column_map.get(c, 'NULL')} AS {c}"
            for c in self.spark.table(self.name).columns
        )
        batch_df.selectExpr(*exprs).write.insertInto(self.name, overwrite=True)
        return batch_no

    def publish(
        self,
        batch_no: int,
        replacing: Iterable[date | str] = (),
        marks: CommitMarkers | None = None,
    ) -> None:
        """Commit a batch from ``begin``. Raises ``ConflictError`` if a newer write has started."""
        with _COMMIT_LOCK:
            previous = self._load()
            if previous.last_begun != batch_no:
                self._drop_folders(
                    lambda _, n: n == batch_no and n in previous.unfinished
                )
                raise ConflictError(f"another job began to write {self.name} meanwhile")
            uncommitted = [n for n in previous.unfinished if n != batch_no]
            replaced = [str(day) for day in replacing]
            commit = _Commit(
                batch_no, {**previous.marks, **(marks or {})}, replaced, uncommitted
            )
            self._save(commit)
        if replaced:
            self._drop_folders(
                lambda day, n: n < batch_no and not commit.counts(day, n)
            )
            with _COMMIT_LOCK:
                if self._load() == commit:
                    self._save(replace(commit, replaced=[]))

    def overwrite(self, df: DataFrame, **options) -> None:
        """Overwrite the entire table. Accepts the same options as ``write``."""
        options = {"based_on": self.last_batch()} | options
        self.write(df, self.batches_per_day(), **options)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        once: SourceBatch | None = None,
        **options,
    ) -> None:
        """Overwrite the date partitions present in ``df`` with ``combine(existing_df, df)``."""
        if self.has_taken(once):
            return
        options = {"based_on": self.last_batch()} | options
        df = materialize(df)
        affected_days = self.touched_by(df)
        existing_df = self.read().where(
            is_in_days(self.spec.partition_by, affected_days)
        )
        self.write(combine(existing_df, df), affected_days, once=once, **options)

    def drop(self, days: Iterable[date], up_to_batch: int | None = None) -> None:
        """Drop the committed batches in these date partitions, optionally up to ``up_to_batch``.

        The commit record and all other files are unchanged, so an in-progress write loses no data.
        """
        days_to_drop = set(map(str, days))
        max_batch = self.last_batch() if up_to_batch is None else up_to_batch
        self._drop_folders(lambda day, n: day in days_to_drop and n <= max_batch)

    def _on(self, days: list[str]) -> Column:
        column = self.spec.partition_by
        return (
            is_in_days(column, map(date.fromisoformat, days)) if column else F.lit(True)
        )

    def _drop_folders(self, should_drop: Callable[[str, int], bool]) -> None:
        partition_specs = [
            (
                f"PARTITION ({self.spec.partition_by} = DATE '{day}', batch_no = {batch_no})"
                if day
                else f"PARTITION (batch_no = {batch_no})"
            )
            for day, batch_no in self._listing()
            if should_drop(day, batch_no)
        ]
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(partition_specs)}"
            )

    def _listing(self) -> list[tuple[str, int]]:
        """List catalog partitions as ``(day, batch_no)``; day is empty if not date-partitioned."""
        partitions = []
        for (partition_path,) in self.spark.sql(
            f"SHOW PARTITIONS {self.name}"
        ).collect():
            values = dict(part.split("=") for part in partition_path.split("/"))
            partitions.append(
                (values.get(self.spec.partition_by, ""), int(values["batch_no"]))
            )
        return partitions

    def _load(self) -> _Commit:
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if _COMMIT_PROPERTY not in properties:
            raise ValueError(f"{self.name} exists but is not a Daybook table")
        return _Commit(**json.loads(properties[_COMMIT_PROPERTY]))

    def _save(self, commit: _Commit) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{_COMMIT_PROPERTY}' = :commit)",
            {"commit": json.dumps(asdict(commit))},
        )


class Warehouse:
    """A catalog database that holds one ledger, its log and the tables derived from them."""

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.database = database
        self._tables: dict[TableSpec, Table] = {}
        create_sql = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}"
        if location:
            spark.sql(f"{create_sql} LOCATION :location", {"location": location})
        else:
            spark.sql(create_sql)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return cls(
            spark, f"daybook_{uuid.uuid4().hex}", scratch_path(spark, "warehouse")
        )

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it on first use."""
        if spec not in self._tables:
            self._tables[spec] = Table(self.spark, self.database, spec)
        return self._tables[spec]

    def holds(self, spec: TableSpec) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(
            f"{_quote_identifier(self.database)}.{_quote_identifier(spec.name)}"
        )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
