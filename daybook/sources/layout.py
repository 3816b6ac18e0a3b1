"""Table specifications and file layout planning for partitioned writes."""

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from daybook.operators.joins import join_small

# Smaller writes still use a few tasks, each with enough rows to justify its startup cost.
_FEW_WRITERS = 8
_MIN_ROWS_PER_WRITER = 2_000

# Each task sorts all the rows it writes, so its row count is capped to roughly fit this memory
# budget, using these per-column size estimates.
_SORT_BUDGET_BYTES = 256 * 2**20
_BYTES_PER_VALUE = 16
_BYTES_PER_STRING = 128

_SAMPLES_PER_FILE = 64


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and layout.

    ``partition_by`` names a date column. Each partition is split into files of about
    ``rows_per_file`` rows, or fewer if needed to sort in memory. Each file covers a narrow range of
    the ``sort_by`` columns to speed up lookups. ``small`` declares that a partition's size is
    bounded by the dimension tables and fits in one file.
    """

    name: str
    columns: str
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    rows_per_file: int = 4_000_000
    small: bool = False

    def rows_per_writer(self) -> int:
        """Return the maximum planned rows per task, and thus per file, regardless of write size."""
        row_bytes = sum(
            (
                _BYTES_PER_STRING
                if field.dataType in (StringType(), BinaryType())
                else _BYTES_PER_VALUE
            )
            for field in StructType.fromDDL(self.columns)
        )
        return min(self.rows_per_file, _SORT_BUDGET_BYTES // row_bytes)

    def lay_out(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` evenly across write tasks while keeping the file count low."""
        if self.partition_by is None:
            return df
        if self.small:
            return df.repartition(_FEW_WRITERS, self.partition_by)
        return FilePlan(self, df).lay_out(df)


class FilePlan:
    """Assigns rows to write tasks, based on one scan of only the partition and sort columns.

    The scan yields one row per date partition: its row count, sort column maximums and sampled file
    boundaries. Ties on all sort columns are broken by input partition id, so even exact duplicates
    do not cause skew.
    """

    def __init__(self, spec: TableSpec, df: DataFrame) -> None:
        self._spec = spec
        self._max_rows = spec.rows_per_writer()
        file_index = f"({{}} * ceil(n_rows / {self._max_rows})) DIV size(sample)".format
        boundaries_expr = f"filter(sample, (_, at) -> at > 0 AND {file_index('at')} > {file_index('(at - 1)')})"
        is_sampled = F.rand(0) < _SAMPLES_PER_FILE / self._max_rows
        partition_stats = (
            self._placed(df)
            .withColumn("place", F.when(is_sampled, F.col("place")))
            .groupBy(spec.partition_by)
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr("sort_array(collect_list(place)) AS sample"),
                *(F.max(column).alias(column) for column in spec.sort_by),
            )
            .selectExpr("* EXCEPT (sample)", f"{boundaries_expr} AS cuts")
        )
        self._days = partition_stats.toArrow().sort_by(spec.partition_by)
        self._schema = partition_stats.selectExpr(
            spec.partition_by, "cuts", "0 first_task", "0 ways"
        ).schema

    def largest(self, sort_column: str) -> int | None:
        """Return the maximum of a sort column, or ``None`` if there are no rows."""
        return pc.max(self._days[sort_column]).as_py()

    def lay_out(self, df: DataFrame) -> DataFrame:
        """Shuffle the planned rows, or a subset of them, to their assigned tasks."""
        assignments, n_tasks = self._tasks()
        assignments_df = df.sparkSession.createDataFrame(assignments, self._schema)
        joined = join_small(
            self._placed(df), assignments_df, self._spec.partition_by, "left"
        )
        joined = joined.withColumn("file_no", F.lit(0))
        # Binary search over the partition's file boundaries, one step per bit of the file number.
        for bit in reversed(
            range(max(map(len, assignments["cuts"]), default=0).bit_length())
        ):
            candidate = f"file_no + {2**bit}"
            step_expr = f"IF(get(cuts, {candidate} - 1) <= place, {candidate}, file_no)"
            joined = joined.withColumn("file_no", F.expr(step_expr))
        task_id = F.expr(
            "coalesce(first_task + file_no * ways + place.read_by % ways, 0) AS task"
        )
        return (
            joined.select(*df.columns, task_id)
            .repartitionById(n_tasks, "task")
            .drop("task")
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        input_partition_id = F.spark_partition_id().alias("read_by")
        return df.withColumn("place", F.struct(*self._spec.sort_by, input_partition_id))

    def _tasks(self) -> tuple[pa.Table, int]:
        """Return each partition's first task id and tasks per range, plus the total task count.

        Small partitions share a task.
        """
        row_counts = self._days["n_rows"].to_pylist()
        target_rows = max(sum(row_counts) / _FEW_WRITERS, _MIN_ROWS_PER_WRITER)
        rows_per_task = min(target_rows, self._max_rows)
        first_tasks = []
        tasks_per_range = []
        task_offset = 0.0
        for n_rows, boundaries in zip(row_counts, self._days["cuts"]):
            tasks_per_range.append(
                max(int(n_rows / (len(boundaries) + 1) / rows_per_task), 1)
            )
            n_partition_tasks = (len(boundaries) + 1) * tasks_per_range[-1]
            if (
                n_partition_tasks > 1
                or task_offset % 1 * rows_per_task + n_rows > self._max_rows
            ):
                task_offset = math.ceil(task_offset)
            first_tasks.append(int(task_offset))
            task_offset += (
                n_partition_tasks if n_partition_tasks > 1 else n_rows / rows_per_task
            )
        task_arrays = (
            pa.array(column, pa.int32()) for column in (first_tasks, tasks_per_range)
        )
        columns = [
            self._days[self._spec.partition_by],
            self._days["cuts"],
            *task_arrays,
        ]
        return pa.table(columns, self._schema.names), max(math.ceil(task_offset), 1)
