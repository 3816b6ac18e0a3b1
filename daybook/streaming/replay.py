"""Replay historical data through a streaming job to backfill its tables.

The input table is streamed in place and never copied. Each batch is defined by a filter that the
scan can evaluate from file names or Parquet statistics.
"""

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from daybook.schemas import PRIMARY_KEYS
from daybook.sources.files import read_table, stream_table
from daybook.sources.scratch import scratch_path
from daybook.streaming.runner import BatchHandler, start_stream


class Replay:
    """Replays an input table as a stream, with a checkpoint for each batch."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        checkpoint: str | None = None,
    ) -> None:
        self._table = table
        self._rows = read_table(spark, data_dir, table)
        self._stream = stream_table(spark, data_dir, table)
        self._checkpoint = checkpoint or scratch_path(spark, "progress")

    def by_key(self, num_batches: int) -> list[Column]:
        """Return batch filters over ascending primary key ranges, independent of file layout."""
        key = F.col(PRIMARY_KEYS[self._table])
        low, high = (
            bound or 0 for bound in self._rows.agg(F.min(key), F.max(key)).first()
        )
        bounds = sorted(
            {low + (high + 1 - low) * i // num_batches for i in range(1, num_batches)}
        )
        return _build_range_filters(
            [key >= bound for bound in bounds], [key < bound for bound in bounds]
        )

    def by_file(self, num_batches: int) -> list[Column]:
        """Return batch filters over consecutive files, for handlers that accept any row order.

        A file is read more than once only if it contains a batch boundary.
        """
        file_name = F.col("_metadata.file_name")
        row_index = F.col("_metadata.row_index")
        file_names = sorted(
            {path.rpartition("/")[2] for path in self._rows.inputFiles()}
        ) or [""]
        positions = (
            divmod(len(file_names) * i, num_batches) for i in range(1, num_batches)
        )
        splits = [
            (file_names[file_index], remainder) for file_index, remainder in positions
        ]
        split_files_df = self._rows.where(
            file_name.isin([file for file, remainder in splits if remainder])
        )
        row_counts = dict(split_files_df.groupBy(file_name).count().collect())
        bounds = sorted(
            {
                (file, row_counts.get(file, 0) * remainder // num_batches)
                for file, remainder in splits
            }
        )
        return _build_range_filters(
            [
                (file_name >= file) & ((file_name > file) | (row_index >= offset))
                for file, offset in bounds
            ],
            [
                (file_name <= file)
                & ((file_name < file) | (row_index < offset if offset else False))
                for file, offset in bounds
            ],
        )

    def send(self, batch_filters: Iterable[Column], handler: BatchHandler) -> None:
        """Run ``handler`` on one batch per filter, in order. To resume, pass the same filters."""
        for batch_filter in batch_filters:
            checkpoint_path = f"{self._checkpoint}/{hashlib.sha256(str(batch_filter).encode()).hexdigest()}"
            start_stream(
                self._stream.where(batch_filter), handler, checkpoint_path
            ).awaitTermination()


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    handler: BatchHandler,
    num_batches: int,
    in_order: bool = False,
) -> None:
    """Replay an entire input table through ``handler`` in at most ``num_batches`` batches."""
    replay = Replay(spark, data_dir, table)
    replay.send(
        replay.by_key(num_batches) if in_order else replay.by_file(num_batches), handler
    )


def _build_range_filters(
    lower_filters: list[Column], upper_filters: list[Column]
) -> list[Column]:
    lower = [F.lit(True), *lower_filters]
    upper = [*upper_filters, F.lit(True)]
    return [
        lower_filter & upper_filter for lower_filter, upper_filter in zip(lower, upper)
    ]
