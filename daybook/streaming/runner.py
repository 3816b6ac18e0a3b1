"""Start streaming queries that apply micro-batches to warehouse tables.

The jobs keep their state in those tables rather than in Spark's state store. Operations may arrive
arbitrarily late and results must not depend on batch boundaries, which no watermark can guarantee.
Each write is committed together with its batch id, so reprocessing a batch after a restart is
idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.sources.scratch import staging_scope
from daybook.sources.warehouse import SourceBatch

BatchHandler = Callable[[DataFrame, SourceBatch], None]


def start_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply ``handler`` to each batch of ``stream``, resuming from ``checkpoint`` if it exists.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps running. Without one, it
    processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(batch_df.sparkSession):
            handler(batch_df, SourceBatch(checkpoint, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
