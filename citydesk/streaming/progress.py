"""A checkpointed `foreachBatch` writer that identifies each micro-batch by query and batch ID."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from citydesk.sinks.kept_table import MicroBatch

CHECKPOINT_DIR = "progress"

# Spark sets this local property on a streaming query's jobs. The ID lasts as long as the checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"

BatchHandler = Callable[[DataFrame, MicroBatch], None]


def foreach_batch_writer(
    stream_df: DataFrame, folder: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a stream writer that passes each micro-batch to `handler` and checkpoints in `folder`.

    The last batch may be replayed after a restart.
    """
    sc = stream_df.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, MicroBatch(sc.getLocalProperty(_QUERY_ID_PROPERTY), batch_id))

    writer = stream_df.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{folder}/{CHECKPOINT_DIR}")
