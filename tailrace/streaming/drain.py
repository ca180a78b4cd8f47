"""Run a streaming query over all available data using the `availableNow` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame

BatchHandler = Callable[[str, DataFrame], object]


def process_available_batches(
    stream: DataFrame,
    checkpoint_location: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Call `handler(batch_name, batch_df)` for each uncommitted micro-batch, then stop.

    The next call replays a failed batch with the same name and rows, so `handler` must be
    idempotent. Batch names include the query ID because batch IDs restart from zero if the
    checkpoint is lost.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(f"{query_id}-{batch_id:08d}", batch_df)

    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    query = writer.start(outputMode=output_mode, checkpointLocation=checkpoint_location)
    try:
        query.awaitTermination()
    finally:
        query.stop()
