"""Streaming sinks for writing each micro-batch to the warehouse exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.warehouse import Transaction, Warehouse

DEFAULT_INTERVAL = "15 minutes"


def start_batch_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch, checkpointing inside the target warehouse.

    Args:
        name: Identifies the stream within the warehouse. Reusing it resumes from the checkpoint.
        every: The trigger interval, or None to process all available data and stop.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.path}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def start_transactional_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[Transaction, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a sink like `start_batch_sink`, with one transaction per micro-batch.

    The batch id is committed with the rows, so a batch that Spark replays after a restart is
    detected and skipped.
    """
    counter_name = f"stream:{name}"

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as tx:
            last_batch_id = tx.counter(counter_name, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"The checkpoint of {name} is older than the stored tables."
                )
            if batch_id == last_batch_id:
                # Stateful operators commit their state only when the batch is consumed.
                batch_df.count()
                return
            write_batch(tx, batch_df)
            tx.set_counter(counter_name, batch_id)
            tx.compact_scattered()

    return start_batch_sink(stream_df, warehouse, name, write_batch_once, every)
