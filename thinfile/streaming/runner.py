"""Helpers for running streaming queries with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from thinfile.session import checkpoint, default_settings
from thinfile.sources import filesystem as fs
from thinfile.sources.store import Store

BEFORE_FIRST_BATCH = -1

# RocksDB keeps state off the executor heap, and changelog checkpointing saves only each batch's changes.
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_STORE_CONFIG = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, int], object]


def get_checkpoint_path(output_store: Store, stream_name: str) -> str:
    """Return the checkpoint location of the named stream."""
    return fs.join(output_store.location, "_checkpoints", stream_name)


def run_micro_batches(
    stream_df: DataFrame,
    process_batch: BatchHandler,
    output_store: Store,
    stream_name: str,
    trigger_interval: str | None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its id.

    Runs until the available input is processed or, with ``trigger_interval``, until stopped. For an aggregation, each
    batch contains only the updated groups. If no batch has ever been committed, one empty batch is processed to create
    the output tables.
    """
    checkpoint_path = get_checkpoint_path(output_store, stream_name)
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(output_store.spark, STATE_STORE_CONFIG):
        query = writer.foreachBatch(process_batch).start()
    query.awaitTermination()
    if not fs.glob(output_store.spark, checkpoint_path, "commits/*"):
        process_batch(
            output_store.spark.createDataFrame([], stream_df.schema), BEFORE_FIRST_BATCH
        )


def run_stateful_micro_batches(
    stream_df: DataFrame,
    process_batch: BatchHandler,
    output_store: Store,
    stream_name: str,
    trigger_interval: str | None,
) -> None:
    """Run a stateful stream with ``run_micro_batches``, materializing each batch first.

    State is committed only when a batch is fully computed. Materializing it lets ``process_batch`` read the batch any
    number of times, or skip it after a restart.
    """
    run_micro_batches(
        stream_df,
        lambda batch_df, batch_id: process_batch(checkpoint(batch_df), batch_id),
        output_store,
        stream_name,
        trigger_interval,
    )
