"""Stateful streaming helpers backed by Spark's state store, which looks up a key without scanning the others."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key. State never expires, so duplicates are dropped however late they arrive.

    Spark would send all duplicates of a key to one task, so each Arrow batch is deduplicated before the shuffle.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            yield batch.take(
                indexed_keys.group_by(keys, False)
                .aggregate([("row", "min")])["row_min"]
                .to_numpy()
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def all_groups(updated: DataFrame, key: str, progress: str, batch: int) -> DataFrame:
    """Return all groups of a streaming aggregation: those ``updated`` in ``batch``, plus the unchanged groups.

    Unchanged groups are read from the previous batch's state in the checkpoint at ``progress``. Each aggregate's
    state must equal its output value, which holds for sum and max but not for average.
    """
    if batch <= 0:
        return updated
    state_df = (
        updated.sparkSession.read.format("statestore")
        .option("batchId", batch - 1)
        .load(progress)
    )
    value_col = col("value").cast(updated.drop(key).schema).alias("value")
    previous_df = state_df.select("key.*", value_col).select(key, "value.*")
    return updated.unionByName(previous_df.join(updated, key, "left_anti"))
