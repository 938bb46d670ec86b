"""Order words by approximate frequency, rarest first, without joining the corpus to its vocabulary.

Words are counted in a fixed number of hashed counters, and each counter is quantized to a one-byte frequency level.
Hash collisions can overestimate a word's frequency but never underestimate it, and every task sees the same order.
"""

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from thinfile.errors import InvalidInputError
from thinfile.llm.arrays import Ragged, from_binary, word_hashes
from thinfile.llm.frames import batch_builder, iter_text_slices

COUNTER_BITS = 22

_PARTITION_BITS = 10
_LEVEL_SHIFT = 57
_MAX_LEVEL = 63


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts on a log scale, with two levels per doubling."""
    return np.minimum(2 * np.log2(np.maximum(counts, 1)), _MAX_LEVEL).astype(np.uint8)


def aggregate_counters(
    docs: DataFrame,
    update_fn: Callable[[pa.RecordBatch, np.ndarray], None],
    counter_bits: int,
    finalize_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Accumulate ``2 ** counter_bits`` counters by calling ``update_fn`` on every batch slice of ``docs``.

    ``docs`` must have a ``text`` column. Per-task counters are summed in chunks, and ``finalize_fn`` shrinks each chunk
    before it is collected. Chunks are compressed so that the driver holds only one full-size copy of the counters.
    """
    schema = "part int, cells binary"
    build_batch = batch_builder(schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << counter_bits, np.uint32)
        for batch_slice in (
            batch[span] for batch in batches for span in iter_text_slices(batch["text"])
        ):
            update_fn(batch_slice, counters)
        chunks = counters.reshape(1 << _PARTITION_BITS, -1)
        nonzero_ids = np.flatnonzero(chunks.any(axis=1))
        yield build_batch(
            {"part": nonzero_ids, "cells": [chunks[i].tobytes() for i in nonzero_ids]}
        )

    def sum_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            from_binary(batch["cells"], np.uint32).values.reshape(len(batch), -1)
            for batch in batches
        )
        counts = sum(partial.sum(axis=0, dtype=np.int64) for partial in partials)
        yield build_batch(
            {
                "part": [key[0].as_py()],
                "cells": [zlib.compress(finalize_fn(counts).tobytes(), 1)],
            }
        )

    totals = np.tile(
        finalize_fn(np.zeros(1 << (counter_bits - _PARTITION_BITS), np.int64)),
        (1 << _PARTITION_BITS, 1),
    )
    for row in (
        docs.mapInArrow(count_partition, schema)
        .groupBy("part")
        .applyInArrow(sum_partials, schema)
        .collect()
    ):
        totals[row.part] = np.frombuffer(zlib.decompress(row.cells), totals.dtype)
    return totals.ravel()


def compute_frequency_levels(
    docs: DataFrame,
    counter_bits: int = COUNTER_BITS,
    hashes: Callable[[pa.Array], Ragged] = word_hashes,
) -> np.ndarray:
    """Count the ``hashes`` (words by default) of all texts in ``2 ** counter_bits`` counters; return their levels."""
    if not _PARTITION_BITS <= counter_bits <= 28:
        raise InvalidInputError(
            f"counter_bits must lie between {_PARTITION_BITS} and 28, not {counter_bits}"
        )

    def update_counters(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        np.add.at(
            counters,
            (hashes(batch["text"]).values >> (64 - counter_bits)).view(np.int64),
            np.uint32(1),
        )

    return aggregate_counters(
        docs.select("text"), update_counters, counter_bits, _quantize_counts
    )


def to_rarity_keys(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Convert word hashes to non-negative keys that sort rare words first: the frequency level, then 57 hash bits."""
    counter_idx = (hashes >> (65 - len(levels).bit_length())).view(np.int64)
    return (levels[counter_idx].astype(np.int64) << _LEVEL_SHIFT) | (
        hashes.view(np.int64) & ((1 << _LEVEL_SHIFT) - 1)
    )


def min_rarity_key(occurrences: int) -> int:
    """Return a lower bound on the rarity key of any word with this many occurrences."""
    return int(_quantize_counts(occurrences)) << _LEVEL_SHIFT
