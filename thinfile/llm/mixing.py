"""Mix data sources according to target weights, in blocks with a fixed number of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output shard samples how many
of its slots to allocate to each source. A source's n-th slot is assigned the n-th block of a pseudorandom permutation
of that source, reshuffled every epoch, so blocks are sampled without replacement within an epoch. Slots are then joined
to blocks on the block index. Shard allocations and permutations are computed on demand from the seed alone.
"""

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from thinfile.errors import InvalidInputError
from thinfile.llm.arrays import (
    GOLDEN_GAMMA,
    ragged_indices,
    from_binary,
    mix64,
    word_bounds,
)
from thinfile.llm.frames import (
    ColumnBatch,
    batch_builder,
    doc_key,
    map_texts,
    require_positive,
    scratch_tables,
    text_udf,
)
from thinfile.operators.ranking import exclusive_running_sum
from thinfile.session import checkpoint, collect_bounded

MAX_SOURCES = 100_000

Source = str | None

_FEISTEL_ROUNDS = 6
_SLOTS_PER_TASK = 1 << 21


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: output size as a fraction of the input, maximum epochs per source, and block and shard sizes."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 128
    shard_blocks: int = 1 << 16
    seed: int = 42

    def __post_init__(self) -> None:
        require_positive(
            share=self.share,
            max_epochs=self.max_epochs,
            block_words=self.block_words,
            shard_blocks=self.shard_blocks,
        )


@dataclass(frozen=True)
class MixPlan:
    """Mapping from the output slots of a mix to spans of the input documents.

    ``documents`` has one row per input row: ``doc``, ``source``, ``source_no``, ``size``, ``source_size``, ``target``
    and its ``start`` offset in the source. ``spans`` has one row per document span in a slot: ``shard``, ``slot``,
    ``epoch``, ``block``, the document's ``doc``, ``source``, ``source_no`` and ``start``, plus ``first_word`` and
    ``n_words``.
    """

    documents: DataFrame
    spans: DataFrame


def _sort_sources(sources: Sequence[Source]) -> list[Source]:
    return sorted(sources, key=lambda source: (source is None, source))


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float]
) -> dict[Source, float]:
    """Assign the weights in ``pattern`` round-robin to the sources, sorted by code point with nulls last."""
    sources = [
        row.source
        for row in collect_bounded(
            docs.select("source").distinct(), MAX_SOURCES, "sources"
        )
    ]
    return dict(zip(_sort_sources(sources), itertools.cycle(pattern)))


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], config: MixConfig
) -> list[Fraction]:
    """Allocate the word budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise InvalidInputError(
            "The weight of a source must be a finite number from 0 up"
        )
    weights, targets = list(map(Fraction, weights)), [Fraction(0)] * len(sizes)
    remaining_words = Fraction(config.share) * sum(sizes)
    remaining_weight = sum(weights)
    for source in sorted(
        np.flatnonzero(weights), key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = min(
            remaining_words * weights[source] / remaining_weight,
            Fraction(config.max_epochs * sizes[source]),
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def _compute_block_quota(size: int, target: Fraction, block_words: int) -> int:
    """Return the slot count that puts a source within half a block of its target. Its partial block ends each epoch."""
    epochs, remainder = divmod(target, size) if size else (0, 0)
    return epochs * -(-size // block_words) + round(remainder / block_words)


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to and capped at ``available``, resampling excess from the remainder."""
    counts = np.zeros_like(available)
    while num_unassigned := num_slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(num_unassigned, remaining / remaining.sum()), remaining
        )
    return counts


def compute_shard_counts(
    shard: int, quotas: np.ndarray, config: MixConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's total slot count in all earlier shards and its slot count in this shard.

    Bisects the shard range down to this shard, with a seeded sample at each split. Every shard reproduces the same
    samples without coordination, and the per-shard counts sum exactly to the quotas.
    """
    start = 0
    end = -(-int(quotas.sum()) // config.shard_blocks)
    offsets = np.zeros_like(quotas)
    while end - start > 1:
        mid = (start + end) // 2
        left_counts = _sample_capped_multinomial(
            np.random.default_rng([config.seed, start, end]),
            (mid - start) * config.shard_blocks,
            quotas,
        )
        if shard < mid:
            end, quotas = mid, left_counts
        else:
            start = mid
            quotas = quotas - left_counts
            offsets = offsets + left_counts
    return offsets, quotas


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``, using a Feistel network with cycle walking."""
    values = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64((key + round_no) * GOLDEN_GAMMA + right) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.view(np.int64)


def _assign_shard_slots(
    shard: int, sizes: np.ndarray, quotas: np.ndarray, config: MixConfig
) -> ColumnBatch:
    offsets, counts = compute_shard_counts(shard, quotas, config)
    source_no, rank = ragged_indices(counts)
    epoch, block = np.divmod(
        offsets[source_no] + rank, -(-sizes[source_no] // config.block_words)
    )
    num_full_blocks = sizes[source_no] // config.block_words
    keys = mix64(
        mix64(source_no.view(np.uint64) * GOLDEN_GAMMA + np.uint64(config.seed))
        + epoch.view(np.uint64)
    )
    is_full = block < num_full_blocks
    block[is_full] = permute(block[is_full], num_full_blocks[is_full], keys[is_full])
    slot = np.random.default_rng([config.seed, shard, shard + 1]).permutation(
        len(source_no)
    )
    return {
        "shard": np.full(len(slot), shard),
        "slot": slot,
        "source_no": source_no,
        "epoch": epoch,
        "block": block,
    }


def _slots(
    spark: SparkSession, sizes: np.ndarray, quotas: np.ndarray, config: MixConfig
) -> DataFrame:
    schema = "shard long, slot int, source_no int, epoch int, block long"
    build_batch = batch_builder(schema)
    total_slots = int(quotas.sum())

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = (shard for batch in batches for shard in batch["id"].to_pylist())
        return (
            build_batch(_assign_shard_slots(shard, sizes, quotas, config))
            for shard in shards
        )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_slots // _SLOTS_PER_TASK
    )
    return spark.range(
        0, -(-total_slots // config.shard_blocks), 1, num_partitions
    ).mapInArrow(generate_slots, schema)


def _add_start_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``start`` word offset within its source.

    A source with n documents is hashed into about sqrt(n) buckets. Computing running sums within each bucket and over
    the bucket totals keeps every window partition at about sqrt(n) rows, however skewed the sources are.
    """
    bucketed = docs.withColumn("draw", xxhash64("doc", lit(seed))).withColumn(
        "pile", pmod("draw", "piles")
    )
    totals = bucketed.groupBy("source_no", "pile").agg(F.sum("size").alias("size"))
    offsets = totals.select(
        "source_no",
        "pile",
        exclusive_running_sum("size", ["source_no"], "pile").alias("offset"),
    )
    running_window = (
        Window.partitionBy("source_no", "pile")
        .orderBy("draw", "doc")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = col("offset") + F.sum("size").over(running_window) - col("size")
    return bucketed.join(offsets, ["source_no", "pile"]).select(
        *docs.drop("piles").columns, start.alias("start")
    )


def _pack_into_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Split each document into one span for every block of its source that it overlaps."""
    start = col("start")
    end = col("start") + col("size")
    block_size = lit(block_words)
    blocks = sequence(
        call_function("div", start, block_size),
        call_function("div", end - 1, block_size),
    )
    span_start = greatest(start, col("block") * block_size)
    span_end = least(end, (col("block") + 1) * block_size)
    spans = documents.where(col("size") > 0).withColumn("block", explode(blocks))
    span_cols = [
        (span_start - start).alias("first_word"),
        (span_end - span_start).alias("n_words"),
    ]
    return spans.select("source_no", "block", "doc", "source", "start", *span_cols)


def _count_words(texts: pa.Array) -> ColumnBatch:
    return {"size": word_bounds(from_binary(texts))[0].sizes}


def plan_mix(
    docs: DataFrame, weights: Mapping[Source, float], config: MixConfig = MixConfig()
) -> MixPlan:
    """Assign spans of ``docs`` to output slots so that each ``source`` is within half a block of its target.

    No text is shuffled. The plan depends on the rows and the config, but not on row order or the cluster.

    Null is treated as a separate source, and sources without a weight are excluded. A null or blank text has size 0
    and appears in no block. Duplicate rows and rows with a null ID are treated as ordinary documents, long texts span
    multiple blocks, and empty input produces an empty mix.
    """
    spark = docs.sparkSession
    word_count = text_udf(_count_words, "size long")("text")["size"].alias("size")
    with scratch_tables(spark) as materialize:
        doc_sizes = materialize(docs.select(doc_key(), "source", word_count))
        totals = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("size"), ceil(sqrt(count("*"))).alias("piles")
        )
        source_stats = {
            row.source: row for row in collect_bounded(totals, MAX_SOURCES, "sources")
        }
        names = _sort_sources(list(source_stats))
        sizes = [source_stats[name].size for name in names]
        targets = compute_capped_targets(
            sizes, [weights.get(name, 0) for name in names], config
        )
        columns = {
            "name": names,
            "source_no": range(len(names)),
            "source_size": sizes,
            "target": map(float, targets),
        }
        build_batch = batch_builder(
            "name string, source_no int, source_size long, target double, piles long"
        )
        sources = spark.createDataFrame(
            pa.table(
                build_batch(
                    {**columns, "piles": [source_stats[name].piles for name in names]}
                )
            )
        )
        enriched_docs = doc_sizes.join(
            broadcast(sources), col("source").eqNullSafe(col("name"))
        ).drop("name")
        documents = checkpoint(_add_start_offsets(enriched_docs, config.seed))
    quotas = [
        _compute_block_quota(size, target, config.block_words)
        for size, target in zip(sizes, targets)
    ]
    slots = _slots(spark, np.array(sizes, np.int64), np.array(quotas, np.int64), config)
    # Force a sort-merge join: Spark estimates the size of ``slots`` from its few shard IDs and would broadcast it.
    return MixPlan(
        documents,
        slots.hint("merge").join(
            _pack_into_blocks(documents, config.block_words), ["source_no", "block"]
        ),
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return one row per input row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.

    ``taken`` is the number of words sampled from the document, including repeats across epochs.
    """
    join_keys = ["source_no", "start", "doc"]
    sampled_counts = plan.spans.groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
    return plan.documents.join(sampled_counts, join_keys, "left").select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
    )


def _extract_spans(docs: pa.RecordBatch) -> ColumnBatch:
    texts = from_binary(docs["text"])
    spans = docs["spans"].flatten()
    starts, ends = word_bounds(texts)
    first_word = (
        starts.offsets[ragged_indices(docs["spans"].value_lengths().to_numpy())[0]]
        + spans.field("first_word").to_numpy()
    )
    last_word = first_word + spans.field("n_words").to_numpy() - 1
    byte_ranges = zip(starts.values[first_word].tolist(), ends[last_word].tolist())
    span_texts = [texts.values[start:end].tobytes() for start, end in byte_ranges]
    return {"span": spans, "text": pa.array(span_texts, pa.binary()).view(pa.string())}


def build_block_texts(
    docs: DataFrame, plan: MixPlan, separator: str = "\n\n"
) -> DataFrame:
    """Build the mix, with one row per slot: ``shard``, ``slot``, ``source``, ``doc_ids``, ``n_words`` and ``text``.

    Whitespace within a document is preserved, and spans from different documents are joined with ``separator``.
    """
    span = struct(
        "shard", "slot", "source", "start", "doc.doc_id", "first_word", "n_words"
    )
    doc_spans = plan.spans.groupBy("doc", "source_no", "start").agg(
        collect_list(span).alias("spans")
    )
    # Match the join key types exactly, including nullability, so that the join reuses the deduplication shuffle.
    texts = docs.select(
        doc_key().cast(doc_spans.schema["doc"].dataType).alias("doc"), "text"
    ).dropDuplicates(["doc"])
    schema = f"span {doc_spans.schema['spans'].dataType.elementType.simpleString()}, text string"
    span_texts = map_texts(
        texts.join(doc_spans, "doc").select("text", "spans"), _extract_spans, schema
    ).select("span.*", "text")
    blocks = span_texts.groupBy("shard", "slot", "source").agg(
        sort_array(collect_list(struct("start", "doc_id", "text"))).alias("parts"),
        F.sum("n_words").alias("n_words"),
    )
    text = array_join("parts.text", separator).alias("text")
    return blocks.select(
        "shard", "slot", "source", col("parts.doc_id").alias("doc_ids"), "n_words", text
    )
