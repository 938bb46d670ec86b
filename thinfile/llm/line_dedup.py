"""Remove lines that are near-duplicates of an earlier line, using an exact set-similarity join.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). When the words of every line are
sorted by ascending frequency, two similar lines must share a word in their prefixes. Candidate pairs that share a
prefix word go through the length filter, the positional filter and the bitmap filter of Sandes et al. (2017). None of
these filters produces false negatives. The remaining candidates are verified against the actual words.

Each line emits one posting per prefix word. Postings of words that fit in one tile are packed many to a row for the
shuffle. Postings of hot (skewed) words remain individual rows, which Spark distributes across many tiles. When even the
rarest words are hot, as in logs, their groups are subdivided by a second shared word, and by further words as needed.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    split,
    struct,
    xxhash64,
)

from thinfile.llm import blocking
from thinfile.llm.arrays import (
    Ragged,
    run_start_mask,
    ragged_indices,
    from_binary,
    runs,
    word_hashes,
)
from thinfile.llm.frames import (
    ColumnBatch,
    MaterializeFn,
    join_doc_results,
    batch_builder,
    doc_key,
    with_file_compaction,
    map_groups,
    map_texts,
    prefilter_by_doc_ids,
    require_positive,
    scratch_tables,
    text_udf,
)
from thinfile.llm.rarity import (
    COUNTER_BITS,
    to_rarity_keys,
    compute_frequency_levels,
    min_rarity_key,
)
from thinfile.operators.joins import broadcast_or_salted_join
from thinfile.session import checkpoint

# Approximate tile capacity, in distinct words summed over its lines. A short line counts as ``_MIN_WEIGHT`` words.
TILE_WORDS = 1 << 19
_MIN_WEIGHT = 1 << 9

# A bitmap has one 64-bit cell per ``_WORDS_PER_CELL`` words, rounded up to a power of two and capped at ``_MAX_CELLS``.
_WORDS_PER_CELL = 80
_MAX_CELLS = 64

# Each task unpacks one bucket of words at a time and filters its postings in batches.
_BUCKET_BYTES = 1 << 23
_POSTING_BATCH_SIZE = 1 << 14
_POSTING_DTYPE = np.dtype(
    [("tile", "<i8"), ("member", "<i8"), ("size", "<i4"), ("position", "<i4")]
)
_PACKED_POSTINGS_SCHEMA = "bucket long, postings binary, bitmaps binary"

# Tasks identify hot words by the low bits of their keys. A word that collides on those bits is also treated as hot.
_HOT_WORD_SLOTS = 1 << 22

# A hot group is split by an additional word only if that reduces its pair count below this fraction of the original.
_SPLIT_THRESHOLD = 0.75

_SUMMARY_SCHEMA_PREFIX = "doc struct<doc_id: long, text_hash: long>, line_no int, "
_SUMMARY_SCHEMA_PREFIX += (
    "checksum long, size int, skipped int, prefix array<long>, bitmap binary"
)


def _cell_counts(sizes: np.ndarray) -> np.ndarray:
    return 1 << np.ceil(
        np.log2(np.clip(sizes / _WORDS_PER_CELL, 1, _MAX_CELLS))
    ).astype(np.int64)


def _build_bitmaps(word_sets: Ragged, line_idx: np.ndarray) -> Ragged:
    """Build a bitmap per line. Each word flips one bit, so Hamming distance is a lower bound on differing words."""
    cell_counts = _cell_counts(word_sets.sizes)
    bit_idx = (np.cumsum(cell_counts) - cell_counts)[line_idx] * 64 + (
        word_sets.values & (cell_counts * 64 - 1)[line_idx]
    )
    parity = np.bincount(bit_idx, minlength=cell_counts.sum() * 64).astype(np.uint8) & 1
    return Ragged.of_sizes(np.packbits(parity).view(np.uint64), cell_counts)


def _hamming_distances(
    bitmaps: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's Hamming distance, XOR-folding ``right`` to the width of ``left``, which must not be wider."""
    cell_counts = bitmaps.sizes
    distances = np.zeros(len(left), np.int64)
    width_keys = cell_counts[left] * (_MAX_CELLS + 1) + cell_counts[right]
    for width_key in np.flatnonzero(np.bincount(width_keys)).tolist():
        pair_idx, (left_width, right_width) = np.flatnonzero(
            width_keys == width_key
        ), divmod(width_key, _MAX_CELLS + 1)
        left_cells = bitmaps.values[
            bitmaps.offsets[left[pair_idx]] + np.arange(left_width)[:, None]
        ]
        right_cells = bitmaps.values[
            bitmaps.offsets[right[pair_idx]] + np.arange(right_width)[:, None]
        ]
        folded = np.bitwise_xor.reduce(
            right_cells.reshape(right_width // left_width, left_width, len(pair_idx))
        )
        distances[pair_idx] = np.bitwise_count(left_cells ^ folded).sum(axis=0)
    return distances


def _build_word_sets(lines: pa.Array, levels: Broadcast) -> Ragged:
    """Return the distinct words of each line, sorted by ascending frequency."""
    words = word_hashes(lines)
    return Ragged(to_rarity_keys(words.values, levels.value), words.offsets).distinct()


def _summarize_lines(
    levels: Broadcast, threshold: Fraction, docs: pa.RecordBatch
) -> ColumnBatch:
    """Compute the filter inputs for each non-blank line. Prefixes omit words that occur only once in the corpus."""
    lines = pc.split_pattern(docs["text"].fill_null(""), "\n")
    doc_idx, line_no = ragged_indices(lines.value_lengths().to_numpy())
    word_sets = _build_word_sets(lines.flatten(), levels)
    line_idx, position = ragged_indices(word_sets.sizes)
    prefix_sizes = (
        word_sets.sizes
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
        + 1
    )
    prefixes = word_sets.where(
        (position < prefix_sizes[line_idx]) & (word_sets.values >= min_rarity_key(2))
    )
    columns = {
        "doc": docs["doc"].take(doc_idx),
        "line_no": line_no,
        "checksum": word_sets.reduce(np.add),
        "size": word_sets.sizes,
        "skipped": prefix_sizes - prefixes.sizes,
        "prefix": prefixes.to_lists(),
        "bitmap": _build_bitmaps(word_sets, line_idx).to_binary(),
    }
    return {
        name: values.take(np.flatnonzero(word_sets.sizes))
        for name, values in columns.items()
    }


def _build_pair_filter(threshold: Fraction, rows: pa.RecordBatch):
    """Return a predicate for the positional and bitmap filters. The former need only hold at a pair's first shared word."""
    sizes = rows["size"].to_numpy().astype(np.int64)
    bitmaps = from_binary(rows["bitmap"], np.uint64)
    suffix_sizes = sizes - rows["position"].to_numpy()

    def may_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        total_size = sizes[left] + sizes[right]
        mask = blocking.meets_jaccard_threshold(
            total_size - 2 * np.minimum(suffix_sizes[left], suffix_sizes[right]),
            total_size,
            threshold,
        )
        candidates = np.flatnonzero(mask)
        mask[candidates] = blocking.meets_jaccard_threshold(
            _hamming_distances(bitmaps, left[candidates], right[candidates]),
            total_size[candidates],
            threshold,
        )
        return mask

    return may_match


def _pack_postings(
    is_crowded: Broadcast, buckets: int, lines: pa.RecordBatch
) -> ColumnBatch:
    """Pack the postings of all non-hot words into one row per bucket."""
    line_idx, rank = ragged_indices(lines["prefix"].value_lengths().to_numpy())
    words = lines["prefix"].flatten().to_numpy()
    order = np.flatnonzero(~is_crowded.value[words % _HOT_WORD_SLOTS])
    order = order[np.argsort(words[order] % buckets)]
    line_idx = line_idx[order]
    postings = np.empty(len(order), _POSTING_DTYPE)
    postings["tile"], postings["position"] = (
        words[order],
        lines["skipped"].to_numpy()[line_idx] + rank[order],
    )
    postings["member"], postings["size"] = (
        lines["member"].to_numpy()[line_idx],
        lines["size"].to_numpy()[line_idx],
    )
    bucket_ids = postings["tile"] % buckets
    bitmaps = from_binary(lines["bitmap"].take(line_idx))
    bounds = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids))
    return {
        "bucket": bucket_ids[bounds[:-1]],
        "postings": Ragged(postings, bounds).to_binary(),
        "bitmaps": Ragged(bitmaps.values, bitmaps.offsets[bounds]).to_binary(),
    }


def _unpack_postings(packed: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Unpack a bucket's postings into batches of complete tiles, with one tile per word."""
    postings = from_binary(packed["postings"], _POSTING_DTYPE).values
    bitmaps = Ragged.of_sizes(
        from_binary(packed["bitmaps"], np.uint64).values, _cell_counts(postings["size"])
    )
    sides = np.full(len(postings), blocking.PROBE | blocking.TARGET, np.int32)
    columns = {name: postings[name] for name in _POSTING_DTYPE.names}
    rows = pa.record_batch(
        {**columns, "side": sides, "bitmap": bitmaps.to_binary()}
    ).take(np.argsort(postings["tile"]))
    bounds = np.append(
        np.flatnonzero(run_start_mask(rows["tile"].to_numpy())), len(rows)
    )
    return (
        rows[bounds[run.start] : bounds[run.stop]]
        for run in runs(np.diff(bounds), _POSTING_BATCH_SIZE)
    )


def _verify_duplicates(threshold: Fraction, rows: pa.RecordBatch) -> Iterator[int]:
    """Yield the ID of each probe that meets the Jaccard threshold with an earlier line in its tile."""
    seen_by_tile = {}
    for tile, member, side, line in zip(
        *(rows[name].to_pylist() for name in ("tile", "member", "side", "line"))
    ):
        words, seen = frozenset(line.lower().split()), seen_by_tile.setdefault(tile, {})
        matches = (
            blocking.meets_jaccard_threshold(
                len(words ^ other), len(words) + len(other), threshold
            )
            for other in seen.values()
        )
        if side & blocking.PROBE and member not in seen and any(matches):
            yield member
        seen[member] = words


@dataclass(frozen=True)
class _SimilaritySelfJoin:
    """Similarity self-join over ``lines``, which holds the first occurrence of each distinct word set in ``docs``."""

    docs: DataFrame
    lines: DataFrame
    levels: Broadcast
    threshold: Fraction
    tile_words: int
    store: MaterializeFn

    def repeats(self) -> DataFrame:
        """Return the ``member`` ID of every near-duplicate of an earlier line. An ID may appear more than once."""
        postings = self.lines.select(
            "*", posexplode("prefix").alias("rank", "group")
        ).withColumns(
            {
                "position": col("skipped") + col("rank"),
                "weight": greatest("size", lit(_MIN_WEIGHT)),
            }
        )
        hot_words = self._crowded_words(postings)
        hot_slots = (
            hot_words.select((col("group") % _HOT_WORD_SLOTS).alias("slot"))
            .distinct()
            .toArrow()
        )
        candidates = self._likely_in_parcels(hot_slots["slot"].to_numpy())
        if not len(hot_slots):
            return self._verified(candidates)
        hot_slots_df = broadcast(self.lines.sparkSession.createDataFrame(hot_slots))
        hot_postings = postings.join(
            hot_slots_df, col("group") % _HOT_WORD_SLOTS == col("slot"), "left_semi"
        )
        with_block_counts = broadcast_or_salted_join(
            hot_postings, hot_words, "group"
        ).fillna(1, ["blocks"])
        duplicates = self._verified(
            candidates.union(
                self._likely_in_tiles(blocking.assign_initial_tiles(with_block_counts))
            )
        )
        non_probes = duplicates.distinct().withColumn("is_probe", lit(False))
        members = broadcast_or_salted_join(postings, hot_words, "group", "inner").join(
            non_probes, "member", "left"
        )
        members = members.select(
            "group", "member", "size", "position", "weight", "bitmap", "is_probe"
        ).fillna(True)
        members = self._split_crowds(
            self.store(
                blocking.apply_positional_filter(self.store(members), self.threshold)
            )
        )
        tiles = blocking.assign_prefix_tiles(members, self.threshold, self.tile_words)
        return duplicates.union(self._verified(self._likely_in_tiles(tiles)))

    def _split_crowds(self, members: DataFrame) -> DataFrame:
        """Repeatedly split groups with many probes by their next shared word, while that reduces the pair count.

        ``position`` is the number of words a line has skipped so far. The line is replicated to a subgroup for each
        word it can reach within its mismatch budget, and to a null-word subgroup if it can skip all remaining words.
        This guarantees that every similar pair still shares a group.
        """
        finished, words = [], None
        pair_count = (count_if("is_probe") * count("*").cast("double")).alias("pairs")
        for num_shared in itertools.count(1):
            max_position = greatest(
                "position",
                least(
                    blocking.max_missing_elements(self.threshold),
                    col("size") - num_shared,
                ),
            )
            is_large = blocking.probe_block_count(self.tile_words) > avg(
                max_position - col("position") + 1
            )
            large_groups = self.store(
                members.groupBy("group")
                .agg(pair_count, is_large.alias("is_large"))
                .where("is_large")
            )
            if large_groups.isEmpty():
                return reduce(DataFrame.unionByName, finished, members)
            large_group_members = members.join(large_groups, "group", "left_semi")
            words = self._words_of(large_group_members) if words is None else words
            expanded = large_group_members.withColumn(
                "position", explode(sequence("position", max_position))
            )
            expanded = expanded.withColumn("index", col("position") + num_shared).join(
                words, ["member", "index"], "left"
            )
            expanded = self.store(
                expanded.select(
                    *members.columns, xxhash64("group", lit(0), "word").alias("part")
                )
            )
            remaining_pairs = (
                expanded.groupBy("group", "part")
                .agg(pair_count)
                .groupBy("group")
                .agg(F.sum("pairs").alias("left"))
            )
            groups_to_split = self.store(
                large_groups.join(remaining_pairs, "group").where(
                    col("left") < _SPLIT_THRESHOLD * col("pairs")
                )
            )
            finished.append(members.join(groups_to_split, "group", "left_anti"))
            members = (
                expanded.join(groups_to_split, "group", "left_semi")
                .drop("group")
                .withColumnRenamed("part", "group")
            )

    def _words_of(self, members: DataFrame) -> DataFrame:
        """Explode the members' lines into one row per ``word``, with its ``index`` in ascending frequency order."""
        line_refs = self.store(
            self.lines.select("member", "doc", "line_no").join(
                members, "member", "left_semi"
            )
        )
        levels = self.levels
        lines = self._with_text(line_refs).dropDuplicates(["member"])
        word_set_udf = text_udf(
            lambda texts: {"words": _build_word_sets(texts, levels).to_lists()},
            "words array<long>",
        )
        word_sets = lines.select("member", word_set_udf("line")["words"].alias("words"))
        return self.store(
            word_sets.select("member", posexplode("words").alias("index", "word"))
        )

    def _with_text(self, line_refs: DataFrame) -> DataFrame:
        """Join the ``line`` text onto materialized rows keyed by ``doc`` and ``line_no``."""
        texts = prefilter_by_doc_ids(self.docs, line_refs.select("doc.doc_id")).select(
            doc_key(), "text"
        )
        lines = texts.select(
            "doc", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        return line_refs.join(lines, ["doc", "line_no"])

    def _crowded_words(self, postings: DataFrame) -> DataFrame:
        """Return the hot words, whose lines exceed one tile. Most words are too rare in the corpus to need counting."""
        frequent_postings = postings.where(
            col("group") >= min_rarity_key(self.tile_words // _MIN_WEIGHT)
        )
        num_blocks = blocking.block_count(self.tile_words)
        leader = min_by("member", "doc.doc_id")
        groups = frequent_postings.groupBy("group").agg(
            num_blocks.alias("blocks"), leader.alias("leader")
        )
        return self.store(groups.where(col("blocks") > 1))

    @property
    def _filter_tiles(self) -> Callable[[pa.RecordBatch], ColumnBatch]:
        return partial(
            blocking.tile_clusters,
            threshold=self.threshold,
            pair_test=partial(_build_pair_filter, self.threshold),
        )

    def _likely_in_parcels(self, hot_slots: np.ndarray) -> DataFrame:
        """Return candidate clusters of lines that pass all filters and share a word outside ``hot_slots``."""
        sc = self.lines.sparkSession.sparkContext
        filter_tiles = self._filter_tiles
        is_hot = np.zeros(_HOT_WORD_SLOTS, bool)
        is_hot[hot_slots] = True
        postings_per_line = col("size") * float(1 - self.threshold) + 1 - col("skipped")
        total_bytes = (
            self.lines.agg(
                F.sum(postings_per_line * (length("bitmap") + _POSTING_DTYPE.itemsize))
            ).first()[0]
            or 0
        )
        num_buckets = max(sc.defaultParallelism, math.ceil(total_bytes / _BUCKET_BYTES))
        pack = partial(_pack_postings, sc.broadcast(is_hot), num_buckets)
        build_packed_batch = batch_builder(_PACKED_POSTINGS_SCHEMA)
        build_cluster_batch = batch_builder(blocking.CLUSTER_SCHEMA)

        def filter_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tiles in _unpack_postings(pa.concat_batches(list(batches))):
                yield build_cluster_batch(filter_tiles(tiles))

        lines = self.lines.select("member", "size", "skipped", "prefix", "bitmap")
        packed = lines.mapInArrow(
            lambda batches: map(build_packed_batch, map(pack, batches)),
            _PACKED_POSTINGS_SCHEMA,
        )
        return packed.groupBy("bucket").applyInArrow(
            filter_bucket, blocking.CLUSTER_SCHEMA
        )

    def _likely_in_tiles(self, tiles: DataFrame) -> DataFrame:
        """Return candidate clusters of lines that pass all filters within one of the given tiles."""
        tiles = tiles.select("tile", "member", "side", "size", "position", "bitmap")
        return map_groups(
            tiles, "tile", [], self._filter_tiles, blocking.CLUSTER_SCHEMA
        )

    def _verified(self, clusters: DataFrame) -> DataFrame:
        """Return the members whose exact Jaccard similarity to an earlier line in their cluster meets the threshold."""
        threshold = self.threshold
        candidates = blocking.clusters_to_tiles(clusters).drop("anchor")
        candidates = self.store(
            candidates.join(self.lines.select("member", "doc", "line_no"), "member")
        )
        candidate_lines = self._with_text(candidates).withColumn(
            "line", col("line").cast("binary")
        )

        def verify(rows: pa.RecordBatch) -> ColumnBatch:
            return {"member": list(_verify_duplicates(threshold, rows))}

        return self.store(
            map_groups(
                candidate_lines, "tile", ["doc", "line_no"], verify, "member long"
            )
        )


def _keep_lines(texts: pa.Array, kept_lines: pa.Array) -> ColumnBatch:
    columns = {"text": [], "n_lines": [], "removed_lines": []}
    for text, unique_line_nos in zip(
        texts.cast(pa.large_binary()).to_pylist(), kept_lines.to_pylist()
    ):
        lines = [] if text is None else text.split(b"\n")
        retained_line_nos = {
            *(unique_line_nos or ()),
            *(line_no for line_no, line in enumerate(lines) if not line.strip()),
        }
        deduped_text = b"\n".join(
            lines[line_no] for line_no in sorted(retained_line_nos)
        )
        columns["text"].append(None if text is None else deduped_text)
        columns["n_lines"].append(len(lines))
        columns["removed_lines"].append(
            [
                line_no
                for line_no in range(len(lines))
                if line_no not in retained_line_nos
            ]
        )
    return {**columns, "text": pa.array(columns["text"], pa.binary()).view(pa.string())}


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    tile_words: int = TILE_WORDS,
    counter_bits: int = COUNTER_BITS,
) -> DataFrame:
    """Remove near-duplicate lines from each row's ``text`` and add ``n_lines`` and ``removed_lines`` columns.

    Lines are split on line feeds and numbered from 0. A line is a duplicate if its ASCII-lowercased word set has a
    Jaccard similarity of at least ``threshold`` with any earlier line, even one that is itself removed.
    Lines are ordered by ``doc_id`` (nulls first), then by text hash, then by line number. ``tile_words`` and
    ``counter_bits`` bound per-task memory and do not affect the result.

    Blank lines are retained. A null text remains null and has no lines. Rows with the same ID and text are treated as
    one document and all receive its result. Texts and lines are never truncated, empty input produces empty output,
    and the new columns overwrite existing columns of the same name.
    """
    require_positive(tile_words=tile_words)
    spark = docs.sparkSession
    threshold_fraction = blocking.threshold_as_fraction(threshold)
    texts = docs.select(col("doc_id").cast("long"), "text")
    with scratch_tables(spark) as materialize:
        levels = spark.sparkContext.broadcast(
            compute_frequency_levels(texts, counter_bits)
        )
        summaries = map_texts(
            texts.select(doc_key(), "text"),
            partial(_summarize_lines, levels, threshold_fraction),
            _SUMMARY_SCHEMA_PREFIX,
        )
        word_set_cols = ("checksum", "size", "skipped", "prefix", "bitmap")
        first_occurrences = summaries.groupBy(*word_set_cols).agg(
            F.min(struct("doc", "line_no")).alias("first")
        )
        lines = materialize(
            first_occurrences.select(
                *word_set_cols[1:],
                "first.*",
                monotonically_increasing_id().alias("member")
            )
        )
        duplicates = _SimilaritySelfJoin(
            texts,
            lines,
            levels,
            threshold_fraction,
            tile_words,
            with_file_compaction(materialize, lines),
        ).repeats()
        unique_lines = lines.join(duplicates, "member", "left_anti")
        unique_lines_by_doc = checkpoint(
            unique_lines.groupBy("doc").agg(collect_list("line_no").alias("lines"))
        )
    keep_lines_udf = text_udf(
        _keep_lines, "text string, n_lines long, removed_lines array<int>"
    )
    return join_doc_results(
        docs,
        unique_lines_by_doc,
        lambda result: keep_lines_udf("text", result["lines"]),
    )
