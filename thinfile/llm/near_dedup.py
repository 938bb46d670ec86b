"""Near-duplicate document detection with MinHash LSH.

Documents with identical shingle sets are collapsed to one representative. Representatives whose signatures match in
a whole band become candidate pairs. Candidates are filtered by the number of matching signature values and then
verified on the full shingle sets, so there are no false positives. The bands and the signature filter are sized so
that a pair exactly at the threshold is missed with probability below ``FALSE_NEGATIVE_RATE``, and a more similar pair
far less often.
"""

import hashlib
import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    substring,
    xxhash64,
)

from thinfile.errors import InvalidInputError
from thinfile.llm import blocking, rarity
from thinfile.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    ragged_indices,
    from_binary,
    mix64,
    word_hashes,
)
from thinfile.llm.components import connected_components
from thinfile.llm.frames import (
    ColumnBatch,
    MaterializeFn,
    with_file_compaction,
    map_texts,
    prefilter_by_doc_ids,
    aggregate_by_key,
    require_positive,
    scratch_tables,
    text_udf,
)
from thinfile.operators.joins import fits_broadcast
from thinfile.session import checkpoint

FALSE_NEGATIVE_RATE = 1e-6

# Approximate total number of shingles per tile. A short document counts as ``_MIN_WEIGHT`` shingles.
TILE_SHINGLES = 1 << 19
_MIN_WEIGHT = 1 << 10

# Signatures store 16 bits of each MinHash value.
_MINHASH_DTYPE = np.uint16
_MINHASH_BYTES = 2


@dataclass(frozen=True)
class MinHashConfig:
    """Shingle size, Jaccard threshold and hash function settings for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 128
    seed: int = 42

    def __post_init__(self) -> None:
        require_positive(shingle_words=self.shingle_words, hashes=self.hashes)
        if (1 - self.ratio) ** self.hashes > FALSE_NEGATIVE_RATE / 2:
            raise InvalidInputError(
                f"{self.hashes} hashes are too few for a similarity of {self.threshold}"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return blocking.threshold_as_fraction(self.threshold)

    @property
    def band_width(self) -> int:
        """The largest number of MinHash values per band that meets the false negative budget at the threshold."""
        widths = range(1, self.hashes + 1)
        return max(
            w
            for w in widths
            if (1 - self.threshold**w) ** (self.hashes // w) <= FALSE_NEGATIVE_RATE / 2
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching MinHash values, which a pair at the threshold almost certainly reaches."""
        n, p = self.hashes, self.ratio
        cdf = itertools.accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= FALSE_NEGATIVE_RATE / 2 for probability in cdf)

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles as 64-bit hashes. A text with too few words forms a single shingle."""
        words = word_hashes(texts)
        counts = np.maximum(words.sizes - self.shingle_words + 1, words.sizes > 0)
        text_idx, position = ragged_indices(counts)
        start = words.offsets[text_idx] + position
        end = words.offsets[text_idx + 1]
        hashes = np.zeros(len(start), np.uint64)
        for offset in range(self.shingle_words):
            hashes = hashes * GOLDEN_GAMMA + words.values.take(
                start + offset, mode="clip"
            ) * (start + offset < end)
        return Ragged.of_sizes(mix64(hashes), counts).distinct()

    def sign(self, texts: pa.Array) -> ColumnBatch:
        """Compute the size, digest and MinHash signature of each text's shingle set.

        Signatures use strongly universal multiply-shift hash functions.
        """
        sets = self.shingle_sets(texts)
        keys = sets.values >> 32
        hashed = Ragged(np.empty_like(sets.values), sets.offsets)
        signatures = np.empty((len(texts), self.hashes), _MINHASH_DTYPE)
        hash_params = np.random.default_rng(self.seed).integers(
            1 << 64, size=(self.hashes, 2), dtype=np.uint64
        )
        for i, (multiplier, increment) in enumerate(hash_params):
            np.add(
                np.multiply(keys, multiplier, out=hashed.values),
                increment,
                out=hashed.values,
            )
            signatures[:, i] = hashed.reduce(np.minimum) >> 32
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ]
        return {
            "size": sets.sizes,
            "digest": digests,
            "signature": [row.tobytes() for row in signatures],
        }

    def buckets(self, signature: str) -> Column:
        """Return an array with the signature's LSH bucket key for each band."""
        width = self.band_width * _MINHASH_BYTES
        bands = range(self.hashes // self.band_width)
        return array(
            *(
                xxhash64(lit(band), substring(signature, band * width + 1, width))
                for band in bands
            )
        )

    def signature_test(self) -> blocking.PairPredicateFactory:
        """Return a predicate factory that accepts pairs in different components with enough matching MinHash values."""
        min_matches = self.least_agreement

        def make_predicate(batch: pa.RecordBatch):
            sigs = from_binary(batch["signature"], _MINHASH_DTYPE).values.reshape(
                len(batch), -1
            )
            component = batch["component"].to_numpy()
            return lambda a, b: (component[a] != component[b]) & (
                (sigs[a] == sigs[b]).sum(axis=1) >= min_matches
            )

        return make_predicate

    def full_set_test(self, batch: pa.RecordBatch):
        """Return a predicate that accepts pairs whose exact Jaccard similarity meets the threshold.

        Each set is delta-encoded as its symmetric difference from the first set in its tile. This preserves pairwise
        differences and is compact for near duplicates. Elements unique to one delta are only counted, and those counts
        alone prune most dissimilar pairs.
        """
        sets, base_by_tile, delta_ids, row_delta = (
            self.shingle_sets(batch["text"]),
            {},
            {},
            [],
        )
        for tile, shingles in zip(batch["tile"].to_numpy().view(np.uint64), sets):
            delta = (
                np.setxor1d(
                    shingles,
                    base_by_tile.setdefault(tile, shingles),
                    assume_unique=True,
                )
                ^ tile
            )
            row_delta.append(delta_ids.setdefault(delta.tobytes(), len(delta_ids)))
        deltas, row_delta = from_binary(
            pa.array(list(delta_ids), pa.large_binary()), np.uint64
        ), np.array(row_delta)
        _, inverse, frequencies = np.unique(
            deltas.values, return_inverse=True, return_counts=True
        )
        shared = deltas.where(frequencies[inverse] > 1)
        shared_sets = [set(x.tolist()) for x in shared]
        n_shared = shared.sizes
        sizes = sets.sizes
        ratio = self.ratio
        n_unique = deltas.sizes - n_shared

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            i = row_delta[left]
            j = row_delta[right]
            total = sizes[left] + sizes[right]
            unique_diff = (n_unique[i] + n_unique[j]) * (i != j)
            mask = blocking.meets_jaccard_threshold(
                unique_diff + np.abs(n_shared[i] - n_shared[j]), total, ratio
            )
            shared_diff = [
                len(shared_sets[a] ^ shared_sets[b])
                for a, b in zip(i[mask].tolist(), j[mask].tolist())
            ]
            mask[mask] = blocking.meets_jaccard_threshold(
                unique_diff[mask] + np.array(shared_diff, np.int64), total[mask], ratio
            )
            return mask

        return is_similar

    def postings(self, batch: pa.RecordBatch, levels: np.ndarray) -> ColumnBatch:
        """Return prefix-filter postings: one row per ``member`` and prefix shingle, with the shingle key as ``group``.

        The prefix holds the set's rarest shingles, one more than the number that a similar set can be missing.
        """
        sets = self.shingle_sets(batch["text"])
        ratio = self.ratio
        rarest_first = Ragged(
            rarity.to_rarity_keys(sets.values, levels), sets.offsets
        ).distinct()
        max_missing = (
            sets.sizes * (ratio.denominator - ratio.numerator) // ratio.denominator
        )
        row, position = ragged_indices(np.minimum(max_missing + 1, rarest_first.sizes))
        group = rarest_first.values[rarest_first.offsets[row] + position]
        return {
            "member": batch["member"].take(row),
            "size": sets.sizes[row],
            "position": position,
            "group": group,
        }


def _find_candidate_buckets(
    sets: DataFrame,
    minhash: MinHashConfig,
    tile_shingles: int,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return the members of every LSH bucket that contains more than one shingle set."""
    weight = greatest("size", lit(_MIN_WEIGHT)).alias("weight")
    members = sets.select(
        "member", weight, explode(minhash.buckets("signature")).alias("group")
    )
    bucket_aggs = [
        blocking.block_count(tile_shingles).alias("blocks"),
        F.min("member").alias("leader"),
    ]
    buckets = aggregate_by_key(members, "group", *bucket_aggs, count("*").alias("sets"))
    return materialize(
        members.join(buckets.where(col("sets") > 1).drop("sets"), "group")
    )


def _build_verified_edges(
    tiles: DataFrame,
    sets: DataFrame,
    docs: DataFrame,
    minhash: MinHashConfig,
    materialize: MaterializeFn,
) -> DataFrame:
    """Build edges between similar members of each tile, fetching only the texts that pass the signature filter."""
    signatures = tiles.select("tile", "member", "side", "component").join(
        sets.drop("digest"), "member"
    )
    candidates = materialize(
        blocking.link_clusters(
            signatures, minhash.ratio, minhash.signature_test()
        ).drop("anchor")
    )
    if candidates.isEmpty():
        return candidates.select("member", col("member").alias("anchor"))
    texts = prefilter_by_doc_ids(docs, candidates.select("member")).toDF(
        "member", "text"
    )
    with_texts = candidates.join(sets.select("member", "size"), "member").join(
        texts, "member"
    )
    return materialize(
        blocking.link_clusters(with_texts, minhash.ratio, minhash.full_set_test).select(
            "member", "anchor"
        )
    )


def _select_first_pass_buckets(members: DataFrame) -> DataFrame:
    """Select all single-block buckets and, for each member, the split bucket with the smallest leader.

    The remaining split buckets are deferred to the second pass.
    """
    unsplit = members.where(col("blocks") == 1)
    split = members.where(col("blocks") > 1)
    selected = split.groupBy("member").agg(
        F.min(struct("leader", "group", "blocks", "weight")).alias("bucket")
    )
    selected = selected.select("member", "bucket.*")
    is_leader = col("member") == col("leader")
    return unsplit.unionByName(split.where(is_leader)).unionByName(
        selected.where(~is_leader)
    )


def _mark_probes(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Flag members outside their bucket's largest known component as probes. Every missing edge involves a probe.

    A large cluster fills a bucket in every band. Those buckets are merged into one group so that each pair is compared
    only once.
    """
    anchored = members.join(
        aggregate_by_key(edges, "member", F.min("anchor").alias("anchor")),
        "member",
        "left",
    )
    labelled = anchored.withColumn("component", coalesce("anchor", "member"))
    sizes = labelled.groupBy("group", "component").count()
    largest = aggregate_by_key(
        sizes, "group", max_by("component", "count").alias("largest")
    )
    merged = labelled.join(largest, "group").select(
        col("largest").alias("group"), "member", "weight", "component"
    )
    return merged.distinct().withColumn("is_probe", col("component") != col("group"))


def _index_by_rare_shingles(
    members: DataFrame,
    docs: DataFrame,
    minhash: MinHashConfig,
    materialize: MaterializeFn,
) -> DataFrame:
    """Index the materialized ``members`` by every shingle that could be the rarest one shared with a similar member.

    Prefix filtering finds every pair under any shingle order, provided all tasks use the same one. Hashed frequency
    counters supply that order, so the common shingles of a large cluster are never shuffled.
    """
    prefiltered = prefilter_by_doc_ids(docs, members.select("member")).toDF(
        "member", "text"
    )
    texts = materialize(prefiltered.join(members, "member", "left_semi"))
    levels = docs.sparkSession.sparkContext.broadcast(
        rarity.compute_frequency_levels(texts, hashes=minhash.shingle_sets)
    )
    schema = "member long, size long, position long, group long"
    prefixes = materialize(
        map_texts(texts, lambda batch: minhash.postings(batch, levels.value), schema)
    )
    groups = aggregate_by_key(
        prefixes, "group", (F.min("member") < F.max("member")).alias("is_shared")
    )
    shared = materialize(
        prefixes.join(groups.where("is_shared").drop("is_shared"), "group")
    )
    return materialize(
        blocking.apply_positional_filter(shared, minhash.ratio).join(members, "member")
    )


def _build_probe_tiles(
    members: DataFrame,
    docs: DataFrame,
    minhash: MinHashConfig,
    tile_weight: int,
    materialize: MaterializeFn,
) -> DataFrame:
    """Build tiles that pair each probe with every potentially similar member of its group.

    Pages generated from one template share buckets without being near duplicates, and comparing them all would be
    quadratic. When a group's probes span more than one block, only members that share a prefix shingle are compared.
    """
    counted = members.join(
        aggregate_by_key(
            members, "group", blocking.probe_block_count(tile_weight).alias("blocks")
        ),
        "group",
    )
    small = counted.where(col("blocks") == 1)
    large = counted.where(col("blocks") > 1)
    tiles = blocking.assign_remaining_tiles(
        small.withColumn("is_target", lit(True)), tile_weight
    )
    large = materialize(
        large.groupBy("member").agg(
            *(F.max(name).alias(name) for name in ("weight", "component", "is_probe"))
        )
    )
    if large.isEmpty():
        return tiles
    prefix_tiles = blocking.assign_prefix_tiles(
        _index_by_rare_shingles(large, docs, minhash, materialize),
        minhash.ratio,
        tile_weight,
    )
    return tiles.unionByName(prefix_tiles.select(*tiles.columns))


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents share an edge if the Jaccard similarity of their word shingle sets, after ASCII lowercasing, meets
    the threshold. ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    ``tile_shingles`` bounds the work per task and does not affect the result.

    A text that is null or has no words has no shingles and no edges. Rows with the same id are treated as one document
    with the union of their edges. A row with a null id has no edges or component and is kept. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    require_positive(tile_shingles=tile_shingles)
    docs = docs.select(col("doc_id").cast("long"), "text")
    signature_udf = text_udf(minhash.sign, "size long, digest binary, signature binary")
    with scratch_tables(docs.sparkSession) as materialize:
        signatures = materialize(
            docs.select("doc_id", signature_udf("text").alias("signed")).select(
                "doc_id", "signed.*"
            )
        )
        materialize = with_file_compaction(materialize, signatures)
        eligible = signatures.where(isnotnull("doc_id") & (col("size") > 0))
        sets = materialize(
            eligible.groupBy("digest", "size", "signature").agg(
                F.min("doc_id").alias("member")
            )
        )
        exact_edges = eligible.join(sets.select("digest", "member"), "digest").select(
            "doc_id", "member"
        )

        members = _find_candidate_buckets(sets, minhash, tile_shingles, materialize)
        tiles = blocking.assign_initial_tiles(
            _select_first_pass_buckets(members)
        ).withColumn("component", col("member"))
        edges = _build_verified_edges(tiles, sets, docs, minhash, materialize)
        split_members = members.where(col("blocks") > 1)
        if not split_members.isEmpty():
            tiles = _build_probe_tiles(
                materialize(_mark_probes(split_members, edges)),
                docs,
                minhash,
                tile_shingles,
                materialize,
            )
            edges = edges.union(
                _build_verified_edges(tiles, sets, docs, minhash, materialize)
            )

        components = connected_components(exact_edges.union(edges), materialize)
        labelled = signatures.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component", "doc_id").alias("component_id"),
            isnull("component").alias("kept"),
        )
        return checkpoint(labelled)


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one document from each group found by ``find_near_duplicate_groups``, preserving all columns."""
    dropped = (
        find_near_duplicate_groups(docs, minhash)
        .where(~col("kept"))
        .select(col("doc_id").alias("dropped"))
    )
    is_dropped = docs["doc_id"] == dropped["dropped"]
    return docs.join(
        broadcast(dropped) if fits_broadcast(dropped) else dropped,
        is_dropped,
        "left_anti",
    )
