"""Hard negative mining: find rows with a different label that score almost as high as an anchor's positives.

Runs two exact top-k searches over all rows, shard by shard, using the threshold algorithm. The first finds each
anchor's positives. Their scores define the score windows in which the second searches for negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    desc,
    forall,
    greatest,
    isnotnull,
    lit,
    rint,
    size,
    struct,
    transform,
)

from thinfile.errors import InvalidInputError
from thinfile.functions.numeric import is_finite
from thinfile.llm.arrays import ragged_indices
from thinfile.llm.frames import ColumnBatch, require_positive, scratch_tables
from thinfile.llm.search_tiles import top_k_per_key, search_tiles
from thinfile.llm.sorted_lists import SortedListIndex
from thinfile.session import checkpoint

# Approximate number of vector components in each shard of rows and each block of anchors.
TILE_COMPONENTS = 1 << 21

_FULL_SCORE_RANGE = (-(2**63) + 1, 2**63 - 1)
_POSITIVES_SCHEMA = "anchor_id long, positive_id long, positive_score long"
_NEGATIVES_SCHEMA = f"{_POSITIVES_SCHEMA}, negative_id long, negative_score long"


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: positives per anchor, negatives per positive, and the score window for hard negatives.

    A hard negative scores from ``low_percent`` to ``high_percent`` of the positive's score; anything higher may be a
    mislabelled positive. Scores are inner products of vectors quantized as ``floor(component * scale)``.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        require_positive(
            positives=self.positives, negatives=self.negatives, scale=self.scale
        )
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise InvalidInputError(
                "low_percent and high_percent must lie between 0 and 100, in that order"
            )

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive (min, max) score range for a hard negative."""
        return (
            -(-self.low_percent * positive_score // 100),
            self.high_percent * positive_score // 100,
        )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Drop invalid rows, quantize, and deduplicate by id. Components stay doubles until they are checked for overflow."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return rint(scaled) - (rint(scaled) > scaled).cast("double")

    valid_df = embeddings.where(
        isnotnull("vec_id") & isnotnull("label") & forall("embedding", is_finite)
    )
    row = struct(
        "label",
        transform("embedding", quantize).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    return (
        valid_df.groupBy(col("vec_id").cast("long"))
        .agg(F.min(row).alias("row"))
        .select("vec_id", "row.*")
    )


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(table), width), np.int64)
    matrix[ragged_indices(vectors.value_lengths().to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _encode_labels(shard: pa.Table, anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Encode the labels of both tables as integers, using -1 for labels that do not occur in ``anchors``."""
    labels = pc.unique(anchors["label"])
    return tuple(
        pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
        for table in (shard, anchors)
    )


def _find_positives(
    mining: MiningConfig, width: int, shard: pa.Table, anchors: pa.Table
) -> Iterator[ColumnBatch]:
    shard = shard.sort_by("vec_id")
    labels, anchor_labels = _encode_labels(shard, anchors)
    for label in np.unique(labels[labels >= 0]):
        candidates = shard.filter(labels == label)
        label_anchors = anchors.filter(anchor_labels == label)
        ids = candidates["vec_id"].to_numpy()
        index = SortedListIndex(_to_matrix(candidates, width))
        for anchor_id, anchor in zip(
            label_anchors["vec_id"].to_pylist(), _to_matrix(label_anchors, width)
        ):
            [(top_indices, scores)] = index.search(
                anchor, [_FULL_SCORE_RANGE], mining.positives, ids == anchor_id
            ).best
            yield {
                "anchor_id": [anchor_id] * len(top_indices),
                "positive_id": ids[top_indices],
                "positive_score": scores,
            }


def _find_negatives(
    mining: MiningConfig, width: int, shard: pa.Table, anchors: pa.Table
) -> Iterator[ColumnBatch]:
    shard = shard.sort_by("vec_id")
    labels, anchor_labels = _encode_labels(shard, anchors)
    ids = shard["vec_id"].to_numpy()
    index = SortedListIndex(_to_matrix(shard, width))
    for positives, label, anchor in zip(
        anchors["positives"].to_pylist(), anchor_labels, _to_matrix(anchors, width)
    ):
        windows = [mining.window(positive["positive_score"]) for positive in positives]
        top_indices, scores = zip(
            *index.search(anchor, windows, mining.negatives, labels == label).best
        )
        pairs = {
            name: np.repeat(
                [positive[name] for positive in positives], list(map(len, top_indices))
            )
            for name in positives[0]
        }
        yield {
            **pairs,
            "negative_id": ids[np.concatenate(top_indices)],
            "negative_score": np.concatenate(scores),
        }


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Mine training triplets from ``vec_id``, ``embedding`` and ``label`` for the rows where ``is_anchor`` is true.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. An
    anchor's positives are the top-scoring other rows with the same label. A positive's negatives are the top-scoring
    rows with a different label in its score window, ranked from 1. Ties go to the smaller id. Positives without a
    negative, including any that score below 0, produce no rows. ``tile_components`` bounds task memory and does not
    affect the result.

    Rows with a null id, label, vector or component, or a non-finite component, are dropped. Duplicate ids keep the
    smallest row by label and vector. Short or empty vectors are zero-padded. Other columns are ignored, and empty input
    gives empty output. Raises ``InvalidInputError`` if scores could overflow 64 bits.
    """
    require_positive(tile_components=tile_components)
    with scratch_tables(embeddings.sparkSession) as materialize:
        vectors = materialize(_quantize_embeddings(embeddings, is_anchor, mining.scale))
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
        aggregates = (
            count("*"),
            count_if("is_anchor"),
            greatest(F.max(size("vector")), lit(1)),
            F.max(squared_norm),
        )
        row_count, anchor_count, width, max_squared_norm = vectors.agg(
            *aggregates
        ).first()
        if (max_squared_norm or 0) >= 2**62:
            raise InvalidInputError(
                f"A vector of length {math.sqrt(max_squared_norm) / mining.scale:g} needs a smaller scale"
            )
        anchors, vectors = vectors.where("is_anchor").drop("is_anchor"), vectors.drop(
            "is_anchor"
        )
        num_shards = row_count * width / tile_components
        num_blocks = anchor_count * width / tile_components

        candidates = search_tiles(
            vectors,
            num_shards,
            anchors,
            num_blocks,
            partial(_find_positives, mining, width),
            _POSITIVES_SCHEMA,
        )
        positives = top_k_per_key(
            candidates,
            ["anchor_id"],
            [desc("positive_score"), "positive_id"],
            mining.positives,
        )
        positives_agg = collect_list(struct(*candidates.columns)).alias("positives")
        anchors = materialize(
            anchors.join(
                positives.groupBy(col("anchor_id").alias("vec_id")).agg(positives_agg),
                "vec_id",
            )
        )

        candidates = search_tiles(
            vectors,
            num_shards,
            anchors,
            num_blocks,
            partial(_find_negatives, mining, width),
            _NEGATIVES_SCHEMA,
        )
        pair_cols = ["anchor_id", "positive_id"]
        negatives = top_k_per_key(
            candidates,
            pair_cols,
            [desc("negative_score"), "negative_id"],
            mining.negatives,
        )
        return checkpoint(
            negatives.select(
                *pair_cols, "rank", "negative_id", "positive_score", "negative_score"
            )
        )
