"""Test the threshold algorithm and hard negative mining against brute-force scoring."""

import math
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.helpers import INF, NAN, assert_matches_sql, assert_same_rows
from tests.llm.texts import CONFLICTING_COLUMNS
from thinfile.errors import InvalidInputError
from thinfile.llm import queries, queries_sql
from thinfile.llm.hard_negatives import mine_hard_negatives
from thinfile.llm.sorted_lists import SortedListIndex


def embeddings(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label string"
    ).coalesce(3)
    return df.withColumns(
        dict.fromkeys(
            [*CONFLICTING_COLUMNS, "vector", "is_anchor", "rank"], lit("extra")
        )
    )


def reference_triples(rows, anchors):
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    for anchor in anchors:
        scores = {
            other: sum(a * b for a, b in zip(vectors[anchor], vectors[other]))
            for other in vectors
        }
        ranked = sorted(
            vectors.keys() - {anchor}, key=lambda other: (-scores[other], other)
        )
        for positive in [other for other in ranked if labels[other] == labels[anchor]][
            :5
        ]:
            in_window = [
                n
                for n in ranked
                if 50 * scores[positive] <= 100 * scores[n] <= 95 * scores[positive]
            ]
            for rank, negative in enumerate(
                [n for n in in_window if labels[n] != labels[anchor]][:3], 1
            ):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


# These scales produce scores well below, around and well above the 32-bit integer limit.
@pytest.mark.parametrize("scale", [1, 2**14, 2**28])
@given(st.integers(0, 2**32), st.integers(1, 200), st.integers(1, 4), st.integers(1, 5))
@settings(deadline=None, database=None, max_examples=300)
def test_search_matches_brute_force(scale, seed, num_rows, dim, top_k):
    rng = np.random.default_rng(seed)
    vectors = scale * rng.integers(-4, 5, (num_rows, dim))
    anchor = scale * rng.integers(-2, 3, dim)
    excluded = rng.random(num_rows) < 0.3
    windows = (scale**2 * rng.integers(-15, 16, (4, 2))).tolist()
    scores = vectors @ anchor
    result = SortedListIndex(vectors).search(anchor, windows, top_k, excluded)
    for (low, high), (top_rows, top_scores) in zip(windows, result.best):
        expected = sorted(
            (-scores[row], row)
            for row in range(num_rows)
            if low <= scores[row] <= high and not excluded[row]
        )
        assert list(zip(-top_scores, top_rows)) == expected[:top_k]


def test_search_terminates_early_at_threshold():
    vectors = np.random.default_rng(0).integers(-1_000, 1_000, (50_000, 2))
    result = SortedListIndex(vectors).search(
        np.array([3, -2]), [(0, 4_800)], 3, np.zeros(len(vectors), bool)
    )
    assert len(result.best[0][0]) == 3 and result.scored < len(vectors) / 10


@pytest.mark.parametrize("tile_components", [60, 1 << 21])
def test_triples_match_reference_with_ties_duplicates_and_invalid_rows(
    spark, tile_components
):
    rng = Random(5)

    def make_vector():
        return [
            rng.choice([-0.5, -0.001, 0.0, 0.3, 0.5, rng.uniform(-1, 1)])
            for _ in range(3)
        ]

    rows = [
        (n, [0.4, 0.1, 0.2] if n % 3 == 1 else make_vector(), rng.choice("aaabc"))
        for n in range(-20, 160)
    ]
    rows += [
        (200, [0.0] * 3, "a"),
        (204, [], "b"),
        (208, [0.9], "c"),
        (212, make_vector(), "alone"),
        (213, [1e4] * 3, "b"),
    ]
    invalid_rows = [
        (None, make_vector(), "a"),
        (300, None, "a"),
        (304, make_vector(), None),
    ]
    invalid_rows += [
        (308 + 4 * n, [0.9, value, 0.9], "a")
        for n, value in enumerate([None, NAN, INF, -INF])
    ]
    embeddings_df = embeddings(spark, rows + rows[:30] + invalid_rows)
    triples_df = mine_hard_negatives(
        embeddings_df, col("vec_id") % 4 == 0, tile_components=tile_components
    )
    assert_same_rows(
        triples_df.collect(),
        reference_triples(rows, [row[0] for row in rows if row[0] % 4 == 0]),
    )


def test_sample_embeddings_match_sql(spark, large):
    assert_matches_sql(
        queries.hard_negative_triples(spark, large),
        large,
        queries_sql.HARD_NEGATIVE_TRIPLES_SQL,
    )


def test_handles_empty_input_and_rejects_score_overflow(spark):
    assert mine_hard_negatives(embeddings(spark, []), lit(True)).collect() == []
    with pytest.raises(InvalidInputError, match="smaller scale"):
        mine_hard_negatives(embeddings(spark, [(1, [1e30], "a")]), lit(True))
