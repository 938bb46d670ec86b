"""Tests for tree scores and Shapley values against a brute-force reference over all feature subsets."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import make_df
from tests.odd_tables import random_tree
from thinfile.errors import InvalidInputError, MissingInputError
from thinfile.models import tree_table
from thinfile.models.model import BOOSTING, EXPLAIN_BATCH_SIZE, RiskModel
from thinfile.models.trees import Ensemble
from thinfile.operators.encoding import Encoding
from thinfile.operators.splits import exact_sample
from thinfile.schemas import TREE_SCHEMA

FEATURES = ["a", "b", "c", "d", "e", "f", "unused"]
LEAF = {"leaf_value": 1.0, "cover": 1.0}


def load(spark, trees):
    return tree_table.ensemble_from_table(
        make_df(
            spark,
            TREE_SCHEMA,
            ({"tree_id": n, "nodes": t} for n, t in enumerate(trees)),
        ),
        FEATURES,
    )


def expected_output(nodes, row, known_features, node_index=0):
    node = nodes[node_index]
    if "feature" not in node:
        return node["leaf_value"]
    children = (node["left_child"], node["right_child"])
    if node["feature"] in known_features:
        return expected_output(
            nodes,
            row,
            known_features,
            children[row[node["feature"]] >= node["threshold"]],
        )
    return (
        sum(
            nodes[child]["cover"] * expected_output(nodes, row, known_features, child)
            for child in children
        )
        / node["cover"]
    )


def brute_force_shapley(trees, row):
    subsets = [
        frozenset(c)
        for size in range(len(FEATURES) + 1)
        for c in itertools.combinations(FEATURES, size)
    ]
    subset_values = {
        subset: sum(expected_output(nodes, row, subset) for nodes in trees)
        for subset in subsets
    }
    n = len(FEATURES)
    return [
        sum(
            (subset_values[s | {feature}] - subset_values[s])
            / (n * math.comb(n - 1, len(s)))
            for s in subsets
            if feature not in s
        )
        for feature in FEATURES
    ]


@pytest.mark.parametrize("depth", [0, 1, 3, 7])
def test_contributions_match_exact_shapley_values(spark, depth):
    rng = random.Random(depth)
    trees = [
        random_tree(rng, dict.fromkeys(FEATURES[:-1], [1.0, 2.0, 3.0]), depth)
        for _ in range(3)
    ]
    ensemble = load(spark, trees)
    rows = np.array([[float(rng.randint(0, 4)) for _ in FEATURES] for _ in range(200)])
    contributions = ensemble.contributions(rows)
    outputs = ensemble.output(rows)

    assert ensemble.base_value() + contributions.sum(axis=1) == pytest.approx(
        outputs, abs=1e-12
    )
    assert not contributions[:, -1].any()
    for index in range(5):
        row = dict(zip(FEATURES, rows[index].tolist()))
        assert outputs[index] == pytest.approx(
            sum(expected_output(nodes, row, FEATURES) for nodes in trees)
        )
        assert contributions[index] == pytest.approx(
            brute_force_shapley(trees, row), abs=1e-12
        )
        assert (ensemble.contributions(rows[[index]])[0] == contributions[index]).all()


def make_full_tree(depth, num_features):
    """Build a random tree with all leaves at ``depth`` and thresholds that are multiples of 1/8."""
    rng = np.random.default_rng(depth)
    node_ids = np.arange(2 ** (depth + 1) - 1)
    left, right = (
        np.where(node_ids < len(node_ids) // 2, 2 * node_ids + offset, node_ids)
        for offset in (1, 2)
    )
    feature = rng.integers(num_features, size=len(node_ids))
    threshold = rng.integers(1, 8, len(node_ids)) / 8
    return Ensemble(
        node_ids[:1],
        feature,
        threshold,
        left,
        right,
        rng.normal(size=len(node_ids)),
        rng.random(len(node_ids)) + 0.1,
    )


@pytest.mark.parametrize("depth", [0, 1, 8])
def test_scoring_compares_each_row_once_per_level(depth):
    comparison_sizes = []

    class CountingArray(np.ndarray):
        def __lt__(self, threshold):
            comparison_sizes.append(len(self))
            return np.asarray(self) < threshold

    tree = make_full_tree(depth, 5)
    rows = np.random.default_rng(0).integers(9, size=(50, 5)) / 8
    for row, output in zip(rows, tree.output(rows.view(CountingArray)), strict=True):
        node = 0
        for _ in range(depth):
            node = (
                tree.left
                if row[tree.feature[node]] < tree.threshold[node]
                else tree.right
            )[node]
        assert output == tree.value[node]
    assert comparison_sizes == [len(rows)] * depth


def test_contributions_reuse_comparisons_across_adjacent_leaves():
    comparison_sizes = []

    class CountingThreshold(float):
        def __array_ufunc__(self, ufunc, method, values, threshold):
            comparison_sizes.append(len(values))
            return ufunc(values, float(threshold))

    tree = make_full_tree(6, 20)
    rows = np.random.default_rng(0).integers(9, size=(5_000, 20)) / 8
    contributions = tree._replace(
        threshold=list(map(CountingThreshold, tree.threshold))
    ).contributions(rows)
    assert tree.base_value() + contributions.sum(axis=1) == pytest.approx(
        tree.output(rows), abs=1e-12
    )
    assert (tree.contributions(rows[:20]) == contributions[:20]).all()
    # Evaluating each leaf independently would take about six passes over the rows for each of the 64 leaves.
    assert 0 < comparison_sizes.count(len(rows)) < 2 * 64


def test_explain_combines_arrow_batches_until_batch_size_is_reached(spark):
    class BatchSizeEnsemble(Ensemble):
        def contributions(self, rows):
            return np.column_stack([rows[:, :-1], np.full(len(rows), len(rows))])

    model = RiskModel(
        BOOSTING,
        Encoding(["id", *(f"absent_{n}" for n in range(99))]),
        BatchSizeEnsemble(*make_full_tree(1, 1)),
    )
    explained_df = model.explain(spark.range(0, 65_000, 1, 1))
    batch_sizes_df = (
        explained_df.where(col("contributions")[0] == col("id"))
        .groupBy(col("contributions")[99])
        .count()
    )
    assert 20_000 * 100 < EXPLAIN_BATCH_SIZE <= 30_000 * 100
    assert dict(batch_sizes_df.collect()) == {30_000: 60_000, 5_000: 5_000}
    assert model.explain(spark.range(5).where("id < 0")).collect() == []


@pytest.mark.parametrize(
    "root",
    [
        {
            "feature": "a",
            "threshold": 1.0,
            "left_child": 0,
            "right_child": 2,
            "cover": 2.0,
        },
        {
            "feature": "a",
            "threshold": 1.0,
            "left_child": 1,
            "right_child": 9,
            "cover": 2.0,
        },
        {
            "feature": "a",
            "threshold": 1.0,
            "left_child": 1,
            "right_child": 2,
            "cover": 0.0,
        },
        {
            "feature": "shoe_size",
            "threshold": 1.0,
            "left_child": 1,
            "right_child": 2,
            "cover": 2.0,
        },
    ],
    ids=["cycle", "child out of range", "no cover", "unknown feature"],
)
def test_rejects_malformed_trees(spark, root):
    with pytest.raises(InvalidInputError):
        load(spark, [[root, LEAF, LEAF]])


def test_rejects_empty_or_oversized_model(spark, monkeypatch):
    with pytest.raises(MissingInputError):
        load(spark, [])
    monkeypatch.setattr(tree_table, "MAX_NODES", 2)
    with pytest.raises(InvalidInputError, match="more than 2 nodes"):
        load(spark, [[LEAF]] * 3)
