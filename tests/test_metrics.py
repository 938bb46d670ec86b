"""Tests that model evaluation metrics match their definitions."""

import random

import pytest
from pyspark.sql.functions import col, lit, randn, when
from pyspark.sql.types import StructType

from tests.helpers import collect_by_key, make_df, pairwise_auc
from thinfile.operators import metrics


def scored(spark, labels, scores):
    rows = (
        {"loan_default": label, "score": score} for label, score in zip(labels, scores)
    )
    return make_df(spark, StructType.fromDDL("loan_default int, score double"), rows)


def test_auc_counts_ties_as_half_and_excludes_invalid_rows(spark):
    scored_df = scored(
        spark, [0, 0, 1, 1, 1, None, 2], [0.1, 0.4, 0.4, 0.8, None, 0.9, 0.9]
    )
    assert metrics.roc_auc(scored_df, {"model": "score"}).collect() == [
        ("model", 2, 2, 0.875)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_auc_across_range_partitions_matches_pairwise_auc(spark):
    rng = random.Random(3)
    labels = [int(rng.random() < 0.3) for _ in range(900)]
    scores = [
        rng.choice([0.5, rng.gauss(label, 1), round(rng.gauss(label, 1), 1)])
        for label in labels
    ]
    actual = collect_by_key(
        metrics.roc_auc(
            scored(spark, labels, scores), {"up": "score", "down": -col("score")}
        ),
        "model_name",
    )
    expected = pairwise_auc(labels, scores)
    assert (actual["up"].auc, actual["down"].auc) == pytest.approx(
        (expected, 1 - expected), abs=1e-12
    )


@pytest.mark.parametrize(
    "labels", [[], [1, 1], [0, 1]], ids=["no loans", "one class", "equal scores"]
)
def test_selects_first_model_when_none_is_better(spark, labels):
    comparison_df = metrics.compare_models(
        scored(spark, labels, [0.2, 0.7]), {"old": "score", "new": "score"}
    )
    assert {row.model_name: row.selected for row in comparison_df.collect()} == {
        "old": True,
        "new": False,
    }


def test_classification_report_returns_zero_on_division_by_zero(spark):
    counts_df = metrics.confusion_counts(
        scored(spark, [0, 0], [0.1, 0.5]), {"model": "score"}
    )
    report = collect_by_key(metrics.classification_report(counts_df), "row_name")
    assert report["1"][2:] == (0, 0, 0, 0, 1)
    assert (report["macro"].f1_score, report["weighted"].f1_score) == (0.5, 1)


@pytest.mark.parametrize("width", [1.0, 1e-9], ids=["spread", "packed"])
def test_approximate_auc_is_within_error_bound_regardless_of_score_spread(spark, width):
    label = (col("id") % 5 == 0).cast("int")
    score = when(col("id") % 3 == 0, 0.0).otherwise(randn(1) + label) * width + 0.5
    scored_df = spark.range(60_000).select(
        label.alias("loan_default"), score.alias("score"), lit(1).alias("month")
    )
    exact = metrics.roc_auc(scored_df, {"model": "score"}).first()
    approximate = metrics.roc_auc_approx(scored_df, "score", "month").first()
    assert approximate[1:] == (12_000, 48_000, pytest.approx(exact.auc, abs=0.002))
