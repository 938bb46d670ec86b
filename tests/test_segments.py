"""Tests for k-means segmentation and the labels derived from it."""

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, randn, sqrt

from thinfile.errors import InvalidInputError
from thinfile.models import segments
from thinfile.plans import features, labelling
from thinfile.sources.store import Store


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def random_init_cost(points, rng):
    centroids = rng.choice(points, 4, replace=False)
    for _ in range(100):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_recovers_true_clusters_regardless_of_feature_scale(spark):
    true_cluster = col("id") % 3
    df = spark.range(300).select(
        col("id").alias("user_id"),
        true_cluster.alias("planted"),
        ((true_cluster == 1).cast("int") * 1e-3 + randn(1) * 1e-5).alias("tiny"),
        ((true_cluster == 2).cast("int") * 1e9 + randn(2) * 1e7).alias("huge"),
        lit(0.1).alias("constant"),
    )
    segmented_df = segments.segment(df, 3, ["tiny", "huge", "constant"], starts=2)
    assignments = segmented_df.select("planted", "cluster").distinct().collect()
    assert sorted(row.cluster for row in assignments) == [0, 1, 2]


@pytest.mark.parametrize("distinct", [0, 1, 2, 3, 4])
def test_at_most_k_distinct_points_each_form_a_cluster(spark, distinct):
    df = spark.range(3 * distinct).select(
        col("id").alias("user_id"), floor(col("id") / 3).alias("x")
    )
    assignments = (
        segments.segment(df, 4, ["x"] * 20, starts=2)
        .select("x", "cluster")
        .distinct()
        .collect()
    )
    assert sorted(row.cluster for row in assignments) == list(range(distinct))


def test_only_riskiest_segment_is_labelled_as_default(spark, small, tmp_path):
    labels_pdf = labelling.label_riskiest_segment(spark, small, tmp_path).toPandas()
    means = labels_pdf.groupby("cluster").mean()
    risk = (
        means.debt_burden_ratio
        - 0.5 * means.income_consistency_score
        - 0.5 * means.loan_repayment_consistency
    )
    assert labels_pdf.segment_risk.to_numpy() == pytest.approx(
        risk[labels_pdf.cluster].to_numpy()
    )
    assert (labels_pdf.loan_default == (labels_pdf.cluster == risk.idxmax())).all()
    output_store = Store(spark, tmp_path)
    assert sum(row.borrowers for row in output_store.read("segments").collect()) == len(
        labels_pdf
    )
    assert output_store.read("default_rate").first().default_rate == pytest.approx(
        labels_pdf.loan_default.mean()
    )


def test_risk_ties_are_broken_by_lowest_cluster_id(spark):
    tied_df = (
        spark.range(1, 4)
        .toDF("cluster")
        .withColumns(dict.fromkeys(segments.SEGMENT_RISK_WEIGHTS, lit(0.5)))
    )
    assert {
        row.cluster: row.loan_default
        for row in segments.segment_profiles(tied_df).collect()
    } == {1: 1, 2: 0, 3: 0}


def test_rejects_single_cluster(spark, small):
    with pytest.raises(InvalidInputError):
        labelling.segment_users(spark, small, k=1)


def test_raises_when_kmeans_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(segments, "MAX_ITERATIONS", 1)
    df = spark.range(200).select(col("id").alias("user_id"), sqrt("id").alias("x"))
    with pytest.raises(InvalidInputError, match="did not settle"):
        segments.segment(df, 3, ["x"], starts=1)
