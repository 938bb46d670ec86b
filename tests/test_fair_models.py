"""Tests that the fair scorecard optimizes its objective, using labels with synthetically injected bias."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import collect_by_key, pairwise_auc, rank_based_auc
from thinfile.models.fair import MitigationConfig, fit_scorecard
from thinfile.operators.audits import group_separation
from thinfile.operators.encoding import Encoding

ENCODING = Encoding(["debt", "proxy", "constant"])


def test_proxy_feature_does_not_leak_label_bias_into_scores(spark):
    rng = np.random.default_rng(1)
    config = MitigationConfig(bins=100)
    pdf = pd.DataFrame(
        {"user_id": range(4_000), "debt": rng.integers(0, 40, 4_000), "constant": 7}
    )
    pdf["is_young"], pdf["truth"] = (
        rng.random(4_000) < 0.3,
        rng.random(4_000) < pdf.debt / 60,
    )
    pdf["proxy"] = 10.0 ** (4 * pdf.is_young + rng.integers(0, 5, 4_000))
    pdf["loan_default"] = (pdf.truth | (pdf.is_young & (pdf.user_id % 2 == 0))).astype(
        int
    )
    df = spark.createDataFrame(pdf)
    models = [
        fit_scorecard(df, ENCODING, protected_cols, config)
        for protected_cols in ([], ["is_young"])
    ]
    baseline_pdf, fair_pdf = (
        model.explain(df).orderBy("user_id").toPandas() for model in models
    )

    assert (
        rank_based_auc(pdf.is_young, baseline_pdf.margin) > 0.75
        and abs(rank_based_auc(pdf.is_young, fair_pdf.margin) - 0.5) < 0.05
    )
    assert rank_based_auc(pdf.truth, fair_pdf.margin) > rank_based_auc(
        pdf.truth, baseline_pdf.margin
    )
    assert np.allclose(
        fair_pdf.contributions.map(sum) + fair_pdf.base_value, fair_pdf.margin
    )

    # Each distinct value has its own bin, so the margin is linear in the ranks. The gradient is zero at the optimum.
    ranks = ((pdf[["debt", "proxy"]].rank() - 0.5) / len(pdf) - 0.5) * 12**0.5
    coefficients = np.linalg.lstsq(ranks, fair_pdf.margin)[0]
    gap = ranks[pdf.is_young].mean() - ranks[~pdf.is_young].mean()
    residuals = fair_pdf.probability - pdf.loan_default
    # The gap penalty applies once per group (young and not young), hence the factor of 2.
    penalty_weight = 2 * models[1].notes["gap_price"]
    gradient = (
        residuals @ ranks / len(pdf)
        + config.ridge * coefficients
        + penalty_weight * (gap @ coefficients) * gap
    )
    assert (
        np.abs([*gradient, residuals.mean()]).max() < 1e-4
        and abs(gap @ coefficients) <= config.max_gap
    )


def test_single_class_labels_produce_finite_model(spark):
    df = spark.range(0, 5, 1, 1).selectExpr(
        "id AS user_id", "id AS debt", "id % 2 AS kind", "0 AS loan_default"
    )
    assert all(
        0 < row.probability < 1e-6
        for row in fit_scorecard(df, ENCODING, ["kind"]).score(df).collect()
    )


def test_membership_auc_matches_pairwise_auc(spark):
    rng = np.random.default_rng(2)
    rows = [
        (["a", "b", None][n % 7 % 3], "x", int(rng.integers(0, 6)) / 5)
        for n in range(200)
    ]
    scored_df = spark.createDataFrame(rows, "kind string, same string, p double")
    report = collect_by_key(
        group_separation(scored_df, ["kind", "same"], ["p"]), "group_name"
    )
    for group_name in ("a", "b", None):
        is_member = [row[0] == group_name for row in rows]
        group_metrics = report[group_name or "unknown"]
        scores = np.array([row[2] for row in rows])
        assert group_metrics.membership_auc == pytest.approx(
            pairwise_auc(is_member, scores.tolist())
        )
        assert (group_metrics.borrowers, group_metrics.high_risk_rate) == (
            sum(is_member),
            np.mean(scores[is_member] > 0.5),
        )
    assert report["x"].membership_auc is None
