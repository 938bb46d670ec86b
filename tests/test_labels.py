"""Tests that sampled labels match their probabilities and that feedback upserts are idempotent."""

import math
import statistics

import pytest

from tests.helpers import collect_by_key, write_tables
from thinfile.plans import features, labelling
from thinfile.sources.store import Store


def assert_labels_match_probabilities(probabilities, labels):
    pairs = sorted(zip(probabilities, labels))
    for half in (pairs[: len(pairs) // 2], pairs[len(pairs) // 2 :]):
        stddev = math.sqrt(sum(p * (1 - p) for p, _ in half))
        assert abs(sum(label - p for p, label in half)) <= 4 * stddev


def test_behavior_proxy_labels(spark, medium, tmp_path):
    features_by_user = collect_by_key(
        features.behavior_features_paid(spark, medium), "user_id"
    )
    rows = labelling.proxy_labels_behavior(spark, medium, tmp_path).collect()
    min_debt, max_debt = (
        agg(row.debt_burden_ratio for row in features_by_user.values())
        for agg in (min, max)
    )
    for row in rows:
        user = features_by_user[row.user_id]
        scaled_debt = (user.debt_burden_ratio - min_debt) / (max_debt - min_debt)
        miss_rate = 1 - user.loan_repayment_consistency
        income_volatility = 1 - user.income_consistency_score
        expected = 0.5 * scaled_debt + 0.35 * miss_rate + 0.15 * income_volatility
        assert (
            row.base_prob == pytest.approx(expected) and 0.01 <= row.final_prob <= 0.95
        )
    noise = [
        row.final_prob - row.base_prob for row in rows if 0.2 < row.base_prob < 0.75
    ]
    assert (statistics.fmean(noise), statistics.stdev(noise)) == pytest.approx(
        (0, 0.05), abs=0.008
    )
    assert_labels_match_probabilities(
        [row.final_prob for row in rows], [row.loan_default for row in rows]
    )
    assert Store(spark, tmp_path).read("default_rate").first().defaults == sum(
        row.loan_default for row in rows
    )


def test_feedback_upsert_is_idempotent(spark, tmp_path):
    loans = [
        {"loan_id": user_id, "user_id": user_id, "loan_repaid": 1} for user_id in (1, 2)
    ]
    verified = {
        "feedback_id": 5,
        "user_id": 1,
        "shown_prediction": "Low Risk",
        "verdict": "incorrect",
        "verified": True,
    }
    initial_source = write_tables(
        tmp_path / "before", loan_book=loans, analyst_feedback=[]
    )
    unverified = {**verified, "feedback_id": 6, "user_id": 2, "verified": None}
    updated_source = write_tables(
        tmp_path / "after",
        loan_book=loans,
        analyst_feedback=[verified, verified, unverified],
    )

    assert [
        row.loan_default
        for row in labelling.apply_feedback(
            spark, initial_source, tmp_path / "out"
        ).collect()
    ] == [0, 0]
    for _ in range(2):
        labels_df = labelling.apply_feedback(spark, updated_source, tmp_path / "out")
        assert sorted(labels_df.collect()) == [
            (1, 1, "feedback", 5, 0),
            (2, 0, "loan", None, 0),
        ]
    rejected_df = Store(spark, tmp_path / "out").read("unusable_feedback")
    assert rejected_df.select("feedback_id", "reason").collect() == [(6, "unverified")]
