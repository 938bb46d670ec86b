"""Tests for continued boosting: the foundation model's trees are preserved and each added tree takes a Newton step."""

import dataclasses

import numpy as np
import pytest

from tests.helpers import collect_by_key, make_df, rank_based_auc
from thinfile.errors import InvalidInputError
from thinfile.models.continued import MAX_STEP, continue_boosting, split_continued_model
from thinfile.models.model import FOREST, build_deployed_model
from thinfile.models.training import BoostingConfig
from thinfile.plans import features, fine_tuning, outcome_models, scoring
from thinfile.schemas import TREE_SCHEMA
from thinfile.sources.store import Store


def make_age_split_model(spark, young_log_odds, old_log_odds):
    """Build a decision stump that predicts ``young_log_odds`` below age 30 and ``old_log_odds`` otherwise."""
    root = {
        "feature": "age",
        "threshold": 30.0,
        "left_child": 1,
        "right_child": 2,
        "cover": 2.0,
    }
    nodes = [
        root,
        {"leaf_value": young_log_odds, "cover": 1.0},
        {"leaf_value": old_log_odds, "cover": 1.0},
    ]
    return build_deployed_model(
        make_df(spark, TREE_SCHEMA, [{"tree_id": 0, "nodes": nodes}])
    )


def borrowers(spark):
    """Return borrowers with default rates of 30% (young) and 60% (old), plus unlabeled rows training must ignore."""
    label_expr = "if(id < 200, int(id % 10 < if(id < 100, 3, 6)), NULL) AS loan_default"
    return spark.range(0, 300, 1, 2).selectExpr(
        "id AS user_id", "if(id < 100, 20, 50) AS age", label_expr
    )


def margins(model, spark):
    return [
        row.margin
        for row in model.score(
            spark.sql("SELECT explode(array(20, 50)) AS age")
        ).collect()
    ]


def read_trees(spark, location):
    return [
        row.nodes
        for row in Store(spark, location)
        .read("model_trees")
        .orderBy("tree_id")
        .collect()
    ]


def test_each_added_tree_takes_newton_step(spark):
    model = continue_boosting(
        make_age_split_model(spark, 0.5, -0.5),
        borrowers(spark),
        BoostingConfig(trees=7, depth=1, rate=0.5),
    )
    expected = np.array([0.5, -0.5])
    default_rates = np.array([0.3, 0.6])
    for _ in range(7):
        probability = 1 / (1 + np.exp(-expected))
        expected += (
            0.5 * (default_rates - probability) / (probability * (1 - probability))
        )
    foundation_model, added_model = split_continued_model(model)
    assert (
        margins(model, spark)
        == pytest.approx(expected)
        == np.add(margins(foundation_model, spark), margins(added_model, spark))
    )
    assert (
        margins(foundation_model, spark) == [0.5, -0.5]
        and len(added_model.ensemble.roots) == 7
    )


def test_step_is_clipped_when_foundation_is_confidently_wrong(spark):
    model = continue_boosting(
        make_age_split_model(spark, 800.0, -800.0),
        borrowers(spark),
        BoostingConfig(trees=1, depth=1, rate=0.5),
    )
    assert margins(model, spark) == pytest.approx(
        [800 - MAX_STEP / 2, MAX_STEP / 2 - 800]
    )


def test_rejects_forest_model_and_unlabeled_data(spark):
    with pytest.raises(InvalidInputError, match="forest"):
        continue_boosting(
            dataclasses.replace(make_age_split_model(spark, 0.1, 0.2), name=FOREST),
            borrowers(spark),
        )
    with pytest.raises(InvalidInputError, match="no labelled row"):
        continue_boosting(
            make_age_split_model(spark, 0.1, 0.2),
            borrowers(spark).where("user_id >= 200"),
        )


def test_fine_tuning_adapts_deployed_model_to_segment_labels(spark, large, tmp_path):
    tuned_pdf = (
        fine_tuning.fine_tune_saved_model(spark, large, tmp_path)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    deployed_pdf = (
        scoring.score_borrowers(spark, large)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    final_log_odds = tuned_pdf.foundation_log_odds + tuned_pdf.added_log_odds
    model_store = Store(spark, tmp_path / "fine_tuned_model")
    assert (tuned_pdf.foundation_log_odds == deployed_pdf.log_odds).all()
    assert np.allclose(
        tuned_pdf.probability, 1 / (1 + np.exp(-final_log_odds)), rtol=0, atol=1e-12
    )
    assert read_trees(spark, model_store.location)[:-20] == read_trees(spark, large)

    contribution_rows = model_store.read("contributions").orderBy("user_id").collect()
    reconstructed_log_odds = [
        row.base_value + sum(row.contributions.values()) for row in contribution_rows
    ]
    assert np.allclose(reconstructed_log_odds, final_log_odds, rtol=0, atol=1e-9)

    is_test = tuned_pdf.split == "test"
    metrics = collect_by_key(model_store.read("metrics"), "model_name")
    labels = tuned_pdf.loan_default[is_test]
    for name, log_odds in {
        "foundation": tuned_pdf.foundation_log_odds[is_test],
        "final": final_log_odds[is_test],
    }.items():
        assert metrics[name].log_loss == pytest.approx(
            np.mean(np.logaddexp(0, log_odds) - labels * log_odds)
        )
        assert metrics[name].auc == pytest.approx(rank_based_auc(labels, log_odds))
    assert metrics["final"].log_loss <= 0.6 * metrics["foundation"].log_loss
    assert metrics["final"].auc > metrics["foundation"].auc


def test_semi_supervised_model_starts_with_foundation_trees(spark, small, tmp_path):
    config = BoostingConfig(trees=2, depth=2, leaf_rows=1)
    outcome_models.train_semi_supervised(
        spark, small, tmp_path, k=2, boosting=config, further=config
    )
    final_trees = read_trees(spark, tmp_path / "final_model")
    assert len(final_trees) == 4 and final_trees[:2] == read_trees(
        spark, tmp_path / "foundation_model"
    )


def test_semi_supervised_foundation_predicts_outcomes_and_final_model_improves_segment_auc(
    spark, large, tmp_path, record_property
):
    scores_df = outcome_models.train_semi_supervised(spark, large, tmp_path)
    scores_pdf = scores_df.join(
        features.behavior_features_paid(spark, large), "user_id"
    ).toPandas()
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    segmented_pdf = scores_pdf.dropna(subset="cluster_label")
    score_cols = ["foundation_prob", "final_prob"]
    outcome_auc = {
        name: rank_based_auc(test_pdf.observed_default, test_pdf[name])
        for name in [*score_cols, "debt_burden_ratio"]
    }
    segment_auc = {
        name: rank_based_auc(segmented_pdf.cluster_label, segmented_pdf[name])
        for name in score_cols
    }
    record_property("auc", {"outcomes": outcome_auc, "segments": segment_auc})
    assert (
        len(test_pdf) >= 500
        and outcome_auc["foundation_prob"] >= outcome_auc["debt_burden_ratio"] - 0.05
    )
    assert segment_auc["final_prob"] > segment_auc["foundation_prob"]
