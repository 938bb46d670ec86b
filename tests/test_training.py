"""Tests for training jobs: holdout performance, saved artifacts and scoring with reloaded models."""

import json
import math
import shutil
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, lit, when, xxhash64

from tests.helpers import pairwise_auc, write_tables
from thinfile.errors import InvalidInputError
from thinfile.models import training
from thinfile.models.model import load_bundle
from thinfile.operators.encoding import MISSING_SENTINEL, Encoding
from thinfile.plans import behavior_models, features, outcome_models, service
from thinfile.sources.store import Store

SMALL_DATA_BOOSTING = training.BoostingConfig(trees=40, depth=3, leaf_rows=1)
TWO_TREE_BOOSTING = training.BoostingConfig(trees=2, leaf_rows=1)
FAST_BOOSTING = training.BoostingConfig(trees=8)
SYNTHETIC_ENCODING = Encoding(["x", "noise"], {"kind": ["a", "b"]})


def holdout_auc(pdf, score_col="probability", label_col="loan_default", split="test"):
    holdout_pdf = pdf[pdf.split == split]
    return pairwise_auc(
        holdout_pdf[label_col].tolist(), holdout_pdf[score_col].tolist()
    )


def assert_stratified_holdout(pdf, label_col="loan_default", split="test"):
    for _, class_pdf in pdf.groupby(label_col):
        assert abs((class_pdf.split == split).sum() - len(class_pdf) / 5) <= 0.5


def read_manifest(model_dir):
    return json.loads(Path(model_dir, "model.json").read_text())


def planted(spark, num_partitions=3):
    """Build imbalanced data labelled by a numeric and a categorical feature, with noise and missing values."""
    x = F.col("id") % 10
    kind = when(F.col("id") % 3 == 0, "b").when(F.col("id") % 3 == 1, "unseen")
    noise = when(F.col("id") % 7 == 0, math.nan).when(
        F.col("id") % 7 > 1, xxhash64("id") % 100
    )
    columns = {
        "x": x,
        "kind": kind,
        "noise": noise,
        "loan_default": when((x > 5) & (kind == "b"), 1).otherwise(0),
    }
    return (
        spark.range(0, 600, 1, num_partitions)
        .withColumns(columns)
        .withColumnRenamed("id", "user_id")
    )


def write_requests(base_dir, channel, payloads):
    rows = [
        {"application_id": n, "channel": channel, "payload": json.dumps(body)}
        for n, body in enumerate(payloads)
    ]
    return f"{write_tables(base_dir, loan_applications=rows)}/loan_applications.parquet"


def test_exported_trees_match_mllib_scores_at_split_thresholds(spark):
    config = training.BoostingConfig(trees=4, depth=3)
    mllib_model = training.fit_estimator(planted(spark), SYNTHETIC_ENCODING, config)
    boundary_df = training.with_feature_vector(
        planted(spark).withColumn("x", F.col("x") + 0.5), SYNTHETIC_ENCODING
    )
    mllib_df = mllib_model.transform(boundary_df).withColumn(
        "expected", vector_to_array("probability")[1]
    )
    scored_df = training.to_risk_model(
        spark, mllib_model, SYNTHETIC_ENCODING, config
    ).score(mllib_df.drop("probability"))
    assert (
        scored_df.agg(F.max(F.abs(F.col("probability") - F.col("expected")))).first()[0]
        < 1e-12
    )


@pytest.mark.parametrize(
    "learner",
    [
        training.BoostingConfig(trees=3, depth=2),
        training.ForestConfig(trees=20, depth=4),
    ],
    ids=repr,
)
def test_learns_synthetic_rule_regardless_of_row_order(spark, learner):
    results = []
    for df in (planted(spark, 1), planted(spark, 5).orderBy(desc("user_id"))):
        model = training.fit_model(
            df.where("user_id < 400"), SYNTHETIC_ENCODING, learner
        )
        results.append(model.score(planted(spark).where("user_id >= 400")).toPandas())
    assert (
        pairwise_auc(results[0].loan_default.tolist(), results[0].probability.tolist())
        > 0.99
    )
    assert results[0].probability.to_numpy() == pytest.approx(
        results[1].probability.to_numpy(), abs=1e-12
    )


@pytest.mark.parametrize(
    "learner",
    [training.BoostingConfig(trees=2), training.ForestConfig(trees=2)],
    ids=repr,
)
@pytest.mark.parametrize("label", [0, 1])
def test_single_class_produces_constant_model(spark, learner, label):
    model = training.fit_model(
        planted(spark).withColumn("loan_default", lit(label)),
        SYNTHETIC_ENCODING,
        learner,
    )
    explained_df = model.explain(planted(spark)).select("probability", "contributions")
    [(probability, contributions)] = explained_df.distinct().collect()
    assert round(probability) == label and not any(contributions)


def test_fit_is_unaffected_by_executor_cache_eviction(spark):
    config = training.BoostingConfig(trees=12, depth=2)
    baseline_model = training.fit_model(planted(spark), SYNTHETIC_ENCODING, config)
    with ThreadPoolExecutor(1) as pool:
        future, evictions = (
            pool.submit(training.fit_model, planted(spark), SYNTHETIC_ENCODING, config),
            0,
        )
        while not wait([future], timeout=0.05).done:
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
                evictions += 1
    assert evictions > 0
    assert future.result().ensemble.value == pytest.approx(
        baseline_model.ensemble.value, abs=1e-12
    )


def test_fit_on_large_dataset_is_independent_of_parallelism(spark, monkeypatch):
    columns = {
        "x": F.col("id") % 10,
        "noise": F.hash("id") % 100,
        "loan_default": (xxhash64("id") > 0).cast("int"),
    }
    df = spark.range(120_000).withColumns({**columns, "user_id": F.col("id")})
    leaf_values = []
    for num_cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        leaf_values.append(
            training.fit_model(
                df, SYNTHETIC_ENCODING, training.ForestConfig(trees=3, depth=3)
            ).ensemble.value
        )
    assert leaf_values[0] == pytest.approx(leaf_values[1], abs=1e-9)


def test_missingness_signal_is_preserved_after_reload(spark, tmp_path):
    x = when(F.col("id") % 100 == 0, math.nan).when(
        F.col("id") % 100 != 1, F.col("id") % 500 - 100.0
    )
    columns = {
        "user_id": F.col("id"),
        "x": x,
        "loan_default": (F.col("id") % 100 < 2).cast("int"),
    }
    encoding = Encoding(["x"], missing=MISSING_SENTINEL)
    config = training.BoostingConfig(trees=2, depth=1)
    training.fit_model(spark.range(2_000).withColumns(columns), encoding, config).save(
        Store(spark, tmp_path)
    )
    input_df = spark.range(1).select(
        explode(lit([None, math.nan, math.inf, 0.0, -98.0, -1e12])).alias("x")
    )
    explained_rows = load_bundle(spark, tmp_path).explain(input_df).collect()
    assert [round(row.probability) for row in explained_rows] == [1, 1, 1, 0, 0, 0]
    assert [row.feature_values for row in explained_rows[2:4]] == [[None], [0]]
    settings = read_manifest(tmp_path)["notes"]["settings"]
    assert settings == {
        "trees": 2,
        "depth": 1,
        "rate": 0.1,
        "leaf_rows": 20,
        "seed": 42,
    }


def test_random_forest_fits_on_two_rows(spark):
    df = planted(spark).where("user_id IN (1, 6)")
    repaid, defaulted = (
        training.fit_model(df, SYNTHETIC_ENCODING, training.ForestConfig())
        .score(df)
        .orderBy("user_id")
        .collect()
    )
    assert 0 <= repaid.probability < defaulted.probability <= 1


def test_fit_raises_without_valid_labels(spark):
    with pytest.raises(InvalidInputError, match="no labelled row"):
        training.fit_model(
            planted(spark).withColumn("loan_default", lit(2)),
            SYNTHETIC_ENCODING,
            training.ForestConfig(),
        )


def test_proxy_model_with_highest_auc_is_selected_and_saved(spark, medium, tmp_path):
    pdf = behavior_models.train_behavior_models(spark, medium, tmp_path).toPandas()
    auc = {
        name: holdout_auc(model_pdf) for name, model_pdf in pdf.groupby("model_name")
    }
    assert pdf.groupby("model_name").test_auc.first().to_dict() == pytest.approx(auc)
    assert min(auc.values()) > 0.6
    best = max(auc, key=auc.get)
    assert (
        set(pdf.model_name[pdf.selected])
        == {best}
        == {read_manifest(tmp_path / "behavior_results")["model_name"]}
    )


def test_segment_model_predicts_riskiest_cluster_and_excludes_test_rows(
    spark, medium, tmp_path
):
    pdf = behavior_models.train_from_segments(spark, medium, tmp_path).toPandas()
    is_test = pdf.split == "test"
    assert is_test.sum() == 250
    assert (pdf.cluster.isna() == is_test).all() and (
        pdf.loan_default.isna() == is_test
    ).all()
    assert_stratified_holdout(pdf, split="validation")
    assert holdout_auc(pdf, split="validation") > 0.9
    assert (
        "segments"
        in read_manifest(tmp_path / "segment_results")["notes"]["label_source"]
    )


def test_reloaded_forest_matches_trained_model(spark, medium):
    trained_pdf = outcome_models.train_random_forest(spark, medium).toPandas()
    reloaded_pdf = (
        outcome_models.model_bundle_reload(spark, medium)
        .toPandas()
        .set_index("user_id")
    )
    assert_stratified_holdout(trained_pdf)
    assert holdout_auc(trained_pdf) > 0.7
    assert len(reloaded_pdf) == 1_000 and set(reloaded_pdf.bundle_name) == {"results_1"}
    assert reloaded_pdf.reloaded_prob.to_numpy() == pytest.approx(
        reloaded_pdf.fitted_prob.to_numpy(), abs=1e-12
    )
    assert reloaded_pdf.reloaded_prob[trained_pdf.user_id].to_numpy() == pytest.approx(
        trained_pdf.probability.to_numpy(), abs=1e-12
    )


def test_wide_model_keeps_both_debt_ratios(spark, medium, tmp_path):
    pdf = outcome_models.train_boosted_trees_wide(
        spark, medium, tmp_path, boosting=FAST_BOOSTING
    ).toPandas()
    columns = read_manifest(tmp_path / "wide_results")["training_columns"]
    assert len(set(columns)) == 23 + 91 and {
        "debt_burden_ratio",
        "instalment_burden",
    } <= set(columns)
    assert holdout_auc(pdf) > 0.6


def test_pseudo_labels_are_assigned_only_to_unlabelled_borrowers(
    spark, medium, tmp_path
):
    pdf = outcome_models.train_semi_supervised(spark, medium, tmp_path).toPandas()
    assert (pdf.cluster_label.isna() == pdf.observed_default.notna()).all()
    assert_stratified_holdout(pdf, "observed_default")
    assert holdout_auc(pdf, "foundation_prob", "observed_default") > 0.7
    pseudo_label_aucs = [
        holdout_auc(pdf, col, "cluster_label", "train")
        for col in ("foundation_prob", "final_prob")
    ]
    assert pseudo_label_aucs[0] < pseudo_label_aucs[1]
    assert (
        read_manifest(tmp_path / "foundation_model")["notes"]["label_source"]
        == "observed"
    )
    assert Store(spark, tmp_path / "final_model").read("metrics").count() == 2


def test_retraining_preserves_previous_model(spark, medium, tmp_path):
    pdf = outcome_models.retrain_from_feedback(spark, medium, tmp_path).toPandas()
    assert (
        set(pdf.label_source) == {"loan", "feedback"}
        and (pdf.old_prob != pdf.new_prob).any()
    )
    assert holdout_auc(pdf, "new_prob") > 0.7
    sources = [
        read_manifest(tmp_path / name)["notes"]["label_source"]
        for name in ("feedback_model", "feedback_model_1")
    ]
    assert sources == ["observed", "observed and feedback"]


def test_service_scores_only_complete_requests(spark, medium, tmp_path):
    request = {
        "monthly_income_rs": 30000,
        "income_tier": 1,
        "age": 30,
        "device_tier": 0,
        "debt_burden": 0.6,
        "utility_payment_ratio": 0.9,
        "bnpl_repayment_rate": 0.5,
        "peer_default_exposure": 0.1,
        "tax_payment_timeliness": 0.7,
    }
    input_path = write_requests(
        tmp_path, "service", [request, {**request, "age": None}, {"age": 30}]
    )
    result_df = service.answer_service_requests(
        spark, input_path, service.fit_service_model(spark, medium), tmp_path
    )
    scored, incomplete, no_income = sorted(result_df.collect())

    assert scored[1:9] == (None, "26-35", 2, 0, 1, 0, 2, 1)
    assert (scored.total_risk, scored.default_prob) == pytest.approx(
        (5.3, 1 / (1 + math.exp(5 - 5.3 / 4)))
    )
    assert scored.prediction == (scored.probability_of_default > 0.5)
    assert (incomplete.error, no_income.error) == ("incomplete", "no_income") and set(
        incomplete[2:]
    ) == {None}
    [response] = Store(spark, tmp_path).read("responses").collect()
    assert response == (0, scored.probability_of_default, scored.prediction)
