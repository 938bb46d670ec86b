"""Batch scoring and explainability jobs for the deployed model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from thinfile.functions.decisions import DECISION_THRESHOLD, classify_risk
from thinfile.functions.draws import SEED
from thinfile.models import explanations
from thinfile.models.model import RiskModel, build_deployed_model
from thinfile.operators import behavior, ledger
from thinfile.operators.joins import broadcast_or_salted_join
from thinfile.operators.splits import exact_sample
from thinfile.plans.inputs import build_borrower_features, load_categorized_ledger
from thinfile.session import checkpoint
from thinfile.sources.store import Store

IMPORTANCE_SAMPLE_SIZE = 500


def _load_model_and_features(
    spark: SparkSession, source: str
) -> tuple[RiskModel, DataFrame]:
    source_store = Store(spark, source)
    return build_deployed_model(
        source_store.read("model_trees")
    ), build_borrower_features(source_store)


def score_borrowers(
    spark: SparkSession, source: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return each borrower's log-odds, probability of default and risk class at the given threshold."""
    model, features_df = _load_model_and_features(spark, source)
    prediction_col = classify_risk("probability", threshold).alias("prediction")
    return model.score(features_df).select(
        "user_id", col("margin").alias("log_odds"), "probability", prediction_col
    )


def explain_scores(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each borrower's log-odds into a base value and one exact Shapley value per feature."""
    model, features_df = _load_model_and_features(spark, source)
    shap_df = explanations.explode_contributions(
        model.explain(features_df), model.features, "user_id", "base_value"
    )
    return shap_df.select(
        "user_id", "feature", "feature_value", "contribution", "base_value"
    )


def top_reasons(
    spark: SparkSession, source: str, reasons: int = explanations.MAX_REASONS
) -> DataFrame:
    """Return the features that most increase and decrease each borrower's default risk, for use as reason codes."""
    model, features_df = _load_model_and_features(spark, source)
    return explanations.top_reasons(
        model.explain(features_df), model.features, reasons=reasons
    )


def global_importance(spark: SparkSession, source: str) -> DataFrame:
    """Rank the model's features by mean absolute contribution across all borrowers."""
    model, features_df = _load_model_and_features(spark, source)
    return explanations.global_importance(
        model.explain(features_df), model.features
    ).drop("rows")


def feature_effects(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the direction and size of each feature's effect on scores, for validation against domain knowledge."""
    model, features_df = _load_model_and_features(spark, source)
    return explanations.feature_effects(model.explain(features_df), model.features)


def global_importance_sampled(
    spark: SparkSession,
    source: str,
    sample_size: int = IMPORTANCE_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Estimate feature importance from a random sample of borrowers, aggregating only their ledger rows."""
    source_store = Store(spark, source)
    model = build_deployed_model(source_store.read("model_trees"))
    ledger_df = load_categorized_ledger(source_store)
    sample_df = exact_sample(source_store.read("credit_data"), sample_size, seed=seed)
    activity_df = behavior.monthly_activity(
        broadcast_or_salted_join(
            ledger_df, sample_df.select("user_id"), "user_id", "left_semi"
        )
    )
    features_df = behavior.build_behavior_table(
        sample_df,
        behavior.activity_features(activity_df, ledger.month_count(ledger_df)),
    )
    importance_df = explanations.global_importance(
        model.explain(features_df), model.features
    )
    return importance_df.select(
        "feature", "importance", col("rows").alias("sample_rows")
    )


def example_cases(spark: SparkSession, source: str) -> DataFrame:
    """Compute all feature contributions for only one high-risk and one low-risk borrower, for a model report."""
    model, features_df = _load_model_and_features(spark, source)
    explained_df = model.explain(
        explanations.select_example_rows(checkpoint(model.score(features_df)))
    )
    prediction_col = classify_risk("probability").alias("prediction")
    shap_df = explanations.explode_contributions(
        explained_df, model.features, prediction_col, "user_id", "probability"
    )
    return shap_df.select(
        "prediction",
        "feature",
        "user_id",
        "probability",
        "feature_value",
        "contribution",
    )
