"""Jobs that audit a model for fairness, calibration and population drift.

``model`` is the path to a model bundle or a tree table and defaults to the deployed model in ``source``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from thinfile.functions.dates import month_index
from thinfile.functions.decisions import DECISION_THRESHOLD, classify_risk
from thinfile.functions.numeric import named
from thinfile.models.model import RiskModel, load_model
from thinfile.operators import applications, audits, behavior
from thinfile.operators.labels import LABEL, borrower_outcomes
from thinfile.plans.applications import FORM_CHANNEL
from thinfile.plans.features import FEMALE_FILTER
from thinfile.plans.inputs import (
    FEATURE_TABLE,
    PROTECTED_ATTRIBUTES,
    build_borrower_features,
    load_categorized_ledger,
    build_features_with_protected_attributes,
)
from thinfile.session import checkpoint
from thinfile.sources.requests import read_requests
from thinfile.sources.store import Store


def _load_store_and_model(
    spark: SparkSession, source: str, model: str | None
) -> tuple[Store, RiskModel]:
    source_store = Store(spark, source)
    return source_store, load_model(spark, model or source_store.locate("model_trees"))


def _with_outcomes(source_store: Store, borrowers: DataFrame) -> DataFrame:
    return borrowers.join(
        borrower_outcomes(source_store.read("loan_book")), "user_id", "left"
    )


def _with_counterfactual_score(
    model: RiskModel,
    df: DataFrame,
    output_col: str,
    feature_col: str,
    replacement_col: str,
) -> DataFrame:
    """Add ``output_col``, the probability predicted with ``replacement_col`` substituted for ``feature_col``."""
    swapped_cols = {
        feature_col: col(replacement_col),
        replacement_col: col(feature_col),
    }
    scored = model.score(df.withColumns(swapped_cols)).withColumns(swapped_cols)
    return scored.select(*df.columns, col("probability").alias(output_col))


def fairness_audit(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Report decision rates, error rates and AUC by gender, age group and region, plus decisions that flip with gender.

    ``approval_ratio`` is a group's 'Low Risk' rate divided by the overall rate. Error rates and AUC cover closed
    loans only.
    """
    source_store, risk_model = _load_store_and_model(spark, source, model)
    borrowers = _with_outcomes(
        source_store, build_features_with_protected_attributes(source_store)
    )
    borrowers = borrowers.withColumn(
        "other", when(col("gender") == "Male", "Female").otherwise("Male")
    )
    scored = risk_model.score(
        _with_counterfactual_score(
            risk_model, borrowers, "flipped_probability", "gender", "other"
        )
    )
    checkpointed = checkpoint(
        scored.select(
            *PROTECTED_ATTRIBUTES, LABEL, "margin", "probability", "flipped_probability"
        )
    )
    return audits.group_fairness_report(checkpointed, PROTECTED_ATTRIBUTES, threshold)


def score_calibration(
    spark: SparkSession, source: str, model: str | None = None, bands: int = 10
) -> DataFrame:
    """Compare predicted and observed default rates per score band, to show the actual risk at a given threshold."""
    source_store, risk_model = _load_store_and_model(spark, source, model)
    return audits.calibration_curve(
        risk_model.score(
            _with_outcomes(source_store, build_borrower_features(source_store))
        ),
        bands,
    )


def population_stability(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Compute the population stability index (PSI) of each month's applicants against existing borrowers.

    Covers every model input and the score, and detects drift before outcomes are known: a PSI above 0.25 usually
    indicates a population shift. ``requests`` defaults to the stored requests. Overwrites ``stability_bins``, the
    underlying bin proportions, in ``output``.
    """
    source_store, risk_model = _load_store_and_model(spark, source, model)
    encoding = risk_model.encoding
    baseline = checkpoint(
        encoding.matrix(
            risk_model.score(build_borrower_features(source_store)), ["probability"]
        )
    )
    raw_requests = read_requests(
        spark, requests or source_store.locate("loan_applications")
    )
    form_requests = applications.distinct_requests(
        raw_requests, FORM_CHANNEL, "submitted_at"
    )
    valid_requests = applications.accepted(
        applications.validate(form_requests, encoding.numeric, list(encoding.levels))
    )
    scored = risk_model.score(applications.complete(valid_requests)).withColumn(
        "month_index", month_index("submitted_at")
    )
    bins = audits.stability_bins(
        baseline, encoding.matrix(scored, ["month_index", "probability"])
    )
    return audits.population_stability_index(
        Store(spark, output).replace("stability_bins", bins)
    )


def rescore_inferred_leave(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
    min_run: int = behavior.MIN_LEAVE_RUN_LENGTH,
    cohort: str = FEMALE_FILTER,
) -> DataFrame:
    """Infer unrecorded leave from zero-amount credits, rescore without penalising it, and flag changed decisions.

    The ledger does not need a leave column. Overwrites ``ml_training_data`` in ``output`` with the leave-adjusted
    features.
    """
    source_store, risk_model = _load_store_and_model(spark, source, model)
    profiles = source_store.read("credit_data")
    score_col = "income_consistency_score"
    features = checkpoint(
        behavior.build_inferred_leave_table(
            profiles, load_categorized_ledger(source_store), cohort, min_run
        )
    )
    Store(spark, output).replace(
        FEATURE_TABLE, features.drop("leave_inferred", "strict_score")
    )
    scored = risk_model.score(
        _with_counterfactual_score(
            risk_model, features, "strict_prob", score_col, "strict_score"
        )
    )
    prediction = classify_risk("probability")
    decision_cols = named(
        {
            "prediction": prediction,
            "decision_changed": prediction != classify_risk("strict_prob"),
        }
    )
    return scored.select(
        "user_id",
        "leave_inferred",
        "strict_score",
        score_col,
        "behavior_score",
        "strict_prob",
        "probability",
        *decision_cols
    )
