"""Jobs that evaluate scores against the outcomes of closed loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from thinfile.functions.decisions import DECISION_THRESHOLD
from thinfile.models.model import build_deployed_model
from thinfile.operators import behavior, indicators, ledger, metrics, scorecards
from thinfile.operators.labels import LABEL, borrower_outcomes, filter_labelled_rows
from thinfile.plans.inputs import load_categorized_ledger
from thinfile.session import checkpoint
from thinfile.sources.store import Store

APPROVAL_SCORE_COLUMNS = {"origination": "origination_prob"}


def _read_closed_loans(spark: SparkSession, source: str) -> DataFrame:
    return filter_labelled_rows(Store(spark, source).read("loan_book"))


def confusion_matrix(
    spark: SparkSession, source: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Count closed loans by actual outcome and the approval model's prediction."""
    counts_df = metrics.confusion_counts(
        _read_closed_loans(spark, source), APPROVAL_SCORE_COLUMNS, threshold
    )
    return metrics.confusion_matrix(counts_df).drop("model_name")


def classification_report(
    spark: SparkSession, source: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the approval model's accuracy and its per-class and averaged precision, recall and F1."""
    counts_df = metrics.confusion_counts(
        _read_closed_loans(spark, source), APPROVAL_SCORE_COLUMNS, threshold
    )
    return metrics.classification_report(counts_df).drop("model_name")


def roc_auc(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact ROC AUC of the approval scores."""
    return metrics.roc_auc(
        _read_closed_loans(spark, source), APPROVAL_SCORE_COLUMNS
    ).drop("model_name")


def roc_auc_approx(spark: SparkSession, source: str) -> DataFrame:
    """Approximate the approval model's AUC per origination month, to within 0.002, without sorting the loans."""
    return metrics.roc_auc_approx(
        _read_closed_loans(spark, source), "origination_prob", "start_month"
    )


def select_best_model(spark: SparkSession, source: str) -> DataFrame:
    """Compare the approval model with its challenger on loans scored by both, and select the higher AUC."""
    score_cols = {**APPROVAL_SCORE_COLUMNS, "challenger": "challenger_prob"}
    comparison_df = metrics.compare_models(
        _read_closed_loans(spark, source).dropna(subset=list(score_cols.values())),
        score_cols,
    )
    return comparison_df.select(
        "model_name",
        "loans",
        "auc",
        "precision_score",
        "recall_score",
        "f1_score",
        "selected",
    )


def scorecard_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Compute the AUC of both scorecards, the behaviour score and the deployed model on borrowers with closed loans."""
    source_store = Store(spark, source)
    monthly_df = checkpoint(
        behavior.monthly_activity(
            load_categorized_ledger(source_store), **indicators.additive_totals()
        )
    )
    outcomes_df = borrower_outcomes(source_store.read("loan_book"))
    profiles_df = source_store.read("credit_data").join(outcomes_df, "user_id")
    totals_df = indicators.with_monthly_totals(profiles_df, monthly_df)
    full_scorecard_df = scorecards.full_scorecard(
        indicators.with_full_indicators(totals_df)
    ).withColumnRenamed("total_risk", "full")
    scorecards_df = scorecards.compact_scorecard(
        indicators.with_compact_indicators(full_scorecard_df)
    )
    features_df = behavior.build_behavior_table(
        profiles_df,
        behavior.activity_features(monthly_df, ledger.month_count(monthly_df)),
    )
    joined_df = features_df.join(
        scorecards_df.select(
            "user_id", LABEL, "full", col("total_risk").alias("compact")
        ),
        "user_id",
    )
    scored_df = build_deployed_model(source_store.read("model_trees")).score(joined_df)
    score_cols = {
        "full": "full",
        "compact": "compact",
        "behavior": -col("behavior_score"),
        "model": "margin",
    }
    # Round so that mathematically equal scores tie despite floating-point error.
    auc_df = metrics.roc_auc(
        scored_df, {name: F.round(score, 6) for name, score in score_cols.items()}
    )
    borrower_count = col("defaults") + col("repaid")
    return auc_df.select(
        col("model_name").alias("scorer"),
        borrower_count.alias("borrowers"),
        "defaults",
        "auc",
    )
