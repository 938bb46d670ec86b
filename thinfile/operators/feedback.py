"""Derive labels from analyst feedback on model predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from thinfile.functions.decisions import HIGH_RISK, LOW_RISK
from thinfile.functions.text import ascii_lower, trim_whitespace
from thinfile.operators.labels import LABEL, borrower_outcomes


def _normalized_verdict() -> Column:
    return ascii_lower(trim_whitespace("verdict"))


def _rejection_reason() -> Column:
    return (
        when(~col("verified").eqNullSafe(True), "unverified")
        .when(
            ~col("shown_prediction").isin(HIGH_RISK, LOW_RISK).eqNullSafe(True),
            "unknown_prediction",
        )
        .when(
            ~_normalized_verdict().isin("correct", "incorrect").eqNullSafe(True),
            "unknown_verdict",
        )
    )


def unusable_feedback(feedback_df: DataFrame) -> DataFrame:
    """Return the feedback rows that cannot produce a label, with the rejection ``reason``."""
    return feedback_df.withColumn("reason", _rejection_reason()).where(
        col("reason").isNotNull()
    )


def get_latest_verdicts(feedback_df: DataFrame) -> DataFrame:
    """Return each user's count of valid verdicts and the ``latest`` one as a struct of review time, id and label.

    The struct sorts by review time (nulls first), then by id. Its maximum supports partial aggregation within tasks
    and across batches, so a user's verdicts never have to be collected in one place.
    """
    label = (col("shown_prediction") == HIGH_RISK) == (
        _normalized_verdict() == "correct"
    )
    verdict = struct("reviewed_at", "feedback_id", label.cast("int").alias(LABEL))
    valid_df = feedback_df.where(_rejection_reason().isNull())
    return valid_df.groupBy("user_id").agg(
        count("*").alias("verdicts"), F.max(verdict).alias("latest")
    )


def merge_feedback(loans_df: DataFrame, feedback_df: DataFrame) -> DataFrame:
    """Label each user from their latest valid verdict, falling back to their loan outcomes.

    The loan-based label is kept as ``previous_default``.
    """
    loan_labels_df = borrower_outcomes(loans_df).withColumnRenamed(
        LABEL, "previous_default"
    )
    latest = col("latest")
    return loan_labels_df.join(
        get_latest_verdicts(feedback_df), "user_id", "full"
    ).select(
        "user_id",
        coalesce(latest[LABEL], "previous_default").alias(LABEL),
        when(latest.isNull(), "loan").otherwise("feedback").alias("label_source"),
        latest["feedback_id"].alias("feedback_id"),
        "previous_default",
    )
