"""Post-origination monitoring of each open loan's risk drift since approval."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    struct,
)

from thinfile.operators.joins import skew_aware_join

DRIFT_THRESHOLD = 0.2


def filter_open_loans(loans_df: DataFrame) -> DataFrame:
    """Return the loans that have no repayment outcome yet."""
    return loans_df.where(col("loan_repaid").isNull()).select(
        "loan_id", "user_id", "start_month", "origination_prob"
    )


def monitored_profiles(profiles_df: DataFrame, loans_df: DataFrame) -> DataFrame:
    """Return the profiles with a loan in ``loans_df``, adding their earliest start month as ``first_month``."""
    return profiles_df.join(
        loans_df.groupBy("user_id").agg(F.min("start_month").alias("first_month")),
        "user_id",
    )


def _exceeds_drift_threshold(probability: Column, threshold: float) -> Column:
    return coalesce(probability - col("origination_prob") > threshold, lit(False))


def loan_drift(
    loans_df: DataFrame, scored_users_df: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compute ``drift`` for each loan of a scored user, and set ``alert`` if it exceeds the threshold."""
    current_prob = col("current_prob")
    scores_df = scored_users_df.select(
        "user_id", col("probability").alias("current_prob")
    )
    return skew_aware_join(loans_df, scores_df, "user_id").select(
        "loan_id",
        "user_id",
        "origination_prob",
        current_prob,
        (current_prob - col("origination_prob")).alias("drift"),
        _exceeds_drift_threshold(current_prob, threshold).alias("alert"),
    )


def loan_trajectory(
    loans_df: DataFrame,
    monthly_scores_df: DataFrame,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute each loan's drift for every scored month since origination, and flag the month of its first alert.

    Each user's monthly scores are collected into one array before the join, so loans are shuffled once instead of
    once per month.
    """
    histories_df = monthly_scores_df.groupBy("user_id").agg(
        collect_list(struct("month_no", "probability")).alias("all")
    )
    scores_since_start = F.filter(
        "all", lambda score: score["month_no"] >= col("start_month")
    )
    alert_scores = F.filter(
        "running",
        lambda score: _exceeds_drift_threshold(score["probability"], threshold),
    )
    loan_months_df = (
        skew_aware_join(loans_df, histories_df, "user_id")
        .withColumn("running", scores_since_start)
        .withColumn("first_alert_month", array_min(alert_scores["month_no"]))
        .select("loan_id", "origination_prob", "first_alert_month", inline("running"))
    )
    return loan_months_df.select(
        "loan_id",
        "month_no",
        "probability",
        (col("probability") - col("origination_prob")).alias("drift"),
        _exceeds_drift_threshold(col("probability"), threshold).alias("alert"),
        col("month_no").eqNullSafe(col("first_alert_month")).alias("first_alert"),
    )
