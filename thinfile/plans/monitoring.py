"""Risk monitoring jobs for open loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, struct

from thinfile.models.explanations import rank_contribution_shifts
from thinfile.models.model import build_deployed_model, load_model
from thinfile.operators import behavior, drift, ledger
from thinfile.operators.joins import skew_aware_join
from thinfile.plans.inputs import load_categorized_ledger
from thinfile.schemas import BEHAVIOR_FEATURES
from thinfile.session import checkpoint
from thinfile.sources.store import Store


def _build_monitored_features(source_store: Store, loans: DataFrame) -> DataFrame:
    """Build behaviour features for the borrowers in ``loans``. The month count still comes from the full ledger."""
    profiles = drift.monitored_profiles(source_store.read("credit_data"), loans)
    transactions = load_categorized_ledger(source_store)
    activity = behavior.monthly_activity(transactions).join(
        profiles.select("user_id"), "user_id", "left_semi"
    )
    return behavior.build_behavior_table(
        profiles, behavior.activity_features(activity, ledger.month_count(transactions))
    )


def risk_drift(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    threshold: float = drift.DRIFT_THRESHOLD,
) -> DataFrame:
    """Flag open loans whose default probability has increased by more than ``threshold`` since origination.

    Overwrites ``loan_scores`` and the ``alerts`` table for loan officers in ``output``.
    """
    source_store = Store(spark, source)
    output_store = Store(spark, output)
    loans = drift.filter_open_loans(source_store.read("loan_book"))
    scored = build_deployed_model(source_store.read("model_trees")).score(
        _build_monitored_features(source_store, loans)
    )
    drift_df = output_store.replace(
        "loan_scores", drift.loan_drift(loans, scored, threshold)
    )
    output_store.replace("alerts", drift_df.where("alert").drop("alert"), "csv")
    return drift_df


def risk_trajectory(
    spark: SparkSession, source: str, threshold: float = drift.DRIFT_THRESHOLD
) -> DataFrame:
    """Score each open loan as of every month end and flag the first month that would have triggered an alert."""
    source_store = Store(spark, source)
    loans = drift.filter_open_loans(source_store.read("loan_book"))
    transactions = load_categorized_ledger(source_store)
    profiles = checkpoint(
        drift.monitored_profiles(source_store.read("credit_data"), loans)
    )
    calendar = ledger.observed_months(transactions)
    history = behavior.cumulative_features(
        behavior.monthly_activity(transactions), profiles, calendar
    )
    scored = build_deployed_model(source_store.read("model_trees")).score(
        history.where(col("month_no") >= col("first_month"))
    )
    return drift.loan_trajectory(loans, scored, threshold)


def explain_risk_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model_path: str | None = None,
    threshold: float = drift.DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute the change in each feature's log-odds contribution since the start month of each alerted loan.

    The origination score is only used to trigger the alert. Overwrites ``explained_alerts`` in ``output`` with one
    row per loan and its ranked ``reasons``, and returns one row per loan and feature.
    """
    source_store = Store(spark, source)
    risk_model = load_model(spark, model_path or source_store.locate("model_trees"))
    loans = drift.filter_open_loans(source_store.read("loan_book"))
    borrowers = checkpoint(
        risk_model.score(_build_monitored_features(source_store, loans))
    )
    drift_df = drift.loan_drift(loans, borrowers, threshold)
    alerts = checkpoint(loans.join(drift_df.where("alert"), "loan_id", "left_semi"))
    start_months = alerts.select("user_id", "start_month").distinct()

    explanation = struct("probability", "feature_values", "contributions")
    current_df = risk_model.explain(
        borrowers.join(start_months, "user_id", "left_semi")
    ).withColumn("now", explanation)
    baseline_features = behavior.point_in_time_features(
        load_categorized_ledger(source_store), start_months, col("month_no")
    )
    comparison_df = risk_model.explain(
        current_df.drop(*BEHAVIOR_FEATURES).join(baseline_features, "user_id")
    ).withColumn("then", explanation)
    changes = comparison_df.select(
        "user_id",
        col("start_month").alias("since"),
        col("then.probability").alias("prob_then"),
        col("now.probability").alias("prob_now"),
        rank_contribution_shifts(risk_model.features, col("then"), col("now")).alias(
            "reasons"
        ),
    )
    explained = (
        skew_aware_join(alerts, changes, "user_id")
        .where(col("since") == col("start_month"))
        .drop("since")
    )
    saved_alerts = Store(spark, output).replace("explained_alerts", explained)
    exploded = saved_alerts.select(
        "*", posexplode("reasons").alias("index", "reason")
    ).select("*", "reason.*")
    columns = (
        "loan_id",
        "feature",
        "user_id",
        "prob_then",
        "prob_now",
        "value_then",
        "value_now",
        "shift",
    )
    return exploded.select(*columns, (col("index") + 1).alias("rank_no"))
