"""Backtesting and forecasting jobs with out-of-time validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when

from thinfile.functions.dates import month_index
from thinfile.models.training import BoostingConfig, ForestConfig
from thinfile.operators import behavior
from thinfile.operators.encoding import BEHAVIOR_ENCODING, BEHAVIOR_LEVELS, Encoding
from thinfile.operators.instalments import build_instalment_features
from thinfile.operators.joins import skew_aware_join
from thinfile.operators.labels import LABEL, filter_labelled_rows
from thinfile.operators.ledger import MONTHS_PER_YEAR
from thinfile.operators.reshape import feature_columns
from thinfile.operators.splits import TEST, TRAIN, filter_by_split
from thinfile.plans.inputs import load_categorized_ledger, build_monthly_panel
from thinfile.plans.runs import TrainingRun
from thinfile.schemas import BEHAVIOR_FEATURES, PROFILE_COLUMNS
from thinfile.session import checkpoint
from thinfile.sources.store import Store

FORECAST_SPLIT = "forecast"


def backtest_out_of_time(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    last_train_month: int = 9,
    year: int = 2025,
    boosting: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Build point-in-time features for closed loans as of origination, train on earlier loans and test on later ones.

    A ledger row becomes available once both its booking month and its arrival month have ended; month 1 is January
    of ``year``. Overwrites ``loan_features`` in ``output`` and saves the model and metrics to ``backtest_results``.
    """
    source_store = Store(spark, source)
    output_store = Store(spark, output)
    loans = filter_labelled_rows(source_store.read("loan_book")).select(
        "loan_id", "user_id", "start_month", LABEL
    )
    available_from = (
        greatest("month_no", month_index("received_at") - year * MONTHS_PER_YEAR) + 1
    )
    start_months = loans.select("user_id", "start_month").distinct()
    features = behavior.point_in_time_features(
        load_categorized_ledger(source_store), start_months, available_from
    )
    profiles = source_store.read("credit_data").select(*PROFILE_COLUMNS)
    borrowers = profiles.join(
        features.withColumnRenamed("start_month", "as_of"), "user_id"
    )
    loan_features = (
        skew_aware_join(loans, borrowers, "user_id")
        .where(col("as_of") == col("start_month"))
        .drop("as_of")
    )
    split = when(col("start_month") <= last_train_month, TRAIN).otherwise(TEST)
    examples = output_store.replace(
        "loan_features", loan_features.withColumn("split", split)
    )
    run = TrainingRun.fit(
        examples, BEHAVIOR_ENCODING, [boosting], "loan_id", label_source="observed"
    )
    scored = (
        run.evaluate().save(output_store.location, "backtest_results").predictions()
    )
    return scored.select(
        *loans.columns, "split", "history_months", *BEHAVIOR_FEATURES, "probability"
    )


def forecast_missed_instalments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    test_months: int = 2,
    forest: ForestConfig = ForestConfig(depth=8, leaf_rows=20, balanced=False),
) -> DataFrame:
    """Predict the probability of missing the next instalment, for each month in which a borrower pays one.

    The last ledger month is the forecast set, the preceding ``test_months`` are the test set, and the rest are the
    training set. Overwrites ``instalment_forecasts`` in ``output`` for loan officers and saves the model to
    ``instalment_results``.
    """
    source_store = Store(spark, source)
    output_store = Store(spark, output)
    panel = checkpoint(build_monthly_panel(source_store))
    features = build_instalment_features(panel).join(
        source_store.read("credit_data").select(*PROFILE_COLUMNS), "user_id"
    )
    stability_levels = {
        "income_stability_type": BEHAVIOR_LEVELS["income_stability_type"]
    }
    encoding = Encoding(
        feature_columns(features.drop("month_no", "missed_next")), stability_levels
    )
    months_remaining = panel.agg(F.max("month_no")).scalar() - col("month_no")
    split = (
        when(months_remaining == 0, FORECAST_SPLIT)
        .when(months_remaining <= test_months, TEST)
        .otherwise(TRAIN)
    )
    split_and_label = {
        "split": split,
        LABEL: when(months_remaining > 0, col("missed_next")),
    }
    examples = checkpoint(
        features.withColumns(
            {**split_and_label, "row_key": struct("user_id", "month_no")}
        )
    )
    run = TrainingRun.fit(
        examples, encoding, [forest], "row_key", label_source="next instalment missed"
    )
    scored = (
        run.evaluate().save(output_store.location, "instalment_results").predictions()
    )
    due_month = (col("month_no") + 1).alias("due_month")
    output_store.replace(
        "instalment_forecasts",
        filter_by_split(scored, FORECAST_SPLIT).select(
            "user_id", due_month, "probability"
        ),
    )
    missed_next = col(LABEL).alias("missed_next")
    return scored.select(
        "user_id", "month_no", "split", missed_next, "past_miss_rate", "probability"
    )
