"""Jobs that build the behaviour table and related tables from profiles and the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from thinfile.operators import behavior, ledger
from thinfile.operators.encoding import BEHAVIOR_ENCODING
from thinfile.operators.reshape import stack_rows
from thinfile.operators.scaling import fit_scales
from thinfile.plans.inputs import (
    FEATURE_TABLE,
    build_borrower_features,
    load_categorized_ledger,
)
from thinfile.session import checkpoint
from thinfile.sources.store import Store
from thinfile.sources.weights import load_weights

FEMALE_FILTER = "gender = 'Female'"


def _write_behavior_table(
    source_store: Store,
    features_df: DataFrame,
    output: str | None,
    weights_file: str | None,
) -> DataFrame:
    weights = load_weights(source_store.spark, weights_file, behavior.BehaviorWeights)
    behavior_df = behavior.build_behavior_table(
        source_store.read("credit_data"), features_df, weights
    )
    return Store(source_store.spark, output).replace(FEATURE_TABLE, behavior_df)


def behavior_features_paid(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    weights_file: str | None = None,
) -> DataFrame:
    """Build the training table: every profile with eight ledger features and a behaviour score.

    Income consistency is computed only over months with income. Overwrites ``ml_training_data`` in ``output``.
    ``weights_file`` contains a JSON object with the six fields of ``BehaviorWeights``.
    """
    source_store = Store(spark, source)
    features_df = behavior.paid_month_features(load_categorized_ledger(source_store))
    return _write_behavior_table(source_store, features_df, output, weights_file)


def behavior_features_gaps(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    weights_file: str | None = None,
) -> DataFrame:
    """Build the strict variant of the training table, which penalises unpaid months and spending without income."""
    source_store = Store(spark, source)
    return _write_behavior_table(
        source_store,
        behavior.gap_penalized_features(load_categorized_ledger(source_store)),
        output,
        weights_file,
    )


def behavior_features_leave_excused(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    weights_file: str | None = None,
) -> DataFrame:
    """Build the strict training table without penalising recorded maternity leave."""
    source_store = Store(spark, source)
    features_df = behavior.gap_penalized_features(
        load_categorized_ledger(source_store), excuse_leave=True
    )
    return _write_behavior_table(source_store, features_df, output, weights_file)


def model_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Encode the behaviour table as the 23 numeric features used to train and serve behaviour models."""
    return BEHAVIOR_ENCODING.matrix(build_borrower_features(Store(spark, source)))


def scale_features(spark: SparkSession, source: str) -> DataFrame:
    """Return z-scores and min-max scaled values of the numeric behaviour features, one row per borrower and feature."""
    numeric_cols = BEHAVIOR_ENCODING.numeric
    features_df = checkpoint(
        build_borrower_features(Store(spark, source)).select("user_id", *numeric_cols)
    )
    columns_by_feature = {
        s.name: {"z_score": s.z_score(), "min_max": s.min_max()}
        for s in fit_scales(features_df, numeric_cols)
    }
    return features_df.select("user_id", stack_rows("feature", columns_by_feature))


def leave_fair_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Return income consistency excluding recorded leave, alongside the strict score that counts leave as unpaid."""
    source_store = Store(spark, source)
    return behavior.leave_adjusted_consistency(
        source_store.read("credit_data"), source_store.read("upi_transactions")
    )


def detect_income_gaps(
    spark: SparkSession,
    source: str,
    min_run: int = behavior.MIN_LEAVE_RUN_LENGTH,
    cohort: str = FEMALE_FILTER,
) -> DataFrame:
    """Infer extended leave from at least ``min_run`` consecutive zero credits, for profiles matching ``cohort``."""
    source_store = Store(spark, source)
    return behavior.income_gaps(
        source_store.read("credit_data").where(cohort),
        source_store.read("upi_transactions"),
        min_run,
    )


def income_by_month(
    spark: SparkSession,
    source: str,
    months: int = ledger.MONTHS_PER_YEAR,
    gaps_as_zero: bool = False,
) -> DataFrame:
    """Pivot each earner's income to one column per month to expose gaps. Income after month ``months`` is an error."""
    return ledger.income_by_month(
        Store(spark, source).read("upi_transactions"), months, gaps_as_zero
    )


def tax_liability(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's progressive income tax due on a year of credits, alongside their recorded tax payments."""
    return ledger.tax_liability(Store(spark, source).read("upi_transactions"))


def cohort_income_transactions(
    spark: SparkSession,
    source: str,
    cohort: str = FEMALE_FILTER,
    txn_type: str | None = ledger.CREDIT,
    category: str | None = "income",
    above: float | None = 0.0,
    exclude_leave: bool = True,
) -> DataFrame:
    """Return the ledger rows of profiles matching the SQL predicate ``cohort``.

    By default, returns women's income transactions, excluding leave. Set a filter to None to disable it.
    """
    source_store = Store(spark, source)
    descriptions_df = (
        source_store.read("merchant_categories").where(col("category") == category)
        if category
        else None
    )
    filters = {
        "txn_type": txn_type,
        "descriptions": descriptions_df,
        "above": above,
        "exclude_leave": exclude_leave,
    }
    transactions_df = ledger.filter_transactions(
        source_store.read("upi_transactions"), **filters
    )
    transactions_df = transactions_df.select(
        "user_id", "month_no", "description", "amount"
    )
    return ledger.cohort_transactions(
        transactions_df, source_store.read("credit_data"), cohort
    )
