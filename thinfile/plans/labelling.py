"""Jobs that prepare training data: labels, segments, splits and weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from thinfile.functions.draws import SEED
from thinfile.models import segments
from thinfile.operators import feedback, labels, reshape, scorecards, splits
from thinfile.operators.labels import LABEL
from thinfile.plans.inputs import build_borrower_features
from thinfile.session import checkpoint
from thinfile.sources.store import Store

LABEL_TABLE = "training_labels"


def sample_default_labels(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Sample a reproducible binary label from each questionnaire's scorecard probability."""
    scored = scorecards.questionnaire_scorecard(
        Store(spark, source).read("survey_profiles")
    )
    return labels.sample_labels(scored, seed).select(
        "user_id", "default_prob", "sampled_default"
    )


def proxy_labels_tier(spark: SparkSession, source: str, seed: int = SEED) -> DataFrame:
    """Label interviewed borrowers by observed outcome, falling back to a proxy sampled from income tier and debt."""
    labelled = labels.tier_proxy_labels(
        Store(spark, source).read("persona_profiles"), seed
    )
    return labelled.select("user_id", "label_source", "proxy_prob", LABEL)


def proxy_labels_behavior(
    spark: SparkSession, source: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Sample proxy labels from debt, missed repayments and income instability, and report the default rate."""
    features = build_borrower_features(Store(spark, source)).select(
        "user_id", *labels.BEHAVIOR_PROXY_INPUTS
    )
    labelled = labels.behavior_proxy_labels(checkpoint(features), seed)
    Store(spark, output).report("default_rate", labels.default_rate(labelled))
    return labelled.select("user_id", "base_prob", "final_prob", LABEL)


def segment_users(
    spark: SparkSession, source: str, k: int = segments.DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Cluster borrowers into ``k`` behavioural segments and compute their squared distance to the centroid."""
    segments.validate_num_clusters(k)
    segmented = segments.segment(
        checkpoint(build_borrower_features(Store(spark, source))), k
    )
    return segments.with_distances(segmented).select(
        "user_id", "cluster", "distance_sq"
    )


def label_riskiest_segment(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    k: int = segments.DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Label borrowers in the riskiest segment as defaults, and report the segment profiles and default rate."""
    segments.validate_num_clusters(k)
    output_store = Store(spark, output)
    segmented = segments.segment(
        checkpoint(build_borrower_features(Store(spark, source))), k
    )
    labelled = segments.label_by_segment(
        segmented, output_store.report("segments", segments.segment_profiles(segmented))
    )
    output_store.report("default_rate", labels.default_rate(labelled))
    return labelled.select(
        "user_id", "cluster", *segments.SEGMENT_RISK_WEIGHTS, "segment_risk", LABEL
    )


def apply_feedback(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge verified analyst feedback into the labels from the loan book.

    Upserts new and changed labels into ``training_labels`` and overwrites ``unusable_feedback`` in ``output``.
    """
    source_store = Store(spark, source)
    output_store = Store(spark, output)
    feedback_df = source_store.read("analyst_feedback")
    merged = feedback.merge_feedback(source_store.read("loan_book"), feedback_df)
    if output_store.holds(LABEL_TABLE):
        merged = merged.subtract(output_store.read(LABEL_TABLE))
    output_store.upsert(LABEL_TABLE, merged, ["user_id"])
    output_store.replace(
        "unusable_feedback", feedback.unusable_feedback(feedback_df).distinct()
    )
    return output_store.read(LABEL_TABLE)


def stratified_split(
    spark: SparkSession,
    source: str,
    test_fraction: float = splits.DEFAULT_TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the labelled questionnaires into training and test sets, preserving class proportions."""
    labelled = labels.filter_labelled_rows(
        Store(spark, source).read("survey_profiles")
    ).select("user_id", LABEL)
    return splits.stratified_split(labelled, test_fraction, seed=seed)


def random_split(
    spark: SparkSession,
    source: str,
    test_fraction: float = splits.UNLABELLED_TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Hold out a random test set of exact size from all profiles, before any clustering."""
    return splits.random_split(
        Store(spark, source).read("credit_data").select("user_id"),
        test_fraction,
        seed=seed,
    )


def class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Compute sample weights that balance the default and repaid classes of the labelled questionnaires."""
    labelled = labels.filter_labelled_rows(
        Store(spark, source).read("survey_profiles")
    ).select("user_id", LABEL)
    balance = labels.ClassBalance.of(labelled)
    weights = {
        "boosting_weight": balance.boosting_weight(),
        "balanced_weight": balance.balanced_weight(),
    }
    return labelled.withColumns(weights)


def align_external_test_set(spark: SparkSession, source: str) -> DataFrame:
    """Clean labelled questionnaires (training set) and interviews (test set) and align them to a common schema."""
    source_store = Store(spark, source)
    train_df, test_df = (
        labels.filter_labelled_rows(source_store.read(name))
        for name in ("survey_profiles", "persona_profiles")
    )
    feature_names = reshape.feature_columns(train_df)

    def align_schema(df: DataFrame, split: str) -> DataFrame:
        aligned = reshape.align_columns(df, feature_names, keep=["user_id", LABEL])
        return aligned.select(
            lit(split).alias("split"), "user_id", *feature_names, LABEL
        )

    return align_schema(train_df, splits.TRAIN).union(
        align_schema(test_df, splits.TEST)
    )
