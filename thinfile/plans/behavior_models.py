"""Behaviour models trained on proxy labels or segment labels, for lenders with no loan outcomes yet."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from thinfile.models import explanations, segments
from thinfile.models.model import find_latest_bundle
from thinfile.models.training import (
    BEHAVIOR_BOOSTING,
    BoostingConfig,
    ForestConfig,
    LearnerConfig,
)
from thinfile.operators import splits
from thinfile.operators.encoding import BEHAVIOR_ENCODING
from thinfile.operators.labels import LABEL, behavior_proxy_labels
from thinfile.operators.reshape import fill_non_finite, stack_rows
from thinfile.plans import applications
from thinfile.plans.features import behavior_features_paid
from thinfile.plans.inputs import FEATURE_TABLE, build_borrower_features
from thinfile.plans.runs import TrainingRun, with_train_test_split
from thinfile.schemas import BEHAVIOR_SCHEMA
from thinfile.session import checkpoint, run_concurrently, spread
from thinfile.sources.formats import conform_to_schema
from thinfile.sources.store import Store, read_path

SEGMENT_RESULTS_FOLDER = "segment_results"


def _read_features(spark: SparkSession, path: str) -> DataFrame:
    return fill_non_finite(read_path(spark, path, BEHAVIOR_SCHEMA, table=FEATURE_TABLE))


def _read_test_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a test set with the behaviour schema, filling missing numeric columns with 0 and keeping any label."""
    df = read_path(spark, path, table=FEATURE_TABLE)
    schema = (
        BEHAVIOR_SCHEMA[:].add(LABEL, "integer")
        if LABEL in df.columns
        else BEHAVIOR_SCHEMA
    )
    return fill_non_finite(
        conform_to_schema(df, schema, path, optional=schema.names[1:]),
        BEHAVIOR_ENCODING.numeric,
    )


def _fit_on_proxy_labels(
    features_df: DataFrame,
    test_df: DataFrame | None,
    test_fraction: float,
    *learners: LearnerConfig,
) -> TrainingRun:
    if test_df is not None and LABEL not in test_df.columns:
        test_df = behavior_proxy_labels(test_df)
    examples_df = with_train_test_split(
        behavior_proxy_labels(features_df), test_df, test_fraction
    )
    return TrainingRun.fit(
        examples_df, BEHAVIOR_ENCODING, learners, label_source="behavior proxy"
    )


def fit_behavior_models(
    spark: SparkSession,
    features: str,
    output: str | None = None,
    test_fraction: float = splits.DEFAULT_TEST_FRACTION,
    test_file: str | None = None,
    boosting: BoostingConfig = BEHAVIOR_BOOSTING,
    forest: ForestConfig = ForestConfig(),
) -> TrainingRun:
    """Fit gradient boosting and random forest models on proxy labels and select the one with the higher test AUC.

    ``features`` is the path of the behaviour table. An unlabelled ``test_file`` also gets proxy labels. The selected
    model, its explanations and the metrics of both models are written to a new numbered ``behavior_results`` folder.
    """
    splits.validate_fraction(test_fraction)
    test_df = _read_test_file(spark, test_file) if test_file else None
    run = _fit_on_proxy_labels(
        _read_features(spark, features), test_df, test_fraction, boosting, forest
    )
    return run.evaluate().explain().save(output, "behavior_results")


def train_behavior_models(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boosting: BoostingConfig = BEHAVIOR_BOOSTING,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Build the behaviour table, train both models on proxy labels, and return one score per borrower and model."""
    output_store = Store(spark, output)
    behavior_features_paid(spark, source, output_store.location)
    run = fit_behavior_models(
        spark,
        output_store.path(FEATURE_TABLE),
        output_store.location,
        boosting=boosting,
        forest=forest,
    )
    columns_by_model = {
        name: {
            "probability": col(name),
            "test_auc": lit(auc).cast("double"),
            "selected": lit(name == run.chosen),
        }
        for name, auc in run.auc.items()
    }
    scores_df = run.scored.select(
        "user_id", LABEL, "split", stack_rows("model_name", columns_by_model)
    )
    return scores_df.select(
        "user_id", "model_name", LABEL, "split", "probability", "test_auc", "selected"
    )


def explain_trained_models(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boosting: BoostingConfig = BEHAVIOR_BOOSTING,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Train both models on proxy labels, save each by name, and return feature contributions per borrower and model.

    Contributions are in log-odds for gradient boosting and in probability for the random forest.
    """
    output_store = Store(spark, output)
    run = _fit_on_proxy_labels(
        checkpoint(build_borrower_features(Store(spark, source))),
        None,
        splits.DEFAULT_TEST_FRACTION,
        boosting,
        forest,
    )
    run_concurrently(
        spark,
        [
            lambda m=model: m.save(output_store.numbered(m.name))
            for model in run.models.values()
        ],
    )
    borrowers_df = spread(run.scored)
    contribution_dfs = []
    for name, model in run.models.items():
        passthrough_cols = (
            "user_id",
            lit(name).alias("model_name"),
            "base_value",
            "probability",
        )
        contribution_dfs.append(
            explanations.explode_contributions(
                model.explain(borrowers_df), model.features, *passthrough_cols
            )
        )
    return reduce(DataFrame.union, contribution_dfs).select(
        "user_id",
        "model_name",
        "feature",
        "feature_value",
        "contribution",
        "base_value",
        "probability",
    )


def fit_segment_models(
    spark: SparkSession,
    features: str,
    output: str | None = None,
    k: int = segments.DEFAULT_NUM_CLUSTERS,
    test_fraction: float = splits.UNLABELLED_TEST_FRACTION,
    test_file: str | None = None,
    boosting: BoostingConfig = BEHAVIOR_BOOSTING,
    forest: ForestConfig = ForestConfig(),
) -> TrainingRun:
    """Cluster the behaviour table at ``features``, label the riskiest cluster as defaults, and select the best model.

    Test rows are excluded from scaling, clustering and fitting; they are only scored and explained. The models are
    compared on a validation split of the remaining rows, so the AUC measures how well they predict segments, not
    real defaults. The model and all reports are written to a new numbered ``segment_results`` folder.
    """
    segments.validate_num_clusters(k)
    train_df = _read_features(spark, features)
    if test_file:
        test_df = (
            _read_test_file(spark, test_file)
            .drop(LABEL)
            .withColumn("split", lit(splits.TEST))
        )
    else:
        split_df = splits.random_split(train_df, test_fraction)
        train_df = splits.filter_by_split(split_df, splits.TRAIN)
        test_df = splits.filter_by_split(split_df, splits.TEST)
    segmented_df = segments.segment(train_df, k)
    profiles_df = checkpoint(segments.segment_profiles(segmented_df))
    labelled_df = splits.stratified_split(
        segments.label_by_segment(segmented_df, profiles_df), held_out=splits.VALIDATION
    )
    examples_df = labelled_df.unionByName(test_df, allowMissingColumns=True)
    run = TrainingRun.fit(
        examples_df,
        BEHAVIOR_ENCODING,
        [boosting, forest],
        label_source=f"riskiest of {k} segments",
    )
    run.reports["segments"] = profiles_df
    return (
        run.evaluate(splits.VALIDATION).explain().save(output, SEGMENT_RESULTS_FOLDER)
    )


def train_from_segments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boosting: BoostingConfig = BEHAVIOR_BOOSTING,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Build the behaviour table, train on segment labels, and return every borrower's split, label and score."""
    output_store = Store(spark, output)
    behavior_features_paid(spark, source, output_store.location)
    run = fit_segment_models(
        spark,
        output_store.path(FEATURE_TABLE),
        output_store.location,
        boosting=boosting,
        forest=forest,
    )
    model_name = lit(run.chosen).alias("model_name")
    return run.predictions().select(
        "user_id", "split", "cluster", LABEL, model_name, "probability", "prediction"
    )


def ledger_to_decisions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    requests: str | None = None,
    boosting: BoostingConfig = BEHAVIOR_BOOSTING,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Run the end-to-end pipeline: build features, train on segment labels, and score loan applications.

    ``requests`` defaults to ``loan_applications`` in ``source``. Each stage persists its results in ``output`` and is
    skipped if they already exist, so an interrupted run resumes where it stopped. Use a new ``output`` for new data.
    """
    output_store = Store(spark, output)
    requests = requests or Store(spark, source).locate("loan_applications")
    if not output_store.holds(FEATURE_TABLE):
        behavior_features_paid(spark, source, output_store.location)
    model_path = find_latest_bundle(output_store, SEGMENT_RESULTS_FOLDER)
    if model_path is None:
        run = fit_segment_models(
            spark,
            output_store.path(FEATURE_TABLE),
            output_store.location,
            boosting=boosting,
            forest=forest,
        )
        model_path = run.folder
    if not (
        output_store.holds(applications.RESPONSE_TABLE)
        and output_store.holds(applications.REJECTED_TABLE)
    ):
        applications.answer_applications(
            spark, requests, model_path, output_store.location
        )
    return output_store.read(applications.DECISION_TABLE).select(
        "application_id",
        "error",
        "model_name",
        "probability",
        "response.prediction",
        "base_value",
        "contribution_sum",
    )
