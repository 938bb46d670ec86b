"""Jobs that train behaviour models on observed loan outcomes and analyst feedback."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from thinfile.functions.numeric import clip
from thinfile.models import segments, training
from thinfile.models.continued import CONTINUED_BOOSTING, continue_boosting
from thinfile.models.model import RiskModel, load_bundle
from thinfile.models.training import BEHAVIOR_BOOSTING, BoostingConfig, ForestConfig
from thinfile.operators.encoding import BEHAVIOR_ENCODING, Encoding
from thinfile.operators.labels import LABEL, borrower_outcomes
from thinfile.operators.splits import (
    DEFAULT_TEST_FRACTION,
    TRAIN,
    filter_by_split,
    stratified_split,
)
from thinfile.operators.wide import wide_features
from thinfile.plans.inputs import build_borrower_features, build_monthly_panel
from thinfile.plans.labelling import apply_feedback
from thinfile.plans.runs import TrainingRun
from thinfile.schemas import PROFILE_COLUMNS
from thinfile.session import checkpoint
from thinfile.sources.filesystem import base_name
from thinfile.sources.store import Store

PREDICTION_COLUMNS = ("user_id", LABEL, "split", "probability", "prediction")


def _with_outcomes(
    source_store: Store, features: DataFrame, how: str = "inner"
) -> DataFrame:
    return checkpoint(
        features.join(borrower_outcomes(source_store.read("loan_book")), "user_id", how)
    )


def _make_boosting_trainer(
    examples: DataFrame, label_column: str, label_source: str, boosting: BoostingConfig
) -> Callable[[], RiskModel]:
    """Return a callable that fits a boosted model on the training rows with a non-null ``label_column``."""
    train_df = filter_by_split(examples, TRAIN).withColumn(LABEL, col(label_column))
    return partial(
        training.fit_model,
        train_df,
        BEHAVIOR_ENCODING,
        boosting,
        label_source=label_source,
    )


def train_random_forest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Train a class-balanced random forest on borrowers with a closed loan.

    Saves the model and its test metrics to a new versioned ``forest_results`` directory.
    """
    source_store = Store(spark, source)
    examples = stratified_split(
        _with_outcomes(source_store, build_borrower_features(source_store)),
        test_fraction,
    )
    run = TrainingRun.fit(
        examples, BEHAVIOR_ENCODING, [forest], label_source="observed"
    )
    return (
        run.evaluate()
        .save(output, "forest_results")
        .predictions()
        .select(*PREDICTION_COLUMNS)
    )


def train_boosted_trees_wide(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    boosting: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Train boosted trees on the behaviour and time-series features of borrowers with a closed loan.

    Saves the model and its test metrics to a new versioned ``wide_results`` directory.
    """
    source_store = Store(spark, source)
    wide_df = wide_features(
        source_store.read("credit_data"),
        build_monthly_panel(source_store),
        source_store.read("digital_footprint"),
    )
    wide_df = wide_df.drop(*PROFILE_COLUMNS[1:]).withColumnRenamed(
        "debt_burden_ratio", "instalment_burden"
    )
    encoding = Encoding(
        [*BEHAVIOR_ENCODING.numeric, *wide_df.columns[1:]], BEHAVIOR_ENCODING.levels
    )
    examples = stratified_split(
        _with_outcomes(
            source_store, build_borrower_features(source_store).join(wide_df, "user_id")
        ),
        test_fraction,
    )
    run = TrainingRun.fit(examples, encoding, [boosting], label_source="observed")
    return (
        run.evaluate()
        .save(output, "wide_results")
        .predictions()
        .select(*PREDICTION_COLUMNS)
    )


def model_bundle_reload(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Check the save/load round trip by scoring every borrower with both a fitted forest and its reloaded bundle.

    The forest is saved twice as ``results`` to show that bundles are never overwritten. The second bundle is reloaded
    and given unencoded behaviour features in reverse column order, so it must rely on its own manifest.
    """
    source_store = Store(spark, source)
    output_store = Store(spark, output)
    borrowers = _with_outcomes(
        source_store, build_borrower_features(source_store), "left"
    )
    mllib_model = training.fit_estimator(
        filter_by_split(stratified_split(borrowers), TRAIN), BEHAVIOR_ENCODING, forest
    )
    model = training.to_risk_model(
        spark, mllib_model, BEHAVIOR_ENCODING, forest, {"label_source": "observed"}
    )
    for _ in range(2):
        bundle = output_store.numbered("results")
        model.save(bundle)
    mllib_scores = mllib_model.transform(
        training.with_feature_vector(borrowers, BEHAVIOR_ENCODING)
    )
    reordered = mllib_scores.select(
        *reversed(borrowers.columns), clip("prediction", 0.0, 1.0).alias("fitted_prob")
    )
    bundle_name = lit(base_name(bundle.location)).alias("bundle_name")
    reloaded_scores = load_bundle(spark, bundle.location).score(reordered)
    return reloaded_scores.select(
        "user_id", bundle_name, "fitted_prob", col("probability").alias("reloaded_prob")
    )


def train_semi_supervised(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    k: int = segments.DEFAULT_NUM_CLUSTERS,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    boosting: BoostingConfig = BEHAVIOR_BOOSTING,
    further: BoostingConfig = CONTINUED_BOOSTING,
) -> DataFrame:
    """Train a base model on observed outcomes, then continue boosting with unlabelled borrowers added.

    Unlabelled borrowers get segment-based pseudo-labels. The final model is the base model plus the trees configured
    by ``further``. The models are saved to new versioned ``foundation_model`` and ``final_model`` directories; the
    latter includes test metrics for both.
    """
    segments.validate_num_clusters(k)
    source_store = Store(spark, source)
    output_store = Store(spark, output)
    borrowers = _with_outcomes(
        source_store, build_borrower_features(source_store), "left"
    )
    segmented = segments.segment(borrowers.where(col(LABEL).isNull()).drop(LABEL), k)
    pseudo_labelled = segments.label_by_segment(
        segmented, segments.segment_profiles(segmented)
    )
    pseudo_labelled = pseudo_labelled.withColumnRenamed(
        LABEL, "cluster_label"
    ).withColumn("split", lit(TRAIN))
    labelled = stratified_split(borrowers.where(col(LABEL).isNotNull()), test_fraction)
    examples = labelled.unionByName(pseudo_labelled, allowMissingColumns=True)
    examples = checkpoint(
        examples.withColumn("any_label", coalesce(LABEL, "cluster_label"))
    )
    base_model = _make_boosting_trainer(examples, LABEL, "observed", boosting)()
    base_model.save(output_store.numbered("foundation_model"))
    combined_train_df = filter_by_split(examples, TRAIN).withColumn(
        LABEL, col("any_label")
    )
    train_final_model = partial(
        continue_boosting,
        base_model,
        combined_train_df,
        further,
        True,
        label_source="observed and segments",
    )
    run = TrainingRun.of(
        examples,
        {"final_prob": train_final_model, "foundation_prob": lambda: base_model},
    )
    run.evaluate(choose=False).save(output_store.location, "final_model")
    observed_default = col(LABEL).alias("observed_default")
    return run.scored.select(
        "user_id",
        observed_default,
        "cluster_label",
        "split",
        "foundation_prob",
        "final_prob",
    )


def retrain_from_feedback(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    boosting: BoostingConfig = BEHAVIOR_BOOSTING,
) -> DataFrame:
    """Merge verified analyst feedback into the stored labels, and train models with and without it.

    Both models are saved as new versions of ``feedback_model``. The retrained model is saved last and includes test
    metrics for both.
    """
    output_store = Store(spark, output)
    labelled = build_borrower_features(Store(spark, source)).join(
        apply_feedback(spark, source, output_store.location), "user_id"
    )
    examples = stratified_split(checkpoint(labelled), test_fraction)
    trainers = {
        "new_prob": _make_boosting_trainer(
            examples, LABEL, "observed and feedback", boosting
        ),
        "old_prob": _make_boosting_trainer(
            examples, "previous_default", "observed", boosting
        ),
    }
    run = TrainingRun.of(examples, trainers)
    run.models["old_prob"].save(output_store.numbered("feedback_model"))
    run.evaluate(choose=False).save(output_store.location, "feedback_model")
    return run.scored.select(
        "user_id", LABEL, "label_source", "split", "old_prob", "new_prob"
    )
