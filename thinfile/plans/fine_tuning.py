"""Fine-tune a saved model on current borrower data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from thinfile.models import segments
from thinfile.models.continued import (
    CONTINUED_BOOSTING,
    continue_boosting,
    split_continued_model,
)
from thinfile.models.explanations import contribution_map
from thinfile.models.model import load_bundle, load_model
from thinfile.models.training import BoostingConfig
from thinfile.operators import metrics
from thinfile.operators.labels import LABEL
from thinfile.operators.splits import (
    TEST,
    DEFAULT_TEST_FRACTION,
    TRAIN,
    validate_fraction,
    filter_by_split,
    stratified_split,
)
from thinfile.plans.inputs import build_borrower_features
from thinfile.session import checkpoint, spread
from thinfile.sources.store import Store, log_report

MARGIN_COLUMNS = ("foundation_log_odds", "added_log_odds")


def fine_tune_saved_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model_path: str | None = None,
    k: int = segments.DEFAULT_NUM_CLUSTERS,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    boosting: BoostingConfig = CONTINUED_BOOSTING,
) -> DataFrame:
    """Continue boosting a saved model on segment-based pseudo-labels, leaving its existing trees unchanged.

    ``model_path`` points to a model bundle or a tree table and defaults to the deployed model. The original training
    data is not required. Saves the result to a new versioned ``fine_tuned_model`` directory, with per-borrower
    ``contributions`` and test ``metrics`` before and after fine-tuning. Scores are computed from the saved copy, with
    separate log-odds for the original and the added trees.
    """
    segments.validate_num_clusters(k)
    validate_fraction(test_fraction)
    source_store = Store(spark, source)
    base_model = load_model(spark, model_path or source_store.locate("model_trees"))
    segmented = segments.segment(checkpoint(build_borrower_features(source_store)), k)
    labelled = checkpoint(
        segments.label_by_segment(segmented, segments.segment_profiles(segmented))
    )
    examples = stratified_split(labelled, test_fraction)
    tuned_model = continue_boosting(
        base_model,
        filter_by_split(examples, TRAIN),
        boosting,
        label_source=f"riskiest of {k} segments",
    )
    bundle = Store(spark, output).numbered("fine_tuned_model")
    tuned_model.save(bundle)

    final_model = load_bundle(spark, bundle.location)
    scored = spread(examples)
    for margin_column, submodel in zip(
        MARGIN_COLUMNS, split_continued_model(final_model)
    ):
        scored = submodel.score(scored).withColumnRenamed("margin", margin_column)
    scored = checkpoint(
        final_model.explain(scored).withColumnRenamed("margin", "log_odds")
    )
    test_df = filter_by_split(scored, TEST)
    log_odds = {"foundation": col("foundation_log_odds"), "final": col("log_odds")}
    contributions = contribution_map(final_model.features).alias("contributions")
    bundle.publish(
        {
            "contributions": scored.select(
                "user_id", "log_odds", "base_value", contributions
            )
        }
    )
    metrics_df = metrics.log_loss(test_df, log_odds).join(
        metrics.roc_auc(test_df, log_odds), "model_name"
    )
    bundle.publish({"metrics": metrics_df}, "csv")
    log_report(bundle.path("metrics"), bundle.read("metrics"))
    return scored.select(
        "user_id", "cluster", LABEL, "split", *MARGIN_COLUMNS, "probability"
    )
