"""Train a loan default model with bias mitigation across gender, age group and region."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from thinfile.models.fair import MitigationConfig, fit_scorecard
from thinfile.operators import audits
from thinfile.operators.encoding import BEHAVIOR_ENCODING
from thinfile.operators.labels import LABEL, borrower_outcomes, is_known_outcome
from thinfile.operators.splits import (
    DEFAULT_TEST_FRACTION,
    TRAIN,
    filter_by_split,
    stratified_split,
)
from thinfile.plans.inputs import (
    PROTECTED_ATTRIBUTES,
    build_features_with_protected_attributes,
)
from thinfile.plans.runs import TrainingRun
from thinfile.session import checkpoint
from thinfile.sources.store import Store, read_path

UNLABELLED = "unlabelled"

# The features that define the protected groups are excluded from the fair model's inputs.
ENCODING_WITHOUT_PROTECTED = BEHAVIOR_ENCODING.without(
    "gender", "age", "urbanization_score"
)


def fit_fair_and_baseline_models(
    borrowers_df: DataFrame,
    output: str | None = None,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    mitigation: MitigationConfig = MitigationConfig(),
) -> TrainingRun:
    """Fit a fair and a baseline scorecard, and save the fair one.

    ``borrowers_df`` is the output of ``build_features_with_protected_attributes`` plus a nullable label column.
    """
    split = when(is_known_outcome(LABEL), col("split")).otherwise(UNLABELLED)
    examples_df = stratified_split(checkpoint(borrowers_df), test_fraction).withColumn(
        "split", split
    )
    fit = partial(
        fit_scorecard, filter_by_split(examples_df, TRAIN), settings=mitigation
    )
    fit_fns = {
        "fair_prob": partial(fit, ENCODING_WITHOUT_PROTECTED, PROTECTED_ATTRIBUTES),
        "plain_prob": partial(fit, BEHAVIOR_ENCODING),
    }
    run = TrainingRun.of(examples_df, fit_fns).evaluate(choose=False)
    run.reports["group_separation"] = audits.group_separation(
        run.scored, PROTECTED_ATTRIBUTES, list(fit_fns)
    )
    return run.save(output, "fair_model")


def train_fair_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    labels: str | None = None,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    mitigation: MitigationConfig = MitigationConfig(),
) -> DataFrame:
    """Train a loan default model that mitigates label bias, and return each borrower's baseline and fair score.

    ``labels`` is a table of ``user_id`` and ``loan_default``; it defaults to the loan book outcomes. The fair model is
    saved to a new numbered ``fair_model`` folder, along with the test metrics of both models and a ``group_separation``
    report with each group's 'High Risk' rate and how well the scores predict group membership.
    """
    source_store = Store(spark, source)
    outcomes_df = borrower_outcomes(
        read_path(spark, labels) if labels else source_store.read("loan_book")
    )
    run = fit_fair_and_baseline_models(
        build_features_with_protected_attributes(source_store).join(
            outcomes_df, "user_id", "left"
        ),
        output,
        test_fraction,
        mitigation,
    )
    return run.scored.select("user_id", LABEL, "split", "plain_prob", "fair_prob")
