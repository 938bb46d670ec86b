"""Shared training workflow: fit models concurrently, score, evaluate, explain, and save to a versioned directory."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from thinfile.errors import InvalidInputError
from thinfile.functions.decisions import classify_risk, predicted_class
from thinfile.models import explanations
from thinfile.models.model import RiskModel
from thinfile.models.training import LearnerConfig, fit_model
from thinfile.operators import metrics
from thinfile.operators.encoding import Encoding
from thinfile.operators.labels import filter_labelled_rows
from thinfile.operators.splits import TEST, TRAIN, filter_by_split, stratified_split
from thinfile.session import checkpoint, collect_bounded, run_concurrently, spread
from thinfile.sources.store import Store, log_report


def with_train_test_split(
    examples: DataFrame, external_test_df: DataFrame | None, test_fraction: float | None
) -> DataFrame:
    """Add a ``split`` column. The test set is ``external_test_df`` if given, else ``test_fraction`` of each class."""
    if external_test_df is None:
        return stratified_split(examples, test_fraction)
    if filter_labelled_rows(external_test_df).isEmpty():
        raise InvalidInputError("The test set has no labelled row")
    train_df = examples.withColumn("split", lit(TRAIN))
    return train_df.unionByName(
        external_test_df.withColumn("split", lit(TEST)), allowMissingColumns=True
    )


@dataclass
class TrainingRun:
    """Fitted models and the checkpointed examples, with one probability column named after each model's key."""

    models: Mapping[str, RiskModel]
    scored: DataFrame
    chosen: str
    auc: dict[str, float | None] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)
    folder: str | None = None

    @classmethod
    def of(
        cls, examples: DataFrame, trainers: Mapping[str, Callable[[], RiskModel]]
    ) -> "TrainingRun":
        """Run the trainers concurrently and score all examples. The first model is selected by default."""
        models = dict(
            zip(trainers, run_concurrently(examples.sparkSession, trainers.values()))
        )
        for name, model in models.items():
            examples = (
                model.score(examples)
                .drop("margin")
                .withColumnRenamed("probability", name)
            )
        return cls(models, checkpoint(examples), next(iter(models)))

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        encoding: Encoding,
        learners: Sequence[LearnerConfig],
        key: str = "user_id",
        **metadata
    ) -> "TrainingRun":
        """Fit each learner on the training split, which must be unique on ``key``. Models are keyed by learner name."""
        train_df = filter_by_split(examples, TRAIN)
        return cls.of(
            examples,
            {
                learner.name: partial(
                    fit_model, train_df, encoding, learner, key, **metadata
                )
                for learner in learners
            },
        )

    def evaluate(self, split: str = TEST, choose: bool = True) -> "TrainingRun":
        """Compute each model's metrics on a held-out split and, if ``choose``, select the one with the highest AUC."""
        holdout_df = filter_by_split(self.scored, split)
        score_columns = {name: name for name in self.models}
        metrics_df = checkpoint(metrics.compare_models(holdout_df, score_columns))
        counts = metrics.confusion_counts(holdout_df, score_columns)
        self.reports["metrics"] = metrics_df if choose else metrics_df.drop("selected")
        self.reports["class_report"] = metrics.classification_report(counts)
        self.reports["confusion_matrix"] = metrics.confusion_matrix(counts)
        for row in collect_bounded(metrics_df, len(score_columns), "compared models"):
            self.auc[row.model_name] = row.auc
            if choose and row.selected:
                self.chosen = row.model_name
        return self

    def explain(self, extra_case_filter: Column | None = None) -> "TrainingRun":
        """Report the selected model's feature importance on the test set and feature contributions for example cases.

        The cases are one high-risk and one low-risk test row, plus every row matching ``extra_case_filter``.
        """
        model = self.models[self.chosen]
        predictions_df = self.predictions()
        test_df = filter_by_split(predictions_df, TEST)
        cases = explanations.select_example_rows(test_df).withColumn(
            "case", classify_risk("probability")
        )
        if extra_case_filter is not None:
            cases = cases.unionByName(
                predictions_df.where(extra_case_filter).withColumn(
                    "case", lit("Requested")
                )
            )
        self.reports["feature_importance"] = explanations.global_importance(
            model.explain(spread(test_df)), model.features
        )
        self.reports["example_cases"] = explanations.explode_contributions(
            model.explain(cases),
            model.features,
            "case",
            "user_id",
            "probability",
            "base_value",
        )
        return self

    def save(self, output: str | None, base_name: str) -> "TrainingRun":
        """Write the reports as CSV, then the selected model, to a new versioned ``base_name`` directory."""
        output_store = Store(self.scored.sparkSession, output).numbered(base_name)
        output_store.publish(self.reports, "csv")
        self.models[self.chosen].save(output_store)
        for name in self.reports:
            log_report(output_store.path(name), output_store.read(name))
        self.folder = output_store.location
        return self

    def predictions(self) -> DataFrame:
        """Return the examples with the selected model's ``probability`` and ``prediction`` columns."""
        return self.scored.withColumns(
            {
                "probability": col(self.chosen),
                "prediction": predicted_class(self.chosen),
            }
        )
