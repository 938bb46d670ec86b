"""Train class-weighted gradient-boosted trees and random forests with MLlib."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from thinfile.errors import InvalidInputError
from thinfile.functions.draws import SEED
from thinfile.models import tree_table
from thinfile.models.model import BOOSTING, FOREST, RiskModel
from thinfile.models.trees import Ensemble
from thinfile.operators.encoding import Encoding
from thinfile.operators.labels import LABEL, ClassBalance, filter_labelled_rows
from thinfile.session import checkpoint, make_temp_path
from thinfile.sources.filesystem import join

# An iterative fit runs hundreds of jobs on the same data, so each task needs this many rows to amortise scheduling.
ROWS_PER_TASK = 50_000

# MLlib uses equal-frequency bins, so finer binning is needed to isolate missing values in their own bin.
BINS, BINS_WITH_UNKNOWN = 32, 256

# A smaller information gain is floating-point noise in a pure node.
MIN_GAIN = 1e-12


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient-boosted tree settings. Defaulted loans are weighted by the ratio of repaid to defaulted loans.

    MLlib does not regularise leaf values, so ``leaf_rows``, the minimum rows per leaf, guards against overfitting.
    """

    trees: int = 150
    depth: int = 5
    rate: float = 0.1
    leaf_rows: int = 20
    seed: int = SEED

    name: ClassVar[str] = BOOSTING

    def estimator(self, num_features: int) -> Estimator:
        """Build the MLlib estimator, which considers all features at each split."""
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.rate,
            featureSubsetStrategy="all",
            seed=self.seed,
        )

    def row_weight(self, balance: ClassBalance) -> Column:
        """Return the sample weight expression for training rows."""
        return balance.boosting_weight()

    def leaf_scales(self, fitted: Model) -> list[float]:
        """Return per-tree factors that convert leaf values to log-odds. MLlib's margin is half the log-odds."""
        return [2.0 * weight for weight in fitted.treeWeights]


@dataclass(frozen=True)
class ForestConfig:
    """Random forest settings. Probabilities match the observed rates unless ``balanced`` class weights are used.

    The forest is a regression on the 0/1 label, which chooses the same splits as Gini impurity and stores the default
    rate in each leaf. MLlib's classifier would merge leaves that predict the same class and lose their probabilities.
    """

    trees: int = 100
    depth: int = 6
    leaf_rows: int = 1
    balanced: bool = True
    seed: int = SEED

    name: ClassVar[str] = FOREST

    def estimator(self, num_features: int) -> Estimator:
        """Build the MLlib estimator, which considers ``ceil(sqrt(num_features))`` features at each split."""
        subset_size = str(math.ceil(math.sqrt(num_features)))
        return RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.depth,
            featureSubsetStrategy=subset_size,
            seed=self.seed,
        )

    def row_weight(self, balance: ClassBalance) -> Column:
        """Return the sample weight expression for training rows."""
        return balance.balanced_weight() if self.balanced else lit(1.0)

    def leaf_scales(self, fitted: Model) -> list[float]:
        """Return per-tree factors that turn the sum of leaf values into their mean."""
        return [1.0 / self.trees] * self.trees


LearnerConfig = BoostingConfig | ForestConfig

# Typical untuned boosting hyperparameters, used for the models trained on behaviour features.
BEHAVIOR_BOOSTING = BoostingConfig(trees=100, depth=6)


def materialize_for_training(
    df: DataFrame, num_rows: int, key: str = "user_id"
) -> DataFrame:
    """Repartition, sort and checkpoint a DataFrame of ``num_rows`` rows for an iterative fit.

    MLlib seeds its sampling per partition. The partitioning depends only on the data, so the fit is independent of
    input row order and cluster size.
    """
    return checkpoint(
        df.repartition(
            max(2, math.ceil(num_rows / ROWS_PER_TASK)), key
        ).sortWithinPartitions(key)
    )


def with_feature_vector(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Add the ``features`` vector column that MLlib expects."""
    return df.withColumn("features", array_to_vector(array(*encoding.values(df))))


def build_tree_params(encoding: Encoding, learner: LearnerConfig) -> dict[str, object]:
    """Return the MLlib parameters shared by all tree learners. Sample weights are read from the ``weight`` column."""
    return {
        "weightCol": "weight",
        "minInstancesPerNode": learner.leaf_rows,
        "minInfoGain": MIN_GAIN,
        "maxBins": BINS_WITH_UNKNOWN if encoding.missing else BINS,
    }


def fit_estimator(
    labelled: DataFrame,
    encoding: Encoding,
    learner: LearnerConfig,
    key: str = "user_id",
) -> Model:
    """Fit on the labelled rows, one per ``key``, and return the MLlib model. ``labelled`` is read twice."""
    labelled = filter_labelled_rows(labelled)
    balance = ClassBalance.of(labelled)
    if balance.rows == 0:
        raise InvalidInputError("There is no labelled row to train on")
    weight = learner.row_weight(balance) if all(balance) else lit(1.0)
    train_df = with_feature_vector(labelled, encoding).select(
        key, "features", LABEL, weight.alias("weight")
    )
    estimator = learner.estimator(len(encoding.columns)).setParams(
        labelCol=LABEL, **build_tree_params(encoding, learner)
    )
    return estimator.fit(materialize_for_training(train_df, balance.rows, key))


def _extract_tree_table(
    spark: SparkSession, fitted: Model, features: list[str]
) -> DataFrame:
    """Return the fitted trees in the ``model_trees`` schema. PySpark exposes nodes only in a saved model's files."""
    model_path = make_temp_path(spark, "fitted")
    fitted.write().save(model_path)
    node = col("nodeData")
    is_split = node["leftChild"] >= 0
    weight = node["impurityStats"][0]
    node_struct = struct(
        when(is_split, get(lit(features), node["split"]["featureIndex"])).alias(
            "feature"
        ),
        get(node["split"]["leftCategoriesOrThreshold"], 0).alias("threshold"),
        when(is_split, node["leftChild"]).alias("left_child"),
        when(is_split, node["rightChild"]).alias("right_child"),
        when(~is_split, node["prediction"]).alias("leaf_value"),
        # On tiny datasets a tree's bootstrap sample can be empty, which yields a single leaf with zero weight.
        when(weight > 0, weight).otherwise(1.0).alias("cover"),
    )
    sorted_nodes = sort_array(
        collect_list(struct(node["id"], node_struct.alias("node")))
    )["node"]
    nodes_df = spark.read.parquet(join(model_path, "data"))
    return nodes_df.groupBy(col("treeID").alias("tree_id")).agg(
        sorted_nodes.alias("nodes")
    )


def as_ensemble(
    spark: SparkSession, fitted: Model, encoding: Encoding, leaf_scales: Sequence[float]
) -> Ensemble:
    """Convert an MLlib model to an ``Ensemble``, multiplying each tree's leaf values by its scale factor."""
    ensemble = tree_table.ensemble_from_table(
        _extract_tree_table(spark, fitted, encoding.columns), encoding.columns
    )
    node_scales = np.repeat(
        leaf_scales, np.diff(ensemble.roots, append=len(ensemble.value))
    )
    # MLlib splits on value <= threshold; using the next larger double gives the equivalent strict comparison.
    return ensemble._replace(
        value=ensemble.value * node_scales,
        threshold=np.nextafter(ensemble.threshold, np.inf),
    )


def to_risk_model(
    spark: SparkSession,
    fitted: Model,
    encoding: Encoding,
    learner: LearnerConfig,
    notes: Mapping[str, object] | None = None,
) -> RiskModel:
    """Convert an MLlib model to a ``RiskModel`` that gives the same probabilities and can be explained and deployed."""
    ensemble = as_ensemble(spark, fitted, encoding, learner.leaf_scales(fitted))
    return RiskModel(
        learner.name, encoding, ensemble, {"settings": asdict(learner), **(notes or {})}
    )


def fit_model(
    labelled: DataFrame,
    encoding: Encoding,
    learner: LearnerConfig,
    key: str = "user_id",
    **notes: object,
) -> RiskModel:
    """Fit a default risk model on the labelled rows. ``notes`` are saved with the model."""
    fitted = fit_estimator(labelled, encoding, learner, key)
    return to_risk_model(labelled.sparkSession, fitted, encoding, learner, notes)


def staged_log_loss(
    fitted: Model, holdout_df: DataFrame, encoding: Encoding
) -> list[float]:
    """Compute the unweighted log loss on ``holdout_df`` after each boosting iteration, in a single pass."""
    eval_df = with_feature_vector(
        filter_labelled_rows(holdout_df), encoding
    ).withColumn("weight", lit(1.0))
    # MLlib reports twice the log loss.
    return [loss / 2 for loss in fitted.evaluateEachIteration(eval_df)]
