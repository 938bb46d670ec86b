"""Continue boosting from a saved model, without its original training data.

MLlib's boosting does not support warm starts. Here each additional tree is an MLlib regression tree, fitted to the
Newton step from the current log-odds (Friedman, Hastie and Tibshirani, "Additive Logistic Regression", 2000).
"""

from dataclasses import asdict, replace
from functools import partial

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from thinfile.errors import InvalidInputError
from thinfile.functions.numeric import logistic
from thinfile.models import training
from thinfile.models.model import BOOSTING, FOREST, RiskModel
from thinfile.models.training import BoostingConfig
from thinfile.models.trees import Ensemble
from thinfile.operators.labels import LABEL, ClassBalance, filter_labelled_rows
from thinfile.session import checkpoint, run_concurrently

# Newton steps converge much faster than the gradient steps of MLlib's boosting, so few trees are needed.
CONTINUED_BOOSTING = BoostingConfig(trees=20, depth=4, rate=0.4)

# Maximum change in log-odds per leaf, before scaling by the learning rate.
MAX_STEP = 4.0

# Key in the model's notes that records how many trees came from the base model.
BASE_TREES_KEY = "foundation_trees"

_MIN_HESSIAN = 1e-9
_TREES_PER_CHECKPOINT = 5


def _newton_targets() -> dict[str, Column]:
    """Return ``step`` and ``weight`` columns such that a leaf's weighted mean step is its gradient over its Hessian.

    Confidently misclassified rows have a near-zero Hessian, so it is floored to keep their step bounded.
    """
    probability = logistic("margin")
    gradient = col(LABEL) - probability
    hessian = greatest(
        probability * (1 - probability), F.abs(gradient) / MAX_STEP, lit(_MIN_HESSIAN)
    )
    return {"step": gradient / hessian, "weight": hessian * col("class_weight")}


def continue_boosting(
    foundation: RiskModel,
    labelled: DataFrame,
    further: BoostingConfig = CONTINUED_BOOSTING,
    balanced: bool = False,
    key: str = "user_id",
    **notes: object,
) -> RiskModel:
    """Return a model with the unchanged trees of ``foundation`` plus new trees fitted on the labelled rows.

    ``further`` configures the new trees. Predicted probabilities approach the label rates in ``labelled``, unless
    ``balanced`` enables class weights. ``labelled`` must have one row per ``key`` and is read twice. ``notes`` are
    saved with the model.
    """
    if foundation.name == FOREST:
        raise InvalidInputError(
            "A forest cannot be continued, because its leaves are not log-odds"
        )
    labelled = filter_labelled_rows(labelled)
    encoding = foundation.encoding
    spark = labelled.sparkSession
    balance = ClassBalance.of(labelled)
    if balance.rows == 0:
        raise InvalidInputError("There is no labelled row to train on")
    class_weight = balance.boosting_weight() if balanced and all(balance) else lit(1.0)
    scored_df = training.with_feature_vector(
        foundation.score(labelled), encoding
    ).withColumn("class_weight", class_weight)
    train_df = scored_df.select(key, "features", LABEL, "class_weight", "margin")
    train_df = training.materialize_for_training(train_df, balance.rows, key)

    # A single-tree forest using all rows and features is a plain decision tree, saved in the other models' format.
    estimator = RandomForestRegressor(
        numTrees=1, bootstrap=False, featureSubsetStrategy="all", maxDepth=further.depth
    )
    estimator.setParams(
        labelCol="step",
        seed=further.seed,
        **training.build_tree_params(encoding, further),
    )
    trees = []
    for tree_idx in range(further.trees):
        if tree_idx and tree_idx % _TREES_PER_CHECKPOINT == 0:
            train_df = checkpoint(train_df)
        trees.append(estimator.fit(train_df.withColumns(_newton_targets())))
        margin = col("margin") + further.rate * col("prediction")
        train_df = (
            trees[-1]
            .transform(train_df)
            .withColumn("margin", margin)
            .drop("prediction")
        )

    to_ensemble = partial(
        training.as_ensemble, spark, encoding=encoding, leaf_scales=[further.rate]
    )
    ensemble = Ensemble.joined(
        [
            foundation.ensemble,
            *run_concurrently(spark, [partial(to_ensemble, tree) for tree in trees]),
        ]
    )
    lineage = {
        BASE_TREES_KEY: len(foundation.ensemble.roots),
        "foundation": foundation.notes,
        "settings": asdict(further),
    }
    return RiskModel(
        BOOSTING, encoding, ensemble, {**foundation.notes, **lineage, **notes}
    )


def split_continued_model(model: RiskModel) -> tuple[RiskModel, RiskModel]:
    """Split a continued model into its base trees and added trees, as two models whose margins sum to the original's."""
    return tuple(
        replace(model, ensemble=part)
        for part in model.ensemble.split(model.notes[BASE_TREES_KEY])
    )
