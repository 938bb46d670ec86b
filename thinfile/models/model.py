"""A default risk model that scores and explains DataFrames and can be saved as a self-contained bundle."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, lit, transform, when

from thinfile.errors import InvalidInputError, MissingInputError
from thinfile.functions.numeric import clip, logistic
from thinfile.models import tree_table
from thinfile.models.trees import Ensemble
from thinfile.operators.encoding import BEHAVIOR_ENCODING, Encoding
from thinfile.schemas import TREE_SCHEMA
from thinfile.sources import filesystem as fs
from thinfile.sources.store import Store, read_path

BOOSTING = "boosting"
FOREST = "forest"
SCORECARD = "scorecard"

BUNDLE_MANIFEST = "model.json"
BUNDLE_TREES = "model_trees"

# Arrow batches are coalesced to about this many feature values to amortise the per-leaf setup cost of explaining.
EXPLAIN_BATCH_SIZE = 1 << 21


def _as_matrix(feature_values: pa.Array, num_features: int) -> np.ndarray:
    return feature_values.flatten().to_numpy().reshape(-1, num_features)


def _coalesce_batches(
    batches: Iterator[pa.Array], num_features: int
) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buffer.append(_as_matrix(batch, num_features))
        if sum(matrix.size for matrix in buffer) >= EXPLAIN_BATCH_SIZE:
            matrix, buffer = np.concatenate(buffer), []
            yield matrix
    if buffer:
        yield np.concatenate(buffer)


@dataclass(frozen=True, eq=False)
class RiskModel:
    """A tree ensemble with its feature encoding and metadata (``notes``), such as expert weights or the label source.

    Leaf values sum to the probability of default for a forest, and to its log-odds for any other model.
    """

    name: str
    encoding: Encoding
    ensemble: Ensemble
    notes: Mapping[str, object] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        """The model's features in training order."""
        return self.encoding.columns

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin`` (the sum of the row's leaf values) and the ``probability`` of default, without a shuffle."""
        ensemble = self.ensemble
        num_features = len(self.features)

        @arrow_udf("double")
        def tree_margin(feature_values: pa.Array) -> pa.Array:
            return pa.array(ensemble.output(_as_matrix(feature_values, num_features)))

        # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
        margin = tree_margin.asNondeterministic()(array(*self.encoding.values(df)))
        return self._with_probability(df.withColumn("margin", margin))

    def explain(self, df: DataFrame) -> DataFrame:
        """Add the ``score`` columns plus ``feature_values``, ``contributions`` and ``base_value``.

        The arrays are in ``features`` order. A row's contributions and the base value sum to its margin. Values
        that the model treats as missing are returned as null.
        """
        ensemble = self.ensemble
        num_features = len(self.features)

        @arrow_udf("margin double, contributions array<double>")
        def tree_shapley(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for matrix in _coalesce_batches(batches, num_features):
                contributions = pa.ListArray.from_arrays(
                    np.arange(len(matrix) + 1) * num_features,
                    ensemble.contributions(matrix).ravel(),
                )
                yield pa.StructArray.from_arrays(
                    [pa.array(ensemble.output(matrix)), contributions],
                    ["margin", "contributions"],
                )

        encoded_df = df.withColumn("feature_values", array(*self.encoding.values(df)))
        explained_df = encoded_df.withColumn(
            "_explained", tree_shapley.asNondeterministic()("feature_values")
        )
        output_cols = {
            name: col("_explained")[name] for name in ("margin", "contributions")
        }
        if missing_sentinel := self.encoding.missing:
            output_cols["feature_values"] = transform(
                "feature_values", lambda value: when(value != missing_sentinel, value)
            )
        flattened_df = explained_df.withColumns(
            {**output_cols, "base_value": lit(ensemble.base_value())}
        ).drop("_explained")
        return self._with_probability(flattened_df)

    def _with_probability(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "probability",
            clip("margin", 0.0, 1.0) if self.name == FOREST else logistic("margin"),
        )

    def save(self, bundle: Store) -> None:
        """Save the model to a folder with no existing model. The manifest is written last, as a completion marker."""
        bundle.publish(
            {
                BUNDLE_TREES: tree_table.ensemble_to_table(
                    bundle.spark, self.ensemble, self.features
                )
            }
        )
        manifest = {
            "model_name": self.name,
            "training_columns": self.features,
            "numeric_columns": list(self.encoding.numeric),
            "levels": {
                name: list(levels) for name, levels in self.encoding.levels.items()
            },
            "missing_as": self.encoding.missing,
            "notes": dict(self.notes),
        }
        fs.write_json(bundle.spark, bundle.path(BUNDLE_MANIFEST), manifest)


def load_bundle(spark: SparkSession, folder: str) -> RiskModel:
    """Load a model bundle written by ``RiskModel.save``."""
    bundle = Store(spark, folder)
    if not fs.exists(spark, bundle.path(BUNDLE_MANIFEST)):
        raise MissingInputError(f"There is no complete model bundle in {folder}")
    manifest = fs.read_json(spark, bundle.path(BUNDLE_MANIFEST))
    try:
        name = manifest["model_name"]
        notes = manifest["notes"]
        encoding = Encoding(
            manifest["numeric_columns"],
            manifest["levels"],
            manifest.get("missing_as", 0.0),
        )
    except KeyError as error:
        raise InvalidInputError(
            f"The manifest of the model bundle in {folder} lacks {error}"
        ) from error
    return RiskModel(
        name,
        encoding,
        tree_table.ensemble_from_table(bundle.read(BUNDLE_TREES), encoding.columns),
        notes,
    )


def find_latest_bundle(store: Store, base_name: str) -> str | None:
    """Return the path of the latest complete bundle saved under ``base_name``, or None if there is none."""
    bundles = store.all_numbered(base_name, BUNDLE_MANIFEST)
    return bundles[-1].location if bundles else None


def build_deployed_model(trees_df: DataFrame) -> RiskModel:
    """Build the boosted behaviour model from a standalone tree table."""
    return RiskModel(
        BOOSTING,
        BEHAVIOR_ENCODING,
        tree_table.ensemble_from_table(trees_df, BEHAVIOR_ENCODING.columns),
    )


def load_model(spark: SparkSession, path: str) -> RiskModel:
    """Load a saved bundle, or load a standalone tree table as the deployed model."""
    if fs.is_folder(spark, path) and fs.exists(spark, fs.join(path, BUNDLE_TREES)):
        return load_bundle(spark, path)
    if not fs.exists(spark, path):
        raise MissingInputError(f"There is no model at {path}")
    return build_deployed_model(read_path(spark, path, TREE_SCHEMA))
