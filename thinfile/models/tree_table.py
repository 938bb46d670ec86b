"""Convert between the ``model_trees`` table schema and the flat arrays used on executors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from thinfile.errors import InvalidInputError, MissingInputError
from thinfile.models.trees import Ensemble
from thinfile.schemas import TREE_SCHEMA

# Every task gets a copy of the model, at 48 bytes per node.
MAX_NODES = 2_000_000


def ensemble_from_table(trees: DataFrame, features: Sequence[str]) -> Ensemble:
    """Load an ``Ensemble`` from a table of trees that split on ``features``, validating its size and structure."""
    exploded_df = trees.select("tree_id", posexplode("nodes").alias("position", "node"))
    nodes = (
        exploded_df.select("tree_id", "position", "node.*")
        .limit(MAX_NODES + 1)
        .toArrow()
    )
    if len(nodes) == 0:
        raise MissingInputError("The model has no trees")
    if len(nodes) > MAX_NODES:
        raise InvalidInputError(f"The model has more than {MAX_NODES:,} nodes")
    if unknown_features := set(nodes["feature"].drop_null().unique().to_pylist()) - set(
        features
    ):
        raise InvalidInputError(
            f"The model splits on unknown features: {', '.join(sorted(unknown_features))}"
        )

    nodes = nodes.sort_by([("tree_id", "ascending"), ("position", "ascending")])
    columns = {
        name: nodes[name].fill_null(0).to_numpy()
        for name in nodes.column_names
        if name != "feature"
    }
    node_ids = np.arange(len(nodes))
    root_ids = node_ids - columns["position"]
    is_leaf = nodes["feature"].is_null().to_numpy()
    ensemble = Ensemble(
        roots=node_ids[columns["position"] == 0],
        feature=pc.index_in(nodes["feature"], pa.array(features))
        .fill_null(0)
        .to_numpy()
        .astype(np.intp),
        threshold=columns["threshold"],
        left=np.where(is_leaf, node_ids, root_ids + columns["left_child"]),
        right=np.where(is_leaf, node_ids, root_ids + columns["right_child"]),
        value=columns["leaf_value"],
        cover=columns["cover"],
    )
    referenced_ids = np.concatenate(
        [ensemble.roots, ensemble.left[~is_leaf], ensemble.right[~is_leaf]]
    )
    if (
        not np.array_equal(np.sort(referenced_ids), node_ids)
        or not (ensemble.cover > 0).all()
    ):
        raise InvalidInputError(
            "Every node of the model needs a positive cover, and one parent unless it is a root"
        )
    return ensemble


def ensemble_to_table(
    spark: SparkSession, ensemble: Ensemble, features: Sequence[str]
) -> DataFrame:
    """Convert an ``Ensemble`` to a tree table. This is the inverse of ``ensemble_from_table``."""
    node_ids = np.arange(len(ensemble.value))
    tree_offsets = np.append(ensemble.roots, len(node_ids))
    root_ids = np.repeat(ensemble.roots, np.diff(tree_offsets))
    is_leaf = ensemble.left == node_ids
    fields = {
        "feature": pa.array(
            np.array(features)[ensemble.feature], pa.string(), mask=is_leaf
        ),
        "threshold": pa.array(ensemble.threshold, mask=is_leaf),
        "left_child": pa.array(ensemble.left - root_ids, pa.int32(), mask=is_leaf),
        "right_child": pa.array(ensemble.right - root_ids, pa.int32(), mask=is_leaf),
        "leaf_value": pa.array(ensemble.value, mask=~is_leaf),
        "cover": pa.array(ensemble.cover),
    }
    nodes = pa.ListArray.from_arrays(
        tree_offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
    return spark.createDataFrame(
        pa.table({"tree_id": np.arange(len(nodes)), "nodes": nodes}), TREE_SCHEMA
    )
