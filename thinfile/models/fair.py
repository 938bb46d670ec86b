"""A fairness-constrained scorecard that predicts default while limiting score gaps between protected groups.

Dropping a protected feature is not enough, because other features can act as proxies. The fit therefore penalises the
gap in mean log-odds between each group and all other rows (after Zafar et al., "Fairness Constraints", 2017), raising
the penalty weight until all gaps are within tolerance. Groups are needed only for training, never for scoring.

Features are quantile-binned and rank-transformed on the training data, so outliers cannot mask or create a gap. The
result is one small tree per feature, and is scored, explained, saved and audited like any other model.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    transform,
    zip_with,
)

from thinfile.errors import InvalidInputError
from thinfile.models.model import SCORECARD, RiskModel
from thinfile.models.training import materialize_for_training
from thinfile.models.trees import Ensemble
from thinfile.operators.audits import bin_of, explode_group_memberships
from thinfile.operators.encoding import Encoding
from thinfile.operators.labels import LABEL, filter_labelled_rows
from thinfile.operators.ranking import exact_quantiles
from thinfile.session import checkpoint, collect_bounded

# MLlib returns infinite log-odds when all labels belong to one class.
_MAX_LOG_ODDS = 20.0

# Initial weight of the squared-gap penalty relative to the mean log loss, and its multiplier while a gap is too large.
_FIRST_PRICE, _PRICE_STEP = 1.0, 4.0


@dataclass(frozen=True)
class MitigationConfig:
    """Bias mitigation settings: the maximum mean log-odds gap between a group and all other rows, and the L2 penalty.

    A group with less than ``least_share`` of the training rows is too small to measure its gap.
    """

    max_gap: float = 0.1
    ridge: float = 0.01
    least_share: float = 0.02
    bins: int = 32

    def __post_init__(self) -> None:
        if (
            min(self.max_gap, self.ridge) < 1e-4
            or not 0.001 <= self.least_share < 1
            or not 2 <= self.bins <= 1_000
        ):
            raise InvalidInputError(f"A setting is out of range: {self}")


class FeatureBins(NamedTuple):
    """A feature's bins: the upper edge of every bin except the last, and the training row count per bin."""

    edges: np.ndarray
    rows: np.ndarray

    @property
    def ranks(self) -> np.ndarray:
        """The midrank of each bin, standardised to zero mean and approximately unit variance."""
        return (
            (np.cumsum(self.rows) - self.rows / 2) / self.rows.sum() - 0.5
        ) * math.sqrt(12)

    def tree(self, feature_index: int, bin_values: np.ndarray) -> Ensemble:
        """Build a balanced tree that maps each bin to its value."""
        bin_ranges, nodes = [(0, len(self.rows))], []
        for node_id, (start, end) in enumerate(bin_ranges):
            middle = (start + end) // 2
            cover = float(self.rows[start:end].sum())
            if middle == start:
                nodes.append(
                    (feature_index, 0.0, node_id, node_id, bin_values[start], cover)
                )
                continue
            threshold = np.nextafter(self.edges[middle - 1], np.inf)
            nodes.append(
                (
                    feature_index,
                    threshold,
                    len(bin_ranges),
                    len(bin_ranges) + 1,
                    0.0,
                    cover,
                )
            )
            bin_ranges += [(start, middle), (middle, end)]
        return Ensemble(np.zeros(1, int), *map(np.array, zip(*nodes)))


def _nested_array_literal(rows: Sequence[Sequence[float]]) -> Column:
    """Build a nested array literal as a single SQL expression, avoiding one JVM call per element."""
    arrays = (", ".join(f"{float(value)!r}D" for value in row) for row in rows)
    return expr(f"array({', '.join(f'array({values})' for values in arrays)})").cast(
        "array<array<double>>"
    )


def _bin_indices(edges: Sequence[Sequence[float]]) -> Column:
    return zip_with("values", _nested_array_literal(edges), bin_of)


def _fit_bins(
    train_df: DataFrame, num_features: int, num_bins: int
) -> list[FeatureBins]:
    quantiles_df = exact_quantiles(
        train_df.select(posexplode("values").alias("feature", "at")),
        "feature",
        "at",
        num_bins,
    )
    quantile_rows = sorted(
        collect_bounded(quantiles_df, num_features * num_bins, "bin edges")
    )
    edges = [
        [row.at for row in quantile_rows if row.feature == feature]
        for feature in range(num_features)
    ]
    binned_df = train_df.select(posexplode(_bin_indices(edges)).alias("feature", "bin"))
    count_rows = sorted(
        collect_bounded(
            binned_df.groupBy("feature", "bin").count(), num_features * num_bins, "bins"
        )
    )
    bin_counts = [
        [row["count"] for row in count_rows if row.feature == feature]
        for feature in range(num_features)
    ]
    # Drop a trailing edge that equals the maximum value, since the bin above it would be empty.
    return [
        FeatureBins(np.array(feature_edges[: len(counts) - 1]), np.array(counts))
        for feature_edges, counts in zip(edges, bin_counts)
    ]


def _compute_group_rank_gaps(
    ranked_df: DataFrame,
    protected: Sequence[str],
    num_rows: int,
    num_features: int,
    min_share: float,
) -> np.ndarray:
    """Return, per sufficiently large group and feature, the group's mean rank minus that of all other rows."""
    if not protected:
        return np.zeros((0, num_features))
    means = array(
        *(avg(col("ranks")[feature]) for feature in range(num_features))
    ).alias("means")
    memberships_df = ranked_df.select("ranks", explode_group_memberships(protected))
    groups_df = memberships_df.groupBy("attribute", "group_name").agg(
        (count("*") / num_rows).alias("share"), means
    )
    eligible_df = groups_df.where(col("share").between(min_share, 1 - min_share))
    group_rows = sorted(
        collect_bounded(eligible_df, math.ceil(len(protected) / min_share), "groups")
    )
    # Ranks have zero mean overall, so the mean outside a group follows from the group's mean and share.
    return np.reshape(
        [np.divide(group.means, 1 - group.share) for group in group_rows],
        (-1, num_features),
    )


def _fit_penalized_logistic(
    ranked_df: DataFrame, penalty: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the coefficients w and the intercept that minimise the mean log loss plus ``w @ penalty @ w / 2``.

    A change of basis on the ranks reduces this penalty to the standard L2 regularisation that MLlib supports.
    """

    def project(basis_vector: Column) -> Column:
        return aggregate(
            zip_with(basis_vector, "ranks", lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    basis = np.linalg.inv(np.linalg.cholesky(penalty))
    projected_df = ranked_df.select(
        LABEL,
        array_to_vector(transform(_nested_array_literal(basis), project)).alias(
            "features"
        ),
    )
    fitted = LogisticRegression(
        labelCol=LABEL, family="binomial", regParam=1.0, standardization=False
    ).fit(projected_df)
    return basis.T @ fitted.coefficients.toArray(), np.clip(
        fitted.intercept, -_MAX_LOG_ODDS, _MAX_LOG_ODDS
    )


def fit_scorecard(
    labelled: DataFrame,
    encoding: Encoding,
    protected: Sequence[str] = (),
    settings: MitigationConfig = MitigationConfig(),
    key: str = "user_id",
    **notes: object,
) -> RiskModel:
    """Fit a logistic scorecard on the labelled rows, one per ``key``. Its mean probability equals their default rate.

    Each distinct value of a ``protected`` column, including null, defines a group. ``notes`` are saved with the model.
    """
    values = array(*encoding.values(labelled)).alias("values")
    num_features = len(encoding.columns)
    examples_df = checkpoint(
        filter_labelled_rows(labelled).select(key, LABEL, *protected, values)
    )
    if not (num_rows := examples_df.count()):
        raise InvalidInputError("There is no labelled row to train on")
    feature_bins = _fit_bins(examples_df, num_features, settings.bins)
    bin_indices = _bin_indices([bins.edges for bins in feature_bins])
    ranked_df = examples_df.withColumn(
        "ranks",
        zip_with(
            _nested_array_literal([bins.ranks for bins in feature_bins]),
            bin_indices,
            get,
        ),
    )

    gaps = _compute_group_rank_gaps(
        ranked_df, protected, num_rows, num_features, settings.least_share
    )
    train_df = ranked_df.select(key, LABEL, "ranks")
    train_df = materialize_for_training(train_df, num_rows, key)
    penalty_weight = _FIRST_PRICE
    while True:
        coefficients, intercept = _fit_penalized_logistic(
            train_df,
            settings.ridge * np.eye(num_features) + penalty_weight * gaps.T @ gaps,
        )
        if np.abs(gaps @ coefficients).max(initial=0) <= settings.max_gap:
            break
        penalty_weight *= _PRICE_STEP
    trees = [
        bins.tree(
            feature, intercept / num_features + coefficients[feature] * bins.ranks
        )
        for feature, bins in enumerate(feature_bins)
    ]
    metadata = {
        "settings": asdict(settings),
        "protected": list(protected),
        "gap_price": penalty_weight,
        **notes,
    }
    return RiskModel(SCORECARD, encoding, Ensemble.joined(trees), metadata)
