"""Vectorised tree traversal and exact Shapley values, computed on executors for one batch of rows at a time.

The Shapley values follow path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018): at a split on a feature outside the
coalition, a row follows both branches, weighted by the fraction of training rows in each.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# Adjacent leaves are explained as a group while their thresholds split the feature space into at most this many cells.
_MAX_CELLS = 2048


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` without NumPy's slower bounds check. The indices must be in range."""
    return values.take(indices, mode="wrap")


class PathCondition(NamedTuple):
    """A path's condition on one feature, ``low <= value < high``, and the fraction of training rows that satisfy it."""

    low: float = -math.inf
    high: float = math.inf
    share: float = 1.0


Leaf = tuple[float, dict[int, PathCondition]]

# Maps each feature index to the lower bounds of the intervals defined by a group of leaves.
Edges = dict[int, set[float]]


class Ensemble(NamedTuple):
    """A tree ensemble stored as flat node arrays. Values below the threshold go left; a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def _renumbered(self, offset: int) -> "Ensemble":
        return self._replace(
            roots=self.roots + offset,
            left=self.left + offset,
            right=self.right + offset,
        )

    @classmethod
    def joined(cls, ensembles: Sequence["Ensemble"]) -> "Ensemble":
        """Concatenate ensembles, preserving tree order."""
        offsets = np.cumsum([0, *(len(ensemble.value) for ensemble in ensembles)])
        return cls(*map(np.concatenate, zip(*map(cls._renumbered, ensembles, offsets))))

    def split(self, num_trees: int) -> tuple["Ensemble", "Ensemble"]:
        """Split the ensemble into its first ``num_trees`` trees and the remainder."""
        offset = np.append(self.roots, len(self.value))[num_trees]
        head = Ensemble(self.roots[:num_trees], *(array[:offset] for array in self[1:]))
        return head, Ensemble(
            self.roots[num_trees:], *(array[offset:] for array in self[1:])
        )._renumbered(-offset)

    def _depth(self, root: int) -> int:
        depth, level = 0, np.array([root])
        while len(split_nodes := level[self.left[level] != level]):
            depth = depth + 1
            level = np.concatenate([self.left[split_nodes], self.right[split_nodes]])
        return depth

    def output(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's raw prediction: the sum of its leaf values across all trees."""
        flat_values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        # Each node has two slots (right, left), so adding the split result to the first slot indexes the next node.
        children = 2 * np.column_stack([self.right, self.left]).ravel()
        feature, threshold, value = (
            np.repeat(array, 2) for array in (self.feature, self.threshold, self.value)
        )
        total = np.zeros(len(rows))
        for root in self.roots:
            slot = 2 * root
            for _ in range(self._depth(root)):
                goes_left = _take_unchecked(
                    flat_values, row_offsets + _take_unchecked(feature, slot)
                ) < _take_unchecked(threshold, slot)
                slot = _take_unchecked(children, slot + goes_left)
            total += _take_unchecked(value, slot)
        return total

    def paths(self) -> Iterator[Leaf]:
        """Yield each leaf's value and its root-to-leaf path conditions, merged per feature."""
        stack = [(root, {}) for root in self.roots]
        while stack:
            node, path = stack.pop()
            left = self.left[node]
            right = self.right[node]
            feature = self.feature[node]
            threshold = self.threshold[node]
            if left == node:
                yield self.value[node], path
                continue
            low, high, share = path.get(feature, PathCondition())
            share_per_row = share / (self.cover[left] + self.cover[right])
            stack.append(
                (
                    left,
                    {
                        **path,
                        feature: PathCondition(
                            low, min(high, threshold), share_per_row * self.cover[left]
                        ),
                    },
                )
            )
            stack.append(
                (
                    right,
                    {
                        **path,
                        feature: PathCondition(
                            max(low, threshold), high, share_per_row * self.cover[right]
                        ),
                    },
                )
            )

    def base_value(self) -> float:
        """Return the SHAP base value: the expected output when no feature is known."""
        return math.fsum(
            value * math.prod(condition.share for condition in path.values())
            for value, path in self.paths()
        )

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's Shapley value per feature. Together with the base value, they sum to the row's output.

        The contribution of a group of adjacent leaves depends only on which cell of their threshold grid a row falls
        in. It is precomputed per cell and looked up, unless there are more cells than rows.
        """
        columns = np.ascontiguousarray(rows.T)
        result = np.zeros_like(columns)
        quadrature_cache = {}
        for leaves, edges in _group_adjacent_leaves(self.paths()):
            if _count_cells(edges) > min(len(rows), _MAX_CELLS):
                for feature, contribution in _sum_shapley_values(
                    leaves, columns, quadrature_cache
                ).items():
                    result[feature] += contribution
            else:
                cell_ids = _cell_indices(edges, columns)
                for feature, contribution in _sum_shapley_values(
                    leaves, _cell_lower_bounds(edges), quadrature_cache
                ).items():
                    result[feature] += _take_unchecked(contribution, cell_ids)
        return result.T


def _count_cells(edges: Edges) -> int:
    return math.prod(map(len, edges.values()))


def _group_adjacent_leaves(
    leaves: Iterable[Leaf],
) -> Iterator[tuple[list[Leaf], Edges]]:
    """Yield groups of adjacent leaves with their edges. Only a single-leaf group can exceed ``_MAX_CELLS`` cells."""
    group, edges = [], {}
    for value, path in leaves:
        if not path:
            continue
        leaf_edges = {
            feature: {-math.inf, condition.low, condition.high} - {math.inf}
            for feature, condition in path.items()
        }
        merged_edges = edges | {
            feature: lower_bounds.union(edges.get(feature, ()))
            for feature, lower_bounds in leaf_edges.items()
        }
        if group and _count_cells(merged_edges) > _MAX_CELLS:
            yield group, edges
            group, merged_edges = [], leaf_edges
        group.append((value, path))
        edges = merged_edges
    if group:
        yield group, edges


def _cell_lower_bounds(edges: Edges) -> dict[int, np.ndarray]:
    """Return each feature's lower bound in every grid cell."""
    return dict(
        zip(
            edges,
            map(
                np.ravel,
                np.meshgrid(*map(sorted, edges.values()), indexing="ij", copy=False),
            ),
        )
    )


def _cell_indices(edges: Edges, columns: np.ndarray) -> np.ndarray:
    """Return each row's cell index, using the same cell order as ``_cell_lower_bounds``."""
    cell_ids = np.zeros(columns.shape[1], np.uint16)
    for feature, lower_bounds in edges.items():
        cell_ids *= len(lower_bounds)
        for low in lower_bounds - {-math.inf}:
            cell_ids += columns[feature] >= low
    return cell_ids.astype(np.intp)


def _sum_shapley_values(
    leaves: Sequence[Leaf],
    samples: Mapping[int, np.ndarray] | np.ndarray,
    quadrature_cache: dict[int, tuple],
) -> dict[int, np.ndarray]:
    """Sum the leaves' Shapley values per feature and sample. ``quadrature_cache`` holds one quadrature rule per depth.

    A leaf's contribution depends only on which of its conditions a sample satisfies. It is precomputed per bitmask
    of satisfied conditions and looked up, unless there are more bitmasks than samples.
    """
    sums = {}
    for value, path in leaves:
        depth = len(path)
        if depth not in quadrature_cache:
            quadrature_cache[depth] = np.polynomial.legendre.leggauss((depth + 1) // 2)
        shares = np.array([condition.share for condition in path.values()])
        bit_positions = np.arange(depth, dtype=np.uint16)[:, None]
        satisfied = np.array(
            [
                (samples[feature] >= condition.low)
                & (samples[feature] < condition.high)
                for feature, condition in path.items()
            ]
        )
        if 2**depth <= min(satisfied.shape[1], 2**16):
            all_patterns = np.arange(2**depth) >> bit_positions & 1
            bitmasks = (satisfied << bit_positions).sum(axis=0, dtype=np.uint16)
            contributions = (
                value
                * _compute_leaf_shapley(all_patterns, shares, *quadrature_cache[depth])
            ).take(bitmasks, axis=1)
        else:
            contributions = value * _compute_leaf_shapley(
                satisfied, shares, *quadrature_cache[depth]
            )
        for feature, contribution in zip(path, contributions):
            sums[feature] = (
                sums[feature] + contribution if feature in sums else contribution
            )
    return sums


def _compute_leaf_shapley(
    satisfied: np.ndarray, shares: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the Shapley values of reaching one leaf, per feature (rows of ``satisfied``) and sample (its columns).

    The probability of reaching the leaf is a product over its features: ``satisfied`` for a known feature, otherwise
    its share. For such a game, the Shapley value of feature i is (satisfied_i - share_i) times the integral over t in
    0..1 of the product of (1 - t) * share_j + t * satisfied_j over the other features (Owen, 1972). Gauss-Legendre
    quadrature evaluates this integral exactly.
    """
    delta = satisfied - shares[:, None]
    integral = np.zeros_like(delta)
    for point, weight in zip(points, weights):
        factors = shares[:, None] + delta * ((point + 1) / 2)
        integral += weight / 2 * factors.prod(axis=0) / factors
    return delta * integral
