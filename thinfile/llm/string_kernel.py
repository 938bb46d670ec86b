"""A support vector machine (SVM) over text windows, using the Nystroem approximation of a subsequence string kernel.

The kernel is from Lodhi et al., "Text Classification using String Kernels" (2002): two strings are similar if they
share subsequences, and a subsequence's weight decays with every character it skips. Spaces are treated as ordinary
characters, so subsequences can span word boundaries as well as gaps inside words.
"""

import itertools
import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np

from thinfile.llm.arrays import GOLDEN_GAMMA, code_points, ragged_indices, mix64

# Weights are summed in fixed point with this unit, so a window's margin does not depend on the surrounding text.
_WEIGHT_UNIT = 2.0**-20

_HASH_MULTIPLIER = np.uint32(GOLDEN_GAMMA >> 32)
_WINDOW_BATCH_SIZE = 48
_POINT_BATCH_SIZE = 960
_MAX_NEWTON_STEPS = 30

# Each call returns a new iterator over all training points, in batches of rows.
PointBatches = Callable[[], Iterator[np.ndarray]]


@dataclass(frozen=True)
class SubsequenceKernel:
    """Compares strings of ``window`` characters by their subsequences of the given ``lengths``.

    A subsequence may skip up to ``max_gaps`` characters, each multiplying its weight by ``decay``. A string with no
    repeated subsequence has unit norm. Subsequences are hashed into ``2 ** slot_bits`` slots, few enough to fit in the
    CPU cache.
    """

    lengths: tuple[int, ...] = (4, 7)
    max_gaps: int = 1
    decay: float = 0.95
    window: int = 12
    slot_bits: int = 18

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """The allowed subsequence patterns, as offsets from the first character."""
        spans = ((length, range(1, length + self.max_gaps)) for length in self.lengths)
        return [
            (0, *rest)
            for length, span in spans
            for rest in itertools.combinations(span, length - 1)
        ]

    def slots(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """For each shape, yield the hash slot at every start position along the last axis, and the shape's weight."""
        decays = [self.decay ** (shape[-1] + 1 - len(shape)) for shape in self.shapes]
        norm = math.sqrt(
            sum(
                decay**2 * (self.window - shape[-1])
                for shape, decay in zip(self.shapes, decays)
            )
        )
        char_hashes = mix64(chars * GOLDEN_GAMMA).astype(np.uint32)
        hashes = {(0,): char_hashes * _HASH_MULTIPLIER}
        for shape, decay in zip(self.shapes, decays):
            for prefix in (shape[:length] for length in range(2, len(shape) + 1)):
                if prefix not in hashes:
                    parent_hashes = hashes[prefix[:-1]][..., : prefix[-2] - prefix[-1]]
                    hashes[prefix] = (
                        parent_hashes ^ char_hashes[..., prefix[-1] :]
                    ) * _HASH_MULTIPLIER
            yield (hashes[shape] >> (32 - self.slot_bits)).astype(np.intp), decay / norm

    def features(self, windows: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix of hash slots with one row per window, and the weight of each column."""
        by_shape = list(
            self.slots(code_points(windows).values.reshape(-1, self.window))
        )
        weights = np.concatenate(
            [np.full(slots.shape[1], weight) for slots, weight in by_shape]
        )
        return np.concatenate([slots for slots, _ in by_shape], axis=1), weights

    def matrix(self, windows: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between windows and landmarks by matching their hash slots."""
        landmark_slots, weights = self.features(landmarks)
        landmark_idx, landmark_col = np.divmod(
            np.argsort(landmark_slots, axis=None), len(weights)
        )
        slot_counts = np.bincount(
            landmark_slots.ravel(), minlength=1 << self.slot_bits
        ).astype(np.int32)
        slot_starts = np.cumsum(slot_counts, dtype=np.int32) - slot_counts
        matrix = np.empty((len(windows), len(landmarks)), np.float32)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            slots = self.features(windows[batch])[0].ravel()
            flat_idx, offset = ragged_indices(slot_counts[slots])
            (window_idx, window_col), match = (
                np.divmod(flat_idx, len(weights)),
                slot_starts[slots][flat_idx] + offset,
            )
            products = weights[window_col] * weights[landmark_col[match]]
            matrix[batch].flat = np.bincount(
                window_idx * len(landmarks) + landmark_idx[match],
                products,
                matrix[batch].size,
            )
        return matrix


@dataclass(frozen=True)
class WindowScorer:
    """A linear model with one weight per hash slot. A fitted SVM reduces to this, so scoring needs no landmarks."""

    kernel: SubsequenceKernel
    table: np.ndarray
    bias: float = 0.0

    def margins(self, chars: np.ndarray) -> np.ndarray:
        """Return the decision value of every sliding window of a text, as a rolling sum of subsequence weights."""
        window_size = self.kernel.window
        deltas = np.zeros(len(chars) + self.kernel.window, np.int32)
        for slots, weight in self.kernel.slots(chars):
            values = (
                self.table.take(slots) * np.float32(weight / _WEIGHT_UNIT)
            ).astype(np.int32)
            deltas[len(chars) - len(values) : len(chars)] += values
            deltas[window_size : window_size + len(values)] -= values
        return (
            self.bias + np.cumsum(deltas)[window_size - 1 : len(chars)] * _WEIGHT_UNIT
        )


class CenterNgramScorer(WindowScorer):
    """Scores a window by the largest weight among the subsequences at its centre."""

    def margins(self, chars: np.ndarray) -> np.ndarray:
        """Return the largest centred subsequence weight for every window of a text."""
        num_windows = len(chars) - self.kernel.window + 1
        center_slots = (
            slots[(len(slots) - num_windows) // 2 :][:num_windows]
            for slots, _ in self.kernel.slots(chars)
        )
        return np.maximum.reduce([self.table.take(slots) for slots in center_slots])


@contextmanager
def _spill_to_disk(lots: Iterable[np.ndarray]) -> Iterator[PointBatches]:
    """Spill batches to a temporary file and yield a reader, so that only one batch is in memory at a time."""
    with tempfile.TemporaryFile() as file:
        for batch in lots:
            np.save(file, batch)
        end = file.tell()

        def read_batches() -> Iterator[np.ndarray]:
            file.seek(0)
            while file.tell() < end:
                yield np.load(file)

        yield read_batches


def _select_points(
    read_batches: PointBatches, num_features: int, mask: np.ndarray
) -> np.ndarray:
    selected = np.empty((mask.sum(), num_features), np.float32)
    read_offset = 0
    write_offset = 0
    for batch in read_batches():
        rows = batch[mask[read_offset : read_offset + len(batch)]]
        selected[write_offset : write_offset + len(rows)] = rows
        read_offset = read_offset + len(batch)
        write_offset = write_offset + len(rows)
    return selected


def _build_normal_equations(
    rows: np.ndarray, targets: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return both sides of the weighted least-squares normal equations. Modifies ``rows`` in place."""
    sqrt_costs = np.sqrt(costs)
    rows *= sqrt_costs[:, None]
    return rows.T @ rows, rows.T @ (sqrt_costs * targets)


def _fit_linear_svm(
    read_batches: PointBatches,
    num_features: int,
    signs: np.ndarray,
    costs: np.ndarray,
    bias: float,
) -> np.ndarray:
    """Minimise ``|w|^2 + sum(cost * hinge^2)`` by Newton's method with a line search (Keerthi and DeCoste, 2005)."""

    def select_best(
        candidates: Sequence[np.ndarray],
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return (objective, weights, margins) for the candidate with the lowest objective, in one pass over the data."""
        outputs = (
            np.array([batch @ w for w in candidates]) for batch in read_batches()
        )
        margins = signs * (
            np.hstack([np.empty((len(candidates), 0), np.float32), *outputs]) + bias
        )
        objectives = [
            w @ w + costs @ np.maximum(1 - w_margins, 0) ** 2
            for w, w_margins in zip(candidates, margins)
        ]
        return min(zip(objectives, candidates, margins), key=lambda result: result[0])

    objective, w, margins = select_best([np.zeros(num_features, np.float32)])
    for _ in range(_MAX_NEWTON_STEPS):
        is_active = margins < 1
        gram, rhs = _build_normal_equations(
            _select_points(read_batches, num_features, is_active),
            signs[is_active] - bias,
            costs[is_active],
        )
        newton_w = np.linalg.solve(np.eye(num_features) + gram, rhs)
        best_step = select_best(
            [
                w + 0.5**halvings * (newton_w.astype(np.float32) - w)
                for halvings in range(6)
            ]
        )
        if best_step[0] > (1 - 1e-4) * objective:
            break
        objective, w, margins = best_step
    return w


def _compute_whitening_matrix(
    kernel: SubsequenceKernel, landmarks: Sequence[str]
) -> np.ndarray:
    """Return the matrix that maps a window's kernel values against the landmarks into the space they span."""
    eigvals, eigvecs = np.linalg.eigh(
        kernel.matrix(landmarks, landmarks).astype(np.float64)
    )
    return (eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])).astype(
        np.float32
    )


def fit_svm(
    kernel: SubsequenceKernel,
    windows: Sequence[str],
    signs: np.ndarray,
    costs: np.ndarray,
    landmarks: Sequence[str],
) -> WindowScorer:
    """Fit an SVM on windows labelled 1 or -1 by ``signs``, in the feature space spanned by the landmarks.

    The bias is fixed at -1, so a window that resembles no landmark lies on the negative margin.
    """
    whitening = _compute_whitening_matrix(kernel, landmarks)
    batches = (
        windows[start : start + _POINT_BATCH_SIZE]
        for start in range(0, len(windows), _POINT_BATCH_SIZE)
    )
    with _spill_to_disk(
        kernel.matrix(batch, landmarks) @ whitening for batch in batches
    ) as read_batches:
        w = _fit_linear_svm(
            read_batches,
            whitening.shape[1],
            signs.astype(np.float32),
            costs.astype(np.float32),
            bias=-1.0,
        )
    coefficients = whitening @ w
    slots, weights = kernel.features(landmarks)
    slot_weights = np.bincount(
        slots.ravel(), np.outer(coefficients, weights).ravel(), 1 << kernel.slot_bits
    )
    return WindowScorer(kernel, slot_weights.astype(np.float32), bias=-1.0)
