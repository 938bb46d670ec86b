"""The threshold algorithm of Fagin, Lotem and Naor (2001), for top-k integer inner products within score windows."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_INITIAL_DEPTH = 4
_SENTINEL_SCORE = -(2**63) + 1


class Found(NamedTuple):
    """Search result: the top rows and scores for each window, and the total number of rows scored."""

    best: list[tuple[np.ndarray, np.ndarray]]
    scored: int


class _CandidateRanking:
    """Candidate rows for all windows, by descending score. ``bars`` holds each window's minimum qualifying score."""

    def __init__(self, windows: Sequence[tuple[int, int]], count: int):
        self.lows, self.highs = np.array(windows, np.int64).reshape(-1, 2).T
        self.count, self.bars = count, self.lows
        # The sentinel row sorts last, so a window that is not yet full keeps its lower bound as its cutoff.
        self.rows = np.array([-1])
        self.scores = np.array([_SENTINEL_SCORE])

    def _starts(self) -> np.ndarray:
        return np.searchsorted(-self.scores, -self.highs)

    def add(self, rows: np.ndarray, scores: np.ndarray) -> None:
        rows = np.concatenate([self.rows, rows])
        scores = np.concatenate([self.scores, scores])
        order = np.lexsort((rows, -scores))
        self.rows, self.scores = rows[order], scores[order]
        self.bars = np.maximum(
            self.lows, self.scores.take(self._starts() + self.count - 1, mode="clip")
        )

    def best(self) -> list[tuple[np.ndarray, np.ndarray]]:
        starts = self._starts()
        ends = np.minimum(
            starts + self.count, np.searchsorted(-self.scores[:-1], -self.lows, "right")
        )
        return [
            (self.rows[start:end], self.scores[start:end])
            for start, end in zip(starts, ends)
        ]


class SortedListIndex:
    """An index of int32 vectors that stores, for each dimension, the row indices in ascending order of value."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.int32)
        self.lists = np.argsort(vectors.T, axis=1, kind="stable")
        self._largest = np.abs(vectors).max(axis=0, initial=0).astype(float)

    def search(
        self,
        query: np.ndarray,
        windows: Sequence[tuple[int, int]],
        count: int,
        excluded: np.ndarray,
    ) -> Found:
        """Return the top ``count`` rows for each (min, max) score window, breaking ties by lowest row index.

        Each list is scanned to a doubling depth, in the direction given by the query's sign. A row is scored when first
        seen, unless it is ``excluded``. The threshold, the score of the last values read, is an upper bound for all
        unseen rows. A window is complete once the threshold is strictly below its cutoff, since a tie could still win.
        """
        num_rows = len(self.vectors)
        unseen = ~excluded
        ranking = _CandidateRanking(windows, count)
        query = query.astype(
            np.int32 if np.abs(query) @ self._largest < 2**31 else np.int64
        )
        # A zero query scores every row 0, so scanning any single list is enough.
        dimensions = np.flatnonzero(query) if query.any() else np.zeros(1, int)
        ascending_dims = dimensions[query[dimensions] < 0]
        descending_dims = dimensions[query[dimensions] >= 0]
        dimensions = np.concatenate([ascending_dims, descending_dims])
        is_active = ranking.lows <= ranking.highs
        depth = 0
        num_scored = 0
        while is_active.any() and unseen.any():
            scan_range = slice(depth, min(max(2 * depth, _INITIAL_DEPTH), num_rows))
            scanned = (
                self.lists[ascending_dims, scan_range],
                self.lists[:, ::-1][descending_dims, scan_range],
            )
            was_unseen = unseen.copy()
            unseen[scanned[0]] = unseen[scanned[1]] = False
            rows = np.flatnonzero(was_unseen != unseen)
            scores = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)
            if (is_candidate := scores >= ranking.bars[is_active].min()).any():
                ranking.add(rows[is_candidate], scores[is_candidate])
            last_scanned = np.concatenate([scanned[0][:, -1], scanned[1][:, -1]])
            is_active &= (
                self.vectors[last_scanned, dimensions] @ query[dimensions]
                >= ranking.bars
            )
            depth = scan_range.stop
            num_scored = num_scored + len(rows)
        return Found(ranking.best(), num_scored)
