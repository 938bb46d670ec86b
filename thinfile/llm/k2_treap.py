"""A K^2-treap (K = 2) over a sparse matrix of positive impacts, with top-k column queries for a weighted set of rows.

Based on Brisaboa et al., "K^2-Treaps: Range Top-k Queries in Compact Space" (2014). The matrix is recursively split
into quadrants. Only non-empty cells are stored, each with its maximum impact. The tree is pointerless: cells are
numbered in level order, four bitmap bits per cell mark its non-empty quadrants, and a bit's rank gives the index of
that child. Unlike in the paper, a cell's maximum is not removed from its descendants, because scoring a column
requires all of its impacts.
"""

import numpy as np

from thinfile.llm.arrays import run_start_mask

# Cell 0 is the sentinel for empty cells: its maximum is 0 and it has no children.
_ROOT = 1

# Each search step expands the ranges with the highest bounds, totalling about this many cells. While the pending ranges
# hold more than ``_MAX_PENDING_CELLS`` cells, it expands the narrowest ranges instead to bound the queue size.
_CELLS_PER_STEP = 1 << 14
_MAX_PENDING_CELLS = 1 << 22


def _spread_bits(count: int, height: int) -> np.ndarray:
    """Return ``range(count)`` with bits interleaved with zeros for Morton coding, scaled to a ``height``-bit axis."""
    indices = np.arange(count, dtype=np.int64)
    num_bits = (count - 1).bit_length()
    return sum(
        (
            (indices >> bit & 1) << 2 * (bit + height - num_bits)
            for bit in range(num_bits)
        ),
        np.zeros_like(indices),
    )


class K2Treap:
    """A sparse impact matrix built from one or more distinct (row, column) pairs.

    The shorter axis is scaled to fill the square grid, so its rows or columns split as close to the root as possible.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        row_count = int(rows.max()) + 1
        column_count = int(columns.max()) + 1
        self.height = max(row_count - 1, column_count - 1, 1).bit_length()
        self._row_codes = _spread_bits(row_count, self.height) << 1
        self._column_shift = self.height - (column_count - 1).bit_length()
        morton_codes = (
            self._row_codes[rows] | _spread_bits(column_count, self.height)[columns]
        )
        order = np.argsort(morton_codes)
        morton_codes = morton_codes[order]
        maxima = [impacts[order].astype(np.int32)]
        child_masks = []
        for _ in range(self.height):
            starts = np.flatnonzero(run_start_mask(morton_codes >> 2))
            child_masks.append(
                np.bitwise_or.reduceat(
                    np.uint8(1) << (morton_codes & 3).astype(np.uint8), starts
                )
            )
            maxima.append(np.maximum.reduceat(maxima[-1], starts))
            morton_codes = morton_codes[starts] >> 2
        self.maxima = np.concatenate([np.zeros(1, np.int32), *reversed(maxima)])
        nibbles = np.concatenate([np.zeros(1, np.uint8), *reversed(child_masks)])
        nibbles = np.pad(nibbles, (0, -len(nibbles) % 8))
        self.bitmap = (nibbles[::2] | nibbles[1::2] << 4).view("<u4")
        popcounts = np.bitwise_count(self.bitmap)
        self._first_cell = (
            np.cumsum(popcounts, dtype=np.uint32) - popcounts + np.uint32(_ROOT + 1)
        )

    def _halves(self, cells: np.ndarray, row_halves: np.ndarray) -> np.ndarray:
        """Return the left children of ``cells`` along each query row's path, followed by the right children."""
        word_index = (cells >> 3).astype(np.intp)
        bit_offset = (cells & 7) << 2 | row_halves
        word = self.bitmap.take(word_index)
        shifted_word = word >> bit_offset
        left_child = self._first_cell.take(word_index) + np.bitwise_count(
            word ^ shifted_word << bit_offset
        )
        has_left = shifted_word & 1
        return np.concatenate(
            [left_child * has_left, (left_child + has_left) * (shifted_word >> 1 & 1)]
        )

    def top_columns(
        self, rows: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` columns scoring above 0 (including ties), their scores, and the number of ranges expanded.

        A column's score is the weighted sum of its impacts in ``rows``; ``weights`` must be non-negative. The search is
        best-first branch and bound, descending the paths of all rows together. A column range has one cell on each
        path, and the weighted sum of their maxima is an upper bound on its scores. Ranges with the highest bounds are
        split first, until no remaining range can reach the top-k threshold.
        """
        shifts = 2 * np.arange(self.height - 1, -1, -1)[:, None]
        row_halves = (self._row_codes[rows] >> shifts & 2).astype(np.uint32)
        # A range is encoded as a leading 1 bit followed by the common bit prefix of its columns.
        cells = np.full((1, len(rows)), _ROOT, np.uint32)
        ranges = np.ones(1, np.int64)
        bounds = np.ones(1, np.int64)
        columns = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        threshold = 1
        num_expanded = 0
        while len(ranges):
            batch_size = min(len(ranges), max(1, _CELLS_PER_STEP // len(rows)))
            order = np.argpartition(
                -(ranges if cells.size > _MAX_PENDING_CELLS else bounds), batch_size - 1
            )
            selected = order[:batch_size]
            pending = order[batch_size:]
            num_expanded = num_expanded + batch_size
            child_cells = self._halves(
                cells[selected], row_halves[np.frexp(ranges[selected])[1] - 1]
            )
            child_ranges = np.concatenate(
                [2 * ranges[selected], 2 * ranges[selected] + 1]
            )
            child_bounds = self.maxima.take(child_cells) @ weights

            is_leaf = child_ranges >> self.height > 0
            columns = np.append(columns, child_ranges[is_leaf])
            scores = np.append(scores, child_bounds[is_leaf])
            if len(scores) >= k:
                threshold = max(threshold, np.partition(scores, -k)[-k])
            columns = columns[scores >= threshold]
            scores = scores[scores >= threshold]

            pending = pending[bounds[pending] >= threshold]
            should_enqueue = ~is_leaf & (child_bounds >= threshold)
            cells = np.concatenate([cells[pending], child_cells[should_enqueue]])
            ranges = np.append(ranges[pending], child_ranges[should_enqueue])
            bounds = np.append(bounds[pending], child_bounds[should_enqueue])
        return (
            (columns - (1 << self.height)) >> self._column_shift,
            scores,
            num_expanded,
        )
