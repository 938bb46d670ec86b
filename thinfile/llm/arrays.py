"""Vectorized text operations on flat NumPy arrays, for processing batches of texts with bounded memory per task.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

import itertools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# 2^64 divided by the golden ratio: an odd multiplier that spreads consecutive integers across the hash space.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end]
            for start, end in itertools.pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        rows = Ragged(self.values.copy(), self.offsets)
        for row in rows:
            row.sort()
        is_run_start = run_start_mask(rows.values)
        is_run_start[self.offsets[:-1][self.sizes > 0]] = True
        return rows.where(is_run_start)

    def reduce(self, operation: np.ufunc, fill_value: float = 0) -> np.ndarray:
        """Reduce each row with ``operation``, using ``fill_value`` for empty rows."""
        is_nonempty = self.sizes > 0
        reduced = np.full(len(is_nonempty), fill_value, self.values.dtype)
        reduced[is_nonempty] = operation.reduceat(
            self.values, self.offsets[:-1][is_nonempty]
        )
        return reduced

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def from_binary(array: pa.Array, dtype: type = np.uint8) -> Ragged:
    """Reinterpret the bytes of an Arrow string or binary array as rows of ``dtype``. Nulls become empty rows."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return Ragged(values, (offsets - offsets[0]) // values.itemsize)


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return row_indices, np.arange(len(row_indices)) - np.repeat(
        np.cumsum(sizes) - sizes, sizes
    )


def runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Batch all rows into consecutive slices whose total size, excluding the slice's last row, is below ``limit``."""
    starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // limit))
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(sizes)]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes that separate words."""
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def word_bounds(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start and end offsets of each text's words in ``texts.values``."""
    in_word = np.concatenate([[False], ~whitespace_mask(texts.values), [False]])
    continues_word = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word[1:] ^ continues_word)
    ends = np.flatnonzero(in_word[:-1] ^ continues_word)
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), ends


def word_hashes(texts: pa.Array) -> Ragged:
    """Compute a 64-bit hash of every word in each text, ignoring ASCII case."""
    data = from_binary(pc.ascii_lower(texts))
    starts, ends = word_bounds(data)
    padded = np.concatenate([data.values, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data.values), "<u8", padded, strides=(1,))

    def hash_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = (end - start).view(np.uint64)
        return mix64(
            (uint64_windows[start] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_GAMMA
        )

    hashes = hash_chunk(starts.values, ends)
    long_words = np.flatnonzero(ends - starts.values > 8)
    tail_chunk_counts = (ends[long_words] - starts.values[long_words] - 1) // 8
    word_idx, chunk_idx = ragged_indices(tail_chunk_counts)
    tail_hashes = Ragged.of_sizes(
        hash_chunk(
            starts.values[long_words][word_idx] + 8 * (chunk_idx + 1),
            ends[long_words][word_idx],
        ),
        tail_chunk_counts,
    )
    hashes[long_words] = mix64(hashes[long_words] + tail_hashes.reduce(np.add))
    return Ragged(hashes, starts.offsets)


def code_points(texts: list[str]) -> Ragged:
    """Return the Unicode code points of each text."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return Ragged.of_sizes(points, np.fromiter(map(len, texts), np.int64, len(texts)))


def from_code_points(points: np.ndarray) -> str:
    """Decode an array of code points to a string."""
    return points.tobytes().decode("utf-32-le")


def normalize_texts(texts: list[str], categories: str) -> Ragged:
    """Return the code points of each text, NFKC-normalized, case-folded and padded with a space on each side.

    Characters are kept if their Unicode category starts with one of ``categories``. Each run of other characters
    collapses to a single space.
    """
    points = code_points(
        [f" {unicodedata.normalize('NFKC', text).casefold()} " for text in texts]
    )
    allowed_lookup = np.bincount(points.values) > 0
    allowed_lookup[allowed_lookup] = [
        unicodedata.category(chr(point))[0] in categories
        for point in np.flatnonzero(allowed_lookup)
    ]
    is_allowed = allowed_lookup.take(points.values)
    keep_mask = is_allowed | np.roll(is_allowed, 1)
    keep_mask[points.offsets[:-1]] = True
    return Ragged(np.maximum(points.values * is_allowed, SPACE), points.offsets).where(
        keep_mask
    )
