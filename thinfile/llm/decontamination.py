"""Detect benchmark contamination in documents with approximate substring matching.

An item with an edit budget of k is split into k + 1 pieces, so any match contains at least one exact piece. An
Aho-Corasick automaton finds all pieces in a single scan. Each hit is verified with the bit-parallel edit distance of
Myers (1999), first against its section (the piece and its neighbours) and only then against the whole item. The section
filter has no false negatives (Navarro and Baeza-Yates, 1999): some section of j pieces must match with fewer than j
errors.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from thinfile.errors import InvalidInputError
from thinfile.llm.arrays import (
    Ragged,
    code_points,
    ragged_indices,
    normalize_texts,
    from_code_points,
    runs,
    decode_strings,
)
from thinfile.llm.frames import (
    ColumnBatch,
    join_doc_results,
    doc_key,
    map_texts,
    require_positive,
    scratch_tables,
)
from thinfile.operators.joins import fits_broadcast
from thinfile.session import checkpoint

ERROR_RATE = 0.1

# Approximate size of a benchmark block, in characters. Each block requires one scan of the documents.
BLOCK_CHARS = 2_000_000

_KEPT_UNICODE_CATEGORIES = "LMN"
_PIECES_PER_SECTION = 3
_SECTION_CHARS = 32
_HIT_BATCH_SIZE = 1 << 14

# Per-item overhead added to the text length when sizing blocks.
_ITEM_CHARS = 20


def edit_distances(match_masks: Iterable, pattern_length):
    """Yield, for each text position, the minimum edit distance between the pattern and a substring ending there.

    ``match_masks`` has one bitmask per text character, marking the pattern positions it matches. Accepts Python
    integers for a single pattern of any length, or arrays of 64-bit integers to vectorize over many short patterns.
    """
    last_bit = pattern_length - 1
    v_pos = all_bits = (1 << pattern_length) - 1
    v_neg, distance = 0, pattern_length
    for match_mask in match_masks:
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance = distance + (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & all_bits
        v_neg = h_pos << 1 & diag_zero & all_bits
        yield distance


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``."""
    char_masks = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    return min(
        edit_distances(map(char_masks.__getitem__, text), len(pattern)),
        default=len(pattern),
    )


class PieceIndex:
    """Aho-Corasick index over the pieces of normalized benchmark items, with an edit budget for each item."""

    def __init__(self, items: Sequence[str], error_rate: Fraction):
        self.items = items
        self.points = code_points(items)
        self.budgets = [int(len(item.strip()) * error_rate) for item in items]
        postings = defaultdict(list)
        for item_idx, (item, budget) in enumerate(zip(items, self.budgets)):
            bounds = [
                len(item) * piece_idx // (budget + 1) for piece_idx in range(budget + 2)
            ]
            for section in np.array_split(
                np.arange(budget + 1), math.ceil((budget + 1) / _PIECES_PER_SECTION)
            ):
                start = bounds[section[0]]
                end = bounds[section[-1] + 1]
                for piece_idx in section:
                    posting = (
                        item_idx,
                        bounds[piece_idx + 1] - 1,
                        start,
                        min(end - start, _SECTION_CHARS),
                        len(section) - 1,
                    )
                    postings[item[bounds[piece_idx] : bounds[piece_idx + 1]]].append(
                        posting
                    )
        self.uses = Ragged.of_sizes(
            np.concatenate(list(postings.values())), list(map(len, postings.values()))
        )
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self.automaton.add_word(piece, piece_id)
        self.automaton.make_automaton()

    def _hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of exact piece matches as end offsets and their postings (rows of ``uses``)."""
        matches = self.automaton.iter(from_code_points(text))
        while batch := list(itertools.islice(matches, _HIT_BATCH_SIZE)):
            ends, piece_ids = np.array(batch).T
            posting_starts = self.uses.offsets[piece_ids]
            posting_counts = self.uses.offsets[piece_ids + 1] - posting_starts
            for chunk in runs(posting_counts, _HIT_BATCH_SIZE):
                hit_idx, posting_idx = ragged_indices(posting_counts[chunk])
                yield ends[chunk][hit_idx], self.uses.values[
                    posting_starts[chunk][hit_idx] + posting_idx
                ]

    def _likely_starts(self, texts: Ragged) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) index pair to the approximate start offsets of hits that pass the section filter."""
        candidates = defaultdict(set)
        padding = _PIECES_PER_SECTION - 1
        for ends, postings in self._hits(texts.values):
            item_idx, piece_end, section_start, section_length, budget = postings.T
            item_start = ends - piece_end
            section_indices = (self.points.offsets[item_idx] + section_start)[
                :, None
            ] + np.arange(_SECTION_CHARS)
            sections = self.points.values.take(section_indices, mode="clip")
            window_offsets = np.arange(-padding, _SECTION_CHARS + padding)[:, None]
            window = texts.values.take(
                item_start + section_start + window_offsets, mode="clip"
            )
            packed_masks = (
                np.packbits(sections == chars[:, None], bitorder="little")
                for chars in window
            )
            match_masks = (mask.view("<u4").astype(np.int64) for mask in packed_masks)
            in_budget = (
                reduce(np.minimum, edit_distances(match_masks, section_length))
                <= budget
            )
            text_idx = np.searchsorted(texts.offsets, ends[in_budget], "right") - 1
            for *key, start in zip(
                text_idx.tolist(),
                item_idx[in_budget].tolist(),
                item_start[in_budget].tolist(),
            ):
                candidates[tuple(key)].add(start)
        return candidates

    def occurrences(self, texts: Ragged) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, minimum distance) for each item found in a normalized text within budget."""
        for (text_idx, item_idx), starts in self._likely_starts(texts).items():
            pattern, budget = self.items[item_idx], self.budgets[item_idx]
            starts, bounds = (
                np.array(sorted(starts)),
                texts.offsets[text_idx : text_idx + 2],
            )
            clusters = np.split(
                starts, np.flatnonzero(np.diff(starts) > len(pattern)) + 1
            )
            windows = (
                np.clip(
                    [cluster[0] - budget, cluster[-1] + len(pattern) + budget], *bounds
                )
                for cluster in clusters
            )
            distance = min(
                substring_distance(pattern, from_code_points(texts.values[lo:hi]))
                for lo, hi in windows
            )
            if distance <= budget:
                yield text_idx, item_idx, distance


def _build_search_pattern(normalized_text: str, error_rate: Fraction) -> str:
    """Build an item's search pattern. Items with no edit budget are padded with spaces if their script uses them."""
    item = normalized_text.strip()
    if not item or len(item) * error_rate >= 1:
        return item
    prefix, suffix = (
        " " * (char.islower() or char.isdigit()) for char in (item[0], item[-1])
    )
    return prefix + item + suffix


def _search_block(block: Broadcast, docs: pa.RecordBatch) -> ColumnBatch:
    item_ids, index = block.value
    matches = list(
        index.occurrences(
            normalize_texts(decode_strings(docs["text"]), _KEPT_UNICODE_CATEGORIES)
        )
    )
    text_idx, item_idx, distances = np.array(matches, np.int64).reshape(-1, 3).T
    return {
        "doc": docs["doc"].take(text_idx),
        "item_id": [item_ids[i] for i in item_idx],
        "distance": distances,
    }


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc``, ``item_id`` and edit ``distance`` for each ``benchmark`` item found in a document.

    Texts are NFKC-normalized and case-folded, and each run of non-alphanumeric characters is collapsed to one space.
    An item of m normalized characters matches if it is within ``error_rate * m`` edits of a substring of the text.

    Every item containing a letter or digit is searched for, and texts are never truncated. Items too short to allow an
    edit match only on word boundaries, so 'art' does not match 'party', but an item like 'yes' still matches most texts.
    Null texts never match. Duplicate rows in either input count once, ids may be null, and either input may be empty.
    """
    require_positive(block_chars=block_chars)
    if not 0 <= error_rate <= 0.5:
        raise InvalidInputError(
            f"error_rate must lie between 0 and 0.5, not {error_rate}"
        )
    spark = docs.sparkSession
    rate = Fraction(error_rate).limit_denominator(10_000)
    schema = "doc struct<doc_id long, text_hash long>, item_id long, distance int"
    leaks = spark.createDataFrame([], schema).limit(0)
    with scratch_tables(spark) as materialize:
        items = materialize(
            benchmark.select(col("item_id").cast("long"), "text")
            .dropna(subset="text")
            .distinct()
        )
        num_blocks = math.ceil(
            (items.agg(F.sum(length("text") + _ITEM_CHARS)).first()[0] or 0)
            / block_chars
        )
        for block_id in range(num_blocks):
            rows = items.where(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
            ).collect()
            all_patterns = (
                _build_search_pattern(from_code_points(chars), rate)
                for chars in normalize_texts(
                    [row.text for row in rows], _KEPT_UNICODE_CATEGORIES
                )
            )
            if searchable_items := [
                (row.item_id, pattern)
                for row, pattern in zip(rows, all_patterns)
                if pattern
            ]:
                item_ids, patterns = zip(*searchable_items)
                block = spark.sparkContext.broadcast(
                    (item_ids, PieceIndex(patterns, rate))
                )
                leaks = leaks.union(
                    materialize(
                        map_texts(
                            docs.select(doc_key(), "text"),
                            partial(_search_block, block),
                            schema,
                        )
                    )
                )
                block.unpersist()
        return checkpoint(
            leaks.groupBy("doc", "item_id").agg(F.min("distance").alias("distance"))
        )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the closest match's ``item_id`` and ``edit_distance`` to each document.

    ``leaks`` is the output of ``find_leaks``. Ties go to the smallest item id; clean documents have a null match.
    """
    closest = F.min(struct("distance", "item_id")).alias("closest")

    def build_flags(leak_stats: Column) -> Column:
        return struct(
            leak_stats.isNotNull().alias("contaminated"),
            zeroifnull(leak_stats["n_items"]).alias("n_items"),
            leak_stats["closest"]["item_id"].alias("item_id"),
            leak_stats["closest"]["distance"].alias("edit_distance"),
        )

    return join_doc_results(
        docs,
        leaks.groupBy("doc").agg(count("*").alias("n_items"), closest),
        build_flags,
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents that appear in ``leaks``, preserving all columns."""
    leaked_keys = leaks.select(col("doc").alias("leaked"))
    is_leaked = doc_key() == leaked_keys["leaked"]
    return docs.join(
        broadcast(leaked_keys) if fits_broadcast(leaked_keys) else leaked_keys,
        is_leaked,
        "left_anti",
    )
