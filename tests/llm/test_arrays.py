"""Test the array helpers against pure Python reference implementations."""

import re
import unicodedata

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import words
from thinfile.llm import arrays

TEXTS = st.lists(
    st.none() | st.text("aAbé \n\t\x00日.", max_size=40) | st.text(max_size=10),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = arrays.word_hashes(pa.array(["before the slice", *texts], pa.string())[1:])
    assert hashes.sizes.tolist() == [len(words(text)) for text in texts]
    pairs = set(
        zip((word for text in texts for word in words(text)), hashes.values.tolist())
    )
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


def test_long_words_with_reordered_chunks_do_not_collide():
    a, b = "a" * 8, "b" * 8
    assert (
        len(
            set(
                arrays.word_hashes(
                    pa.array([f"{a}{b} {b}{a} {a}{a}{b} {a}{b}{a} {a} {a}\0"])
                ).values
            )
        )
        == 6
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_normalization_keeps_letters_and_collapses_whitespace(texts):
    texts = arrays.decode_strings(pa.array(texts, pa.string()))
    for text, actual in zip(texts, arrays.normalize_texts(texts, "L"), strict=True):
        letters_and_spaces = "".join(
            c if c.isalpha() else " "
            for c in unicodedata.normalize("NFKC", text).casefold()
        )
        assert arrays.from_code_points(actual) == re.sub(
            " +", " ", f" {letters_and_spaces} "
        )


@given(st.lists(st.lists(st.integers(0, 5), max_size=6), max_size=6))
@settings(deadline=None, database=None)
def test_ragged_distinct_and_reduce(rows):
    ragged = arrays.Ragged.of_sizes(
        np.array([value for row in rows for value in row], int), list(map(len, rows))
    )
    assert [row.tolist() for row in ragged.distinct()] == [
        sorted(set(row)) for row in rows
    ]
    assert ragged.reduce(np.add).tolist() == list(map(sum, rows))


def test_runs_cover_all_rows_including_oversized_ones():
    bounds = [
        (run.start, run.stop) for run in arrays.runs(np.array([4, 4, 4, 50, 0, 1]), 10)
    ]
    assert bounds == [(0, 3), (3, 4), (4, 6)]
    assert not list(arrays.runs(np.array([], int), 10))
