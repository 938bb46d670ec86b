"""Test benchmark matching against a brute-force substring edit distance over all item and text pairs."""

from fractions import Fraction
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_by_key
from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents
from thinfile.llm import decontamination, queries
from thinfile.llm.arrays import code_points
from thinfile.llm.decontamination import PieceIndex, substring_distance
from thinfile.operators import joins

BENCHMARK_ITEM = "What is the capital of the invented land"


def reference_substring_distance(pattern, text):
    row = np.zeros(len(text) + 1, int)
    text_chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    for char in pattern:
        row = np.concatenate(
            [[row[0] + 1], np.minimum(row[1:] + 1, row[:-1] + (text_chars != char))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


@given(
    st.text("abc", min_size=1, max_size=150), st.text("abc", min_size=1, max_size=200)
)
@settings(deadline=None, database=None)
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_substring_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    "rate", [Fraction(0), Fraction(1, 50), Fraction(1, 10), Fraction(1, 4)]
)
def test_finds_all_occurrences_within_max_edit_distance(rate):
    rng = Random(11)

    def make_random_text(length):
        return "".join(rng.choices("abcé", k=length))

    def apply_random_edits(item):
        for _ in range(rng.randint(0, int(1.8 * rate * len(item)) + 1)):
            pos = rng.randrange(len(item))
            item = (
                item[:pos]
                + make_random_text(rng.randint(0, 1))
                + item[pos + rng.randint(0, 1) :]
            )
        return item

    items = [
        make_random_text(length) for length in (9, 20, 29, 30, 41, 64, 65, 130)
    ] + ["ab" * 20]
    padding = [
        make_random_text(rng.choice([0, 30])) for _ in range(len(items) * 20 + 1)
    ]
    texts = [
        f" {prefix}{apply_random_edits(item)}{suffix} "
        for prefix, item, suffix in zip(padding, items * 20, padding[1:])
    ]
    distances = [
        (t, i, reference_substring_distance(item, text))
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    expected = [
        (t, i, distance)
        for t, i, distance in distances
        if distance <= rate * len(items[i])
    ]
    assert sorted(PieceIndex(items, rate).occurrences(code_points(texts))) == expected


@pytest.mark.parametrize(
    ("block_chars", "broadcast_rows"), [(100, 1), (10_000, 100_000)]
)
def test_flags_and_drops_contaminated_documents(
    spark, monkeypatch, block_chars, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    items = [
        *[(7, BENCHMARK_ITEM)] * 2,
        (3, BENCHMARK_ITEM.upper() + "?"),
        (None, "an item that has no id at all"),
        (8, None),
        (9, "a"),
    ]
    # Synthetic corruptions of the item. It has 40 characters, so the maximum edit distance is 4.
    cases = {
        "filler " * 30_000
        + "WHAT!! is,\nthe capital of the invented land.": (True, 2, 3, 0),
        "Wht is the capitol of thee invented lamd": (True, 2, 3, 4),
        "Wht is the capitol of thee inwented lamd": (False, 0, None, None),
        "See an item that has no id at all": (True, 1, None, 0),
        **dict.fromkeys(EDGE_CASE_TEXTS, (False, 0, None, None)),
        "a": (True, 1, 9, 0),
    }
    docs = documents(
        spark, [*enumerate(cases), *enumerate(cases), *((None, text) for text in cases)]
    )
    benchmark_df = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    leaks_df = decontamination.find_leaks(docs, benchmark_df, block_chars=block_chars)
    flagged_rows = decontamination.flag_contaminated(docs, leaks_df).collect()
    assert len(flagged_rows) == 3 * len(cases)
    assert all(
        row[-4:] == cases[row.text]
        and {row[name] for name in CONFLICTING_COLUMNS} == {"extra"}
        for row in flagged_rows
    )
    clean_df = decontamination.drop_contaminated(docs, leaks_df)
    assert clean_df.columns == docs.columns and clean_df.count() == 3 * (len(cases) - 4)


def test_finds_short_items_in_any_script(spark):
    items = ["Who wrote Hamlet?", "中国的首都是哪里？", "art", "2+2", "?!"]
    texts = [
        "Quiz: who wrote Hamlett",
        "请问中国的首都是哪里呢",
        "Modern ART.",
        "what is 2 + 2",
        "a party of 12+25?!",
    ]
    benchmark_df = documents(spark, enumerate(items)).withColumnRenamed(
        "doc_id", "item_id"
    )
    leaks_df = decontamination.find_leaks(
        documents(spark, enumerate(texts)), benchmark_df
    )
    assert sorted(leaks_df.select("doc.doc_id", "item_id").collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_sample_documents_match_substring_search(spark, medium):
    items = [
        item.casefold()
        for item in pq.read_table(f"{medium}/benchmark.parquet")["text"].to_pylist()
    ]
    result = collect_by_key(queries.contaminated_documents(spark, medium), "doc_id")
    for doc in pq.read_table(f"{medium}/documents.parquet").to_pylist():
        assert result[doc["doc_id"]].contaminated == any(
            item in doc["text"].casefold() for item in items
        )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, BENCHMARK_ITEM)]), ([(1, BENCHMARK_ITEM)], [])]
)
def test_handles_empty_inputs(spark, rows, items):
    docs = documents(spark, rows)
    benchmark_df = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    flagged_df = decontamination.flag_contaminated(
        docs, decontamination.find_leaks(docs, benchmark_df)
    )
    assert [row.contaminated for row in flagged_df.collect()] == [False] * len(rows)
