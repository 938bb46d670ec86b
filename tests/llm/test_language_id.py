"""Tests for language identification: profile similarity, held-out accuracy and edge cases."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.helpers import collect_by_key
from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents
from thinfile.llm import queries
from thinfile.llm.arrays import GOLDEN_GAMMA, mix64
from thinfile.llm.language_id import (
    HypervectorSpace,
    identify_languages,
    fit_language_profiles,
)

TRAINING_ROWS = [
    (
        1,
        "the weather is nice and the children are playing in the garden with their friends",
        "en",
    ),
    (2, "погода хорошая и дети играют в саду со своими друзьями", "ru"),
    (3, "मौसम अच्छा है और बच्चे बगीचे में खेल रहे हैं", "hi"),
    (3, "मौसम अच्छा है और बच्चे बगीचे में खेल रहे हैं", "hi"),
    (4, "unlabelled words teach nothing", None),
    (None, None, "xx"),
    (5, "12345", "yy"),
]


def test_predictions_match_reference_implementation(spark):
    space = HypervectorSpace()

    def encode_char(char):
        counters = np.uint64(ord(char) * space.dimensions) + np.arange(
            space.dimensions // 64, dtype=np.uint64
        )
        return 1 - 2 * np.unpackbits(
            mix64(counters * GOLDEN_GAMMA + np.uint64(space.seed)).view(np.uint8)
        ).astype(int)

    def encode_text(text):
        trigrams = Counter(f" {text} "[start : start + 3] for start in range(len(text)))
        vectors = {
            gram: math.prod(
                np.roll(encode_char(c), 64 * pos) for pos, c in enumerate(gram)
            )
            for gram in trigrams
        }
        bundle = sum(
            round(count**0.5) * vectors[gram] for gram, count in trigrams.items()
        )
        return bundle / np.linalg.norm(bundle)

    texts = ["the garden is nice", "дети в саду", "the the the дети"]
    train_rows = TRAINING_ROWS[:3]
    profiles = fit_language_profiles(documents(spark, train_rows, "lang"))
    for row in identify_languages(
        documents(spark, enumerate(texts)), profiles
    ).collect():
        cosine, language = max(
            (encode_text(row.text) @ encode_text(train_text), lang)
            for _, train_text, lang in train_rows
        )
        assert (row.lang_pred, row.score) == (language, pytest.approx(cosine))


def test_profiles_approximate_weighted_trigram_similarity():
    rng = np.random.default_rng(0)
    letters = np.indices((8, 8, 8)).reshape(3, -1) + ord("a")
    trigrams = letters[0] | letters[1] << 21 | letters[2] << 42
    weights = rng.integers(1, 4, (6, 512)) * (rng.random((6, 512)) < 0.6)
    profiles = HypervectorSpace(131_072).profiles(
        [(trigrams[row > 0], row[row > 0] ** 2) for row in weights]
    )
    assert profiles @ profiles.T / 131_072 == pytest.approx(
        weights @ weights.T, rel=0.1
    )


def test_held_out_accuracy(spark, medium):
    results = collect_by_key(queries.document_languages(spark, medium), "doc_id")
    labels = dict(
        spark.read.parquet(f"{medium}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    assert all(
        results[n].held_out == (zlib.crc32(str(n).encode()) % 4 == 2)
        and 0 <= results[n].score <= 1
        for n in labels
    )
    assert (
        np.mean(
            [row.lang_pred == labels[n] for n, row in results.items() if row.held_out]
        )
        >= 0.98
    )


def test_handles_non_latin_scripts_long_texts_and_edge_cases(spark):
    profiles = fit_language_profiles(documents(spark, TRAINING_ROWS, "lang"))
    assert profiles.languages == ("en", "hi", "ru")
    cases = {
        "ДЕТИ ИГРАЮТ": "ru",
        "बच्चे खेल": "hi",
        "1 " * 100_000 + "the children": "en",
    }
    cases |= {"12 + 3!": "und", None: "und"}
    docs = documents(
        spark, [(None, text) for text in [*cases, *EDGE_CASE_TEXTS]]
    ).withColumn("score", lit("old"))
    results = identify_languages(docs, profiles).collect()
    assert {row.text: row.lang_pred for row in results if row.text in cases} == cases
    for row in results:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= (row.lang_pred != "und") and all(
            row[name] == "extra" for name in CONFLICTING_COLUMNS
        )


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same text", "b"), (2, "same text", "a")], "lang")
    assert set(
        identify_languages(docs, fit_language_profiles(docs))
        .select("lang_pred", "score")
        .collect()
    ) == {("a", 1.0)}


def test_empty_training_set_and_empty_input(spark):
    empty_df = documents(spark, [], "lang")
    profiles = fit_language_profiles(empty_df)
    assert identify_languages(empty_df, profiles).collect() == []
    assert identify_languages(documents(spark, [(1, "text")]), profiles).first()[
        -2:
    ] == ("und", 0)
