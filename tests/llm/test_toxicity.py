"""Tests for the string kernel against a reference implementation, and the classifier on held-out and obfuscated texts."""

import itertools
import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import collect_by_key, get_executed_plan_nodes, pairwise_auc
from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents
from thinfile.llm import queries, toxicity
from thinfile.llm.arrays import code_points
from thinfile.llm.string_kernel import SubsequenceKernel, fit_svm

# Test sentences are synthetic and built from these words. Misspellings in the tests are deliberate obfuscations.
INSULTS = ["idiot", "stupid", "worthless", "pathetic"]
BENIGN_WORDS = "you are a the this is student idea worthy path studio nice and kind work less ethic with my friend".split()

SMALL_KERNEL = SubsequenceKernel(lengths=(3, 4), max_gaps=2, decay=0.7, window=8)
WINDOWS = ["a cat is", "a cart i", "a c at i", " banana ", "el ñandú", "catalogu"]


@pytest.fixture(scope="module")
def scorer(spark):
    rng = Random(9)
    clean = [rng.choices(BENIGN_WORDS, k=6) for _ in range(400)]
    toxic = [
        rng.sample([*words, insult], 7) for words, insult in zip(clean, INSULTS * 40)
    ]
    rows = [
        (0, " ".join(words), label)
        for label, group in (("0", clean), ("1", toxic))
        for words in group
    ]
    rows += [
        (1, None, "1"),
        (1, "", "1"),
        (1, "idiot", None),
        (1, "idiot", "7"),
        (1, "a wrong label", "1"),
    ]
    return toxicity.fit_toxicity_model(documents(spark, rows, "toxic"))


def reference_kernel(left, right):
    def extract_features(window):
        weights, sum_squares = Counter(), 0
        for indices in itertools.chain(
            *(itertools.combinations(range(len(window)), length) for length in (3, 4))
        ):
            if (gaps := indices[-1] - indices[0] + 1 - len(indices)) <= 2:
                weights["".join(window[n] for n in indices)] += 0.7**gaps
                sum_squares += 0.7 ** (2 * gaps)
        return Counter(
            {key: value / sum_squares**0.5 for key, value in weights.items()}
        )

    left, right = list(map(extract_features, left)), list(map(extract_features, right))
    return np.array(
        [[sum(value * b[key] for key, value in a.items()) for b in right] for a in left]
    )


def test_kernel_matches_reference_implementation():
    assert SMALL_KERNEL.matrix(WINDOWS, WINDOWS) == pytest.approx(
        reference_kernel(WINDOWS, WINDOWS), abs=1e-5
    )


def test_margins_match_reference_svm_over_landmarks():
    signs = np.array([1, -1, 1, -1, -1, 1])
    costs = np.arange(1.0, 7.0)
    landmarks = WINDOWS[:4]
    gram = reference_kernel(landmarks, landmarks)
    cross_kernel = reference_kernel(WINDOWS, landmarks)
    coefficients = np.zeros(4)
    for _ in range(5_000):
        hinge = np.maximum(1 - signs * (cross_kernel @ coefficients - 1), 0)
        coefficients -= 0.02 * (
            gram @ coefficients - cross_kernel.T @ (costs * signs * hinge)
        )
    text = "the cart is a catalogue of ñandú bananas"
    expected = (
        reference_kernel([text[n : n + 8] for n in range(len(text) - 7)], landmarks)
        @ coefficients
        - 1
    )
    model = fit_svm(SMALL_KERNEL, WINDOWS, signs, costs, landmarks)
    assert model.margins(code_points([text]).values) == pytest.approx(
        expected, abs=1e-3
    )


def test_learns_toxic_phrase_made_of_benign_words(spark):
    rng, insult = Random(2), "you are less"
    sentences = [" ".join(rng.choices(BENIGN_WORDS, k=6)) for _ in range(1_500)]
    rows = [(0, text, "0") for text in sentences if insult not in text]
    rows += [
        (0, " ".join(rng.sample([*text.split(), insult], 7)), "1")
        for text in sentences[:100]
    ]
    test_texts = [
        "my friend you are less",
        "you are less kind",
        "you are my friend",
        "less work",
        "are you less kind",
    ]
    model = toxicity.fit_toxicity_model(documents(spark, rows, "toxic"))
    scored_df = toxicity.score_toxicity(
        documents(spark, enumerate(test_texts)), model
    ).orderBy("doc_id")
    assert [row.predicted for row in scored_df.collect()] == [1, 1, 0, 0, 0]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sampling_large_labelled_set_is_bounded_and_avoids_shuffle(spark):
    ids = spark.range(0, 150_000, 1, 3).toDF("doc_id")
    docs = ids.withColumn("text", lit("text"))
    labels = ids.withColumn("toxic", col("doc_id") % 2)
    sample_df = toxicity.sample_labelled_documents(
        docs, labels, toxicity.TrainingConfig(max_documents=100)
    )
    assert 150 < len(sample_df.collect()) <= 200
    assert not any(
        "shuffleRecordsWritten" in metrics
        for _, metrics in get_executed_plan_nodes(sample_df)
    )


def test_flags_obfuscated_insults_but_not_similar_benign_words(spark, scorer):
    toxic = [
        "you IDIOT!",
        "you i d i o t",
        "s.t.u.p.i.d",
        "stuupid",
        "worth-less",
        "pathxetic",
        "woorthlesss",
    ]
    toxic += [
        "id iot",
        "stu pid",
        "i  d  i  o  t",
        "my,idiot",
        "nice work " * 50_000 + "idiot",
    ]
    clean = [
        "the student has an idea",
        "a worthy path",
        "studio work",
        "unseen vocabulary entirely",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, [(None, text) for text in toxic + clean]).withColumn(
        "score", lit("old")
    )
    results = toxicity.score_toxicity(docs, scorer).collect()
    assert [row.predicted for row in results] == [1] * len(toxic) + [0] * len(clean)
    assert all(
        0 <= row.score <= 1 and {row[name] for name in CONFLICTING_COLUMNS} == {"extra"}
        for row in results
    )
    assert {row.score for row in results if not (row.text or "").strip()} == {0}


def test_long_character_runs_score_the_same_as_two_characters(scorer):
    runs, pairs = (
        toxicity.compute_text_margins(scorer, [char * count for char in "ax0é日"])
        for count in (500, 2)
    )
    assert runs["margin"].tolist() == pairs["margin"].tolist()


def test_long_clean_documents_are_not_flagged_with_balanced_training_set(spark):
    rng = Random(4)
    vocabulary = ["".join(rng.choices("bcfgjkmnqvxyzaeiou", k=7)) for _ in range(800)]

    def make_text(num_sentences):
        return " ".join(
            " ".join(rng.choices(vocabulary, k=10)) + "." for _ in range(num_sentences)
        )

    rows = [(0, make_text(30), "0") for _ in range(200)]
    rows += [(0, f"{make_text(30)} {insult}!", "1") for insult in INSULTS * 50]
    model = toxicity.fit_toxicity_model(documents(spark, rows, "toxic"))
    test_texts = [make_text(500) for _ in INSULTS] + [
        f"{make_text(500)} {insult}" for insult in INSULTS
    ]
    scored_df = toxicity.score_toxicity(
        documents(spark, list(enumerate(test_texts))), model
    ).orderBy("doc_id")
    assert [row.predicted for row in scored_df.collect()] == [0] * len(INSULTS) + [
        1
    ] * len(INSULTS)


def test_held_out_auc_and_accuracy(spark, medium):
    results = collect_by_key(queries.toxicity_scores(spark, medium), "doc_id")
    labels = [
        row
        for row in spark.read.parquet(f"{medium}/labels.parquet").collect()
        if results[row.doc_id].held_out
    ]
    assert len(results) == 1_000 and all(
        row.predicted == (row.score >= 0.3) for row in results.values()
    )
    assert (
        pairwise_auc(
            [row.toxic for row in labels], [results[row.doc_id].score for row in labels]
        )
        > 0.95
    )
    assert (
        np.mean([results[row.doc_id].predicted == row.toxic for row in labels]) > 0.95
    )


@pytest.mark.parametrize("rows", [[], [(1, "only clean text", "0")]])
def test_predicts_non_toxic_without_positive_examples(spark, rows):
    train_df = documents(spark, rows, "toxic")
    scored_df = toxicity.score_toxicity(
        train_df,
        toxicity.fit_toxicity_model(train_df, toxicity.TrainingConfig(passes=1)),
    )
    assert [row.predicted for row in scored_df.collect()] == [0] * len(rows)


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_fit_svm_does_not_copy_feature_matrix():
    rng = Random(2)
    num_windows = 12_000
    num_landmarks = 256
    windows = [
        "".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(num_windows)
    ]
    signs = np.resize([1, -1], num_windows)
    costs = np.ones(num_windows)
    peak_bytes = measure_peak_memory(
        fit_svm, SubsequenceKernel(), windows, signs, costs, windows[:num_landmarks]
    )
    assert peak_bytes < 1.5 * 4 * num_windows * num_landmarks


def test_ngram_counts_are_not_copied_on_driver(spark):
    sample_df = spark.range(2).select(
        lit(" ".join(BENIGN_WORDS * 2)).alias("text"),
        col("id").cast("int").alias("toxic"),
    )
    assert measure_peak_memory(
        toxicity._fit_ngram_scorer, sample_df, 12
    ) < 1.75 * 4 * 2 ** (toxicity._RUN_SLOT_BITS + 1)
