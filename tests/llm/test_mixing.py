"""Tests for source mixing: word targets, shard sampling, permutations and block contents."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.helpers import assert_same_rows, get_executed_plan_nodes
from tests.llm.texts import EDGE_CASE_TEXTS, documents, words
from thinfile.errors import InvalidInputError
from thinfile.llm import mixing, queries
from thinfile.llm.mixing import MixConfig


def test_excess_over_cap_is_redistributed():
    # Split 1,000 words 5:2:1. The first source is capped at 30, and its excess pushes the second over its cap of 300.
    assert mixing.compute_capped_targets(
        [10, 100, 890, 0], [5, 2, 1, 5], MixConfig()
    ) == [30, 300, 670, 0]
    assert mixing.compute_capped_targets([500, 500], [3, 1], MixConfig()) == [750, 250]
    assert mixing.compute_capped_targets([10, 990], [1, 0], MixConfig()) == [30, 0]
    with pytest.raises(InvalidInputError):
        mixing.compute_capped_targets([1], [-1], MixConfig())


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_permutations_contain_each_index_once(size):
    orders = [
        mixing.permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 99)
    ]
    assert sorted(orders[0]) == sorted(orders[1]) == list(range(size))
    assert (
        size < 1_000
        or np.abs(np.corrcoef([*orders, np.arange(size)]) - np.eye(3)).max() < 0.15
    )


def test_shards_are_full_and_sum_to_quotas():
    quotas = np.array([7_000, 0, 2_990, 13])
    offsets, counts = np.stack(
        [
            mixing.compute_shard_counts(n, quotas, MixConfig(shard_blocks=100))
            for n in range(101)
        ],
        axis=1,
    )
    assert counts.sum(axis=1).tolist() == [100] * 100 + [3]
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert (offsets == np.cumsum(counts, axis=0) - counts).all()
    assert 3 < counts[:100, 0].std() < 10


def test_block_contents_match_reported_word_counts(spark):
    rng = Random(2)
    config = MixConfig(block_words=16, shard_blocks=20)
    sources = rng.choices(["hot", "b", "É", "rare", None], [40, 20, 20, 1, 10], k=200)
    rows = [
        (n, " ".join(f"{n}:{k}" for k in range(rng.randint(0, 60))), source)
        for n, source in enumerate(sources)
    ]
    docs = documents(spark, rows, "source")
    weights = mixing.assign_cyclic_weights(docs, (5, 2, 1))
    assert list(weights.items()) == [
        ("b", 5),
        ("hot", 2),
        ("rare", 1),
        ("É", 5),
        (None, 2),
    ]
    mix = mixing.plan_mix(docs, weights, config)
    report = mixing.count_sampled_words(mix).collect()
    blocks = mixing.build_block_texts(docs, mix).collect()

    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(n, 20) for n in range(len(blocks))
    ]
    assert sum(block.n_words < 16 for block in blocks) <= 3 * len(weights)
    for block in blocks:
        doc_ids = [int(word.split(":")[0]) for word in block.text.split()]
        assert (
            len(doc_ids) == block.n_words <= 16
            and list(dict.fromkeys(doc_ids)) == block.doc_ids
        )
        assert {sources[doc_id] for doc_id in doc_ids} == {block.source}
    word_counts = Counter(word for block in blocks for word in block.text.split())
    repeats = defaultdict(set)
    sampled = Counter()
    for row in report:
        counts = [word_counts[word] for word in rows[row.doc_id][1].split()]
        assert (row.size, row.taken) == (len(counts), sum(counts))
        repeats[row.source].update(counts)
        sampled[row.source] += row.taken
    assert all(abs(sampled[row.source] - row.target) <= 8 for row in report)
    assert all(max(counts) <= min(3, min(counts) + 1) for counts in repeats.values())

    reordered_mix = mixing.plan_mix(
        documents(spark, reversed(rows), "source").repartition(5), weights, config
    )
    assert_same_rows(mixing.count_sampled_words(reordered_mix).collect(), report)


def test_edge_case_and_duplicate_rows_are_all_sampled(spark):
    rows = [
        *((n, text, "s") for n, text in enumerate(EDGE_CASE_TEXTS)),
        *[(50, "a b c", "s")] * 2,
        (None, "d\te", "s"),
    ]
    docs = documents(spark, rows, "source")
    mix = mixing.plan_mix(docs, {"s": 1}, MixConfig(share=2, block_words=4))
    results = mixing.count_sampled_words(mix).select("doc_id", "taken").collect()
    assert_same_rows(
        results, [(doc_id, 2 * len(words(text))) for doc_id, text, _ in rows]
    )
    mixed_words = [
        word
        for block in mixing.build_block_texts(docs, mix).collect()
        for word in words(block.text)
    ]
    assert Counter(mixed_words) == Counter(
        word for _, text, _ in rows * 2 for word in words(text)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_texts_are_shuffled_once_before_slicing(spark, capsys):
    docs = documents(spark, [(1, "a b c", "s"), (2, "d e", "s")], "source")
    mixing.build_block_texts(docs, mixing.plan_mix(docs, {"s": 1})).explain()
    # Expect two shuffles on the document key: one for the texts and one for the spans.
    exchange_pattern = r"Exchange hashpartitioning\((?:cast\()?doc#\d+(?: as .*\))?, \d"
    assert len(re.findall(exchange_pattern, capsys.readouterr().out)) == 2


def test_slots_are_not_broadcast_with_auto_broadcast_enabled(spark):
    spans = mixing.plan_mix(
        documents(spark, [(1, "a b c", "s"), (2, "d e", "s")], "source"), {"s": 1}
    ).spans
    assert spans.collect() and not any(
        "Broadcast" in description for description, _ in get_executed_plan_nodes(spans)
    )


def test_blocks_match_reference_implementation(spark):
    rng = Random(3)
    config = MixConfig(block_words=8, shard_blocks=10, share=2)
    rows = [
        (n, " ".join(f"{n}:{k}" for k in range(rng.randint(1, 30))), rng.choice("ab"))
        for n in range(40)
    ]
    docs = documents(spark, rows, "source")
    mix = mixing.plan_mix(docs, {"a": 3, "b": 1}, config)
    streams = defaultdict(list)
    for document in mix.documents.orderBy("start").collect():
        streams[document.source] += rows[document.doc.doc_id][1].split()
    slots = mix.spans.select("shard", "slot", "source", "block").distinct().collect()
    expected = {
        (shard, slot): streams[source][8 * block : 8 * block + 8]
        for shard, slot, source, block in slots
    }
    assert {
        block[:2]: block.text.split()
        for block in mixing.build_block_texts(docs, mix).collect()
    } == expected


def test_sample_sources_are_within_tolerance_of_targets(spark, medium):
    report = queries.source_mix_word_counts(spark, medium)
    by_source = (
        report.groupBy("source", "source_size", "target").sum("size", "taken").collect()
    )
    assert sum(row.target for row in by_source) == pytest.approx(
        sum(row.source_size for row in by_source)
    )
    assert all(
        size == source_size and abs(sampled - target) <= 64
        for _, source_size, target, size, sampled in by_source
    )


def test_empty_input(spark):
    docs = documents(spark, [], "source")
    mix = mixing.plan_mix(docs, {})
    assert (
        mixing.count_sampled_words(mix).collect()
        == mixing.build_block_texts(docs, mix).collect()
        == []
    )
