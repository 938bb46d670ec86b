"""Tests comparing MinHash near-duplicate groups with brute-force connected components."""

import itertools
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    is_similar,
    prose,
    words,
)
from thinfile.errors import InvalidInputError
from thinfile.llm import blocking, near_dedup, queries, queries_sql
from thinfile.llm.near_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from thinfile.operators import joins


def shingles(text, k):
    tokens = words(text)
    return {
        tuple(tokens[n : n + k]) for n in range(max(len(tokens) - k + 1, bool(tokens)))
    }


def brute_force_clusters(texts, config):
    shingle_sets = [shingles(text, config.shingle_words) for text in texts]
    component_ids = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if shingle_sets[a] & shingle_sets[b] and is_similar(
            shingle_sets[a], shingle_sets[b], config.threshold
        ):
            merged_ids = (component_ids[a], component_ids[b])
            component_ids = [
                min(merged_ids) if label in merged_ids else label
                for label in component_ids
            ]
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def test_splitting_buckets_preserves_all_links(spark):
    rng, config = Random(3), MinHashConfig()
    base_doc = prose(rng, 120)
    chain = [prose(rng, 150)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [
        apply_random_edits(rng, base_doc, rng.randint(0, 7)) for _ in range(100)
    ]
    related_docs = [
        *chain,
        *variants,
        *(apply_random_edits(rng, variant, 2) for variant in variants[:40]),
    ]
    texts = [
        " ".join(tokens)
        for tokens in [*related_docs, *(prose(rng, length) for length in range(60))]
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), config, tile_shingles=4_000
    )
    assert_same_rows(groups_df.collect(), brute_force_clusters(texts, config))


def make_templated_texts(rng, count, unique_word_counts):
    """Return word lists with a shared 200-word prefix and a unique suffix of a length drawn from ``unique_word_counts``."""
    suffixes = (
        [f"{page}-{n}" for n in range(rng.choice(unique_word_counts))]
        for page in range(count)
    )
    return [[*(f"t{n}" for n in range(200)), *suffix] for suffix in suffixes]


def test_finds_near_duplicates_among_templated_pages(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    rng, config = Random(4), MinHashConfig(3, 0.85)
    pages = make_templated_texts(rng, 150, [16, 17, 18, 19, *[25] * 6, 34, 60])
    texts = [
        " ".join(page)
        for page in [
            *pages,
            *(apply_random_edits(rng, page, rng.randint(1, 6)) for page in pages[:40]),
        ]
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(spark, [*enumerate(texts)] * 2), config, tile_shingles=4_000
    )
    assert_same_rows(groups_df.collect(), brute_force_clusters(texts, config) * 2)


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_link_clusters = blocking.link_clusters

    def spy_link_clusters(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_link_clusters(tiles, *args)

    monkeypatch.setattr(blocking, "link_clusters", spy_link_clusters)
    docs = documents(
        spark, enumerate(map(" ".join, make_templated_texts(Random(5), 1_000, [25])))
    )
    assert (
        find_near_duplicate_groups(docs, MinHashConfig(3, 0.85), tile_shingles=16_000)
        .where("NOT kept")
        .isEmpty()
    )
    # With tiles of 16 pages, an all-pairs comparison would replicate each page on the order of a thousand times.
    assert sum(tile_row_counts) < 5 * 1_000


def test_oversized_buckets_emit_only_rarest_shingles(spark, monkeypatch):
    posting_counts = []
    original_map_texts = near_dedup.map_texts

    def spy_map_texts(*args):
        posting_counts.append(original_map_texts(*args).count())
        return original_map_texts(*args)

    monkeypatch.setattr(near_dedup, "map_texts", spy_map_texts)
    texts = list(map(" ".join, make_templated_texts(Random(6), 100, [25])))
    config = MinHashConfig(3, 0.85)
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), config, tile_shingles=4_000
    )
    assert_same_rows(groups_df.collect(), brute_force_clusters(texts, config))
    # Each page has 223 shingles and a near duplicate can miss at most 33, so the prefix filter needs only 34.
    assert 0 < sum(posting_counts) <= 34 * len(texts)


def test_sample_documents_match_sql(spark, small):
    assert_matches_sql(
        queries.near_duplicates(spark, small), small, queries_sql.NEAR_DUPLICATES_SQL
    )


def test_full_recall_for_every_twentieth_sample_document(spark, large, record_property):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{large}/documents.parquet").to_pylist()
    }
    query_shingles = {
        doc_id: shingles(text, 3) for doc_id, text in texts.items() if doc_id % 20 == 0
    }
    inverted_index, links = defaultdict(list), []
    for doc_id, doc_shingles in query_shingles.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    for doc_id, text in texts.items():
        doc_shingles = shingles(text, 3)
        overlaps = Counter(
            itertools.chain.from_iterable(
                inverted_index[s] for s in doc_shingles if s in inverted_index
            )
        )
        candidates = (
            query_id
            for query_id, count in overlaps.items()
            if query_id != doc_id and 2 * count >= len(doc_shingles)
        )
        links += [
            (query_id, doc_id)
            for query_id in candidates
            if is_similar(doc_shingles, query_shingles[query_id], 0.85)
        ]
    component_ids = dict(
        queries.near_duplicates(spark, large).select("doc_id", "component_id").collect()
    )
    record_property(
        "links",
        {
            "all": len(links),
            "of unequal texts": sum(texts[a] != texts[b] for a, b in links),
        },
    )
    assert links and all(component_ids[a] == component_ids[b] for a, b in links)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_kept(spark, capsys):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "A b c d e"),
        (3, "a b c"),
        (None, "a b c d"),
        (4, ""),
        (5, ""),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs, MinHashConfig(shingle_words=1))
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        1,
        1,
        3,
        4,
        5,
    ]
    deduplicated_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_minhash_agreement_rate_matches_jaccard_similarity():
    pairs = [
        [" ".join(f"{pair}-{n}" for n in range(start, start + 90)) for start in (0, 10)]
        for pair in range(300)
    ]
    signatures = MinHashConfig(shingle_words=1).sign(pa.array(itertools.chain(*pairs)))[
        "signature"
    ]
    minhashes = np.frombuffer(b"".join(signatures), np.uint16).reshape(300, 2, 128)
    agreements = (minhashes[:, 0] == minhashes[:, 1]).sum(axis=1)
    assert agreements.mean() == pytest.approx(128 * 0.8, abs=1)
    assert agreements.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.3)


def test_band_width_is_derived_from_threshold():
    assert [
        MinHashConfig(threshold=threshold).band_width
        for threshold in (0.5, 0.8, 0.85, 1)
    ] == [2, 4, 5, 128]
    with pytest.raises(InvalidInputError):
        MinHashConfig(threshold=0.5, hashes=8)
