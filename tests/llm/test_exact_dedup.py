"""Test quotient filters and exact deduplication against Counter- and dict-based references."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit, when, xxhash64

from tests.helpers import assert_matches_sql, get_executed_plan_nodes
from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents
from thinfile.llm import queries, queries_sql
from thinfile.llm.exact_dedup import (
    exact_duplicate_groups,
    find_duplicate_fingerprints,
    filter_duplicate_candidates,
)
from thinfile.llm.quotient_filter import QuotientFilter
from thinfile.operators import joins

FINGERPRINTS = st.lists(
    st.integers(0, 2**64 - 1) | st.sampled_from([0, 1, 2, 2**63, 2**64 - 2, 2**64 - 1])
)


@given(st.lists(FINGERPRINTS, min_size=1, max_size=5))
@settings(deadline=None, database=None)
def test_filters_of_any_size_merge_losslessly(partitions):
    filters = [
        QuotientFilter.of(np.array(partition, np.uint64), np.ones(len(partition), int))
        for partition in partitions
    ]
    values, counts = QuotientFilter.merged(filters).entries()
    assert list(zip(values.tolist(), counts.tolist())) == sorted(
        Counter(sum(partitions, [])).items()
    )


def test_returns_only_duplicate_fingerprints(spark):
    numbers_df = spark.range(0, 60_000, 1, 3).select(
        when(col("id") % 3 > 0, col("id") % 59_001).otherwise(0)
    )
    fingerprints_df = numbers_df.select(xxhash64("*").alias("print"))
    expected = (
        fingerprints_df.groupBy("print")
        .count()
        .where("count > 1")
        .select("print")
        .collect()
    )
    assert sorted(
        find_duplicate_fingerprints(fingerprints_df, shard_rows=4_000).collect()
    ) == sorted(expected)


@pytest.mark.parametrize(
    "fingerprint", [xxhash64, lambda text: length(text) % 2], ids=["hash", "colliding"]
)
def test_keeps_one_row_per_distinct_text(spark, fingerprint):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS * 2, *["copy"] * 20, "Copy", "copy ", "é", "e\u0301"]
        )
    ]
    rows += [
        (99, "twice"),
        (99, "twice"),
        (None, "copy"),
        (None, "alone"),
        (0, "other text of a repeated id"),
    ]
    groups = defaultdict(list)
    for row in exact_duplicate_groups(
        documents(spark, rows).withColumn("kept", lit("old")), fingerprint
    ).collect():
        groups[row.text or ""].append(row)
    assert {text: len(group) for text, group in groups.items()} == Counter(
        text or "" for _, text in rows
    )
    for group in groups.values():
        max_id = max(
            (row.doc_id for row in group if row.doc_id is not None), default=None
        )
        assert {(row.keep_id, row.group_size) for row in group} == {
            (max_id, len(group))
        }
        assert [row.doc_id for row in group if row.kept] == [max_id]
        assert all(
            row[name] == "extra" for row in group for name in CONFLICTING_COLUMNS
        )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("broadcast_rows", "most_shuffled"), [(100_000, 0), (1, 350)])
def test_shuffles_only_duplicate_candidates(
    spark, monkeypatch, broadcast_rows, most_shuffled
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    df = spark.range(0, 20_000, 1, 3).select("id", xxhash64("id").alias("print"))
    candidates_df = filter_duplicate_candidates(
        df, df.where("id < 100").select("print"), "print"
    )
    assert sorted(row.id for row in candidates_df.collect()) == list(range(100))
    assert (
        sum(
            metrics.get("shuffleRecordsWritten", 0)
            for _, metrics in get_executed_plan_nodes(candidates_df)
        )
        <= most_shuffled
    )


def test_sample_documents_match_sql(spark, medium):
    assert_matches_sql(
        queries.exact_duplicates(spark, medium),
        medium,
        queries_sql.EXACT_DUPLICATES_SQL,
    )


def test_handles_empty_input(spark):
    assert exact_duplicate_groups(documents(spark, [])).collect() == []
