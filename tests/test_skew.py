"""Tests that joins, ranking and splits stay correct and spread work across tasks under data skew."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id, when

from tests.helpers import assert_same_rows
from thinfile.errors import InvalidInputError
from thinfile.operators import joins, splits
from thinfile.operators.ranking import exact_quantiles, rank_within_group


@pytest.fixture
def facts(spark):
    key = (
        when(col("id") % 3 == 0, 7)
        .when(col("id") % 3 == 1, None)
        .otherwise(col("id") % 500)
    )
    return spark.range(0, 6_000, 1, 8).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(400).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, lookup, how):
    assert_same_rows(
        joins.skew_aware_join(facts, lookup, "key", how).collect(),
        facts.join(lookup, "key", how).collect(),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("key", [7, None])
def test_salting_spreads_identical_hot_key_rows_across_partitions(facts, lookup, key):
    def max_partition_fraction(joined_df):
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
        partition_counts = Counter(row.task for row in rows if row.key == key)
        return max(partition_counts.values()) / partition_counts.total()

    assert max_partition_fraction(facts.join(lookup, "key", "left")) == 1
    # Eight salt values are hashed into eight partitions, so some partitions receive more than one.
    assert (
        max_partition_fraction(joins.skew_aware_join(facts, lookup, "key", "left"))
        < 0.4
    )


def test_find_hot_keys_returns_only_frequent_keys(spark, facts):
    assert joins.find_hot_keys(facts, "key") == [7]
    assert joins.find_hot_keys(spark.range(0, 1_003, 1, 8), "id") == []


@pytest.mark.usefixtures("as_on_a_cluster")
def test_lookup_table_is_broadcast_only_within_row_limit(
    facts, lookup, monkeypatch, capsys
):
    results = []
    for limit, is_broadcast in [(400, True), (399, False)]:
        monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
        joined_df = joins.broadcast_or_salted_join(facts, lookup, "key")
        joined_df.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
        results.append(joined_df.collect())
    assert_same_rows(*results)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_ranks_are_consecutive_across_range_partitions(spark):
    df = spark.range(1_000).select(
        (col("id") % 10 > 0).alias("g"), (col("id") % 7).alias("n"), "id"
    )
    ranked_rows = rank_within_group(df, "g", [desc("n"), "id"], "n").collect()
    for group in (True, False):
        group_rows = sorted(
            (row for row in ranked_rows if row.g == group),
            key=lambda row: (-row.n, row.id),
        )
        assert [row.rank_no for row in group_rows] == list(
            range(1, len(group_rows) + 1)
        )
        assert {row.group_total for row in group_rows} == {
            sum(row.n for row in group_rows)
        }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_deciles_are_exact_across_range_partitions_and_ties(spark):
    df = spark.range(1_237).select(
        (col("id") % 2).alias("g"), greatest(F.hash("id") % 500, lit(0)).alias("x")
    )
    by_group = [
        sorted(row.x for row in df.collect() if row.g == group) for group in (0, 1)
    ]
    expected = {
        (g, values[-(-k * len(values) // 10) - 1])
        for g, values in enumerate(by_group)
        for k in range(1, 10)
    }
    assert sorted(exact_quantiles(df, "g", "x", 10).collect()) == sorted(expected)


def labelled(spark, num_rows, num_partitions):
    label = when(col("id") % 11 == 0, None).otherwise((col("id") % 7 == 0).cast("int"))
    return spark.range(0, num_rows, 1, num_partitions).select(
        col("id").alias("user_id"), label.alias("loan_default")
    )


@pytest.mark.parametrize("rows", [0, 3, 5_003])
def test_stratified_split_rounds_each_class_to_nearest_row(spark, rows):
    split_rows = splits.stratified_split(labelled(spark, rows, 3), 0.3).collect()
    counts = Counter((row.loan_default, row.split) for row in split_rows)
    assert len(split_rows) == rows and counts[None, "test"] == 0
    for label in (0, 1):
        assert (
            counts[label, "test"]
            == ((counts[label, "test"] + counts[label, "train"]) * 3 + 5) // 10
        )


def test_stratified_split_depends_only_on_seed(spark, monkeypatch):
    def get_holdout_ids(num_partitions, seed):
        split_df = splits.stratified_split(
            labelled(spark, 4_000, num_partitions), seed=seed
        )
        return {
            row.user_id for row in splits.filter_by_split(split_df, "test").collect()
        }

    baseline_ids = get_holdout_ids(1, 42)
    assert statistics.fmean(baseline_ids) == pytest.approx(2_000, abs=150)
    assert len(baseline_ids & get_holdout_ids(1, 43)) < 0.3 * len(baseline_ids)
    monkeypatch.setattr(splits, "BITS_PER_PASS", 2)
    assert get_holdout_ids(7, 42) == baseline_ids


def test_exact_sample_returns_requested_size_capped_at_row_count(spark):
    assert [
        splits.exact_sample(labelled(spark, 50, 4), size).count()
        for size in (1, 20, 80)
    ] == [1, 20, 50]


@pytest.mark.parametrize("share", [0, 1, -0.1, 1.5, math.nan])
def test_stratified_split_rejects_invalid_fraction(spark, share):
    with pytest.raises(InvalidInputError):
        splits.stratified_split(labelled(spark, 10, 1), share)
