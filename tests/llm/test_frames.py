"""Test scratch tables, sampling, tiling and connected components."""

import itertools
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from thinfile.llm import blocking, frames
from thinfile.llm.components import connected_components
from thinfile.session import get_working_dir


def test_scratch_tables_use_working_dir_and_are_cleaned_up(spark):
    working_dir = get_working_dir(spark)
    files_before = set(os.listdir(working_dir))
    conf_before = spark.conf.getAll
    with frames.scratch_tables(spark) as materialize:
        df = materialize(spark.range(5).repartition(2))
        assert df.count() == 5 and all(working_dir in path for path in df.inputFiles())
    assert (
        set(os.listdir(working_dir)) == files_before
        and spark.conf.getAll == conf_before
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        frames.bounded_sample(spark.range(0, 5_000, 1, num_partitions), 100).collect()
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and 70 <= len(samples[0]) <= 100
    assert frames.bounded_sample(spark.range(30), 100).count() == 30


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    df = spark.range(45_000).select((col("id") % 7).alias("key"), "id")

    def count_rows_per_key(batch):
        return {"size": batch["key"].value_counts().field("counts")}

    result = frames.map_groups(
        df, "key", ["id"], count_rows_per_key, "size long"
    ).collect()
    assert sorted(row.size for row in result) == [6_428] * 3 + [6_429] * 4


def test_skewed_group_is_split_without_losing_probe_member_pairs(spark):
    members_df = spark.range(400).select(
        col("id").alias("member"),
        lit(1).alias("group"),
        lit(1).alias("weight"),
        lit(0).alias("leader"),
    )
    members_df = members_df.withColumns(
        {"blocks": lit(16), "is_probe": col("member") % 5 == 0}
    )
    initial_tiles = defaultdict(set)
    remaining_tiles = defaultdict(lambda: defaultdict(list))
    for row in blocking.assign_initial_tiles(members_df).collect():
        initial_tiles[row.tile].add(row.member)
    assert len(initial_tiles) == 16 and all(
        0 in tile and len(tile) < 50 for tile in initial_tiles.values()
    )
    for row in blocking.assign_remaining_tiles(members_df, 25).collect():
        remaining_tiles[row.tile][row.side].append(row.member)
    pairs = [
        pair
        for tile in remaining_tiles.values()
        for pair in itertools.product(tile[blocking.PROBE], tile[blocking.TARGET])
    ]
    assert sorted(pairs) == list(itertools.product(range(0, 400, 5), range(400)))
    assert (
        max(len(side) for tile in remaining_tiles.values() for side in tile.values())
        < 50
    )


def test_clusters_sharing_a_leader_are_not_merged_across_blocks(spark):
    group_columns = {
        "group": explode(lit([1, 2, 3])),
        "blocks": lit(16),
        "leader": lit(0),
        "size": lit(9),
    }
    tiles_df = blocking.assign_initial_tiles(
        spark.range(400).toDF("member").withColumns(group_columns)
    )
    clusters = blocking.link_clusters(
        tiles_df, Fraction(1), lambda rows: lambda left, right: left != right
    ).collect()
    assert {row.anchor for row in clusters} == {0} and len(clusters) == 400 + 15
    assert max(Counter(row.tile for row in clusters).values()) < 50


@pytest.mark.usefixtures("as_on_a_cluster")
def test_aggregates_are_reshuffled_to_allow_skew_join_optimization(spark, capsys):
    df = spark.range(100).select((col("id") % 3).alias("key"), "id")
    df.join(
        frames.aggregate_by_key(df, "key", F.min("id").alias("least")), "key"
    ).explain()
    assert (
        len(
            re.findall(r"Sort .*\n.*Exchange hashpartitioning", capsys.readouterr().out)
        )
        == 2
    )


def test_connected_components_with_chain_star_and_degenerate_edges(spark):
    chain = Random(1).sample(range(100, 130), 30)
    edges = [
        *itertools.pairwise(chain),
        *((99, leaf) for leaf in range(-3, 20)),
        (50, 50),
        (60, None),
        (99, 0),
    ]
    with frames.scratch_tables(spark) as materialize:
        actual = connected_components(
            spark.createDataFrame(edges, "a long, b long").coalesce(2), materialize
        ).collect()
    expected = {
        **dict.fromkeys(range(101, 130), 100),
        **dict.fromkeys([*range(-2, 20), 99], -3),
    }
    assert sorted(map(tuple, actual)) == sorted(expected.items())
