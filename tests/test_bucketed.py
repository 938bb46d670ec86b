"""Tests for bucketed tables: appends skip existing keys, and lookups avoid scanning or shuffling unrelated keys."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import get_executed_plan_nodes
from thinfile.operators import joins
from thinfile.session import checkpoint
from thinfile.sources import bucketed, store
from thinfile.sources.bucketed import BucketedStore
from thinfile.sources.store import Store


def make_holders_df(spark, start, end):
    return spark.range(start, end).selectExpr("id", "sha2(string(id), 256) AS pii_id")


def read_stored_ids(spark, location):
    return sorted(row.id for row in Store(spark, location).read("t").collect())


def count_used_buckets(bucketed_store):
    return len(
        {
            re.search(r"_(\d{5})\.c000", file)[1]
            for file in bucketed_store.read("t").inputFiles()
        }
    )


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    """Return a bucketed store with 60,000 keys, written in three appends with 500 rows per row group."""
    bucketed_store = BucketedStore(spark, tmp_path_factory.mktemp("filled"), "pii_id")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bucketed, "ROWS_PER_GROUP", 500)
        for start in (0, 20_000, 40_000):
            bucketed_store.append_new(
                "t", make_holders_df(spark, start, start + 20_000)
            )
    return bucketed_store


def lookup_keys(bucketed_store, batch_df):
    """Return the number of batch keys already in the table and the lookup's executed plan nodes."""
    with bucketed_store.stored_keys("t") as stored_keys_df:
        matched_df = joins.filter_by_keys(
            stored_keys_df, checkpoint(batch_df), "pii_id"
        )
        return len(matched_df.collect()), get_executed_plan_nodes(matched_df)


def test_small_batch_lookup_skips_most_row_groups(spark, filled):
    assert (
        sum(
            pq.read_metadata(file).num_row_groups
            for file in Path(filled.location).rglob("*.parquet")
        )
        >= 120
    )
    match_count, plan_nodes = lookup_keys(
        filled, make_holders_df(spark, 59_997, 60_197)
    )
    [scan_metrics] = [
        metrics
        for description, metrics in plan_nodes
        if description.startswith("FileScan")
    ]
    # 200 hashes overlap the min/max range of nearly every row group, so the pruning comes from the Bloom filters.
    assert match_count == 3 and scan_metrics["numOutputRows"] <= 10 * 500


def test_single_key_lookup_prunes_other_buckets(spark, tmp_path):
    bucketed_store = BucketedStore(spark, tmp_path, "pii_id")
    bucketed_store.append_new("t", make_holders_df(spark, 0, 100))
    other_bucket_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if 5 not in pq.read_table(file)["id"].to_pylist()
    ]
    for file in other_bucket_files:
        file.write_text(
            "Corrupted on purpose: opening this file would fail the lookup."
        )
    assert (
        len(other_bucket_files) == 7
        and lookup_keys(bucketed_store, make_holders_df(spark, 5, 6))[0] == 1
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_batch_lookup_does_not_shuffle_stored_keys(spark, filled, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1_000)
    spark.conf.set("spark.sql.shuffle.partitions", 20)
    try:
        match_count, plan_nodes = lookup_keys(
            filled, make_holders_df(spark, 58_000, 63_000)
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    shuffle_record_counts = [
        metrics["shuffleRecordsWritten"]
        for _, metrics in plan_nodes
        if "shuffleRecordsWritten" in metrics
    ]
    assert match_count == 2_000 and shuffle_record_counts == [5_000]


def test_bucket_count_grows_with_table_and_keys_stay_unique(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "CHANGES_PER_COMPACTION", 3)
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 50)
    bucketed_store = BucketedStore(spark, tmp_path / "it's 100% private", "pii_id")
    for start, end in [(0, 0), (0, 300), (200, 500)]:
        bucketed_store.append_new("t", make_holders_df(spark, start, end))
    assert count_used_buckets(bucketed_store) == 10
    for start, end in [(490, 510), (100, 700), (699, 701)]:
        bucketed_store.append_new("t", make_holders_df(spark, start, end))
    assert count_used_buckets(bucketed_store) == 14 and read_stored_ids(
        spark, bucketed_store.location
    ) == list(range(701))
    assert not spark.catalog.listTables(pattern="thinfile_*")


def test_unbucketed_table_is_migrated_on_append(spark, tmp_path):
    Store(spark, tmp_path).append("t", make_holders_df(spark, 0, 100))
    bucketed_store = BucketedStore(spark, tmp_path, "pii_id")
    bucketed_store.append_new("t", make_holders_df(spark, 50, 150))
    assert count_used_buckets(bucketed_store) == 8 and read_stored_ids(
        spark, tmp_path
    ) == list(range(150))
