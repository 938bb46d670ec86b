"""Exact deduplication: find duplicate fingerprints with counting quotient filters, then compare only those texts."""

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from thinfile.llm import quotient_filter
from thinfile.llm.arrays import Ragged
from thinfile.llm.frames import (
    batch_builder,
    require_positive,
    scratch_tables,
    unique_column_name,
    with_struct_fields,
)
from thinfile.llm.quotient_filter import QuotientFilter
from thinfile.operators.joins import fits_broadcast
from thinfile.session import checkpoint

# Approximate maximum number of fingerprints per shard of the merged filter. Shards are distributed across tasks.
SHARD_ROWS = 1 << 20

# Size, in 64-bit words, of the bitmap filter used when the duplicate fingerprints are too large to broadcast.
_FILTER_WORDS = 1 << 20


def find_duplicate_fingerprints(
    fingerprints: DataFrame, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return the values that occur more than once in a DataFrame with a single non-null bigint column.

    Each partition builds one filter, using one slot per distinct value, and splits it by shard for merging.
    """
    require_positive(shard_rows=shard_rows)
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_shards = max(num_partitions, fingerprints.count() // shard_rows + 1)
    part_schema = f"shard int, part struct<{quotient_filter.SCHEMA}>"
    result_schema = "fingerprint long"
    build_parts = batch_builder(part_schema)
    build_result = batch_builder(result_schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (batch[0].to_numpy().view(np.uint64) for batch in batches)
        if filters := [
            QuotientFilter.of(array, np.ones(len(array), np.int64)) for array in arrays
        ]:
            values, counts = QuotientFilter.merged(filters).entries()
            shard_ids = (values % num_shards).view(np.int64)
            shard_indices = Ragged.of_sizes(
                np.argsort(shard_ids, kind="stable"), np.bincount(shard_ids)
            )
            parts = {
                shard: QuotientFilter.of(values[idx], counts[idx])
                for shard, idx in enumerate(shard_indices)
                if len(idx)
            }
            yield build_parts(
                {
                    "shard": list(parts),
                    "part": list(map(dataclasses.asdict, parts.values())),
                }
            )

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = []
        for batch in batches:
            merged = [
                QuotientFilter.merged(
                    [
                        *merged,
                        *(QuotientFilter(**part) for part in batch["part"].to_pylist()),
                    ]
                )
            ]
        values, counts = merged[0].entries()
        yield build_result({"fingerprint": values[counts > 1].view(np.int64)})

    partial_filters = fingerprints.mapInArrow(count_partition, part_schema)
    return (
        partial_filters.groupBy("shard")
        .applyInArrow(merge_shard, result_schema)
        .toDF(*fingerprints.columns)
    )


def _apply_bitmap_filter(df: DataFrame, fingerprints: DataFrame, key: str) -> DataFrame:
    """Prefilter rows on ``key`` during the scan using a fixed-size fingerprint bitmap. May keep false positives."""
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    word_index = pmod(shiftright(key, 6), lit(_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key, lit(64)).cast("int")
    )
    bitmap = fingerprints.groupBy(word_index.alias(word_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    return df.join(
        broadcast(bitmap),
        (word_index == col(word_col)) & (bit_mask.bitwiseAND(col(bits_col)) != 0),
        "semi",
    )


def filter_duplicate_candidates(
    df: DataFrame, duplicate_keys: DataFrame, key: str
) -> DataFrame:
    """Keep rows whose fingerprint ``key`` is in the materialized ``duplicate_keys``, shuffling very few other rows."""
    if fits_broadcast(duplicate_keys):
        return df.join(broadcast(duplicate_keys), key, "left_semi")
    return _apply_bitmap_filter(df, duplicate_keys, key).join(
        duplicate_keys, key, "left_semi"
    )


def exact_duplicate_groups(
    docs: DataFrame, fingerprint: Callable[[Column], Column] = xxhash64
) -> DataFrame:
    """Group identical texts and add ``keep_id``, ``group_size`` and ``kept``, marking the largest id as kept.

    Texts are compared byte for byte, with null treated as empty. A ``fingerprint`` collision only costs an extra
    comparison. Exactly one row per group is marked as kept, even among fully duplicated rows, and null ids sort lowest.
    Texts are never truncated, empty input gives empty output, and existing columns with the same names are overwritten.
    """
    key_col, row_id_col, group_col = (
        unique_column_name(docs, prefix) for prefix in ("key", "row_no", "group")
    )
    content = coalesce("text", lit("")).cast("binary")
    keyed_docs = docs.withColumn(key_col, fingerprint(content).cast("long"))
    with scratch_tables(docs.sparkSession) as materialize:
        duplicate_keys = checkpoint(
            find_duplicate_fingerprints(keyed_docs.select(key_col))
        )
        candidates = checkpoint(
            filter_duplicate_candidates(keyed_docs, duplicate_keys, key_col).withColumn(
                row_id_col, monotonically_increasing_id()
            )
        )
        groups = candidates.groupBy(
            col(key_col).alias("key"), content.alias("content")
        ).agg(
            F.max(struct("doc_id", col(row_id_col).alias("row_no"))).alias("last"),
            count("*").alias("size"),
        )
        # Both join sides are materialized, so AQE can split a skewed key (a heavily duplicated text) across tasks.
        group = col(group_col)
        join_condition = (col(key_col) == group["key"]) & (content == group["content"])
        group_fields = struct(
            group["last"]["doc_id"].alias("keep_id"),
            group["size"].alias("group_size"),
            (group["last"]["row_no"] == col(row_id_col)).alias("kept"),
        )
        verified_docs = candidates.join(
            materialize(groups).select(struct("*").alias(group_col)), join_condition
        )
        verified_docs = checkpoint(
            with_struct_fields(verified_docs, group_fields).drop(
                key_col, row_id_col, group_col
            )
        )
    singleton_fields = struct(
        col("doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
    )
    unique_docs = keyed_docs.join(
        broadcast(duplicate_keys) if fits_broadcast(duplicate_keys) else duplicate_keys,
        key_col,
        "left_anti",
    )
    return with_struct_fields(unique_docs.drop(key_col), singleton_fields).union(
        verified_docs
    )
