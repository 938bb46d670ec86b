"""Skew-resistant joins between a fact table and a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

# Maximum row counts for inlining a lookup table into the plan as literals, and for broadcasting it.
MAX_INLINE_ROWS = 200
BROADCAST_ROWS = 100_000

MAX_HOT_KEYS = 1_000
STREAM_SALT_BUCKETS = 16

_SALT_COLUMN = "_salt"


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(fact_df: DataFrame, key: str) -> list:
    """Return up to ``MAX_HOT_KEYS`` repeated keys that each have enough rows to fill half a shuffle partition.

    Candidates come from a frequent-items sketch, and only those are counted exactly to rule out false positives.
    """
    min_support = max(0.5 / _get_shuffle_partitions(fact_df), 1 / MAX_HOT_KEYS)
    candidates = [
        value
        for value in fact_df.freqItems([key], min_support).first()[0]
        if value is not None
    ]
    counts = dict(
        fact_df.groupBy(when(col(key).isin(candidates), col(key))).count().collect()
    )
    min_count = max(2, min_support * sum(counts.values()))
    return [value for value in candidates if counts.get(value, 0) >= min_count]


def _salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    is_hot: Column,
    num_buckets: int,
) -> DataFrame:
    # Salting by input partition ID spreads even identical rows, and is deterministic across task retries.
    salt = when(
        is_hot | col(key).isNull(), spark_partition_id() % num_buckets
    ).otherwise(0)
    lookup_salts = explode(sequence(lit(0), when(is_hot, num_buckets - 1).otherwise(0)))
    return (
        fact_df.withColumn(_SALT_COLUMN, salt)
        .join(
            lookup_df.withColumn(_SALT_COLUMN, lookup_salts), [key, _SALT_COLUMN], how
        )
        .drop(_SALT_COLUMN)
    )


def skew_aware_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot and null keys to spread them across all partitions.

    Only the lookup rows of hot keys are replicated. Adaptive query execution (AQE) cannot handle the skew when the
    lookup side comes directly from an aggregation on the join key, which is the usual case here.
    """
    return _salted_join(
        fact_df,
        lookup_df,
        key,
        how,
        col(key).isin(find_hot_keys(fact_df, key)),
        _get_shuffle_partitions(fact_df),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` has at most ``BROADCAST_ROWS`` rows. Intended for narrow tables that are cheap to read."""
    return df.select().offset(BROADCAST_ROWS).isEmpty()


def broadcast_or_salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Use a broadcast join if the lookup table has at most ``BROADCAST_ROWS`` rows, and a salted join otherwise.

    The lookup table should be narrow and cheap to read. A stream's hot keys are not known in advance, so for
    streaming input every key is salted into ``STREAM_SALT_BUCKETS`` buckets.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), key, how)
    if fact_df.isStreaming:
        return _salted_join(
            fact_df, lookup_df, key, how, lit(True), STREAM_SALT_BUCKETS
        )
    return skew_aware_join(fact_df, lookup_df, key, how)


def filter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi-join a table without hot keys to materialized ``keys``, which are broadcast up to ``BROADCAST_ROWS`` rows.

    A small key set becomes an ``isin`` filter instead, which enables data skipping on a table sorted by key.
    """
    keys = keys.select(key)
    if len(head := keys.take(MAX_INLINE_ROWS + 1)) <= MAX_INLINE_ROWS:
        return df.where(col(key).isin([row[0] for row in head]))
    return df.join(broadcast(keys) if fits_broadcast(keys) else keys, key, "left_semi")


def attach_features(
    entities: DataFrame, *feature_dfs: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Left-join feature tables to ``entities``, keeping every entity and filling missing features with 0."""
    for feature_df in feature_dfs:
        feature_names = [name for name in feature_df.columns if name not in keys]
        entities = entities.join(feature_df, list(keys), "left").fillna(
            0, feature_names
        )
    return entities
