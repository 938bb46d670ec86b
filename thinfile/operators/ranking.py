"""Exact ranks and order statistics, computed with range partitioning so no window puts a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from thinfile.session import checkpoint

RANGE_COLUMN = "_range"


def assign_ranges(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Range-partition by ``order_cols`` into roughly equal partitions, with ascending IDs in ``RANGE_COLUMN``."""
    return df.repartitionByRange(*order_cols).withColumn(
        RANGE_COLUMN, spark_partition_id()
    )


def exclusive_running_sum(
    value: Column | str, partition_by: Sequence[str], order_col: str
) -> Column:
    """Return a window expression that sums ``value`` over the partition's preceding rows, or 0 for the first row."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def rank_within_group(
    df: DataFrame, group_col: str, order_cols: Sequence[Column | str], measure_col: str
) -> DataFrame:
    """Add each row's 1-based ``rank_no`` within its group, and the ``group_total`` of ``measure_col``.

    ``order_cols`` must leave no ties, and ``group_col`` must not be null. Rows are range-partitioned and sorted in
    parallel. A rank is the row's position within its partition plus the group's row count in preceding partitions, so
    the windows process only one row per group and partition.
    """
    sorted_df = assign_ranges(df, group_col, *order_cols).sortWithinPartitions(
        group_col, *order_cols
    )
    indexed_df = checkpoint(
        sorted_df.withColumn("_position", monotonically_increasing_id())
    )
    ranges_df = indexed_df.groupBy(group_col, RANGE_COLUMN).agg(
        count("*").alias("rows"),
        F.min("_position").alias("start"),
        F.sum(measure_col).alias("measure"),
    )
    offsets_df = ranges_df.select(
        group_col,
        RANGE_COLUMN,
        (
            exclusive_running_sum("rows", [group_col], RANGE_COLUMN) - col("start") + 1
        ).alias("_offset"),
        F.sum("measure").over(Window.partitionBy(group_col)).alias("group_total"),
    )
    rank = col("_position") + col("_offset")
    return indexed_df.join(offsets_df, [group_col, RANGE_COLUMN]).select(
        *df.columns, rank.alias("rank_no"), "group_total"
    )


def cumulative_value_counts(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each distinct value per group with its frequency and cumulative count.

    ``rows`` counts the rows with that value, ``below`` counts the group's rows with a smaller value, and ``everyone``
    is the group size. Equal values are aggregated before the shuffle, and running counts are computed per range
    partition, as in ``rank_within_group``.
    """
    counts_df = checkpoint(
        assign_ranges(
            df.groupBy(group_col, value_col).agg(count("*").alias("rows")),
            group_col,
            value_col,
        )
    )
    ranges_df = counts_df.groupBy(group_col, RANGE_COLUMN).agg(
        F.sum("rows").alias("rows")
    )
    group_size = F.sum("rows").over(Window.partitionBy(group_col)).alias("everyone")
    offsets_df = ranges_df.select(
        group_col,
        RANGE_COLUMN,
        exclusive_running_sum("rows", [group_col], RANGE_COLUMN).alias("offset"),
        group_size,
    )
    count_below = col("offset") + exclusive_running_sum(
        "rows", [group_col, RANGE_COLUMN], value_col
    )
    return counts_df.join(offsets_df, [group_col, RANGE_COLUMN]).select(
        group_col, value_col, "rows", count_below.alias("below"), "everyone"
    )


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, num_buckets: int
) -> DataFrame:
    """Return the distinct, exact quantile boundaries of each group.

    For k from 1 to ``num_buckets - 1``, the boundary is the smallest value with at least ``k / num_buckets`` of the
    group's rows at or below it.
    """

    def get_bucket_index(cumulative_count: Column) -> Column:
        return least(
            call_function("div", cumulative_count * num_buckets, col("everyone")),
            lit(num_buckets - 1),
        )

    is_boundary = get_bucket_index(col("below") + col("rows")) > get_bucket_index(
        col("below")
    )
    return (
        cumulative_value_counts(df, group_col, value_col)
        .where(is_boundary)
        .select(group_col, value_col)
    )
