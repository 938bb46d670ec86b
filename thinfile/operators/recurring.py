"""Detection of recurring monthly income and bills, including payees that are not in the taxonomy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    avg,
    col,
    collect_set,
    date_diff,
    explode,
    get,
    isnotnull,
    shiftright,
    size,
    sort_array,
    stddev_samp,
    when,
    zip_with,
)

from thinfile.errors import InvalidInputError
from thinfile.functions.dates import parse_ledger_date
from thinfile.functions.money import paise_to_rupees
from thinfile.functions.numeric import named
from thinfile.operators.joins import skew_aware_join
from thinfile.operators.ledger import categorize, is_credit, is_debit, with_paise
from thinfile.session import checkpoint

MIN_MONTHS = 3

SERIES_KEYS = ("user_id", "txn_type", "description")

# AQE coalesces small partitions for free, whereas splitting a large one scatters its series across tasks. Up to this
# many partitions, Spark also writes shuffle output without buffering the rows (the bypass merge threshold).
MIN_PARTITIONS = 200


def _rebalance_by_series(ledger: DataFrame) -> DataFrame:
    """Select the required columns and rebalance by series to the advisory partition size. Larger series are split."""
    num_partitions = max(
        MIN_PARTITIONS,
        int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    projected_df = ledger.select(
        *SERIES_KEYS,
        "month_no",
        parse_ledger_date("txn_date").alias("txn_day"),
        "amount",
    )
    return projected_df.hint("rebalance", num_partitions, *SERIES_KEYS)


def _sorted_day_gaps(days: Column) -> Column:
    """Return the sorted gaps, in days, between consecutive dates of an ascending array."""
    next_days = F.slice(days, 2, size(days))
    return sort_array(array_compact(zip_with(next_days, days, date_diff)))


def _median(sorted_values: Column) -> Column:
    lower, upper = (
        get(sorted_values, shiftright(size(sorted_values) - offset, 1))
        for offset in (1, 0)
    )
    return (lower + upper) / 2


def recurring_series(
    ledger: DataFrame, taxonomy: DataFrame, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Find payment series (same user, type and exact description) that occur in at least ``min_months`` months.

    A billing cycle is any month, from the first payment onwards, in which the user has a ledger row, so a gap in the
    feed does not count as a missed payment. Payments with unparseable dates are excluded only from ``median_gap_days``.

    The ledger is read once. With many groups, ``collect_set`` falls back to sort-based aggregation, which would spill
    on a whole file split, so the rows are rebalanced first. Each series keeps only its distinct months and days,
    regardless of how many payments it has.
    """
    if min_months < 1:
        raise InvalidInputError(f"A series needs at least one month, not {min_months}")
    is_payment = (
        (col("amount") > 0) & (col("description") != "") & (is_credit() | is_debit())
    )
    # A user's non-payment rows form one extra group with null keys, used only to track their active months.
    # Keys are nulled after rebalancing because Spark won't split a partition whose keys already match the grouping.
    masked_keys = {name: when(is_payment, col(name)) for name in SERIES_KEYS[1:]}
    transactions_df = with_paise(_rebalance_by_series(ledger)).withColumns(masked_keys)
    aggregations = {
        "months": collect_set("month_no"),
        "days": sort_array(collect_set("txn_day")),
        "avg_amount": paise_to_rupees(avg("paise")),
        "std_amount": stddev_samp("amount"),
    }
    grouped_df = checkpoint(
        transactions_df.groupBy(*SERIES_KEYS).agg(*named(aggregations))
    )
    user_months_df = grouped_df.select("user_id", explode("months").alias("month"))
    observed_df = user_months_df.groupBy("user_id").agg(
        collect_set("month").alias("observed")
    )
    # Reduce the month and day arrays to scalars before the join shuffles the series.
    recurring_df = grouped_df.where(
        isnotnull("description") & (size("months") >= min_months)
    )
    series_df = recurring_df.withColumn("gaps", _sorted_day_gaps(col("days"))).select(
        *SERIES_KEYS,
        size("months").alias("months_paid"),
        array_min("months").alias("first_month"),
        array_max("months").alias("last_month"),
        "avg_amount",
        "std_amount",
        _median(col("gaps")).alias("median_gap_days"),
    )
    cycle_count = size(F.filter("observed", lambda month: month >= col("first_month")))
    # A shuffle hash join avoids sorting the many series: the build side is just one small row of months per user.
    return skew_aware_join(
        categorize(series_df, taxonomy), observed_df.hint("shuffle_hash"), "user_id"
    ).select(
        *SERIES_KEYS,
        "category",
        "months_paid",
        "first_month",
        "last_month",
        cycle_count.alias("cycles_observed"),
        size(F.filter("observed", lambda month: month > col("last_month"))).alias(
            "cycles_since_last"
        ),
        (col("months_paid") / cycle_count).alias("paid_ratio"),
        "avg_amount",
        "std_amount",
        "median_gap_days",
    )
