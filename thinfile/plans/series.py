"""Time-series jobs over each user's monthly transaction totals by category."""

from pyspark.sql import DataFrame, SparkSession

from thinfile.operators import peers, recurring, summaries, timeseries, wide
from thinfile.plans.inputs import load_categorized_ledger, build_monthly_panel
from thinfile.session import checkpoint, scoped_shuffle_partitions
from thinfile.sources import filesystem as fs
from thinfile.sources.store import Store


def monthly_panel(spark: SparkSession, source: str) -> DataFrame:
    """Pivot the ledger to one row per user and month, with a total for each of the eleven categories."""
    return build_monthly_panel(Store(spark, source)).drop("n_rows")


def category_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean, standard deviation, count and maximum of active months' totals per user and category."""
    return timeseries.aggregate_by_user_and_category(
        monthly_panel(spark, source), timeseries.level_stats
    )


def category_trends(spark: SparkSession, source: str) -> DataFrame:
    """Compute the trend, last month's deviation from the mean and longest inactive streak per user and category."""
    return timeseries.aggregate_by_user_and_category(
        monthly_panel(spark, source), timeseries.trend_stats
    )


def spending_ratios(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's ratios of spending to income, and of essential and skill spend to discretionary spend."""
    return timeseries.per_user(
        monthly_panel(spark, source), timeseries.build_ratio_aggregates()
    )


def change_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's longest streaks of rising uncategorized spend and falling income, as early warning signs."""
    return timeseries.per_user(
        monthly_panel(spark, source), timeseries.build_streak_aggregates()
    )


def month_over_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute each category's relative change since the user's previous month with ledger rows."""
    return timeseries.compute_monthly_changes(monthly_panel(spark, source))


def peer_benchmark(spark: SparkSession, source: str) -> DataFrame:
    """Compare each borrower's shopping and medical spend-to-income ratios with the mean for their income tier."""
    source_store = Store(spark, source)
    ratio_cols = [
        f"{category}_spend_pct_of_income" for category in peers.BENCHMARK_CATEGORIES
    ]
    ratios_df = timeseries.per_user(
        build_monthly_panel(source_store), timeseries.build_ratio_aggregates()
    )
    users_df = (
        source_store.read("credit_data")
        .join(ratios_df, "user_id", "left")
        .select("user_id", "income_tier", *ratio_cols)
    )
    return peers.peer_benchmark(checkpoint(users_df)).drop(*ratio_cols)


def peer_percentiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of monthly totals per income tier and category, as benchmarks robust to outliers."""
    source_store = Store(spark, source)
    return peers.peer_percentiles(
        build_monthly_panel(source_store), source_store.read("credit_data")
    )


def category_reach_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct active users per category and month, e.g. how many paid an instalment."""
    return summaries.estimate_category_reach(
        load_categorized_ledger(Store(spark, source))
    )


def digital_features(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's mean screen time and the fraction spent in finance apps."""
    return wide.build_digital_features(Store(spark, source).read("digital_footprint"))


def wide_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the 106-column table that joins each profile with its time-series, peer and app usage features.

    Overwrites ``wide_features`` in ``output``.
    """
    source_store = Store(spark, source)
    wide_df = wide.wide_features(
        source_store.read("credit_data"),
        build_monthly_panel(source_store),
        source_store.read("digital_footprint"),
    )
    return Store(spark, output).replace("wide_features", wide_df)


def recurring_payments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_months: int = recurring.MIN_MONTHS,
) -> DataFrame:
    """Detect each borrower's recurring income and bills, with cadence, amount variability and fraction of cycles paid.

    Overwrites ``recurring_series`` in ``output``.
    """
    source_store = Store(spark, source)
    with scoped_shuffle_partitions(
        spark, fs.size(spark, source_store.locate("upi_transactions"))
    ):
        recurring_df = recurring.recurring_series(
            source_store.read("upi_transactions"),
            source_store.read("merchant_categories"),
            min_months,
        )
        return Store(spark, output).replace("recurring_series", recurring_df)
