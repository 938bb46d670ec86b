"""App usage features and the wide table of all time-series features per borrower."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when

from thinfile.functions.numeric import named
from thinfile.operators import timeseries
from thinfile.operators.peers import peer_benchmark
from thinfile.schemas import PROFILE_COLUMNS
from thinfile.session import checkpoint


def build_digital_features(app_usage: DataFrame) -> DataFrame:
    """Compute each user's mean screen time and mean finance app share, dividing by 1 where screen time is 0."""
    screen_time = col("avg_daily_screen_time_mins")
    finance_share = col("minutes_finance") / when(screen_time == 0, 1.0).otherwise(
        screen_time
    )
    aggregates = {
        "digital_avg_screen_time": avg(screen_time),
        "digital_finance_app_pct_of_time": avg(finance_share),
    }
    return (
        app_usage.groupBy("user_id")
        .agg(*named(aggregates))
        .fillna(0.0, list(aggregates))
    )


def wide_features(
    profiles: DataFrame, panel: DataFrame, app_usage: DataFrame
) -> DataFrame:
    """Join each profile with seven statistics per category, spending ratios, streaks, app usage and peer benchmarks.

    Numeric nulls are filled with 0 only after the peer means are computed. Here ``debt_burden_ratio`` is instalments
    divided by income, unlike the behaviour feature of the same name, which includes all debits.
    """
    user_features = (
        profiles.select(*PROFILE_COLUMNS)
        .join(
            timeseries.per_user(panel, timeseries.build_all_aggregates()),
            "user_id",
            "left",
        )
        .join(build_digital_features(app_usage), "user_id", "left")
    )
    return (
        peer_benchmark(checkpoint(user_features))
        .withColumnRenamed("instalment_burden", "debt_burden_ratio")
        .fillna(0)
    )
