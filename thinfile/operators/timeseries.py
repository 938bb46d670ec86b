"""Monthly time-series features per user: levels, trends, streaks and spending ratios.

The input is the monthly panel, so a window holds at most one row per month regardless of transaction volume. Months
without rows are skipped. All statistics share one shuffle by user and one sort, and Spark prunes the window
expressions that the requested statistics do not use.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from thinfile.functions.money import paise, paise_to_rupees
from thinfile.functions.numeric import (
    column,
    named,
    ratio_or_zero,
    relative_change,
    smoothed_ratio,
    total,
)
from thinfile.operators.reshape import stack_rows
from thinfile.schemas import LEDGER_CATEGORIES

DISCRETIONARY_CATEGORIES = ("shopping", "ott", "food")
ESSENTIAL_CATEGORIES = ("utility", "loan_emi", "bnpl_emi")

# A month below this amount in rupees is inactive; a relative change beyond this fraction is an increase or decrease.
INACTIVE_AMOUNT_THRESHOLD = 1.0
CHANGE_THRESHOLD = 0.1


def _user_month_window() -> WindowSpec:
    return Window.partitionBy("user_id").orderBy("month_no")


def relative_change_from_previous(category: str) -> Column:
    """Return a window expression for the relative change from the user's previous row, or 0 for the first row."""
    return coalesce(
        relative_change(category, lag(category).over(_user_month_window())), lit(0.0)
    )


def compute_monthly_changes(
    panel: DataFrame, categories: Sequence[str] = LEDGER_CATEGORIES
) -> DataFrame:
    """Return the previous observed month and each category's relative change from it for every panel row."""
    changes = {
        f"{category}_change": relative_change_from_previous(category)
        for category in categories
    }
    previous_month = (
        lag("month_no").over(_user_month_window()).alias("previous_month_no")
    )
    return panel.select("user_id", "month_no", previous_month, *named(changes))


def with_streak_lengths(
    panel: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Add the 1-based ``position``, the user's row count as ``length``, and each condition's current streak length."""
    full_window = _user_month_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position_cols = {
        "position": row_number().over(_user_month_window()),
        "length": count("*").over(full_window),
    }
    flagged = panel.withColumns({**position_cols, **conditions})
    position = col("position")
    running_window = _user_month_window().rowsBetween(Window.unboundedPreceding, 0)
    last_resets = {
        name: F.max(when(col(name), 0).otherwise(position)).over(running_window)
        for name in conditions
    }
    return flagged.withColumns(
        {name: position - last_reset for name, last_reset in last_resets.items()}
    )


def trend_slope(value: Column | str) -> Column:
    """Return an aggregate for the least-squares slope per observed month, or 0 if there is only one month.

    Positions are evenly spaced, so one sum over the values is enough; ``regr_slope`` would keep seven accumulators.
    """
    centered_position = col("position") - (col("length") + 1) / 2
    return ratio_or_zero(
        F.sum(column(value) * centered_position),
        F.sum(centered_position * centered_position),
    )


def _total(category: str) -> Column:
    return paise_to_rupees(F.sum(paise(category)))


def _count_active_months(category: str) -> Column:
    return count_if(col(category) > 0)


def _mean_over_active_months(category: str) -> Column:
    return ratio_or_zero(_total(category), _count_active_months(category))


def level_stats(category: str) -> dict[str, Column]:
    """Return aggregates for the mean, standard deviation, count and maximum over a category's active months."""
    return {
        "avg_monthly": _mean_over_active_months(category),
        "std_monthly": coalesce(
            stddev_samp(when(col(category) > 0, col(category))), lit(0.0)
        ),
        "total_months_active": _count_active_months(category).cast("int"),
        "max_monthly": F.max(category),
    }


def trend_stats(category: str) -> dict[str, Column]:
    """Return aggregates for a category's slope, last month relative to its mean, and longest inactive streak."""
    return {
        "trend": paise_to_rupees(trend_slope(paise(category))),
        "last_month_shock": relative_change(
            max_by(category, "month_no"), _total(category) / count("*")
        ),
        "consecutive_zero_months": F.max(f"{category}_dry_run"),
    }


def build_ratio_aggregates() -> dict[str, Column]:
    """Build aggregates for spending relative to income and to discretionary spending.

    Percent-of-income features skip months with zero income and are null if no month has income.
    """
    discretionary = total(DISCRETIONARY_CATEGORIES)
    instalments = _mean_over_active_months("loan_emi") + _mean_over_active_months(
        "bnpl_emi"
    )
    return {
        "medical_spend_pct_of_income": avg(try_divide("medical", "income")),
        "shopping_spend_pct_of_income": avg(try_divide("shopping", "income")),
        "loan_repayment_pct_of_income": avg(try_divide("loan_emi", "income")),
        "investment_to_discretionary_ratio": avg(
            smoothed_ratio("skill_spend", discretionary)
        ),
        "essential_to_discretionary_ratio_trend": trend_slope(
            smoothed_ratio(total(ESSENTIAL_CATEGORIES), discretionary)
        ),
        "instalment_burden": smoothed_ratio(
            instalments, _mean_over_active_months("income")
        ),
    }


def build_streak_aggregates() -> dict[str, Column]:
    """Build aggregates for the longest streaks of increasing miscellaneous spending and of decreasing income."""
    return {
        "consecutive_months_increasing_misc_spend": F.max("misc_rise_run"),
        "consecutive_months_decreasing_income": F.max("income_fall_run"),
    }


def per_user(panel: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Aggregate the panel to one row per user, using any combination of this module's aggregates."""
    conditions = {
        **{
            f"{category}_dry_run": col(category) < INACTIVE_AMOUNT_THRESHOLD
            for category in LEDGER_CATEGORIES
        },
        "misc_rise_run": relative_change_from_previous("misc") > CHANGE_THRESHOLD,
        "income_fall_run": relative_change_from_previous("income") < -CHANGE_THRESHOLD,
    }
    # Repartition first: the pre-aggregated panel is cheaper to shuffle than partial results for dozens of statistics.
    return (
        with_streak_lengths(panel.repartition("user_id"), conditions)
        .groupBy("user_id")
        .agg(*named(aggregates))
    )


def build_category_aggregates(
    *stats_fns: Callable[[str], dict[str, Column]]
) -> dict[str, Column]:
    """Build aggregates named ``<category>_<statistic>`` for every ledger category."""
    return {
        f"{category}_{name}": statistic
        for category in LEDGER_CATEGORIES
        for stats_fn in stats_fns
        for name, statistic in stats_fn(category).items()
    }


def build_all_aggregates() -> dict[str, Column]:
    """Build all 85 aggregates: seven per category, plus the spending ratios and the streaks."""
    return (
        build_category_aggregates(level_stats, trend_stats)
        | build_ratio_aggregates()
        | build_streak_aggregates()
    )


def aggregate_by_user_and_category(
    panel: DataFrame, stats_fn: Callable[[str], dict[str, Column]]
) -> DataFrame:
    """Return one row per user and category, unpivoting after the aggregation to avoid inflating the shuffle."""
    stat_names = list(stats_fn(LEDGER_CATEGORIES[0]))
    cols_by_category = {
        category: {name: col(f"{category}_{name}") for name in stat_names}
        for category in LEDGER_CATEGORIES
    }
    return per_user(panel, build_category_aggregates(stats_fn)).select(
        "user_id", stack_rows("category", cols_by_category)
    )
