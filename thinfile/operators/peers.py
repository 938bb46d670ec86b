"""Peer group benchmarks that compare a borrower with others in the same income tier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from thinfile.functions.numeric import named, smoothed_ratio
from thinfile.operators.joins import broadcast_or_salted_join
from thinfile.operators.reshape import stack_rows
from thinfile.schemas import LEDGER_CATEGORIES
from thinfile.session import checkpoint

BENCHMARK_CATEGORIES = ("shopping", "medical")
PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000


def peer_benchmark(
    users: DataFrame,
    group_col: str = "income_tier",
    categories: Sequence[str] = BENCHMARK_CATEGORIES,
) -> DataFrame:
    """Add the peer group's mean share of income spent per category, and each user's ratio to that mean.

    Null shares are excluded from the means, and users with a null group get no benchmark. The means are joined back
    because a window would put a third of all users into one task. ``users`` is read more than once, so it should be
    materialized.
    """
    means = {
        f"peer_avg_{name}_pct": avg(f"{name}_spend_pct_of_income")
        for name in categories
    }
    ratios = {
        f"{name}_spend_vs_peer_ratio": smoothed_ratio(
            f"{name}_spend_pct_of_income", f"peer_avg_{name}_pct"
        )
        for name in categories
    }
    joined_df = broadcast_or_salted_join(
        users, checkpoint(users.groupBy(group_col).agg(*named(means))), group_col
    )
    return joined_df.select(*users.columns, *means, *named(ratios))


def peer_percentiles(
    panel: DataFrame,
    profiles: DataFrame,
    group_col: str = "income_tier",
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of each category's positive monthly totals per peer group, using mergeable sketches."""
    joined_df = panel.join(
        profiles.where(col(group_col).isNotNull()).select("user_id", group_col),
        "user_id",
    )
    fractions = [pct / 100 for pct in percentiles]
    aggregations, category_rows = {}, {}
    for category in LEDGER_CATEGORIES:
        positive_amount = when(col(category) > 0, col(category))
        aggregations[f"{category}_values"] = count(positive_amount)
        aggregations[f"{category}_amounts"] = percentile_approx(
            positive_amount, fractions, PERCENTILE_ACCURACY
        )
        category_rows[category] = {
            "n_values": col(f"{category}_values"),
            "amounts": col(f"{category}_amounts"),
        }
    stats_df = (
        joined_df.groupBy(group_col)
        .agg(*named(aggregations))
        .select(group_col, stack_rows("category", category_rows))
    )
    percentile_rows = explode(map_from_arrays(lit(list(percentiles)), "amounts")).alias(
        "pct", "amount"
    )
    return stats_df.select(group_col, "category", "n_values", percentile_rows).select(
        group_col, "category", "pct", "n_values", "amount"
    )
