"""Table-level summary statistics: portfolio metrics, value counts, category reach and control totals."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    try_divide,
)

from thinfile.functions.numeric import total
from thinfile.operators.labels import LABEL, is_known_outcome
from thinfile.operators.ranking import rank_within_group

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def portfolio_summary(scored: DataFrame) -> DataFrame:
    """Return one row with the portfolio's size, default count, default rate, mean scorecard risk and mean age."""
    labelled_count = count_if(is_known_outcome(LABEL))
    default_count = count_if(col(LABEL) == 1)
    return scored.agg(
        count("*").alias("borrowers"),
        labelled_count.alias("labelled"),
        default_count.alias("defaults"),
        try_divide(default_count, labelled_count).alias("default_rate"),
        count("total_risk").alias("scored"),
        avg("total_risk").alias("mean_total_risk"),
        avg("age").alias("mean_age"),
    )


def compute_value_distribution(tables_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, share and rank of every non-null value of each column in ``tables_by_column``.

    Free-text columns can have as many distinct values as rows, so the ranking is also distributed.
    """
    counts = [
        df.groupBy(col(name).cast("string").alias("value_text"))
        .agg(count("*").alias("n_rows"))
        .where(col("value_text").isNotNull())
        .select(lit(name).alias("column_name"), "value_text", "n_rows")
        for name, df in tables_by_column.items()
    ]
    ranked = rank_within_group(
        reduce(DataFrame.union, counts),
        "column_name",
        [desc("n_rows"), "value_text"],
        "n_rows",
    )
    share = col("n_rows") / col("group_total")
    return ranked.select(
        "column_name",
        "value_text",
        "n_rows",
        share.alias("share"),
        col("rank_no").cast("int"),
    )


def estimate_category_reach(categorized: DataFrame) -> DataFrame:
    """Count rows and estimate distinct users per month and category, shuffling HLL sketches instead of user IDs."""
    sketch = hll_sketch_agg("user_id", SKETCH_BITS)
    # An unmerged sketch's estimate depends on insertion order; a self-union makes it deterministic.
    approx_users = hll_sketch_estimate(hll_union(sketch, sketch))
    return categorized.groupBy("month_no", "category").agg(
        count("*").alias("n_rows"), approx_users.alias("users")
    )


def compute_control_totals(
    tables: Mapping[str, DataFrame], control_columns: Mapping[str, str]
) -> DataFrame:
    """Compute reconciliation metrics per table: row count, distinct users, null cells and one control total."""
    summaries = []
    for name, df in tables.items():
        nulls_per_row = total(
            col(column).isNull().cast("long") for column in df.columns
        )
        summaries.append(
            df.agg(
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                count_distinct("user_id").alias("users"),
                coalesce(F.sum(nulls_per_row), lit(0)).alias("null_cells"),
                coalesce(F.sum(control_columns[name]), lit(0.0)).alias("total"),
            )
        )
    return reduce(DataFrame.union, summaries)
