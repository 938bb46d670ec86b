"""Audits of a deployed model: group fairness, calibration and population stability."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    isnotnull,
    lit,
    log,
    map_from_arrays,
    map_from_entries,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from thinfile.errors import InvalidInputError
from thinfile.functions.decisions import predicted_class
from thinfile.functions.numeric import named
from thinfile.operators.labels import LABEL
from thinfile.operators.metrics import roc_auc_by
from thinfile.operators.ranking import exact_quantiles, cumulative_value_counts
from thinfile.operators.reshape import stack_rows
from thinfile.session import collect_bounded

BASELINE_BINS = 10


def _outcome_counts() -> dict[str, Column]:
    return {"labelled": F.count(LABEL), "defaults": count_if(col(LABEL) == 1)}


def bin_of(value: Column, edges: Column) -> Column:
    """Return the zero-based bin index of ``value``. Each bin includes its upper edge."""
    return size(F.filter(edges, lambda edge: value > edge))


def explode_group_memberships(attributes: Sequence[str]) -> Column:
    """Return a generator column with one (``attribute``, ``group_name``) row per attribute. Nulls map to 'unknown'."""
    group_names = {
        name: coalesce(col(name).cast("string"), lit("unknown")) for name in attributes
    }
    return stack_rows(
        "attribute",
        {attribute: {"group_name": name} for attribute, name in group_names.items()},
    )


def group_separation(
    scored_df: DataFrame, attributes: Sequence[str], score_cols: Sequence[str]
) -> DataFrame:
    """Compute the 'High Risk' rate and ``membership_auc`` for each group and score column.

    ``membership_auc`` is the probability that a group member scores higher than a non-member, so 0.5 means the scores
    do not separate the group. It is derived from the members' mean rank, so all groups share a single ranking.
    ``scored_df`` should already be materialized.
    """
    stacked_scores = stack_rows(
        "model_name", {name: {"score": col(name)} for name in score_cols}
    )
    scores_df = scored_df.select(*attributes, stacked_scores)
    keys = ["attribute", "group_name", "model_name"]
    counts_df = (
        scores_df.select("*", explode_group_memberships(attributes))
        .groupBy(*keys, "score")
        .agg(F.count("*").alias("members"))
    )
    member_count = col("members")
    group_size = F.sum("members")
    u_statistic = F.sum(
        member_count * (col("below") + col("rows") / 2)
    ) - group_size * (group_size / 2)
    metrics = {
        "borrowers": group_size,
        "high_risk_rate": F.sum(member_count * predicted_class("score")) / group_size,
        "membership_auc": try_divide(
            u_statistic / group_size, F.max("everyone") - group_size
        ),
    }
    ranked_df = counts_df.join(
        cumulative_value_counts(scores_df, "model_name", "score"),
        ["model_name", "score"],
    )
    return ranked_df.groupBy(*keys).agg(*named(metrics))


def group_fairness_report(
    scored_df: DataFrame, attributes: Sequence[str], threshold: float
) -> DataFrame:
    """Compute decision rates, error rates and AUC for each attribute value, plus an overall 'all' group.

    ``scored_df`` should already be materialized and must contain the label, ``margin``, ``probability`` and
    ``flipped_probability``.
    """
    keys = ["attribute", "group_name"]
    is_high_risk = predicted_class("probability", threshold)
    members_df = scored_df.withColumn("all", lit("all")).select(
        "*", explode_group_memberships([*attributes, "all"])
    )
    metrics = {
        "borrowers": F.count("*"),
        "high_risk_rate": avg(is_high_risk),
        "approval_ratio": avg(1 - is_high_risk),
        "gender_flips": count_if(
            is_high_risk != predicted_class("flipped_probability", threshold)
        ),
        **_outcome_counts(),
        "false_positive_rate": avg(when(col(LABEL) == 0, is_high_risk)),
        "false_negative_rate": avg(when(col(LABEL) == 1, 1 - is_high_risk)),
    }
    approval_ratio = try_divide(
        "approval_ratio", scored_df.agg(avg(1 - is_high_risk)).scalar()
    )
    rates_df = (
        members_df.groupBy(*keys)
        .agg(*named(metrics))
        .withColumn("approval_ratio", approval_ratio)
    )
    # Round so that mathematically equal margins tie despite floating-point error.
    return rates_df.join(
        roc_auc_by(members_df, F.round("margin", 6), keys), keys, "left"
    )


def calibration_curve(scored_df: DataFrame, num_bands: int) -> DataFrame:
    """Compare predicted and observed default rates in equal-width ``probability`` bands, including empty bands."""
    if not 1 <= num_bands <= 1_000:
        raise InvalidInputError(
            f"The number of bands must be from 1 to 1,000, not {num_bands}"
        )
    probability = col("probability")
    band_no = col("band_no")
    predicted_rate = avg(when(isnotnull(LABEL), probability))
    observed_rate = avg(LABEL)
    metrics = {
        "lower_edge": (band_no - 1) / num_bands,
        "upper_edge": band_no / num_bands,
        "borrowers": F.count(probability),
        **_outcome_counts(),
        "predicted_rate": predicted_rate,
        "observed_rate": observed_rate,
        "gap": predicted_rate - observed_rate,
        "brier_score": avg((probability - col(LABEL)) ** 2),
    }
    edges = lit([i / num_bands for i in range(1, num_bands + 1)])
    banded_df = scored_df.select(
        (bin_of(probability, edges) + 1).alias("band_no"), probability, LABEL
    )
    all_bands_df = scored_df.sparkSession.range(1, num_bands + 1, 1, 1).select(
        col("id").cast("int").alias("band_no")
    )
    return (
        banded_df.unionByName(all_bands_df, allowMissingColumns=True)
        .groupBy(band_no)
        .agg(*named(metrics))
    )


def _baseline_bins(
    values_df: DataFrame, measures: Sequence[str]
) -> tuple[Column, Column]:
    """Return array columns with the distinct baseline deciles and baseline bin counts for each row's ``measure``."""

    def lookup_by_measure(arrays: Mapping[str, list], element_type: str) -> Column:
        map_values = F.array(
            *(lit(array).cast(f"array<{element_type}>") for array in arrays.values())
        )
        return map_from_arrays(lit(list(arrays)), map_values)[col("measure")]

    max_rows = BASELINE_BINS * len(measures)
    deciles = sorted(
        collect_bounded(
            exact_quantiles(values_df, "measure", "value", BASELINE_BINS),
            max_rows,
            "deciles",
        )
    )
    edges = {
        name: [row.value for row in deciles if row.measure == name] for name in measures
    }
    bin_counts_df = values_df.groupBy(
        "measure", bin_of(col("value"), lookup_by_measure(edges, "double"))
    ).count()
    count_by_bin = {
        (name, bin_no): count
        for name, bin_no, count in collect_bounded(bin_counts_df, max_rows, "bins")
    }
    counts = {
        name: [
            count_by_bin.get((name, bin_no), 0)
            for bin_no in range(len(edges[name]) + 1)
        ]
        for name in measures
    }
    return lookup_by_measure(edges, "double"), lookup_by_measure(counts, "long")


def stability_bins(baseline_df: DataFrame, applicants_df: DataFrame) -> DataFrame:
    """Compute bin edges and applicant and baseline shares per ``month_index``, measure and baseline decile bin.

    ``baseline_df`` should already be materialized, and each of its columns is treated as a measure. Bin counts are
    smoothed by adding 0.5, so no share is 0.
    """
    stacked_values = stack_rows(
        "measure", {name: {"value": F.round(name, 6)} for name in baseline_df.columns}
    )
    edges, baseline_counts = _baseline_bins(
        baseline_df.select(stacked_values), baseline_df.columns
    )
    keys = ["month_index", "measure"]
    bin_no = col("bin_no")
    num_bins = size(baseline_counts)
    binned_df = applicants_df.select("month_index", stacked_values).withColumn(
        "bin", bin_of(col("value"), edges)
    )
    counts_df = binned_df.groupBy(*keys, "bin").count()
    monthly_df = counts_df.groupBy(*keys).agg(
        F.sum("count").alias("applicants"),
        map_from_entries(collect_list(struct("bin", "count"))).alias("counts"),
    )
    baseline_total = aggregate(
        baseline_counts, lit(0).cast("long"), lambda acc, count: acc + count
    )
    columns = {
        "lower_edge": get(edges, bin_no - 1),
        "upper_edge": get(edges, bin_no),
        "applicant_share": (zeroifnull(col("counts")[bin_no]) + 0.5)
        / (col("applicants") + 0.5 * num_bins),
        "baseline_share": (col("baseline_count") + 0.5)
        / (baseline_total + 0.5 * num_bins),
    }
    all_bins_df = monthly_df.select(
        "*", posexplode(baseline_counts).alias("bin_no", "baseline_count")
    )
    return all_bins_df.select(*keys, "applicants", bin_no, *named(columns))


def population_stability_index(bins_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per month and measure from the output of ``stability_bins``."""
    actual = col("applicant_share")
    expected = col("baseline_share")
    psi = F.sum((actual - expected) * log(actual / expected))
    return bins_df.groupBy("month_index", "measure", "applicants").agg(psi.alias("psi"))
