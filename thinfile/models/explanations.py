"""Build report tables and responses from the per-feature contributions added by ``RiskModel.explain``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    get,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    transform,
    when,
)

from thinfile.errors import InvalidInputError
from thinfile.functions.decisions import (
    DECISION_THRESHOLD,
    classify_risk,
    format_four_decimals,
)
from thinfile.functions.numeric import named
from thinfile.operators.reshape import stack_rows

MAX_REASONS = 3

# Contributions smaller than this are floating-point noise and are never reported as reasons.
CONTRIBUTION_TOLERANCE = 1e-9


def explode_contributions(
    explained_df: DataFrame, features: Sequence[str], *keep_cols: Column | str
) -> DataFrame:
    """Return one row per input row and ``feature``, with its ``feature_value`` and ``contribution``."""
    exploded_df = explained_df.select(
        *keep_cols,
        "feature_values",
        posexplode("contributions").alias("_index", "contribution"),
    )
    feature_cols = {
        "feature": get(lit(list(features)), "_index"),
        "feature_value": get("feature_values", "_index"),
    }
    return exploded_df.withColumns(feature_cols).drop("_index", "feature_values")


def rank_contribution_shifts(
    features: Sequence[str], previous: Column, current: Column
) -> Column:
    """Compare two explanations of a borrower, returning each feature's values and contribution ``shift``.

    The array is sorted by shift, descending. Shifts that are equal to nine decimals are ordered by feature name.
    """

    def build_entry(feature: Column, index: Column) -> Column:
        shift = current["contributions"][index] - previous["contributions"][index]
        values = {
            "value_then": previous["feature_values"][index],
            "value_now": current["feature_values"][index],
        }
        return struct(
            *named(
                {
                    "order": -F.round(shift, 9),
                    "feature": feature,
                    **values,
                    "shift": shift,
                }
            )
        )

    return transform(
        sort_array(transform(lit(list(features)), build_entry)),
        lambda entry: entry.dropFields("order"),
    )


def contribution_map(features: Sequence[str]) -> Column:
    """Return a map column from feature name to contribution."""
    return map_from_arrays(lit(list(features)), "contributions")


def global_importance(explained_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by mean absolute contribution, and report the input row count in ``rows``."""
    means = [avg(F.abs(col("contributions")[index])) for index in range(len(features))]
    entries = [
        struct((-mean).alias("negated"), lit(name).alias("feature"))
        for name, mean in zip(features, means)
    ]
    summary_df = explained_df.agg(
        sort_array(array(*entries)).alias("ranked"), count("*").alias("rows")
    )
    return summary_df.select(
        "rows", posexplode("ranked").alias("index", "entry")
    ).select(
        "entry.feature",
        F.abs("entry.negated").alias("importance"),
        (col("index") + 1).alias("rank_no"),
        "rows",
    )


def feature_effects(explained_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Summarise each feature's contributions: their range, the fraction that increase risk, and their ``direction``.

    The direction is the correlation between contribution and feature value, so it is positive when higher values
    increase default risk. It is null if either is constant.
    """
    value = col("feature_value")
    contribution = col("contribution")
    both_vary = (F.min(value) < F.max(value)) & (
        F.max(contribution) - F.min(contribution) > CONTRIBUTION_TOLERANCE
    )
    correlation = covar_pop(value, contribution) / (
        stddev_pop(value) * stddev_pop(contribution)
    )
    aggregations = {
        "lowest": F.min(contribution),
        "highest": F.max(contribution),
        "towards_share": avg((contribution > CONTRIBUTION_TOLERANCE).cast("int")),
        "direction": when(both_vary, correlation),
    }
    return (
        explode_contributions(explained_df, features)
        .groupBy("feature")
        .agg(*named(aggregations))
    )


def top_reasons(
    explained_df: DataFrame,
    features: Sequence[str],
    key: str = "user_id",
    reasons: int = MAX_REASONS,
) -> DataFrame:
    """Return each row's top contributions 'towards' and 'away' from default, ranked per row without a shuffle."""
    if reasons < 1:
        raise InvalidInputError(
            f"The number of reasons must be at least 1, not {reasons}"
        )

    def top_contributions(sort_key: Column) -> dict[str, Column]:
        names = lit(list(features)).alias("feature")
        entries = arrays_zip(
            sort_key.alias("sort_key"), names, "feature_values", "contributions"
        )
        return {"pushes": F.slice(sort_array(entries), 1, reasons)}

    negated = transform("contributions", lambda contribution: -contribution)
    directions = {
        "towards": top_contributions(negated),
        "away": top_contributions(col("contributions")),
    }
    stacked_df = explained_df.select(key, stack_rows("direction", directions))
    ranked_df = stacked_df.select(
        key, "direction", posexplode("pushes").alias("index", "push")
    )
    return ranked_df.where(col("push.sort_key") < -CONTRIBUTION_TOLERANCE).select(
        key,
        "direction",
        (col("index") + 1).alias("rank_no"),
        "push.feature",
        col("push.feature_values").alias("feature_value"),
        col("push.contributions").alias("contribution"),
    )


def select_example_rows(
    scored_df: DataFrame, key: str = "user_id", threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the row with the lowest key in each risk class (high and low). ``scored_df`` is read twice."""
    min_keys_df = scored_df.groupBy(classify_risk("probability", threshold)).agg(
        F.min(key).alias(key)
    )
    # Safe to broadcast: one row per risk class.
    return scored_df.join(broadcast(min_keys_df.select(key)), key, "left_semi")


def decision_record(
    features: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> Column:
    """Build an applicant's response: the prediction, class probabilities and SHAP values, with numbers as strings."""
    probability = col("probability")
    contributions = col("contributions")
    class_probabilities = struct(
        format_four_decimals(1 - probability).alias("low_risk"),
        format_four_decimals(probability).alias("high_risk"),
    )
    shap_values = struct(
        *(
            format_four_decimals(contributions[index]).alias(name)
            for index, name in enumerate(features)
        )
    )
    return struct(
        classify_risk(probability, threshold).alias("prediction"),
        class_probabilities.alias("confidence_score"),
        shap_values.alias("feature_influence_shap"),
    )
