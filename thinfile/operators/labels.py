"""Loan default labels, taken from observed outcomes or sampled from a proxy probability when the outcome is unknown."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, when

from thinfile.functions.draws import SEED, bernoulli, normal
from thinfile.functions.numeric import clip, finite_or_null
from thinfile.operators.scaling import fit_scales

LABEL = "loan_default"
PROXY_NOISE = 0.05
BEHAVIOR_PROXY_INPUTS = (
    "debt_burden_ratio",
    "loan_repayment_consistency",
    "income_consistency_score",
)


def is_known_outcome(outcome_col: str) -> Column:
    """Return whether the outcome is 0 or 1. Any other value is unknown and is never treated as a default."""
    return col(outcome_col).isin(0, 1)


def loan_default_label() -> Column:
    """Derive the label from ``loan_repaid``, returning null if the outcome is unknown."""
    return when(is_known_outcome("loan_repaid"), 1 - col("loan_repaid"))


def filter_labelled_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a known outcome, deriving ``loan_default`` from ``loan_repaid`` if the column is missing."""
    if LABEL in df.columns:
        return df.where(is_known_outcome(LABEL))
    return df.where(is_known_outcome("loan_repaid")).withColumn(
        LABEL, loan_default_label()
    )


def borrower_outcomes(loans: DataFrame) -> DataFrame:
    """Return one row per user with a closed loan, labelled as a default if any of their loans defaulted."""
    return filter_labelled_rows(loans).groupBy("user_id").agg(F.max(LABEL).alias(LABEL))


def sample_labels(scored_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``sampled_default``, a Bernoulli sample with probability ``default_prob``."""
    return scored_df.withColumn(
        "sampled_default", bernoulli("default_prob", "user_id", "scorecard label", seed)
    )


def tier_proxy_probability() -> Column:
    """Estimate a rough default probability from income tier (1..3) and debt burden; null if either is missing."""
    income_risk = 0.4 * (3 - col("income_tier")) / 2
    return clip(
        income_risk + 0.6 * clip(finite_or_null("debt_burden"), 0.0, 1.0), 0.05, 0.95
    )


def tier_proxy_labels(personas: DataFrame, seed: int = SEED) -> DataFrame:
    """Keep observed labels and sample the rest from the tier proxy, recording the origin in ``label_source``."""
    observed_label = loan_default_label()
    proxy_df = personas.withColumn(
        "proxy_prob", when(observed_label.isNull(), tier_proxy_probability())
    )
    source = (
        when(observed_label.isNotNull(), "observed")
        .when(col("proxy_prob").isNotNull(), "proxy")
        .otherwise("none")
    )
    label = coalesce(
        observed_label, bernoulli("proxy_prob", "user_id", "tier proxy label", seed)
    )
    return proxy_df.withColumns({"label_source": source, LABEL: label})


def behavior_proxy_labels(
    features: DataFrame, seed: int = SEED, noise_std: float = PROXY_NOISE
) -> DataFrame:
    """Sample labels from debt burden, missed repayments and income volatility, plus noise for unobserved factors.

    ``features`` is read twice, so it should be materialized.
    """
    [debt_scale] = fit_scales(features, ["debt_burden_ratio"])
    missed_rate = 1 - col("loan_repayment_consistency")
    income_volatility = 1 - col("income_consistency_score")
    noisy_prob = col("base_prob") + noise_std * normal(
        "user_id", "behavior proxy noise", seed
    )
    return (
        features.withColumn(
            "base_prob",
            0.5 * debt_scale.min_max() + 0.35 * missed_rate + 0.15 * income_volatility,
        )
        .withColumn("final_prob", clip(noisy_prob, 0.01, 0.95))
        .withColumn(
            LABEL, bernoulli("final_prob", "user_id", "behavior proxy label", seed)
        )
    )


def default_rate(labelled_df: DataFrame) -> DataFrame:
    """Return a single row with the labelled row count, the default count and the default rate."""
    return labelled_df.agg(
        count(LABEL).alias("labelled"),
        count_if(col(LABEL) == 1).alias("defaults"),
        avg(LABEL).alias("default_rate"),
    )


class ClassBalance(NamedTuple):
    """Class counts and the sample weights that correct for class imbalance."""

    repaid: int
    defaults: int

    @classmethod
    def of(cls, labelled_df: DataFrame) -> "ClassBalance":
        """Count the rows in each class."""
        return cls(
            *labelled_df.agg(
                count_if(col(LABEL) == 0), count_if(col(LABEL) == 1)
            ).first()
        )

    @property
    def rows(self) -> int:
        """The number of labelled rows."""
        return self.repaid + self.defaults

    def boosting_weight(self) -> Column:
        """Return a weight of ``repaid / defaults`` for defaults and 1 for repaid loans."""
        return when(col(LABEL) == 1, self.repaid / max(self.defaults, 1)).otherwise(1.0)

    def balanced_weight(self) -> Column:
        """Return the balanced class weight, ``rows / (2 * class count)``."""
        return self.rows / (
            2.0
            * when(col(LABEL) == 1, max(self.defaults, 1)).otherwise(
                max(self.repaid, 1)
            )
        )
