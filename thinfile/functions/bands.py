"""Buckets, tiers and risk bands. Null, NaN and infinite inputs are treated as missing."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, greatest, least, lit, when

from thinfile.errors import InvalidInputError
from thinfile.functions.numeric import column, is_finite, logistic

AGE_EDGES = (17, 25, 35, 50, 66)
AGE_GROUPS = ("18-25", "26-35", "36-50", "51+")

# Bucket edges (monthly income in rupees) and tier labels for each scale.
INCOME_SCALES = {
    "default": ((-1, 20_000, 50_000, math.inf), (0, 1, 2)),
    "advisor": ((-1, 20_000, 50_000, math.inf), (1, 2, 3)),
    "persona": ((-1, 30_000, 70_000, math.inf), (1, 2, 3)),
}

# Inclusive upper bounds on the debt-to-income ratio for the first four of five debt risk levels.
DEBT_LEVEL_LIMITS = (0.4, 0.6, 0.9, 1.5)

# Discretionary spending risk, indexed by spending tier (0..2) and then income tier (0..2).
SPENDING_RISK = ((0, 0, 0), (2, 1, 0), (2, 2, 1))


def bucketize(
    value: Column | str, edges: Sequence[float], labels: Sequence, right: bool = True
) -> Column:
    """Return the label of the bucket ``(a, b]``, or ``[a, b)`` if not ``right``; null if missing or out of range."""
    if len(edges) != len(labels) + 1 or list(edges) != sorted(edges):
        raise InvalidInputError(
            "Buckets need rising edges, one more than there are labels"
        )
    value = column(value)
    bucket = when(~is_finite(value), None)
    for edge, label in zip(edges, (None, *labels)):
        if edge > -math.inf:
            bucket = bucket.when(value <= edge if right else value < edge, label)
    return bucket


def risk_band(
    value: Column | str, low: float, high: float, rising: bool = True
) -> Column:
    """Return 0 below ``low``, 1 in ``[low, high)``, else 2. Use ``rising=False`` to reverse when higher is safer."""
    return bucketize(
        value,
        (-math.inf, low, high, math.inf),
        (0, 1, 2) if rising else (2, 1, 0),
        right=False,
    )


def age_group(age: Column | str) -> Column:
    """Return the matching ``AGE_GROUPS`` label; null outside 18..66."""
    return bucketize(age, AGE_EDGES, AGE_GROUPS)


def income_tier(monthly_income: Column | str, scale: str = "default") -> Column:
    """Return the income tier on the given scale from ``INCOME_SCALES``."""
    return bucketize(monthly_income, *INCOME_SCALES[scale])


def granular_debt_risk(debt_burden: Column | str) -> Column:
    """Return the debt risk level, 0..4. A missing debt burden maps to the highest level."""
    max_level = len(DEBT_LEVEL_LIMITS)
    return coalesce(
        bucketize(debt_burden, (-math.inf, *DEBT_LEVEL_LIMITS), range(max_level)),
        lit(max_level),
    )


def contextual_risk(spending_tier: Column | str, income_tier: Column | str) -> Column:
    """Look up the spending risk for a spending tier and income tier; null unless both are 0, 1 or 2."""
    spending = column(spending_tier)
    income = column(income_tier)
    lookup = lit([list(row) for row in SPENDING_RISK])
    return when(
        spending.isin(0, 1, 2) & income.isin(0, 1, 2),
        lookup[spending.cast("int")][income.cast("int")],
    )


def default_probability(total_risk: Column | str) -> Column:
    """Convert scorecard points to a probability of default; 20 points maps to 0.5."""
    return logistic(0.25 * column(total_risk) - 5.0)


def cap_tenure(
    tenure_months: Column | str, age: Column | str, start_age: int = 18
) -> Column:
    """Clamp employment tenure to [0, months since ``start_age``], to one decimal place; null if an input is missing."""
    max_tenure = (column(age).cast("double") - start_age) * 12
    capped = greatest(least(tenure_months, max_tenure), lit(0.0))
    return when(is_finite(tenure_months) & is_finite(age), bround(capped, 1))
