"""Scorecard inputs, derived from the ledger in a single aggregation."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, stddev_samp, try_divide, when

from thinfile.errors import InvalidInputError
from thinfile.functions.bands import bucketize, risk_band
from thinfile.functions.money import paise_to_rupees, sum_paise
from thinfile.functions.numeric import named, ratio_or_zero, total
from thinfile.operators.joins import attach_features
from thinfile.operators.ledger import (
    MONTHS_PER_YEAR,
    in_category,
    is_credit,
    is_debit,
    with_paise,
)

# The bills that a household is expected to pay.
HOUSEHOLD_BILLS = ("Electricity Bill", "Mobile Recharge", "Gas Bill", "Rent Payment")

# Maps each spending tier column to its ledger category.
SPENDING_TIERS = {
    "ott_spending_tier": "ott",
    "food_delivery_tier": "food",
    "ride_hailing_tier": "ride_hailing",
}

# Tier boundaries in rupees per month: uniform for the full scorecard, per category for the compact scorecard.
UNIFORM_TIER_EDGES = (-math.inf, 0.99, 400, math.inf)
CATEGORY_TIER_EDGES = {
    "ott": (400, 1000),
    "food": (1000, 5000),
    "ride_hailing": (500, 2000),
}

_SUMMED_CATEGORIES = ("loan_emi", "skill_spend", *SPENDING_TIERS.values())
_BILL_COUNT_COLUMNS = {
    f"bill_{index}_rows": bill for index, bill in enumerate(HOUSEHOLD_BILLS)
}


def _monthly_spend(category: str, num_months: int) -> Column:
    if num_months < 1:
        raise InvalidInputError(f"The month count must be at least 1, not {num_months}")
    return col(f"{category}_total") / num_months


def additive_totals() -> dict[str, Column]:
    """Return the aggregate expressions used by both scorecards. Monthly results add up exactly to per-user totals."""
    count_cols = {
        **_BILL_COUNT_COLUMNS,
        "bnpl_rows": "BNPL Repayment",
        "utility_rows": "Utility Bill",
    }
    return {
        "credit_paise": sum_paise(is_credit()),
        "debit_paise": sum_paise(is_debit()),
        **{
            f"{category}_paise": sum_paise(in_category(category))
            for category in _SUMMED_CATEGORIES
        },
        **{
            name: count_if(col("description") == description)
            for name, description in count_cols.items()
        },
    }


def _attach_totals(
    profiles_df: DataFrame, sums_df: DataFrame, credit_steadiness: Column
) -> DataFrame:
    totals = {
        **{
            f"{name}_total": paise_to_rupees(f"{name}_paise")
            for name in ("credit", "debit", *_SUMMED_CATEGORIES)
        },
        "credit_steadiness": credit_steadiness,
        "bills_paid": total(
            (col(name) > 0).cast("int") for name in _BILL_COUNT_COLUMNS
        ),
        "pays_bnpl": (col("bnpl_rows") > 0).cast("int"),
        "pays_utility": (col("utility_rows") > 0).cast("int"),
    }
    return attach_features(profiles_df, sums_df.select("user_id", *named(totals)))


def with_totals(profiles_df: DataFrame, categorized_df: DataFrame) -> DataFrame:
    """Add the ledger totals needed by either scorecard to each profile, defaulting to 0 if it has no ledger rows.

    Unused totals are removed by column pruning, so they add no cost.
    """
    credit_amount = when(is_credit(), col("amount"))
    credit_steadiness = (
        1 - try_divide(stddev_samp(credit_amount), avg(credit_amount))
    ).alias("steadiness")
    sums_df = (
        with_paise(categorized_df)
        .groupBy("user_id")
        .agg(*named(additive_totals()), credit_steadiness)
    )
    return _attach_totals(profiles_df, sums_df, col("steadiness"))


def with_monthly_totals(profiles_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Add the same columns as ``with_totals``, computed from monthly ``additive_totals``.

    ``credit_steadiness`` is set to 0; it does not contribute to the score.
    """
    sums_df = monthly_df.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in additive_totals())
    )
    return _attach_totals(profiles_df, sums_df, lit(0.0))


def with_full_indicators(
    totals_df: DataFrame, num_months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Add the full scorecard's ledger inputs to the result of ``with_totals``."""
    indicators = {
        "income_consistency": col("credit_steadiness"),
        "utility_payment_ratio": col("bills_paid") / len(HOUSEHOLD_BILLS),
        "debt_burden": ratio_or_zero("loan_emi_total", "credit_total"),
    }
    for tier, category in SPENDING_TIERS.items():
        indicators[tier] = bucketize(
            _monthly_spend(category, num_months), UNIFORM_TIER_EDGES, (0, 1, 2)
        )
    return totals_df.withColumns(indicators)


def with_compact_indicators(
    totals_df: DataFrame, num_months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Add the compact scorecard's inputs to the result of ``with_totals``. Null profile values default to 0.

    A stated repayment rate counts only if the ledger has a matching payment. Zero income is treated as one rupee.
    """
    income = when(col("credit_total") == 0, 1.0).otherwise(col("credit_total"))
    indicators = {
        "debt_burden": col("loan_emi_total") / income,
        "transaction_to_income_ratio": col("debit_total") / income,
        "skill_spend": col("skill_spend_total"),
        "bnpl_repayment_rate": col("bnpl_repayment_rate") * col("pays_bnpl"),
        "utility_payment_ratio": col("stated_utility_ratio") * col("pays_utility"),
    }
    for tier, category in SPENDING_TIERS.items():
        indicators[tier] = risk_band(
            _monthly_spend(category, num_months), *CATEGORY_TIER_EDGES[category]
        )
    stated_cols = [
        "income_tier",
        "tax_payment_timeliness",
        "bnpl_repayment_rate",
        "stated_utility_ratio",
    ]
    return totals_df.fillna(0, stated_cols).withColumns(indicators)
