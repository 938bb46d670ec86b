"""Behaviour features: income, spending and repayment habits from a categorised ledger.

The ledger is first aggregated by ``monthly_activity`` into additive columns. Every feature is then a function of
sums over those months, so the same definitions work for the batch job, incremental loads, streams, single
statements and month-by-month replay.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    size,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from thinfile.functions.money import PAISE_PER_RUPEE, paise_to_rupees, sum_paise
from thinfile.functions.numeric import (
    EPSILON,
    named,
    ratio_or_zero,
    smoothed_ratio,
    weighted_sum,
)
from thinfile.operators.joins import attach_features
from thinfile.operators.ledger import (
    in_category,
    is_credit,
    is_debit,
    month_count,
    observed_months,
    with_paise,
)
from thinfile.operators.ranking import exclusive_running_sum
from thinfile.schemas import BEHAVIOR_FEATURES, PROFILE_COLUMNS
from thinfile.session import checkpoint

# Ledger descriptions that count as earned income.
WAGE_DESCRIPTIONS = ("Salary Credit", "Business Payout")

STEADY_INCOME_MAX_CV = 0.05
MAX_DEBT_BURDEN = 5.0
MIN_LEAVE_RUN_LENGTH = 8


@dataclass(frozen=True)
class BehaviorWeights:
    """Feature weights for the behaviour score, where a higher score is better.

    The weights apply to unscaled features, so with the defaults, food spending in rupees dominates the ratio features.
    """

    income_consistency_weight: float = 1.5
    food_spending_weight: float = 0.8
    ott_spending_weight: float = 0.5
    loan_repayment_consistency_weight: float = 2.0
    bnpl_repayment_consistency_weight: float = 1.5
    debt_burden_risk_weight: float = -2.5

    def score(self) -> Column:
        """Return the behaviour score as a weighted sum of the feature columns."""
        return weighted_sum(
            {
                "income_consistency_score": self.income_consistency_weight,
                "avg_monthly_food": self.food_spending_weight,
                "avg_monthly_ott": self.ott_spending_weight,
                "loan_repayment_consistency": self.loan_repayment_consistency_weight,
                "bnpl_repayment_consistency": self.bnpl_repayment_consistency_weight,
                "debt_burden_ratio": self.debt_burden_risk_weight,
            }
        )


def _income_consistency(
    num_months: Column, pay_sum: Column, pay_sum_sq: Column, epsilon: float = 0.0
) -> Column:
    """Return 1 for steady monthly pay, otherwise 1 / (1 + coefficient of variation).

    Only the sum and sum of squares (in paise) are needed, so months without pay are counted even if they have no row.
    Rounding error in the variance only matters near zero, where the score is 1 anyway.
    """
    variance = ratio_or_zero(
        num_months * pay_sum_sq - pay_sum * pay_sum, num_months * (num_months - 1)
    )
    mean = try_divide(pay_sum, num_months)
    cv = ratio_or_zero(
        sqrt(greatest(variance, lit(0.0))), mean + epsilon * PAISE_PER_RUPEE
    )
    return when(cv < STEADY_INCOME_MAX_CV, 1.0).otherwise(1.0 / (1.0 + cv))


def _cash_flow_aggregates() -> dict[str, Column]:
    return {
        "credit_paise": sum_paise(is_credit()),
        "debit_paise": sum_paise(is_debit()),
        "food_paise": sum_paise(in_category("food")),
        "ott_paise": sum_paise(in_category("ott")),
        "loan_payments": count_if(in_category("loan_emi")),
        "bnpl_payments": count_if(in_category("bnpl_emi")),
    }


def _is_wage() -> Column:
    return col("description").isin(*WAGE_DESCRIPTIONS) & (
        col("on_maternity_leave") == 0
    )


def _aggregate_monthly_wages(ledger_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate and checkpoint wages and leave per user and month.

    Also adds ``calendar``, the array of months in which any user had wages.
    """
    wage_aggs = {
        "wage_paise": sum_paise(_is_wage()),
        "has_wage": bool_or(_is_wage()),
        "on_leave": bool_or(col("on_maternity_leave").eqNullSafe(1)),
    }
    monthly_df = checkpoint(
        with_paise(ledger_df)
        .groupBy("user_id", "month_no")
        .agg(*named(wage_aggs | extra_aggs))
    )
    return monthly_df.withColumn(
        "calendar", observed_months(monthly_df.where("has_wage"))
    )


def _count_leave_months() -> Column:
    return count_if(col("on_leave") & array_contains("calendar", col("month_no")))


def _wage_consistency(excuse_leave: bool) -> Column:
    """Return an aggregate expression for wage consistency over the ``calendar`` months, or 0 if there are no wages.

    Leave months are excluded if ``excuse_leave`` is set.
    """
    num_months = F.max(size("calendar"))
    is_included = col("has_wage")
    if excuse_leave:
        num_months = num_months - _count_leave_months()
        is_included = is_included & ~col("on_leave")
    wage = when(is_included, col("wage_paise"))
    return when(
        bool_or(is_included),
        _income_consistency(num_months, F.sum(wage), F.sum(wage * wage), EPSILON),
    ).otherwise(0.0)


def _monthly_terms() -> dict[str, Column]:
    """Return one month's contribution to each of the sums used by ``_feature_expressions``."""
    credits = col("credit_paise")
    return {
        "credits": credits,
        "squared_credits": credits * credits,
        "paid_months": (credits > 0).cast("long"),
        "debits": col("debit_paise"),
        "food": col("food_paise"),
        "ott": col("ott_paise"),
        "loan_months": (col("loan_payments") > 0).cast("long"),
        "bnpl_months": (col("bnpl_payments") > 0).cast("long"),
    }


def _sum_monthly_terms() -> list[Column]:
    return [F.sum(term).alias(name) for name, term in _monthly_terms().items()]


def _feature_expressions() -> dict[str, Column]:
    income = paise_to_rupees("credits")
    debits = paise_to_rupees("debits")
    paid_months = col("paid_months")
    consistency = _income_consistency(
        paid_months, col("credits"), col("squared_credits")
    )
    return {
        "total_income": income,
        "total_debits": debits,
        "income_consistency_score": when(paid_months > 0, consistency).otherwise(0.0),
        "avg_monthly_food": ratio_or_zero(paise_to_rupees("food"), "months"),
        "avg_monthly_ott": ratio_or_zero(paise_to_rupees("ott"), "months"),
        "loan_repayment_consistency": ratio_or_zero("loan_months", "months"),
        "bnpl_repayment_consistency": ratio_or_zero("bnpl_months", "months"),
        "debt_burden_ratio": least(ratio_or_zero(debits, income), lit(MAX_DEBT_BURDEN)),
    }


def monthly_activity(
    categorized_df: DataFrame, keys: Sequence[str] = ("user_id",), **extra_aggs: Column
) -> DataFrame:
    """Aggregate sums and counts per key and month. Results of separate loads add up exactly to the full-ledger result."""
    return (
        with_paise(categorized_df)
        .groupBy(*keys, "month_no")
        .agg(*named(_cash_flow_aggregates() | extra_aggs))
    )


def features_from_sums(
    sums_df: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return ``months`` and the behaviour features, computed from each key's ``months`` and summed monthly terms."""
    return sums_df.select(
        *keys, col("months").cast("int"), *named(_feature_expressions())
    )


def activity_features(
    activity_df: DataFrame,
    num_months: Column | None,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Compute ``months`` and the behaviour features per key, measuring income consistency over paid months only.

    Averages are divided by ``num_months``, or by each key's own month count if it is None.
    """
    sums_df = activity_df.groupBy(*keys).agg(
        count("*").alias("months"), *_sum_monthly_terms()
    )
    if num_months is not None:
        sums_df = sums_df.withColumn("months", num_months)
    return features_from_sums(sums_df, keys)


def paid_month_features(categorized_df: DataFrame) -> DataFrame:
    """Compute the behaviour features for every ledger user without penalising unpaid months."""
    return activity_features(
        monthly_activity(categorized_df), month_count(categorized_df)
    )


def _strict_features(monthly_df: DataFrame, excuse_leave: bool) -> DataFrame:
    consistency = _wage_consistency(excuse_leave).alias("wage_consistency")
    sums_df = monthly_df.groupBy("user_id").agg(consistency, *_sum_monthly_terms())
    base_features = _feature_expressions()
    features = {
        **base_features,
        "income_consistency_score": col("wage_consistency"),
        "debt_burden_ratio": least(
            smoothed_ratio(paise_to_rupees("debits"), paise_to_rupees("credits")),
            lit(MAX_DEBT_BURDEN),
        ),
        "paid_month_score": base_features["income_consistency_score"],
    }
    return sums_df.withColumn("months", month_count(monthly_df)).select(
        "user_id", *named(features)
    )


def gap_penalized_features(
    categorized_df: DataFrame, excuse_leave: bool = False
) -> DataFrame:
    """Compute the behaviour features for every ledger user, penalising months without wages and spending without income.

    Wage consistency is measured over all months in which any user had wages, excluding the user's recorded leave if
    ``excuse_leave`` is set.
    """
    return _strict_features(
        _aggregate_monthly_wages(categorized_df, **_cash_flow_aggregates()),
        excuse_leave,
    ).drop("paid_month_score")


def point_in_time_features(
    categorized_df: DataFrame, start_months_df: DataFrame, known_from: Column
) -> DataFrame:
    """Compute features for distinct (``user_id``, ``start_month``) pairs, using only the rows known as of that month.

    ``known_from`` is the first start month for which a ledger row is available. Averages are divided by
    ``history_months``, the number of months for which any user's rows are available by then.
    """
    keys = ["user_id", "start_month"]
    start_month = col("start_month")
    activity_df = checkpoint(
        monthly_activity(
            categorized_df.withColumn("known_from", known_from),
            ["user_id", "known_from"],
        )
    )
    first_known_df = (
        activity_df.groupBy("month_no")
        .agg(F.min("known_from").alias("first"))
        .agg(collect_list("first"))
    )
    history_months = size(
        F.filter(
            lit(first_known_df.first()[0]).cast("array<long>"),
            lambda first_known: first_known <= start_month,
        )
    )
    as_of_df = start_months_df.join(activity_df, "user_id").where(
        col("known_from") <= start_month
    )
    monthly_df = as_of_df.groupBy(*keys, "month_no").agg(
        *(F.sum(name).alias(name) for name in _cash_flow_aggregates())
    )
    features_df = activity_features(monthly_df, history_months, keys).drop("months")
    return attach_features(
        start_months_df.withColumn("history_months", history_months),
        features_df,
        keys=keys,
    )


def cumulative_features(
    activity_df: DataFrame, users_df: DataFrame, calendar: Column
) -> DataFrame:
    """Compute each user's cumulative behaviour features as of the end of each month in the ``calendar`` array."""
    # Both sides have at most one row per user and month, so the window can reuse the join's partitioning by user.
    terms_by_month = map_from_entries(
        collect_list(struct("month_no", struct(*named(_monthly_terms()))))
    )
    activity_df = activity_df.join(users_df.select("user_id"), "user_id", "left_semi")
    histories_df = users_df.join(
        activity_df.groupBy("user_id").agg(terms_by_month.alias("_terms")),
        "user_id",
        "left",
    )
    user_months_df = histories_df.withColumn("_calendar", calendar).withColumn(
        "month_no", explode("_calendar")
    )
    terms_df = user_months_df.select(
        *users_df.columns,
        "month_no",
        try_element_at("_terms", "month_no").alias("_terms")
    )
    cumulative_window = (
        Window.partitionBy("user_id")
        .orderBy("month_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: coalesce(F.sum(col("_terms")[name]).over(cumulative_window), lit(0))
        for name in _monthly_terms()
    }
    cumulative_df = terms_df.withColumns(
        {"months": count("*").over(cumulative_window), **running_sums}
    )
    return cumulative_df.select(
        *users_df.columns, "month_no", *named(_feature_expressions())
    )


def build_behavior_table(
    profiles_df: DataFrame,
    features_df: DataFrame,
    weights: BehaviorWeights = BehaviorWeights(),
) -> DataFrame:
    """Build the training table of profiles, behaviour features and ``behavior_score``. Missing numbers default to 0."""
    table_df = attach_features(
        profiles_df.select(*PROFILE_COLUMNS).fillna(0),
        features_df.select("user_id", *BEHAVIOR_FEATURES),
    )
    return table_df.withColumn("behavior_score", weights.score())


def leave_adjusted_consistency(
    profiles_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Compute each profile's wage consistency with recorded leave treated as unpaid (strict) and excluded (fair)."""
    monthly_df = _aggregate_monthly_wages(
        ledger_df.where(_is_wage() | (col("on_maternity_leave") == 1))
    )
    scores_df = monthly_df.groupBy("user_id").agg(
        _count_leave_months().cast("int").alias("leave_months"),
        _wage_consistency(excuse_leave=False).alias("strict_score"),
        _wage_consistency(excuse_leave=True).alias("fair_score"),
    )
    return attach_features(profiles_df.select("user_id"), scores_df)


def _zero_credit_aggregates() -> dict[str, Column]:
    is_zero = col("amount").eqNullSafe(0)
    ends_run = (count_if(is_credit() & ~is_zero) > 0).cast("int")
    return {"zeros": count_if(is_credit() & is_zero), "ends_run": ends_run}


def _find_zero_credit_runs(
    profiles_df: DataFrame, monthly_df: DataFrame, min_run_length: int
) -> DataFrame:
    runs_df = (
        monthly_df.withColumn(
            "run", exclusive_running_sum("ends_run", ["user_id"], "month_no")
        )
        .groupBy("user_id", "run")
        .agg(F.sum("zeros").alias("length"))
    )
    longest_run_df = runs_df.groupBy("user_id").agg(
        F.max("length").alias("longest_zero_run")
    )
    gaps_df = attach_features(profiles_df.select("user_id"), longest_run_df)
    return gaps_df.withColumn(
        "leave_inferred", col("longest_zero_run") >= min_run_length
    )


def income_gaps(
    profiles_df: DataFrame,
    ledger_df: DataFrame,
    min_run_length: int = MIN_LEAVE_RUN_LENGTH,
) -> DataFrame:
    """Find each profile's longest run of zero-amount credits and flag runs long enough to suggest leave.

    Credits are ordered by month and amount. Zeros sort first within a month, so each month reduces to its zero count
    and whether another credit ends the run. The window runs over these monthly rows instead of individual credits.
    """
    monthly_df = (
        ledger_df.where(is_credit())
        .groupBy("user_id", "month_no")
        .agg(*named(_zero_credit_aggregates()))
    )
    return _find_zero_credit_runs(profiles_df, monthly_df, min_run_length)


def build_inferred_leave_table(
    profiles_df: DataFrame,
    categorized_df: DataFrame,
    cohort_filter: str,
    min_run_length: int,
) -> DataFrame:
    """Build the strict behaviour table, adjusting income consistency for inferred leave.

    Profiles that match ``cohort_filter`` and have inferred leave are scored on paid months only. Recorded leave is
    ignored. The output also includes ``leave_inferred`` and the unadjusted ``strict_score``.
    """
    monthly_df = _aggregate_monthly_wages(
        categorized_df.withColumn("on_maternity_leave", lit(0)),
        **_cash_flow_aggregates(),
        **_zero_credit_aggregates()
    )
    strict_df = attach_features(
        profiles_df.select(*PROFILE_COLUMNS).fillna(0),
        _strict_features(monthly_df, excuse_leave=False),
    )
    flagged_df = strict_df.join(
        _find_zero_credit_runs(
            profiles_df.where(cohort_filter), monthly_df, min_run_length
        ),
        "user_id",
        "left",
    )
    strict_score = col("income_consistency_score")
    leave_inferred = col("leave_inferred").eqNullSafe(True)
    fair_score = when(leave_inferred, col("paid_month_score")).otherwise(strict_score)
    table_df = flagged_df.withColumns(
        {
            "leave_inferred": leave_inferred,
            "strict_score": strict_score,
            "income_consistency_score": fair_score,
        }
    )
    behavior_score = BehaviorWeights().score().alias("behavior_score")
    return table_df.select(
        *PROFILE_COLUMNS,
        *BEHAVIOR_FEATURES,
        behavior_score,
        "leave_inferred",
        "strict_score"
    )
