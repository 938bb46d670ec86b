"""DuckDB SQL for the rule-based scorecards. Queries reference the input tables by name."""

from thinfile.operators.scorecards import FULL_WEIGHTS
from thinfile.plans.features_sql import CATEGORIZED_LEDGER_SQL, sum_money_sql


def _ascending_band_sql(expr: str, low: float, high: float) -> str:
    return f"CASE WHEN isfinite({expr}) THEN if({expr} >= {low}e0, 1, 0) + if({expr} >= {high}e0, 1, 0) END"


def _descending_band_sql(expr: str, low: float, high: float) -> str:
    return f"2 - {_ascending_band_sql(expr, low, high)}"


def _tier_above_sql(expr: str, low: float, high: float) -> str:
    tier_sql = f"if({expr} > {low}e0, 1, 0) + if({expr} > {high}e0, 1, 0)"
    return f"CASE WHEN isfinite({expr}) AND {expr} > -1 THEN {tier_sql} END"


def _spending_risk_sql(tier_col: str) -> str:
    risk_sql = f"CASE {tier_col} WHEN 0 THEN 0 WHEN 1 THEN 2 - income_tier WHEN 2 THEN if(income_tier = 2, 1, 2) END"
    return f"CASE WHEN income_tier IN (0, 1, 2) THEN {risk_sql} END"


_AGE_GROUP_SQL = """CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
    WHEN age BETWEEN 36 AND 50 THEN '36-50' WHEN age BETWEEN 51 AND 66 THEN '51+' END AS age_group"""

_DEFAULT_PROB_SQL = "1 / (1 + exp(5 - 0.25e0 * total_risk)) AS default_prob"

_BAND_COLUMNS_SQL = f"""
    {_ascending_band_sql("debt_burden", 0.4, 0.6)} AS debt_risk,
    {_descending_band_sql("utility_payment_ratio", 0.6, 0.9)} AS utility_risk,
    {_descending_band_sql("asset_diversity", 1, 4)} AS asset_diversity_risk,
    {_descending_band_sql("earner_density", 1.5, 2)} AS earner_density_risk,
    {_descending_band_sql("app_diversity", 10, 25)} AS app_diversity_risk,
    {_ascending_band_sql("clickstream_volatility", 0.3, 0.6)} AS clickstream_risk,
    {_descending_band_sql("bnpl_repayment_rate", 0.5, 0.8)} AS bnpl_risk,
    {_ascending_band_sql("peer_default_exposure", 0.2, 0.5)} AS peer_risk,
    {_descending_band_sql("financial_coping_ability", 3, 4)} AS financial_coping_risk,
    {_ascending_band_sql("local_unemployment_rate", 0.12, 0.2)} AS unemployment_risk,
    {_descending_band_sql("urbanization_score", 0.6, 0.8)} AS urban_risk"""


def _full_scorecard_sql(source_sql: str, columns_sql: str) -> str:
    return f"""
    SELECT *, {_DEFAULT_PROB_SQL} FROM (
        SELECT *, CAST(1.3 * (debt_risk + utility_risk + asset_diversity_risk + earner_density_risk)
            + 1.2 * income_tier_risk
            + device_risk + app_diversity_risk + clickstream_risk + bnpl_risk + peer_risk + financial_coping_risk
            + 0.8 * (ott_risk + food_risk + ride_risk) + 0.7 * (unemployment_risk + urban_risk) AS DOUBLE) AS total_risk
        FROM (SELECT {columns_sql}, {_BAND_COLUMNS_SQL}, 2 - income_tier AS income_tier_risk, device_tier AS device_risk,
                     {_spending_risk_sql("ott_spending_tier")} AS ott_risk,
                     {_spending_risk_sql("food_delivery_tier")} AS food_risk,
                     {_spending_risk_sql("ride_hailing_tier")} AS ride_risk
              FROM ({source_sql})))"""


RISK_BANDS_SQL = f"SELECT user_id, {_BAND_COLUMNS_SQL} FROM survey_profiles"

APPLICANT_TIERS_SQL = f"""
SELECT user_id, {_AGE_GROUP_SQL},
       {_tier_above_sql("monthly_income_rs", 20000, 50000)} AS income_tier_default,
       1 + {_tier_above_sql("monthly_income_rs", 20000, 50000)} AS income_tier_advisor,
       1 + {_tier_above_sql("monthly_income_rs", 30000, 70000)} AS income_tier_persona,
       CASE WHEN isfinite(employment_tenure) AND age IS NOT NULL
            THEN round_even(greatest(least(employment_tenure, (age - 18e0) * 12), 0) * 10, 0) / 10 END AS capped_tenure
FROM survey_profiles
"""

_WITH_COMPOSITE_TIER_SQL = """
SELECT *, [0, 1, 1, 2, 2][1 + if(isfinite(income_consistency) AND income_consistency >= 0.7e0, 1, 0)
    + if(formal_income_evidence = 3, 1, 0) + if(isfinite(skill_spend) AND skill_spend >= 1000, 1, 0)
    + if(isfinite(employment_tenure) AND employment_tenure > 24, 1, 0)] AS income_tier
FROM survey_profiles"""

PROFILE_SCORECARD_SQL = _full_scorecard_sql(
    _WITH_COMPOSITE_TIER_SQL, "user_id, income_tier"
)

EXPERT_WEIGHTED_RISK_SQL = f"""
SELECT user_id, debt AS debt_risk, spending AS spending_risk_sum, behavioral AS behavioral_risk_sum,
       CAST(0.3 * debt + 0.25 * income_tier_risk + 0.15 * utility_risk + 0.1 * spending + 0.2 * behavioral AS DOUBLE)
           AS custom_weighted_risk
FROM (SELECT user_id, income_tier_risk, utility_risk,
             CASE WHEN NOT isfinite(debt_burden) THEN 4 WHEN debt_burden <= 0.4e0 THEN 0
                  WHEN debt_burden <= 0.6e0 THEN 1 WHEN debt_burden <= 0.9e0 THEN 2
                  WHEN debt_burden <= 1.5e0 THEN 3 ELSE 4 END AS debt,
             CAST(list_sum([0, ott_risk, food_risk, ride_risk]) AS INTEGER) AS spending,
             CAST(list_sum([0, device_risk, app_diversity_risk, clickstream_risk, bnpl_risk, peer_risk,
                            financial_coping_risk]) AS INTEGER) AS behavioral
      FROM ({PROFILE_SCORECARD_SQL}) JOIN survey_profiles USING (user_id))
"""

PORTFOLIO_SUMMARY_SQL = f"""
SELECT count(*) AS borrowers, count(*) FILTER (WHERE loan_default IN (0, 1)) AS labelled,
       count(*) FILTER (WHERE loan_default = 1) AS defaults,
       avg(loan_default) FILTER (WHERE loan_default IN (0, 1)) AS default_rate,
       count(total_risk) AS scored, avg(total_risk) AS mean_total_risk, avg(age) AS mean_age
FROM ({PROFILE_SCORECARD_SQL}) JOIN survey_profiles USING (user_id)
"""

PERSONA_RISK_FEATURES_SQL = f"""
SELECT user_id, {_AGE_GROUP_SQL}, {_ascending_band_sql("debt_burden", 0.4, 0.6)} AS debt_risk,
       {_descending_band_sql("utility_payment_ratio", 0.6, 0.9)} AS utility_risk,
       {_descending_band_sql("bnpl_repayment_rate", 0.5, 0.8)} AS bnpl_risk,
       {_ascending_band_sql("peer_default_exposure", 0.2, 0.5)} AS peer_risk,
       3 - income_tier AS income_tier_risk, {_descending_band_sql("device_tier", 3, 5)} AS device_risk
FROM persona_profiles
"""

VALUE_DISTRIBUTION_SQL = f"""
WITH cells AS (
    SELECT 'age_group' AS column_name, age_group AS value_text FROM ({APPLICANT_TIERS_SQL})
    UNION ALL SELECT 'debt_risk', CAST(debt_risk AS VARCHAR) FROM ({RISK_BANDS_SQL})
    UNION ALL SELECT 'description', description FROM upi_transactions)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value_text) AS INTEGER) AS rank_no
FROM (SELECT column_name, value_text, count(*) AS n_rows FROM cells WHERE value_text IS NOT NULL GROUP BY ALL)
"""

_LEDGER_TOTALS_SQL = f"""
SELECT user_id, {sum_money_sql("txn_type = 'CREDIT'")} AS credits, {sum_money_sql("txn_type = 'DEBIT'")} AS debits,
       {sum_money_sql("category = 'loan_emi'")} AS instalments, {sum_money_sql("category = 'skill_spend'")} AS skill_spend,
       {sum_money_sql("category = 'ott'")} / 12 AS ott, {sum_money_sql("category = 'food'")} / 12 AS food,
       {sum_money_sql("category = 'ride_hailing'")} / 12 AS rides,
       stddev_samp(amount) FILTER (WHERE txn_type = 'CREDIT')
           / nullif(avg(amount) FILTER (WHERE txn_type = 'CREDIT'), 0) AS cv,
       count(DISTINCT description)
           FILTER (WHERE description IN ('Electricity Bill', 'Mobile Recharge', 'Gas Bill', 'Rent Payment')) AS bills,
       bool_or(description = 'BNPL Repayment') AS has_bnpl, bool_or(description = 'Utility Bill') AS has_utility
FROM credit_data LEFT JOIN ({CATEGORIZED_LEDGER_SQL}) USING (user_id) GROUP BY user_id"""

LEDGER_INDICATORS_SQL = f"""
SELECT user_id, coalesce(1 - cv, 0) AS income_consistency, bills / 4 AS utility_payment_ratio,
       coalesce(instalments / nullif(credits, 0), 0) AS debt_burden,
       {_tier_above_sql("ott", 0.99, 400)} AS ott_spending_tier, {_tier_above_sql("food", 0.99, 400)} AS food_delivery_tier,
       {_tier_above_sql("rides", 0.99, 400)} AS ride_hailing_tier
FROM ({_LEDGER_TOTALS_SQL})
"""

LEDGER_SCORECARD_FULL_SQL = _full_scorecard_sql(
    f"SELECT * FROM credit_data JOIN ({LEDGER_INDICATORS_SQL}) USING (user_id)",
    f"""user_id, {_AGE_GROUP_SQL}, income_consistency, utility_payment_ratio, debt_burden,
        ott_spending_tier, food_delivery_tier, ride_hailing_tier""",
)

_WEIGHT_CASES_SQL = " ".join(
    f"WHEN '{risk}' THEN {weight}e0" for risk, weight in FULL_WEIGHTS.items()
)

SCORECARD_REASONS_SQL = f"""
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY points DESC, risk) AS INTEGER) AS rank_no,
       risk, level, points
FROM (SELECT *, level * CASE risk {_WEIGHT_CASES_SQL} END AS points
      FROM (UNPIVOT ({LEDGER_SCORECARD_FULL_SQL}) ON {", ".join(FULL_WEIGHTS)} INTO NAME risk VALUE level))
WHERE total_risk IS NOT NULL AND points > 0 QUALIFY rank_no <= 3
"""

LEDGER_SCORECARD_COMPACT_SQL = f"""
SELECT *, {_DEFAULT_PROB_SQL} FROM (
    SELECT *, CAST(1.3 * debt_risk + 1.2 * income_tier_risk + 1.5 * tax_timeliness_risk AS DOUBLE) AS total_risk
    FROM (SELECT user_id, instalments / income AS debt_burden, debits / income AS transaction_to_income_ratio,
                 skill_spend, {_ascending_band_sql("ott", 400, 1000)} AS ott_spending_tier,
                 {_ascending_band_sql("food", 1000, 5000)} AS food_delivery_tier,
                 {_ascending_band_sql("rides", 500, 2000)} AS ride_hailing_tier,
                 if(has_bnpl, coalesce(bnpl_repayment_rate, 0), 0) AS bnpl_repayment_rate,
                 if(has_utility, coalesce(stated_utility_ratio, 0), 0) AS utility_payment_ratio,
                 {_ascending_band_sql("instalments / income", 0.4, 0.6)} AS debt_risk,
                 2 - coalesce(income_tier, 0) AS income_tier_risk,
                 {_descending_band_sql("coalesce(tax_payment_timeliness, 0)", 0.7, 0.9)} AS tax_timeliness_risk
          FROM credit_data JOIN (SELECT *, if(credits = 0, 1, credits) AS income FROM ({_LEDGER_TOTALS_SQL})) USING (user_id)))
"""
