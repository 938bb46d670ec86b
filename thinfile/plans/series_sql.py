"""DuckDB SQL for the monthly panel and its time-series features. Queries reference the input tables by name."""

from thinfile.plans.features_sql import (
    CATEGORIZED_LEDGER_SQL,
    NUMERIC_PROFILE_COLUMNS,
    sum_money_sql,
)
from thinfile.schemas import LEDGER_CATEGORIES, PROFILE_COLUMNS

CATEGORY_TOTALS_SQL = ", ".join(
    sum_money_sql(f"category = '{name}'") + f" AS {name}" for name in LEDGER_CATEGORIES
)

MONTHLY_PANEL_SQL = f"SELECT user_id, month_no, {CATEGORY_TOTALS_SQL} FROM ({CATEGORIZED_LEDGER_SQL}) GROUP BY ALL"

_PANEL_WITH_POSITION_SQL = f"""
SELECT *, row_number() OVER (u ORDER BY month_no) - (count(*) OVER u + 1) / 2 AS pos
FROM ({MONTHLY_PANEL_SQL}) WINDOW u AS (PARTITION BY user_id)"""

_UNPIVOTED_PANEL_SQL = f"UNPIVOT ({_PANEL_WITH_POSITION_SQL}) ON {', '.join(LEDGER_CATEGORIES)} INTO NAME category VALUE x"


def _longest_streak_sql(condition: str) -> str:
    flags_sql = f"string_agg(if({condition}, '#', ' '), '' ORDER BY month_no)"
    return f"CAST(length(list_max(string_split({flags_sql}, ' '))) AS INTEGER)"


def _active_mean_sql(column: str) -> str:
    return f"coalesce(avg({column}) FILTER (WHERE {column} > 0), 0)"


CATEGORY_STATS_SQL = f"""
SELECT user_id, category, {_active_mean_sql("x")} AS avg_monthly,
       coalesce(stddev_samp(x) FILTER (WHERE x > 0), 0) AS std_monthly,
       CAST(count(*) FILTER (WHERE x > 0) AS INTEGER) AS total_months_active, max(x) AS max_monthly
FROM ({_UNPIVOTED_PANEL_SQL}) GROUP BY user_id, category
"""

CATEGORY_TRENDS_SQL = f"""
SELECT user_id, category, if(count(*) > 1, regr_slope(x, pos), 0) AS trend,
       (arg_max(x, pos) - avg(x)) / (avg(x) + 1e-6) AS last_month_shock,
       {_longest_streak_sql("x < 1")} AS consecutive_zero_months
FROM ({_UNPIVOTED_PANEL_SQL}) GROUP BY user_id, category
"""

_CHANGE_COLUMNS_SQL = ", ".join(
    f"coalesce(({name} - lag({name}) OVER u) / (lag({name}) OVER u + 1e-6), 0) AS {name}_change"
    for name in LEDGER_CATEGORIES
)

MONTH_OVER_MONTH_SQL = f"""
SELECT user_id, month_no, lag(month_no) OVER u AS previous_month_no, {_CHANGE_COLUMNS_SQL}
FROM ({MONTHLY_PANEL_SQL}) WINDOW u AS (PARTITION BY user_id ORDER BY month_no)
"""

CHANGE_STREAKS_SQL = f"""
SELECT user_id, {_longest_streak_sql("misc_change > 0.1e0")} AS consecutive_months_increasing_misc_spend,
       {_longest_streak_sql("income_change < -0.1e0")} AS consecutive_months_decreasing_income
FROM ({MONTH_OVER_MONTH_SQL}) GROUP BY user_id
"""

SPENDING_RATIOS_SQL = f"""
SELECT user_id,
       avg(medical / nullif(income, 0)) AS medical_spend_pct_of_income,
       avg(shopping / nullif(income, 0)) AS shopping_spend_pct_of_income,
       avg(loan_emi / nullif(income, 0)) AS loan_repayment_pct_of_income,
       avg(skill_spend / discretionary) AS investment_to_discretionary_ratio,
       coalesce(sum((utility + loan_emi + bnpl_emi) / discretionary * pos ORDER BY pos) / nullif(sum(pos * pos), 0), 0)
           AS essential_to_discretionary_ratio_trend,
       ({_active_mean_sql("loan_emi")} + {_active_mean_sql("bnpl_emi")}) / ({_active_mean_sql("income")} + 1e-6)
           AS instalment_burden
FROM (SELECT *, shopping + ott + food + 1e-6 AS discretionary FROM ({_PANEL_WITH_POSITION_SQL})) GROUP BY user_id
"""

PEER_BENCHMARK_SQL = f"""
WITH users AS (
    SELECT user_id, income_tier, shopping_spend_pct_of_income AS shopping, medical_spend_pct_of_income AS medical
    FROM credit_data LEFT JOIN ({SPENDING_RATIOS_SQL}) USING (user_id)),
tiers AS (
    SELECT income_tier, avg(shopping) AS peer_avg_shopping_pct, avg(medical) AS peer_avg_medical_pct
    FROM users GROUP BY income_tier)
SELECT user_id, income_tier, peer_avg_shopping_pct, peer_avg_medical_pct,
       shopping / (peer_avg_shopping_pct + 1e-6) AS shopping_spend_vs_peer_ratio,
       medical / (peer_avg_medical_pct + 1e-6) AS medical_spend_vs_peer_ratio
FROM users LEFT JOIN tiers USING (income_tier)
"""

DIGITAL_FEATURES_SQL = """
SELECT user_id, coalesce(avg(avg_daily_screen_time_mins), 0) AS digital_avg_screen_time,
       coalesce(avg(minutes_finance / if(avg_daily_screen_time_mins = 0, 1, avg_daily_screen_time_mins)), 0)
           AS digital_finance_app_pct_of_time
FROM digital_footprint GROUP BY user_id
"""

_STATISTICS = (
    "avg_monthly",
    "std_monthly",
    "total_months_active",
    "max_monthly",
    "trend",
    "last_month_shock",
    "consecutive_zero_months",
)
_CATEGORY_STAT_COLUMNS_SQL = ", ".join(
    f"max({statistic}) FILTER (WHERE category = '{name}') AS {name}_{statistic}"
    for name in LEDGER_CATEGORIES
    for statistic in _STATISTICS
)
_PROFILE_COLUMNS_SQL = ", ".join(
    f"coalesce({name}, 0) AS {name}" if name in NUMERIC_PROFILE_COLUMNS else name
    for name in PROFILE_COLUMNS
)

WIDE_FEATURES_SQL = f"""
WITH statistics AS (
    SELECT user_id, {_CATEGORY_STAT_COLUMNS_SQL}
    FROM ({CATEGORY_STATS_SQL}) JOIN ({CATEGORY_TRENDS_SQL}) USING (user_id, category) GROUP BY user_id),
derived AS (
    SELECT * FROM (SELECT user_id FROM credit_data)
    LEFT JOIN statistics USING (user_id)
    LEFT JOIN (SELECT * RENAME (instalment_burden AS debt_burden_ratio) FROM ({SPENDING_RATIOS_SQL})) USING (user_id)
    LEFT JOIN ({CHANGE_STREAKS_SQL}) USING (user_id)
    LEFT JOIN ({DIGITAL_FEATURES_SQL}) USING (user_id)
    LEFT JOIN (SELECT * EXCLUDE (income_tier) FROM ({PEER_BENCHMARK_SQL})) USING (user_id))
SELECT * FROM (SELECT {_PROFILE_COLUMNS_SQL} FROM credit_data) JOIN (SELECT coalesce(COLUMNS(*), 0) FROM derived) USING (user_id)
"""

RECURRING_PAYMENTS_SQL = r"""
WITH payments AS (
    SELECT *, CASE WHEN regexp_full_match(txn_date, '\d{4}-\d{2}-\d{1,2}') AND txn_date NOT LIKE '0000%'
                   THEN try_cast(txn_date AS DATE) END AS day
    FROM upi_transactions WHERE amount > 0 AND description <> '' AND txn_type IN ('CREDIT', 'DEBIT')),
series AS (
    SELECT user_id, txn_type, description, CAST(count(DISTINCT month_no) AS INTEGER) AS months_paid,
           min(month_no) AS first_month, max(month_no) AS last_month,
           avg(amount) AS avg_amount, stddev_samp(amount) AS std_amount
    FROM payments GROUP BY ALL HAVING months_paid >= 3),
gaps AS (
    SELECT user_id, txn_type, description, median(gap) AS median_gap_days
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY user_id, txn_type, description ORDER BY day) AS gap
          FROM (SELECT DISTINCT user_id, txn_type, description, day FROM payments))
    GROUP BY ALL),
cycles AS (
    SELECT user_id, txn_type, description, CAST(count(*) FILTER (month_no >= first_month) AS INTEGER) AS observed,
           CAST(count(*) FILTER (month_no > last_month) AS INTEGER) AS cycles_since_last
    FROM series JOIN (SELECT DISTINCT user_id, month_no FROM upi_transactions) USING (user_id) GROUP BY ALL)
SELECT user_id, txn_type, description, coalesce(category, 'misc') AS category, months_paid, first_month, last_month,
       observed AS cycles_observed, cycles_since_last, months_paid / observed AS paid_ratio, avg_amount, std_amount,
       median_gap_days
FROM series NATURAL JOIN gaps NATURAL JOIN cycles LEFT JOIN merchant_categories USING (description)
"""
