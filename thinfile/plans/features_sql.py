"""DuckDB SQL for the behaviour table and related tables. Queries reference the input tables by name."""

from thinfile.schemas import BEHAVIOR_FEATURES, PROFILE_COLUMNS

_CATEGORICAL_COLUMNS = ("gender", "income_stability_type")
NUMERIC_PROFILE_COLUMNS = [
    name for name in PROFILE_COLUMNS[1:] if name not in _CATEGORICAL_COLUMNS
]
NUMERIC_FEATURES = [*NUMERIC_PROFILE_COLUMNS, *BEHAVIOR_FEATURES]

CATEGORIZED_LEDGER_SQL = """
SELECT t.*, coalesce(c.category, 'misc') AS category, CAST(coalesce(t.amount, 0) AS DECIMAL(18, 2)) AS money
FROM upi_transactions t LEFT JOIN merchant_categories c USING (description)
"""

_BEHAVIOR_SCORE_SQL = """1.5e0 * income_consistency_score + 0.8e0 * avg_monthly_food + 0.5e0 * avg_monthly_ott
    + 2 * loan_repayment_consistency + 1.5e0 * bnpl_repayment_consistency - 2.5e0 * debt_burden_ratio"""


def sum_money_sql(condition: str) -> str:
    """Build an expression that sums ``money`` over the rows matching ``condition``."""
    return f"CAST(coalesce(sum(money) FILTER (WHERE {condition}), 0) AS DOUBLE)"


def _consistency_score_sql(cv_expr: str) -> str:
    return f"CASE WHEN coalesce({cv_expr}, 0) < 0.05e0 THEN 1e0 ELSE 1 / (1 + {cv_expr}) END"


def ledger_features_sql(ledger_query: str, keys: str, month_count_expr: str) -> str:
    """Build a query that aggregates ``ledger_query`` into behaviour features, grouped by ``keys``."""
    return f"""
    WITH entries AS ({ledger_query}),
    pay AS (
        SELECT {keys}, {_consistency_score_sql("stddev_samp(pay) / avg(pay)")} AS score
        FROM (SELECT {keys}, CAST(sum(money) AS DOUBLE) AS pay FROM entries
              WHERE txn_type = 'CREDIT' AND money > 0 GROUP BY {keys}, month_no)
        GROUP BY {keys}),
    sums AS (
        SELECT {keys}, {month_count_expr} AS months,
               {sum_money_sql("txn_type = 'CREDIT'")} AS total_income, {sum_money_sql("txn_type = 'DEBIT'")} AS total_debits,
               {sum_money_sql("category = 'food'")} AS food, {sum_money_sql("category = 'ott'")} AS ott,
               count(DISTINCT month_no) FILTER (WHERE category = 'loan_emi') AS loan_months,
               count(DISTINCT month_no) FILTER (WHERE category = 'bnpl_emi') AS bnpl_months
        FROM entries GROUP BY {keys})
    SELECT {keys}, months, total_income, total_debits, coalesce(score, 0) AS income_consistency_score,
           food / months AS avg_monthly_food, ott / months AS avg_monthly_ott,
           loan_months / months AS loan_repayment_consistency, bnpl_months / months AS bnpl_repayment_consistency,
           CASE WHEN total_income = 0 THEN 0 ELSE least(total_debits / total_income, 5) END AS debt_burden_ratio
    FROM sums LEFT JOIN pay USING ({keys})"""


def behavior_table_sql(condition: str = "true") -> str:
    """Build the behaviour table query over the ledger rows matching ``condition``."""
    ledger_query = f"SELECT * FROM ({CATEGORIZED_LEDGER_SQL}) WHERE {condition}"
    features_query = ledger_features_sql(
        ledger_query, "user_id", "(SELECT count(DISTINCT month_no) FROM entries)"
    )
    column_names = [*PROFILE_COLUMNS, *BEHAVIOR_FEATURES]
    select_list = ", ".join(
        f"coalesce({name}, 0) AS {name}" if name in NUMERIC_FEATURES else name
        for name in column_names
    )
    return f"""SELECT *, {_BEHAVIOR_SCORE_SQL} AS behavior_score
    FROM (SELECT {select_list} FROM credit_data LEFT JOIN ({features_query}) USING (user_id))"""


def encode_features_sql(features_query: str, keys: str) -> str:
    """Build a query that encodes ``features_query`` as the 23 model features."""
    numeric_exprs = ", ".join(
        f"CAST(coalesce({name}, 0) AS DOUBLE) AS {name}" for name in NUMERIC_FEATURES
    )
    return f"""SELECT {keys}, {numeric_exprs},
        if(gender = 'Male', 1e0, 0e0) AS gender_Male,
        if(income_stability_type = 'Stable', 1e0, 0e0) AS income_stability_type_Stable,
        if(income_stability_type = 'Variable', 1e0, 0e0) AS income_stability_type_Variable
    FROM ({features_query})"""


BEHAVIOR_FEATURES_PAID_SQL = behavior_table_sql()

LEAVE_FAIR_CONSISTENCY_SQL = f"""
WITH wages AS (
    SELECT user_id, month_no, CAST(sum(CAST(coalesce(amount, 0) AS DECIMAL(18, 2))) AS DOUBLE) AS wage
    FROM upi_transactions
    WHERE description IN ('Salary Credit', 'Business Payout') AND on_maternity_leave = 0 GROUP BY ALL),
leaves AS (SELECT DISTINCT user_id, month_no, true AS away FROM upi_transactions WHERE on_maternity_leave = 1),
grid AS (
    SELECT user_id, wage, coalesce(wage, 0) AS pay, away IS NULL AS at_work
    FROM (SELECT user_id, unnest((SELECT list(DISTINCT month_no) FROM wages)) AS month_no FROM credit_data)
    LEFT JOIN wages USING (user_id, month_no) LEFT JOIN leaves USING (user_id, month_no)),
spread AS (
    SELECT user_id, count(*) FILTER (WHERE NOT at_work) AS leave_months,
           count(wage) AS paid, stddev_samp(pay) / (avg(pay) + 1e-6) AS cv,
           count(wage) FILTER (WHERE at_work) AS fair_paid,
           stddev_samp(pay) FILTER (WHERE at_work) / (avg(pay) FILTER (WHERE at_work) + 1e-6) AS fair_cv
    FROM grid GROUP BY user_id)
SELECT user_id, CAST(coalesce(leave_months, 0) AS INTEGER) AS leave_months,
       CASE WHEN paid > 0 THEN {_consistency_score_sql("cv")} ELSE 0 END AS strict_score,
       CASE WHEN fair_paid > 0 THEN {_consistency_score_sql("fair_cv")} ELSE 0 END AS fair_score
FROM credit_data LEFT JOIN spread USING (user_id)
"""


def _strict_behavior_table_sql(consistency_col: str) -> str:
    return f"""
    SELECT * REPLACE ({_BEHAVIOR_SCORE_SQL} AS behavior_score)
    FROM (SELECT paid.* REPLACE ({consistency_col} AS income_consistency_score,
                                 least(total_debits / (total_income + 1e-6), 5) AS debt_burden_ratio)
          FROM ({BEHAVIOR_FEATURES_PAID_SQL}) paid JOIN ({LEAVE_FAIR_CONSISTENCY_SQL}) USING (user_id))"""


BEHAVIOR_FEATURES_GAPS_SQL = _strict_behavior_table_sql("strict_score")

BEHAVIOR_FEATURES_LEAVE_EXCUSED_SQL = _strict_behavior_table_sql("fair_score")

MODEL_MATRIX_SQL = encode_features_sql(BEHAVIOR_FEATURES_PAID_SQL, "user_id")

SCALE_FEATURES_SQL = f"""
SELECT user_id, feature,
       CASE WHEN min(x) OVER f = max(x) OVER f THEN 0 ELSE (x - avg(x) OVER f) / stddev_pop(x) OVER f END AS z_score,
       coalesce((x - min(x) OVER f) / nullif(max(x) OVER f - min(x) OVER f, 0), 0) AS min_max
FROM (UNPIVOT ({MODEL_MATRIX_SQL}) ON {", ".join(NUMERIC_FEATURES)} INTO NAME feature VALUE x)
WINDOW f AS (PARTITION BY feature)
"""

DETECT_INCOME_GAPS_SQL = """
WITH credits AS (
    SELECT user_id, amount,
           count(*) FILTER (WHERE amount IS DISTINCT FROM 0)
               OVER (PARTITION BY user_id ORDER BY month_no, amount NULLS LAST ROWS UNBOUNDED PRECEDING) AS run
    FROM upi_transactions WHERE txn_type = 'CREDIT'),
runs AS (SELECT user_id, count(*) AS zeros FROM credits WHERE amount = 0 GROUP BY user_id, run)
SELECT user_id, coalesce(max(zeros), 0) AS longest_zero_run, coalesce(max(zeros), 0) >= 8 AS leave_inferred
FROM credit_data LEFT JOIN runs USING (user_id) WHERE gender = 'Female' GROUP BY user_id
"""

_MONTH_COLUMNS_SQL = ", ".join(
    f"CAST(sum(money) FILTER (WHERE month_no = {m}) AS DOUBLE) AS month_{m}"
    for m in range(1, 13)
)

INCOME_BY_MONTH_SQL = f"""
SELECT user_id, {_MONTH_COLUMNS_SQL}, CAST(count(DISTINCT month_no) AS INTEGER) AS paid_months
FROM ({CATEGORIZED_LEDGER_SQL}) WHERE txn_type = 'CREDIT' AND amount > 0 GROUP BY user_id
"""

TAX_LIABILITY_SQL = f"""
WITH users AS (
    SELECT user_id, CAST(coalesce(sum(money) FILTER (WHERE txn_type = 'CREDIT'), 0) * 100 AS BIGINT) AS paise,
           {sum_money_sql("txn_type = 'DEBIT' AND description = 'Income Tax Payment'")} AS tax_paid
    FROM ({CATEGORIZED_LEDGER_SQL}) GROUP BY user_id),
taxed AS (
    SELECT *, 5 * (greatest(paise - 30000000, 0) + greatest(paise - 60000000, 0) + greatest(paise - 90000000, 0)
                   + greatest(paise - 120000000, 0)) + 10 * greatest(paise - 150000000, 0) AS hundredths
    FROM users)
SELECT user_id, paise / 100 AS annual_income,
       CASE WHEN (SELECT count(DISTINCT month_no) FROM upi_transactions) >= 12
            THEN ((hundredths + 49 + hundredths // 100 % 2) // 100) / 100 END AS tax_due,
       tax_paid
FROM taxed
"""

COHORT_INCOME_TRANSACTIONS_SQL = f"""
SELECT user_id, month_no, description, amount FROM ({CATEGORIZED_LEDGER_SQL})
WHERE user_id IN (SELECT user_id FROM credit_data WHERE gender = 'Female')
  AND txn_type = 'CREDIT' AND category = 'income' AND amount > 0 AND on_maternity_leave = 0
"""
