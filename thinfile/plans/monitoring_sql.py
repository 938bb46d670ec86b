"""DuckDB SQL for the risk drift of open loans. Queries reference the input tables by name."""

from thinfile.plans.features_sql import (
    CATEGORIZED_LEDGER_SQL,
    encode_features_sql,
    ledger_features_sql,
)
from thinfile.plans.scoring_sql import SCORE_BORROWERS_SQL, scores_sql

_DRIFT_COLUMNS_SQL = "probability - origination_prob AS drift, coalesce(probability - origination_prob > 0.2e0, false) AS alert"

RISK_DRIFT_SQL = f"""
SELECT loan_id, user_id, origination_prob, probability AS current_prob, {_DRIFT_COLUMNS_SQL}
FROM loan_book JOIN ({SCORE_BORROWERS_SQL}) USING (user_id) WHERE loan_repaid IS NULL
"""

_AS_OF_MONTHS_SQL = (
    "unnest((SELECT list(DISTINCT month_no) FROM upi_transactions)) AS as_of"
)

_CUMULATIVE_FEATURES_SQL = ledger_features_sql(
    f"""SELECT *, dense_rank() OVER (ORDER BY as_of) AS elapsed
        FROM (SELECT *, {_AS_OF_MONTHS_SQL} FROM ({CATEGORIZED_LEDGER_SQL})) WHERE month_no <= as_of""",
    "user_id, as_of",
    "max(elapsed)",
)

_BORROWER_SNAPSHOTS_SQL = f"""
SELECT * FROM (SELECT *, {_AS_OF_MONTHS_SQL} FROM credit_data
               WHERE user_id IN (SELECT user_id FROM loan_book WHERE loan_repaid IS NULL))
LEFT JOIN ({_CUMULATIVE_FEATURES_SQL}) USING (user_id, as_of)"""

RISK_TRAJECTORY_SQL = f"""
SELECT *, alert AND month_no = min(month_no) OVER (PARTITION BY loan_id, alert) AS first_alert
FROM (SELECT loan_id, as_of AS month_no, probability, {_DRIFT_COLUMNS_SQL}
      FROM loan_book
      JOIN ({scores_sql(encode_features_sql(_BORROWER_SNAPSHOTS_SQL, "user_id, as_of"), "user_id, as_of")}) USING (user_id)
      WHERE loan_repaid IS NULL AND as_of >= start_month)
"""
