"""DuckDB SQL for the model evaluation metrics. Queries reference the input tables by name."""

from thinfile.plans.features_sql import BEHAVIOR_FEATURES_PAID_SQL
from thinfile.plans.labelling_sql import BORROWER_OUTCOMES_SQL
from thinfile.plans.scorecards_sql import (
    LEDGER_SCORECARD_COMPACT_SQL,
    LEDGER_SCORECARD_FULL_SQL,
)
from thinfile.plans.scoring_sql import SCORE_BORROWERS_SQL


def _scored_loans_sql(score_col: str, condition: str = "true") -> str:
    return f"""SELECT 1 - loan_repaid AS loan_default, {score_col} AS score, if({score_col} > 0.5, 1, 0) AS prediction
        FROM loan_book WHERE loan_repaid IN (0, 1) AND {score_col} IS NOT NULL AND {condition}"""


def _auc_sql(scores_query: str) -> str:
    """Build a query that computes AUC from the Mann-Whitney rank sum, using mid-ranks for ties."""
    return f"""
    SELECT defaults, repaid, (ranks - defaults * (defaults + 1) / 2) / nullif(defaults * repaid, 0) AS auc
    FROM (SELECT count(*) FILTER (WHERE loan_default = 1) AS defaults,
                 count(*) FILTER (WHERE loan_default = 0) AS repaid, sum(place * loan_default) AS ranks
          FROM (SELECT loan_default,
                       rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS place
                FROM ({scores_query}) WHERE score IS NOT NULL))"""


def _class_metrics_sql(scores_query: str, label: int) -> str:
    return f"""
    SELECT p AS precision_score, r AS recall_score, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1_score, support
    FROM (SELECT coalesce(avg(if(loan_default = {label}, 1, 0)) FILTER (WHERE prediction = {label}), 0) AS p,
                 coalesce(avg(if(prediction = {label}, 1, 0)) FILTER (WHERE loan_default = {label}), 0) AS r,
                 count(*) FILTER (WHERE loan_default = {label}) AS support
          FROM ({scores_query}))"""


_APPROVAL_SCORES_SQL = _scored_loans_sql("origination_prob")

CONFUSION_MATRIX_SQL = f"""
SELECT loan_default, prediction, count(score) AS loans
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(loan_default, prediction)
LEFT JOIN ({_APPROVAL_SCORES_SQL}) USING (loan_default, prediction) GROUP BY ALL
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS (
    SELECT '0' AS row_name, * FROM ({_class_metrics_sql(_APPROVAL_SCORES_SQL, 0)})
    UNION ALL SELECT '1', * FROM ({_class_metrics_sql(_APPROVAL_SCORES_SQL, 1)}))
SELECT *, (SELECT coalesce(avg(if(loan_default = prediction, 1, 0)), 0) FROM ({_APPROVAL_SCORES_SQL})) AS accuracy
FROM (SELECT * FROM classes
      UNION ALL SELECT 'macro', avg(COLUMNS('_score$')), CAST(sum(support) AS BIGINT) FROM classes
      UNION ALL SELECT 'weighted', coalesce(sum(COLUMNS('_score$') * support) / nullif(sum(support), 0), 0),
                       CAST(sum(support) AS BIGINT) FROM classes)
"""

ROC_AUC_SQL = _auc_sql(_APPROVAL_SCORES_SQL)


def _candidate_metrics_sql(model_name: str) -> str:
    scores_query = _scored_loans_sql(
        f"{model_name}_prob",
        "origination_prob IS NOT NULL AND challenger_prob IS NOT NULL",
    )
    return f"""SELECT '{model_name}' AS model_name, (SELECT count(*) FROM ({scores_query})) AS loans,
        (SELECT auc FROM ({_auc_sql(scores_query)})) AS auc, * EXCLUDE (support) FROM ({_class_metrics_sql(scores_query, 1)})"""


SELECT_BEST_MODEL_SQL = f"""
SELECT *, row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name = 'challenger') = 1 AS selected
FROM ({_candidate_metrics_sql("origination")} UNION ALL {_candidate_metrics_sql("challenger")})
"""


def _backtest_sql(scorer: str) -> str:
    scores_query = f"SELECT loan_default, round(score, 6) AS score FROM by_{scorer} JOIN outcomes USING (user_id)"
    return f"SELECT '{scorer}' AS scorer, defaults + repaid AS borrowers, defaults, auc FROM ({_auc_sql(scores_query)})"


SCORECARD_BACKTEST_SQL = f"""
WITH outcomes AS ({BORROWER_OUTCOMES_SQL}),
by_full AS MATERIALIZED (SELECT user_id, total_risk AS score FROM ({LEDGER_SCORECARD_FULL_SQL})),
by_compact AS MATERIALIZED (SELECT user_id, total_risk AS score FROM ({LEDGER_SCORECARD_COMPACT_SQL})),
by_behavior AS MATERIALIZED (SELECT user_id, -behavior_score AS score FROM ({BEHAVIOR_FEATURES_PAID_SQL})),
by_model AS MATERIALIZED (SELECT user_id, log_odds AS score FROM ({SCORE_BORROWERS_SQL}))
{" UNION ALL ".join(map(_backtest_sql, ("full", "compact", "behavior", "model")))}
"""
