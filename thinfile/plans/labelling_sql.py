"""DuckDB SQL for the labelling jobs that involve no random sampling. Queries reference the input tables by name."""

from thinfile.plans.statements_sql import trim_sql
from thinfile.schemas import PERSONA_SCHEMA, QUESTIONNAIRE_SCHEMA

BORROWER_OUTCOMES_SQL = """
SELECT user_id, 1 - min(loan_repaid) AS loan_default FROM loan_book WHERE loan_repaid IN (0, 1) GROUP BY user_id
"""

LATEST_VERDICTS_SQL = f"""
SELECT user_id, count(*) OVER (PARTITION BY user_id) AS verdicts, feedback_id,
       if(answer = 'correct', if(shown_prediction = 'High Risk', 1, 0), if(shown_prediction = 'Low Risk', 1, 0))
           AS loan_default
FROM (SELECT DISTINCT *, lower({trim_sql("verdict")}) AS answer FROM analyst_feedback)
WHERE verified AND shown_prediction IN ('High Risk', 'Low Risk') AND answer IN ('correct', 'incorrect')
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reviewed_at DESC NULLS LAST, feedback_id DESC) = 1
"""

APPLY_FEEDBACK_SQL = f"""
SELECT user_id, coalesce(verdict.loan_default, outcome.loan_default) AS loan_default,
       if(feedback_id IS NULL, 'loan', 'feedback') AS label_source, feedback_id,
       outcome.loan_default AS previous_default
FROM ({BORROWER_OUTCOMES_SQL}) outcome FULL JOIN ({LATEST_VERDICTS_SQL}) verdict USING (user_id)
"""

CLASS_WEIGHTS_SQL = """
SELECT user_id, loan_default,
       if(loan_default = 1, (count(*) OVER () - count(*) OVER same) / count(*) OVER same, 1) AS boosting_weight,
       count(*) OVER () / (2 * count(*) OVER same) AS balanced_weight
FROM survey_profiles WHERE loan_default IN (0, 1) WINDOW same AS (PARTITION BY loan_default)
"""


def _cleaned_columns_sql(available_columns: list[str]) -> str:
    expressions = {
        name: f"if(isfinite({name}), {name}, 0)" if name in available_columns else "0"
        for name in QUESTIONNAIRE_SCHEMA.names[1:-1]
    }
    return ", ".join(
        f"CAST({expr} AS DOUBLE) AS {name}" for name, expr in expressions.items()
    )


ALIGN_EXTERNAL_TEST_SET_SQL = f"""
SELECT 'train' AS split, user_id, {_cleaned_columns_sql(QUESTIONNAIRE_SCHEMA.names)}, loan_default
FROM survey_profiles WHERE loan_default IN (0, 1)
UNION ALL
SELECT 'test', user_id, {_cleaned_columns_sql(PERSONA_SCHEMA.names)}, 1 - loan_repaid FROM persona_profiles WHERE loan_repaid IN (0, 1)
"""
