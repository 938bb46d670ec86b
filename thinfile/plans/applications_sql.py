"""DuckDB SQL reference queries for request validation, imputation and scoring. Input tables are referenced by name."""

from thinfile.operators.applications import BASELINES, NUMBERS, TEXTS
from thinfile.plans.features_sql import NUMERIC_FEATURES, encode_features_sql
from thinfile.plans.scoring_sql import contributions_sql, scores_sql
from thinfile.plans.statements_sql import trim_sql

_NUMERIC_COLUMNS_SQL = ", ".join(
    f"max(number) FILTER (WHERE key = '{name}') AS {name}" for name in NUMBERS
)
_TEXT_COLUMNS_SQL = ", ".join(
    f"max(text) FILTER (WHERE key = '{name}') AS {name}" for name in TEXTS
)

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so check for those outside string literals.
_PARSED_REQUESTS_SQL = rf"""
WITH requests AS (
    SELECT application_id, channel, payload, count(*) AS deliveries,
           coalesce(json_valid(payload) AND regexp_matches(payload, '^\s*\{{') AND NOT regexp_matches(
               regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf'), false) AS is_object
    FROM loan_applications GROUP BY application_id, channel, payload),
members AS (
    SELECT application_id, member.key AS key,
           if(member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(member.value AS DOUBLE), NULL) AS number,
           if(member.type = 'VARCHAR', json_extract_string(member.value, '$'), NULL) AS text
    FROM requests, json_each(if(is_object, payload, '{{}}')) member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY application_id, member.key)),
fields AS (SELECT application_id, count(*) AS width, {_NUMERIC_COLUMNS_SQL}, {_TEXT_COLUMNS_SQL} FROM members GROUP BY ALL)
SELECT *, CASE WHEN coalesce({trim_sql("payload")}, '') = '' OR (is_object AND width IS NULL) THEN 'empty'
               WHEN NOT is_object THEN 'malformed'
               WHEN monthly_income_rs IS NULL AND channel <> 'scorecard' THEN 'no_income' END AS error
FROM requests LEFT JOIN fields USING (application_id)"""

VALIDATE_APPLICATIONS_SQL = f"""
SELECT application_id, deliveries, error, if(error IS NULL, monthly_income_rs, NULL) AS monthly_income_rs,
       if(error IS NULL, age, NULL) AS age, if(error IS NULL, gender, NULL) AS gender
FROM ({_PARSED_REQUESTS_SQL})
"""

_INCOME_DERIVED_DEFAULTS = {
    "income_tax_paid": "monthly_income_rs * 12 * 0.1e0",
    "income_tier": """CASE WHEN monthly_income_rs > 50000 THEN 3 WHEN monthly_income_rs > 20000 THEN 2
                           WHEN monthly_income_rs > -1 THEN 1 END""",
}


def _impute_column_sql(name: str) -> str:
    defaults = {
        channel: f"{baseline[name]}e0"
        for channel, baseline in BASELINES.items()
        if name in baseline
    }
    defaults |= (
        {"advisor": _INCOME_DERIVED_DEFAULTS[name]}
        if name in _INCOME_DERIVED_DEFAULTS
        else {}
    )
    coalesce_args = [
        name,
        *(
            f"if(channel = '{channel}', {value}, NULL)"
            for channel, value in defaults.items()
        ),
    ]
    return f"coalesce({', '.join(coalesce_args)}) AS {name}"


_IMPUTED_COLUMNS_SQL = ", ".join(map(_impute_column_sql, NUMBERS))

COMPLETE_APPLICANTS_SQL = f"SELECT application_id, {_IMPUTED_COLUMNS_SQL} FROM ({_PARSED_REQUESTS_SQL}) WHERE error IS NULL"

_FORM_REQUESTS_SQL = f"""
SELECT application_id, {_IMPUTED_COLUMNS_SQL}, gender, income_stability_type
FROM ({_PARSED_REQUESTS_SQL}) WHERE error IS NULL AND channel = 'form'"""

ONE_HOT_ENCODE_SQL = f"""
WITH levels AS (
    SELECT * FROM (SELECT DISTINCT name, level
                   FROM (UNPIVOT credit_data ON gender, income_stability_type INTO NAME name VALUE level))
    QUALIFY level > min(level) OVER (PARTITION BY name)),
indicators AS (SELECT *, CAST(row_number() OVER (ORDER BY name, level) AS INTEGER) AS indicator_no FROM levels),
answers AS (
    SELECT application_id, unnest(['gender', 'income_stability_type']) AS name,
           unnest([gender, income_stability_type]) AS answer
    FROM ({_FORM_REQUESTS_SQL}))
SELECT application_id, name || '_' || level AS indicator, indicator_no, if(answer = level, 1, 0) AS is_set
FROM answers JOIN indicators USING (name)
"""


def _format_decimal_sql(expr: str) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(18, 4)) AS VARCHAR)"


_FEATURE_MATRIX_SQL = encode_features_sql(_FORM_REQUESTS_SQL, "application_id")
_MODEL_FEATURES = [
    *NUMERIC_FEATURES,
    "gender_Male",
    "income_stability_type_Stable",
    "income_stability_type_Variable",
]
_CONTRIBUTION_FIELDS_SQL = ", ".join(
    f"'{name}', max({_format_decimal_sql('contribution')}) FILTER (WHERE feature = '{name}')"
    for name in _MODEL_FEATURES
)

SCORE_APPLICATIONS_SQL = f"""
WITH decisions AS (
    SELECT application_id, prediction, {_format_decimal_sql("1 - probability")} AS low_risk, {_format_decimal_sql("probability")} AS high_risk
    FROM ({scores_sql(_FEATURE_MATRIX_SQL, "application_id")})),
influences AS (
    SELECT application_id, json_object({_CONTRIBUTION_FIELDS_SQL}) AS influence
    FROM ({contributions_sql(_FEATURE_MATRIX_SQL, "application_id")}) GROUP BY application_id),
responses AS (
    SELECT decisions.*, CAST(json_object(
        'prediction', prediction, 'confidence_score', json_object('low_risk', low_risk, 'high_risk', high_risk),
        'feature_influence_shap', influence) AS VARCHAR) AS response
    FROM decisions JOIN influences USING (application_id))
SELECT * FROM (SELECT application_id, error FROM ({_PARSED_REQUESTS_SQL}) WHERE channel = 'form')
LEFT JOIN responses USING (application_id)
"""
