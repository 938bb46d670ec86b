"""DuckDB SQL for the audits of the deployed model. Queries reference the input tables by name."""

from thinfile.plans import features_sql
from thinfile.plans.scoring_sql import SCORE_BORROWERS_SQL, scores_sql

_OUTCOMES_SQL = "SELECT user_id, 1 - min(loan_repaid) AS label FROM loan_book WHERE loan_repaid IN (0, 1) GROUP BY user_id"

_GENDER_FLIPPED_MATRIX_SQL = f"SELECT * REPLACE (1 - gender_Male AS gender_Male) FROM ({features_sql.MODEL_MATRIX_SQL})"

FAIRNESS_AUDIT_SQL = f"""
WITH borrowers AS MATERIALIZED (
    SELECT gender, age, urbanization_score, label, round(own.log_odds, 6) AS score,
           if(own.prediction = 'High Risk', 1, 0) AS high, own.prediction <> other.prediction AS flips
    FROM credit_data JOIN ({SCORE_BORROWERS_SQL}) own USING (user_id)
    JOIN ({scores_sql(_GENDER_FLIPPED_MATRIX_SQL, "user_id")}) other USING (user_id) LEFT JOIN ({_OUTCOMES_SQL}) USING (user_id)),
members AS MATERIALIZED (
    SELECT *, unnest(['gender', 'age_group', 'region', 'all']) AS attribute, unnest([
        coalesce(gender, 'unknown'),
        CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
             WHEN age BETWEEN 36 AND 50 THEN '36-50' WHEN age BETWEEN 51 AND 66 THEN '51+' ELSE 'unknown' END,
        CASE WHEN urbanization_score < 0.6e0 THEN '2' WHEN urbanization_score < 0.8e0 THEN '1'
             WHEN urbanization_score IS NOT NULL THEN '0' ELSE 'unknown' END,
        'all']) AS group_name
    FROM borrowers),
pairs AS (
    SELECT attribute, group_name, avg((sign(a.score - b.score) + 1) / 2) AS auc
    FROM members a JOIN members b USING (attribute, group_name) WHERE a.label = 1 AND b.label = 0 GROUP BY ALL)
SELECT attribute, group_name, count(*) AS borrowers, avg(high) AS high_risk_rate,
       avg(1 - high) / (SELECT nullif(avg(1 - high), 0) FROM borrowers) AS approval_ratio,
       count(*) FILTER (flips) AS gender_flips, count(label) AS labelled, count(*) FILTER (label = 1) AS defaults,
       avg(high) FILTER (label = 0) AS false_positive_rate, avg(1 - high) FILTER (label = 1) AS false_negative_rate,
       any_value(auc) AS auc
FROM members LEFT JOIN pairs USING (attribute, group_name) GROUP BY attribute, group_name
"""

SCORE_CALIBRATION_SQL = f"""
SELECT band_no, (band_no - 1) / 10 AS lower_edge, band_no / 10 AS upper_edge, count(user_id) AS borrowers,
       count(label) AS labelled, count(*) FILTER (label = 1) AS defaults,
       avg(probability) FILTER (label IS NOT NULL) AS predicted_rate, avg(label) AS observed_rate,
       avg(probability - label) AS gap, avg(pow(probability - label, 2)) AS brier_score
FROM (SELECT CAST(range AS INTEGER) AS band_no FROM range(1, 11))
LEFT JOIN (SELECT * FROM ({SCORE_BORROWERS_SQL}) LEFT JOIN ({_OUTCOMES_SQL}) USING (user_id))
    ON (probability > (band_no - 1) / 10 OR band_no = 1) AND probability <= band_no / 10
GROUP BY band_no
"""

RESCORE_INFERRED_LEAVE_SQL = f"""
WITH recorded AS (SELECT * FROM upi_transactions),
unexcused AS MATERIALIZED (
    WITH upi_transactions AS (SELECT * REPLACE (0 AS on_maternity_leave) FROM recorded)
    SELECT * FROM ({features_sql.BEHAVIOR_FEATURES_GAPS_SQL})),
excused AS MATERIALIZED (
    SELECT own.* REPLACE (if(leave_inferred, paid.income_consistency_score, own.income_consistency_score)
                          AS income_consistency_score),
           coalesce(leave_inferred, false) AS inferred, own.income_consistency_score AS strict_score
    FROM unexcused own JOIN ({features_sql.BEHAVIOR_FEATURES_PAID_SQL}) paid USING (user_id)
    LEFT JOIN ({features_sql.DETECT_INCOME_GAPS_SQL}) USING (user_id))
SELECT user_id, inferred AS leave_inferred, strict_score, income_consistency_score,
       behavior_score + 1.5e0 * (income_consistency_score - strict_score) AS behavior_score,
       old.probability AS strict_prob, new.probability, new.prediction,
       old.prediction <> new.prediction AS decision_changed
FROM excused
JOIN ({scores_sql(features_sql.encode_features_sql("SELECT * FROM unexcused", "user_id"), "user_id")}) old USING (user_id)
JOIN ({scores_sql(features_sql.encode_features_sql("SELECT * FROM excused", "user_id"), "user_id")}) new USING (user_id)
"""
