"""DuckDB SQL for the output of the categoriser jobs, excluding the model's predictions."""

from thinfile.plans.statements_sql import (
    NORMALIZE_CLASSIFIER_REPLIES_SQL,
    STATEMENT_INGEST_SQL,
)

_LOWERCASE_DESCRIPTION_SQL = (
    "translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

TRANSACTION_VOTES_SQL = f"""
WITH ballots AS (
    SELECT {_LOWERCASE_DESCRIPTION_SQL} AS text, category, count(*) AS votes
    FROM classifier_log JOIN ({NORMALIZE_CLASSIFIER_REPLIES_SQL}) USING (call_id)
    WHERE outcome = 'accepted' AND description <> '' GROUP BY ALL),
texts AS (
    SELECT text, sum(votes) AS all_votes, first(category ORDER BY votes DESC, category) AS logged_category
    FROM ballots GROUP BY text)
SELECT statement_id, line_no, description, CAST(coalesce(all_votes, 0) AS BIGINT) AS votes, logged_category
FROM ({STATEMENT_INGEST_SQL}) LEFT JOIN texts ON text = {_LOWERCASE_DESCRIPTION_SQL}
"""
