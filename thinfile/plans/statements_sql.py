"""Bank statement parsing and scoring in DuckDB SQL. The queries reference the input tables by name."""

from thinfile.plans.features_sql import encode_features_sql, ledger_features_sql
from thinfile.plans.scoring_sql import scores_sql
from thinfile.schemas import BEHAVIOR_FEATURES, STATEMENT_CATEGORIES

# Unicode whitespace; DuckDB's \s matches only ASCII.
_WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"

_STATEMENT_TEXTS_SQL = "SELECT statement_id, coalesce(array_to_string(pages, ''), '') AS text FROM bank_statements"


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def _parse_amount_sql(token_index: int) -> str:
    digits = f"replace(tokens[{token_index}], ',', '')"
    return rf"if(len(tokens) >= 4 AND regexp_full_match({digits}, '-?\d+(\.\d+)?'), try_cast({digits} AS DOUBLE), NULL)"


def _extract_field_sql(pattern: str) -> str:
    return trim_sql(f"nullif(regexp_extract(text, '{pattern}', 1), '')")


def _ascii_lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


_NARRATION_SQL = "if(len(tokens) > 4, array_to_string(tokens[2:-4], ' '), '')"
_REDACTED_NARRATION_SQL = rf"regexp_replace(regexp_replace({_NARRATION_SQL}, 'UPI:\d+:', '', 'g'), '@[\pL\pN_]+', '', 'g')"

STATEMENT_INGEST_SQL = rf"""
SELECT statement_id, CAST(line_no AS INTEGER) AS line_no,
       CASE WHEN length(tokens[1]) = 10 AND tokens[1] NOT LIKE '%0000'
            THEN CAST(try_strptime(tokens[1], '%d-%m-%Y') AS DATE) END AS txn_date,
       {trim_sql(_REDACTED_NARRATION_SQL)} AS description,
       {_parse_amount_sql(-3)} AS withdrawal, {_parse_amount_sql(-2)} AS deposit, {_parse_amount_sql(-1)} AS balance
FROM (SELECT statement_id, line_no, regexp_extract_all(line, '[^{_WHITESPACE_CHARS}]+') AS tokens
      FROM (SELECT statement_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (SELECT statement_id, string_split(text, chr(10)) AS lines FROM ({_STATEMENT_TEXTS_SQL})))
      WHERE regexp_matches(line, '^\d\d-\d\d-\d\d\d\d'))
"""

_HOLDER_NAME_SQL = _extract_field_sql(rf"Name[{_WHITESPACE_CHARS}]*\n([^\n]+)")
_ACCOUNT_NUMBER_SQL = _extract_field_sql(
    rf"(?i)account number[{_WHITESPACE_CHARS}]*(\p{{Nd}}+)"
)
_IFSC_CODE_SQL = _extract_field_sql(rf"IFSC Code[{_WHITESPACE_CHARS}]*\n([\pL\pN_]+)")

STORE_STATEMENT_PII_SQL = f"""
SELECT min(statement_id) AS statement_id, sha256(text) AS pii_id,
       {_HOLDER_NAME_SQL} AS name, {_ACCOUNT_NUMBER_SQL} AS account_no, {_IFSC_CODE_SQL} AS ifsc_code
FROM ({_STATEMENT_TEXTS_SQL}) WHERE regexp_matches(text, '[^{_WHITESPACE_CHARS}]') GROUP BY text
"""

CATEGORIZE_BY_KEYWORD_SQL = f"""
SELECT statement_id, line_no, t.description, m.description AS keyword,
       coalesce(statement_category, 'misc_debit') AS category
FROM ({STATEMENT_INGEST_SQL}) t
LEFT JOIN merchant_categories m
  ON statement_category IS NOT NULL AND contains({_ascii_lower_sql("t.description")}, {_ascii_lower_sql("m.description")})
QUALIFY row_number() OVER (PARTITION BY statement_id, line_no ORDER BY length(m.description) DESC, m.description) = 1
"""

NORMALIZE_CLASSIFIER_REPLIES_SQL = f"""
SELECT call_id, if(cleaned IN {STATEMENT_CATEGORIES}, cleaned, 'misc_debit') AS category,
       CASE WHEN reply IS NULL THEN 'failed' WHEN cleaned IN {STATEMENT_CATEGORIES} THEN 'accepted'
            ELSE 'unlisted' END AS outcome
FROM (SELECT *, regexp_replace(lower({trim_sql("reply")}), '[''"]', '', 'g') AS cleaned FROM classifier_log)
"""

STATEMENT_CATEGORIZE_SQL = f"""
SELECT statement_id, line_no, txn_date, description, coalesce(category, 'misc_debit') AS category
FROM ({STATEMENT_INGEST_SQL})
LEFT JOIN (SELECT description, max(call_id) AS call_id FROM classifier_log GROUP BY description) USING (description)
LEFT JOIN ({NORMALIZE_CLASSIFIER_REPLIES_SQL}) USING (call_id)
"""

_STATEMENT_LEDGER_SQL = f"""
SELECT * FROM (
    SELECT statement_id, date_trunc('month', txn_date) AS month_no, category,
           unnest(['CREDIT', 'DEBIT']) AS txn_type, unnest([deposit, withdrawal]) AS money
    FROM ({STATEMENT_INGEST_SQL}) JOIN ({CATEGORIZE_BY_KEYWORD_SQL}) USING (statement_id, line_no)
    WHERE txn_date IS NOT NULL)
WHERE money > 0"""

_FEATURE_MATRIX_SQL = encode_features_sql(
    "SELECT * FROM uploads LEFT JOIN credit_data USING (user_id)", "statement_id"
)

STATEMENT_TO_SCORE_SQL = f"""
WITH uploads AS (
    SELECT statement_id, user_id, CAST(coalesce(months, 0) AS INTEGER) AS months,
           {", ".join(f"coalesce({name}, 0) AS {name}" for name in BEHAVIOR_FEATURES)}
    FROM bank_statements
    LEFT JOIN ({ledger_features_sql(_STATEMENT_LEDGER_SQL, "statement_id", "count(DISTINCT month_no)")}) USING (statement_id))
SELECT uploads.*, if(months > 0, probability, NULL) AS probability, if(months > 0, prediction, NULL) AS prediction
FROM uploads JOIN ({scores_sql(_FEATURE_MATRIX_SQL, "statement_id")}) USING (statement_id)
"""

STATEMENTS_TO_LEDGER_SQL = f"""
WITH lines AS (
    SELECT parsed.*, user_id, uploaded_at, category, row_number() OVER (
        PARTITION BY statement_id, txn_date, parsed.description, withdrawal, deposit, balance ORDER BY line_no) AS nth
    FROM ({STATEMENT_INGEST_SQL}) parsed JOIN bank_statements USING (statement_id)
    JOIN ({CATEGORIZE_BY_KEYWORD_SQL}) USING (statement_id, line_no)
    WHERE txn_date IS NOT NULL AND user_id IS NOT NULL),
kept AS (
    SELECT *, count(*) OVER alike AS uploads FROM lines
    WINDOW alike AS (PARTITION BY user_id, txn_date, description, withdrawal, deposit, balance, nth)
    QUALIFY row_number() OVER (alike ORDER BY uploaded_at, statement_id) = 1)
SELECT user_id, statement_id, line_no, txn_type, txn_date,
       CAST(year(txn_date) * 12 + month(txn_date) AS INTEGER) AS month_index, description, category, amount, uploads
FROM (SELECT *, unnest(['CREDIT', 'DEBIT']) AS txn_type, unnest([deposit, withdrawal]) AS amount FROM kept)
WHERE amount > 0
"""

RECONCILE_STATEMENTS_SQL = f"""
WITH entries AS (
    SELECT statement_id, line_no, CAST(balance AS DECIMAL(30, 6)) AS balance,
           sum(CAST(coalesce(deposit, 0) AS DECIMAL(30, 6)) - CAST(coalesce(withdrawal, 0) AS DECIMAL(30, 6)))
               OVER (PARTITION BY statement_id ORDER BY line_no) AS moved
    FROM ({STATEMENT_INGEST_SQL})),
checks AS (
    SELECT *, abs(balance - moved - lag(balance - moved IGNORE NULLS) OVER (PARTITION BY statement_id ORDER BY line_no))
           AS difference
    FROM entries)
SELECT statement_id, user_id, CAST(count(line_no) AS INTEGER) AS entries, CAST(count(difference) AS INTEGER) AS checks,
       CAST(count(*) FILTER (difference > 0.005) AS INTEGER) AS breaks,
       min(line_no) FILTER (difference > 0.005) AS first_break_line,
       CAST(coalesce(sum(difference) FILTER (difference > 0.005), 0) AS DOUBLE) AS unexplained_amount,
       CASE WHEN bool_or(pages IS NULL) THEN 'unreadable' WHEN count(difference) = 0 THEN 'unchecked'
            WHEN breaks > 0 THEN 'broken' ELSE 'balanced' END AS status
FROM bank_statements LEFT JOIN checks USING (statement_id) GROUP BY statement_id, user_id
"""
