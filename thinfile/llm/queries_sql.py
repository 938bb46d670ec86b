"""Brute-force DuckDB SQL reference implementations of the queries that have exact results."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

# Omits ``spans`` because the additional rules use lookarounds, which DuckDB's regex engine does not support.
BASE_SECRETS_SQL = r"""
WITH rules(rule_no, kind, pattern, min_chars) AS (VALUES
    (1, 'assign', '(?:password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([a-z0-9+/_.=-]+)', 6),
    (2, 'access', '(AKIA[A-Z0-9]+)', 20),
    (3, 'hex', '([0-9a-f]+)', 24)
), texts AS (
    SELECT doc_id, rules.*,
        if(kind = 'assign', translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), text) AS text
    FROM documents, rules
), matches AS (
    SELECT doc_id, rule_no, kind, min_chars, generate_subscripts(secrets, 1) AS match_no,
        length(unnest(secrets)) AS secret_size, length(unnest(wholes)) AS size, length(unnest(steps)) AS step
    FROM (SELECT *, regexp_extract_all(text, pattern, 1) AS secrets, regexp_extract_all(text, pattern) AS wholes,
                 regexp_extract_all(text, '(?s).*?' || pattern) AS steps FROM texts)
), spans AS (
    SELECT *, sum(step) OVER (PARTITION BY doc_id, kind ORDER BY match_no) - size AS start FROM matches
    QUALIFY secret_size >= min_chars
)
SELECT doc_id, count(*) FILTER (kind = 'assign') AS n_assign, count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(kind || ':' || start || ':' || (start + size), ',' ORDER BY start, rule_no), ''))
        AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id) GROUP BY doc_id
"""

HARD_NEGATIVE_TRIPLES_SQL = """
WITH usable AS (
    SELECT vec_id, if(vec_id % 7 = 0, (label + 1) % 10, label) AS label,
        [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_alike,
        CAST(list_inner_product(a.vector, b.vector) AS BIGINT) AS score
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id WHERE a.vec_id % 50 = 0
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
    CAST(row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT is_alike AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
QUALIFY rank <= 3
"""

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

TOP_MATCHING_DOCUMENTS_SQL = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS length,
        count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
), scores AS (
    SELECT item_id, doc_id, CAST(sum(
        CAST(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1))) AS BIGINT)
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * length * n_documents // n_terms)))) AS BIGINT) AS score
    FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark) JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
