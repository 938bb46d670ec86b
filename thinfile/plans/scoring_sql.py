"""DuckDB SQL for the deployed model's scores and explanations. Queries reference the input tables by name.

Shapley values are computed directly from the definition, as a factorial-weighted sum over feature subsets.
"""

from thinfile.plans.features_sql import MODEL_MATRIX_SQL

# One row per leaf and path feature, with the value range that reaches the leaf and its fraction of training cover.
_LEAF_PATHS_SQL = """
WITH RECURSIVE steps AS (
    SELECT tree_id, 0 AS node, CAST([] AS STRUCT(feature VARCHAR, low DOUBLE, high DOUBLE, share DOUBLE)[]) AS path
    FROM model_trees
    UNION ALL
    SELECT tree_id, child, list_append(path, {
        'feature': split.feature,
        'low': if(child = split.right_child, split.threshold, CAST('-inf' AS DOUBLE)),
        'high': if(child = split.left_child, split.threshold, CAST('inf' AS DOUBLE)),
        'share': nodes[child + 1].cover / split.cover})
    FROM (SELECT *, unnest([split.left_child, split.right_child]) AS child
          FROM (SELECT tree_id, path, nodes, nodes[node + 1] AS split FROM steps JOIN model_trees USING (tree_id))
          WHERE split.feature IS NOT NULL)),
conditions AS (
    SELECT tree_id, node, leaf_value, step.feature AS feature, max(step.low) AS low, min(step.high) AS high,
           product(step.share) AS share
    FROM (SELECT tree_id, node, nodes[node + 1].leaf_value AS leaf_value, unnest(path) AS step
          FROM steps JOIN model_trees USING (tree_id) WHERE nodes[node + 1].feature IS NULL)
    GROUP BY tree_id, node, leaf_value, step.feature)
SELECT dense_rank() OVER (ORDER BY tree_id, node) AS leaf, leaf_value, feature, low, high, share,
       1 << (row_number() OVER (PARTITION BY tree_id, node ORDER BY feature) - 1) AS flag,
       CAST(count(*) OVER (PARTITION BY tree_id, node) AS INTEGER) AS width
FROM conditions"""

_SINGLE_LEAF_TREES_SUM_SQL = "(SELECT coalesce(sum(nodes[1].leaf_value), 0) FROM model_trees WHERE nodes[1].feature IS NULL)"


def _leaf_match_ctes_sql(matrix_sql: str, key_cols: str) -> str:
    """Build CTEs that compute, per row of ``matrix_sql`` and leaf, a bitmask of the satisfied path conditions."""
    return f"""
    WITH leaves AS ({_LEAF_PATHS_SQL}),
    cells AS MATERIALIZED (
        UNPIVOT ({matrix_sql}) ON COLUMNS(* EXCLUDE ({key_cols})) INTO NAME feature VALUE feature_value),
    patterns AS (
        SELECT {key_cols}, leaf, leaf_value, width,
               bit_or(if(feature_value >= low AND feature_value < high, flag, 0)) AS met
        FROM cells JOIN leaves USING (feature) GROUP BY ALL)"""


def scores_sql(matrix_sql: str, key_cols: str) -> str:
    """Build a query for the deployed model's score and prediction for each row of ``matrix_sql``."""
    return f"""
    SELECT *, if(probability > 0.5, 'High Risk', 'Low Risk') AS prediction
    FROM (SELECT *, 1 / (1 + exp(-log_odds)) AS probability
          FROM ({_leaf_match_ctes_sql(matrix_sql, key_cols)}
                SELECT {key_cols}, sum(leaf_value) + {_SINGLE_LEAF_TREES_SUM_SQL} AS log_odds
                FROM patterns WHERE met = (1 << width) - 1 GROUP BY {key_cols}))"""


def contributions_sql(matrix_sql: str, key_cols: str) -> str:
    """Build a query for the deployed model's Shapley values for each row and feature of ``matrix_sql``."""
    return f"""
    {_leaf_match_ctes_sql(matrix_sql, key_cols)},
    coalitions AS (
        SELECT *, CAST(bit_count(known) AS INTEGER) AS size
        FROM (SELECT *, unnest(range(1 << width)) AS known
              FROM (SELECT *, unnest(range(1 << width)) AS met FROM leaves))
        WHERE known & flag = 0),
    gains AS (
        SELECT c.leaf, c.feature, c.met,
               any_value(c.leaf_value * factorial(c.size) * factorial(c.width - c.size - 1) / factorial(c.width))
               * product(CASE WHEN o.flag = c.flag THEN sign(c.met & o.flag) - o.share
                              WHEN c.known & o.flag > 0 THEN sign(c.met & o.flag) ELSE o.share END) AS gain
        FROM coalitions c JOIN leaves o USING (leaf) GROUP BY c.leaf, c.feature, c.met, c.known),
    parts AS (SELECT leaf, feature, met, sum(gain) AS part FROM gains GROUP BY ALL),
    totals AS (SELECT {key_cols}, feature, sum(part) AS total FROM patterns JOIN parts USING (leaf, met) GROUP BY ALL)
    SELECT {key_cols}, feature, feature_value, coalesce(total, 0) AS contribution,
           {_SINGLE_LEAF_TREES_SUM_SQL} + (SELECT sum(expected) FROM (
               SELECT any_value(leaf_value) * product(share) AS expected FROM leaves GROUP BY leaf)) AS base_value
    FROM cells LEFT JOIN totals USING ({key_cols}, feature)"""


SCORE_BORROWERS_SQL = scores_sql(MODEL_MATRIX_SQL, "user_id")

EXPLAIN_SCORES_SQL = contributions_sql(MODEL_MATRIX_SQL, "user_id")

GLOBAL_IMPORTANCE_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY importance DESC, feature) AS INTEGER) AS rank_no
FROM (SELECT feature, avg(abs(contribution)) AS importance FROM ({EXPLAIN_SCORES_SQL}) GROUP BY feature)
"""

FEATURE_EFFECTS_SQL = f"""
SELECT feature, min(contribution) AS lowest, max(contribution) AS highest,
       avg(if(contribution > 1e-9, 1, 0)) AS towards_share,
       CASE WHEN count(DISTINCT feature_value) > 1 AND max(contribution) - min(contribution) > 1e-9
            THEN corr(feature_value, contribution) END AS direction
FROM ({EXPLAIN_SCORES_SQL}) GROUP BY feature
"""

TOP_REASONS_SQL = f"""
SELECT user_id, if(contribution > 0, 'towards', 'away') AS direction,
       CAST(row_number() OVER (PARTITION BY user_id, contribution > 0 ORDER BY abs(contribution) DESC, feature)
            AS INTEGER) AS rank_no,
       feature, feature_value, contribution
FROM ({EXPLAIN_SCORES_SQL}) WHERE abs(contribution) > 1e-9 QUALIFY rank_no <= 3
"""

EXAMPLE_CASES_SQL = f"""
SELECT prediction, feature, user_id, probability, feature_value, contribution
FROM (SELECT * FROM ({SCORE_BORROWERS_SQL}) QUALIFY user_id = min(user_id) OVER (PARTITION BY prediction))
JOIN ({EXPLAIN_SCORES_SQL}) USING (user_id)
"""
