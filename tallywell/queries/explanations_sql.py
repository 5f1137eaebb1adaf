"""DuckDB SQL for scoring and explaining the saved models."""

from tallywell.queries.tables_sql import (
    CLASS_NAMES,
    UNPIVOTED_FEATURES_CTE,
    format_each,
)


def _tree_paths_cte(model_name: str) -> str:
    """Build CTEs that give each row's decision ``path`` (node numbers) and leaf value in every tree."""
    return f"""RECURSIVE nodes AS (FROM tree_nodes WHERE model = '{model_name}'),
vectors AS (SELECT row_id, label, [*COLUMNS(* EXCLUDE (row_id, label))] AS x FROM feature_rows),
steps AS (
    SELECT row_id, unnest((SELECT list(tree_no) FROM nodes WHERE node_no = 0)) AS tree_no, 0 AS node_no,
        []::INT[] AS above
    FROM vectors
    UNION ALL
    SELECT row_id, tree_no,
        CASE WHEN x[feature_no + 1] IS NULL OR isnan(x[feature_no + 1]) THEN default_child
            WHEN x[feature_no + 1] <= threshold THEN left_child ELSE right_child END,
        list_append(above, node_no)
    FROM steps JOIN nodes USING (tree_no, node_no) JOIN vectors USING (row_id) WHERE left_child >= 0
), walks AS (
    SELECT row_id, label, tree_no, list_append(above, node_no) AS path, tree_weight, leaf_value
    FROM steps JOIN nodes USING (tree_no, node_no) JOIN vectors USING (row_id) WHERE left_child < 0
)"""


_CLASS_PROBABILITY = "leaf_value[{0} + 1] / list_sum(leaf_value)"
_ROUNDED_PROBABILITIES = f"[{format_each('round(p_{0}, 12)', range(4))}]"

FOREST_PREDICTIONS = f"""
WITH {_tree_paths_cte("forest")}
SELECT row_id, {CLASS_NAMES}[list_position({_ROUNDED_PROBABILITIES}, list_max({_ROUNDED_PROBABILITIES}))] AS predicted, p_0, p_1, p_2, p_3
FROM (SELECT row_id, {format_each(f"sum(tree_weight * {_CLASS_PROBABILITY}) / sum(tree_weight) AS p_{{0}}", range(4))} FROM walks
GROUP BY row_id)"""

BOOSTED_MARGINS = f"""
WITH {_tree_paths_cte("boosted")}
SELECT row_id, margin, early_margin, 1 / (1 + exp(-margin)) AS probability,
    -ln(y * probability + (1 - y) * (1 - probability)) AS log_loss, (y - probability) ** 2 AS squared_loss
FROM (
    SELECT row_id, CASE WHEN label BETWEEN 0 AND 3 THEN sign(label) END AS y,
        sum(tree_weight * leaf_value[1]) AS margin,
        sum(if(tree_no < 10, tree_weight * leaf_value[1], 0)) AS early_margin
    FROM walks GROUP BY row_id, label
)"""

RECOUNTED_COVERS = f"""
WITH {_tree_paths_cte("forest")}
SELECT tree_no, node_no, count(row_id) AS new_cover, {format_each(f"avg({_CLASS_PROBABILITY}) AS expected_{{0}}", range(4))}
FROM (SELECT tree_no, node_no FROM nodes) LEFT JOIN (SELECT *, unnest(path) AS node_no FROM walks)
    USING (tree_no, node_no)
GROUP BY tree_no, node_no"""

LINEAR_ATTRIBUTIONS = f"""
WITH {UNPIVOTED_FEATURES_CTE}, terms AS (
    FROM feature_cells JOIN linear_terms ON feature = term
    QUALIFY count(x) OVER (PARTITION BY row_id) = count(*) OVER (PARTITION BY row_id)
)
SELECT row_id, feature,
    {format_each("w_{0} * (x - avg(x) OVER (PARTITION BY feature)) / (scale_max - scale_min) AS phi_{0}", range(4))}
FROM terms"""
