"""DuckDB SQL for univariate feature selection and feature correlations."""

from tallywell.queries.tables_sql import UNPIVOTED_FEATURES_CTE


def _ranking_sql(score_column: str, order_expr: str) -> str:
    return f"""
SELECT feature, {score_column}, (row_number() OVER (ORDER BY {order_expr} DESC NULLS LAST, feature_no))::INT AS place,
    place <= 10 AND {score_column} IS NOT NULL AS selected
FROM features LEFT JOIN scores USING (feature)"""


ANOVA_RANKING = f"""
WITH {UNPIVOTED_FEATURES_CTE}, centred AS (
    SELECT *, avg(x) OVER in_class AS class_mean, min(x) OVER in_class < max(x) OVER in_class AS varies
    FROM training_cells WINDOW in_class AS (PARTITION BY feature, label)
), scores AS (
    SELECT feature, var_pop(class_mean) / (count(DISTINCT label) - 1)
        / (avg((x - class_mean) ** 2) / (count(*) - count(DISTINCT label))) AS f_score
    FROM centred GROUP BY feature HAVING bool_or(varies) AND count(DISTINCT label) > 1
) {_ranking_sql("f_score", "f_score")}"""

INFORMATION_RANKING = f"""
WITH {UNPIVOTED_FEATURES_CTE}, binned AS (
    SELECT feature, label, if(x = high, 15, floor(16 * (x - low) / (high - low))) AS bin
    FROM training_cells JOIN (SELECT feature, min(x) AS low, max(x) AS high FROM training_cells GROUP BY ALL)
        USING (feature)
    WHERE low < high
), scores AS (
    SELECT feature, avg(surprise) AS mutual_information FROM (
        SELECT feature, ln(count(*) OVER (PARTITION BY feature, bin, label) * count(*) OVER (PARTITION BY feature)
            / count(*) OVER (PARTITION BY feature, bin) / count(*) OVER (PARTITION BY feature, label)) AS surprise
        FROM binned
    ) GROUP BY feature
) {_ranking_sql("mutual_information", "round(mutual_information, 12)")}"""

FEATURE_CORRELATIONS = f"""
WITH {UNPIVOTED_FEATURES_CTE}, numbered AS (FROM training_cells JOIN features USING (feature))
SELECT a.feature AS feature_a, b.feature AS feature_b,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM numbered AS a JOIN numbered AS b ON a.row_id = b.row_id AND a.feature_no < b.feature_no GROUP BY ALL"""
