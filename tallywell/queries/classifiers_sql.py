"""DuckDB SQL for Gaussian naive Bayes, the classifier with a closed-form solution."""

from tallywell.queries.tables_sql import UNPIVOTED_FEATURES_CTE, format_each

NAIVE_BAYES_PREDICTIONS = f"""
WITH {UNPIVOTED_FEATURES_CTE}, model AS (
    SELECT label AS class, feature, count(*) AS size, avg(x) AS mean,
        var_pop(x) + 1e-9 * (SELECT max(v)
        FROM (SELECT var_pop(x) AS v FROM training_cells GROUP BY feature)) AS variance
    FROM training_cells GROUP BY label, feature
), joint AS (
    SELECT row_id, label, class, ln(max(size)) - sum(ln(variance) + (x - mean) ** 2 / variance) / 2 AS score,
        exp(score - max(score) OVER (PARTITION BY row_id)) AS odds
    FROM complete_cells JOIN model USING (feature) GROUP BY row_id, label, class
)
SELECT row_id, label, first(class ORDER BY score DESC, class) AS prediction,
    {format_each("sum(if(class = {0}, odds, 0)) / sum(odds) AS p_{0}", range(4))}
FROM joint GROUP BY row_id, label"""
