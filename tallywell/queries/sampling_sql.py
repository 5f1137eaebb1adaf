"""DuckDB SQL for value difference metrics, class weights and cluster distances."""

from tallywell import questionnaire as q
from tallywell.queries.tables_sql import ANSWERS_CTE, unpivot_sql, format_each

VALUE_DIFFERENCES = f"""
WITH {ANSWERS_CTE}, shares AS (
    SELECT column_name, answer, {format_each("avg((label = {0})::INT) AS share_{0}", range(4))}
    FROM ({unpivot_sql("answers", q.SINGLE_CHOICE_COLUMNS + q.FREQUENCY_COLUMNS, "label")}) GROUP BY ALL
)
SELECT column_name, a.answer AS answer_a, b.answer AS answer_b,
    {format_each("abs(a.share_{0} - b.share_{0})", range(4), " + ")} AS distance
FROM shares AS a JOIN shares AS b USING (column_name) WHERE a.answer < b.answer"""

CLASS_WEIGHTS = """
SELECT row_id, label, count(*) OVER () / (count(DISTINCT label) OVER () * size) AS balanced_weight,
    sqrt(max(size) OVER () / size) AS sqrt_balanced_weight
FROM (SELECT row_id, label, count(*) OVER (PARTITION BY label) AS size FROM feature_rows WHERE label BETWEEN 0 AND 3)"""

CLUSTER_DISTANCES = f"""
WITH nearest AS (
    SELECT row_id, label, CASE WHEN {format_each("isfinite(r.{0})", q.SCALE_COLUMNS, " AND ")} THEN (
        SELECT min(struct_pack(distance := sqrt({format_each("(r.{0} - e.{0}) ** 2", q.SCALE_COLUMNS, " + ")}),
            id := exemplar_id))
        FROM exemplar_rows AS e
    ) END AS centre
    FROM feature_rows AS r
), ranged AS (
    SELECT *, {format_each("{0}(centre.distance) FILTER (label BETWEEN 0 AND 3) OVER () AS {0}_distance", ["min", "max"])}
    FROM nearest
)
SELECT row_id, centre.id AS exemplar_id, centre.distance AS distance,
    (centre.distance - min_distance)
        / if(min_distance = max_distance, 1, max_distance - min_distance) AS cluster_distance
FROM ranged"""
