"""DuckDB SQL for the reports on past runs."""

from tallywell.operators.evaluation import METRICS
from tallywell.queries.tables_sql import CLASS_NAMES, format_each

_LABEL_PAIRS_CTE = f"pairs AS (FROM fold_predictions WHERE actual IN {CLASS_NAMES} AND predicted IN {CLASS_NAMES})"


def _class_scores_cte(keys: str) -> str:
    return f"""{_LABEL_PAIRS_CTE}, classes AS (
    SELECT {keys}, entry, count(*) FILTER (actual = entry) AS support,
        count(*) FILTER (predicted = entry) AS predictions,
        count(*) FILTER (actual = entry AND predicted = entry) AS correct,
        coalesce(correct / nullif(predictions, 0), 0) AS precision_score,
        coalesce(correct / nullif(support, 0), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
    FROM (SELECT *, unnest({CLASS_NAMES}) AS entry FROM pairs) GROUP BY {keys}, entry HAVING support + predictions > 0
)"""


CONFUSION_MATRIX = f"""
WITH {_LABEL_PAIRS_CTE}
SELECT run_id, model, a AS actual, p AS predicted, count(*) FILTER (grid.actual = a AND grid.predicted = p) AS n
FROM (SELECT *, unnest({CLASS_NAMES}) AS p FROM (SELECT *, unnest({CLASS_NAMES}) AS a FROM pairs)) AS grid
GROUP BY run_id, model, a, p"""

_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")
CLASS_REPORT = f"""
WITH {_class_scores_cte("run_id, model")}
SELECT run_id, model, entry, {", ".join(_SCORE_COLUMNS)}, support FROM classes
""" + " ".join(
    f"UNION ALL SELECT run_id, model, '{entry}', {format_each(agg_template, _SCORE_COLUMNS)}, sum(support)::BIGINT FROM classes GROUP BY ALL"
    for entry, agg_template in [
        ("accuracy", "sum(correct) / sum(support)"),
        ("macro avg", "avg({0})"),
        ("weighted avg", "sum({0} * support) / sum(support)"),
    ]
)

FOLD_METRICS = f"""
WITH {_class_scores_cte("run_id, model, fold")}
SELECT run_id, model, fold, sum(support)::BIGINT AS row_count,
    avg(recall_score) FILTER (support > 0) AS balanced_accuracy,
    avg(precision_score) AS macro_precision, avg(recall_score) AS macro_recall, avg(f1_score) AS macro_f1,
    coalesce((sum(correct) * row_count - sum(predictions * support))
        / nullif(sqrt((row_count ** 2 - sum(predictions ** 2)) * (row_count ** 2 - sum(support ** 2))), 0), 0) AS mcc
FROM classes GROUP BY run_id, model, fold"""

MODEL_COMPARISON = f"""
SELECT run_id, model, metric, count(*)::INT AS folds, avg(value) AS mean, stddev_pop(value) AS std,
    row_number() OVER (PARTITION BY run_id, metric ORDER BY round(mean, 9) DESC, model) = 1 AS is_best
FROM ({FOLD_METRICS}) UNPIVOT (value FOR metric IN ({", ".join(METRICS)})) GROUP BY run_id, model, metric"""

_CURVE_POINTS_CTE = f"""
cases AS (
    SELECT run_id, model, actual, unnest({CLASS_NAMES}) AS class, unnest(probabilities) AS threshold
    FROM fold_predictions
    WHERE actual IN {CLASS_NAMES} AND len(probabilities) = 4 AND len([p FOR p IN probabilities IF isfinite(p)]) = 4
), points AS (
    SELECT run_id, model, curve, threshold, count(*) AS n, count(*) FILTER (actual = class) AS hits,
        sum(hits) OVER falling / sum(n) OVER falling AS precision_score,
        sum(hits) OVER falling / nullif(sum(hits) OVER (PARTITION BY run_id, model, curve), 0) AS recall_score
    FROM (SELECT *, unnest([class, 'micro']) AS curve FROM cases) GROUP BY run_id, model, curve, threshold
    WINDOW falling AS (PARTITION BY run_id, model, curve ORDER BY threshold DESC)
)"""
PRECISION_RECALL_CURVES = f"WITH {_CURVE_POINTS_CTE} SELECT * EXCLUDE (n, hits) FROM points WHERE recall_score IS NOT NULL"
AVERAGE_PRECISION = f"""
WITH {_CURVE_POINTS_CTE}
SELECT run_id, model, curve, sum(n)::BIGINT AS cases, sum(hits)::BIGINT AS positives,
    sum((recall_score - earlier_recall) * precision_score) AS average_precision
FROM (
    SELECT *, lag(recall_score, 1, 0) OVER (PARTITION BY run_id, model, curve ORDER BY threshold DESC) AS earlier_recall
    FROM points
) GROUP BY ALL"""

_TRIALS_CTE = """trials AS (
    SELECT DISTINCT * REPLACE
        (CASE WHEN trial_state = 'COMPLETE' AND isfinite(objective) THEN objective END AS objective)
    FROM search_trials
)"""
OPTIMISATION_HISTORY = f"""
WITH {_TRIALS_CTE}
SELECT *, CASE WHEN best_objective IS NOT NULL THEN min(trial_no) OVER (PARTITION BY study_id,
    best_objective) END AS best_trial_no,
    coalesce(trial_no = best_trial_no AND objective = max(objective) OVER (PARTITION BY study_id), false) AS is_best
FROM (SELECT study_id, trial_no, objective,
    max(objective) OVER (PARTITION BY study_id ORDER BY trial_no) AS best_objective FROM trials)"""

_NUMERIC_SETTINGS_PATTERN = (
    "'params_(number_features|max_depth|c|damping|learning_rate)$'"
)
_TEXT_SETTINGS_PATTERN = (
    "'params_(balancing|contrast|selector|cluster|class_weight|penalty)$'"
)
SETTING_IMPORTANCE = f"""
WITH {_TRIALS_CTE}, grouped AS (
    SELECT study_id, objective, name, value, value AS bucket
    FROM trials UNPIVOT (value FOR name IN (COLUMNS({_TEXT_SETTINGS_PATTERN}))) WHERE objective IS NOT NULL
    UNION ALL
    SELECT study_id, objective, name, value::VARCHAR,
        (4 * (rank() OVER (PARTITION BY study_id, name ORDER BY value) - 1)
            // count(*) OVER (PARTITION BY study_id, name))::VARCHAR
    FROM trials UNPIVOT (value FOR name IN (COLUMNS({_NUMERIC_SETTINGS_PATTERN})))
    WHERE objective IS NOT NULL AND NOT isnan(value)
)
SELECT study_id, name[8:] AS setting, count(*) AS trials,
    if(min(objective) = max(objective), 0, var_pop(bucket_mean) / var_pop(objective)) AS importance
FROM (SELECT *, avg(objective) OVER (PARTITION BY study_id, name, bucket) AS bucket_mean FROM grouped)
GROUP BY study_id, name HAVING count(DISTINCT value) > 1"""

SHADOW_IMPORTANCE_REPORT = """
WITH long AS (
    FROM (FROM importance_history WHERE isfinite(importance) AND isfinite(shadow_importance))
    UNPIVOT (value FOR side IN (importance, shadow_importance))
), standardised AS (
    SELECT *, if(min(value) OVER trial = max(value) OVER trial, 0, (value - avg(value) OVER trial)
        / stddev_pop(value) OVER trial) AS z
    FROM long WINDOW trial AS (PARTITION BY selection_id, trial_no)
), points AS (
    SELECT selection_id, 'feature' AS kind, feature AS series, z FROM standardised WHERE side = 'importance'
    UNION ALL
    SELECT selection_id, 'shadow', unnest(['Max_Shadow', 'Min_Shadow', 'Mean_Shadow', 'Median_Shadow']),
        unnest([max(z), min(z), avg(z), median(z)])
    FROM standardised WHERE side = 'shadow_importance' GROUP BY selection_id, trial_no
)
SELECT selection_id, kind, series, count(*)::INT AS trials, avg(z) AS mean_z, median(z) AS median_z,
    stddev_samp(z) AS std_z,
    (row_number() OVER (PARTITION BY selection_id ORDER BY round(mean_z, 9) DESC, kind, series))::INT AS place
FROM points GROUP BY selection_id, kind, series"""
