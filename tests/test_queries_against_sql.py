"""Check that every SQL-expressible query matches its DuckDB result on edge-case data."""

import pytest

from tallywell.queries import (
    classifiers,
    classifiers_sql,
    explanations,
    explanations_sql,
    feature_selection,
    feature_selection_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    profiles,
    profiles_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_same_rows, run_duckdb_query

SQL_BY_QUERY = {
    preparation.prepare_training_data: preparation_sql.PREPARED_ROWS,
    preparation.wellbeing_target: preparation_sql.WELLBEING_TARGET,
    preparation.parse_time_answers: preparation_sql.PARSED_TIMES,
    preparation.removed_duplicates: preparation_sql.REMOVED_DUPLICATES,
    preparation.area_rank_buckets: preparation_sql.AREA_BUCKETS,
    preparation.calendar_features: preparation_sql.CALENDAR_FEATURES,
    preparation.sleep_features: preparation_sql.SLEEP_FEATURES,
    preparation.recode_answers: preparation_sql.RECODED_ANSWERS,
    preparation.contact_play_flags: preparation_sql.CONTACT_AND_PLAY_FLAGS,
    preparation.breakfast_flags: preparation_sql.BREAKFAST_FLAGS,
    preparation.assemble_form_inputs: preparation_sql.FORM_INPUTS,
    preparation.fill_values: preparation_sql.FILL_VALUES,
    preparation.unmapped_answers: preparation_sql.UNMAPPED_ANSWERS,
    ingestion.ingest_response_batches: ingestion_sql.INGESTED_STORE,
    ingestion.merge_batches_into_store: ingestion_sql.MERGED_STORE,
    ingestion.compiled_csv_round_trip: ingestion_sql.RESPONSES_AFTER_CSV,
    ingestion.validate_response_batches: ingestion_sql.BATCH_AUDIT,
    profiles.exploratory_report: profiles_sql.COLUMN_PROFILE,
    profiles.numeric_summary: profiles_sql.NUMERIC_SUMMARY,
    profiles.value_counts: profiles_sql.VALUE_COUNTS,
    profiles.token_counts: profiles_sql.TOKEN_COUNTS,
    profiles.answers_by_class: profiles_sql.ANSWERS_BY_CLASS,
    profiles.missing_by_class: profiles_sql.MISSING_BY_CLASS,
    profiles.wellbeing_by_area: profiles_sql.WELLBEING_BY_AREA,
    profiles.null_counts: profiles_sql.NULL_COUNTS,
    profiles.class_distribution: profiles_sql.CLASS_DISTRIBUTION,
    reports.shadow_importance_report: reports_sql.SHADOW_IMPORTANCE_REPORT,
    reports.optimisation_history: reports_sql.OPTIMISATION_HISTORY,
    reports.parameter_importance: reports_sql.SETTING_IMPORTANCE,
    reports.confusion_matrix: reports_sql.CONFUSION_MATRIX,
    reports.classification_report: reports_sql.CLASS_REPORT,
    reports.fold_metrics: reports_sql.FOLD_METRICS,
    reports.compare_models: reports_sql.MODEL_COMPARISON,
    reports.precision_recall_curves: reports_sql.PRECISION_RECALL_CURVES,
    reports.average_precision: reports_sql.AVERAGE_PRECISION,
    explanations.forest_predictions: explanations_sql.FOREST_PREDICTIONS,
    explanations.boosted_margins_and_losses: explanations_sql.BOOSTED_MARGINS,
    explanations.linear_attributions: explanations_sql.LINEAR_ATTRIBUTIONS,
    explanations.recount_node_covers: explanations_sql.RECOUNTED_COVERS,
    feature_selection.anova_selection: feature_selection_sql.ANOVA_RANKING,
    feature_selection.mutual_information_selection: feature_selection_sql.INFORMATION_RANKING,
    feature_selection.feature_correlations: feature_selection_sql.FEATURE_CORRELATIONS,
    classifiers.naive_bayes_classifier: classifiers_sql.NAIVE_BAYES_PREDICTIONS,
    streams.stream_ingest_batches: ingestion_sql.INGESTED_STORE,
    streams.stream_score_requests: streams_sql.LINEAR_PREDICTIONS,
    streams.stream_unseen_answers: streams_sql.UNSEEN_ANSWERS,
    streams.stream_class_counts: streams_sql.DAILY_CLASSES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, awkward_tables, query):
    assert_same_rows(
        query(spark, awkward_tables),
        run_duckdb_query(awkward_tables, SQL_BY_QUERY[query]),
    )
