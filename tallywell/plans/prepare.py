"""Data preparation: turn raw responses into one cleaned, imputed and labelled row per submission."""

from functools import partial

from pyspark.sql import DataFrame

from tallywell import questionnaire as q
from tallywell.functions.answers import bucket, parse_integer
from tallywell.functions.sql import extend, literal, project
from tallywell.operators.cleaning import (
    ModeImputer,
    deduplicate_rows,
    nan_as_null,
    drop_columns_with_audit,
    removed_rows,
)
from tallywell.operators.partitioning import checkpoint_frame
from tallywell.plans.features import filter_consenting, with_target, with_parsed_times
from tallywell.sources.outputs import Workspace

FEATURES_OUTPUT = "features"
LABELS_OUTPUT = "labels"
FILL_VALUES_OUTPUT = "fill_values"

# Maps raw time columns to the parsed columns that replace them.
PARSED_COLUMN_NAMES = {
    "submitted": "submitted_at",
    "sleeptime_ytd": "sleep_minute",
    "awaketime_today": "awake_minute",
}
COLUMN_DROP_REASONS = {
    **dict.fromkeys(
        ("form_id", "area_code", "area_name", "area_name_local"),
        "identifies a record or a place",
    ),
    "use_questionnaire": "is the same in all consenting rows",
    **dict.fromkeys(
        (*PARSED_COLUMN_NAMES, "birth_year", "birth_month", "birth_day"),
        "is replaced by its parsed value",
    ),
    **dict.fromkeys(
        (*q.ITEMS, "emotional_score", "behaviour_score", "label"),
        "gives the class away",
    ),
}
ANSWER_COLUMNS = (
    *(
        PARSED_COLUMN_NAMES.get(name, name)
        for name in q.RESPONSE_COLUMNS[1:]
        if name in PARSED_COLUMN_NAMES or name not in COLUMN_DROP_REASONS
    ),
    "birth_date",
)
PREPARED_COLUMNS = ("response_id", *ANSWER_COLUMNS, "wellbeing_class")


def select_relevant_answers(responses_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return consenting responses with their class and parsed times, plus an audit of the dropped columns."""
    answers_df, audit_df = drop_columns_with_audit(
        with_parsed_times(with_target(filter_consenting(responses_df))),
        COLUMN_DROP_REASONS,
    )
    return nan_as_null(project(answers_df, PREPARED_COLUMNS)), audit_df


def deduplicate_and_impute(answers_df: DataFrame) -> tuple[DataFrame, ModeImputer]:
    """Deduplicate ``select_relevant_answers`` output and impute missing values; also return the fitted imputer."""
    not_found = literal(q.AREA_NOT_FOUND)
    deduplicated_df = deduplicate_rows(answers_df, "response_id").drop("group_size")
    deduplicated_df = checkpoint_frame(
        extend(deduplicated_df, {"area_rank": f"nullif(area_rank, {not_found})"})
    )
    imputer = ModeImputer.fit(deduplicated_df, ANSWER_COLUMNS)
    area_rank_mode = parse_integer(f"string({literal(imputer.modes.get('area_rank'))})")
    imputed_bucket_exprs = {
        name: f"if({name} = {not_found}, string({bucket(area_rank_mode, cut_points, q.AREA_RANK_RANGE)}), {name})"
        for name, cut_points in q.AREA_CUT_POINTS.items()
    }
    return extend(imputer.transform(deduplicated_df), imputed_bucket_exprs), imputer


def prepare_rows(responses_df: DataFrame) -> tuple[DataFrame, ModeImputer]:
    """Return the prepared rows and the fitted imputer without writing any reports."""
    return deduplicate_and_impute(select_relevant_answers(responses_df)[0])


def prepare(responses_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Write features, labels, fill values and audits of dropped columns and duplicates; return the prepared rows."""
    answers_df, removed_columns_df = select_relevant_answers(responses_df)
    answers_df = checkpoint_frame(answers_df)
    prepared_df, imputer = deduplicate_and_impute(answers_df)
    workspace.state(FILL_VALUES_OUTPUT).save(imputer)
    workspace.replace_tables(
        {
            "removed_columns": removed_columns_df,
            "removed_duplicates": partial(
                removed_rows, answers_df, prepared_df, "response_id"
            ),
            FEATURES_OUTPUT: prepared_df.drop("wellbeing_class"),
            LABELS_OUTPUT: prepared_df.select("response_id", "wellbeing_class"),
        }
    )
    return prepared_df


def read_prepared(workspace: Workspace) -> tuple[DataFrame, ModeImputer]:
    """Load the rows and imputer written by ``prepare``; raise if it hasn't run in this workspace."""
    prepared_df = (
        workspace.table(FEATURES_OUTPUT)
        .read()
        .join(workspace.table(LABELS_OUTPUT).read(), "response_id")
    )
    return checkpoint_frame(prepared_df), workspace.state(FILL_VALUES_OUTPUT).load()
