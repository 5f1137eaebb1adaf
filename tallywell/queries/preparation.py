"""Data cleaning and feature engineering for responses with consent."""

from pyspark.sql import DataFrame, SparkSession

from tallywell.functions.sql import extend, project
from tallywell.operators.cleaning import audit_duplicates
from tallywell.operators.encoders import RankCoder
from tallywell.operators.profiling import count_values
from tallywell.plans import features, forms, prepare
from tallywell.queries.tables import read_consenting_responses
from tallywell.sources.inputs import read_input, create_local_frame
from tallywell.sources.outputs import Workspace


def prepare_training_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the training data: labelled responses with consent, deduplicated and imputed."""
    return prepare.prepare(
        read_input(spark, sf_dir, "responses"), Workspace.fresh(spark, "prepare")
    )


def removed_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each response removed by deduplication, with the id of the retained response."""
    answers_df, _ = prepare.select_relevant_answers(
        read_input(spark, sf_dir, "responses")
    )
    return audit_duplicates(answers_df, "response_id")


def fill_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each column's imputation value as a string; it is fitted during preparation and reused for scoring."""
    _, imputer = prepare.prepare_rows(read_input(spark, sf_dir, "responses"))
    return create_local_frame(
        spark, sorted(imputer.modes.items()), "column_name string, fill_value string"
    )


def wellbeing_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the emotional and behavioural scores and the class derived from them."""
    labelled_df = features.with_target(read_consenting_responses(spark, sf_dir))
    return project(
        labelled_df,
        [
            "response_id",
            "emotional_score",
            "behaviour_score",
            "label",
            "wellbeing_class",
        ],
    )


def parse_time_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the submission time, birth date, bedtime and wake time; unparseable values become null."""
    return project(
        read_consenting_responses(spark, sf_dir),
        ["response_id"],
        features.PARSED_TIME_EXPRS,
    )


def area_rank_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the numeric deprivation rank with its decile, quintile and quartile."""
    bucketed_df = features.with_area_buckets(read_consenting_responses(spark, sf_dir))
    return project(
        bucketed_df, ["response_id", "area_rank", *features.AREA_BUCKET_EXPRS]
    )


def calendar_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the child's age and the date parts of the submission and birth dates."""
    return project(
        parse_time_answers(spark, sf_dir), ["response_id"], features.CALENDAR_EXPRS
    )


def sleep_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive hours slept, time parts and rank codes from the bedtime and wake time, and save the encoder."""
    encoded_df = with_time_codes(
        parse_time_answers(spark, sf_dir), Workspace.fresh(spark, "sleep")
    )
    return project(
        extend(encoded_df, features.SLEEP_EXPRS),
        ["response_id", *features.SLEEP_EXPRS, *features.TIME_CODE_SOURCES],
    )


def recode_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode binary, ordinal and interval answers as integers."""
    return project(
        read_consenting_responses(spark, sf_dir), ["response_id"], features.RECODE_EXPRS
    )


def unmapped_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the responses for each unmapped answer that recoding would silently convert to null."""
    unmapped_exprs = {
        name: f"if({features.RECODE_EXPRS[name]} IS NULL, {name}, NULL)"
        for name in features.RECODED_TEXT_COLUMNS
    }
    counts_df = count_values(
        project(read_consenting_responses(spark, sf_dir), derived=unmapped_exprs),
        list(unmapped_exprs),
    )
    return counts_df.filter("answer IS NOT NULL")


def contact_play_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive counts and flags for each child's contact methods and play locations."""
    return project(
        read_consenting_responses(spark, sf_dir),
        ["response_id"],
        features.CONTACT_AND_PLAY_EXPRS,
    )


def breakfast_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the number of breakfast items and a flag for each food category."""
    return project(
        read_consenting_responses(spark, sf_dir),
        ["response_id"],
        features.BREAKFAST_EXPRS,
    )


def assemble_form_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each form submission to the questionnaire's 47 text answers."""
    return forms.as_text_inputs(
        read_input(spark, sf_dir, "score_requests"), read_input(spark, sf_dir, "areas")
    )


def with_time_codes(times_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Fit and save a rank encoder for the bedtime and wake time, and add the encoded columns."""
    encoder = RankCoder.fit(times_df, list(features.TIME_CODE_SOURCES.values()))
    workspace.state("clock_codes").save(encoder)
    return extend(
        times_df,
        {
            name: encoder.code(source)
            for name, source in features.TIME_CODE_SOURCES.items()
        },
    )
