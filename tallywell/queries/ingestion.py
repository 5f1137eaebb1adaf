"""Queries that ingest questionnaires into the response store and export them."""

from pyspark.sql import DataFrame, SparkSession

from tallywell import questionnaire as q
from tallywell.functions.sql import array_of, to_ddl, project
from tallywell.plans import ingest
from tallywell.sources.inputs import read_input
from tallywell.sources.outputs import Workspace


def ingest_response_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the response store from the JSON batches, keeping the earliest valid record for each id."""
    workspace = Workspace.fresh(spark, "ingest")
    return pack_answer_arrays(
        ingest.ingest(read_input(spark, sf_dir, "response_batches"), workspace)
    )


def merge_batches_into_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert batch records with new ids into the existing responses and return the merged store."""
    workspace = Workspace.fresh(spark, "merge")
    ingest.adopt_store(read_input(spark, sf_dir, "responses"), workspace)
    return pack_answer_arrays(
        ingest.merge(read_input(spark, sf_dir, "response_batches"), workspace)
    )


def validate_response_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the accepted, invalid and duplicate records in each batch."""
    return ingest.account_for_deliveries(read_input(spark, sf_dir, "response_batches"))


def compiled_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all responses as CSV and read them back."""
    csv_output = Workspace.fresh(spark, "export").csv(ingest.COMPILED)
    csv_output.replace(
        project(read_input(spark, sf_dir, "responses"), q.RESPONSE_COLUMNS)
    )
    return pack_answer_arrays(csv_output.read(to_ddl(q.RESPONSE_TYPES)))


def pack_answer_arrays(responses_df: DataFrame) -> DataFrame:
    """Pack the sixteen item columns into one array column and the seven weekly answers into another."""
    column_groups = {"item_answers": q.ITEMS, "week_answers": q.WEEK_COLUMNS}
    group_by_column = {
        column: group for group, columns in column_groups.items() for column in columns
    }
    output_columns = dict.fromkeys(
        group_by_column.get(name, name) for name in responses_df.columns
    )
    return project(
        responses_df,
        derived={
            name: (
                array_of(column_groups[name], "string")
                if name in column_groups
                else name
            )
            for name in output_columns
        },
    )
