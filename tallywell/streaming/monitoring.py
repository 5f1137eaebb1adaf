"""Streaming drift monitors: the daily class distribution and counts of answers not seen in training.

Neither query uses a watermark. Late rows are always counted, and state grows with days rather than responses.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallywell import questionnaire as q
from tallywell.functions.lists import tokens
from tallywell.functions.sql import aggregate, extend, literal
from tallywell.operators.partitioning import checkpoint_frame
from tallywell.operators.profiling import count_values
from tallywell.plans.features import PARSED_TIME_EXPRS, filter_consenting, with_target
from tallywell.plans.forms import without_retries
from tallywell.sources.outputs import Workspace
from tallywell.streaming.runner import StreamingAggregateTable

MONITORED_COLUMNS = (
    *q.YES_NO_COLUMNS,
    *q.NOMINAL_COLUMNS,
    *q.FREQUENCY_COLUMNS,
    "study_year",
)


def daily_classes(out: Workspace) -> StreamingAggregateTable:
    return StreamingAggregateTable(
        out, "daily_classes", ["survey_date", "wellbeing_class"]
    )


def unseen_answers(out: Workspace) -> StreamingAggregateTable:
    return StreamingAggregateTable(
        out, "unseen_answers", ["request_date", "column_name", "answer"]
    )


def start_class_counts(
    responses_df: DataFrame, out: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Stream response counts and mean scores per submission date and class into ``daily_classes``."""
    labeled_df = extend(
        with_target(filter_consenting(responses_df)),
        {"survey_date": f"date({PARSED_TIME_EXPRS['submitted_at']})"},
    )
    table = daily_classes(out)
    agg_exprs = {
        "n": "count(*)",
        "mean_emotional": "avg(emotional_score)",
        "mean_behaviour": "avg(behaviour_score)",
    }
    return table.follow(
        aggregate(labeled_df.filter("survey_date IS NOT NULL"), table.keys, agg_exprs),
        interval,
    )


def start_unseen_answer_monitor(
    requests_df: DataFrame,
    responses_df: DataFrame,
    out: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream daily request counts for answers absent from the training data into ``unseen_answers``."""
    is_list_expr = " OR ".join(
        f"column_name = {literal(name)}" for name in q.LIST_COLUMNS
    )
    training_counts_df = count_values(
        filter_consenting(responses_df), MONITORED_COLUMNS
    )
    known_answers_df = training_counts_df.selectExpr(
        "column_name",
        f"explode(if({is_list_expr}, {tokens('answer')}, array(answer))) AS answer",
    )
    known_answers_df = checkpoint_frame(known_answers_df.distinct())

    map_args = ", ".join(
        f"{literal(name)}, "
        + (
            f"array_distinct({name})"
            if name in q.LIST_COLUMNS
            else f"array(string({name}))"
        )
        for name in MONITORED_COLUMNS
    )
    answers_df = (
        without_retries(requests_df)
        .selectExpr(
            "date(requested_at) AS request_date",
            f"explode(map({map_args})) AS (column_name, answers)",
        )
        .selectExpr("request_date", "column_name", "explode(answers) AS answer")
        .filter("answer IS NOT NULL")
    )
    table = unseen_answers(out)
    counts_df = aggregate(answers_df, table.keys, {"requests": "count(*)"})

    # Aggregate before joining so that frequent answers don't skew the join.
    def filter_unseen(batch_df: DataFrame) -> DataFrame:
        return batch_df.join(
            known_answers_df, ["column_name", "answer"], "left_anti"
        ).select(batch_df.columns)

    return table.follow(counts_df, interval, keep=filter_unseen)
