import math

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, expr

from tallywell.llm import queries
from tallywell.llm.quality import Features, Ftrl, train_quality_model
from tallywell.sources.inputs import read_input, create_local_frame
from tests.llm.corpora import documents, with_placeholder_columns

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_ftrl_updates_match_per_coordinate_reference():
    texts = ["a b a", "B!! B!!", "a c", "", "B!! c"] * 3
    labels = np.array([1, 0, 1, 0, 0] * 3)
    features = Features(bits=5)
    ftrl = Ftrl(alpha=0.7, beta=0.2, l1=0.05, l2=0.1, batch_rows=1)
    row_indices, feature_indices, values = sparse_features = features.of(
        pa.array(texts)
    )
    z, n = expected = np.zeros((2, features.size))
    for row, label in enumerate(labels):
        x = dict(zip(feature_indices[row_indices == row], values[row_indices == row]))
        w = {
            i: -(z[i] - math.copysign(0.05, z[i]))
            / ((0.2 + n[i] ** 0.5) / 0.7 + 0.1)
            * (abs(z[i]) > 0.05)
            for i in x
        }
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - label
        for i in x:
            z[i] += (
                error * x[i]
                - ((n[i] + (error * x[i]) ** 2) ** 0.5 - n[i] ** 0.5) / 0.7 * w[i]
            )
            n[i] += (error * x[i]) ** 2
    state = np.zeros((2, features.size))
    ftrl.learn(state, sparse_features, labels)
    np.testing.assert_allclose(state, expected, atol=1e-12)


def test_holdout_recall_meets_threshold_for_each_class(spark, medium_tables):
    scored_df = queries.quality_classifier(spark, medium_tables)
    pdf = scored_df.join(
        read_input(spark, medium_tables, "labels"), "doc_id", "left"
    ).toPandas()
    assert pdf.score.between(0, 1).all() and (pdf.predicted == (pdf.score >= 0.3)).all()
    holdout_pdf = pdf[pdf.held_out].dropna()
    assert (holdout_pdf.predicted == holdout_pdf.quality).groupby(
        holdout_pdf.quality
    ).mean().min() >= 0.9


def test_scores_are_independent_of_holdout_labels_and_partitioning(
    spark, medium_tables
):
    docs, labels = (
        read_input(spark, medium_tables, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "quality", expr(f"if({queries.HOLDOUT_FILTER}, 1 - quality, quality)")
    )
    scores = [
        queries.quality_score(docs, labels),
        queries.quality_score(docs.repartition(5), flipped_labels.repartition(3)),
    ]
    assert all(expected == actual for expected, actual in docs.select(scores).collect())


def test_sharded_training_on_bounded_sample_is_accurate(spark, medium_tables):
    docs, labels = (
        read_input(spark, medium_tables, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels, max_training_rows=300, shard_rows=100)
    predictions_df = docs.join(labels, "doc_id").select(
        (model.score(spark, col("text")) >= 0.5).cast("int"), "quality"
    )
    assert (
        np.mean([predicted == label for predicted, label in predictions_df.collect()])
        >= 0.97
    )


def test_handles_edge_case_rows(spark):
    # Synthetic test data: normal prose and all-caps spam.
    prose = "the cat sat on the mat. "
    spam = "BUY!! NOW!! "
    rows = [(doc_id, (spam, prose)[doc_id % 2] * (doc_id + 1)) for doc_id in range(40)]
    rows += [
        (1, prose * 2),
        (50, None),
        (51, ""),
        (None, prose),
        (52, prose * 20 + spam * 200_000),
    ]
    docs = with_placeholder_columns(
        documents(spark, rows), "id", "label", "turn", "shard", "score"
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)] + [
        (1, 1),
        (50, 0),
        (51, None),
        (52, 7),
        (None, 0),
        (99, 1),
    ]
    model = train_quality_model(
        docs,
        with_placeholder_columns(
            create_local_frame(spark, labels, LABELS_SCHEMA), "text", "label"
        ),
    )
    scores = dict(docs.select("doc_id", model.score(spark, col("text"))).collect())
    assert scores[52] < 0.3 < 0.7 < scores[None] and 0 < scores[50] == scores[51] < 1


def test_empty_labels_or_documents_produce_untrained_model(spark):
    docs = documents(spark, [(1, "text")])
    model = train_quality_model(docs, create_local_frame(spark, [], LABELS_SCHEMA))
    assert docs.select(model.score(spark, col("text"))).collect() == [(0.5,)]
    model = train_quality_model(
        documents(spark, []), create_local_frame(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert (
        not model.weights.any()
        and documents(spark, []).select(model.score(spark, col("text"))).collect() == []
    )
