import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tallywell.sources.inputs import read_input, create_local_frame
from tallywell.sources.outputs import Workspace
from tests.llm.corpora import with_placeholder_columns, split_words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate a single line of random sentences."""
    words = (
        "".join(rng.choices("aeiolnrst", k=rng.randrange(2, 9)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    texts = {
        doc_id: "\n".join(generate_prose(rng, 40) for _ in range(3))
        for doc_id in range(60)
    }
    texts[60] = generate_prose(rng, 300)
    texts |= {
        61: texts[0],
        62: f"{generate_prose(rng, 40)}\n{texts[1]}",
        63: f"{texts[60]} more",
    }
    texts |= {
        doc_id: generate_prose(rng, 80).upper().replace(" ", "!! ")
        for doc_id in range(100, 130)
    }
    rows = [
        (doc_id, text, "en", f"source {doc_id % 3}", len(text))
        for doc_id, text in texts.items()
    ]
    create_local_frame(spark, rows, SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id < 100)) for doc_id in texts if doc_id % 2]
    create_local_frame(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    tokenized = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stage_dfs = [
        Workspace(spark, f"{tmp_path}/out").table(name).read()
        for name in list(STAGES)[:-1]
    ]
    assert all(
        df.dtypes == create_local_frame(spark, [], SCHEMA).dtypes for df in stage_dfs
    )
    filtered, line_deduped, doc_deduped, mixed = (df.collect() for df in stage_dfs)
    assert {row.doc_id for row in filtered} == set(range(64))
    assert {row.doc_id for row in line_deduped} == set(range(64)) - {61}
    unchanged_texts = {doc_id: texts[doc_id] for doc_id in range(61)}
    assert {row.doc_id: row.text for row in doc_deduped} == unchanged_texts | {
        62: texts[62].split("\n")[0]
    }
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in stage)
        for stage in (doc_deduped, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 2 and all(
        row.n_chars == len(row.text) for row in mixed
    )
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    assert sum(row.n_tokens for row in tokenized) > words_after

    paths_before_rerun = set(Path(tmp_path).rglob("*"))
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == len(
        tokenized
    )
    assert set(Path(tmp_path).rglob("*")) == paths_before_rerun


@pytest.mark.parametrize(
    ("name", "copies"),
    [
        ("quality_classifier", {3: 2, 4: 1, None: 1}),
        ("line_dedup", {1: 1, 2: 1, 3: 2, 4: 1, None: 1}),
        ("jaccard_join", {1: 1, 2: 1, 3: 1, 4: 1, None: 0}),
        ("mix_sources", {1: 0, 2: 0, 3: 4, 4: 2, None: 2}),
        ("bpe_encoding", {1: 1, 2: 1, 3: 2, 4: 1, None: 1}),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, small_tables, name, copies
):
    labelled_df = read_input(spark, small_tables, "documents").join(
        read_input(spark, small_tables, "labels"), "doc_id"
    )
    good_texts = [
        " ".join(split_words(row.text))
        for row in labelled_df.filter("quality = 1").orderBy("doc_id").collect()
    ]
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        *[(3, good_texts[0], None, None, None)] * 2,
    ]
    rows += [
        (4, " ".join(good_texts * 5), "en", "a", 1),
        (None, good_texts[1], "en", "b", 1),
    ]
    docs = with_placeholder_columns(
        create_local_frame(spark, rows, SCHEMA),
        "score",
        "removed_lines",
        "epoch",
        "token_ids",
    )
    result_df = STAGES[name](spark, docs, small_tables)
    assert (
        name == "bpe_encoding" or result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
    )
    row_counts = Counter(row.doc_id for row in result_df.collect())
    assert {doc_id: row_counts[doc_id] for doc_id in copies} == copies
    assert (
        STAGES[name](
            spark, create_local_frame(spark, [], SCHEMA), small_tables
        ).collect()
        == []
    )
