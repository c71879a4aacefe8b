import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows, make_df

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Synthetic address used only for testing.
EMAIL_ADDRESS = "someone@example.org"


def generate_text_with_stopwords(seed, length=120):
    return (
        generate_text(seed, length).replace(" w1", " the w1").replace(" w2", " and w2")
    )


def make_documents_df(spark, rows):
    rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in rows
    ]
    return make_df(spark, rows, DOCUMENTS_DDL)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = make_df(
        spark,
        [(1, generate_text_with_stopwords(99, 30))],
        "item_id bigint, text string",
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_takes_effect_and_preserves_schema(spark, folder):
    rows = [
        (1, generate_text_with_stopwords(1)),
        (1, generate_text_with_stopwords(1)),
        (2, generate_text_with_stopwords(1) + " more"),
        (
            3,
            f"{generate_text_with_stopwords(3)} {generate_text_with_stopwords(99, 30)}",
        ),
        (4, f"{generate_text_with_stopwords(4)} Mary Smith {EMAIL_ADDRESS}"),
        (5, generate_text_with_stopwords(5, 30_000)),
        (None, generate_text_with_stopwords(6)),
        *((100 + n, text or None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    input_dtypes, ids_per_stage = docs.dtypes, []
    for stage_index, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/{stage_index}")
        docs = spark.read.parquet(f"{folder}/{stage_index}")
        assert docs.dtypes == input_dtypes
        ids_per_stage.append([row.doc_id for row in docs.orderBy("doc_id").collect()])
    assert ids_per_stage == [
        [None, 1, 1, 2, 3, 4, 5],
        [None, 1, 3, 4, 5],
        [None, 1, 4, 5],
        [None, 1, 4, 5],
    ]

    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert (
        rows_by_id[1].text == generate_text_with_stopwords(1)
        and EMAIL_ADDRESS not in rows_by_id[4].text
    )
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
    plan = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    token_counts = [
        len(ids) + 1
        for ids in reference_token_ids(row.text for row in rows_by_id.values())
    ]
    assert dict(plan.groupBy("doc_id").sum("n_tokens").collect()) == dict(
        zip(rows_by_id, token_counts)
    )


@pytest.mark.parametrize(
    "name, stays",
    [
        ("quality_rules", lambda row: False),
        ("near_duplicates", lambda row: row.text != "One"),
        ("decontamination", lambda row: True),
        ("personal_data", lambda row: True),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder, name, stays):
    docs = with_conflicting_columns(
        make_documents_df(spark, dict.fromkeys(make_edge_case_rows()))
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    assert_rows(stage(spark, docs, folder), filter(stays, docs.collect()))


def test_packing_handles_edge_case_rows_in_isolation(spark, folder):
    plan = corpus_pipeline.pack_sequences(
        spark, make_documents_df(spark, make_edge_case_rows()), folder
    )
    total_tokens = sum(
        len(ids) + 1
        for ids in reference_token_ids(text for _, text in make_edge_case_rows())
    )
    assert plan.groupBy().sum("n_tokens").first()[0] == total_tokens


def test_empty_input_returns_empty_plan(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
