"""Tests for the corpus pipeline, using input that exercises every filtering stage."""

import pytest

import corpus_pipeline
from hoopmart.llm.sentence_pieces import decode
from hoopmart.sources.scratch import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    make_partitioned_df,
    add_conflicting_columns,
)
from tests.support.compare import sorted_values

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = generate_text("footer", 30)
LEAK = generate_text("leak", 20)
TO_CYRILLIC = {ord("a") + offset: ord("а") + offset for offset in range(26)}


def write_corpus(spark, folder, texts):
    rows = [
        (doc_id, text, "en" if doc_id < 6 else None, None, len(text or ""))
        for doc_id, text in texts
    ]
    make_partitioned_df(spark, SCHEMA, rows).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark = make_partitioned_df(spark, "item_id bigint, text string", [(1, LEAK)])
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, piece_model):
    texts = {
        0: f"{FOOTER}\n",
        1: f"{generate_text(1)}\n{FOOTER}",
        # Document 1 is a near-duplicate of this one only after its footer is removed.
        2: f"{generate_text(1)} again",
        3: f"{FOOTER}\n{generate_text(3)}",
        4: f"{generate_text(4)} {LEAK}",
        5: f"{generate_text(5)}\n{FOOTER}",
        # Line dedup would keep the footer here if the language filter did not drop the Cyrillic text.
        6: f"{generate_text(6, 2_000).translate(TO_CYRILLIC)}\n{FOOTER}",
        7: "1234",
        8: None,
    }
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts.items()))
    expected_texts = {1: generate_text(1), 3: generate_text(3), 5: texts[5]}
    columns = ("doc_id", "text", "n_chars", "n_tokens = size(ids)")
    assert sorted_values(decode(result, piece_model), *columns) == [
        (doc_id, text, len(text), True) for doc_id, text in expected_texts.items()
    ]


def test_empty_corpus_returns_empty_result(spark, tmp_path, piece_model):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("line_dedup", [None, 3, 3, 4]),
        ("jaccard_join", [None, 1, 2, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("sentencepiece", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_cases_and_preserves_columns(
    spark, tmp_path, piece_model, name, kept
):
    rows = [
        (None, generate_text(1), "en", None, None),
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
    ]
    rows += [(3, generate_text(3), None, "a", 9)] * 2 + [
        (4, generate_text(4, 100_000), "en", "a", 9)
    ]
    docs = add_conflicting_columns(make_partitioned_df(spark, SCHEMA, rows))
    docs = docs.selectExpr("*", "1 AS score", "1 AS n_lines", "1 AS contaminated")
    stage = dict(corpus_pipeline.STAGES)[name]
    result = materialize(stage(spark, docs, write_corpus(spark, tmp_path, [])))
    assert [doc_id for (doc_id,) in sorted_values(result, "doc_id")] == kept
    assert result.dtypes == docs.dtypes or name == "sentencepiece"
    assert_conflicting_columns_preserved(result)
