"""Tests for the predefined corpus queries, run on the sample tables."""

import hashlib
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from hoopmart.llm import queries
from tests.llm.test_secret_scan import by_regular_expressions
from tests.support.compare import (
    assert_matches_sql,
    connect_duckdb,
    sorted_values,
    values,
)


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        connect_duckdb(sample_dir)
        .execute("SELECT doc_id, text FROM documents")
        .fetchall()
    )


@pytest.mark.parametrize("name", ["jaccard_components", "deduplicated_lines"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    result = getattr(queries, name)(spark, sample_dir)
    assert assert_matches_sql(
        result, getattr(queries, f"{name.upper()}_SQL"), sample_dir
    )


def test_piece_ids_match_sentencepiece(spark, sample_dir, texts, piece_model):
    tokenizer = SentencePieceProcessor(model_proto=piece_model.serialized)
    expected = [
        (doc_id, tokenizer.encode(text), True) for doc_id, text in sorted(texts.items())
    ]
    result = queries.piece_ids(spark, sample_dir)
    assert sorted_values(result, "doc_id", "ids", "round_trip") == expected


def test_secret_digests_match_regex_reference(spark, sample_dir, texts):
    def hash_spans(text):
        serialized = ",".join(
            ":".join(map(str, span)) for span in by_regular_expressions(text)
        )
        return hashlib.sha256(serialized.encode()).hexdigest()

    actual = dict(
        values(queries.secret_spans(spark, sample_dir), "doc_id", "base_sha256")
    )
    assert actual == {doc_id: hash_spans(text) for doc_id, text in texts.items()}


def test_predicts_toxicity_on_held_out_docs(spark, larger_sample_dir):
    labels = queries.read_table(spark, larger_sample_dir, "labels")
    scores = queries.toxicity_scores(spark, larger_sample_dir).join(labels, "doc_id")
    f1 = "2 * sum(toxic * predicted) / sum(toxic + predicted)"
    assert values(scores.filter("held_out"), f1)[0][0] > 0.85


def test_predicts_language_on_held_out_docs(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    predictions = queries.predicted_languages(spark, sample_dir).join(docs, "doc_id")
    assert (
        values(predictions.filter("held_out"), "avg(int(lang = lang_pred))")[0][0]
        > 0.95
    )


def test_flags_docs_containing_full_benchmark_items(spark, larger_sample_dir):
    reference_sql = """SELECT DISTINCT doc_id FROM documents d, benchmark b
                WHERE contains(upper(d.text), upper(b.text))"""
    expected = set(connect_duckdb(larger_sample_dir).execute(reference_sql).fetchall())
    flagged = queries.benchmark_contamination(spark, larger_sample_dir).filter(
        "contaminated"
    )
    actual = set(values(flagged, "doc_id"))
    assert expected and expected <= actual and len(actual) <= 1.2 * len(expected)


def test_embedding_link_counts_match_brute_force(spark, sample_dir):
    cursor = connect_duckdb(sample_dir).execute(
        "SELECT embedding FROM embeddings ORDER BY vec_id"
    )
    vectors = np.array([vector for (vector,) in cursor.fetchall()])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    actual = sorted_values(
        queries.embedding_components(spark, sample_dir), "vec_id", "n_links"
    )
    assert [count for _, count in actual] == list(
        (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    )


def test_shards_contain_every_document_with_size_and_checksum(spark, sample_dir, texts):
    shards = queries.hilbert_shards(spark, sample_dir)
    contents = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in contents.items()
    ]
    assert sorted_values(shards, "doc_id", "size", "text_crc32") == sorted(expected)
    assert values(
        shards.groupBy("shard").count(), "count(*)", "max(count) - min(count) <= 1"
    ) == [(8, True)]
