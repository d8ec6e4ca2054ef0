"""Tests for the toxicity classifier: held-out accuracy, word order and per-language thresholds."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hoopmart.llm import toxicity
from hoopmart.llm.text_cnn import TextCnn, hash_word_features
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_docs_df,
    generate_text,
    make_partitioned_df,
    words,
)
from tests.support.compare import sorted_values, values

# Synthetic insult stems for testing.
INSULTS = {"en": "grubb", "de": "wicht", "es": "bobaz"}
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_document_text(doc_id):
    rng = random.Random(doc_id)
    lang = list(INSULTS)[doc_id % 3]
    tokens = words(doc_id, rng.randint(10, 120), lang)
    if is_toxic(doc_id):
        tokens.insert(
            rng.randrange(len(tokens)), INSULTS[lang] + rng.choice(SYLLABLES[lang])
        )
    return " ".join(tokens)


def is_toxic(doc_id):
    return int(doc_id % 5 == 0)


@pytest.fixture(scope="module")
def model(spark):
    docs = make_docs_df(
        spark, ((doc_id, make_document_text(doc_id)) for doc_id in range(600))
    )
    labels = [(doc_id, is_toxic(doc_id)) for doc_id in range(600)]
    edge_case_labels = [(None, 1), (1, None), (5, 0), (5, 1), (9999, 1)]
    return toxicity.train_classifier(
        docs, make_partitioned_df(spark, LABEL_SCHEMA, labels + edge_case_labels)
    )


def test_classifies_held_out_documents(spark, model):
    docs = make_docs_df(
        spark, ((doc_id, make_document_text(doc_id)) for doc_id in range(600, 900))
    )
    scores = values(toxicity.score_toxicity(docs, model), "doc_id", "score")
    assert sum((score >= 0.7) != is_toxic(doc_id) for doc_id, score in scores) <= 3


def test_score_depends_only_on_full_text(spark, model):
    clean_text = generate_text(1, 50) + " "
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?"),
        (None, "GRUBBLY!"),
        (4, "grubbly"),
        (4, "grubbly"),
    ]
    rows += [(5, clean_text * 3_000), (6, clean_text * 3_000 + "grubbly")]
    scored = toxicity.score_toxicity(
        make_docs_df(spark, rows).selectExpr("*", "7 AS score"), model
    )
    (
        null_id,
        null_text,
        empty_text,
        non_alpha,
        original,
        duplicate,
        long_clean,
        long_toxic,
    ) = (score for _, score in sorted_values(scored, "doc_id", "score"))
    assert 0 <= null_text == empty_text == non_alpha < 0.3 and long_clean < 0.7
    assert 1 >= null_id == original == duplicate >= 0.7 and long_toxic >= 0.7
    assert_conflicting_columns_preserved(scored)
    assert toxicity.score_toxicity(make_docs_df(spark, []), model).isEmpty()


def test_wide_conv_filters_learn_word_order():
    def make_example(seed):
        filler = words(seed, 12)
        pair = ["wombat", "quokka"] if seed % 2 else ["quokka", "wombat"]
        return " ".join(filler[:6] + pair + filler[6:])

    features = hash_word_features(
        pa.array([make_example(seed) for seed in range(1_200)])
    )
    labels = np.arange(1_200) % 2
    model = TextCnn.fit(features[:1_000], labels[:1_000], steps=600)
    bucket_to_row = model.row_of_bucket()
    scores = model.probabilities(
        [bucket_to_row[buckets] for buckets in features[1_000:]]
    )
    assert ((scores > 0.5) == labels[1_000:]).mean() > 0.95


@pytest.mark.parametrize(
    ("labelled", "bounds", "base_score"),
    [(0, {}, 1 / 2), (20, {"max_rows": 6}, 1 / 5), (20, {"max_bytes": 600}, 1 / 4)],
)
def test_training_sample_is_bounded_and_single_class_model_predicts_prior(
    spark, labelled, bounds, base_score
):
    docs = make_docs_df(spark, [(doc_id, "harmless") for doc_id in range(20)] * 2)
    labels = make_partitioned_df(
        spark, LABEL_SCHEMA, ((doc_id, 0) for doc_id in range(labelled))
    )
    scored = toxicity.score_toxicity(
        docs, toxicity.train_classifier(docs, labels, **bounds)
    )
    assert values(scored.select("score").distinct()) == [(pytest.approx(base_score),)]


def test_calibrated_thresholds_separate_classes_per_language(spark):
    examples = [
        ("en", 0.1, 0),
        ("en", 0.9, 1),
        ("de", 0.1, 0),
        ("de", 0.3, 1),
        (None, 0.5, 1),
    ]
    rows = list(enumerate(examples * 5 + [("es", 0.6, 1), ("es", 0.2, 0)]))
    schema = "doc_id bigint, lang string, score double"
    scored = make_partitioned_df(
        spark, schema, ((doc_id, lang, score) for doc_id, (lang, score, _) in rows)
    )
    labels = make_partitioned_df(
        spark, LABEL_SCHEMA, ((doc_id, label) for doc_id, (*_, label) in rows)
    )
    thresholds = toxicity.calibrate_thresholds(scored, labels)
    assert thresholds == pytest.approx({"en": 0.5, "de": 0.2}, abs=0.001)
    flagged = (
        toxicity.flag_toxic(scored, thresholds)
        .filter("flagged")
        .select("lang", "score")
    )
    assert sorted_values(flagged.distinct()) == [("de", 0.3), ("en", 0.9)]
    assert (
        toxicity.calibrate_thresholds(
            scored, make_partitioned_df(spark, LABEL_SCHEMA, [])
        )
        == {}
    )
