"""Tests for language identification: held-out accuracy and hand-computed profile distances."""

import pytest

from hoopmart.llm.language_id import identify_language, filter_languages, fit_profiles
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_docs_df,
    generate_text,
    make_partitioned_df,
)
from tests.support.compare import sorted_values

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (lang, generate_text(seed, 60, lang))
        for lang in SYLLABLES
        for seed in range(20)
    ]
    invalid_rows = [(None, "qqq www"), ("en", None), ("xx", "123"), ("xx", "")]
    return fit_profiles(
        make_partitioned_df(spark, LABELLED_SCHEMA, rows + invalid_rows)
    )


def predict_languages(spark, profiles, texts):
    predictions = identify_language(make_docs_df(spark, enumerate(texts)), profiles)
    return [
        row[1:] for row in sorted_values(predictions, "doc_id", "lang_pred", "score")
    ]


def test_identifies_language_of_short_held_out_texts(spark, profiles):
    cases = [
        (lang, generate_text(seed, 6, lang).upper())
        for lang in SYLLABLES
        for seed in range(50, 150)
    ]
    predictions = predict_languages(spark, profiles, [text for _, text in cases])
    assert (
        sum(
            lang != lang_pred
            for (lang, _), (lang_pred, _) in zip(cases, predictions, strict=True)
        )
        <= 3
    )
    assert all(0 < score <= 1 for _, score in predictions)
    assert sorted(profiles.grams) == sorted(SYLLABLES)


def test_score_is_one_minus_normalized_distance(spark):
    # Both profiles rank "a" first and "aa" second, as does the first text. The second text ranks
    # "a" second and an unknown n-gram first, for an out-of-place distance of 1 + 2 (maximum 4).
    identical_examples = make_partitioned_df(
        spark, LABELLED_SCHEMA, [("y", "aaaaaa"), ("x", "aaaaaa")]
    )
    texts = ["AAAAA", "ba ab bca cba acb bac b", "ccc"]
    predictions = predict_languages(
        spark, fit_profiles(identical_examples, size=2), texts
    )
    assert predictions == [("x", 1.0), ("x", 0.25), ("x", 0.0)]


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, profiles):
    mostly_german = f"{generate_text(1, 20_000)} {generate_text(2, 100_000, 'de')}"
    *non_alpha_predictions, (lang_pred, _) = predict_languages(
        spark, profiles, [None, "", "12 + 3 🙂", mostly_german]
    )
    assert (non_alpha_predictions, lang_pred) == ([("und", 0.0)] * 3, "de")


def test_filter_returns_matching_rows_unchanged(spark, profiles):
    expected = [
        (None, generate_text(1)),
        (1, generate_text(2, 3, "es")),
        (1, generate_text(2, 3, "es")),
    ]
    docs = make_docs_df(
        spark, [*expected, (2, None), (3, "404"), (4, "совсем другой алфавит")]
    )
    assert sorted_values(filter_languages(docs, profiles), "doc_id", "text") == expected
    assert (
        sorted_values(filter_languages(docs, profiles, ["en"]), "doc_id", "text")
        == expected[:1]
    )
    assert_conflicting_columns_preserved(
        identify_language(docs.selectExpr("*", "1 AS score"), profiles)
    )


def test_empty_training_set_identifies_no_language(spark, profiles):
    empty_profiles = fit_profiles(make_partitioned_df(spark, LABELLED_SCHEMA, []))
    assert predict_languages(spark, empty_profiles, ["words"]) == [("und", 0.0)]
    assert filter_languages(
        make_docs_df(spark, [(1, "words")]), empty_profiles
    ).isEmpty()
    assert predict_languages(spark, profiles, []) == []
