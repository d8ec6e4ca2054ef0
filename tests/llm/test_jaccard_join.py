"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from hoopmart.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from hoopmart.llm.shingle_sets import SimilarityConfig, partenum_signatures
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    find_connected_components,
    make_docs_df,
    generate_text,
    words,
)
from tests.support.compare import sorted_values

ASCII_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def cluster_by_brute_force(texts, percent):
    tokenized = [
        re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_TO_LOWER))
        for text in texts
    ]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in tokenized
    ]
    edges = (
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    )
    roots = find_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), roots[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def make_mixed_corpus():
    """Build a corpus with borderline near-duplicates, a transitive chain, large groups and boilerplate."""
    rng = random.Random(8)
    texts = [None, "", " \t", "One two", "one\x0bTWO ", "É", "é", "a\xa0b"]

    def apply_random_edits(original, n_edits):
        tokens = list(original)
        for i in rng.sample(range(len(tokens) - 1), n_edits):
            swapped = tokens[i : i + 2][::-1]
            replaced = [tokens[i], str(rng.random())]
            tokens[i : i + 2] = rng.choice([swapped, replaced])
        return " ".join(tokens)

    for seed, length in enumerate([6, 12, 20, 21, 36, 37, 68, 70, 130, 140, 260, 300]):
        original = words(seed, length)
        texts += [
            apply_random_edits(original, rng.randrange(length // 25 + 2))
            for _ in range(4)
        ]
        texts += [
            " ".join(original[: 4 + (length - 4) * percent // 100])
            for percent in (74, 76, 100)
        ]
    chain = words("chain", 300)
    passage = generate_text("passage", 60)
    popular = words("popular", 100)
    texts += [" ".join(chain[start : start + 80]) for start in range(0, 220, 10)]
    texts += [
        f"{passage} {generate_text(seed, rng.randrange(5, 60))}"
        for seed in range(100, 160)
    ]
    texts += [apply_random_edits(popular, rng.randrange(5)) for _ in range(120)] + [
        generate_text("same")
    ] * 150
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(max_holders=2, block_shingles=2_000),
        SimilarityConfig(percent=40),
    ],
    ids=["default", "small_blocks", "loose"],
)
def test_groups_match_brute_force(spark, similarity, as_if_large):
    texts = make_mixed_corpus()
    groups = find_near_duplicate_groups(
        make_docs_df(spark, enumerate(texts)), similarity
    )
    assert sorted_values(groups) == cluster_by_brute_force(texts, similarity.percent)


@pytest.mark.parametrize("percent", [60, 75, 90, 100])
def test_signature_overlap_exceeds_slack_at_threshold(percent):
    rng = np.random.default_rng(percent)
    for union_size in range(1, 700):
        hashes = rng.integers(1, 1 << 64, union_size, np.uint64)
        n_differing = union_size * (100 - percent) // 100
        n_right_only = rng.choice([0, n_differing // 2, n_differing])
        shingle_sets = [
            np.sort(hashes[n_right_only:]),
            np.sort(hashes[: union_size - n_differing + n_right_only]),
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        signatures, set_ids, slack = partenum_signatures(
            np.concatenate(shingle_sets), sizes, percent
        )
        assert (
            len(np.intersect1d(signatures[set_ids == 0], signatures[set_ids == 1]))
            > slack.max()
        )
        assert slack.min() >= 0 or union_size < 200 or percent < 75


def test_handles_null_ids_duplicate_rows_and_long_texts(spark):
    text = generate_text(1)
    long_text = generate_text(2, 120_000)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (7, text),
        (7, generate_text(3)),
        (9, generate_text(3)),
    ]
    docs = make_docs_df(
        spark, [*rows, (10, long_text), (11, f"{long_text} more"), (12, None), (13, "")]
    )
    assert sorted_values(
        find_near_duplicate_groups(docs), "doc_id", "component_id"
    ) == [
        (None, None),
        *[(doc_id, 5) for doc_id in (5, 5, 7, 7, 9)],
        *[(10, 10), (11, 10), (12, 12), (13, 13)],
    ]
    deduplicated = drop_near_duplicates(docs)
    assert sorted_values(deduplicated, "doc_id") == [(None,), (5,), (10,), (12,), (13,)]
    assert deduplicated.columns == docs.columns
    assert_conflicting_columns_preserved(deduplicated)


def test_many_whitespace_variants_do_not_mask_near_duplicate(spark):
    original = words(1, 150)
    texts = [(" " * width).join(original) for width in range(1, 200)]
    docs = make_docs_df(
        spark, enumerate([*texts, " ".join([*original, "more"])])
    ).coalesce(1)
    assert sorted_values(
        find_near_duplicate_groups(docs).select("component_id").distinct()
    ) == [(0,)]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).isEmpty()
