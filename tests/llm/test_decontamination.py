"""Tests for benchmark decontamination, checked against a brute-force sliding-window search."""

import random
from itertools import combinations

import pytest

from hoopmart.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    generate_text,
    make_partitioned_df,
    add_conflicting_columns,
    words,
)
from tests.support.compare import get_physical_plan, sorted_values


def make_benchmark_df(spark, rows):
    return add_conflicting_columns(
        make_partitioned_df(spark, "item_id bigint, text string", rows)
    )


def count_benchmark_matches(spark, texts, items, **options):
    docs = make_docs_df(spark, enumerate(texts))
    benchmark = make_benchmark_df(spark, enumerate(items))
    flagged = flag_contaminated(docs, benchmark, SpacedSeeds(**options))
    return [n_items for _, n_items in sorted_values(flagged, "doc_id", "n_items")]


def test_tolerates_at_most_two_substitutions(spark):
    item = words(1, 13)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join("x" if i in positions else item[i] for i in range(13))
        for positions in substitutions
    ]
    assert count_benchmark_matches(spark, texts, [" ".join(item)]) == [
        len(positions) <= 2 for positions in substitutions
    ]


def test_overlap_counts_match_brute_force(spark, as_if_large):
    rng = random.Random(2)
    texts, items = (
        [rng.choices("abcde", k=size) for _ in range(60)] for size in (25, 9)
    )

    def has_overlap(text, item):
        return any(
            sum(a != b for a, b in zip(text[i : i + 7], item[j : j + 7], strict=True))
            <= 1
            for i in range(len(text) - 6)
            for j in range(len(item) - 6)
        )

    expected = [sum(has_overlap(text, item) for item in items) for text in texts]
    options = {"window": 7, "substitutions": 1, "min_words": 5}
    assert (
        count_benchmark_matches(
            spark, map(" ".join, texts), map(" ".join, items), **options
        )
        == expected
    )
    assert 0 in expected and max(expected) > 1


def test_ignores_case_and_punctuation_and_requires_full_match_for_short_items(spark):
    long_item = words(1, 20, "es")
    short_item = words(2, 9)
    tiny_item = words(3, 7)
    texts = ["!!\n".join(long_item).upper(), " ".join(tiny_item)]
    texts += [
        f"{generate_text(4)} {' '.join(short_item)}",
        " ".join([*short_item[:8], "x"]),
    ]
    assert count_benchmark_matches(
        spark, texts, map(" ".join, [long_item, short_item, tiny_item])
    ) == [1, 0, 1, 0]


def test_locates_and_scores_overlap_without_python_udfs(spark):
    item = words(1, 22)
    docs = make_docs_df(
        spark, [(7, f"{generate_text(2, 100_000)} {' '.join(item[:17])}")]
    )
    overlaps = find_overlaps(docs, make_benchmark_df(spark, [(3, " ".join(item))]))
    assert sorted_values(overlaps) == [(7, 3, 100_000, 100_017, 0.5)]
    assert "Python" not in get_physical_plan(
        overlaps
    ) and "NestedLoop" not in get_physical_plan(overlaps)


def test_rows_with_null_or_duplicate_ids_are_flagged_independently(spark):
    leaked_text = generate_text(1)
    clean_text = generate_text(2)
    clean_rows = [
        (None, clean_text),
        (1, clean_text),
        (1, clean_text),
        (2, None),
        (3, ""),
    ]
    docs = make_docs_df(
        spark, [*clean_rows, (None, leaked_text), (1, leaked_text), (1, leaked_text)]
    )
    benchmark = make_benchmark_df(
        spark, [(None, leaked_text), (None, leaked_text), (1, None), (2, "")]
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert (
        sorted_values(clean_docs, "doc_id", "text") == clean_rows
        and clean_docs.columns == docs.columns
    )
    flagged = flag_contaminated(docs.selectExpr("*", "9 AS n_items"), benchmark)
    assert sorted_values(flagged.filter("contaminated"), "n_items") == [(1,)] * 3
    assert_conflicting_columns_preserved(flagged)
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 8
    assert flag_contaminated(make_docs_df(spark, []), benchmark).isEmpty()


def test_rejects_seeds_that_cannot_guarantee_a_match():
    with pytest.raises(ValueError):
        SpacedSeeds(window=8, substitutions=7)
