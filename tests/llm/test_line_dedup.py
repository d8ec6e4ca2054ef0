"""Tests for line-level deduplication, using documents small enough to verify by hand."""

from hoopmart.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import assert_conflicting_columns_preserved, make_docs_df
from tests.support.compare import get_physical_plan, sorted_values

FOOTER = "all rights reserved."


def run_line_dedup(spark, rows):
    result = drop_repeated_lines(make_docs_df(spark, rows), with_counts=True)
    return sorted_values(result, "doc_id", "text", "n_lines", "n_dropped")


def test_keeps_duplicate_line_only_in_max_doc_id_ignoring_padding(spark, as_if_large):
    rows = [
        (1, f"first\n{FOOTER}\n\nlast\n{FOOTER}"),
        (2, f" \t{FOOTER.upper()}\x0b\r\nsecond"),
        (3, FOOTER),
        (4, f"{FOOTER}\n{FOOTER}\n"),
    ]
    assert run_line_dedup(spark, rows) == [
        (1, "first\n\nlast", 5, 2),
        (2, "second", 2, 1),
        (3, "", 1, 1),
        (4, f"{FOOTER}\n{FOOTER}\n", 3, 0),
    ]


def test_keeps_short_rare_and_differently_accented_lines(spark):
    short, accented = "é" * 19, "é" * 20
    rows = [
        (1, f"{short}\n{FOOTER}\n{FOOTER}"),
        (2, f"{short}\n{FOOTER}"),
        (3, f"{short}  "),
    ]
    rows += [
        (4, accented),
        (5, accented),
        (6, accented.upper()),
        (7, f"\xa0{accented}"),
    ]
    assert [row[:2] for row in run_line_dedup(spark, rows)] == rows


def test_handles_nulls_and_duplicate_rows(spark):
    assert run_line_dedup(
        spark, [(1, FOOTER)] * 3 + [(2, FOOTER), (3, None), (4, "")]
    ) == [
        *[(doc_id, FOOTER, 1, 0) for doc_id in (1, 1, 1, 2)],
        *[(3, None, 1, 0), (4, "", 1, 0)],
    ]
    rows = [(None, FOOTER), (1, f"a\n{FOOTER}"), (1, f"{FOOTER}\nb"), (2, FOOTER)]
    assert [row[:2] for row in run_line_dedup(spark, rows)] == [
        (None, ""),
        (1, "a"),
        (1, "b"),
        rows[-1],
    ]
    assert run_line_dedup(spark, []) == []


def test_preserves_line_order_and_columns_for_long_document(spark):
    unique_lines = [f"line {i}" for i in range(60_000)]
    docs = make_docs_df(
        spark, [(1, f"\n{FOOTER}\n".join(unique_lines)), (2, FOOTER), (3, FOOTER)]
    )
    result = drop_repeated_lines(docs)
    assert result.filter("doc_id = 1").first().text == "\n".join(unique_lines)
    assert result.columns == docs.columns and "Python" not in get_physical_plan(result)
    assert_conflicting_columns_preserved(result)
