"""Line-level deduplication to remove boilerplate such as menus, footers and licence notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from hoopmart.llm.documents import document_key, with_findings
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.sources.scratch import materialize, scratch_space

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_chars: int = 20,
    with_counts: bool = False,
) -> DataFrame:
    """Remove lines that are duplicated across documents from `text`.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace and
    lowercasing A-Z. A line of at least `min_chars` code points that appears in at least
    `min_documents` documents is kept only in the one with the largest id. Line order is preserved.
    `with_counts` adds `n_lines` (the count before deduplication) and `n_dropped`.

    Null or empty text counts as one empty line and is left unchanged. Text with all its lines
    removed becomes an empty string. No rows are dropped. Rows with the same id count as one
    document, and null ids sort first. Text length is unlimited, and empty input gives empty output.

    Lines are shuffled only as 128-bit digests and counted with a two-stage aggregation, so very
    common lines don't cause skew. Text is shuffled at most once, to join the positions to drop.
    """
    with scratch_space(docs.sparkSession) as materialize_temp:
        lines = materialize_temp(_line_digests(docs, min_chars))
        duplicate_digests = materialize_temp(
            lines.select("digest", "document.doc_id")
            .distinct()
            .groupBy("digest")
            .agg(count("*").alias("n_documents"), F.max("doc_id").alias("keeper"))
            .filter(col("n_documents") >= min_documents)
        )
        lines_to_drop = materialize(
            lookup(lines, Lookup(duplicate_digests, ["digest"], "inner"))
            .filter("document.doc_id IS DISTINCT FROM keeper")
            .groupBy("document")
            .agg(collect_set("position").alias("positions"))
        )
    return with_findings(
        docs, lines_to_drop, lambda x: _remove_lines(x["positions"], with_counts)
    )


def _line_digests(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select(document_key().alias("document"), "text").select(
        "document", posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = btrim("line", lit(_WHITE_SPACE))
    normalized = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return lines.filter(length(stripped) >= min_chars).select(
        "document", "position", unhex(md5(normalized)).alias("digest")
    )


def _remove_lines(drop_positions: Column, with_counts: bool) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        keep_positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
        return array_join(transform(keep_positions, lambda pos: get(lines, pos)), "\n")

    # Bind the split result to a lambda argument so the text is split once, not once per line.
    deduplicated = transform(array(split("text", "\n")), join_remaining_lines)[0]
    text_columns = {
        "text": when(drop_positions.isNull(), col("text")).otherwise(deduplicated)
    }
    count_columns = {
        "n_lines": coalesce(array_size(split("text", "\n")), lit(1)).cast("long"),
        "n_dropped": coalesce(array_size(drop_positions), lit(0)).cast("long"),
    }
    return text_columns | count_columns if with_counts else text_columns
