"""Detect benchmark contamination in training documents, allowing for word substitutions.

Each word window is hashed under several fixed masks that each ignore some positions (spaced
seeds; Ma, Tromp and Li, "PatternHunter", 2002). Document and benchmark windows that share a seed
are then verified word by word.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    regexp_extract_all,
    transform,
    xxhash64,
)

from hoopmart.llm.documents import document_key, unique_column_name, with_findings
from hoopmart.llm.prefilter import bloom_prefilter
from hoopmart.sources.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria: `window` consecutive words with at most `substitutions` mismatches.

    Items shorter than the window must match exactly and in full. Items shorter than `min_words`
    never match, because they could occur by chance.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 <= self.substitutions <= self.window - 2
            or not 0 < self.min_words <= self.window
        ):
            raise ValueError(
                "the window must hold min_words, and two words besides substitutions"
            )

    def spaced(self) -> list[str]:
        """Return SQL expressions for a full window's seeds. Any overlap matches at least one.

        Positions are assigned round-robin to `substitutions + 2` groups, so at least two groups
        contain no substitution. There is one mask per pair of groups.
        """
        n_groups = self.substitutions + 2
        group_hashes = [
            _seed_hash_expr(start, range(start, self.window, n_groups))
            for start in range(n_groups)
        ]
        return [f"{left} ^ {right}" for left, right in combinations(group_hashes, 2)]

    def contiguous(self) -> str:
        """Return the SQL expression for the single seed of an item shorter than the window."""
        return _seed_hash_expr(-1, range(self.min_words))


def _seed_hash_expr(salt: int, positions: range) -> str:
    return (
        f"xxhash64({salt}, {', '.join(f'word_{position}' for position in positions)})"
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping pair of document and `benchmark` item (`item_id`, `text`).

    The output has `doc_id`, `item_id`, `first_word` and `end_word` (the span of the overlaps in the
    document, zero-based, end exclusive), and `coverage`, the fraction of the item's windows matched.
    See `flag_contaminated` for tokenization and edge cases.
    """
    return (
        _find_matching_windows(docs, benchmark, seeds)
        .groupBy("document", "item_id")
        .agg(
            F.min("position").alias("first_word"),
            expr("max(position + item.length) AS end_word"),
            expr("count(DISTINCT item.position) / max(item.n_windows) AS coverage"),
        )
        .select("document.doc_id", "item_id", "first_word", "end_word", "coverage")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add a `contaminated` flag and `n_items`, the number of overlapping benchmark items.

    Words are case-insensitive runs of letters and digits, so punctuation and spacing are ignored.
    Null and empty texts on either side never match, and an empty benchmark flags no documents.
    Each row is evaluated on its own full text, regardless of its id. Items with the same id,
    including null, count as one.
    """

    def build_flag_columns(finding: Column) -> dict[str, Column]:
        return {
            "contaminated": finding.isNotNull(),
            "n_items": coalesce(finding["n_items"], lit(0)),
        }

    return with_findings(
        docs, _materialize_contaminated(docs, benchmark, seeds), build_flag_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, leaving the columns unchanged."""
    key_col = unique_column_name(docs, "contaminated")
    contaminated_keys = _materialize_contaminated(docs, benchmark, seeds).select(
        col("document").alias(key_col)
    )
    return docs.join(contaminated_keys, document_key() == col(key_col), "left_anti")


def _materialize_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Materialize match counts so Spark knows their size and can join without shuffling texts."""
    pairs = (
        _find_matching_windows(docs, benchmark, seeds)
        .select("document", "item_id")
        .distinct()
    )
    return materialize(pairs.groupBy("document").agg(count("*").alias("n_items")))


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    spaced_sql = ", ".join(seeds.spaced())
    contiguous_sql = seeds.contiguous()
    is_full_window = f"length = {seeds.window}"
    item_seeds = (
        _build_word_windows(benchmark, col("item_id"), seeds)
        .filter(f"{is_full_window} OR position = 0")
        .selectExpr(
            "item_id",
            "struct(*) AS item",
            f"explode(IF({is_full_window}, array({spaced_sql}), array({contiguous_sql}))) AS seed",
        )
    )
    document_seeds = _build_word_windows(
        docs, document_key().alias("document"), seeds
    ).selectExpr("*", f"explode(array({spaced_sql}, {contiguous_sql})) AS seed")
    n_matching_words = " + ".join(
        f"IF(word_{i} = item.word_{i}, 1, 0)" for i in range(seeds.window)
    )
    max_substitutions = f"IF(item.{is_full_window}, {seeds.substitutions}, 0)"
    return (
        bloom_prefilter(document_seeds, item_seeds, "seed")
        .join(item_seeds, "seed")
        .filter(
            f"length >= item.length AND {n_matching_words} >= item.length - {max_substitutions}"
        )
    )


def _build_word_windows(texts: DataFrame, key: Column, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per word `position`, with the window's `length` word hashes as columns."""
    words = regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    last_start = f"size(words) - {seeds.min_words}"
    return (
        texts.select(key, transform(words, lambda word: xxhash64(word)).alias("words"))
        .selectExpr(
            "*",
            f"explode(IF({last_start} >= 0, sequence(0, {last_start}), NULL)) AS position",
        )
        .selectExpr(
            "* EXCEPT (words)",
            f"least(size(words) - position, {seeds.window}) AS length",
            f"greatest(size(words) - {seeds.window - 1}, 1) AS n_windows",
            *(f"get(words, position + {i}) AS word_{i}" for i in range(seeds.window)),
        )
    )
