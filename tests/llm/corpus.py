"""Test helpers for generating synthetic text and document DataFrames."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Syllables for three synthetic languages.
SYLLABLES = {
    "en": "th e in er an re on at en nd ti es or ing ly".split(),
    "de": "sch ei ch un ge be ü ä ß keit ung ver zu tz pf".split(),
    "es": "os as ción ñ ue do que ez ll rr ja í ó ado mente".split(),
}
# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = (
    "block copy copy_ count digest document finding key line other others position rank root rows "
    "seed shingles size value word words"
).split()


def words(seed: object, n_words: int, lang: str = "en") -> list[str]:
    """Generate random words in a language, deterministically for a given seed."""
    rng = random.Random(f"{seed}{lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed: object, n_words: int = 40, lang: str = "en") -> str:
    """Join the output of `words` into one line of text."""
    return " ".join(words(seed, n_words, lang))


def make_partitioned_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from the rows, with three partitions unless it is empty."""
    column_names = spark.createDataFrame([], schema).columns
    if not (rows := list(rows)):
        return spark.createDataFrame([], schema)
    columns = [pa.array(values) for values in zip(*rows, strict=True)]
    return spark.createDataFrame(pa.table(columns, column_names), schema).repartition(3)


def make_docs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create documents from (id, text) pairs, with extra columns to expose name collisions."""
    return add_conflicting_columns(
        make_partitioned_df(spark, "doc_id bigint, text string", rows)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, with its own name as the value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    """Assert that each conflicting column appears exactly once, with its value unchanged."""
    assert [
        tuple(row) for row in result.select(*CONFLICTING_COLUMNS).distinct().collect()
    ] == [(*CONFLICTING_COLUMNS,)]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
