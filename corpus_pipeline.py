"""Corpus pipeline: language filtering, line and document dedup, decontamination, tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing
`documents.parquet` and `benchmark.parquet`. All stages except the last preserve their input
columns, regardless of name. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from hoopmart.llm.decontamination import drop_contaminated
from hoopmart.llm.jaccard_join import drop_near_duplicates
from hoopmart.llm.language_id import filter_languages, fit_profiles
from hoopmart.llm.line_dedup import drop_repeated_lines
from hoopmart.llm.piece_model import PieceModel
from hoopmart.llm.queries import read_table
from hoopmart.llm.sentence_pieces import encode
from hoopmart.sources.scratch import materialize, scratch_space


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text matches a language profile fitted from the `lang` labels.

    Drops texts that are null, have no letters or use an unknown script. A null `lang` alone does
    not cause a document to be dropped.
    """
    return filter_languages(docs, fit_profiles(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in three or more documents, and recompute `n_chars`.

    Drops documents whose resulting text is null, empty or only whitespace.
    """
    cleaned_df = drop_repeated_lines(docs).filter(col("text").rlike(r"\S"))
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and deduplicate identical rows.

    Documents without words are never treated as near duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its SentencePiece `ids` and add `n_tokens`. Null text has no tokens."""
    return encode(docs, PieceModel.load()).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written as Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with scratch_space(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
