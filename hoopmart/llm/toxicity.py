"""Score document toxicity with a convolutional classifier and apply per-language thresholds."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    desc,
    expr,
    floor,
    lead,
    least,
    lit,
    max_by,
    octet_length,
    struct,
    try_element_at,
    xxhash64,
)

from hoopmart.llm.arrays import (
    ROW_BYTES,
    sanitize_text,
    apply_text_kernel,
    text_batch_slices,
)
from hoopmart.llm.text_cnn import TextCnn, hash_word_features
from hoopmart.operators.rows import union_all
from hoopmart.sources.files import create_literal_df

DEFAULT_THRESHOLD = 0.7

_SCORE_BINS = 1000
# Minimum labelled rows per class required to calibrate a language-specific threshold.
_MIN_EXAMPLES = 5


def train_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
    steps: int = 600,
) -> TextCnn:
    """Fit the classifier to a sample of the documents labelled in `labels_df` (`doc_id`, `toxic`).

    Sampling is deterministic, based on a hash of the IDs. The sample contains whole texts, capped
    at `max_rows` rows and `max_bytes` in total, with both budgets split evenly between the classes.
    No other text is collected to the driver. Labels with a null ID or value are ignored, an ID is
    toxic if any of its labels is, and duplicate rows count once.
    """
    unique_labels_df = _deduplicate_labels(labels_df)
    texts_df = docs_df.select("doc_id", sanitize_text("text").alias("text"))
    sampled_labels_df = union_all(
        unique_labels_df.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    candidates_df = texts_df.join(broadcast(sampled_labels_df), "doc_id").select(
        "toxic", xxhash64("doc_id", "text").alias("draw"), "text"
    )
    sizes_df = candidates_df.select(
        "draw", "toxic", octet_length("text") + ROW_BYTES
    ).distinct()
    remaining_bytes = [max_bytes // 2] * 2
    selected_keys = []
    for sample_key, label, size in sizes_df.orderBy("draw").limit(max_rows).collect():
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_keys.append({"draw": sample_key})
    keys_df = create_literal_df(docs_df.sparkSession, {"draw": "bigint"}, selected_keys)
    sample = (
        candidates_df.join(broadcast(keys_df), "draw")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    texts = sample["text"].combine_chunks()
    features = [
        matrix
        for batch_slice in text_batch_slices(texts)
        for matrix in hash_word_features(texts[batch_slice])
    ]
    return TextCnn.fit(features, sample["toxic"].to_numpy(), steps)


def score_toxicity(docs_df: DataFrame, model: TextCnn) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, computed solely from the row's full `text`.

    Texts that are null or have no words get the model's base score. Long texts are convolved in
    chunks. No shuffle is needed, and empty input produces empty output.
    """
    return docs_df.withColumn("score", apply_text_kernel(_Scorer(model), "double"))


def calibrate_thresholds(
    scored_df: DataFrame, labels_df: DataFrame
) -> dict[str, float]:
    """Return the `score` threshold that maximises F1 over all labelled rows of each `lang`.

    Thresholds are evaluated in steps of 0.001. The result is the midpoint between the adjacent
    scores, and ties go to the higher threshold. Null languages and those with fewer than five
    labelled rows of either class are omitted.
    """
    lang_window = Window.partitionBy("lang")
    running_window = lang_window.orderBy(desc("bin"))
    true_positives = F.sum("n_toxic").over(running_window)
    predicted_positives = F.sum("n_rows").over(running_window)
    actual_positives = F.sum("n_toxic").over(lang_window)
    total_rows = F.sum("n_rows").over(lang_window)
    gap_start = coalesce(lead("bin").over(running_window) + 1, lit(0))
    thresholds_df = (
        scored_df.filter("lang IS NOT NULL AND score IS NOT NULL")
        .select("doc_id", "lang", floor(col("score") * _SCORE_BINS).alias("bin"))
        .join(_deduplicate_labels(labels_df), "doc_id")
        .groupBy("lang", "bin")
        .agg(F.sum("toxic").alias("n_toxic"), count("*").alias("n_rows"))
        .select(
            "lang",
            (2 * true_positives / (predicted_positives + actual_positives)).alias("f1"),
            ((gap_start + col("bin")) / (2 * _SCORE_BINS)).alias("threshold"),
            least(actual_positives, total_rows - actual_positives).alias("n_examples"),
        )
        .filter(col("n_examples") >= _MIN_EXAMPLES)
        .groupBy("lang")
        .agg(max_by("threshold", struct("f1", "threshold")))
    )
    return dict(thresholds_df.collect())


def flag_toxic(
    scored_df: DataFrame,
    thresholds: dict[str, float],
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add `threshold` (by `lang`, falling back to `default`) and `flagged` (score >= threshold)."""
    threshold = lit(default)
    if thresholds:
        threshold_map = create_map(
            *(lit(item) for pair in thresholds.items() for item in pair)
        )
        threshold = coalesce(try_element_at(threshold_map, "lang"), threshold)
    return scored_df.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    )


def _deduplicate_labels(labels_df: DataFrame) -> DataFrame:
    valid_df = labels_df.select("doc_id", "toxic").dropna()
    return valid_df.groupBy("doc_id").agg(expr("int(max(boolean(toxic))) AS toxic"))


class _Scorer:
    """Scores texts, building the large lookup table in the task so only the model is serialised."""

    def __init__(self, model: TextCnn) -> None:
        self._model = model

    @cached_property
    def _row_of(self) -> np.ndarray:
        return self._model.row_of_bucket()

    def __call__(self, texts: pa.Array) -> pa.Array:
        feature_ids = [
            self._row_of.take(buckets) for buckets in hash_word_features(texts)
        ]
        return pa.array(self._model.probabilities(feature_ids))
