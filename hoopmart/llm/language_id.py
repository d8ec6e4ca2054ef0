"""Identify a document's language from the rank order of its most frequent character n-grams.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994).
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from hoopmart.llm.arrays import (
    find_equal_runs,
    to_letter_code_points,
    concat_ranges,
    sanitize_text,
    apply_text_kernel,
    text_batch_slices,
)
from hoopmart.llm.documents import with_derived_columns

UNDETERMINED = "und"

# Each language's n-grams are ranked in this many parallel buckets, then the top results are merged.
_SHARES = 16
_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageProfiles:
    """For each language, the hashes of its `size` most frequent n-grams, most frequent first."""

    grams: dict[str, list[int]]
    size: int


def fit_profiles(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build a profile for each `lang` by ranking n-grams on exact counts over its full texts.

    N-grams are lowercased, one to four characters long, and may include word boundaries. Rows with
    a null `lang` or no letters are ignored, duplicate rows count each time, and ties are broken by
    hash. Counts are pre-aggregated before the shuffle, so skew across languages is safe. At most
    16 * `size` counts per language are collected to the driver.
    """
    labelled_docs = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    bucket_window = Window.partitionBy("lang", "share").orderBy(desc("count"), "gram")
    top_per_bucket = (
        labelled_docs.mapInArrow(
            _count_by_language, "lang string, gram bigint, count bigint"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("share", col("gram") % _SHARES)
        .select(
            "lang",
            -col("count"),
            "gram",
            row_number().over(bucket_window).alias("rank"),
        )
        .filter(col("rank") <= size)
    )
    ngrams_by_lang: dict[str, list[int]] = {}
    for lang, _, ngram, _ in sorted(top_per_bucket.collect()):
        ngrams_by_lang.setdefault(lang, []).append(ngram)
    return LanguageProfiles(
        {lang: ranked[:size] for lang, ranked in ngrams_by_lang.items()}, size
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred`, the language with the smallest out-of-place distance, and its `score`.

    The score is 1 for identical rank order and 0 if no n-gram is shared. Ties go to the language
    that sorts first. Texts that are null or have no letters get `und` and 0, as do all texts if
    `profiles` is empty. Reads only `text`, without truncation, and requires no shuffle.
    """
    return with_derived_columns(
        docs,
        _nearest_profile(profiles),
        lambda prediction: {
            "lang_pred": prediction["lang"],
            "score": prediction["score"],
        },
    )


def filter_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = 0.05,
) -> DataFrame:
    """Keep rows classified as one of `languages` (default: all fitted) with at least `min_score`.

    Rows are unchanged. Texts without letters are dropped, as are unknown scripts, which score low.
    """
    prediction = _nearest_profile(profiles)
    allowed_languages = set(profiles.grams if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.filter(
        prediction["lang"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct (group id, n-gram) pairs and their counts. Each text has one group."""
    letters, offsets = to_letter_code_points(texts)
    length = offsets[-1]
    letters = np.pad(letters, (0, _MAX_NGRAM_LENGTH))
    is_letter = letters != 0
    group_prefixes = np.repeat(group_ids.astype(np.uint64) << 32, np.diff(offsets))
    ngrams, keys = np.ones(length, np.uint32), []
    for last_offset in range(_MAX_NGRAM_LENGTH):
        ngrams = (
            ngrams + letters[last_offset : last_offset + length]
        ) * _NGRAM_HASH_MULTIPLIER
        # A valid n-gram contains a letter and has word boundaries only at its ends.
        letter_masks = [is_letter[i : i + length] for i in range(last_offset + 1)]
        is_valid = (
            np.any(letter_masks, axis=0)
            if last_offset < 2
            else np.all(letter_masks[1:-1], axis=0)
        )
        keys.append((group_prefixes | ngrams)[is_valid])
    sorted_keys = np.sort(np.concatenate(keys))
    starts, counts = find_equal_runs(sorted_keys)
    return sorted_keys[starts] >> 32, sorted_keys[starts] & 0xFFFFFFFF, counts


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        partial_counts = []
        for batch_slice in text_batch_slices(batch["text"]):
            ngram_counts = _count_ngrams(
                batch["text"][batch_slice], languages.indices[batch_slice].to_numpy()
            )
            partial_counts.append(
                pa.table(
                    [column.astype(int) for column in ngram_counts],
                    ["lang", "gram", "n"],
                )
            )
        grouped = pa.concat_tables(partial_counts).group_by(
            ["lang", "gram"], use_threads=False
        )
        lang, ngram, count = grouped.aggregate([("n", "sum")]).columns
        columns = {
            "lang": languages.dictionary.take(lang),
            "gram": ngram,
            "count": count,
        }
        yield from pa.table(columns).to_batches()


def _top_ngrams(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and rank of each text's `size` most frequent n-grams."""
    text_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    # Batches with multiple texts are small, so a text index and a count fit in 32 bits together.
    max_count = int(counts.max(initial=0))
    sorted_keys = np.sort(
        (text_ids * max_count + (max_count - counts).astype(np.uint64)) << 32 | ngrams
    )
    starts, lengths = find_equal_runs(text_ids)
    top_lengths = np.minimum(lengths, size)
    top_indices = concat_ranges(starts, top_lengths)
    return (
        text_ids[top_indices].astype(int),
        sorted_keys[top_indices].astype(np.uint32),
        concat_ranges(0, top_lengths),
    )


def _nearest_profile(profiles: LanguageProfiles) -> Column:
    size = profiles.size
    languages = np.array([UNDETERMINED, *sorted(profiles.grams)])
    profile_ngrams = [
        np.array(profiles.grams[lang], np.uint32) for lang in languages[1:]
    ]
    rank_lookups = [(np.sort(ngrams), np.argsort(ngrams)) for ngrams in profile_ngrams]

    def predict_language(texts: pa.Array) -> pa.Array:
        text_ids, ngrams, ranks = _top_ngrams(texts, size)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct_hashes = encoded.dictionary.to_numpy()
        inverse_indices = encoded.indices.to_numpy()
        max_distances = size * np.bincount(text_ids, minlength=len(texts))
        scores = [np.where(max_distances == 0, 0.0, -1.0)]
        for profile_hashes, profile_ranks in rank_lookups:
            positions = np.searchsorted(profile_hashes, distinct_hashes).clip(
                max=len(profile_hashes) - 1
            )
            matched_ranks = np.where(
                profile_hashes[positions] == distinct_hashes,
                profile_ranks[positions],
                2 * size,
            ).take(inverse_indices)
            rank_similarity = size - np.abs(ranks - matched_ranks).clip(max=size)
            scores.append(
                np.bincount(text_ids, rank_similarity, len(texts))
                / max_distances.clip(min=1)
            )
        predictions = [
            languages[np.argmax(scores, axis=0)],
            np.max(scores, axis=0).clip(min=0),
        ]
        return pa.StructArray.from_arrays(predictions, ["lang", "score"])

    return apply_text_kernel(predict_language, "lang string, score double")
