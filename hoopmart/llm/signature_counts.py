"""Count the PartEnum signatures shared between shingle sets.

A corpus has about as many signatures as words, so they are shuffled as packed arrays, one per task
and hash bucket, instead of one row each. A set is identified by its digest suffix (its *holder* ID),
so duplicates count once. Only the low bytes of signatures and holder IDs are shuffled: a collision
between two sets inflates a count, which can add candidate pairs but never drops any.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoopmart.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    returns_memory,
    text_batch_slices,
)
from hoopmart.llm.shingle_sets import (
    SimilarityConfig,
    partenum_signatures,
    set_digests,
    shingle_sets,
)
from hoopmart.session import get_shuffle_partitions

# Bytes per value in each packed column. Signatures only need to be distinct within their bucket.
_COLUMN_BYTE_WIDTHS = {"signatures": 4, "holders": 5, "others": 5, "counts": 4}
HOLDER_MASK = (1 << 8 * _COLUMN_BYTE_WIDTHS["holders"]) - 1

_TEXT_BYTES_PER_CHUNK = 4 << 20
_SIGNATURES_PER_BUCKET = 1 << 20
# Sentinel for a signature that is already known to be common. Real signatures are always odd.
_COMMON = 0


def count_shared_signatures(
    texts_df: DataFrame, n_shingles: int, config: SimilarityConfig
) -> DataFrame:
    """Count the uncommon signatures (`n_signatures`) shared by each `holder` and `other_holder`.

    A signature is common if more than `max_holders` sets have it, and generates no pairs. Instead,
    each holder's self-pair row counts its common signatures. `n_shingles` is the total number of
    shingles in `texts_df` and determines the number of buckets.
    """
    n_partitions = get_shuffle_partitions(texts_df.sparkSession)
    n_buckets = max(n_shingles // _SIGNATURES_PER_BUCKET + 1, n_partitions) | 1

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in text_batch_slices(batch["text"], _TEXT_BYTES_PER_CHUNK):
                yield _compute_packed_signatures(
                    batch["text"][chunk_slice], config, n_buckets
                )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pairs in _generate_candidate_pairs(batches, config.max_holders):
            pair_counts = _sum_pair_counts(*pairs, np.ones_like(pairs[0]))
            holders, others, counts = (
                column.to_numpy() for column in pair_counts.columns
            )
            buckets = (holders ^ others >> 1) % n_partitions
            yield _pack_by_bucket(
                buckets, holders=holders, others=others, counts=counts
            )

    def merge_partial_counts(packed: pa.Table) -> pa.Table:
        return _sum_pair_counts(
            *(_unpack_column(packed, name) for name in ("holders", "others", "counts"))
        )

    return (
        texts_df.mapInArrow(
            compute_signatures, "bucket int, signatures binary, holders binary"
        )
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            compute_partial_counts,
            "bucket int, holders binary, others binary, counts binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            merge_partial_counts,
            "holder bigint, other_holder bigint, n_signatures bigint",
        )
    )


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with each column's values packed as binary in input order."""
    order = np.sort(buckets << 32 | np.arange(len(buckets))) & 0xFFFFFFFF
    starts, lengths = find_equal_runs(buckets[order])
    arrays = {"bucket": buckets[order[starts]].astype(np.int32)}
    for name, values in columns.items():
        data = (
            values[order]
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : _COLUMN_BYTE_WIDTHS[name]]
            .copy()
        )
        offsets = lengths_to_offsets(_COLUMN_BYTE_WIDTHS[name] * lengths).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        arrays[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(arrays)


def _unpack_column(packed: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    data = np.frombuffer(b"".join(packed[name].to_pylist()), np.uint8).reshape(
        -1, _COLUMN_BYTE_WIDTHS[name]
    )
    return (
        np.pad(data, ((0, 0), (0, 8 - _COLUMN_BYTE_WIDTHS[name]))).view("<i8").ravel()
    )


@returns_memory
def _sum_pair_counts(
    holders: np.ndarray, others: np.ndarray, counts: np.ndarray
) -> pa.Table:
    group_keys = ["holder", "other_holder"]
    grouped = pa.table([holders, others, counts], [*group_keys, "n"]).group_by(
        group_keys, use_threads=False
    )
    return grouped.aggregate([("n", "sum")]).rename_columns(
        [*group_keys, "n_signatures"]
    )


def _exceeds_holder_limit(signatures: np.ndarray, max_holders: int) -> np.ndarray:
    """Flag each signature's occurrences after its first `max_holders + 1`. Input must be sorted."""
    is_excess = np.zeros(len(signatures), bool)
    is_excess[max_holders + 1 :] = (
        signatures[max_holders + 1 :] == signatures[: -max_holders - 1]
    )
    return is_excess


@returns_memory
def _compute_packed_signatures(
    texts: pa.Array, config: SimilarityConfig, n_buckets: int
) -> pa.RecordBatch:
    unique_texts = texts.unique()
    signature_batches = []
    digests = []
    for batch_slice in text_batch_slices(unique_texts):
        sets = shingle_sets(unique_texts[batch_slice], config.width)
        raw_signatures, text_indices, _ = partenum_signatures(*sets, config.percent)
        signature_batches.append(
            [raw_signatures.view(np.int64) | 1, batch_slice.start + text_indices]
        )
        digests.append(set_digests(*sets))
    # Different texts can have the same set. Deduplicate so its signatures don't appear common.
    holder_by_text = np.concatenate(digests) & HOLDER_MASK
    signatures, text_indices = np.hstack(signature_batches)
    is_first = np.isin(
        text_indices, np.unique(holder_by_text, return_index=True)[1], kind="table"
    )
    signatures = signatures[is_first]
    holders = holder_by_text[text_indices[is_first]]
    # Bucket the excess holders of a common signature by holder ID to avoid skew.
    order = np.argsort(signatures)
    signatures[order[_exceeds_holder_limit(signatures[order], config.max_holders)]] = (
        _COMMON
    )
    buckets = np.where(signatures == _COMMON, holders, signatures >> 1) % n_buckets
    return _pack_by_bucket(buckets, signatures=signatures, holders=holders)


def _generate_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_holders: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all holder pairs for each uncommon signature, and self-pairs for each common one."""
    postings = np.empty((2, 0), np.int64)
    for batch in batches:
        incoming = np.stack(
            [_unpack_column(batch, "signatures"), _unpack_column(batch, "holders")]
        )
        is_sentinel = incoming[0] == _COMMON
        postings = _sort_and_deduplicate(
            np.hstack([postings, incoming[:, ~is_sentinel]])
        )
        is_excess = _exceeds_holder_limit(postings[0], max_holders)
        common_holders = np.concatenate(
            [incoming[1, is_sentinel], postings[1, is_excess]]
        )
        postings = postings[:, ~is_excess]
        yield common_holders, common_holders
    _, lengths = find_equal_runs(postings[0])
    n_holders = np.repeat(lengths, lengths)
    signatures, holders = postings[:, (n_holders > 1) & (n_holders <= max_holders)]
    pairs = [[postings[1, n_holders > max_holders]] * 2]
    for offset in range(1, max_holders):
        is_pair = signatures[offset:] == signatures[:-offset]
        pairs.append([holders[offset:][is_pair], holders[:-offset][is_pair]])
    yield tuple(np.hstack(pairs))


def _sort_and_deduplicate(postings: np.ndarray) -> np.ndarray:
    """Sort and deduplicate by (signature, holder). Only tied signatures need the slower lexsort."""
    postings = postings.take(np.argsort(postings[0]), axis=1)
    _, lengths = find_equal_runs(postings[0])
    tied = np.flatnonzero(np.repeat(lengths > 1, lengths))
    postings[1, tied] = postings[1, tied[np.lexsort(postings[::-1, tied])]]
    is_duplicate = (postings[:, tied[1:]] == postings[:, tied[:-1]]).all(axis=0)
    return np.delete(postings, tied[1:][is_duplicate], axis=1)
