"""Task-local routines to build word shingle sets, compute signatures and cluster a tile of sets.

A batch of sets is a flat array of 64-bit hashes, sorted within each set, plus an array of sizes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hoopmart.llm.arrays import mix64, lengths_to_offsets, concat_ranges

_PARTS_PER_GROUP = 3
_MIN_BAND = 16
# Use more groups than the pigeonhole principle requires, so some signatures can be safely pruned.
_SPARE_GROUPS = 1.2


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two documents match if their `width`-word shingle sets have at least `percent` Jaccard
    similarity. The other fields only affect how work is partitioned: signatures shared by up to
    `max_holders` documents generate candidate pairs, while documents that need more frequent
    signatures are compared in blocks of about `block_shingles` shingles.
    """

    percent: int = 75
    width: int = 5
    max_holders: int = 8
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.width, self.max_holders) < 1:
            raise ValueError(
                "percent must be 1 to 100, and width and max_holders at least 1"
            )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `width`-word shingle hashes of each text, and the size of each set.

    A text with fewer than `width` words produces a single shingle, or none if it has no words.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocab = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    n_words = np.bincount(
        pc.list_parent_indices(tokens).to_numpy()[is_word], minlength=len(texts)
    )

    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes[
        words.indices.to_numpy()[is_word]
    ]
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        window_hashes = mix64(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )
    sizes = np.maximum(n_words - width + 1, n_words > 0)
    shingles = window_hashes[concat_ranges(starts[:-1], sizes)]
    offsets = lengths_to_offsets(sizes)

    for shingle_set in np.split(shingles, offsets[1:-1]):
        shingle_set.sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    unique_idx = np.flatnonzero(is_first_occurrence)
    return shingles[unique_idx[:-1]], np.diff(np.searchsorted(unique_idx, offsets))


def set_digests(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit digest of each set, computed as the sum of its hashes."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    return np.diff(prefix_sums[lengths_to_offsets(sizes)]).view(np.int64)


def partenum_signatures(
    shingles: np.ndarray, sizes: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute signatures such that sets with at least `percent` Jaccard similarity share one.

    Implements PartEnum (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).
    Sets are bucketed into size bands bounded by powers of two. Each set gets signatures for its own
    band and for any lower band that could contain a match. A band partitions the hash space into
    groups of three parts, and each pair of parts in a group yields a signature. Changing all of a
    group's signatures takes two differing shingles, and similar sets have too few differences to
    do that in every group.

    Returns the signatures, the set index of each signature, and each set's `slack`: the number of
    its signatures that can be pruned without false negatives. Empty signatures, which unrelated
    sets share, are always pruned, so slack can be negative.
    """
    slack = np.where(sizes > 0, np.iinfo(np.int32).max, 0)
    bands = 1 << np.ceil(np.log2(sizes.clip(min=_MIN_BAND))).astype(int)
    starts = lengths_to_offsets(sizes)
    active_sets = np.flatnonzero(sizes)
    signatures = [np.empty(0, np.uint64)]
    signature_set_ids = [np.empty(0, int)]

    def max_hamming_distance(size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (100 - percent) * (size + other_size) // (100 + percent)

    while len(active_sets):
        size, band = sizes[active_sets], bands[active_sets]
        min_groups = (max_hamming_distance(band, band * 100 // percent) + 1) / 2
        n_groups = np.ceil(_SPARE_GROUPS * min_groups).astype(int)
        group_offsets = lengths_to_offsets(n_groups)
        hashes = shingles[concat_ranges(starts[active_sets], size)]
        n_parts = np.repeat(n_groups * _PARTS_PER_GROUP, size)
        part_idx = (hashes >> 33).astype(int) * n_parts >> 31
        sums = np.zeros(group_offsets[-1] * _PARTS_PER_GROUP, np.uint64)
        np.add.at(
            sums,
            np.repeat(group_offsets[:-1] * _PARTS_PER_GROUP, size) + part_idx,
            hashes,
        )
        part_sums = np.ascontiguousarray(sums.reshape(-1, _PARTS_PER_GROUP).T)

        min_diffs = np.add.reduceat(
            (part_sums != 0).sum(axis=0).clip(max=2), group_offsets[:-1]
        )
        max_match_size = np.where(size <= band, size * 100 // percent, band)
        band_slack = min_diffs - max_hamming_distance(size, max_match_size) - 1
        slack[active_sets] = np.minimum(slack[active_sets], band_slack)

        ids = np.repeat(active_sets, n_groups)
        salt = np.repeat(band, n_groups).astype(np.uint64)
        for excluded_part, pair_sums in enumerate(part_sums.sum(axis=0) - part_sums):
            signatures.append(mix64(pair_sums + salt + excluded_part)[pair_sums != 0])
            signature_set_ids.append(ids[pair_sums != 0])

        bands[active_sets] //= 2
        active_sets = active_sets[
            (band > _MIN_BAND) & (percent * size <= 100 * bands[active_sets])
        ]
    return np.concatenate(signatures), np.concatenate(signature_set_ids), slack


def merge_similar_sets(
    labels: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Assign each set the minimum label in its connected component.

    Sets are connected if they are similar or have equal `labels`. Candidate pairs are pruned with
    prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008): a pair must share one of its rarest shingles early enough to reach the
    required overlap. Pairs that already have the same label are skipped.
    """
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    offsets = lengths_to_offsets(sizes)
    frequency_rank = np.argsort(np.argsort(counts, kind="stable"))
    tokens = np.sort(set_ids * len(counts) + frequency_rank[inverse]) % len(counts)
    suffix_len = offsets[set_ids + 1] - np.arange(len(tokens))
    is_probe = (100 * suffix_len >= percent * sizes[set_ids]) & (
        np.sort(counts)[tokens] > 1
    )
    probes = np.flatnonzero(is_probe)
    inverted_index = probes[np.argsort(tokens[probes], kind="stable")]
    posting_starts = np.searchsorted(tokens[inverted_index], np.arange(len(counts)))
    index_positions = np.zeros(len(tokens), int)
    index_positions[inverted_index] = np.arange(len(inverted_index))

    labels = labels.copy()
    in_current_set = np.zeros(len(counts), np.int32)
    for set_id in np.unique(set_ids[probes]):
        positions = np.arange(offsets[set_id], offsets[set_id + 1])
        set_probes = positions[is_probe[positions]]
        n_earlier = index_positions[set_probes] - posting_starts[tokens[set_probes]]
        postings = inverted_index[
            concat_ranges(posting_starts[tokens[set_probes]], n_earlier)
        ]
        others = set_ids[postings]
        max_overlap = np.minimum(
            np.repeat(suffix_len[set_probes], n_earlier), suffix_len[postings]
        )
        can_match = (100 + percent) * max_overlap >= percent * (
            sizes[set_id] + sizes[others]
        )
        others = np.flatnonzero(
            np.bincount(others[can_match & (labels[others] != labels[set_id])])
        )
        if not len(others):
            continue
        in_current_set[tokens[positions]] = 1
        is_shared = in_current_set[
            tokens[concat_ranges(offsets[others], sizes[others])]
        ]
        in_current_set[tokens[positions]] = 0
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[others])[:-1], dtype=int
        )
        matches = others[
            (100 + percent) * overlap >= percent * (sizes[set_id] + sizes[others])
        ]
        labels_to_merge = np.append(labels[matches], labels[set_id])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
