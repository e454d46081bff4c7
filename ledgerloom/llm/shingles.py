"""Task-local word shingling, MinHash signatures and exact Jaccard clustering."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerloom.llm.arrays import Words, mix, lengths_to_offsets, offsets_to_segment_ids

# Shingles that occur in more sets than this are counted with a matrix product, the rest pairwise.
_RARE_SHINGLE_THRESHOLD = 8
_COLUMNS_PER_BATCH = 2048


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased `width`-word shingles.

    A text with fewer than `width` words yields a single shingle. A text with no words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    starts, hashes = words.windows(width)
    sets = []
    for i, shingles in enumerate(
        np.split(hashes, np.searchsorted(starts, words.offsets[1:-1]))
    ):
        if len(shingles):
            shingles.sort()
            shingles = shingles[np.append(True, shingles[1:] != shingles[:-1])]
        elif words.counts[i]:
            word_hashes = words.hashes[words.offsets[i] : words.offsets[i + 1]]
            shingles = np.array(
                [xxhash.xxh3_64_intdigest(word_hashes.tobytes())], dtype=np.uint64
            )
        sets.append(shingles)
    return sets


def compute_minhash_signatures(
    sets: list[np.ndarray], n_permutations: int
) -> np.ndarray:
    """Compute MinHash signatures using fixed 32-bit permutations. Empty sets get all zeros."""
    offsets = lengths_to_offsets(list(map(len, sets)))
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    seeds = np.arange(1, n_permutations + 1, dtype=np.uint64)
    multipliers = mix(mix(seeds, seeds << np.uint64(32)), seeds).astype(np.uint32) | 1
    signatures = np.zeros((len(sets), n_permutations), dtype="<u4")
    for i, multiplier in enumerate(multipliers):
        signatures[non_empty, i] = np.minimum.reduceat(
            hashes * multiplier, offsets[non_empty]
        )
    return signatures


def compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. The diagonal is not meaningful."""
    n_sets, hashes = len(sets), np.concatenate(sets)
    order = np.argsort(hashes)
    hashes = hashes[order]
    set_ids = offsets_to_segment_ids(lengths_to_offsets(list(map(len, sets))))[order]
    shingle_ids = np.cumsum(np.append(True, hashes[1:] != hashes[:-1]))
    doc_freq = np.bincount(shingle_ids)[shingle_ids]

    sizes = np.zeros((n_sets, n_sets), dtype=np.int32)
    is_rare = (doc_freq > 1) & (doc_freq <= _RARE_SHINGLE_THRESHOLD)
    rare_shingles = shingle_ids[is_rare]
    rare_sets = set_ids[is_rare]
    for lag in range(1, min(_RARE_SHINGLE_THRESHOLD, n_sets)):
        matches = np.flatnonzero(rare_shingles[lag:] == rare_shingles[:-lag])
        np.add.at(
            sizes.ravel(),
            rare_sets[matches] * n_sets + rare_sets[matches + lag],
            np.int32(1),
        )
    sizes = sizes + sizes.T

    is_common = doc_freq > _RARE_SHINGLE_THRESHOLD
    if is_common.any():
        cols = np.cumsum(np.diff(shingle_ids[is_common], prepend=0) > 0) - 1
        set_ids = set_ids[is_common]
        for start in range(0, cols[-1] + 1, _COLUMNS_PER_BATCH):
            batch = slice(*np.searchsorted(cols, [start, start + _COLUMNS_PER_BATCH]))
            incidence = np.zeros(
                (n_sets, cols[batch][-1] + 1 - start), dtype=np.float32
            )
            incidence[set_ids[batch], cols[batch] - start] = 1
            sizes += (incidence @ incidence.T).astype(np.int32)
    return sizes


def cluster_by_jaccard(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets are connected if their Jaccard similarity is at least `min_percent` percent.
    """
    sizes = np.array(list(map(len, sets)))
    adjacency = np.empty((len(sets), len(sets)), dtype=bool)
    for i, overlap in enumerate(compute_intersection_sizes(sets)):
        adjacency[i] = 100 * overlap.astype(np.int64) >= min_percent * (
            sizes + sizes[i] - overlap
        )

    roots = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
