"""Shingling, min-max hash LSH bands, and exact pairwise comparison of a bounded number of sets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dockhop.llm import batches

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_PRODUCT = 1024


def _hash_combine(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix a value into each 64-bit hash; the result is order-dependent."""
    state = (state ^ values) * _HASH_MULTIPLIER
    return state ^ state >> np.uint64(29)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    ASCII letters are lowercased. A shorter text yields one shingle; one without words yields none.
    """
    vocabulary, word_ids, offsets = batches.split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        word_ids
    ]
    # Zero-pad each text so that shingles never span two texts and short texts still fill a shingle.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_size), 0)
    shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        shingles = _hash_combine(shingles, padded[shift : shift + len(shingles)])
    counts = np.diff(offsets)
    counts = np.maximum(counts - shingle_size + 1, counts > 0)
    starts = offsets[:-1] + shingle_size * np.arange(len(counts))
    sorted_shingles = (
        np.sort(shingles[i : i + count].view(np.int64))
        for i, count in zip(starts, counts)
    )
    return [hashes[batches.run_start_mask(hashes)] for hashes in sorted_shingles]


def min_max_signatures(sets: list[np.ndarray], num_permutations: int) -> np.ndarray:
    """Return each non-empty set's minimum under every permutation, followed by its maxima.

    Two sets share a minimum (or maximum) with probability equal to their Jaccard similarity, so one
    pass over the shingles gives two unbiased, negatively correlated estimates (Ji et al. 2013).
    """
    values = (np.concatenate(sets) >> 16).astype(np.uint32)
    starts = batches.lengths_to_offsets(np.array([len(shingles) for shingles in sets]))[
        :-1
    ]
    coefficients = np.random.RandomState(0).randint(
        0, 1 << 32, (num_permutations, 2), np.uint32
    )
    signatures = np.empty((2, num_permutations, len(sets)), np.uint32)
    permuted = np.empty_like(values)
    for i, (multiplier, increment) in enumerate(coefficients):
        np.multiply(values, multiplier | 1, out=permuted)
        permuted += increment
        signatures[0, i] = np.minimum.reduceat(permuted, starts)
        signatures[1, i] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(-1, len(sets)).T


def band_keys(sets: list[np.ndarray], num_bands: int, rows_per_band: int) -> np.ndarray:
    """Return one LSH bucket key per signature band for each non-empty set."""
    if not sets:
        return np.zeros((0, num_bands), np.int64)
    signatures = min_max_signatures(sets, num_bands * rows_per_band // 2).reshape(
        len(sets), num_bands, rows_per_band
    )
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * _HASH_MULTIPLIER
    for row in range(rows_per_band):
        keys = _hash_combine(keys, signatures[:, :, row])
    return keys.view(np.int64)


def pairwise_intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the matrix of shared shingle counts for all pairs of sets; the diagonal is undefined.

    Only shingles that occur in multiple sets are processed. They are ordered by the first set that
    contains them, so each matrix product involves few sets unless the sets overlap heavily.
    """
    set_ids = batches.offsets_to_row_indices(offsets)
    _, first_index, shingle_ids, counts = np.unique(shingles, True, True, True)
    shared = np.flatnonzero(counts[shingle_ids] > 1)
    shared = shared[np.argsort(first_index[shingle_ids[shared]], kind="stable")]
    columns = np.cumsum(batches.run_start_mask(shingle_ids[shared])) - 1
    chunk_starts = np.flatnonzero(
        batches.run_start_mask(columns // _SHINGLES_PER_PRODUCT)
    )
    sizes = np.zeros((len(offsets) - 1,) * 2, np.int64)
    for start, end in zip(chunk_starts, np.append(chunk_starts[1:], len(shared))):
        chunk_sets, rows = np.unique(set_ids[shared[start:end]], return_inverse=True)
        incidence = np.zeros((len(chunk_sets), _SHINGLES_PER_PRODUCT), np.float32)
        incidence[rows, columns[start:end] % _SHINGLES_PER_PRODUCT] = 1
        sizes[np.ix_(chunk_sets, chunk_sets)] += (incidence @ incidence.T).astype(
            np.int64
        )
    return sizes
