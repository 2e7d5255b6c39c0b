"""Golay code fuzzy keys: 64-bit fingerprints within Hamming distance 3 share at least one key.

A fingerprint is split into three segments, each treated as a 23-bit word. The code is perfect:
every word is within distance 3 of exactly one codeword, and within distance 4 of at most five more.
If two words differ in one bit, each therefore has the other's nearest codeword among its nearby
ones. So a word only needs to emit its nearest codeword and the nearby ones that precede it in a
fixed order. See Berkovich and El-Qawasmeh, "Reversing the Error-Correction Scheme for a
Fault-Tolerant Indexing" (2000).

Three bit errors across three segments give two cases, each with its own key type:

- One segment has no errors, and another at most one: 21 exact bits and a 12-bit codeword index.
- Each segment has one error: three codeword indices plus the relative parity of the segments,
  which is preserved because all three parities flip.

This yields about 50 keys per fingerprint. Unrelated fingerprints collide once in 15 million pairs.
"""

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR_POLYNOMIAL = 0b110001110101
# The bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
TABLE_SHIFT = 3 * INDEX_BITS + 2


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial. Codewords have syndrome 0."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_error_patterns() -> np.ndarray:
    """Map each syndrome to its 1 or 6 patterns of weight <= 4, sorted by weight, padded with -1."""
    patterns = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(5)
            for bits in combinations(range(WORD_BITS), weight)
        ]
    )
    table = [[] for _ in range(1 << CHECK_BITS)]
    for pattern, syndrome in zip(
        patterns.tolist(), compute_syndromes(patterns).tolist()
    ):
        table[syndrome].append(pattern)
    return np.array([row + [-1] * (6 - len(row)) for row in table], np.int32)


ERROR_PATTERNS = _build_error_patterns()


def find_nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return the codeword indices to emit for each word, in six slots. Unused slots are negative."""
    indices = (words[:, None] ^ ERROR_PATTERNS[compute_syndromes(words)]) >> CHECK_BITS
    # Short segments are already skewed towards small indices, so use a permuted order.
    ranks = indices * 2533 % (1 << INDEX_BITS)
    return np.where(ranks <= ranks[:, :1], indices, -1)


def compute_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and fuzzy keys for the given int64 fingerprints."""
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    nearby = [find_nearby_codeword_indices(segment) for segment in segments]
    tables = [
        (segments[exact], [nearby[fuzzy]]) for exact, fuzzy in permutations(range(3), 2)
    ]
    parity_diffs = [
        np.bitwise_count(segments[0] ^ other).astype(np.int64) % 2
        for other in segments[1:]
    ]
    tables.append((2 * parity_diffs[0] + parity_diffs[1], nearby))

    all_source_rows, all_keys = [], []
    for table_id, (keys, fuzzy_parts) in enumerate(tables):
        source_rows = np.arange(len(fingerprints))
        for indices in fuzzy_parts:
            rows, columns = np.nonzero(indices[source_rows] >= 0)
            source_rows = source_rows[rows]
            keys = keys[rows] << INDEX_BITS | indices[source_rows, columns]
        all_source_rows.append(source_rows)
        all_keys.append(table_id << TABLE_SHIFT | keys)
    return np.concatenate(all_source_rows), np.concatenate(all_keys)
