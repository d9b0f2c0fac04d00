"""MinHash signatures over word shingles, and a sequential Bayesian test for pruning candidate pairs.

Signatures store only the low byte of each minimum (Li and König, "b-Bit Minwise Hashing", 2010), so a band of eight
values fits in one 64-bit integer. The test is BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality
Sensitive Hashing for Fast Similarity Search" (2012).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.batches import (
    as_utf8,
    lengths_to_offsets,
    split_words,
    spread,
    slice_text_batches,
)

ROWS_PER_BAND = 8
SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest binary, signature binary"
)

_COLLISION_PROBABILITY = 1 / 256
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sized so that a slice's shingle hashes stay in the CPU cache across all permutations.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    :param percent: minimum Jaccard similarity between two documents' shingle sets, as a percentage
    :param shingle_words: number of words per shingle
    :param bands: number of LSH bands per signature. A pair at the threshold matches in no band with probability
        ``(1 - (percent / 100) ** 8) ** bands``, three in a million by default; a lower threshold needs more bands.
    :param batch_values: number of signature values compared between posterior checks
    :param miss_probability: a pair is pruned once its posterior probability of meeting the threshold falls
        below this value divided by the number of checks
    """

    percent: int = 85
    shingle_words: int = 5
    bands: int = 40
    batch_values: int = 32
    miss_probability: float = 1e-6

    @property
    def values(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * ROWS_PER_BAND

    def looks(self) -> list[tuple[int, int]]:
        """Return the number of values compared and the minimum matches required at each stage of the sequential test.

        Under a uniform prior, after m matches in n values, the posterior probability that the match rate is at
        least p equals the binomial probability of at most m successes in n + 1 trials with success rate p.
        """
        match_rate = (
            self.percent / 100 + (1 - self.percent / 100) * _COLLISION_PROBABILITY
        )
        sample_sizes = [
            *range(self.batch_values, self.values, self.batch_values),
            self.values,
        ]
        min_posterior = self.miss_probability / len(sample_sizes)

        def compute_min_matches(n: int) -> int:
            posteriors = accumulate(
                math.comb(n + 1, m) * match_rate**m * (1 - match_rate) ** (n + 1 - m)
                for m in range(n)
            )
            return sum(posterior < min_posterior for posterior in posteriors)

        return [(size, compute_min_matches(size)) for size in sample_sizes]

    def links(self, left: set, right: set) -> bool:
        """Return whether the exact Jaccard similarity of two non-empty sets meets the threshold."""
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )


def shingle_set(text: str, shingle_size: int) -> set[bytes]:
    """Return the distinct ASCII-lowercased word shingles. Text shorter than a shingle yields one, or none if blank."""
    words = text.encode().lower().split()
    return set(
        map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
        )
    )


def sketch_task(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's distinct shingle count, 128-bit shingle set ``digest`` and MinHash signature."""
    multipliers = np.array(
        [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(similarity.values)],
        np.uint32,
    )
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        hashes, shingle_counts = _hash_shingles(batch["text"], similarity.shingle_words)
        shingle_sets = [
            _distinct(doc_hashes)
            for doc_hashes in np.split(hashes, lengths_to_offsets(shingle_counts)[1:-1])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "signature": [
                    row.tobytes()
                    for row in _compute_signatures(hashes, shingle_counts, multipliers)
                ],
            }
        )


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    test_schedule: list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare pairs of ``signatures`` rows in stages, pruning a pair as soon as it has too few matching values."""
    match_counts = np.zeros(len(left), np.int64)
    start = 0
    for stop, min_matches in test_schedule:
        values = signatures[:, start:stop]
        match_counts += np.count_nonzero(values[left] == values[right], axis=1)
        keep_mask = match_counts >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        match_counts = match_counts[keep_mask]
        start = stop
    return left, right


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit shingle hashes in input order, and the number of shingles per text."""
    words = split_words(pc.ascii_lower(texts))
    distinct_words = as_utf8(words.distinct)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )

    # Zero-pad short texts to the length of one shingle.
    text_offsets = lengths_to_offsets(np.maximum(words.counts, shingle_size))
    padded = np.zeros(text_offsets[-1], np.uint64)
    padded[spread(text_offsets[:-1], words.counts)] = word_hashes[words.codes]

    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes ^= padded[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    shingle_counts = np.where(
        words.counts > 0, np.diff(text_offsets) - shingle_size + 1, 0
    )
    return hashes[spread(text_offsets[:-1], shingle_counts)], shingle_counts


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        (sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]])
    )


def _compute_signatures(
    hashes: np.ndarray, shingle_counts: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Compute signatures, using odd multipliers to permute the 32-bit hashes. Texts without shingles get all zeros."""
    starts = lengths_to_offsets(shingle_counts)[:-1][shingle_counts > 0]
    hashes32 = hashes.astype(np.uint32)
    permuted = np.empty(len(hashes), np.uint32)
    min_hashes = np.empty((len(multipliers), len(starts)), np.uint32)
    for multiplier, row in zip(multipliers, min_hashes):
        np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(shingle_counts), len(multipliers)), np.uint8)
    signatures[shingle_counts > 0] = min_hashes.T.astype(np.uint8)
    return signatures
