"""Word shingling, MinHash signatures, and the similarity checks that executors run on them."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import xxhash

_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent` percent. With the defaults, a pair exactly at the threshold shares no band with probability 3e-6, and
    fails the signature check with probability below `miss_rate`. Both false negative rates drop sharply for more
    similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 32
    band_size: int = 5
    miss_rate: float = 1e-6
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.n_bands, self.band_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("Sizes must be positive, and percent between 1 and 100.")

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_size

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles.

        Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than `shingle_words` words
        produces one shingle, and a text with no words produces none.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1].copy()
        for offset in range(1, width):
            hashes *= _WORD_MULTIPLIER
            hashes += word_hashes[offset : offset + len(hashes)]
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def hash_family(self) -> tuple[np.ndarray, np.ndarray]:
        """Generate the coefficients (a, b) of the hash functions (a * x + b) mod 2**32.

        Each a is odd, so the functions are permutations, and their high bits form a universal hash family.
        """
        a, b = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.n_hashes, 1), dtype=np.uint32
        )
        return a | 1, b

    def least_agreement(self) -> int:
        """Return how many signature positions must match: the `miss_rate` quantile for a pair at the threshold."""
        n, p = self.n_hashes, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_rate for probability in cdf)

    def are_similar(
        self, shingles: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of candidates that meet the Jaccard threshold with `shingles`. All sets must be non-empty."""
        sizes = np.array([len(candidate) for candidate in candidates])
        candidate_shingles = np.concatenate(candidates)
        is_match = (
            shingles.take(shingles.searchsorted(candidate_shingles), mode="clip")
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_match, sizes.cumsum() - sizes, dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(shingles) + sizes - intersection_sizes
        )


def signature(
    shingles: np.ndarray, a: np.ndarray, b: np.ndarray, batch_size: int = 1024
) -> bytes:
    """Compute a MinHash signature, XOR-folding each minimum to two bytes. Hashes `batch_size` shingles at a time."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(len(a), 2**32 - 1, np.uint32)
    for start in range(0, len(keys), batch_size):
        hashed = a * keys[start : start + batch_size]
        hashed += b
        np.minimum(minima, hashed.min(axis=1), out=minima)
    return (minima ^ (minima >> 16)).astype("<u2").tobytes()


def signature_matrix(signatures: list[bytes], n_hashes: int) -> np.ndarray:
    """Unpack serialized signatures into a matrix with one row per signature."""
    return np.frombuffer(b"".join(signatures), "<u2").reshape(-1, n_hashes)
