"""Word shingling, MinHash signatures (Broder, 1997), and approximate and exact similarity checks."""

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

_SHINGLES_PER_BATCH = 256
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _tokenize(text: str) -> list[bytes]:
    """Split text into lowercase words. Operating on bytes limits case and whitespace handling to ASCII."""
    return text.encode().lower().split()


class MinHash:
    """Matches texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a single shingle. The
    number of bands and the required number of matching MinHash values are chosen so that each filter has a false
    negative rate of at most `max_miss_rate` for pairs exactly at the threshold. The rate is far lower for more
    similar pairs.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        *,
        band_size: int = 6,
        max_miss_rate: float = 1e-6,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.band_size = band_size
        self.bands = (
            1
            if threshold == 1
            else math.ceil(
                math.log(max_miss_rate) / math.log1p(-(threshold**band_size))
            )
        )

        n_hashes = self.bands * band_size
        binomial_pmf = np.ones(1)
        for _ in range(n_hashes):
            binomial_pmf = np.convolve(binomial_pmf, [1 - threshold, threshold])
        self.least_agreement = sum(
            tail_prob <= max_miss_rate for tail_prob in accumulate(binomial_pmf)
        )

        # Multiply-add-shift on 32-bit keys is a universal hash family (Dietzfelbinger, 1996).
        self._factors, self._offsets = np.random.default_rng(0).integers(
            1 << 64, size=(2, n_hashes), dtype=np.uint64
        )

    def hashes(self, text: str) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's shingles."""
        words = _tokenize(text)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return word_hashes
        n_shingles = max(1, len(words) - self.shingle_words + 1)
        shingles = np.zeros(n_shingles, np.uint64)
        for offset in range(min(self.shingle_words, len(words))):
            shingles = (
                shingles ^ (shingles >> 29) ^ word_hashes[offset : offset + n_shingles]
            ) * _ODD_MULTIPLIER
        shingles.sort()
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]

    def sketch(self, text: str) -> tuple[int, bytes | None, bytes | None]:
        """Return the size, digest and signature (16 bits per MinHash value) of the text's shingle set.

        The digest and signature are None for an empty set.
        """
        shingle_hashes = self.hashes(text)
        if not len(shingle_hashes):
            return 0, None, None
        keys = (shingle_hashes >> 32)[:, None]
        min_hashes = np.full_like(self._offsets, np.iinfo(np.uint64).max)
        for start in range(0, len(keys), _SHINGLES_PER_BATCH):
            values = keys[start : start + _SHINGLES_PER_BATCH] * self._factors
            values += self._offsets
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        # The high bits of a minimum are mostly zero, so use lower bits for the signature.
        return (
            len(shingle_hashes),
            xxh3_128_digest(shingle_hashes),
            (min_hashes >> 24).astype(np.uint16).tobytes(),
        )

    def agreement(
        self, signature: bytes, other_signatures: bytes | np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of matching MinHash values, with shape (other signatures, bands, band size)."""
        min_hashes = np.frombuffer(signature, np.uint16).reshape(
            self.bands, self.band_size
        )
        return (
            np.frombuffer(other_signatures, np.uint16).reshape(-1, *min_hashes.shape)
            == min_hashes
        )

    def plausible(self, match_mask: np.ndarray) -> np.ndarray:
        """Return whether each compared signature has enough matching values to warrant an exact check."""
        return match_mask.sum(axis=(1, 2)) >= self.least_agreement

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the text's full set of unhashed shingles."""
        words = _tokenize(text)
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def similar(self, left: set, right: set) -> bool:
        """Return whether the exact Jaccard similarity of two sets meets the threshold."""
        n_shared = len(left & right)
        return (
            n_shared * self.threshold.denominator
            >= (len(left) + len(right) - n_shared) * self.threshold.numerator
        )
