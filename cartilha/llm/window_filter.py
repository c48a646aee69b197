"""A Bloom filter (Bloom, 1970) over sliding windows of words. False positives are possible; false negatives are not."""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

from cartilha.llm.ragged import Ragged, lengths_to_offsets

# Gives a false positive rate of about 3e-7 per queried window.
BITS_PER_WINDOW = 32

_NUM_HASHES = 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 29)) * _ODD_MULTIPLIER


def _hash_tokens(texts: Sequence[Sequence[bytes]]) -> Ragged:
    offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
    return Ragged(
        np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(texts)), np.uint64, offsets[-1]
        ),
        offsets,
    )


def _iter_window_hashes(
    token_hashes: Ragged, window_sizes: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each window size with the hashes of all windows of that size and the index of each window's text."""
    text_indices = np.repeat(np.arange(len(token_hashes.lengths)), token_hashes.lengths)
    remaining_tokens = token_hashes.offsets[1:][text_indices] - np.arange(
        len(text_indices)
    )
    hashes = np.zeros_like(token_hashes.values)
    for size in range(1, max(window_sizes, default=0) + 1):
        hashes = _mix_hashes(hashes) ^ np.roll(token_hashes.values, 1 - size)
        if size in window_sizes:
            yield size, hashes[remaining_tokens >= size], text_indices[
                remaining_tokens >= size
            ]


class WindowFilter:
    """A fixed-size Bloom filter for windows of any length. Exceeding capacity only raises the false positive rate."""

    def __init__(self, size_bytes: int):
        self.bits = np.zeros(size_bytes, np.uint8)
        self.sizes: set[int] = set()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte index and bit mask for each hash."""
        return (hashes >> 16) % len(self.bits), (1 << (hashes >> 61)).astype(np.uint8)

    def add(
        self, texts: Sequence[Sequence[bytes]], window_sizes: Sequence[int]
    ) -> None:
        """Add all windows of each text, using its corresponding size in `window_sizes`."""
        self.sizes.update(window_sizes)
        for size, hashes, text_indices in _iter_window_hashes(
            _hash_tokens(texts), set(window_sizes)
        ):
            hashes = hashes[np.take(window_sizes, text_indices) == size]
            for _ in range(_NUM_HASHES):
                hashes = _mix_hashes(hashes)
                np.bitwise_or.at(self.bits, *self._places(hashes))

    def suspects(self, texts: Sequence[Sequence[bytes]]) -> np.ndarray:
        """Return a boolean mask of the texts that may contain a window added to the filter."""
        is_candidate = np.zeros(len(texts), bool)
        for _, hashes, text_indices in _iter_window_hashes(
            _hash_tokens(texts), self.sizes
        ):
            for _ in range(_NUM_HASHES):
                hashes = _mix_hashes(hashes)
                byte_indices, bit_masks = self._places(hashes)
                is_set = (self.bits[byte_indices] & bit_masks) > 0
                hashes = hashes[is_set]
                text_indices = text_indices[is_set]
            is_candidate[text_indices] = True
        return is_candidate
