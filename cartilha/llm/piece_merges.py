"""Apply byte-pair encoding (BPE) merges to pre-tokenized pieces.

The lowest-ranked adjacent pair is merged, leftmost first, until no mergeable pair remains.
"""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartilha.llm.ragged import Ragged, lengths_to_offsets

# Pieces up to this many bytes use the vectorized merge, which is quadratic in piece length.
_SHORT_BYTES = 48
_NO_RANK = np.iinfo(np.int32).max


def _merge_long(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one piece as token ids using a priority queue of adjacent pairs."""
    size, get_rank = len(piece), ranks.get
    # The part that starts at byte i ends at `ends[i]`, and the previous part starts at `prev_starts[i]`.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]


class PieceMerger:
    """Encodes batches of pieces using a vocabulary's merge ranks."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self._tokens = pa.array(ranks, pa.binary())
        self._ids = np.fromiter(ranks.values(), np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (np.iinfo(np.int64).max, _NO_RANK)]
        ).T.copy()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], _NO_RANK
        ).astype(np.int32)

    def _merge_once(
        self, parts: np.ndarray, ranks: np.ndarray, merge_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at `merge_idx` in each row, returning both matrices with one fewer column."""
        rows = np.arange(len(parts))
        width = parts.shape[1]
        parts[rows, merge_idx + 1] = ranks[rows, merge_idx]
        mask = np.arange(width) != merge_idx[:, None]
        parts = parts[mask].reshape(len(rows), width - 1)
        ranks = ranks[mask[:, :-1]].reshape(len(rows), width - 2)
        for pair_idx in (merge_idx - 1, merge_idx):
            row = np.flatnonzero((pair_idx >= 0) & (pair_idx < width - 2))
            ranks[row, pair_idx[row]] = self._rank(
                parts[row, pair_idx[row]], parts[row, pair_idx[row] + 1]
            )
        return parts, ranks

    def _merge_short(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray
    ) -> None:
        """Write each short piece's token ids into `ids` at the piece's start offset.

        Pieces are processed longest first. After each merge, a piece is batched with those one part shorter.
        """
        byte_pair_ranks = self._rank(self._byte_ids[:, None], self._byte_ids)
        active_starts = np.empty(0, np.int64)
        parts = np.empty((0, _SHORT_BYTES), np.int32)
        ranks = parts[:, 1:]
        for width in range(_SHORT_BYTES, 1, -1):
            new_starts = starts[sizes == width]
            piece_bytes = data[new_starts[:, None] + np.arange(width)]
            active_starts = np.append(active_starts, new_starts)
            parts = np.vstack([parts, self._byte_ids[piece_bytes]])
            ranks = np.vstack(
                [ranks, byte_pair_ranks[piece_bytes[:, :-1], piece_bytes[:, 1:]]]
            )
            merge_idx = ranks.argmin(axis=1)
            done = ranks[np.arange(len(merge_idx)), merge_idx] == _NO_RANK
            ids[active_starts[done, None] + np.arange(width)] = parts[done]
            active_starts, (parts, ranks) = active_starts[~done], self._merge_once(
                parts[~done], ranks[~done], merge_idx[~done]
            )

    def merge(self, pieces: pa.Array) -> Ragged:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        pieces = pa.concat_arrays([pieces.cast(pa.binary())])
        sizes = pc.binary_length(pieces).to_numpy()
        offsets = lengths_to_offsets(sizes)
        starts = offsets[:-1]
        ids = np.full(offsets[-1], -1, np.int32)

        vocab_idx = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_idx >= 0]] = self._ids[vocab_idx[vocab_idx >= 0]]
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)
        self._merge_short(data, starts[vocab_idx < 0], sizes[vocab_idx < 0], ids)
        for index in np.flatnonzero((vocab_idx < 0) & (sizes > _SHORT_BYTES)):
            merged = _merge_long(pieces[index].as_py(), self.ranks)
            ids[starts[index] : starts[index] + len(merged)] = merged
        return Ragged(ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets])
