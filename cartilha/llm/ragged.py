"""Variable-length lists stored as flat NumPy arrays, for vectorized processing of text batches."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


class Ragged(NamedTuple):
    """A ragged array in which list `i` is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def totals(self, lookup: np.ndarray) -> np.ndarray:
        """Sum `lookup[v]` over the values `v` in each list. Empty lists sum to 0."""
        is_nonempty = self.lengths > 0
        sums = np.zeros(len(is_nonempty), lookup.dtype)
        sums[is_nonempty] = np.add.reduceat(
            lookup.take(self.values), self.offsets[:-1][is_nonempty]
        )
        return sums

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Return a ragged array with the lists of `other` appended after these."""
        offsets = np.append(self.offsets, other.offsets[1:] + self.offsets[-1])
        return Ragged(np.append(self.values, other.values), offsets)

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Flat-map each list, replacing every value `v` with the elements of list `v` in `lookup`."""
        expanded = pa.LargeListArray.from_arrays(lookup.offsets, lookup.values).take(
            self.values
        )
        return Ragged(
            expanded.values.to_numpy(), expanded.offsets.to_numpy()[self.offsets]
        )


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split texts into words and return the distinct words and each text's indices into them.

    Text is split on ASCII whitespace, with A-Z lowercased.
    """
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    words = pieces.values.dictionary_encode()
    return words.dictionary, Ragged(
        words.indices.to_numpy()[is_word],
        lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )
