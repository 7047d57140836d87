"""Flat-array representation of the words in a batch of texts, for vectorized processing."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Words are delimited by ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text `i` consists of `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Self:
        """Split non-null texts into words, lowercasing ASCII letters first if `lower` is set."""
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if lower else texts
        )
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in order. Hashes are stable across batches."""
        return self.vocabulary_hashes()[self.ids]


def word_byte_positions(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's starting byte position within its text, and the offsets that group words by text."""
    encoded = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(b" ".join([b"", *encoded]), np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    text_bounds = lengths_to_offsets([len(text) + 1 for text in encoded])
    offsets = np.searchsorted(word_starts, text_bounds)
    return word_starts - np.repeat(text_bounds[:-1], np.diff(offsets)), offsets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values within each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any [start, end) range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start positions of all sliding windows of `width` elements that fit within one segment."""
    return np.flatnonzero(
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1]) >= width
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of `width` hashes."""
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        combined *= _GOLDEN
        combined += hashes[shift : shift + len(combined)]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = values.astype(np.uint64) + _GOLDEN
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating null lists as empty."""
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )
