"""Shingle sets and their circulant MinHash signatures.

One permutation maps shingles to positions on a ring, and a second assigns a rank to each position.
Coordinate `k` of a signature is the minimum rank after circularly shifting the second permutation by `k`,
so all coordinates for one shingle are consecutive entries in a single lookup table.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from civicsky.llm.tasks import ColumnBatch
from civicsky.llm.words import (
    Words,
    to_list_array,
    lengths_to_offsets,
    mix64,
    window_hashes,
)

RING_SIZE = 1 << 22

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """Circulant MinHash with locality-sensitive hashing (LSH) bands.

    Sets with Jaccard similarity `s` share no bucket with probability about `(1 - s**rows) ** bands`.
    With the defaults, this false negative rate is 3 in a million at 0.8 and 7 in a billion at 0.85.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than `shingle_words` forms a single shingle.
        """
        words = Words.of(texts, lower=True)
        word_hashes = words.hashes()
        shingles = window_hashes(word_hashes, self.shingle_words)

        def build_shingle_set(start: int, end: int) -> np.ndarray:
            if end - start >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                return sorted_shingles[
                    np.r_[True, sorted_shingles[1:] != sorted_shingles[:-1]]
                ]
            return window_hashes(word_hashes[start:end], max(end - start, 1))

        return [
            build_shingle_set(start, end)
            for start, end in pairwise(words.offsets.tolist())
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        permutation, shifted_ranks = _permutations(self.seed, self.bands * self.rows)
        positions = permutation[(shingles % RING_SIZE).view(np.int64)]
        min_ranks = np.full(self.bands * self.rows, RING_SIZE, np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_ranks,
                shifted_ranks[positions[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=min_ranks,
            )
        return min_ranks

    def sketches(self, texts: pa.Array) -> ColumnBatch:
        """Return the `size`, 128-bit `digest` and LSH `buckets` (one per band) of each text's shingle set."""
        sets = self.shingle_sets(texts)
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        buckets = mix64(np.arange(self.bands))
        for row in range(self.rows):
            buckets = mix64(buckets + signatures[:, row :: self.rows])
        return {
            "size": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "buckets": to_list_array(
                buckets.ravel().view(np.int64), np.arange(len(sets) + 1) * self.bands
            ),
        }

    def full_sets(self, texts: pa.Array) -> ColumnBatch:
        sets = self.shingle_sets(texts)
        return {
            "shingles": to_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets([len(shingles) for shingles in sets]),
            )
        }


@lru_cache(maxsize=1)
def _permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view of the second whose row `i` holds its value at `i` for each shift."""
    rng = np.random.default_rng(seed)
    permutation, ranks = (
        rng.permutation(np.arange(RING_SIZE, dtype=np.int32)) for _ in range(2)
    )
    return permutation, sliding_window_view(
        np.concatenate([ranks, ranks[: coordinates - 1]]), coordinates
    )
