"""A depth-limited suffix tree over word sequences, partitioned by variable-length prefixes.

The top of the tree consists of hot prefixes: those shared by too many suffixes for one task. Each suffix is
assigned to the subtree of its shortest non-hot prefix, and subtrees are packed into groups that fit in memory.
A group's subtrees are stored as sorted leaves, each with the length of its longest common prefix (LCP) with
the previous leaf. Internal nodes at the maximum depth correspond to duplicate sequences.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsky.llm.tasks import ColumnBatch, map_batches, iter_slices
from civicsky.llm.words import (
    flatten_list_array,
    offsets_to_segment_ids,
    mix64,
    window_starts,
)
from civicsky.scratch import materialize
from civicsky.session import get_shuffle_partitions

# Target group size, equal to 24 MB at depth 20.
SUFFIXES_PER_GROUP = 250_000

# Maximum number of suffixes collected to the driver to find the hot prefixes, which are then broadcast.
MAX_SAMPLED_SUFFIXES = 1_000_000

# Groups are processed in this many waves, so only a fraction of the suffixes is shuffled at a time.
NUM_WAVES = 4

_SUBTREES_PER_GROUP = 4
_SAMPLES_PER_SUBTREE = 16
_ORIGIN_FIELDS = [("doc_id", np.int64), ("variant", np.int32), ("position", np.int32)]
_ORIGIN_SCHEMA = "doc_id long, variant int, position int"


@dataclass(frozen=True)
class PrefixPartitioner:
    """Partitions suffixes into `n_groups` groups, keeping identical suffixes together.

    `split` holds the sorted hashes of the hot prefixes to extend. If the sample is too coarse to produce
    small enough subtrees, each subtree is salted across `spread` groups using a hash of the full suffix.
    """

    split: np.ndarray
    n_groups: int
    spread: int = 1

    def groups(self, symbols: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
        prefixes = np.zeros(len(starts), np.uint64)
        active = np.arange(len(starts))
        for offset in range(depth):
            prefixes[active] = extended = _extend_prefix_hashes(
                prefixes[active], symbols[starts[active] + offset]
            )
            active = active[self._is_split(extended)]
        if self.spread > 1:
            suffix_hashes = reduce(
                _extend_prefix_hashes,
                (symbols[starts + offset] for offset in range(depth)),
                prefixes,
            )
            prefixes = _extend_prefix_hashes(prefixes, suffix_hashes % self.spread)
        return (prefixes % self.n_groups).astype(np.int32)

    def _is_split(self, prefixes: np.ndarray) -> np.ndarray:
        if not len(self.split):
            return np.zeros(len(prefixes), bool)
        return (
            self.split.take(np.searchsorted(self.split, prefixes), mode="clip")
            == prefixes
        )


def find_duplicate_occurrences(passages: DataFrame, depth: int) -> DataFrame:
    """Return the doc_id, variant and position of every window of `depth` symbols that also occurs earlier.

    `passages` is a materialized DataFrame of doc_id, variant, position and `symbols` (the 32-bit integers
    starting at that position). Occurrences are ordered by (doc_id, variant, position).
    """
    partitioner_bc = passages.sparkSession.sparkContext.broadcast(
        build_partitioner(passages, depth)
    )

    def find_group_duplicates(group: pa.Table) -> pa.Table:
        suffixes = np.frombuffer(
            b"".join(group["suffixes"].to_pylist()), _suffix_dtype(depth)
        )
        known_duplicates = np.frombuffer(
            b"".join(group["repeats"].to_pylist()), _ORIGIN_FIELDS
        )
        duplicates = np.concatenate(
            [
                _split_first_and_duplicates(suffixes["origin"], suffixes["label"])[1],
                known_duplicates,
            ]
        )
        return pa.table({name: duplicates[name] for name, _ in _ORIGIN_FIELDS})

    def run_wave(wave: int) -> DataFrame:
        packed_suffixes = map_batches(
            passages,
            lambda batches: _partition_suffixes(
                batches, partitioner_bc.value, depth, wave
            ),
            "group int, suffixes binary, repeats binary",
        )
        return materialize(
            packed_suffixes.groupBy("group").applyInArrow(
                find_group_duplicates, _ORIGIN_SCHEMA
            )
        )

    return reduce(DataFrame.union, map(run_wave, range(NUM_WAVES)))


def build_partitioner(passages: DataFrame, depth: int) -> PrefixPartitioner:
    """Build a partitioner from the hot prefixes in a suffix sample. Sampling affects load balancing, not results."""
    n_suffixes = passages.agg(F.sum(F.size("symbols") - depth + 1)).first()[0] or 0
    n_groups = max(
        math.ceil(n_suffixes / SUFFIXES_PER_GROUP),
        NUM_WAVES * get_shuffle_partitions(passages.sparkSession),
    )
    n_subtrees = n_groups * _SUBTREES_PER_GROUP
    n_salts = math.ceil(n_subtrees * _SAMPLES_PER_SUBTREE / MAX_SAMPLED_SUFFIXES)
    stride = max(
        math.ceil(n_suffixes * n_salts / (n_subtrees * _SAMPLES_PER_SUBTREE)), 1
    )

    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for symbols, starts, origins in _iter_suffix_slices(batches, depth):
            starts = starts[
                _extend_prefix_hashes(mix64(origins["doc_id"]), origins["position"])
                % stride
                == 0
            ]
            yield {"label": list(sliding_window_view(symbols, depth)[starts])}

    sampled = (
        map_batches(passages, sample_suffixes, "label array<int>")
        .limit(MAX_SAMPLED_SUFFIXES)
        .toArrow()
    )
    labels = sampled["label"].combine_chunks().flatten().to_numpy().reshape(-1, depth)
    return PrefixPartitioner(_find_hot_prefixes(labels), n_groups, n_salts)


def _find_hot_prefixes(labels: np.ndarray) -> np.ndarray:
    """Return the sorted hashes of prefixes that exceed the per-subtree sample limit, extending them word by word."""
    active = np.arange(len(labels))
    prefixes = np.zeros(len(labels), np.uint64)
    hot_prefixes = []
    for symbols in labels.T:
        prefixes = _extend_prefix_hashes(prefixes, symbols[active])
        unique_prefixes, inverse, counts = np.unique(
            prefixes, return_inverse=True, return_counts=True
        )
        is_hot = counts > _SAMPLES_PER_SUBTREE
        hot_prefixes.append(unique_prefixes[is_hot])
        active = active[is_hot[inverse]]
        prefixes = prefixes[is_hot[inverse]]
    return np.sort(np.concatenate(hot_prefixes))


def build_subtrees(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf indices, stably sorted into tree order, and each leaf's LCP length with the previous one."""
    depth = labels.shape[1]
    labels = np.ascontiguousarray(labels)
    leaves = np.argsort(
        labels.view(f"V{depth * labels.itemsize}").ravel(), kind="stable"
    )
    sorted_labels = labels.take(leaves, axis=0)
    mismatches = sorted_labels[1:] != sorted_labels[:-1]
    lcp_lengths = np.zeros(len(leaves), np.int64)
    lcp_lengths[1:] = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    return leaves, lcp_lengths


def _split_first_and_duplicates(
    origins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct suffix's first occurrence, and the origins of all later occurrences."""
    origin_order = np.lexsort([origins[name] for name, _ in reversed(_ORIGIN_FIELDS)])
    tree_order, lcp_lengths = build_subtrees(labels.take(origin_order, axis=0))
    leaves = origin_order[tree_order]
    is_first = lcp_lengths < labels.shape[1]
    first_indices = leaves[is_first]
    is_duplicate = origins.take(leaves) != origins.take(
        first_indices[np.cumsum(is_first) - 1]
    )
    return first_indices, origins.take(leaves[is_duplicate])


def _partition_suffixes(
    batches: Iterator[pa.RecordBatch],
    partitioner: PrefixPartitioner,
    depth: int,
    wave: int,
) -> Iterator[ColumnBatch]:
    """Emit the suffixes for one wave, packed into one row per slice and group.

    Suffixes are deduplicated within each slice before the shuffle and only the first occurrence is sent to its
    group, so even a passage that makes up a third of the corpus causes no skew. The origins of the duplicates
    are distributed evenly across the output rows.
    """
    for symbols, starts, origins in _iter_suffix_slices(batches, depth):
        group_ids = partitioner.groups(symbols, starts, depth)
        wave_indices = np.flatnonzero(group_ids % NUM_WAVES == wave)
        if not len(wave_indices):
            continue
        origins = origins.take(wave_indices)
        labels = sliding_window_view(symbols, depth)[starts[wave_indices]]
        first_indices, duplicate_origins = _split_first_and_duplicates(origins, labels)

        first_indices = first_indices[
            np.argsort(group_ids[wave_indices[first_indices]])
        ]
        unique_group_ids, group_starts = np.unique(
            group_ids[wave_indices[first_indices]], return_index=True
        )
        suffixes = np.empty(len(first_indices), _suffix_dtype(depth))
        suffixes["origin"], suffixes["label"] = origins.take(
            first_indices
        ), labels.take(first_indices, axis=0)
        yield {
            "group": unique_group_ids,
            "suffixes": [
                chunk.tobytes() for chunk in np.split(suffixes, group_starts[1:])
            ],
            "repeats": [
                chunk.tobytes()
                for chunk in np.array_split(duplicate_origins, len(unique_group_ids))
            ],
        }


def _iter_suffix_slices(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the flattened symbols, suffix start offsets and suffix origins for each slice of passages."""
    for batch in batches:
        for row_slice in iter_slices(
            batch["symbols"].value_lengths().to_numpy(), 2 * SUFFIXES_PER_GROUP
        ):
            symbols, offsets = flatten_list_array(batch["symbols"][row_slice])
            starts = window_starts(offsets, depth)
            passage_indices = offsets_to_segment_ids(offsets)[starts]
            origins = np.empty(len(starts), _ORIGIN_FIELDS)
            for name, _ in _ORIGIN_FIELDS:
                origins[name] = batch[name][row_slice].to_numpy()[passage_indices]
            origins["position"] += starts - offsets[passage_indices]
            yield symbols, starts, origins


def _suffix_dtype(depth: int) -> np.dtype:
    return np.dtype([("origin", _ORIGIN_FIELDS), ("label", np.int32, (depth,))])


def _extend_prefix_hashes(prefixes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return mix64(prefixes ^ symbols.astype(np.uint32))
