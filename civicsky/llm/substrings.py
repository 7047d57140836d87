"""Substring deduplication using prefix-partitioned suffix trees, keeping each passage's first occurrence.

Most suffixes are leaves close to the root, and sending them all to their subtrees would shuffle many times
the corpus size. To prune them, each window is first assigned an anchor (a minimizer): its half-length n-gram
with the smallest hash. Identical windows have identical anchors, so a window with a unique anchor cannot be
a duplicate. All other suffixes are inserted into the trees, which determine the actual duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsky.llm.suffix_trees import find_duplicate_occurrences
from civicsky.llm.tasks import ColumnBatch, map_batches, text_or_empty, iter_text_slices
from civicsky.llm.words import (
    Words,
    to_list_array,
    range_coverage_mask,
    flatten_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    totals,
    window_hashes,
    window_starts,
    word_byte_positions,
)
from civicsky.scratch import ScratchScope, materialize
from civicsky.session import overridden

_DOCUMENT_KEY = ["doc_id", "variant"]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: int, end: int>>, text string"


def deduplicate_substrings(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word covered by a window of `min_words` words that also occurs earlier in the input.

    Occurrences are ordered by doc_id, then by start position. Returns one row per input row with doc_id,
    n_words, n_removed, `spans` (maximal duplicate word ranges, end exclusive) and the `text` with those spans
    removed and other whitespace preserved. Words are compared individually by 32-bit fingerprint.

    Rows with a null doc_id pass through unchanged and do not affect other rows. Identical rows count as one
    document and get the same result; different texts with the same doc_id are ordered by text hash.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("variant"), text_or_empty()
    )
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    with ScratchScope() as scope, overridden(
        docs.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"
    ):
        passages = map_batches(
            texts_with_id.join(
                materialize(_find_unique_windows(texts_with_id, min_words)),
                _DOCUMENT_KEY,
                "left",
            ),
            partial(_extract_candidate_passages, width=min_words),
            "doc_id long, variant int, position int, symbols array<int>",
        )
        duplicates = find_duplicate_occurrences(materialize(passages), min_words)
        duplicates = scope.keep(
            duplicates.groupBy(*_DOCUMENT_KEY).agg(
                F.array_sort(F.collect_list("position")).alias("starts")
            )
        )
    return map_batches(
        texts.join(duplicates, _DOCUMENT_KEY, "left"),
        partial(_remove_duplicate_spans, width=min_words),
        _RESULT_SCHEMA,
    )


def _find_unique_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's window ranges with a globally unique anchor, as `firsts` and `ends` arrays."""
    anchors = map_batches(
        texts,
        partial(_extract_anchors, width=width),
        "anchor long, doc_id long, variant int, first int, end int",
    )
    return (
        anchors.groupBy("anchor")
        .agg(
            F.count("*").alias("count"),
            *(F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "first", "end")),
        )
        .filter(F.col("count") == 1)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            *(
                F.array_sort(F.collect_list(name)).alias(f"{name}s")
                for name in ("first", "end")
            )
        )
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[ColumnBatch]:
    """Emit one row per range of consecutive windows that share the same rightmost anchor occurrence.

    That occurrence has a different offset in each window, so no two windows in a range are identical.
    """
    anchor_width = (width + 1) // 2
    for batch in iter_text_slices(batches):
        words = Words.of(batch["text"])
        starts = window_starts(words.offsets, width)
        if not len(starts):
            continue
        ngram_hashes = window_hashes(words.hashes(), anchor_width)
        anchors = sliding_window_view(ngram_hashes, len(words.ids) - width + 1).min(
            axis=0
        )[starts]
        row_indices = offsets_to_segment_ids(words.offsets)[starts]
        anchor_at_end = anchors == ngram_hashes[starts + width - anchor_width]
        range_starts = np.flatnonzero(
            anchor_at_end
            | np.r_[
                True,
                (anchors[1:] != anchors[:-1]) | (row_indices[1:] != row_indices[:-1]),
            ]
        )
        range_rows = row_indices[range_starts]
        first_positions = starts[range_starts] - words.offsets[range_rows]
        yield {
            "anchor": anchors[range_starts].view(np.int64),
            **{name: batch[name].take(range_rows) for name in _DOCUMENT_KEY},
            "first": first_positions,
            "end": first_positions + np.diff(range_starts, append=len(starts)),
        }


def _extract_candidate_passages(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[ColumnBatch]:
    """Emit runs of consecutive windows that may be duplicates, with their word hashes as `symbols`."""
    for batch in iter_text_slices(batches):
        batch = batch.filter(_has_candidate_windows(batch, width))
        words = Words.of(batch["text"])
        (unique_starts, range_offsets), (unique_ends, _) = flatten_list_array(
            batch["firsts"]
        ), flatten_list_array(batch["ends"])
        doc_offsets = words.offsets[offsets_to_segment_ids(range_offsets)]
        starts = window_starts(words.offsets, width)
        starts = starts[
            ~range_coverage_mask(
                unique_starts + doc_offsets, unique_ends + doc_offsets, len(words.ids)
            )[starts]
        ]
        if not len(starts):
            continue
        row_indices = offsets_to_segment_ids(words.offsets)[starts]
        run_starts = np.flatnonzero(
            np.r_[True, (np.diff(starts) > 1) | (np.diff(row_indices) > 0)]
        )
        lengths = np.diff(run_starts, append=len(starts)) + width - 1
        passage_offsets = lengths_to_offsets(lengths)
        word_indices = np.arange(passage_offsets[-1]) + np.repeat(
            starts[run_starts] - passage_offsets[:-1], lengths
        )
        yield {
            **{
                name: batch[name].take(row_indices[run_starts])
                for name in _DOCUMENT_KEY
            },
            "position": starts[run_starts] - words.offsets[row_indices[run_starts]],
            "symbols": to_list_array(
                words.hashes()[word_indices].astype(np.int32), passage_offsets
            ),
        }


def _has_candidate_windows(batch: pa.RecordBatch, width: int) -> np.ndarray:
    n_unique = totals(*flatten_list_array(batch["ends"])) - totals(
        *flatten_list_array(batch["firsts"])
    )
    return np.diff(word_byte_positions(batch["text"])[1]) - width + 1 > n_unique


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[ColumnBatch]:
    for batch in iter_text_slices(batches):
        starts, offsets = flatten_list_array(batch["starts"])
        byte_positions, word_offsets = word_byte_positions(batch["text"])
        texts = batch["text"].cast(pa.binary()).to_pylist()
        spans = [[] for _ in texts]
        for row in np.flatnonzero(np.diff(offsets)):
            spans[row] = _merge_duplicate_windows(
                starts[offsets[row] : offsets[row + 1]], width
            )
            texts[row] = _remove_word_spans(
                texts[row],
                byte_positions[word_offsets[row] : word_offsets[row + 1]],
                spans[row],
            )
        yield {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(word_offsets),
            "n_removed": [
                sum(end - start for start, end in row_spans) for row_spans in spans
            ],
            "spans": spans,
            "text": texts,
        }


def _merge_duplicate_windows(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into spans. `starts` must be sorted in ascending order."""
    has_gap = np.diff(starts) > width
    return list(
        zip(
            starts[np.r_[True, has_gap]].tolist(),
            (starts[np.r_[has_gap, True]] + width).tolist(),
        )
    )


def _remove_word_spans(
    text: bytes, byte_positions: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove the given word ranges and their trailing whitespace. `byte_positions` holds each word's start."""
    boundaries = [0, *np.append(byte_positions, len(text))[np.ravel(spans)], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
