"""Word, line, symbol and repetition counts for each text in a batch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicsky.llm.tasks import ColumnBatch
from civicsky.llm.words import (
    Words,
    range_coverage_mask,
    offsets_to_segment_ids,
    mix64,
    totals,
    window_hashes,
    window_starts,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WORDS = 8

MEASURES_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_letterless_words long, n_capital_words long, n_echo_words long"
)


def measure_texts(texts: pa.Array) -> ColumnBatch:
    """Compute the `MEASURES_SCHEMA` columns. Word-level metrics are evaluated once per distinct word."""
    words = Words.of(texts)

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return totals(
            word_values.to_numpy(zero_copy_only=False)[words.ids], words.offsets
        )

    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
        "n_capital_words": sum_per_text(pc.utf8_is_upper(words.vocabulary)),
        "n_echo_words": _count_adjacent_duplicates(words),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pa.table(
        {"text": line_lists.value_parent_indices(), "line": line_lists.flatten()}
    )
    lines = lines.filter(pc.not_equal(pc.ascii_trim_whitespace(lines["line"]), ""))
    text_ids = lines["text"].to_numpy()
    line_ids = lines["line"].combine_chunks().dictionary_encode().indices.to_numpy()
    distinct_line_text_ids = np.unique(text_ids << 32 | line_ids) >> 32
    return np.bincount(text_ids, minlength=len(texts)), np.bincount(
        distinct_line_text_ids, minlength=len(texts)
    )


def _count_adjacent_duplicates(words: Words) -> np.ndarray:
    """Count the words in each text that are immediately followed by the same word."""
    starts = window_starts(words.offsets, 2)
    duplicate_starts = starts[words.ids[starts] == words.ids[starts + 1]]
    return np.diff(np.searchsorted(duplicate_starts, words.offsets))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by n-grams that repeat within each text, matching n-grams by 64-bit hash."""
    starts = window_starts(words.offsets, REPEAT_WORDS)
    ngram_hashes = window_hashes(
        mix64(offsets_to_segment_ids(words.offsets) << 32 | words.ids), REPEAT_WORDS
    )[starts]
    sort_order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[sort_order]) == 0)
    duplicate_starts = starts[
        sort_order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return totals(
        range_coverage_mask(
            duplicate_starts, duplicate_starts + REPEAT_WORDS, len(words.ids)
        ),
        words.offsets,
    )
