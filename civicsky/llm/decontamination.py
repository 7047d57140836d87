"""Detect benchmark contamination with a prefix-filtered set similarity join, using only DataFrame functions.

Each passage is represented as a set of word shingles. A window missing at most `m` of them must contain one
of any `m + 1`, so only the `m + 1` rarest in the corpus are joined to the documents. Each match locates a
passage-sized candidate window. Candidates within the document's bounds are then verified word by word.
The corpus is scanned but never shuffled.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicsky.operators.skew import materialize_lookup, find_hot_keys, join_salted
from civicsky.scratch import ScratchScope, materialize, materialize_with_count

# Every non-alphanumeric ASCII character is a word separator. Java matches an explicit list faster than ranges.
SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Target rows per broadcast, each only a few numbers wide. Larger benchmarks are joined in multiple blocks.
BLOCK_ROWS = 4_000_000


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item. The defaults require an exact word-for-word match.

    Every run of `passage_words` consecutive words in an item is a passage; a shorter item is one passage.
    A window of the same length matches if it contains at least `percent` of the passage's shingles, each
    within `drift` words of its original position, which allows for inserted or deleted words.
    """

    passage_words: int = 10
    shingle_words: int = 3
    percent: int = 100
    drift: int = 0

    def __post_init__(self):
        if (
            min(self.passage_words, self.shingle_words, self.percent) < 1
            or self.percent > 100
            or self.drift < 0
        ):
            raise ValueError(f"impossible {self}")


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Measure how much each row of `docs` overlaps with `benchmark` (item_id, text), ignoring ASCII case.

    Returns doc_id, n_words, n_hit (words inside a matching window), `spans` (those words as disjoint
    ranges, end exclusive) and the sorted `item_ids`. Texts without words match nothing, and duplicate
    items count once. An item with a null id counts toward n_hit but is not listed. Each row is evaluated
    on its own text, even if its doc_id is null or duplicated.
    """
    with ScratchScope() as scope:
        passages = materialize(_extract_passages(benchmark, config))
        hits = materialize(_find_passage_matches(docs, passages, config))
        matched_items = (
            _join_passages(
                hits.select("document", "passage_id").distinct(),
                passages.select("passage_id", "item_id"),
            )
            .groupBy("document")
            .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        )
        contamination = scope.keep(
            _merge_hit_spans(hits).join(matched_items, "document")
        )
    doc_sizes = docs.select(
        "doc_id",
        _document_key(docs),
        F.array_size(_split_words(F.col("text"))).cast("long").alias("n_words"),
    )
    return doc_sizes.join(contamination, "document", "left").select(
        "doc_id",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_words", "n_hit")),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `docs` for which `measure_contamination` finds no match."""
    with ScratchScope() as scope:
        hits = scope.keep(
            _find_passage_matches(
                docs, materialize(_extract_passages(benchmark, config)), config
            )
        )
    contaminated = materialize_lookup(hits.select("document").distinct())
    return docs.join(
        contaminated, _document_key(docs) == contaminated["document"], "left_anti"
    )


def _document_key(docs: DataFrame) -> Column:
    """Build a non-null join key that distinguishes different texts with the same doc_id."""
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash")).alias(
        "document"
    )


def _normalized_words() -> Column:
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return _split_words(lowercased).alias("words")


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, SEPARATOR_PATTERN), "")


def _extract_passages(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per item and distinct passage: item_id, passage_id, words and shingle `width`."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - config.passage_words + 1, F.lit(1))
    )
    passages = F.transform(
        starts, lambda start: F.slice("words", start, config.passage_words)
    )
    return (
        benchmark.select("item_id", _normalized_words())
        .select("item_id", F.explode(passages).alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
        .withColumn("passage_id", F.xxhash64("words"))
        .withColumn("width", F.least(F.size("words"), F.lit(config.shingle_words)))
    )


def _find_passage_matches(
    docs: DataFrame, passages: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return every window that matches a passage (document, passage_id, start, end), possibly with duplicates."""
    widths = [row.width for row in passages.select("width").distinct().collect()] or [
        config.shingle_words
    ]
    passages = passages.drop("item_id").distinct()
    corpus = _corpus_shingles(docs, widths)
    shingles = passages.select(
        "passage_id",
        "width",
        F.size("words").alias("length"),
        F.posexplode(_shingles("words")).alias("at", "shingle"),
    ).withColumn("shingle", F.xxhash64("shingle"))

    frequencies = _join_in_blocks(
        corpus,
        shingles.select("shingle").distinct(),
        lambda matches: matches.groupBy("shingle").count(),
    )
    candidates = _join_in_blocks(
        corpus,
        _select_prefix_shingles(shingles, frequencies, config),
        _filter_windows_by_bounds,
    )
    return (
        _join_passages(candidates, passages)
        .filter(_window_contains_passage(config))
        .select(
            "document",
            "passage_id",
            "start",
            (F.col("start") + F.size("words")).alias("end"),
        )
    )


def _join_passages(matches: DataFrame, passages: DataFrame) -> DataFrame:
    """Join on passage_id, salting hot keys to avoid skew from passages that occur in many documents."""
    return join_salted(
        matches,
        passages,
        "passage_id",
        find_hot_keys(matches, "passage_id"),
        salt_by="document",
    )


def _shingles(words_col: str) -> Column:
    starts = F.sequence(F.lit(1), F.size(words_col) - F.col("width") + 1)
    return F.transform(starts, lambda start: F.slice(words_col, start, F.col("width")))


def _corpus_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per word position and shingle width. Within a stage, rows share their document's `words`.

    The outer generators stop the optimizer from splitting each text again just to check whether it is empty.
    """
    hashes = [
        F.xxhash64(
            *(F.get("words", F.col("position") + offset) for offset in range(width))
        )
        for width in widths
    ]
    return (
        docs.select(_document_key(docs), _normalized_words())
        .select(
            "document", "words", F.posexplode_outer("words").alias("position", "word")
        )
        .select(
            "document",
            "words",
            "position",
            F.explode_outer(F.array(*hashes)).alias("shingle"),
        )
    )


def _join_in_blocks(
    corpus: DataFrame, probes: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Broadcast-join `probes` to the corpus in bounded blocks, then transform, materialize and union the results."""
    probes, n_probes = materialize_with_count(probes)
    n_blocks = max(math.ceil(n_probes / BLOCK_ROWS), 1)
    block_id = F.pmod(F.xxhash64(*probes.columns), F.lit(n_blocks))
    joined_blocks = (
        corpus.join(F.broadcast(probes.filter(block_id == i)), "shingle")
        for i in range(n_blocks)
    )
    return reduce(
        DataFrame.union, (materialize(transform(matches)) for matches in joined_blocks)
    )


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select each passage's `max_missing + 1` rarest shingles, with one row per allowed offset in the window."""
    max_offset = F.col("length") - F.col("width")
    max_missing = F.floor((max_offset + 1) * (100 - config.percent) / 100)
    rarity_window = Window.partitionBy("passage_id").orderBy(
        F.col("count").asc_nulls_first(), "at"
    )
    offsets = F.sequence(
        F.greatest(F.col("at") - config.drift, F.lit(0)),
        F.least(F.col("at") + config.drift, max_offset),
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumn("rank", F.row_number().over(rarity_window))
        .filter((F.col("rank") <= max_missing + 1) & F.col("count").isNotNull())
        .select("shingle", "passage_id", "length", F.explode(offsets).alias("at"))
    )


def _filter_windows_by_bounds(matches: DataFrame) -> DataFrame:
    """Apply the length and positional filters: keep windows with enough words before and after the matched shingle."""
    start = F.col("position") - F.col("at")
    return matches.filter(
        (start >= 0) & (start + F.col("length") <= F.size("words"))
    ).select(
        "document",
        "passage_id",
        start.alias("start"),
        F.slice("words", start + 1, F.col("length")).alias("window"),
    )


def _window_contains_passage(config: MatchConfig) -> Column:
    def is_in_window(shingle: Column, offset: Column) -> Column:
        min_offset = F.greatest(offset - config.drift, F.lit(0))
        starts = F.sequence(min_offset + 1, offset + config.drift + 1)
        return F.exists(
            starts, lambda start: F.slice("window", start, F.col("width")) == shingle
        )

    n_matched = F.size(F.filter(_shingles("words"), is_in_window))
    return 100 * n_matched >= config.percent * (F.size("words") - F.col("width") + 1)


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into `spans` and count the words they cover."""
    doc_window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hits.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(doc_window))
        .groupBy("document", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("document")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )
