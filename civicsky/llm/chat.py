"""Format conversations as training windows that fit a token budget.

Prefix sums of per-turn token counts determine how many whole turns fit in a window. Each subsequent window
starts with the conversation's system turn and recent history, and its loss mask covers only new assistant
responses. Long conversations are split into sections by turn number so that tasks can format them in parallel.
"""

import hashlib
from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, islice, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsky.llm.chat_template import (
    ASSISTANT,
    ROLE_MARKERS,
    SYSTEM,
    parse_turns,
    render_turn,
    unescape,
)
from civicsky.llm.encoding import Encoder
from civicsky.llm.tasks import ColumnBatch, map_batches, text_or_empty, iter_text_slices

SECTION_TURNS = 256

_UNNUMBERED_SECTION = 2**62
_ROWS_PER_BATCH = 256
_WINDOWS_SCHEMA = (
    "conv_id long, section long, window long, text string, n_tokens long, context_chars long, "
    "loss_spans array<struct<start: int, end: int>>, over_budget boolean, n_sections long, ends_section boolean"
)
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long"
_PARTS_SCHEMA = (
    "conv_id long, section long, window long, n_turns long, n_chars long, text string, targets string, "
    f"digest struct<{_DIGEST_SCHEMA}>"
)


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limits: `max_tokens` in total, with history capped at `history_turns` and `history_tokens`."""

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512


class _Turn(NamedTuple):
    conv_id: int | None
    section: int
    role: str
    text: str
    borrowed: bool
    n_sections: int | None  # set only on section header rows
    n_tokens: int


def format_conversations(
    conversations: DataFrame, encoder: Encoder, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Split `conversations` (conv_id, turn, role, text) into windows, ordered by `section` and `window`.

    Each window has `text` and `n_tokens`. The first `context_chars` code points repeat earlier turns, and
    `loss_spans` are the code point ranges of the new assistant responses. Turns are never truncated: one that
    does not fit alongside the system turn gets a window flagged `over_budget`. `n_sections` and `ends_section`
    let consumers detect when they have read all of a conversation's windows.

    Turns are sorted by turn number (nulls last), then by role and formatted text. Duplicate rows are kept,
    a null role or text is treated as empty, and rows with a null conv_id form one conversation.
    """
    broadcast_encoder = conversations.sparkSession.sparkContext.broadcast(encoder)
    role = F.coalesce("role", F.lit(""))
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        F.coalesce(
            F.floor(F.col("turn") / SECTION_TURNS), F.lit(_UNNUMBERED_SECTION)
        ).alias("section"),
        "turn",
        role.alias("role"),
        render_turn(role, text_or_empty()).alias("text"),
    )
    sorted_turns = (
        turns.withColumn("borrowed", F.lit(False))
        .unionByName(
            _get_context_turns(turns, budget).withColumn("borrowed", F.lit(True))
        )
        .unionByName(_build_section_headers(turns), allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id",
            "section",
            *map(F.asc_nulls_last, ("n_sections", "turn")),
            "role",
            "text",
        )
    )

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, section), section_turns in groupby(
            _count_turn_tokens(batches, broadcast_encoder.value),
            attrgetter("conv_id", "section"),
        ):
            first_row = next(section_turns)
            section_fields = {
                "conv_id": conv_id,
                "section": section,
                "n_sections": first_row.n_sections or 1,
            }
            windows = _split_into_windows(
                (
                    section_turns
                    if first_row.n_sections
                    else chain([first_row], section_turns)
                ),
                budget,
            )
            for index, (window, next_window) in enumerate(
                pairwise(chain(windows, [None]))
            ):
                yield {
                    **section_fields,
                    "window": index,
                    "ends_section": next_window is None,
                    **_build_window(*window, budget),
                }

    return map_batches(
        sorted_turns,
        lambda batches: _to_column_batches(generate_windows(batches)),
        _WINDOWS_SCHEMA,
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text, adding its new `turns` (role, text) and the `targets` covered by its loss mask."""
    return windows.withColumns(
        {
            "turns": parse_turns(
                F.substr("text", F.col("context_chars").cast("int") + 1)
            ),
            "targets": F.transform(
                "loss_spans",
                lambda span: unescape(
                    F.substr("text", span["start"] + 1, span["end"] - span["start"])
                ),
            ),
        }
    )


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Compute each conversation's checksums and counts from its windows, to verify nothing was lost or duplicated.

    `turns_sha256` hashes each turn as role, newline, text, newline; `loss_sha256` and `loss_chars` cover the
    targets. A conversation whose windows are co-located is aggregated map-side, so its text is not shuffled.
    Any other conversation is streamed through a single task, window by window, because hashing is sequential.
    """
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    window_contents = parse_windows(windows).select(
        "conv_id",
        "section",
        "window",
        ((F.col("n_sections") == 1) & F.col("ends_section")).alias("ends_only_section"),
        F.size("turns").alias("n_turns"),
        F.length("text").alias("n_chars"),
        F.array_join(serialized_turns, "").alias("text"),
        F.array_join("targets", "").alias("targets"),
    )
    partial_results = map_batches(
        window_contents, _digest_complete_conversations, _PARTS_SCHEMA
    )
    sorted_results = partial_results.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "window"
    )

    def generate_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        rows = (row for batch in iter_text_slices(batches) for row in batch.to_pylist())
        return _to_column_batches(
            {"conv_id": conv_id, **_compute_digest(conv_rows)}
            for conv_id, conv_rows in groupby(rows, itemgetter("conv_id"))
        )

    return map_batches(
        sorted_results, generate_digests, f"conv_id long, {_DIGEST_SCHEMA}"
    )


def _build_section_headers(turns: DataFrame) -> DataFrame:
    """Build a header row, carrying `n_sections` but no turn, for each section of a multi-section conversation."""
    sections = turns.select("conv_id", "section").distinct()
    section_counts = sections.groupBy(F.col("conv_id").alias("owner")).agg(
        F.count("*").alias("n_sections")
    )
    headers = sections.join(
        section_counts.filter(F.col("n_sections") > 1),
        F.col("conv_id").eqNullSafe(F.col("owner")),
    )
    return headers.select("conv_id", "section", "n_sections", F.lit("").alias("text"))


def _get_context_turns(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Return each section's context from earlier ones: the first system turn and the turns numbered just before it."""
    is_system = F.col("role") == SYSTEM
    is_section_tail = (
        F.pmod("turn", F.lit(SECTION_TURNS)) >= SECTION_TURNS - budget.history_turns
    )
    history = turns.filter(is_section_tail & ~is_system).withColumn(
        "section", F.col("section") + 1
    )
    first_system_turns = (
        turns.filter(is_system)
        .groupBy(F.col("conv_id").alias("owner"))
        .agg(F.min(F.struct("section", "turn", "role", "text")).alias("system"))
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("owner")) & (
        F.col("section") > F.col("system.section")
    )
    system_context = (
        turns.select("conv_id", "section")
        .distinct()
        .join(first_system_turns, join_condition)
    )
    return history.unionByName(
        system_context.select(
            "conv_id", "section", "system.turn", "system.role", "system.text"
        )
    )


def _count_turn_tokens(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[_Turn]:
    for batch in iter_text_slices(batches):
        _, offsets = encoder.encode(batch["text"])
        yield from map(
            _Turn,
            *(batch[name].to_pylist() for name in _Turn._fields[:-1]),
            np.diff(offsets).tolist(),
        )


def _split_into_windows(
    turns: Iterator[_Turn], budget: TokenBudget
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield (context turns, new turns) for each window of a section. Turns flagged `borrowed` are context only."""
    system = []
    history = deque(maxlen=budget.history_turns)
    while chunk := list(islice(turns, 2 * SECTION_TURNS)):
        token_offsets = list(accumulate((turn.n_tokens for turn in chunk), initial=0))
        start = 0
        while start < len(chunk):
            end = start + 1
            if not chunk[start].borrowed:
                remaining_tokens = (
                    budget.max_tokens - _sum_tokens(system) - chunk[start].n_tokens
                )
                context = system + _truncate_history(
                    list(history), min(remaining_tokens, budget.history_tokens)
                )
                end = max(
                    bisect_right(
                        token_offsets,
                        token_offsets[start] + budget.max_tokens - _sum_tokens(context),
                    )
                    - 1,
                    end,
                )
                yield context, chunk[start:end]
            for turn in chunk[start:end]:
                (system if turn.role == SYSTEM and not system else history).append(turn)
            start = end


def _truncate_history(turns: list[_Turn], max_tokens: int) -> list[_Turn]:
    n_to_keep = bisect_right(
        list(accumulate(turn.n_tokens for turn in reversed(turns))), max_tokens
    )
    return turns[len(turns) - n_to_keep :]


def _sum_tokens(turns: list[_Turn]) -> int:
    return sum(turn.n_tokens for turn in turns)


def _build_window(
    context: list[_Turn], new_turns: list[_Turn], budget: TokenBudget
) -> dict:
    start_marker, end_marker = ROLE_MARKERS[ASSISTANT]
    context_chars = sum(len(turn.text) for turn in context)
    n_tokens = _sum_tokens(context + new_turns)
    turn_offsets = accumulate(
        (len(turn.text) for turn in new_turns), initial=context_chars
    )
    return {
        "text": "".join(turn.text for turn in context + new_turns),
        "n_tokens": n_tokens,
        "context_chars": context_chars,
        "loss_spans": [
            (offset + len(start_marker), offset + turn.text.rindex(end_marker))
            for offset, turn in zip(turn_offsets, new_turns)
            if turn.role == ASSISTANT
        ],
        "over_budget": n_tokens > budget.max_tokens,
    }


def _digest_complete_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    """Pre-aggregate a conversation into one `digest` row if a batch slice contains all of its windows in order."""
    for batch in iter_text_slices(batches):
        output_rows = []
        for _, conv_rows in groupby(batch.to_pylist(), itemgetter("conv_id")):
            conv_rows = list(conv_rows)
            if conv_rows[-1]["ends_only_section"] and [
                row["window"] for row in conv_rows
            ] == list(range(len(conv_rows))):
                conv_rows = [
                    {
                        **conv_rows[0],
                        "text": "",
                        "targets": "",
                        "digest": _compute_digest(conv_rows),
                    }
                ]
            output_rows += conv_rows
        yield {
            name: [row.get(name) for row in output_rows]
            for name in (*batch.schema.names, "digest")
        }


def _compute_digest(windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    targets_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        if window.get("digest"):
            return window["digest"]
        turns_hash.update(window["text"].encode())
        targets_hash.update(window["targets"].encode())
        totals["n_turns"] += window["n_turns"]
        totals["loss_chars"] += len(window["targets"])
        totals["formatted_chars"] += window["n_chars"]
        totals["n_windows"] += 1
    return {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": targets_hash.hexdigest(),
        **totals,
    }


def _to_column_batches(rows: Iterator[dict]) -> Iterator[ColumnBatch]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield {name: [row[name] for row in batch] for name in batch[0]}
