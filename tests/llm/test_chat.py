"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicsky.llm import chat, chat_template, queries
from civicsky.llm.encoding import resolve_tokenizer_path
from civicsky.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, with_conflicting_columns

BUDGET = chat.TokenBudget(max_tokens=90, history_turns=2, history_tokens=40)


def make_conversations(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def build_chat_windows(spark, rows):
    turns = with_conflicting_columns(make_conversations(spark, rows))
    return chat.format_conversations(turns, queries.standard_encoder(), BUDGET)


def generate_adversarial_texts(count):
    rng = random.Random(0)
    fragments = [
        *chat_template.CONTROL_STRINGS,
        *"[<\\/]>$\n 😀",
        "INST]",
        "s>",
        "[\\INST]",
        "<\\\\/s>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(count)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escape_round_trips_and_leaves_no_control_strings(spark):
    escaped = chat_template.escape(F.col("value"))
    texts = spark.createDataFrame(
        [*generate_adversarial_texts(2000), "a[1] < b\\n"], "string"
    )
    rows = texts.select("value", escaped, chat_template.unescape(escaped)).collect()
    for text, escaped_text, unescaped_text in rows:
        assert unescaped_text == text and not any(
            control in escaped_text for control in chat_template.CONTROL_STRINGS
        )
    assert rows[-1][1] == "a[1] < b\\n"


def test_digest_includes_each_turn_and_assistant_response_exactly_once(spark):
    rng = random.Random(0)
    roles = ["user", "assistant"] * 3 + ["system", None, "to[TEXT]ol\n"]
    texts = EDGE_CASE_TEXTS + generate_adversarial_texts(800)
    rows = [
        (rng.choice([1, 1, 1, 2, None]), n, rng.choice(roles), text)
        for n, text in enumerate(texts, -9)
    ]
    rows += [(3, 0, "assistant", "twice")] * 2 + [
        (3, 0, "user", "tie"),
        (3, None, "user", "end"),
    ]
    expected = defaultdict(list)
    for conv_id, _, role, text in rows:
        expected[conv_id].append((role or "", text or ""))

    actual = collect_by_id(
        chat.digest_conversations(build_chat_windows(spark, rows[::-1])), "conv_id"
    )
    assert actual.keys() == expected.keys()
    for conv_id, turns in expected.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        row = actual[conv_id]
        assert (row["n_turns"], row["loss_chars"], row["loss_sha256"]) == (
            len(turns),
            len(assistant_text),
            sha256(assistant_text),
        )
        assert row["turns_sha256"] == sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        )


def test_windows_fit_budget_and_repeat_system_prompt_and_history_across_sections(spark):
    turns = [
        (1, n, ("assistant", "user")[n % 2], f"turn {n}")
        for n in range(1, 2 * chat.SECTION_TURNS + 9)
    ]
    windows = chat.parse_windows(
        build_chat_windows(spark, [(1, 0, "system", "be brief"), *turns])
    )
    context = chat_template.parse_turns(F.expr("left(text, context_chars)"))
    first_window, *later_windows = (
        windows.withColumn("context", context).orderBy("section", "window").collect()
    )
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.TOKENIZER_FILENAME))
    )

    assert first_window.context == [] and {
        window.section for window in later_windows
    } == {0, 1, 2}
    history = list(first_window.turns)
    for window in later_windows:
        assert window.context == [("system", "be brief"), *history[-2:]]
        assert (
            len(tokenizer.encode(window.text, add_special_tokens=False))
            == window.n_tokens
            <= BUDGET.max_tokens
        )
        assert window.targets == [
            turn.text for turn in window.turns if turn.role == "assistant"
        ]
        history += window.turns


def test_digests_are_independent_of_partitioning_and_row_order(spark):
    turn_numbers = {
        1: range(2),
        2: range(40),
        3: range(chat.SECTION_TURNS),
        4: [0, 1, 5000],
        5: [-1, 0],
        None: range(3),
    }
    rows = [
        (key, n, ("user", "assistant")[n % 2], f"turn {n}")
        for key, turns in turn_numbers.items()
        for n in turns
    ]
    windows = materialize(build_chat_windows(spark, rows))
    section_end_counts = (
        windows.filter("ends_section")
        .groupBy("conv_id", "n_sections")
        .count()
        .collect()
    )
    assert set(section_end_counts) == {
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 1),
        (4, 2, 2),
        (5, 2, 2),
        (None, 1, 1),
    }

    baseline_digests = collect_by_id(chat.digest_conversations(windows), "conv_id")
    for key in turn_numbers:
        transcript = "".join(
            f"{role}\n{text}\n" for conv_id, _, role, text in rows if conv_id == key
        )
        assert baseline_digests[key]["turns_sha256"] == sha256(transcript)
    for reordered_df in (
        windows.repartition(5),
        windows.coalesce(1).sortWithinPartitions("conv_id", F.desc("window")),
    ):
        assert (
            collect_by_id(chat.digest_conversations(reordered_df), "conv_id")
            == baseline_digests
        )


def test_over_budget_turn_is_flagged_and_not_truncated(spark):
    rows = [
        (1, 0, "user", "hello"),
        (1, 1, "assistant", "word " * 500),
        (1, 2, "user", "thanks"),
    ]
    windows = (
        chat.parse_windows(build_chat_windows(spark, rows)).orderBy("window").collect()
    )
    assert [window.over_budget for window in windows] == [False, True, False]
    assert [window.targets for window in windows] == [[], ["word " * 500], []]


def test_empty_input_produces_no_digests(spark):
    assert chat.digest_conversations(build_chat_windows(spark, [])).count() == 0
