import random
import re
from collections import Counter

from civicsky.llm import decontamination
from civicsky.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    measure_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    ascii_lower,
    generate_words,
    with_conflicting_columns,
)

BENCHMARK_WORDS = generate_words(1, 14)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def find_overlap_brute_force(text, items, config):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def is_match(window, passage):
        width = min(config.shingle_words, len(passage))
        positions = range(len(passage) - width + 1)
        n_matched_shingles = sum(
            any(
                window[j : j + width] == passage[i : i + width]
                for j in positions
                if abs(i - j) <= config.drift
            )
            for i in positions
        )
        return 100 * n_matched_shingles >= config.percent * len(positions)

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(len(item), config.passage_words)
        for passage in (
            item[offset : offset + size]
            for offset in range(len(item) - size + 1)
            if size
        ):
            for start in range(len(words) - size + 1):
                if is_match(words[start : start + size], passage):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.add(item_id)
    return len(words), matched_positions, sorted(matched_item_ids)


def test_contamination_matches_brute_force(spark, monkeypatch, large):
    config, block_rows = (
        (MatchConfig(6, 2, 60, 1), 100) if large else (MatchConfig(), 10**6)
    )
    monkeypatch.setattr(decontamination, "BLOCK_ROWS", block_rows)
    rng = random.Random(0)
    items = [
        *enumerate(" ".join(rng.choices("ab", k=size)) for size in (9, 10, 11, 16))
    ]
    items += [
        (10, " ".join(BENCHMARK_WORDS)),
        (10, " ".join(BENCHMARK_WORDS)),
        (11, "One."),
        (12, "tab AND"),
        (13, None),
        (14, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("ab", k=60)) for _ in range(20)),
        "so, " + "-".join(BENCHMARK_WORDS[2:]).upper(),
        " ".join(BENCHMARK_WORDS[:9]),
        " ".join(BENCHMARK_WORDS[:5] + ["inserted"] + BENCHMARK_WORDS[5:]),
        " ".join(reversed(BENCHMARK_WORDS)),
    ]
    results = collect_by_id(
        measure_contamination(
            documents(spark, enumerate(texts)), benchmark(spark, items), config
        )
    )
    for doc_id, text in enumerate(texts):
        row = results[doc_id]
        matched_positions = {
            position
            for span in row["spans"]
            for position in range(span["start"], span["end"])
        }
        assert (
            row["n_words"],
            matched_positions,
            row["item_ids"],
        ) == find_overlap_brute_force(text, items, config)
        assert row["n_hit"] == len(matched_positions)


def test_detects_passage_at_end_of_long_document(spark):
    docs = documents(spark, [(1, generate_words(2, 100_000) + BENCHMARK_WORDS)])
    row = measure_contamination(
        docs, benchmark(spark, [(None, " ".join(BENCHMARK_WORDS))])
    ).first()
    assert (row.n_hit, row.spans, row.item_ids) == (14, [(100_000, 100_014)], [])


def test_drop_contaminated_handles_null_ids_duplicate_rows_and_conflicting_columns(
    spark,
):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                (None, BENCHMARK_WORDS),
                (1, BENCHMARK_WORDS),
                (1, BENCHMARK_WORDS),
                (2, None),
                (2, None),
            ],
        )
    )
    clean_df = drop_contaminated(
        docs, benchmark(spark, [(5, " ".join(BENCHMARK_WORDS))])
    )
    assert clean_df.collect() == docs.filter("doc_id = 2").collect()


def test_clean_document_sharing_id_with_contaminated_document_is_not_flagged(spark):
    docs = documents(
        spark,
        [
            (doc_id, text)
            for doc_id in (None, 1)
            for text in (BENCHMARK_WORDS, "quite clean", None)
        ],
    )
    benchmark_df = benchmark(spark, [(5, " ".join(BENCHMARK_WORDS))])
    results = (
        measure_contamination(docs, benchmark_df)
        .select("n_words", "n_hit", "item_ids")
        .collect()
    )
    assert sorted(results) == sorted([(0, 0, []), (2, 0, []), (14, 14, [5])] * 2)
    clean_rows = (
        drop_contaminated(with_conflicting_columns(docs), benchmark_df)
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(clean_rows) == Counter(
        (doc_id, text) for doc_id in (None, 1) for text in ("quite clean", None)
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        measure_contamination(
            documents(spark, []), benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )
    assert measure_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect() == [(1, 2, 0, [], [])]
