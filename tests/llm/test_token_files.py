import random
import struct
import zlib
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from civicsky.llm import encoding
from civicsky.llm.encoding import Encoder, resolve_tokenizer_path
from civicsky.llm.token_files import read_token_files, write_token_files
from civicsky.llm.token_shards import ShardLayout, TokenShard
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
LAYOUT = ShardLayout(end_id=1, sequence_length=16, batch_sequences=4)
TEXTS = [
    *EDGE_CASE_TEXTS,
    'it\'s "quoted" <|endoftext|> a<|endoftext|>b ""x',
    " ".join(generate_words(0, 3000)),
]


def get_reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name, by_word", [(WORD_LEVEL, True), (BYTE_LEVEL, False)])
def test_round_trip_matches_reference_tokenizer(
    spark, tmp_path, settings, name, by_word
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        *enumerate(TEXTS, -3),
        (50, "first"),
        (50, "twice"),
        (50, "twice"),
        (None, "last"),
    ]
    output_dir = str(tmp_path / "token files")
    docs = with_conflicting_columns(documents(spark, rows[::-1]))
    assert (
        write_token_files(
            docs, output_dir, Encoder(resolve_tokenizer_path(name), by_word), LAYOUT
        ).count()
        > 1
    )

    expected, start = [], 0
    for (doc_id, _), ids in zip(
        rows, get_reference_token_ids(name, [text for _, text in rows])
    ):
        ids = [*ids, 1]
        expected.append(
            (
                doc_id,
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
                ids,
            )
        )
        start += len(ids)
    assert (
        read_token_files(spark, output_dir).drop("shard").orderBy("start").collect()
        == expected
    )


@pytest.mark.parametrize("hot_id", [5, None])
def test_hot_key_rows_are_written_in_order_across_tasks(
    spark, tmp_path, settings, hot_id
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [" ".join(generate_words(seed, 12, "abcé😀")) for seed in range(400)]
    docs = documents(spark, [(hot_id, text) for text in texts])
    manifest = write_token_files(
        docs, str(tmp_path), Encoder(resolve_tokenizer_path(WORD_LEVEL)), LAYOUT
    )
    assert max(row.n_docs for row in manifest.collect()) < 100
    written_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.ids[:-1] for row in written_rows] == get_reference_token_ids(
        WORD_LEVEL, sorted(texts)
    )


def test_shard_supports_zero_copy_random_access(spark, tmp_path):
    text = " ".join(generate_words(1, 200))
    ids = [*get_reference_token_ids(WORD_LEVEL, [text])[0], 1]
    encoder = Encoder(resolve_tokenizer_path(WORD_LEVEL))
    manifest = write_token_files(
        documents(spark, [(7, text)]), str(tmp_path), encoder, LAYOUT
    )
    with TokenShard(str(tmp_path / manifest.first().file)) as shard:
        allocated_before = pa.total_allocated_bytes()
        middle_seq = shard[9]
        last_seq = shard[-1]
        remainder = len(ids) % 16
        assert pa.total_allocated_bytes() == allocated_before
        assert len(shard) == len(ids) // 16 + 1
        assert (
            middle_seq["input_ids"].to_numpy(zero_copy_only=True).tolist()
            == ids[144:160]
        )
        assert last_seq["input_ids"].to_pylist() == ids[-remainder:] + [0] * (
            16 - remainder
        )
        assert last_seq["attention_mask"].to_pylist() == [
            position < remainder for position in range(16)
        ]
        assert last_seq["end_mask"].to_pylist() == [
            position == remainder - 1 for position in range(16)
        ]
        assert (middle_seq["doc_ids"].to_pylist(), last_seq["doc_ids"].to_pylist()) == (
            [],
            [7],
        )


def test_full_shards_roll_over_and_orphan_files_are_ignored(spark, tmp_path):
    docs = documents(spark, [(doc_id, "word " * 700_000) for doc_id in range(3)])
    encoder = Encoder(resolve_tokenizer_path(WORD_LEVEL), by_word=True)
    assert (
        write_token_files(
            docs, str(tmp_path), encoder, ShardLayout(1, shard_ids=1000)
        ).count()
        == 3
    )
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "tokens-0000000-00000-99999.arrow").write_bytes(b"ARROW1")
    result_df = read_token_files(spark, str(tmp_path), with_ids=False).select(
        "doc_id", "start", "n_tokens"
    )
    assert sorted(result_df.collect()) == [
        (doc_id, 700_001 * doc_id, 700_001) for doc_id in range(3)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), encoder, LAYOUT)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        Encoder(resolve_tokenizer_path(WORD_LEVEL)),
        LAYOUT,
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("memory", [0, 2000, 10**8])
def test_word_cache_preserves_token_ids(monkeypatch, memory):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", memory)
    encoder = Encoder(resolve_tokenizer_path(WORD_LEVEL), by_word=True)
    texts = [" ".join(generate_words(0, count)[::-1]) for count in (30, 0, 60, 500, 60)]
    assert [
        encoder.encode(pa.array([text]))[0].tolist() for text in texts
    ] == get_reference_token_ids(WORD_LEVEL, texts)


def test_by_word_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoder(resolve_tokenizer_path(BYTE_LEVEL), by_word=True)


def test_fold_words_preserves_token_ids():
    rng = random.Random(0)
    fragments = [
        "It",
        "WORD",
        "word",
        "'S",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        *"aZ..,,!7İΣé\u0301\u00a0   \n",
    ]
    texts = [text or "" for text in TEXTS] + [
        "".join(rng.choices(fragments, k=12)) for _ in range(3000)
    ]
    encoder = Encoder(resolve_tokenizer_path(WORD_LEVEL), by_word=True, fold_words=True)
    ids, offsets = encoder.encode(pa.array(texts))
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == get_reference_token_ids(WORD_LEVEL, texts)
    assert encoder.encode(pa.array(["", " "]))[1].tolist() == [0, 0, 0]


def test_fold_words_rejects_case_sensitive_tokenizer():
    with pytest.raises(ValueError, match="cannot be folded"):
        Encoder(resolve_tokenizer_path(BYTE_LEVEL), fold_words=True)
