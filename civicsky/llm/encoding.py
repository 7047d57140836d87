"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from civicsky.llm.words import (
    Words,
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
)

# Size limit of each worker's word-to-token-ids cache. Frequent words tend to be seen, and so cached, first.
REMEMBERED_BYTES = 48 << 20

_WORDS_PER_CALL = 256
_PUNCTUATION_MARKS = ".,"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes whole texts without adding special tokens. Broadcast it so each worker reuses it across tasks.

    Set `by_word` if the tokenizer discards whitespace and encodes words independently. Each distinct word is
    then encoded once, which gives the same ids several times faster. Also set `fold_words` if it ignores case
    and splits letters from punctuation; "Word," and "word" then share the cached encoding of "word".
    """

    def __init__(
        self, path: str | Path, by_word: bool = False, fold_words: bool = False
    ):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        if by_word and self._ids_of(" a\n b.") != self._ids_of("a") + self._ids_of(
            "b."
        ):
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )
        if fold_words and self._ids_of("Words, ETC.") != self._ids_of("words , etc ."):
            raise ValueError(
                f"{path} encodes case or joins letters and punctuation, so its words cannot be folded"
            )
        self._by_word = by_word
        self._fold_words = fold_words
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and the `len(texts) + 1` boundary offsets."""
        if not self._by_word:
            return flatten_list_array(
                pa.array(map(self._ids_of, texts.to_pylist()), pa.list_(pa.uint32()))
            )
        words = Words.of(texts)
        if not self._fold_words:
            return _expand_to_token_ids(words, self._ids_of_words(words.vocabulary))
        pieces = Words.of(_normalize_words(words.vocabulary))
        return _expand_to_token_ids(
            words,
            to_list_array(
                *_expand_to_token_ids(pieces, self._ids_of_words(pieces.vocabulary))
            ),
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_words(self, vocabulary: pa.Array) -> pa.ListArray:
        vocabulary = vocabulary.cast(pa.string())
        vocab_indices = pc.index_in(self._known_words, value_set=vocabulary)
        cached_indices = vocab_indices.drop_null().to_numpy()
        is_new = np.ones(len(vocabulary), bool)
        is_new[cached_indices] = False
        new_words = vocabulary.filter(is_new)
        new_ids = self._encode_words(new_words.to_pylist())
        ids_by_word = pa.concat_arrays(
            [self._known_ids.filter(vocab_indices.is_valid()), new_ids]
        )
        if (
            sum(
                array.nbytes
                for array in (self._known_words, self._known_ids, new_words, new_ids)
            )
            <= REMEMBERED_BYTES
        ):
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids_by_word.take(
            np.argsort(np.concatenate([cached_indices, np.flatnonzero(is_new)]))
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            lengths[start : start + len(batch)] = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
        return to_list_array(np.array(ids, np.uint32), lengths_to_offsets(lengths))


def _expand_to_token_ids(
    words: Words, ids_by_word: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = flatten_list_array(ids_by_word.take(words.ids))
    return ids, offsets[words.offsets]


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize "Word," to "word ,". Only affects words of ASCII letters with at most one trailing period or comma."""
    stripped = pc.ascii_rtrim(words, _PUNCTUATION_MARKS)
    n_marks = pc.subtract(pc.binary_length(words), pc.binary_length(stripped))
    normalized = pc.ascii_lower(words)
    for mark in _PUNCTUATION_MARKS:
        normalized = pc.replace_substring(normalized, mark, f" {mark}")
    return pc.if_else(
        pc.and_(pc.ascii_is_alpha(stripped), pc.less_equal(n_marks, 1)),
        normalized,
        words,
    )
