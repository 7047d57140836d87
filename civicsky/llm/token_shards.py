"""Reader and writer for shards of packed token sequences in the Arrow IPC file format.

Each row is a sequence. `input_ids`, `attention_mask` (false on padding) and `end_mask` (true on a document's
last token) are fixed-size lists, and `doc_ids` lists the documents that end in the row. Batches are uncompressed
and all but the last have the same row count, which allows zero-copy random access to any sequence through a
memory map. Documents can span rows, and only the last row of a file is padded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from civicsky.llm.words import to_list_array, lengths_to_offsets


@dataclass(frozen=True)
class ShardLayout:
    """Packing settings. `end_id` terminates each document, and `shard_ids` is a soft limit on tokens per file."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    batch_sequences: int = 512
    shard_ids: int = 1 << 26


class ShardWriter:
    """Packs documents into a new shard, buffering less than one batch between calls."""

    def __init__(self, uri: str, layout: ShardLayout, vocab_size: int):
        self.n_tokens = self.n_docs = 0
        self._layout = layout
        self._ids = np.empty(
            0,
            (
                np.uint16
                if max(vocab_size - 1, layout.end_id, layout.pad_id) < 2**16
                else np.uint32
            ),
        )
        self._ends = np.empty(0, bool)
        self._doc_ids = pa.array([], pa.int64())
        mask_type = pa.list_(pa.bool_(), layout.sequence_length)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(self._ids.dtype), layout.sequence_length
                ),
                "attention_mask": mask_type,
                "end_mask": mask_type,
                "doc_ids": pa.list_(pa.int64()),
            }
        )
        filesystem, path = _resolve_filesystem(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        self._sink = filesystem.open_output_stream(path)
        self._writer = pa.ipc.new_file(self._sink, self._schema)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        with self._sink, self._writer:
            if len(self._ids):
                self._write(len(self._ids))

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, each followed by the end token."""
        token_ids = np.insert(
            token_ids.astype(self._ids.dtype), offsets[1:], self._layout.end_id
        )
        end_mask = np.zeros(len(token_ids), bool)
        end_mask[offsets[1:] + np.arange(len(doc_ids))] = True
        self.n_tokens += len(token_ids)
        self.n_docs += len(doc_ids)
        self._ids, self._ends = np.concatenate([self._ids, token_ids]), np.concatenate(
            [self._ends, end_mask]
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        tokens_per_batch = self._layout.batch_sequences * self._layout.sequence_length
        while len(self._ids) >= tokens_per_batch:
            self._write(tokens_per_batch)

    def _write(self, n_tokens: int) -> None:
        seq_len = self._layout.sequence_length
        padding = (0, -n_tokens % seq_len)
        token_ids = np.pad(
            self._ids[:n_tokens], padding, constant_values=self._layout.pad_id
        )
        attention_mask = np.pad(np.ones(n_tokens, bool), padding)
        end_mask = np.pad(self._ends[:n_tokens], padding)
        doc_offsets = lengths_to_offsets(end_mask.reshape(-1, seq_len).sum(axis=1))
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), seq_len)
            for values in (token_ids, attention_mask, end_mask)
        ]
        self._writer.write(
            pa.record_batch(
                [
                    *columns,
                    to_list_array(self._doc_ids[: doc_offsets[-1]], doc_offsets),
                ],
                schema=self._schema,
            )
        )
        self._ids, self._ends, self._doc_ids = (
            self._ids[n_tokens:],
            self._ends[n_tokens:],
            self._doc_ids[doc_offsets[-1] :],
        )


class TokenShard:
    """Random-access sequence reader for training data loaders. Local files are memory-mapped."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        self._source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._file = pa.ipc.open_file(self._source)
        self._batch_rows = len(self._file.get_batch(0))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_batch_index = self._file.num_record_batches - 1
        return last_batch_index * self._batch_rows + len(
            self._file.get_batch(last_batch_index)
        )

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return a sequence's token IDs, masks and doc_ids as zero-copy views."""
        batch_index, row_index = divmod(range(len(self))[index], self._batch_rows)
        batch = self._file.get_batch(batch_index)
        return {name: batch[name][row_index].values for name in batch.schema.names}

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the doc_ids, concatenated token IDs and offsets of the documents that end in each batch."""
        pending_chunks = []
        for batch_index in range(self._file.num_record_batches):
            batch = self._file.get_batch(batch_index)
            token_ids = batch["input_ids"].flatten().to_numpy()
            doc_ends = (
                np.flatnonzero(
                    batch["end_mask"].flatten().to_numpy(zero_copy_only=False)
                )
                + 1
            )
            if len(doc_ends):
                offsets = np.r_[0, doc_ends + sum(map(len, pending_chunks))]
                yield batch["doc_ids"].flatten(), np.concatenate(
                    [*pending_chunks, token_ids[: doc_ends[-1]]]
                ), offsets
                pending_chunks = []
                token_ids = token_ids[doc_ends[-1] :]
            pending_chunks.append(token_ids)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe="/:@") if ":/" in uri else uri
    )
