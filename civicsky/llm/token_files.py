"""Write a corpus as shards of fixed-length token sequences and read its documents back.

Texts are sorted by doc_id in a single shuffle and tokenized once, by the task that writes their shards.
Each task attempt uses unique file names, and only files listed in the `manifest` table, which Spark commits,
are part of the output. Failed or retried tasks therefore cannot corrupt the result.
"""

import zlib
from collections.abc import Iterator
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicsky.llm.encoding import Encoder
from civicsky.llm.tasks import ColumnBatch, map_batches, text_or_empty, iter_text_slices
from civicsky.llm.token_shards import ShardLayout, ShardWriter, TokenShard
from civicsky.llm.words import to_list_array
from civicsky.operators.ordering import repartition_round_robin
from civicsky.scratch import ScratchScope, materialize
from civicsky.sources.folders import Folder

MANIFEST = "manifest"

# Length of the text prefix used to range-partition rows with the same doc_id, preserving their sort order.
_RANGE_CHARS = 32


def write_token_files(
    docs_df: DataFrame, folder: str, encoder: Encoder, layout: ShardLayout
) -> DataFrame:
    """Tokenize all rows, write them to a new `folder` in ascending doc_id order, and return the manifest.

    The manifest has one row per file: `shard` (index), `file` (name), `n_docs`, `n_tokens` and `start` (total
    tokens in all preceding files). An empty text produces only the end token. Rows with duplicate doc_ids are
    all written, ordered by text, and null doc_ids sort last. Empty input produces no shards.
    """
    spark = docs_df.sparkSession
    output_folder = Folder(spark, folder)
    if output_folder.names():
        raise FileExistsError(f"{folder} is not empty")
    uri = output_folder.uri
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        task_context = TaskContext.get()
        text_slices = iter_text_slices(batches)
        for shard_index, first_slice in zip(count(), text_slices):
            file_name = f"tokens-{task_context.partitionId():07d}-{shard_index:05d}-{task_context.taskAttemptId()}.arrow"
            with ShardWriter(
                f"{uri}/{file_name}", layout, broadcast_encoder.value.n_ids
            ) as writer:
                for text_slice in chain([first_slice], text_slices):
                    writer.add(
                        text_slice["doc_id"],
                        *broadcast_encoder.value.encode(text_slice["text"]),
                    )
                    if writer.n_tokens >= layout.shard_ids:
                        break
            yield {
                "file": [file_name],
                "n_docs": [writer.n_docs],
                "n_tokens": [writer.n_tokens],
            }

    doc_id_order = F.col("doc_id").asc_nulls_last()
    texts_df = docs_df.select(F.col("doc_id").cast("long"), text_or_empty())
    sorted_df = texts_df.repartitionByRange(
        doc_id_order, F.substring("text", 1, _RANGE_CHARS)
    ).sortWithinPartitions(doc_id_order, "text")
    # An unpartitioned window is safe here because there is only one small row per file.
    file_window = Window.orderBy("file")
    with ScratchScope():
        materialize(
            map_batches(
                sorted_df, write_shards, "file string, n_docs long, n_tokens long"
            )
        ).select(
            (F.row_number().over(file_window) - 1).alias("shard"),
            "*",
            (F.sum("n_tokens").over(file_window) - F.col("n_tokens")).alias("start"),
        ).write.parquet(
            f"{uri}/{MANIFEST}"
        )
    return spark.read.parquet(f"{uri}/{MANIFEST}")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Return one row per document with `doc_id`, `start`, `n_tokens`, `ids_crc32`, `shard` and optionally `ids`.

    `start` is the document's global token offset, excluding padding. The checksum covers the
    document's token IDs, including the end token, as little-endian unsigned 32-bit integers.
    """
    uri = Folder(spark, folder).uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            global_offset = entry["start"]
            with TokenShard(f"{uri}/{entry['file']}") as shard:
                for doc_ids, token_ids, offsets in shard.documents():
                    ids_uint32 = token_ids.astype("<u4")
                    yield {
                        "doc_id": doc_ids,
                        "start": global_offset + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids_crc32": [
                            zlib.crc32(ids_uint32[start:end])
                            for start, end in pairwise(offsets)
                        ],
                        "shard": np.full(len(doc_ids), entry["shard"]),
                        "ids": to_list_array(ids_uint32.view("<i4"), offsets),
                    }
                    global_offset += len(token_ids)

    base_schema = "doc_id long, start long, n_tokens long, ids_crc32 long, shard int"
    manifest_df = repartition_round_robin(
        spark.read.parquet(f"{uri}/{MANIFEST}"), "shard"
    )
    return map_batches(
        manifest_df,
        read_shards,
        f"{base_schema}, ids array<int>" if with_ids else base_schema,
    )
