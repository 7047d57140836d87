"""Streaming sinks that write to warehouse tables with exactly-once semantics.

On restart, Spark replays the last unfinished micro-batch with the same batch ID. Jobs commit that ID
atomically with the batch's rows and skip any batch already committed to the table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from civicsky.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from civicsky.sources.keyed import KeyedTable
from civicsky.sources.store import Table

MAX_STATE_STORES = 256

_BATCH_ID_KEY = "stream_batch"


def process_available_batches(
    stream_df: DataFrame, target: Table, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call `process_batch` on each micro-batch until all available data is processed, then stop."""
    _writer(stream_df, target).foreachBatch(process_batch).start().awaitTermination()


def write_complete_aggregate(aggregate_df: DataFrame, target: Table) -> DataFrame:
    """Write a small streaming aggregate of all available data to `target` and return the table's rows.

    Every batch overwrites the whole table, so replays are idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        target.replace(batch_df)

    writer = (
        _writer(aggregate_df, target.create(aggregate_df.schema))
        .outputMode("complete")
        .foreachBatch(process_batch)
    )
    # The number of state stores is fixed to the shuffle partition count when the query first starts.
    spark = aggregate_df.sparkSession
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set(
        SHUFFLE_PARTITIONS_KEY,
        min(
            original_partitions, spark.sparkContext.defaultParallelism, MAX_STATE_STORES
        ),
    )
    try:
        query = writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)
    query.awaitTermination()
    return target.read()


def is_new_batch(table: Table, batch_id: int) -> bool:
    return batch_id > table.notes.get(_BATCH_ID_KEY, -1)


def build_batch_metadata(batch_id: int) -> dict[str, int]:
    """Build the table metadata that marks a batch as committed."""
    return {_BATCH_ID_KEY: batch_id}


def merge_batch_idempotently(
    target: KeyedTable, batch_df: DataFrame, batch_id: int
) -> None:
    if is_new_batch(target.table, batch_id):
        target.merge(batch_df, build_batch_metadata(batch_id))


def _writer(stream_df: DataFrame, target: Table) -> DataStreamWriter:
    """Create a writer whose checkpoint is colocated with the target table. Each table supports only one stream."""
    return stream_df.writeStream.option(
        "checkpointLocation", f"{target.path}/checkpoint"
    ).trigger(availableNow=True)
