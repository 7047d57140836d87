"""Merge-on-read tables with one row per key, updated by batch upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsky.sources.store import TableMetadata, TablePart, Table

# Pending batches are compacted into the base files once they exceed this count or this fraction of the base rows.
MAX_PENDING_BATCHES = 32
MAX_PENDING_SHARE = 0.25

CombineFn = Callable[[DataFrame, Sequence[str]], DataFrame]


class KeyedTable:
    """A table that merges rows with the same key using `combine`. Keys must not be null.

    `combine(df, keys)` returns one row per key and must give the same result whether applied to all
    rows at once or to its own partial results. A merge then only writes the combined batch, so its
    cost scales with the batch size rather than the table size. Pending batches are applied on read.
    The base files are bucketed by key, so only rows with the batch's keys are shuffled, whatever its size.
    """

    def __init__(self, table: Table, keys: Sequence[str], combine: CombineFn):
        self.table = table
        self._keys = list(keys)
        self._combine = combine

    def merge(self, batch_df: DataFrame, notes: TableMetadata = None) -> None:
        """Upsert the batch atomically."""
        combined_df = self._combine(batch_df, self._keys)
        if self.table.parts:
            self.table.append(combined_df, notes)
        else:
            self.table.replace(combined_df, notes, bucket_by=self._keys)

    def merge_by_day(
        self, df: DataFrame, timestamp_col: str, notes: TableMetadata = None
    ) -> None:
        """Upsert one batch per day of `timestamp_col`, using a small, fixed number of Spark jobs."""
        day = F.coalesce(F.to_date(timestamp_col).cast("string"), F.lit("undated"))
        batches_df = self._combine(df.withColumn("batch", day), ["batch", *self._keys])
        self.table.append_batches(batches_df, "batch", notes)

    def read(self) -> DataFrame:
        """Return one row per key, with pending batches applied."""
        base = self.table.parts[:1]
        pending = self.table.parts[1:]
        if not pending:
            return self.table.read()
        base_df = self.table.read(base)
        changes_df = self.table.read(pending)
        matched_df, unmatched_df = (
            base_df.join(changes_df, self._keys, how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched_df.unionByName(
            self._combine(matched_df.unionByName(changes_df), self._keys)
        )

    def rows_sharing_keys(
        self, batch_df: DataFrame, parts: Sequence[TablePart]
    ) -> DataFrame:
        """Return the uncombined rows in `parts` whose keys are in `batch_df`. `parts` must be the leading parts."""
        base_df, pending_df = (
            self.table.read(subset).join(batch_df, self._keys, "left_semi")
            for subset in (parts[:1], parts[1:])
        )
        return base_df.unionByName(pending_df) if len(parts) > 1 else base_df

    def compact_if_due(self) -> None:
        """Compact the table into bucketed base files once pending batches start to slow down reads."""
        base = self.table.parts[:1]
        pending = self.table.parts[1:]
        base_rows, pending_rows = (
            sum(part.rows for part in parts) for parts in (base, pending)
        )
        if (
            len(pending) > MAX_PENDING_BATCHES
            or pending_rows > MAX_PENDING_SHARE * base_rows
        ):
            self.table.compact(self.read(), bucket_by=self._keys)
