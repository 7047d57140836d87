"""Incremental snapshots of append-only tables, so that readers avoid reprocessing the full history."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame

from civicsky.sources.store import TablePart, Table

# A snapshot is refreshed once the pending source rows exceed this fraction of its own row count.
MAX_PENDING_SHARE = 0.5

# Each task sorts one bucket, so the bucket count scales with the table size.
ROWS_PER_BUCKET = 1_500_000

# Use a shuffle hash join for up to this many pending rows per bucket, to avoid sorting the stored rows.
MAX_HASHED_ROWS = 400_000


@dataclass(frozen=True)
class Snapshot:
    """The result of applying `condense` to the append-only `source`, materialized in `stored` as of the last refresh.

    `merge(earlier, later)` must combine two `condense` outputs into the result of `condense` on the union of
    their inputs. Reads merge in the rows appended since the last refresh, so they are never stale.
    """

    source: Table
    stored: Table
    condense: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame, DataFrame], DataFrame]
    bucket_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Return the current result for the whole source, scanning only the parts not yet in the snapshot."""
        if not self.stored.parts or self._reflected > self.source.version:
            return self.condense(self.source.read())
        if not self._pending:
            return self.stored.read()
        pending_df = self.condense(self.source.read(self._pending))
        if num_buckets := self.stored.parts[0].buckets:
            # With more shuffle partitions than buckets, Spark would otherwise shuffle the stored rows.
            pending_df = pending_df.repartition(num_buckets, *self.bucket_by)
            if self._count_pending() <= num_buckets * MAX_HASHED_ROWS:
                pending_df = pending_df.hint("shuffle_hash")
        return self.merge(self.stored.read(), pending_df)

    def renew_if_due(self) -> bool:
        """Refresh the snapshot if pending rows exceed the threshold, and return whether it was refreshed."""
        stored_rows = sum(part.rows for part in self.stored.parts)
        pending_rows = self._count_pending()
        if pending_rows <= MAX_PENDING_SHARE * stored_rows:
            return False
        cores = self.source.spark.sparkContext.defaultParallelism
        num_buckets = cores * ceil(
            (stored_rows + pending_rows) / (cores * ROWS_PER_BUCKET)
        )
        self.stored.replace(
            self.read(),
            {"source_version": self.source.version},
            self.bucket_by,
            num_buckets,
        )
        return True

    @property
    def _reflected(self) -> int:
        return self.stored.notes.get("source_version", 0)

    @property
    def _pending(self) -> list[TablePart]:
        return self.source.split_at(self._reflected)[1]

    def _count_pending(self) -> int:
        if any(part.is_imported for part in self._pending):
            return self.source.read(self._pending).count()
        return sum(part.rows for part in self._pending)
