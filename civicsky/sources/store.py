"""Versioned Parquet tables with atomic commits.

Spark's built-in append and overwrite modes expose partial output to readers and leave it behind
after a crash. Here every write goes to a new directory and is committed by creating a small, versioned
JSON manifest that lists the table's directories. Nothing is overwritten or deleted, so readers get
snapshot isolation and a failed write leaves the table unchanged.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicsky.operators.frames import union_by_name
from civicsky.session import (
    rebind_to_session,
    clone_with_small_splits,
    get_shuffle_partitions,
)
from civicsky.sources.buckets import read_bucketed, write_bucketed
from civicsky.sources.folders import Folder

# Small key-value metadata, such as streaming progress, committed atomically with a table's rows.
TableMetadata = Mapping[str, Any] | None


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed to the table since this job opened it."""


class VersionLog:
    """A log of sequentially numbered manifests. The highest number is the current version."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.uri
        self.number = self._find_newest()

    def current(self) -> dict[str, Any]:
        if not self.number:
            raise FileNotFoundError(f"nothing is stored at {self.path}")
        return json.loads(self._folder.read_text(self._file(self.number)))

    def new_folder(self) -> str:
        return f"{self.path}/data/{uuid4().hex}"

    def commit(self, manifest: Mapping[str, Any]) -> None:
        try:
            self._folder.create_text(self._file(self.number + 1), json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} has changed since version {self.number}"
            ) from error
        self.number += 1

    def unused_folders(self) -> list[str]:
        """List data directories not in the current manifest: superseded, failed or in-progress writes."""
        manifest_json = json.dumps(self.current()) if self.number else ""
        names = Folder(self._spark, f"{self.path}/data").names()
        return [
            f"{self.path}/data/{name}" for name in names if name not in manifest_json
        ]

    def _find_newest(self) -> int:
        # Versions are contiguous, so exponential search finds the latest without listing the whole log.
        latest, step = 0, 1
        while step:
            if self._folder.has(self._file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    @staticmethod
    def _file(version: int) -> str:
        return f"versions/{version:010d}.json"


@dataclass(frozen=True)
class TablePart:
    """Manifest entry for one data directory of a table."""

    folder: str
    added_in: int  # table version that added this part's latest rows
    rows: int | None  # row count; None for imported files
    replaced_where: list[str] = field(
        default_factory=list
    )  # predicates matching logically deleted rows
    bucket_by: list[str] = field(default_factory=list)
    buckets: int = 0

    @property
    def is_imported(self) -> bool:
        return self.rows is None


@dataclass(frozen=True)
class WriteResult:
    """The written rows, read back from storage, and the metrics collected during the write."""

    rows: DataFrame
    figures: dict[str, Any]

    @property
    def count(self) -> int:
        return self.figures["count"]


class Table:
    """A snapshot of a table at the time it was opened, plus any commits made through this instance.

    With `small_splits`, scans use the settings from `session.clone_with_small_splits`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        after_commit: Callable[["Table"], None] | None = None,
        small_splits: bool = False,
    ):
        self.spark = spark
        self._after_commit = after_commit
        self._small_splits = small_splits
        self._versions = VersionLog(spark, path)
        self.path = self._versions.path
        self.schema: StructType | None = None
        self.parts: list[TablePart] = []
        self.notes: dict[str, Any] = {}
        if self.exists:
            manifest = self._versions.current()
            self.schema = StructType.fromJson(manifest["schema"])
            self.parts = [TablePart(**part) for part in manifest["parts"]]
            self.notes = manifest["notes"]

    @property
    def version(self) -> int:
        return self._versions.number

    @property
    def exists(self) -> bool:
        return self.version > 0

    def create(self, schema: StructType, import_paths: Sequence[str] = ()) -> "Table":
        """Create the table if it does not exist. Parquet data at `import_paths` is registered without copying."""
        if not self.exists:
            parts = [
                TablePart(Folder(self.spark, path).uri, 1, None)
                for path in import_paths
            ]
            self._commit(schema.toNullable(), parts, None)
        return self

    def read(self, parts: Sequence[TablePart] | None = None) -> DataFrame:
        """Read the whole table or only the given parts. Bucketing is preserved when a part is read on its own."""
        if not self.exists:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        parts = self.parts if parts is None else parts
        if len(parts) == 1 and parts[0].buckets and not parts[0].replaced_where:
            return read_bucketed(
                self.spark,
                parts[0].folder,
                self.schema,
                parts[0].bucket_by,
                parts[0].buckets,
            )
        reader = (
            clone_with_small_splits(self.spark)
            if self._small_splits and parts
            else self.spark
        ).read.schema(self.schema)
        unfiltered_df = reader.parquet(
            *(part.folder for part in parts if not part.replaced_where)
        )
        filtered_dfs = [
            reader.parquet(part.folder).filter(
                f"({' OR '.join(part.replaced_where)}) IS NOT TRUE"
            )
            for part in parts
            if part.replaced_where
        ]
        return rebind_to_session(
            self.spark, union_by_name(unfiltered_df, *filtered_dfs)
        )

    def split_at(self, version: int) -> tuple[list[TablePart], list[TablePart]]:
        """Return the parts added at or before `version` and the parts added after it."""
        return (
            [part for part in self.parts if part.added_in <= version],
            [part for part in self.parts if part.added_in > version],
        )

    def append(
        self, df: DataFrame, metadata: TableMetadata = None, **metrics: Column
    ) -> WriteResult:
        """Append rows. `metrics` are aggregates computed during the write, without an extra scan."""
        return self._write(
            df.to(self.schema) if self.exists else df, self.parts, metadata, metrics
        )

    def append_batches(
        self, df: DataFrame, batch_col: str, metadata: TableMetadata = None
    ) -> None:
        """Write `df` in one pass, then commit once per `batch_col` value, with `metadata` in the last commit.

        `batch_col` must be a string column whose values are safe in directory names. It is not added to the table.
        """
        folder = self._versions.new_folder()
        df.write.partitionBy(batch_col).parquet(folder)
        written_df = self.spark.read.schema(df.schema).parquet(folder)
        schema = written_df.drop(batch_col).schema
        counts = dict(written_df.groupBy(batch_col).count().collect())
        for batch in sorted(counts):
            part = TablePart(
                f"{folder}/{batch_col}={batch}", self.version + 1, counts[batch]
            )
            self._commit(
                schema, [*self.parts, part], metadata if batch == max(counts) else None
            )

    def replace(
        self,
        df: DataFrame,
        metadata: TableMetadata = None,
        bucket_by: Sequence[str] = (),
        buckets: int = 0,
    ) -> WriteResult:
        """Overwrite the table with `df`. With `bucket_by`, `buckets` defaults to the shuffle partition count."""
        return self._write(df, [], metadata, {}, bucket_by=bucket_by, buckets=buckets)

    def replace_where(
        self, condition: str, df: DataFrame, metadata: TableMetadata = None
    ) -> WriteResult:
        """Replace the rows matching the SQL `condition` with `df`, without rewriting other rows."""
        retained_parts = [
            replace(part, replaced_where=[*part.replaced_where, f"({condition})"])
            for part in self.parts
        ]
        return self._write(df.to(self.schema), retained_parts, metadata, {})

    def compact(self, df: DataFrame, bucket_by: Sequence[str] = ()) -> None:
        """Replace all parts with the logically equivalent `df`, without marking its rows as newly added.

        Incremental consumers that use `split_at` must catch up before compaction.
        """
        self._write(
            df, [], None, {}, max(part.added_in for part in self.parts), bucket_by
        )

    def note(self, metadata: TableMetadata) -> None:
        """Commit a metadata-only update."""
        self._commit(self.schema, self.parts, metadata)

    def _write(
        self,
        df: DataFrame,
        retained_parts: Sequence[TablePart],
        metadata: TableMetadata,
        metrics: Mapping[str, Column],
        added_in: int | None = None,
        bucket_by: Sequence[str] = (),
        buckets: int = 0,
    ) -> WriteResult:
        folder = self._versions.new_folder()
        reader = self.spark.read.schema(df.schema)
        buckets = (buckets or get_shuffle_partitions(self.spark)) if bucket_by else 0
        if buckets:
            write_bucketed(df, folder, bucket_by, buckets)
            metric_values = {"count": reader.parquet(folder).count()}
        else:
            observation = Observation()
            metric_exprs = [
                expr.alias(name)
                for name, expr in {"count": F.count("*"), **metrics}.items()
            ]
            df.observe(observation, *metric_exprs).write.parquet(folder)
            metric_values = observation.get
        result = WriteResult(reader.parquet(folder), metric_values)
        part = TablePart(
            folder,
            added_in or self.version + 1,
            result.count,
            bucket_by=list(bucket_by),
            buckets=buckets,
        )
        new_parts = [part] if result.count else []
        self._commit(result.rows.schema, [*retained_parts, *new_parts], metadata)
        return result

    def _commit(
        self, schema: StructType, parts: list[TablePart], metadata: TableMetadata
    ) -> None:
        metadata = {**self.notes, **(metadata or {})}
        self._versions.commit(
            {
                "schema": schema.jsonValue(),
                "parts": list(map(asdict, parts)),
                "notes": metadata,
            }
        )
        self.schema, self.parts, self.notes = schema, parts, metadata
        if self._after_commit:
            self._after_commit(self)
