"""Warehouse tables maintained by the jobs, under one root directory on shared storage."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from civicsky import schemas
from civicsky.plans import complaints, mart, views, weather
from civicsky.sources.folders import Folder
from civicsky.sources.snapshots import Snapshot
from civicsky.sources.store import Table, VersionLog
from civicsky.sources.tables import VERSIONED_TABLES, InputTables

RAW_COMPLAINTS = "raw_complaints"
RAW_WEATHER = "raw_weather"
RUN_LOG = "run_log"
MART = "mart"

_BASE_TABLES = {
    RAW_COMPLAINTS: schemas.STORED_COMPLAINTS,
    RAW_WEATHER: schemas.STORED_WEATHER,
    RUN_LOG: schemas.STORED_RUN_LOG,
}


@dataclass(frozen=True)
class _ViewDefinition:
    """A view's name and the transformation it applies to a table or to that table's snapshot."""

    name: str
    present: Callable[[DataFrame], DataFrame]
    snapshot: Callable[[Table], Snapshot] | None = None

    def show(self, table: Table) -> None:
        source = self.snapshot(table) if self.snapshot else table
        views.register_view(self.present(source.read()), self.name, table.path)

    def follow(self, table: Table) -> None:
        if views.get_view_source(table.spark, self.name) == table.path:
            self.show(table)


def complaints_snapshot(raw: Table) -> Snapshot:
    """Open the snapshot that materializes `complaints.clean_versions` for a raw table."""
    snapshot_table = Table(raw.spark, f"{raw.path}_snapshot")
    return Snapshot(
        raw,
        snapshot_table,
        complaints.clean_versions,
        complaints.merge_versions,
        ["unique_key"],
    )


def weather_snapshot(raw: Table) -> Snapshot:
    """Open the snapshot that materializes `weather.greatest_readings` for a raw table."""
    snapshot_table = Table(raw.spark, f"{raw.path}_snapshot")
    return Snapshot(
        raw, snapshot_table, weather.greatest_readings, weather.greatest_readings
    )


_VIEWS = {
    RAW_COMPLAINTS: _ViewDefinition(
        complaints.VIEW_NAME, complaints.stage_versions, complaints_snapshot
    ),
    RAW_WEATHER: _ViewDefinition(weather.VIEW_NAME, weather.stage, weather_snapshot),
    RUN_LOG: _ViewDefinition(
        "logged_runs", lambda log: log.select(*schemas.RUN_LOG.names)
    ),
    MART: _ViewDefinition(mart.VIEW_NAME, mart.served),
}


@dataclass(frozen=True)
class Warehouse:
    """A stateless handle to a directory of tables, which any process can open by path."""

    spark: SparkSession
    root: str

    def create(self, history: InputTables | None = None) -> "Warehouse":
        """Create the two raw tables and the run log if they do not exist.

        If `history` is given, the tables are seeded with its rows. Its files are referenced in place
        rather than copied, regardless of size, so they must not be modified afterwards.
        """
        for name, schema in _BASE_TABLES.items():
            self.table(name).create(schema, history.paths(name) if history else ())
        return self

    def table(self, name: str) -> Table:
        """Open the current version of a table. Each commit refreshes its view, if registered in this session."""
        refresh_view = _VIEWS[name].follow if name in _VIEWS else None
        return Table(
            self.spark,
            f"{self.root}/{name}",
            refresh_view,
            small_splits=name in VERSIONED_TABLES,
        )

    def releases(self, name: str) -> VersionLog:
        """Open the version log for a set of files that is always replaced in full, such as an export."""
        return VersionLog(self.spark, f"{self.root}/{name}")

    def current_release(self, name: str) -> str:
        """Return the directory of the latest committed release of `name`."""
        return self.releases(name).current()["folder"]

    def unused_folders(self) -> list[str]:
        """List directories that no current version references. Delete them only while no job or reader is running."""
        names = Folder(self.spark, self.root).names()
        return [
            folder for name in names for folder in self.releases(name).unused_folders()
        ]

    def register_views(self, *table_names: str) -> None:
        """Register SQL views for the staging layer, run log and mart, or only for `table_names`.

        The views refresh automatically on commits from this session. Call this again to pick up
        commits from another application.
        """
        for name in table_names or _VIEWS:
            if (table := self.table(name)).exists:
                _VIEWS[name].show(table)

    def renew_snapshot(self, raw_table: str) -> None:
        """Materialize a raw table's staged rows, unless a recent snapshot already covers most of them.

        The view returns the same rows as before, but only has to stage rows appended after the snapshot.
        """
        view = _VIEWS[raw_table]
        table = self.table(raw_table)
        if view.snapshot(table).renew_if_due():
            view.follow(self.table(raw_table))
