"""Full and incremental refresh of the mart.

The mart's source table versions are committed atomically with its rows, so an interrupted
refresh leaves the previous mart intact and is safe to retry.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from civicsky.operators.versions import newest_per_key
from civicsky.plans import complaints, mart, weather
from civicsky.scratch import ScratchScope, materialize
from civicsky.sources.keyed import KeyedTable
from civicsky.sources.store import Table
from civicsky.warehouse import (
    MART,
    RAW_COMPLAINTS,
    RAW_WEATHER,
    Warehouse,
    complaints_snapshot,
)

logger = logging.getLogger(__name__)

MART_VERSIONS = "mart_versions"

# Each incremental refresh adds a part directory to the mart; above this limit they are compacted into one.
MAX_MART_PARTS = 16


@dataclass(frozen=True)
class MartRefresh:
    """Refreshes a mart table from the latest complaint `versions` and the weather readings.

    `versions` is a narrow table bucketed by key. It is populated from the `raw` table if one is given.
    """

    target: Table
    versions: KeyedTable
    weather: Table
    raw: Table | None = None

    @classmethod
    def of(cls, warehouse: Warehouse) -> "MartRefresh":
        target, versions, readings, raw = map(
            warehouse.table, (MART, MART_VERSIONS, RAW_WEATHER, RAW_COMPLAINTS)
        )
        return cls(target, build_versions_table(versions), readings, raw)

    @property
    def is_current(self) -> bool:
        """Whether the mart is up to date with its source tables."""
        sources = (self.raw or self.versions.table, self.weather)
        return all(self._reflected(table) == table.version for table in sources)

    def update(self) -> DataFrame:
        """Refresh and return the mart: incrementally if it was built from `versions`, otherwise in full."""
        if self.is_current:
            return self.target.read()
        if self._reflected(self.versions.table) is not None:
            self.refresh_touched_days()
            return self.target.read()
        self._take_in_raw_rows()
        mart_df = self._replace(
            mart.totals(
                complaints.parsed(self.versions.read()).filter(complaints.in_scope())
            )
        )
        self.versions.compact_if_due()
        return mart_df

    def rebuild(self) -> DataFrame:
        """Rebuild the mart from all ingested records, using their snapshot if available, and read it back."""
        if self.raw and (snapshot := complaints_snapshot(self.raw)).stored.exists:
            return self._replace(
                mart.aggregate_staged(complaints.stage_versions(snapshot.read()))
            )
        return self._replace(
            mart.totals(
                complaints.get_current_versions((self.raw or self.versions).read())
            )
        )

    def refresh_touched_days(self) -> list[date]:
        """Overwrite only the dates affected by records loaded since the last refresh, and return those dates.

        Superseded records are found by an exact join against the bucketed `versions` table. Earlier
        raw rows are not scanned, and existing rows are shuffled only if their key was ingested again.
        """
        if self._reflected(self.versions.table) is None:
            raise ValueError(
                f"{self.target.path} was not built from these tables; rebuild it with update()"
            )
        self._take_in_raw_rows()
        old_parts, new_parts = self.versions.table.split_at(
            self._reflected(self.versions.table)
        )
        _, new_weather_parts = self.weather.split_at(self._reflected(self.weather))
        if not new_parts and not new_weather_parts:
            self.target.note(self._source_versions())
            return []

        with ScratchScope():
            updates_df = self.versions.table.read(new_parts)
            deltas_df = materialize(
                mart.compute_deltas(
                    self.versions.rows_sharing_keys(updates_df, old_parts), updates_df
                )
            )
            weather_dates_df = weather.stage(
                self.weather.read(new_weather_parts)
            ).select("obs_date")
            # Safe to collect: there is at most one row per calendar date.
            days = sorted(
                day
                for (day,) in deltas_df.select("complaint_date")
                .union(weather_dates_df)
                .distinct()
                .collect()
            )
            refreshed_df = mart.build_from_totals(
                mart.apply_deltas(
                    self.target.read().filter(
                        build_date_predicate("complaint_date", days)
                    ),
                    deltas_df,
                ),
                weather.stage(
                    self.weather.read().filter(
                        build_date_predicate("date", days, as_text=True)
                    )
                ),
            )
            self.target.replace_where(
                build_date_predicate("complaint_date", days),
                refreshed_df,
                self._source_versions(),
            )
        if len(self.target.parts) > MAX_MART_PARTS:
            self.target.compact(self.target.read())
        self.versions.compact_if_due()
        logger.info("replaced %d days of %s", len(days), self.target.path)
        return days

    def _replace(self, totals_df: DataFrame) -> DataFrame:
        mart_df = mart.build_from_totals(totals_df, weather.stage(self.weather.read()))
        write_result = self.target.replace(mart_df, self._source_versions())
        logger.info("rebuilt %s with %d rows", self.target.path, write_result.count)
        return write_result.rows

    def _take_in_raw_rows(self) -> None:
        if self._versions_lag():
            _, new_parts = self.raw.split_at(
                self.versions.table.notes.get("raw_version", 0)
            )
            self.versions.merge(
                mart.select_mart_inputs(self.raw.read(new_parts)),
                {"raw_version": self.raw.version},
            )

    def _versions_lag(self) -> bool:
        return (
            self.raw is not None
            and self.versions.table.notes.get("raw_version") != self.raw.version
        )

    def _source_versions(self) -> dict[str, dict[str, int]]:
        """Return source version metadata, omitting `versions` if it lags the mart to avoid double-counting deltas."""
        tables = (
            self.raw,
            self.weather,
            None if self._versions_lag() else self.versions.table,
        )
        return {"sources": {table.path: table.version for table in tables if table}}

    def _reflected(self, table: Table) -> int | None:
        return self.target.notes.get("sources", {}).get(table.path)


def build_versions_table(table: Table) -> KeyedTable:
    """Return a keyed table that keeps the latest `mart.select_mart_inputs` row for each complaint."""
    return KeyedTable(table, ["unique_key"], newest_per_key)


def build_date_predicate(
    col_name: str, days: Sequence[date], as_text: bool = False
) -> str:
    """Build a SQL predicate matching `col_name` against `days` that can be pushed down to Parquet scans."""
    literals = ", ".join(f"'{day}'" if as_text else f"DATE '{day}'" for day in days)
    return f"{col_name} IN ({literals})" if days else "false"
