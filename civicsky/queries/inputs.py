"""Access to the staging and mart layers derived from a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from civicsky.jobs.refresh import MartRefresh
from civicsky.plans import complaints, mart, slicers, weather
from civicsky.scratch import new_scratch_folder
from civicsky.sources.tables import InputTables
from civicsky.warehouse import RAW_COMPLAINTS, Warehouse


class Inputs(InputTables):
    """Input tables with convenience methods for derived datasets.

    If the directory is a warehouse with an up-to-date mart, results are served from that mart where possible.
    """

    def staged(self, columns: Sequence[str] = complaints.COLUMNS) -> DataFrame:
        """Return the cleaned, deduplicated complaints."""
        return complaints.stage(self.read("raw_complaints"), columns)

    def versions(self) -> DataFrame:
        """Return the current raw version of each staged complaint."""
        return complaints.get_current_versions(self.read("raw_complaints"))

    def daily_weather(self) -> DataFrame:
        return weather.stage(self.read("raw_weather"))

    def totals(self, *grain: str, **choice: str | None) -> DataFrame:
        """Aggregate complaints to just the requested grain, so unused columns are pruned from the scan.

        `choice` holds optional slicer filters; see `slicers.apply_slicers`.
        """
        if choice:
            return mart.roll_up(
                slicers.apply_slicers(
                    self.mart(sorted({*mart.BOROUGH_DAY, *grain})), **choice
                ),
                *grain
            )
        current_mart = self._current_mart() if set(grain) <= set(mart.GRAIN) else None
        return (
            mart.totals(self.versions(), grain)
            if current_mart is None
            else mart.roll_up(current_mart, *grain)
        )

    def mart(self, grain: Sequence[str] = mart.GRAIN) -> DataFrame:
        current_mart = self._current_mart()
        if current_mart is None:
            return mart.build(
                self.read("raw_complaints"), self.read("raw_weather"), grain
            )
        return mart.roll_up_mart(current_mart, grain)

    def stored_mart(self) -> DataFrame:
        """Return the mart as a materialized table, for reports that scan it more than once."""
        current_mart = self._current_mart()
        return (
            MartRefresh.of(self.warehouse()).rebuild()
            if current_mart is None
            else current_mart
        )

    def warehouse(self) -> Warehouse:
        """Create a scratch warehouse seeded with this directory's raw tables and run log."""
        return self.blank_warehouse().create(history=self)

    def blank_warehouse(self) -> Warehouse:
        """Create an empty scratch warehouse."""
        return Warehouse(self.spark, new_scratch_folder(self.spark, "warehouse"))

    def _current_mart(self) -> DataFrame | None:
        if self.plain_path(RAW_COMPLAINTS):
            return None
        refresh = MartRefresh.of(Warehouse(self.spark, self.folder))
        return refresh.target.read() if refresh.is_current else None
