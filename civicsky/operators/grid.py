"""Connected-component labelling on a grid of map cells."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsky.scratch import materialize

# Factor by which the tile side length grows on each pass.
_TILES_PER_SIDE = 8


def label_connected_cells(
    cells: DataFrame, rows: range, columns: range, tile_size: int = 64
) -> DataFrame:
    """Add `spot_y` and `spot_x`: the first cell, in row-major order, of each cell's connected component.

    `cells` is unique on (`cell_y`, `cell_x`), which lie in `rows` and `columns`. Cells that share an edge
    or a corner are adjacent. Components are first found within small tiles. Each later pass uses larger
    tiles and processes only the edges that previously crossed a tile boundary, so the number of passes
    is logarithmic in the grid width and independent of the longest path.
    """
    width = (
        len(columns) + 1
    )  # A padding column prevents adjacency from wrapping around row ends.
    cell_id = (F.col("cell_y") - rows.start).cast("long") * width + (
        F.col("cell_x") - columns.start
    )
    labelled = materialize(cells.withColumn("cell", cell_id)).withColumn(
        "area", F.col("cell")
    )

    while True:
        root_mapping = _merge_adjacent_areas(
            _find_adjacent_areas(labelled, width, tile_size), ["tile_y", "tile_x"]
        )
        labelled = (
            labelled.join(root_mapping, "area", "left")
            .withColumn("area", F.coalesce("root", "area"))
            .drop("root")
        )
        if tile_size >= max(len(rows), len(columns)):
            break
        labelled = materialize(labelled)
        tile_size = tile_size * _TILES_PER_SIDE

    return labelled.select(
        *cells.columns,
        (F.floor(F.col("area") / width) + rows.start).cast("int").alias("spot_y"),
        (F.col("area") % width + columns.start).cast("int").alias("spot_x"),
    )


def _find_adjacent_areas(labelled: DataFrame, width: int, tile_size: int) -> DataFrame:
    """Return pairs of different components that are adjacent within the same tile."""

    def get_tile_coords(cell_col: str) -> tuple[Column, Column]:
        return F.floor(F.col(cell_col) / (width * tile_size)), F.floor(
            F.col(cell_col) % width / tile_size
        )

    forward_neighbours = F.array(
        *(F.col("cell") + offset for offset in (1, width - 1, width, width + 1))
    )
    neighbours = labelled.select(
        F.col("cell").alias("neighbour"), F.col("area").alias("other")
    )
    (tile_y, tile_x), (other_y, other_x) = get_tile_coords("cell"), get_tile_coords(
        "neighbour"
    )
    return (
        labelled.select(
            "cell", "area", F.explode(forward_neighbours).alias("neighbour")
        )
        .join(neighbours, "neighbour")
        .filter(
            (F.col("area") != F.col("other"))
            & (tile_y == other_y)
            & (tile_x == other_x)
        )
        .select(tile_y.alias("tile_y"), tile_x.alias("tile_x"), "area", "other")
    )


def _merge_adjacent_areas(edges: DataFrame, tile_cols: Sequence[str]) -> DataFrame:
    """Map each non-root `area` to its `root`, the smallest label connected to it within its tile."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def union_find(tile_edges: pa.Table) -> pa.Table:
        parent: dict[int, int] = {}

        def find_root(area: int) -> int:
            while area in parent:
                parent[area] = parent.get(parent[area], parent[area])
                area = parent[area]
            return area

        for edge in zip(
            tile_edges["area"].to_pylist(), tile_edges["other"].to_pylist()
        ):
            low, high = sorted(map(find_root, edge))
            if low != high:
                parent[high] = low
        areas = list(parent)
        roots = [find_root(area) for area in areas]
        return pa.table(
            {"area": pa.array(areas, pa.int64()), "root": pa.array(roots, pa.int64())}
        )

    return edges.groupBy(*tile_cols).applyInArrow(union_find, "area long, root long")
