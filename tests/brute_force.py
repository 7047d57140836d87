"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from collections import Counter
from itertools import product

Cell = tuple[int, int]


def flood_fill(cells: list[Cell]) -> dict[Cell, Cell]:
    """Map each cell to the smallest cell in its 8-connected component."""
    unvisited, root_by_cell = set(cells), {}
    for root in sorted(cells):
        frontier = [root]
        while frontier:
            y, x = cell = frontier.pop()
            if cell in unvisited:
                unvisited.remove(cell)
                root_by_cell[cell] = root
                frontier += product((y - 1, y, y + 1), (x - 1, x, x + 1))
    return root_by_cell


def proportional_fit(
    levels: list[tuple], counts: list[int], iterations: int = 300
) -> list[float]:
    """Run iterative proportional fitting to match the observed marginal totals of every factor."""
    fitted = [1.0] * len(counts)
    for factor in list(zip(*levels)) * iterations:
        observed_totals, fitted_totals = Counter(), Counter()
        for level, count, value in zip(factor, counts, fitted):
            observed_totals[level] += count
            fitted_totals[level] += value
        fitted = [
            value * observed_totals[level] / fitted_totals[level]
            for level, value in zip(factor, fitted)
        ]
    return fitted
