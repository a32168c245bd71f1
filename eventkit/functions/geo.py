"""City box and grid-cell arithmetic.

The box and the grid are parameters; the defaults are a box around New York with
a step of 1/1024 degree. All values are binary fractions, so float and double
arithmetic give exact results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """An inclusive longitude/latitude box cut into square cells."""

    west: float = -74.25
    east: float = -73.625
    south: float = 40.5
    north: float = 41.0
    cells_per_degree: int = 1024

    @property
    def columns(self) -> int:
        return int(round((self.east - self.west) * self.cells_per_degree))

    @property
    def rows(self) -> int:
        return int(round((self.north - self.south) * self.cells_per_degree))


NYC = Grid()


def _d(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def in_box(lon, lat, grid: Grid = NYC) -> Column:
    """True when the point lies inside the inclusive box; false when outside or
    when a coordinate is null (never null itself)."""
    lon, lat = _d(lon), _d(lat)
    inside = lon.between(grid.west, grid.east) & lat.between(grid.south, grid.north)
    return F.coalesce(inside, F.lit(False))


def ride_in_box(grid: Grid = NYC) -> Column:
    """A ride event is usable when both its pickup and drop-off points are inside."""
    return in_box("start_lon", "start_lat", grid) & in_box("end_lon", "end_lat", grid)


def event_lon() -> Column:
    """Longitude of an event's own point: pickup for a START, drop-off for an END."""
    return F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))


def event_lat() -> Column:
    return F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))


def cell_id(lon, lat, grid: Grid = NYC) -> Column:
    """Grid cell of a point, x + columns * y; null outside the box. Points on the
    east or north edge belong to the last column or row."""
    lon_d, lat_d = _d(lon), _d(lat)
    x = F.least(F.floor((lon_d - F.lit(grid.west)) * grid.cells_per_degree), F.lit(grid.columns - 1))
    y = F.least(F.floor((lat_d - F.lit(grid.south)) * grid.cells_per_degree), F.lit(grid.rows - 1))
    return F.when(in_box(lon_d, lat_d, grid), (x + F.lit(grid.columns) * y).cast("int"))


def cell_lon(cell, grid: Grid = NYC) -> Column:
    """Longitude of a cell's centre."""
    c = F.col(cell) if isinstance(cell, str) else cell
    x = F.pmod(c, F.lit(grid.columns))
    return F.lit(grid.west) + (x.cast("double") + 0.5) / grid.cells_per_degree


def cell_lat(cell, grid: Grid = NYC) -> Column:
    """Latitude of a cell's centre."""
    c = F.col(cell) if isinstance(cell, str) else cell
    y = F.floor(c / F.lit(grid.columns))
    return F.lit(grid.south) + (y.cast("double") + 0.5) / grid.cells_per_degree
