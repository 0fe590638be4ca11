"""Geospatial helpers for bounding boxes, grid cells and distances."""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
CELL = ("cell_lat", "cell_lon")


@dataclass(frozen=True)
class Area:
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def contains(
        self, latitude: str = "latitude", longitude: str = "longitude"
    ) -> Column:
        """Check containment: false if either coordinate is outside, else null if either is null."""
        return F.col(latitude).between(self.south, self.north) & F.col(
            longitude
        ).between(self.west, self.east)


MONITORED_AREA = Area(south=-11.0, north=6.0, west=95.0, east=141.0)


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are within their valid ranges."""
    return (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)


def grid_cell(cells_per_degree: float | Column) -> list[Column]:
    """Return ``cell_lat`` and ``cell_lon`` for the grid cell containing a row's coordinates."""
    return [
        F.floor(F.col(axis) * cells_per_degree).cast("int").alias(name)
        for axis, name in zip(("latitude", "longitude"), CELL)
    ]


def cell_index(cells_per_degree: int) -> Column:
    """Return a unique index ordered by ``cell_lat``, then ``cell_lon``, with gaps between rows."""
    return F.col("cell_lat").cast("bigint") * (400 * cells_per_degree) + F.col(
        "cell_lon"
    )


def explode_neighbour_cells() -> Column:
    """Explode a row into its own cell, flagged by ``is_home``, and its eight neighbours."""
    cells = [
        F.struct(
            (F.col("cell_lat") + lat_offset).alias("cell_lat"),
            (F.col("cell_lon") + lon_offset).alias("cell_lon"),
            F.lit(lat_offset == lon_offset == 0).alias("is_home"),
        )
        for lat_offset, lon_offset in product((-1, 0, 1), repeat=2)
    ]
    return F.inline(F.array(*cells))
