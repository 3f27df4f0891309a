"""Geospatial expressions using a planar approximation, which is accurate enough within one city."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mallscope.settings import Settings

DEFAULT_DISTRICT = "other"

# Widen grid cells slightly so that floating-point error cannot cause a neighbour to be missed.
_GRID_CELL_MARGIN = 1.001


def is_valid_position(lng: Column, lat: Column) -> Column:
    """Check that coordinates are in range and are not the (0, 0) placeholder for an unknown position."""
    return lng.between(-180, 180) & lat.between(-90, 90) & ((lng != 0) | (lat != 0))


def distance_metres(
    lng: str, lat: str, other_lng: str, other_lat: str, settings: Settings
) -> Column:
    """Return the Euclidean distance between two positions, in metres."""
    dx = (F.col(lng) - F.col(other_lng)) * settings.metres_per_degree_lng
    dy = (F.col(lat) - F.col(other_lat)) * settings.metres_per_degree_lat
    return F.sqrt(dx * dx + dy * dy)


def lookup_district(lng: Column, lat: Column, settings: Settings) -> Column:
    """Return the first district whose bounding box contains the position. Bounds are exclusive."""
    matches = (
        F.when((lng > west) & (lng < east) & (lat > south) & (lat < north), name)
        for name, (west, east, south, north) in settings.districts.items()
    )
    return F.coalesce(*matches, F.lit(DEFAULT_DISTRICT))


def to_grid_cell(
    lng: str, lat: str, radius_metres: float, settings: Settings
) -> dict[str, Column]:
    """Return ``grid_x`` and ``grid_y``. Positions within ``radius_metres`` fall in the same or adjacent cells."""
    cell_size = radius_metres * _GRID_CELL_MARGIN
    return {
        "grid_x": F.floor(F.col(lng) * (settings.metres_per_degree_lng / cell_size)),
        "grid_y": F.floor(F.col(lat) * (settings.metres_per_degree_lat / cell_size)),
    }


def explode_grid_neighbours(coordinate: str, radius_cells: int = 1) -> Column:
    """Explode a grid coordinate into itself and ``radius_cells`` neighbours on each side."""
    return F.explode(
        F.sequence(F.col(coordinate) - radius_cells, F.col(coordinate) + radius_cells)
    )
