"""Jobs for shops, malls and the cells that serve them. They run when the map data changes rather than per period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mallscope.operators import catalogue, cells, namesakes
from mallscope.plans.workspace import Workspace
from mallscope.sources import tables
from mallscope.sources.exports import write_csv


def export_shop_catalogue(work: Workspace, folder: str) -> DataFrame:
    """Export the shops in mall-related categories as CSV."""
    return write_csv(catalogue.build_shop_catalogue(work.read(tables.POI)), folder)


def export_category_counts(work: Workspace, folder: str) -> DataFrame:
    """Export shop counts per category as CSV."""
    return write_csv(catalogue.count_shops_by_category(work.read(tables.POI)), folder)


def export_mall_candidates(work: Workspace, folder: str) -> DataFrame:
    """Export deduplicated malls with their merged record counts, for review as candidates for the mall list."""
    return write_csv(
        namesakes.merged_malls(_read_all_places(work), work.settings), folder
    )


def province_malls(work: Workspace) -> DataFrame:
    """Return the province's cleaned, deduplicated malls and their districts, in the mall list schema."""
    return catalogue.distinct_malls(_read_all_places(work), work.settings)


def main_malls(work: Workspace) -> None:
    """Write the malls in the main districts."""
    work.write(
        tables.MAIN_MALLS, catalogue.main_malls(work.read(tables.MALLS), work.settings)
    )


def cell_mall_match(work: Workspace) -> None:
    """Write the mapping from cells to the main malls they serve."""
    matches = cells.match_cells_to_malls(
        work.read(tables.CELL_INFO),
        work.read(tables.MAIN_MALLS),
        work.read(tables.MALL_CELL_INFO),
        work.settings,
    )
    work.write(tables.CELL_MALL_MATCH, matches)


def _read_all_places(work: Workspace) -> DataFrame:
    """Return the union of the city's points of interest and the province's shopping centres."""
    return work.read(tables.POI).unionByName(work.read(tables.MALL_POI))
