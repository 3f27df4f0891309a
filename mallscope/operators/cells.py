"""Match radio cells to malls that have no on-site coverage survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallscope.functions import geo
from mallscope.settings import DEFAULTS, Settings


def match_cells_to_malls(
    cells: DataFrame,
    malls: DataFrame,
    mapped_cells: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign the city's cells to ``malls``, which must have an ``area`` column.

    Each site (a position shared by several cells) is matched to its nearest mall, and each mall keeps
    only its closest sites. ``settings.own_mall`` uses ``mapped_cells`` instead and gets ``store_id`` 0.
    """
    city_cells = cells.filter(F.col("city") == settings.city_code)
    sites = _find_nearest_sites(
        _find_nearest_mall(city_cells, malls, settings), settings
    )
    # An unpartitioned window is safe: only a few sites remain per entry in the manually maintained mall list.
    matched = (
        sites.filter(F.col("store") != settings.own_mall)
        .withColumn("store_id", F.dense_rank().over(Window.orderBy("store")))
        .select(
            F.explode("cells").alias("baseid"),
            "lng",
            "lat",
            "store",
            "store_id",
            "area",
            "dis",
        )
    )
    own_cells = mapped_cells.filter(
        F.col("mall") == settings.own_mall
    ).withColumnRenamed("mall", "store")
    own_cells = own_cells.withColumns(
        {"store_id": F.lit(0), "area": F.lit(settings.own_area), "dis": F.lit(0.0)}
    )
    return matched.unionByName(own_cells).distinct()


def _find_nearest_mall(
    cells: DataFrame, malls: DataFrame, settings: Settings
) -> DataFrame:
    """Return each site's cells (only a few) and its nearest mall in range. A spatial grid makes this an equi-join."""
    max_radius = settings.site_reach_metres
    mall_grid = (
        malls.selectExpr("store", "area", "lng AS mall_lng", "lat AS mall_lat")
        .withColumns(geo.to_grid_cell("mall_lng", "mall_lat", max_radius, settings))
        .withColumn("grid_x", geo.explode_grid_neighbours("grid_x"))
        .withColumn("grid_y", geo.explode_grid_neighbours("grid_y"))
    )
    return (
        cells.withColumns(geo.to_grid_cell("lng", "lat", max_radius, settings))
        .join(mall_grid, ["grid_x", "grid_y"])
        .withColumn(
            "metres",
            geo.distance_metres("lng", "lat", "mall_lng", "mall_lat", settings),
        )
        .filter(F.col("metres") < max_radius)
        .groupBy("lng", "lat")
        .agg(
            F.collect_set("baseid").alias("cells"),
            F.min(F.struct("metres", "store", "area")).alias("nearest"),
        )
        .select("lng", "lat", "cells", "nearest.*")
    )


def _find_nearest_sites(sites: DataFrame, settings: Settings) -> DataFrame:
    """Return each mall's nearest sites, within a radius that shrinks once closer sites cover the mall."""
    inner_radius = settings.site_close_metres
    middle_radius = settings.site_near_metres
    by_distance = Window.partitionBy("store", "area").orderBy("metres", "lng", "lat")
    preceding_rows = by_distance.rowsBetween(Window.unboundedPreceding, -1)
    distance = F.col("dis")
    radius = (
        F.when(
            F.count_if(distance <= inner_radius).over(preceding_rows) >= 2, inner_radius
        )
        .when(
            F.count_if((distance > inner_radius) & (distance <= middle_radius)).over(
                preceding_rows
            )
            >= 1,
            middle_radius,
        )
        .otherwise(settings.site_reach_metres)
    )
    return (
        sites.withColumn("dis", F.round("metres", 2))
        .withColumns({"place": F.row_number().over(by_distance), "radius": radius})
        .filter(
            (F.col("place") <= settings.sites_per_mall) & (distance < F.col("radius"))
        )
    )
