"""Queries for shops, malls and the radio cells that serve them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallscope.operators import catalogue
from mallscope.plans import places
from mallscope.plans.history import HistoryWorkspace
from mallscope.sources import tables


def shop_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the distinct shops in mall-related categories to CSV and return them."""
    history = HistoryWorkspace(spark, data_dir)
    return places.export_shop_catalogue(history, history.folder("shop_catalogue"))


def count_shops_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shops per category to help select the categories to analyse."""
    history = HistoryWorkspace(spark, data_dir)
    return places.export_category_counts(
        history, history.folder("shop_category_counts")
    )


def deduplicate_malls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate malls by name and proximity, count the merged records, and export the result to CSV."""
    history = HistoryWorkspace(spark, data_dir)
    return places.export_mall_candidates(history, history.folder("mall_candidates"))


def province_mall_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated malls of the whole province from both point-of-interest datasets."""
    return places.province_malls(HistoryWorkspace(spark, data_dir))


def mall_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed mall with its district, and write those in the main districts to the main mall list."""
    history = HistoryWorkspace(spark, data_dir)
    places.main_malls(history)
    return catalogue.with_district(history.read(tables.MALLS)).select(
        "store", "lng", "lat", "area"
    )


def cell_mall_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the radio cells that serve each main mall, with their distance from it in metres."""
    history = HistoryWorkspace(spark, data_dir)
    places.cell_mall_match(history)
    return history.read(tables.CELL_MALL_MATCH)
