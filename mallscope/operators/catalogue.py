"""Build the shop catalogue and mall list from collected points of interest (POIs)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.functions import geo
from mallscope.settings import DEFAULTS, Settings
from mallscope.sources.scratch import materialize

# The map provider's categories: shopping, malls, and the kinds of shop found in malls. Each second-level
# category maps to the third-level categories to keep, or to None to keep them all.
SHOPPING_CATEGORY = "购物服务"
MALL_CATEGORY = "商场"
MALL_RELATED_CATEGORIES = {
    MALL_CATEGORY: None,
    "个人用品/化妆品店": None,
    "服装鞋帽皮具店": None,
    "体育用品店": None,
    "特色商业街": ("步行街", "特色商业街"),
    "专卖店": ("儿童用品店", "礼品饰品店", "珠宝首饰工艺品"),
}
# The name suffix of a trading firm, and the provider's placeholder for an unknown address.
TRADING_FIRM_KEYWORD = "商行"
UNKNOWN_ADDRESS = "[]"

DEDUP_RADIUS_METRES = 300.0
GRID_SQUARES_PER_RADIUS = 2
# Stripped when normalising mall names: whitespace and parenthesised text (even if unclosed), and suffixes for
# a gate (by direction or number), a lettered wing or a building phase.
NAME_NOISE_PATTERN = r"[(（][^()（）]*+[)）]?|[\s\p{Z}]"
NAME_SUFFIX_PATTERN = (
    r"(?:[东南西北]{1,2}门|[0-9]+号门|[a-z]座|[0-9一二三四五六七八九十]+期)+$"
)


def with_categories(poi: DataFrame) -> DataFrame:
    """Split the first category path into ``label1`` to ``label3``. Missing levels are null."""
    levels = F.split(F.substring_index("labels", "|", 1), ";")
    return poi.withColumns(
        {f"label{level + 1}": F.get(levels, level) for level in range(3)}
    )


def filter_shopping_places(poi: DataFrame) -> DataFrame:
    """Return distinct shopping POIs, excluding those with the unknown-address placeholder."""
    not_placeholder_address = ~F.col("addr").eqNullSafe(UNKNOWN_ADDRESS)
    return with_categories(poi.distinct()).filter(
        (F.col("label1") == SHOPPING_CATEGORY) & not_placeholder_address
    )


def count_shops_by_category(poi: DataFrame) -> DataFrame:
    """Count the named shopping POIs in each category."""
    return (
        filter_shopping_places(poi)
        .groupBy("label2", "label3")
        .agg(F.count("store").alias("shop_cnt"))
    )


def build_shop_catalogue(poi: DataFrame) -> DataFrame:
    """Return shopping POIs in mall-related categories, excluding trading firms."""
    is_mall_related = F.lit(False)
    for label2, subcategories in MALL_RELATED_CATEGORIES.items():
        is_mall_related |= (F.col("label2") == label2) & (
            F.col("label3").isin(*subcategories) if subcategories else True
        )
    is_trading_firm = F.col("store").endswith(TRADING_FIRM_KEYWORD).eqNullSafe(True)
    return (
        filter_shopping_places(poi)
        .filter(is_mall_related & ~is_trading_firm)
        .drop("label1")
    )


def with_district(malls: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``area``, the city district of each mall."""
    return malls.withColumn(
        "area", geo.lookup_district(F.col("lng"), F.col("lat"), settings)
    )


def main_malls(malls: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the malls located in one of the main districts."""
    return with_district(malls, settings).filter(F.col("area") != geo.DEFAULT_DISTRICT)


def distinct_malls(
    poi: DataFrame,
    settings: Settings = DEFAULTS,
    radius_metres: float = DEDUP_RADIUS_METRES,
) -> DataFrame:
    """Deduplicate POIs to one entry per physical mall, using the mall list schema.

    Map data lists a mall once per gate, wing, phase and spelling, so names are normalised to ignore these suffixes,
    case, whitespace and parenthesised text. An entry is dropped if a higher-ranked entry with the same normalised
    name lies within ``radius_metres``, or if a higher-ranked remaining entry has the same position and address.
    Ranking prefers entries with an address, then more listings, then a shorter name. Distant branches of a chain
    stay separate, and in a series of nearby matches each entry that ranks first within its own radius is kept.
    """
    # Entries in a grid cell are all within the radius of each other, so only the best per name is a candidate.
    # Joining candidates to nearby entries then takes at most 25 comparisons per entry, regardless of duplicates.
    entries = _clean_mall_entries(poi).withColumns(
        geo.to_grid_cell(
            "lng", "lat", radius_metres / GRID_SQUARES_PER_RADIUS, settings
        )
    )
    blocking_keys = ["name", "grid_x", "grid_y"]
    distinct_entries = materialize(
        entries.select(*blocking_keys, _entry_sort_key().alias("rival")).distinct()
    )
    candidates = (
        distinct_entries.groupBy(*blocking_keys)
        .agg(F.min("rival").alias("entry"))
        .withColumn(
            "grid_x", geo.explode_grid_neighbours("grid_x", GRID_SQUARES_PER_RADIUS)
        )
        .withColumn(
            "grid_y", geo.explode_grid_neighbours("grid_y", GRID_SQUARES_PER_RADIUS)
        )
    )
    within_radius = (
        geo.distance_metres(
            "entry.lng", "entry.lat", "rival.lng", "rival.lat", settings
        )
        <= radius_metres
    )
    best_in_radius = (
        candidates.join(distinct_entries, blocking_keys)
        .filter(within_radius)
        .groupBy("entry")
        .agg(F.min("rival").alias("best"))
        .filter(F.col("entry") == F.col("best"))
    )
    location_keys = [
        F.col("entry.lng"),
        F.col("entry.lat"),
        F.coalesce("entry.addr", "entry.store"),
    ]
    deduplicated = (
        best_in_radius.groupBy(*location_keys)
        .agg(F.min("entry").alias("entry"))
        .select("entry.*")
    )
    return with_district(
        deduplicated.select(*poi.columns, "label2", "label3"), settings
    )


def _clean_mall_entries(poi: DataFrame) -> DataFrame:
    """Return cleaned mall entries that have a name and valid coordinates, adding the normalised ``name``."""
    address = F.trim("addr")
    cleaned = poi.withColumns(
        {
            "store": F.btrim("store", F.lit(" \t\u3000")),
            "labels": F.trim("labels"),
            "addr": F.when(~address.isin(UNKNOWN_ADDRESS, ""), address),
        }
    )
    return (
        with_categories(cleaned)
        .filter(
            (F.col("label1") == SHOPPING_CATEGORY) & (F.col("label2") == MALL_CATEGORY)
        )
        .filter(geo.is_valid_position(F.col("lng"), F.col("lat")))
        .withColumn(
            "name",
            F.regexp_replace(
                F.lower(F.regexp_replace("store", NAME_NOISE_PATTERN, "")),
                NAME_SUFFIX_PATTERN,
                "",
            ),
        )
        .filter((F.col("name") != "") & ~F.col("name").endswith(TRADING_FIRM_KEYWORD))
    )


def _entry_sort_key() -> Column:
    """Pack an entry into a struct that sorts the preferred entry first."""
    return F.struct(
        F.isnull("addr").alias("lacks_address"),
        (-F.coalesce("lnum", F.lit(0)).cast("long")).alias("fewer_listings"),
        F.length("store").alias("name_length"),
        *("store", "lng", "lat", "addr", "labels", "lnum", "label2", "label3"),
    )
