"""Merging a map's many entries for one mall, by gate, wing or phase, however far along a street they stretch."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.functions import geo
from mallscope.operators.catalogue import (
    MALL_CATEGORY,
    DEDUP_RADIUS_METRES,
    GRID_SQUARES_PER_RADIUS,
    filter_shopping_places,
)
from mallscope.operators.components import connected_components
from mallscope.operators.joins import join_summary
from mallscope.settings import DEFAULTS, Settings
from mallscope.sources.scratch import materialize

# A gate by direction, a lettered wing, and a numbered gate or phase. They are written backwards and matched against
# the reversed name, which takes one pass however many of them a name ends in.
_REVERSED_SUFFIX_PATTERN = r"\A(?:门[东南西北]|座[a-z]|(?:门号|期)[0-9]++)*+"
_BRACKET_OR_SPACE_PATTERN = r"(?s)[(（].*|[ \t\x{3000}]"
# Coordinates beyond this are no positions, and lie near nothing but themselves.
_MAX_DEGREES = 1e6


def normalise_mall_name(store: Column) -> Column:
    """A mall's name up to its first bracket, in small letters, without spaces and without gate, wing or phase."""
    plain = F.translate(
        F.regexp_replace(store, _BRACKET_OR_SPACE_PATTERN, ""),
        ascii_uppercase,
        ascii_lowercase,
    )
    return F.reverse(F.regexp_replace(F.reverse(plain), _REVERSED_SUFFIX_PATTERN, ""))


def merged_malls(
    poi: DataFrame, settings: Settings = DEFAULTS, metres: float = DEDUP_RADIUS_METRES
) -> DataFrame:
    """One row per real mall: its bare ``name``, its plainest entry unchanged, and ``entry_cnt``.

    Distinct entries with one bare name are the same mall if they are less than ``metres`` apart, also through a
    chain of others. The plainest has the shortest name, and then the most listings.
    """
    entries = (
        filter_shopping_places(poi)
        .filter(F.col("label2") == MALL_CATEGORY)
        .filter("lng IS NOT NULL AND lat IS NOT NULL")
    )
    entries = entries.withColumn("name", normalise_mall_name(F.col("store"))).filter(
        "name <> ''"
    )
    placed = (F.abs("lng") < _MAX_DEGREES) & (F.abs("lat") < _MAX_DEGREES)
    grid = geo.to_grid_cell("lng", "lat", metres / GRID_SQUARES_PER_RADIUS, settings)
    x, y = (
        F.when(placed, value).otherwise(F.hash(own))
        for own, value in zip(("lng", "lat"), grid.values())
    )
    entries = materialize(
        entries.select(*poi.columns, _grid_key(F.col("name"), x, y).alias("square"))
    )

    plainness = F.struct(
        F.length("store"),
        *_nulls_last_key(-F.col("lnum").cast("long")),
        *("store", "lng", "lat"),
        *_nulls_last_key(F.col("addr")),
        *_nulls_last_key(F.col("labels")),
        "lnum",
    )
    # The entries of one square are all within reach of one another, so only squares have to be connected.
    squares = entries.groupBy("square").agg(
        F.min(plainness).alias("entry"), F.count("*").alias("entry_cnt")
    )
    roots = connected_components(
        _build_grid_edges(entries, metres, settings)
    ).withColumnRenamed("node", "square")
    malls = squares.join(roots, "square", "left").groupBy(
        F.coalesce("root", "square").alias("mall")
    )
    malls = malls.agg(
        F.min("entry").alias("entry"), F.sum("entry_cnt").alias("entry_cnt")
    )
    return malls.select(
        "mall.name", *(f"entry.{column}" for column in poi.columns), "entry_cnt"
    )


def _build_grid_edges(
    entries: DataFrame, metres: float, settings: Settings
) -> DataFrame:
    """The pairs of squares that have two positions within reach of each other.

    A position is first held against one position and the bounding box of each square around, which settles nearly
    all pairs. Only the positions of the remaining pairs that face the other square's box are searched for a partner.
    """

    def within_reach(lng: str, lat: str) -> Column:
        return geo.distance_metres("lng", "lat", lng, lat, settings) < metres

    positions = entries.select("square", "lng", "lat").distinct()
    extents = (
        bound(axis).alias(f"{bound.__name__}_{axis}")
        for axis in ("lng", "lat")
        for bound in (F.min, F.max)
    )
    boxes = positions.groupBy(F.col("square").alias("other")).agg(
        F.min(F.struct("lng", "lat")).alias("some"), *extents
    )
    nearest = {
        f"near_{axis}": F.expr(f"least(greatest({axis}, min_{axis}), max_{axis})")
        for axis in ("lng", "lat")
    }
    around = (
        positions.withColumn(
            "x", geo.explode_grid_neighbours("square.x", GRID_SQUARES_PER_RADIUS)
        )
        .withColumn(
            "y", geo.explode_grid_neighbours("square.y", GRID_SQUARES_PER_RADIUS)
        )
        .withColumn("other", _grid_key(F.col("square.name"), F.col("x"), F.col("y")))
        .filter("other <> square")
    )
    facing = (
        join_summary(around, boxes, "other")
        .withColumns(nearest)
        .filter(within_reach("near_lng", "near_lat"))
    )
    pair = F.struct(
        F.least("square", "other").alias("one"),
        F.greatest("square", "other").alias("other"),
    ).alias("pair")
    sure = within_reach("some.lng", "some.lat").alias("sure")
    facing = materialize(
        facing.select(
            pair, (F.col("square") < F.col("other")).alias("first"), "lng", "lat", sure
        )
    )

    settled = facing.filter("sure").select("pair").distinct()
    undecided = join_summary(facing, settled, "pair", "left_anti")
    partners = undecided.filter("NOT first").selectExpr(
        "pair AS opp_pair", "lng AS opp_lng", "lat AS opp_lat"
    )
    found = (F.col("pair") == F.col("opp_pair")) & within_reach("opp_lng", "opp_lat")
    return settled.union(
        undecided.filter("first").join(partners, found, "left_semi").select("pair")
    ).select("pair.*")


def _grid_key(name: Column, x: Column, y: Column) -> Column:
    return F.struct(name.alias("name"), x.alias("x"), y.alias("y"))


def _nulls_last_key(value: Column) -> tuple[Column, Column]:
    return value.isNull(), value
