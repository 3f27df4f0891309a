import math
import random

import duckdb
import pytest

from mallscope.operators import catalogue, cells, namesakes
from mallscope.queries import places
from mallscope.queries.sql import build_sql_statement
from mallscope.sources import tables
from tests.support import assert_same_rows, make_df, fetch_sql_rows, values

MALL_CATEGORY_PATH = "购物服务;商场;购物中心"
DEGREES_PER_METRE = 1 / 111195


def make_poi_df(spark, *rows):
    return make_df(
        spark,
        tables.POI,
        list(rows),
        labels=MALL_CATEGORY_PATH,
        addr="Main Street 1",
        lng=126.65,
        lat=45.75,
        lnum=1,
    )


def test_shop_catalogue_filters_on_first_category_path_and_allows_null_name_and_address(
    spark,
):
    poi_df = make_poi_df(
        spark,
        {"store": "kept"},
        {"store": "kept"},
        {"store": None, "addr": None},
        {"store": "jeweller", "labels": "购物服务;专卖店;珠宝首饰工艺品|饮食"},
        {"store": "short path", "labels": "购物服务;商场"},
        {"store": "second path", "labels": f"饮食;小吃;面馆|{MALL_CATEGORY_PATH}"},
        {"store": "other shop", "labels": "购物服务;专卖店"},
        {"store": "no address", "addr": "[]"},
        {"store": "某商行"},
        {"store": "no labels", "labels": None},
    )
    assert values(catalogue.build_shop_catalogue(poi_df), "store") == [
        None,
        "jeweller",
        "kept",
        "short path",
    ]


def test_deduplicates_malls_and_preserves_separate_branches(spark):
    poi_df = make_poi_df(
        spark,
        *[{"store": "Grand Plaza"}] * 3,
        {"store": "GRAND  PLAZA ", "addr": "[]", "lnum": 9},
        {
            "store": "Grand Plaza(北门)",
            "addr": "North Lane",
            "lat": 45.75 + 290 * DEGREES_PER_METRE,
        },
        {
            "store": "Grand Plaza（二期）",
            "addr": "South Lane",
            "lat": 45.75 - 290 * DEGREES_PER_METRE,
        },
        {"store": "The Old Grand Plaza"},
        {
            "store": "Grand Plaza(江北店)",
            "addr": "River Road",
            "lng": 126.5,
            "lat": 45.81,
        },
        {
            "store": "Next Door",
            "addr": "Main Street 3",
            "labels": f" {MALL_CATEGORY_PATH}",
            "lnum": None,
        },
        {"store": "Nowhere", "lng": 0.0, "lat": 0.0},
        {"store": "Unplaced", "lng": None},
        {"store": None},
        {"store": "某商行 "},
        {"store": "Noodles", "labels": "饮食;小吃;面馆"},
    )
    assert values(catalogue.distinct_malls(poi_df), "store", "area") == [
        ("Grand Plaza", "center"),
        ("Grand Plaza(江北店)", "songbei"),
        ("Next Door", "center"),
    ]


def test_deduplicated_sample_contains_each_named_mall_once(
    spark, sample_dir, sample_db
):
    expected = fetch_sql_rows(sample_db, build_sql_statement("named_malls"))
    deduplicated_df = catalogue.distinct_malls(
        spark.read.parquet(f"{sample_dir}/poi.parquet")
    )
    assert_same_rows(deduplicated_df.select("store", "lng", "lat"), expected)


@pytest.mark.parametrize("shift", [0, 0.0007, 0.0019])
def test_deduplication_matches_pairwise_reference_across_coordinate_offsets(
    spark, shift
):
    rng = random.Random(3)
    entries = [
        (rng.choice("aab"), rng.random() / 20, rng.random() / 30, listings)
        for listings in range(300)
    ]
    shifted_entries = [
        (name, 126.6 + east + shift, 45.7 + north + shift, lnum)
        for name, east, north, lnum in entries
    ]
    poi_df = make_poi_df(
        spark,
        *(
            dict(zip(("store", "lng", "lat", "lnum"), entry))
            for entry in shifted_entries
        ),
    )

    def supersedes(a, b):
        return (
            a[0] == b[0]
            and a[3] > b[3]
            and math.hypot((a[1] - b[1]) * 77521, (a[2] - b[2]) * 111195) <= 300
        )

    expected = [
        entry[3]
        for entry in entries
        if not any(supersedes(other, entry) for other in entries)
    ]
    assert values(catalogue.distinct_malls(poi_df), "lnum") == expected


def test_chained_gate_and_wing_entries_keep_top_ranked_within_radius(spark):
    names = [
        "Long Mall",
        "long mallB座",
        "Long Mall2期(北",
        "Long\u3000Mall12号门",
        "Long MallC座东门\t",
        "南门",
    ]
    rows = [
        {"store": name, "lnum": lnum, "lat": 45.75 + 250 * index * DEGREES_PER_METRE}
        for index, (name, lnum) in enumerate(zip(names, [9, 8, 7, 1, 2, 5]))
    ]
    assert values(catalogue.distinct_malls(make_poi_df(spark, *rows)), "store") == [
        "Long Mall",
        "Long MallC座东门",
    ]


def test_province_mall_list_keeps_fewer_than_half_of_distinct_pois(spark, sample_dir):
    mall_count = places.province_mall_list(spark, sample_dir).count()
    poi_count = spark.read.parquet(f"{sample_dir}/mall_poi.parquet").distinct().count()
    assert (
        catalogue.distinct_malls(
            spark.read.parquet(f"{sample_dir}/poi.parquet")
        ).count()
        < mall_count
        < poi_count / 2
    )


def test_transitive_mall_merge_matches_sql_reference(spark):
    rng = random.Random(5)
    base_names = ["Long Mall", "long\tmall", "É", "é", "7", ""]
    suffixes = ["", "", "东门", "B座", "12期", "3号门", "（北", "门"]
    rows = [
        {
            "store": rng.choice(base_names) + "".join(rng.choices(suffixes, k=2)),
            "lng": 126.6 + rng.random() / 30,
            "lat": 45.7 + rng.random() / 50,
            "lnum": rng.choice([None, 1, 2]),
            "addr": rng.choice([None, "", "[]", "Main Street 1"]),
        }
        for _ in range(1200)
    ]
    rows += [
        {"store": "Street", "lat": 45.0 + 299 * step * DEGREES_PER_METRE}
        for step in range(60)
    ] + rows[:50]
    poi_df = make_poi_df(spark, *rows)
    connection = duckdb.connect()
    for name in ("poi", "mall_poi"):
        connection.register(name, poi_df.toArrow())
    expected = fetch_sql_rows(connection, build_sql_statement("merged_malls"))
    assert_same_rows(namesakes.merged_malls(poi_df), expected)
    assert [row["entry_cnt"] for row in expected if row["name"] == "street"] == [60]


def test_entries_with_invalid_coordinates_or_very_long_names_are_not_merged(spark):
    rows = [
        {"store": "a", "lng": lng} for lng in (math.nan, math.inf, 1e300, 126.6)
    ] + [{"store": "b" + "东门" * 50_000}]
    assert values(namesakes.merged_malls(make_poi_df(spark, *rows)), "name") == list(
        "aaaab"
    )


def run_cell_matching(spark, malls, cell_rows, mapped_cells=()):
    return cells.match_cells_to_malls(
        make_df(spark, tables.CELL_INFO, cell_rows, city="2301"),
        make_df(
            spark,
            "store string, lng double, lat double, area string",
            malls,
            area="center",
        ),
        make_df(spark, tables.MALL_CELL_INFO, list(mapped_cells)),
    )


def test_match_radius_shrinks_as_closer_sites_are_found(spark):
    expected_distances = {
        (50, 100, 150): [50, 100],
        (40, 60, 99, 100): [40, 60, 99],
        (100, 180, 250): [100, 180],
        (120, 179, 180): [120, 179],
        (90, 200, 299, 301): [90, 200, 299],
        (10, 20, 30, 40, 50, 60): [10, 20, 30, 40, 50],
        (299.999,): [],
    }
    longitudes = {
        sites: 126.0 + index / 10 for index, sites in enumerate(expected_distances)
    }
    malls = [(str(sites), lng, 45.75) for sites, lng in longitudes.items()]
    cell_rows = [
        ("cell", lng, 45.75 + metres * DEGREES_PER_METRE)
        for sites, lng in longitudes.items()
        for metres in sites
    ]
    matches = values(run_cell_matching(spark, malls, cell_rows), "store", "dis")
    assert {
        sites: [dis for store, dis in matches if store == str(sites)]
        for sites in expected_distances
    } == expected_distances


def test_sites_are_ranked_by_exact_distance_and_filtered_by_rounded_distance(spark):
    cell_rows = [
        ("nearer", 126.6, 45.75 + 180.001 * DEGREES_PER_METRE),
        ("farther", 126.6, 45.75 - 180.003 * DEGREES_PER_METRE),
    ]
    assert values(
        run_cell_matching(spark, [("mall", 126.6, 45.75)], cell_rows), "baseid", "dis"
    ) == [("nearer", 180.0)]


def test_site_matches_one_mall_and_own_mall_keeps_mapped_cells(spark):
    malls = [
        ("b", 126.6, 45.75),
        ("a", 126.6, 45.75),
        ("a", 126.6, 45.75),
        ("outlets", 126.5, 45.81),
    ]
    cell_rows = [
        ("c1", 126.6, 45.75),
        ("c2", 126.6, 45.75),
        ("c3", 126.6, 45.75, "2302"),
        ("c4", 126.5, 45.81),
    ]
    mapped_cells = [
        ("outlets", "c1", 126.5, 45.81),
        ("outlets", "c1", 126.5, 45.81),
        ("a", "c9", 126.6, 45.75),
    ]
    assert values(
        run_cell_matching(spark, malls, cell_rows, mapped_cells),
        "baseid",
        "store",
        "store_id",
        "area",
    ) == [
        ("c1", "a", 1, "center"),
        ("c1", "outlets", 0, "songbei"),
        ("c2", "a", 1, "center"),
    ]
