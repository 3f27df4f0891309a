"""Tests for call graph community detection and for finding contacts who visit malls together."""

from itertools import combinations

from mallscope.operators import companions
from mallscope.operators.communities import detect_communities
from mallscope.sources import tables
from tests.support import ANN, BOB, CAT, DAN, make_df, values

EDGES_SCHEMA = "userid string, opp_userid string, part_month string"


def find_reachable_nodes(start, neighbours):
    visited, stack = {start}, [start]
    while stack:
        unvisited = neighbours[stack.pop()] - visited
        visited |= unvisited
        stack += unvisited
    return visited


def test_detects_cliques_and_stars_independently_per_month(spark):
    january_edges = [
        (f"{group}{a}", f"{group}{b}", "202001")
        for group in "abc"
        for a, b in combinations(range(4), 2)
    ]
    january_edges += [("hub", f"leaf{i}", "202001") for i in range(6)]
    january_edges += [(f"r{i}", f"r{(i + 1) % 9}", "202001") for i in range(9)]
    january_communities = values(
        detect_communities(make_df(spark, EDGES_SCHEMA, january_edges)),
        "userid",
        "community",
    )
    assert {
        (user[0], community) for user, community in january_communities if user < "r"
    } == {
        *((group, f"{group}0") for group in "abc"),
        *((initial, "hub") for initial in "hl"),
    }
    two_months_df = detect_communities(
        make_df(
            spark, EDGES_SCHEMA, [("a0", "b0", "202002"), *reversed(january_edges)]
        ).repartition(3)
    )
    assert (
        values(two_months_df.filter("part_month = '202001'"), "userid", "community")
        == january_communities
    )
    assert detect_communities(make_df(spark, EDGES_SCHEMA, [])).collect() == []


def test_companions_require_minimum_overlap_at_same_mall_and_exclude_staff(spark):
    visits = [
        (ANN, "10:00:00", "11:00:00", "20200101"),
        (BOB, "10:40:00", "12:00:00", "20200101"),
        (CAT, "10:40:01", "12:00:00", "20200101"),
        (DAN, "10:00:00", "11:00:00", "20200101", "elsewhere"),
        *(
            (user, "10:00:00", "11:00:00", day)
            for user in (ANN, BOB)
            for day in ("20200107", "20200108", "20200201")
        ),
    ]
    rows = [
        dict(zip(("userid", "enter", "leave", "part_date", "area"), visit))
        for visit in visits
    ]
    visits_df = make_df(spark, tables.TARGET_VISITS, rows, mall="mall", area="center")
    blacklist_df = make_df(
        spark, tables.VISIT_BLACKLIST, [(BOB, "mall")], start_date="20200108"
    )
    call_circle_df = make_df(
        spark,
        tables.CALL_CIRCLE,
        [(ANN, BOB), (BOB, ANN), (CAT, ANN), (ANN, DAN)],
        part_month="202001",
    )
    pairs_df = companions.find_companions(
        companions.exclude_blacklisted_visits(visits_df, blacklist_df), call_circle_df
    )
    actual = values(
        pairs_df, "userid", "opp_userid", "visit_cnt", "together_sec", "last_date"
    )
    assert actual == [(ANN, BOB, 2, 4800, "20200107")]
