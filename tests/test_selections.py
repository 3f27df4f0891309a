import pytest

from mallscope.plans import selections
from mallscope.sources import tables
from tests.support import ANN, BOB, CAT, DAN, make_df, values


def test_filters_combine_and_tolerate_floating_point_error(spark, work):
    rows = [
        {"userid": ANN, "loyalty": 4.0 + 1e-12},
        {"userid": BOB, "loyalty": 5.0},
        {"userid": CAT, "loyalty": None},
        {
            "userid": DAN,
            "loyalty": 9.0,
            "start_date": "20200108",
            "end_date": "20200114",
        },
    ]
    work.write(
        tables.VIP_PORTRAIT,
        make_df(
            spark, tables.VIP_PORTRAIT, rows, start_date="20200101", end_date="20200107"
        ),
    )

    def select_user_ids(**filters):
        return values(
            selections.select(work, selections.VIP_PORTRAIT, **filters), "userid"
        )

    assert select_user_ids() == [ANN, BOB, CAT, DAN]
    assert select_user_ids(loyalty=">4") == [BOB, DAN]
    assert select_user_ids(loyalty=[">= 4", "<5.5"]) == [ANN, BOB]
    assert select_user_ids(loyalty="!=5") == [ANN, DAN]
    assert select_user_ids(start="20200109", end="20200110") == [DAN]
    assert select_user_ids(start="20200107", end="20200108") == []
    assert select_user_ids(loyalty="<9", limit=1) == [BOB]


@pytest.mark.parametrize(
    "filters",
    [
        {"salary": ">1"},
        {"loyalty": "4"},
        {"loyalty": "=>4"},
        {"loyalty": ">4 or 1=1"},
        {"loyalty": ">NaN"},
        {"start": "20200230"},
        {"limit": -1},
    ],
)
def test_invalid_filters_are_rejected_before_reading_data(work, filters):
    with pytest.raises(ValueError):
        selections.select(work, selections.VIP_PORTRAIT, **filters)


def test_basic_info_reads_cohort_table_unless_type_is_all(spark, work):
    people = [
        {"userid": ANN, "part_type": "vip"},
        {"userid": BOB, "part_type": "target", "gender": "2"},
        (CAT,),
    ]
    for table, rows in (
        (tables.BASIC_INFO, people),
        (tables.BASIC_INFO_COHORT, people[:2]),
    ):
        work.write(table, make_df(spark, table, rows, gender="1", part_month="202001"))

    def select_user_ids(**filters):
        return values(
            selections.select(work, selections.BASIC_INFO, **filters), "userid"
        )

    assert select_user_ids(type="both", month="202001") == [ANN, BOB]
    assert select_user_ids(type="vip") == [ANN]
    assert select_user_ids(gender="w") == select_user_ids(gender="female") == [BOB]
    assert select_user_ids(type="all", gender="m") == [ANN, CAT]
    with pytest.raises(ValueError):
        select_user_ids(type="staff")
