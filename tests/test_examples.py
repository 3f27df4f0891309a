"""Tests for selecting prospects as negative training examples."""

import pytest

from mallscope.operators import models, ranking
from mallscope.sources import tables
from tests.support import get_executed_plan, make_df, values

WEEK = {"start_date": "20200101", "end_date": "20200107"}


@pytest.mark.parametrize("large_group", [2, 1000])
def test_selects_top_prospects_by_social_similarity_without_sorting_features(
    spark, monkeypatch, large_group
):
    monkeypatch.setattr(ranking, "LARGE_GROUP_ROWS", large_group)
    # "y" counts as a contact but ranks with the zero scores, and the two "b" rows tie at the cutoff.
    similarities = [
        ("z", 0.9),
        ("y", 1e-12),
        (None, 0.0),
        ("a", 0.0),
        ("b", 0.0),
        ("b", 0.0),
        ("c", 0.0),
        ("A", None),
    ]
    rows = [{"userid": user, "social_sim": sim} for user, sim in similarities]
    next_week = {"start_date": "20200108", "end_date": "20200114"}
    rows += [
        next_week | {"userid": user, "social_sim": sim}
        for user, sim in [("q", 0.1), ("r", None), ("s", None)]
    ]
    examples_df = models.build_training_examples(
        make_df(spark, tables.FEATURES, rows, part_type="target", **WEEK)
    )
    assert values(examples_df, "userid") == [None, "a", "b", "b", "q", "r", "z"]
    assert "Window" not in get_executed_plan(examples_df).split("BroadcastExchange")[0]
