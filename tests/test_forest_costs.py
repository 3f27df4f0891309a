"""Tests that random forest models, which are large, avoid unnecessary serialization and traversal."""

import pytest
from pyspark.ml.classification import RandomForestClassificationModel

from mallscope.operators import models
from mallscope.operators.features import FEATURES
from tests.support import get_executed_plan, values


@pytest.fixture
def examples(spark):
    """Return training examples in which every feature equals the label."""
    base_exprs = (
        "string(id) AS userid",
        "'20200101' AS start_date",
        "int(id % 2) AS label",
    )
    feature_exprs = (f"double(id % 2) AS {name}" for name in FEATURES)
    return spark.range(40, numPartitions=1).selectExpr(
        *base_exprs, "1 AS copies", "'train' AS split", *feature_exprs
    )


def test_fit_forest_drops_training_summary_without_saving_model(examples, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassificationModel,
        "save",
        lambda *_: pytest.fail("the forest was saved"),
    )
    model = models.fit_forest(examples)
    assert not model.stages[-1].hasSummary
    assert set(values(models.score(model, examples), "label", "predict")) == {
        (0, 0),
        (1, 1),
    }


def test_scores_similar_rows_consecutively_without_shuffle(examples):
    scored_df = models.score(models.fit_forest(examples), examples)
    assert [row.predict for row in scored_df.collect()] == [0] * 20 + [1] * 20
    assert "Exchange" not in get_executed_plan(scored_df)


def test_arithmetic_input_rounding_matches_spark_round(spark):
    value_exprs = "randn(1), randn(2) * 1e-9, randn(3) * 1e3, randn(4) * 1e9, (id - 9999.5D) / 1e9, id / 1024, double('NaN')"
    numbers_df = spark.range(20_000).selectExpr(
        f"explode(array({value_exprs}, double('-Inf'), NULL)) AS number"
    )
    rounded_df = models._build_preprocessing_stages()[0].transform(
        numbers_df.selectExpr(*(f"number AS {name}" for name in FEATURES))
    )
    mismatches_df = rounded_df.filter(
        "string(mall_sim_input) <> string(round(coalesce(mall_sim, 0), 9))"
    )
    assert mismatches_df.isEmpty() and "rint(" in get_executed_plan(mismatches_df)
