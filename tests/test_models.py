import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from mallscope.operators import clusters, market, models
from mallscope.operators.features import FEATURES
from mallscope.periods import Days
from mallscope.plans import recommend
from mallscope.queries import recommend as queries
from mallscope.sources import tables
from mallscope.sources.model_store import load_model
from tests.support import ANN, BOB, assert_same_rows, get_executed_plan, make_df, values

WEEK = {"start_date": "20200101", "end_date": "20200107"}


@pytest.fixture(scope="module")
def examples(spark, sample_dir):
    return queries.training_examples(spark, sample_dir)


@pytest.fixture(scope="module")
def forest_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("forest"))


@pytest.fixture(scope="module")
def forest(examples, forest_folder):
    return recommend.train_forest(examples, forest_folder)


def test_missing_ages_are_imputed_from_both_neighbours_across_bands(spark):
    members_by_age = {20: 9, 27: 2, 28: 6}
    rows = [{"age": age} for age, count in members_by_age.items() for _ in range(count)]
    similarity_df = clusters.compute_age_similarity(
        make_df(spark, tables.VIP_CLUSTERS, rows, gender="w", **WEEK)
    )
    first_band = [(count - 2) / 7 for count in (4, 6, 9, 5, 3, 2, 2, 2)]
    assert values(similarity_df, "age", "cid", "age_sim") == list(
        zip(range(18, 29), [2] * 8 + [4] * 3, [*first_band, 0, 0, 1])
    )


def test_training_examples_take_two_negatives_per_contact_and_balance_classes_weekly(
    spark,
):
    similarity_by_user = {"e": 0.9, "d": 0.1, "c": 0.0, "a": 0.0, "b": 0.0}
    rows = [
        {"userid": user, "social_sim": sim, "part_type": "target"}
        for user, sim in similarity_by_user.items()
    ]
    rows += [
        {"userid": "e"},
        {"userid": "e", "start_date": "20200108", "end_date": "20200114"},
    ]
    labelled_df = models.build_training_examples(
        make_df(spark, tables.FEATURES, rows, part_type="vip", social_sim=0.5, **WEEK)
    )
    assert values(
        labelled_df, "start_date", "label", "userid", "copies", "shop_dis"
    ) == [
        *(("20200101", 0, user, 1, 0.0) for user in "abde"),
        ("20200101", 1, "e", 4, 0.0),
        ("20200108", 1, "e", 1, 0.0),
    ]


def test_both_models_learn_synthetic_signal_and_ignore_constant_features(spark):
    # Use several informative features: a tree stops splitting when all three sampled features are constant.
    informative_features = ["act_weekday_dis", "act_weekend_dis", "mall_sim"]
    rows = [
        {"userid": str(n), "part_type": "target" if n % 8 else "vip"}
        | {
            name: (n % 8 == 0) + n % (5 + 2 * index) / 10
            for index, name in enumerate(informative_features)
        }
        for n in range(800)
    ]
    # All other features are null or constant up to floating-point noise.
    features_df = make_df(spark, tables.FEATURES, rows, cid=1, social_sim=0.5, **WEEK)
    labelled_df = models.build_training_examples(
        features_df.withColumn("age_sim", 0.3 + F.col("mall_sim") * 1e-15)
    )
    forest = recommend.train_forest(labelled_df)
    logistic = recommend.train_logistic(labelled_df)
    assert forest.evaluation.first().f1 == 1.0
    assert logistic.evaluation.first().accuracy > 0.9
    assert (
        values(
            models.get_feature_importance(spark, forest.model).filter("importance > 0"),
            "feature",
        )
        == informative_features
    )
    weights = models.get_logistic_weights(logistic.model)
    assert [name for name in FEATURES if weights[name]] == informative_features


def test_campaign_list_excludes_same_week_customers_and_breaks_ties_by_userid(spark):
    scored_df = make_df(
        spark,
        tables.RECOMMENDATIONS,
        [("a", 0.9), ("c", 0.5), ("b", 0.5), ("d", 0.7)],
        **WEEK,
    )
    customers_df = make_df(
        spark,
        tables.VIP_PORTRAIT,
        [("a",), {"userid": "d", "start_date": "20200108"}],
        **WEEK,
    )
    details_df = make_df(
        spark,
        "userid string, part_month string, age int",
        [("b", "202001", 30), ("c", "202002", 40)],
    )
    campaign_df = models.campaign_list(scored_df, customers_df, details_df)
    assert values(campaign_df, "campaign_rank", "userid", "age") == [
        (1, "d", None),
        (2, "b", 30),
        (3, "c", None),
    ]


def test_logistic_regression_minimises_regularised_loss(spark, examples):
    # Observing metrics makes the session unserialisable, so scoring must not serialise it.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    result = recommend.train_logistic(examples)
    rows = result.scored.join(examples, models.EXAMPLE_KEYS).collect()
    inputs = np.array([[row[name] for name in FEATURES] + [1.0] for row in rows])
    labels = np.array([row.label for row in rows])
    train_mask = np.array([row.role == "train" for row in rows])
    inputs[:, :-1] /= inputs[train_mask, :-1].std(axis=0, ddof=1)

    weights = np.zeros(len(FEATURES) + 1)
    penalty_mask = np.array([1.0] * len(FEATURES) + [0.0])
    for _ in range(5000):
        errors = (1 / (1 + np.exp(-inputs @ weights)) - labels)[train_mask]
        weights -= 0.1 * (
            inputs[train_mask].T @ errors / len(errors) + 0.5 * penalty_mask * weights
        )
    assert [row.probability for row in rows] == pytest.approx(
        1 / (1 + np.exp(-inputs @ weights)), abs=1e-3
    )
    assert list(models.get_logistic_weights(result.model)) == [*FEATURES, "intercept"]

    role_counts = Counter((row.label, row.role == "unused") for row in rows)
    assert role_counts[1, True] == 0
    assert role_counts[0, True] / (
        role_counts[0, True] + role_counts[0, False]
    ) == pytest.approx(0.9, abs=0.05)


def test_forest_auc_exceeds_threshold_on_test_split(forest):
    scores_by_label = defaultdict(list)
    for label, probability in values(
        forest.scored.filter("split = 'test'"), "label", "probability"
    ):
        scores_by_label[label].append(probability)
    auc = (
        np.sign(np.subtract.outer(scores_by_label[1], scores_by_label[0])).mean() + 1
    ) / 2
    assert auc > 0.65


def test_forest_is_independent_of_row_order_and_test_rows(forest, examples):
    refitted_model = models.fit_forest(
        examples.filter("split = 'train'").repartition(5, "age_sim")
    )
    assert_same_rows(
        models.score(refitted_model, examples).select(forest.scored.columns),
        forest.scored,
    )


def test_reloaded_forest_reproduces_scores_and_treats_nulls_as_zero(
    spark, forest, forest_folder, examples
):
    with_nulls_df = examples.withColumn("social_sim", F.nullifzero("social_sim"))
    scored_df = models.score(load_model(spark, forest_folder), with_nulls_df)
    assert not scored_df.filter("social_sim IS NULL").isEmpty()
    assert_same_rows(scored_df.select(forest.scored.columns), forest.scored)


def test_feature_importances_sum_to_one_and_rank_descending(spark, forest):
    ranked = values(
        models.get_feature_importance(spark, forest.model),
        "rank",
        "importance",
        "feature",
    )
    ranks, importances, names = zip(*ranked)
    assert ranks == tuple(range(1, 10)) and sorted(names) == sorted(FEATURES)
    assert list(importances) == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("kept", "estimate"),
    [("label = 1", 1.0), ("label = 0", 0.0), ("split = 'test'", 0.5)],
)
def test_model_predicts_constant_when_a_class_is_missing(
    spark, examples, tmp_path, kept, estimate
):
    recommend.train_forest(examples.filter(kept), str(tmp_path))
    for model in (
        load_model(spark, str(tmp_path)),
        models.fit_logistic(examples.filter(kept)),
    ):
        assert set(values(models.score(model, examples), "probability", "predict")) == {
            (estimate, estimate > 0.5)
        }
        assert set(
            values(models.get_feature_importance(spark, model), "importance")
        ) == {0.0}


def test_evaluation_metrics_match_known_confusion_matrix(spark):
    scored_df = make_df(
        spark,
        "label int, predict int",
        [(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 6,
    )
    assert tuple(models.evaluate(scored_df).first()) == pytest.approx(
        (
            3,
            1,
            2,
            6,
            9 / 12,
            3 / 4,
            3 / 5,
            6 / 9,
            (5 * 3 / 4 + 7 * 6 / 8) / 12,
            (5 * 6 / 9 + 7 * 12 / 15) / 12,
        )
    )
    assert set(models.evaluate(scored_df.limit(0)).first()) == {0}


def test_comparison_evaluates_each_model_on_its_own_test_split(examples, forest):
    metrics_by_model = {
        row.model: row for row in recommend.compare_models(examples).collect()
    }
    assert metrics_by_model["forest"][1:] == tuple(forest.evaluation.first())
    assert (
        sum(metrics_by_model["logistic"][1:5])
        == models.with_logistic_split(examples).filter("role = 'test'").count()
    )


def test_conversion_counts_visits_in_the_week_after_the_campaign(spark):
    campaign_rows = [
        {"userid": user, "campaign_rank": rank}
        for rank, user in enumerate([ANN, *"abcdefgh", BOB], 1)
    ]
    visits = [(ANN, 1, "20200108"), ("a", 0, "20200108"), (BOB, 2, "20200115")]
    conversion_df = market.compute_conversion(
        make_df(spark, tables.CAMPAIGN_LIST, campaign_rows, probability=0.5, **WEEK),
        make_df(spark, "userid string, cnt_w long, start_date string", visits),
    )
    expected = [(1, 2, 0.5), *((band, 2, 0.0) for band in range(2, 6))]
    assert values(conversion_df, "band", "prospect_cnt", "conversion_rate") == expected


def test_conversion_is_null_when_following_week_is_missing(spark):
    conversion_df = market.compute_conversion(
        make_df(
            spark, tables.CAMPAIGN_LIST, [{"userid": ANN, "campaign_rank": 1}], **WEEK
        ),
        make_df(spark, tables.VIP_PORTRAIT, [(BOB, 1)], **WEEK),
    )
    assert values(
        conversion_df, "prospect_cnt", "converted_cnt", "conversion_rate"
    ) == [(1, None, None)]


def test_future_labels_do_not_leak_into_earlier_scores(spark, work):
    weeks = Days.parse("20200101", "20200114").weeks(first_weekday=2)

    def compute_weekly_scores(second_week_types):
        rows = [
            {
                "userid": f"{number}",
                "part_type": types[number % 2],
                "mall_sim": number % 2 + number / 100,
            }
            | {"start_date": week.start_date, "end_date": week.end_date}
            for week, types in zip(weeks.each(), [("vip", "target"), second_week_types])
            for number in range(40)
        ]
        work.write(
            tables.FEATURES, make_df(spark, tables.FEATURES, rows, social_sim=0.5)
        )
        recommend.recommend_without_hindsight(work, weeks)
        return [
            values(work.read(tables.RECOMMENDATIONS, week), "probability")
            for week in weeks.each()
        ]

    baseline = compute_weekly_scores(("vip", "target"))
    swapped = compute_weekly_scores(("target", "vip"))
    assert baseline[0] == swapped[0] and baseline[1] != swapped[1]


def test_reported_weights_reproduce_logistic_probabilities(examples):
    report = {
        row.name: row.value for row in recommend.logistic_report(examples).collect()
    }
    assert len(report) == 14 and report["weighted_recall"] == report["accuracy"] > 0
    for row in models.score(models.fit_logistic(examples), examples).collect():
        logit = report["intercept"] + sum(
            report[name] * (row[name] or 0) for name in FEATURES
        )
        assert 1 / (1 + math.exp(-logit)) == pytest.approx(row.probability, abs=1e-6)
    single_class_report_df = recommend.logistic_report(examples.filter("label = 1"))
    assert (
        values(single_class_report_df.filter("kind = 'weight'"), "value") == [None] * 10
    )


def test_evaluation_is_materialised_for_reuse(spark):
    schema = "userid string, label int, start_date string, split string, copies bigint"
    test_df = make_df(
        spark,
        schema,
        [("a", 1), ("b", 1)],
        start_date="20200101",
        split="test",
        copies=1,
    )
    evaluation_df = recommend.train_logistic(test_df).evaluation
    assert values(evaluation_df, "tp", "fn") == [
        (0, 2)
    ] and "Aggregate(" not in get_executed_plan(evaluation_df)
