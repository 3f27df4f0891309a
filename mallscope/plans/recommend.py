"""Jobs that cluster core customers, train classifiers to identify them and score prospects."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.operators import clusters, cohorts, features, models, social
from mallscope.periods import Periods
from mallscope.plans.workspace import Workspace
from mallscope.session import per_user_tuning, run_concurrently
from mallscope.sources import tables
from mallscope.sources.model_store import load_model, save_model
from mallscope.sources.scratch import materialize

log = logging.getLogger(__name__)

# Limit concurrency because each random forest caches its training examples during fitting.
MAX_CONCURRENT_FORESTS = 3


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its scores for all examples, and its single-row evaluation on the test set."""

    model: PipelineModel
    scored: DataFrame
    evaluation: DataFrame


def cluster_members(work: Workspace, periods: Periods) -> None:
    """Write the most loyal core customers for each age band and gender."""
    members = clusters.select_cluster_members(
        work.read(tables.VIP_PORTRAIT, periods),
        work.monthly_cohorts(periods.months),
        social.get_graph_nodes(work.read(tables.CALL_CIRCLE, periods.months)),
        work.read(tables.BASIC_INFO, periods.months),
        work.settings,
    )
    work.write(tables.VIP_CLUSTERS, members, periods)


def cluster_age_similarity(work: Workspace, periods: Periods) -> None:
    """Write the similarity score of each age within its cluster."""
    age_similarity = clusters.compute_age_similarity(
        work.read(tables.VIP_CLUSTERS, periods), work.settings
    )
    work.write(tables.CLUSTER_AGE_SIMILARITY, age_similarity, periods)


def cluster_mall_histogram(work: Workspace, periods: Periods) -> None:
    """Write each cluster's histogram of visits to other malls."""
    members = work.read(tables.VIP_CLUSTERS, periods)
    visits = work.read(tables.VISIT_WEEKLY, periods)
    work.write(
        tables.CLUSTER_MALL_HISTOGRAM,
        clusters.build_mall_histogram(members, visits, work.settings),
        periods,
    )


def cluster_hour_similarity(work: Workspace, periods: Periods) -> None:
    """Write the similarity score of each peak usage hour per cluster."""
    members = work.read(tables.VIP_CLUSTERS, periods)
    intention = work.read(tables.INTENTION_PORTRAIT, periods)
    work.write(
        tables.CLUSTER_HOUR_SIMILARITY,
        clusters.compute_hour_similarity(members, intention),
        periods,
    )


def cluster_social_intimacy(work: Workspace, periods: Periods) -> None:
    """Write the contacts of cluster members."""
    members = work.read(tables.VIP_CLUSTERS, periods)
    pairs = work.read(tables.SOCIAL_DISTANCE, periods.months)
    work.write(
        tables.CLUSTER_SOCIAL_INTIMACY, clusters.contacts(members, pairs), periods
    )


def cluster_shop_profile(work: Workspace, periods: Periods) -> None:
    """Write each cluster's online shopping profile."""
    members = work.read(tables.VIP_CLUSTERS, periods)
    intention = work.read(tables.INTENTION_PORTRAIT, periods)
    work.write(
        tables.CLUSTER_SHOP_PROFILE,
        clusters.build_shopping_profile(members, intention),
        periods,
    )


def cluster_activity_profile(work: Workspace, periods: Periods) -> None:
    """Write each cluster's mall activity profile."""
    members = work.read(tables.VIP_CLUSTERS, periods)
    portrait = work.read(tables.TARGET_PORTRAIT, periods)
    work.write(
        tables.CLUSTER_ACTIVITY_PROFILE,
        clusters.build_activity_profile(members, portrait),
        periods,
    )


def vip_clusters(work: Workspace, periods: Periods) -> None:
    """Write the cluster members and the six cluster profile tables."""
    cluster_members(work, periods)
    write_cluster_profiles(work, periods)


def write_cluster_profiles(work: Workspace, periods: Periods) -> None:
    """Write the six profile tables for the stored clusters."""
    profile_jobs = (
        cluster_age_similarity,
        cluster_mall_histogram,
        cluster_hour_similarity,
        cluster_social_intimacy,
        cluster_shop_profile,
        cluster_activity_profile,
    )
    run_concurrently(work.spark, *(partial(job, work, periods) for job in profile_jobs))


def similarity_features(
    work: Workspace, periods: Periods, types: Sequence[str] = cohorts.COHORT_TYPES
) -> None:
    """Write features for cluster members, prospects or both, leaving rows of unselected cohort types unchanged."""
    users = features.build_subjects(
        work.read(tables.VIP_CLUSTERS, periods),
        work.read(tables.TARGET_PORTRAIT, periods),
        work.read(tables.BASIC_INFO, periods.months),
        work.read(tables.INTENTION_PORTRAIT, periods),
        work.read(tables.VISIT_WEEKLY, periods),
        work.settings,
    )
    profiles = clusters.ClusterProfiles(
        ages=work.read(tables.CLUSTER_AGE_SIMILARITY, periods),
        malls=work.read(tables.CLUSTER_MALL_HISTOGRAM, periods),
        hours=work.read(tables.CLUSTER_HOUR_SIMILARITY, periods),
        contacts=work.read(tables.CLUSTER_SOCIAL_INTIMACY, periods),
        shopping=work.read(tables.CLUSTER_SHOP_PROFILE, periods),
        activity=work.read(tables.CLUSTER_ACTIVITY_PROFILE, periods),
    )
    with per_user_tuning(work.spark):
        selected_users = materialize(users.filter(F.col("part_type").isin(*types)))
        user_features = features.compute_similarity_features(
            selected_users, profiles, work.settings
        )
        work.write(tables.FEATURES, user_features, periods, part_type=types)


def prepare_training_examples(work: Workspace, periods: Periods) -> DataFrame:
    """Return the labelled examples for the given periods, materialized once for reuse across models."""
    return materialize(
        models.build_training_examples(work.read(tables.FEATURES, periods))
    )


def train_logistic(examples: DataFrame) -> TrainingResult:
    """Train the logistic regression and log its weights and test metrics."""
    model = models.fit_logistic(examples)
    log.info("logistic regression weights: %s", models.get_logistic_weights(model))
    scored = models.score(model, models.with_logistic_split(examples))
    return _evaluate_model("logistic regression", model, scored, "role")


def logistic_report(examples: DataFrame) -> DataFrame:
    """Return the logistic regression's unscaled weights (null without usable training data) and test metrics."""
    result = train_logistic(examples)
    weights = models.get_logistic_weights(result.model)
    rows = [
        ("weight", name, weights.get(name))
        for name in (*features.FEATURES, "intercept")
    ]
    rows += [
        ("metric", *metric)
        for metric in models.compute_weighted_metrics(result.evaluation).items()
    ]
    return examples.sparkSession.createDataFrame(
        rows, "kind string, name string, value double"
    )


def train_forest(
    examples: DataFrame, model_folder: str | None = None
) -> TrainingResult:
    """Train the random forest, log its test metrics, and save it if ``model_folder`` is given."""
    model = models.fit_forest(examples)
    if model_folder:
        save_model(examples.sparkSession, model, model_folder)
    return _evaluate_model(
        "random forest", model, models.score(model, examples), "split"
    )


def compare_models(examples: DataFrame) -> DataFrame:
    """Train both models and return one evaluation row per model."""
    logistic, forest = run_concurrently(
        examples.sparkSession,
        partial(train_logistic, examples),
        partial(train_forest, examples),
    )
    return logistic.evaluation.select(
        F.lit("logistic").alias("model"), "*"
    ).unionByName(forest.evaluation.select(F.lit("forest").alias("model"), "*"))


def recommend_prospects(work: Workspace, periods: Periods, model_folder: str) -> None:
    """Score every prospect with a saved model and write the scores with their input features."""
    prospects = work.read(tables.FEATURES, periods, part_type=cohorts.PROSPECT)
    work.write(
        tables.RECOMMENDATIONS,
        models.score(load_model(work.spark, model_folder), prospects),
        periods,
    )


def recommend_without_hindsight(work: Workspace, periods: Periods) -> None:
    """Write scores for backtesting campaigns, training each period's random forest only on data up to that period."""
    examples = prepare_training_examples(work, periods)

    def score_period(period: Periods) -> DataFrame:
        forest = models.fit_forest(
            examples.filter(F.col("start_date") <= period.start_date)
        )
        return materialize(
            models.score(
                forest, work.read(tables.FEATURES, period, part_type=cohorts.PROSPECT)
            )
        )

    scored = run_concurrently(
        work.spark,
        *(partial(score_period, period) for period in periods.each()),
        at_once=MAX_CONCURRENT_FORESTS,
    )
    work.write(tables.RECOMMENDATIONS, reduce(DataFrame.unionByName, scored), periods)


def campaign_list(work: Workspace, periods: Periods) -> None:
    """Write the ranked list of scored prospects who are not yet core customers."""
    ranked_prospects = models.campaign_list(
        work.read(tables.RECOMMENDATIONS, periods),
        work.read(tables.VIP_PORTRAIT, periods),
        work.read(tables.BASIC_INFO, periods.months),
    )
    work.write(tables.CAMPAIGN_LIST, ranked_prospects, periods)


def _evaluate_model(
    name: str, model: PipelineModel, scored: DataFrame, split_col: str
) -> TrainingResult:
    scored = materialize(
        scored.select(*models.EXAMPLE_KEYS, split_col, "probability", "predict")
    )
    evaluation = materialize(
        models.evaluate(scored.filter(F.col(split_col) == models.TEST))
    )
    metrics = evaluation.first().asDict() | models.compute_weighted_metrics(evaluation)
    log.info("%s on the held-out examples: %s", name, metrics)
    return TrainingResult(model, scored, evaluation)
