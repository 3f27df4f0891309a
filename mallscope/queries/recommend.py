"""Queries for core-customer clusters, similarity features, prospect models and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallscope.operators import models
from mallscope.operators.cohorts import CORE, PROSPECT
from mallscope.plans import recommend
from mallscope.plans.history import FEATURE_INPUTS, HistoryWorkspace
from mallscope.sources import tables


def vip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each week's most loyal core customers by age band and gender, and write the six cluster profiles too."""
    history = HistoryWorkspace(spark, data_dir).prepare(*FEATURE_INPUTS)
    recommend.vip_clusters(history, history.weeks)
    return history.read(tables.VIP_CLUSTERS)


def cluster_age_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how representative each age is of its cluster."""
    history = HistoryWorkspace(spark, data_dir)
    recommend.cluster_age_similarity(history, history.weeks)
    return history.read(tables.CLUSTER_AGE_SIMILARITY)


def cluster_mall_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's histogram of visits to other malls."""
    history = HistoryWorkspace(spark, data_dir)
    recommend.cluster_mall_histogram(history, history.weeks)
    return history.read(tables.CLUSTER_MALL_HISTOGRAM)


def cluster_hour_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how representative each peak online hour is of a cluster."""
    history = HistoryWorkspace(spark, data_dir).prepare(
        tables.VIP_CLUSTERS, tables.INTENTION_PORTRAIT
    )
    recommend.cluster_hour_similarity(history, history.weeks)
    return history.read(tables.CLUSTER_HOUR_SIMILARITY)


def cluster_social_intimacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts of cluster members with their closeness scores."""
    history = HistoryWorkspace(spark, data_dir).prepare(
        tables.VIP_CLUSTERS, tables.SOCIAL_DISTANCE
    )
    recommend.cluster_social_intimacy(history, history.weeks)
    return history.read(tables.CLUSTER_SOCIAL_INTIMACY)


def cluster_shop_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and spread of each cluster's online shopping activity, and its share of non-shoppers."""
    history = HistoryWorkspace(spark, data_dir).prepare(
        tables.VIP_CLUSTERS, tables.INTENTION_PORTRAIT
    )
    recommend.cluster_shop_profile(history, history.weeks)
    return history.read(tables.CLUSTER_SHOP_PROFILE)


def cluster_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and spread of each cluster's weekday and weekend mall activity."""
    history = HistoryWorkspace(spark, data_dir).prepare(
        tables.VIP_CLUSTERS, tables.TARGET_PORTRAIT
    )
    recommend.cluster_activity_profile(history, history.weeks)
    return history.read(tables.CLUSTER_ACTIVITY_PROFILE)


def features_vip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine features that measure each cluster member's similarity to their cluster."""
    history = HistoryWorkspace(spark, data_dir).prepare(*FEATURE_INPUTS)
    recommend.similarity_features(history, history.weeks, types=[CORE])
    return history.read(tables.FEATURES).drop("part_type")


def features_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each prospect's similarity features against the cluster matching their age and gender."""
    history = HistoryWorkspace(spark, data_dir).prepare(*FEATURE_INPUTS)
    recommend.similarity_features(history, history.weeks)
    return history.read(tables.FEATURES, part_type=PROSPECT).drop("part_type")


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled examples for the prospect models, with class weights and 20% of users held out."""
    history = HistoryWorkspace(spark, data_dir)
    return recommend.prepare_training_examples(history, history.weeks)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression to classify loyal core customers versus prospects, and return the scored examples."""
    return recommend.train_logistic(training_examples(spark, data_dir)).scored


def logistic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression's coefficients, intercept and four holdout metrics."""
    return recommend.logistic_report(training_examples(spark, data_dir))


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest for the same classification task, and return the scored examples."""
    history = HistoryWorkspace(spark, data_dir)
    examples = recommend.prepare_training_examples(history, history.weeks)
    return recommend.train_forest(examples, history.folder("forest")).scored


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both models on the holdout set: confusion matrix, precision, recall and F1."""
    return recommend.compare_models(training_examples(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importance for each of the nine features."""
    return models.get_feature_importance(
        spark, models.fit_forest(training_examples(spark, data_dir))
    )


def recommend_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every prospect with the saved random forest and return the scores with their input features."""
    history = HistoryWorkspace(spark, data_dir)
    recommend.train_forest(
        recommend.prepare_training_examples(history, history.weeks),
        history.folder("forest"),
    )
    recommend.recommend_prospects(history, history.weeks, history.folder("forest"))
    return history.read(tables.RECOMMENDATIONS)
