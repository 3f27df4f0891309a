"""Classifiers that distinguish loyal core customers from prospects, and the campaign list built from their scores.

Each model is a ``PipelineModel`` that includes its feature preprocessing, which prevents training-serving skew.
"""

from __future__ import annotations

from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallscope.functions.numbers import (
    SIGNIFICANT_DECIMALS,
    round_for_comparison,
    integer_divide,
)
from mallscope.operators.cohorts import (
    CORE,
    USER_MONTH_KEYS,
    USER_WEEK_KEYS,
    WEEK_KEYS,
    with_month,
)
from mallscope.operators.features import FEATURES
from mallscope.operators.joins import join_period_summary
from mallscope.operators.ranking import rank_within
from mallscope.sources.scratch import ScratchFolder, materialize

EXAMPLE_KEYS = ["userid", "start_date", "label"]
TRAIN, TEST, UNUSED = "train", "test", "unused"
TEST_FRACTION = 0.2
# Negative examples per prospect who is in contact with a cluster member.
NEGATIVES_PER_CONTACT = 2

LOGISTIC_NEGATIVE_FRACTION = 0.1
LOGISTIC_REGULARISATION = 0.5
FOREST_TREES = 40
FOREST_DEPTH = 14
FOREST_SEED = 1
MIN_TRAINING_TASKS = 8
TRAINING_ROWS_PER_TASK = 200_000

_OUTPUT_COLUMNS = {
    "probabilityCol": "class_probabilities",
    "rawPredictionCol": "raw_prediction",
}


def build_training_examples(features: DataFrame) -> DataFrame:
    """Label cluster members as 1 and each week's prospects with the highest social similarity as 0.

    ``copies`` is the oversampling factor that balances the week's classes. ``split`` is assigned per user,
    so a user's rows from different weeks cannot leak between the training and test sets.
    """
    labelled = features.withColumns(
        {
            "label": (F.col("part_type") == CORE).cast("int"),
            "standing": round_for_comparison("social_sim"),
        }
    )
    is_positive = F.col("label") == 1
    similarity = F.col("standing")
    is_contact = (similarity > 0).eqNullSafe(True)
    weekly_counts = materialize(
        labelled.groupBy(*WEEK_KEYS).agg(
            (
                F.count_if(~is_positive & (F.col("social_sim") > 0))
                * NEGATIVES_PER_CONTACT
            ).alias("wanted"),
            F.count_if(~is_positive & is_contact).alias("contacts"),
            F.count_if(is_positive).alias("positives"),
        )
    )
    # All members and contacts are included. For the rest, rank only the keys to find each week's cutoff.
    non_contacts = labelled.filter(~is_positive & ~is_contact).select(
        *USER_WEEK_KEYS, "standing"
    )
    sort_key = F.struct(
        similarity.isNull().alias("unknown"), (-similarity).alias("distance"), "userid"
    )
    cutoffs = (
        join_period_summary(
            rank_within(non_contacts, WEEK_KEYS, place=["standing desc", "userid"]),
            weekly_counts,
            WEEK_KEYS,
        )
        .filter("contacts + place <= wanted")
        .groupBy(*WEEK_KEYS)
        .agg(F.max(sort_key).alias("last_taken"))
    )
    oversampling_factor = F.when(
        is_positive, F.greatest(integer_divide("wanted", "positives"), F.lit(1))
    ).otherwise(1)
    split = F.when(
        _deterministic_uniform("split", "userid") < TEST_FRACTION, TEST
    ).otherwise(TRAIN)
    return (
        join_period_summary(
            join_period_summary(labelled, weekly_counts, WEEK_KEYS),
            cutoffs,
            WEEK_KEYS,
            "left",
        )
        .filter(is_positive | is_contact | (sort_key <= F.col("last_taken")))
        .select(
            *EXAMPLE_KEYS,
            oversampling_factor.alias("copies"),
            split.alias("split"),
            *FEATURES,
        )
        .fillna(0, FEATURES)
    )


def with_logistic_split(examples: DataFrame) -> DataFrame:
    """Add ``role``, the logistic regression split, which balances the classes by marking most negatives unused."""
    is_unused = (F.col("label") == 0) & (
        _deterministic_uniform("role", *EXAMPLE_KEYS) >= LOGISTIC_NEGATIVE_FRACTION
    )
    return examples.withColumn(
        "role", F.when(is_unused, UNUSED).otherwise(F.col("split"))
    )


def fit_logistic(examples: DataFrame) -> PipelineModel:
    """Fit a ridge logistic regression on standardised features, using the examples whose ``role`` is ``TRAIN``."""
    train_df = (
        with_logistic_split(examples)
        .filter(F.col("role") == TRAIN)
        .withColumn("copies", F.lit(1))
    )
    estimator = LogisticRegression(
        regParam=LOGISTIC_REGULARISATION, elasticNetParam=0.0, **_OUTPUT_COLUMNS
    )
    return _fit(estimator, train_df)


def fit_forest(examples: DataFrame) -> PipelineModel:
    """Fit a random forest. Only training rows are oversampled, so no duplicates leak into the test set."""
    # Caching node IDs avoids resending the partially built trees to every task at each level.
    estimator = RandomForestClassifier(
        numTrees=FOREST_TREES,
        maxDepth=FOREST_DEPTH,
        seed=FOREST_SEED,
        cacheNodeIds=True,
        **_OUTPUT_COLUMNS,
    )
    return _fit(estimator, examples.filter(F.col("split") == TRAIN))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` that a user is a loyal customer, and the predicted label as ``predict``."""
    # Sorting improves CPU cache locality: similar rows take the same branches, and the whole forest does not fit.
    is_forest = isinstance(model.stages[-1], RandomForestClassificationModel)
    scored = model.transform(df.sortWithinPartitions(*FEATURES) if is_forest else df)
    if "class_probabilities" in scored.columns:
        scored = scored.withColumn(
            "probability", vector_to_array(F.col("class_probabilities"))[1]
        )
    return scored.select(
        *df.columns,
        "probability",
        (F.col("probability") > 0.5).cast("int").alias("predict"),
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix of ``predict`` against ``label`` and the metrics derived from it."""
    predicted = F.col("predict") == 1
    actual = F.col("label") == 1
    confusion_matrix = scored.agg(
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & actual).alias("fn"),
        F.count_if(~predicted & ~actual).alias("tn"),
    )
    tp, fp, fn, tn = map(F.col, confusion_matrix.columns)

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.zeroifnull(F.try_divide(numerator, denominator))

    def f1_score(num_correct: Column) -> Column:
        return safe_divide(2 * num_correct, 2 * num_correct + fp + fn)

    def weight_by_support(positive_metric: Column, negative_metric: Column) -> Column:
        return safe_divide(
            positive_metric * (tp + fn) + negative_metric * (tn + fp), tp + fp + fn + tn
        )

    return confusion_matrix.withColumns(
        {
            "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": f1_score(tp),
            "weighted_precision": weight_by_support(
                safe_divide(tp, tp + fp), safe_divide(tn, tn + fn)
            ),
            "weighted_f1": weight_by_support(f1_score(tp), f1_score(tn)),
        }
    )


def get_logistic_weights(model: PipelineModel) -> dict[str, float]:
    """Return each feature's coefficient and the intercept, or an empty dict for a constant model."""
    classifier = model.stages[-1]
    if isinstance(classifier, SQLTransformer):
        return {}
    return {
        **dict(zip(FEATURES, classifier.coefficients.toArray().tolist())),
        "intercept": classifier.intercept,
    }


def compute_weighted_metrics(evaluation: DataFrame) -> dict[str, float]:
    """Return accuracy and the metrics weighted by class support. Weighted recall equals accuracy."""
    row = evaluation.first()
    return {
        "accuracy": row.accuracy,
        "weighted_precision": row.weighted_precision,
        "weighted_recall": row.accuracy,
        "weighted_f1": row.weighted_f1,
    }


def get_feature_importance(spark: SparkSession, forest: PipelineModel) -> DataFrame:
    """Return each feature's impurity-based importance in the random forest, along with its rank."""
    classifier = forest.stages[-1]
    is_constant = isinstance(classifier, SQLTransformer)
    importances = (
        [0.0] * len(FEATURES)
        if is_constant
        else classifier.featureImportances.toArray().tolist()
    )
    sorted_features = sorted(
        zip(FEATURES, importances), key=lambda item: (-item[1], item[0])
    )
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(sorted_features, 1)
    ]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def campaign_list(
    recommendations: DataFrame, core_portrait: DataFrame, user_details: DataFrame
) -> DataFrame:
    """Rank each week's scored prospects by descending probability, excluding existing core customers."""
    prospects = with_month(
        recommendations.join(core_portrait, USER_WEEK_KEYS, "left_anti")
    )
    enriched_prospects = prospects.join(
        user_details.select(*USER_MONTH_KEYS, "age"), USER_MONTH_KEYS, "left"
    ).select(*USER_WEEK_KEYS, "cid", "age", "social_sim", "probability")
    return rank_within(
        enriched_prospects, WEEK_KEYS, campaign_rank=["probability desc", "userid"]
    )


def _deterministic_uniform(salt: str, *key_cols: str) -> Column:
    """Hash the salt and key columns to a uniform value from 0 to 1 that is stable across runs and retries."""
    return F.xxhash64(F.lit(salt), *key_cols) / 2.0**64 + 0.5


def _build_rounding_sql(expr: str) -> str:
    """Build the SQL equivalent of ``round_for_comparison``.

    ``round`` converts through a decimal string, so it is only used where double arithmetic might be inaccurate.
    """
    scale = f"1e{SIGNIFICANT_DECIMALS}"
    nearest_int = f"rint({expr} * {scale})"
    is_unambiguous = f"abs({expr} * {scale}) < 1e12 AND abs({expr} * {scale} - {nearest_int}) < 0.499D"
    # Adding zero normalises -0.0 to 0.0.
    return f"if({is_unambiguous}, {nearest_int} / {scale} + 0D, round({expr}, {SIGNIFICANT_DECIMALS}))"


def _build_preprocessing_stages() -> list[Transformer]:
    input_exprs = {
        f"{name}_input": _build_rounding_sql(f"coalesce({name}, 0)")
        for name in FEATURES
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in input_exprs.items())
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(input_exprs), outputCol="features"),
    ]


def _fit(
    estimator: LogisticRegression | RandomForestClassifier, train_df: DataFrame
) -> PipelineModel:
    """Fit a pipeline with each row repeated ``copies`` times. Return a constant model if either class is missing."""
    num_rows, positive_rate = train_df.agg(F.sum("copies"), F.avg("label")).first()
    if positive_rate in (None, 0.0, 1.0):
        probability = 0.5 if positive_rate is None else positive_rate
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {probability}D AS probability FROM __THIS__"
                )
            ]
        )
    # Bootstrap sampling depends on partitioning and row order, so make both deterministic.
    oversampled = (
        train_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .repartition(
            max(num_rows // TRAINING_ROWS_PER_TASK, MIN_TRAINING_TASKS),
            *EXAMPLE_KEYS,
            "copy",
        )
        .sortWithinPartitions(*EXAMPLE_KEYS, "copy")
    )
    preprocessing_stages = _build_preprocessing_stages()
    vectors = (
        PipelineModel(preprocessing_stages)
        .transform(oversampled)
        .select("label", "features")
        .persist()
    )
    try:
        classifier = estimator.fit(vectors)
    finally:
        vectors.unpersist()
    return PipelineModel(
        [
            *preprocessing_stages,
            _strip_training_summary(train_df.sparkSession, classifier),
        ]
    )


def _strip_training_summary(spark: SparkSession, model: Model) -> Model:
    """Return the model without its training summary. A forest is copied; a regression must be saved and reloaded.

    The summary references the SparkSession, which would be sent to every scoring task with the model and
    is no longer serialisable once a loader has observed metrics in it.
    """
    if not (model_copy := model.copy()).hasSummary:
        return model_copy
    folder = ScratchFolder(spark)
    model.save((folder / "model").path)
    reloaded = type(model).load((folder / "model").path)
    folder.discard()
    return reloaded
