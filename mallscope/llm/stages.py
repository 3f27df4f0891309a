"""Pipeline stages that turn raw documents into training shards, with their production parameters.

Each stage takes the Spark session, the previous stage's output and the folder of auxiliary tables. All stages
except the last preserve the input schema. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mallscope.llm.decontamination import flag_contamination
from mallscope.llm.frames import AliasedInput, settle
from mallscope.llm.jaccard_join import drop_near_duplicates
from mallscope.llm.mixing import NestedTarget, explode_sampled_copies, mix_to_targets
from mallscope.llm.quality import (
    fit_likelihood_ratio,
    evaluate_quality,
    select_trusted_documents,
)
from mallscope.llm.sharding import assign_shards
from mallscope.llm.topics import profile_documents

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Each value's mixture weight is its token count raised to this exponent, downweighting large sources and languages.
MIXTURE_TARGETS = {"topic": NestedTarget("lang", 0.5), "lang": 0.7, "source": 0.5}
# Fraction of all tokens to sample for the mixture.
TOKEN_BUDGET_FRACTION = 0.5
NUM_SHARDS = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fit_and_evaluate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a likelihood-ratio model of trusted documents against the full corpus, then evaluate each document."""
    return evaluate_quality(
        docs, fit_likelihood_ratio(select_trusted_documents(docs, labels), docs)
    )


def apply_production_mixture(docs: DataFrame) -> DataFrame:
    """Add each document's token count, topic and sampling result under the production mixture."""
    return mix_to_targets(
        profile_documents(docs), MIXTURE_TARGETS, TOKEN_BUDGET_FRACTION
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicate rows get the same result."""
    labels = read_table(spark, folder, "labels")
    return _apply_row_filter(
        docs,
        ["doc_id", "text"],
        lambda df: fit_and_evaluate_quality(df, labels).filter("kept"),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate documents, keeping the first of each cluster.

    Clusters cover identical texts, duplicate rows and near-duplicates at 80% Jaccard similarity of five-word
    shingles. Texts with no words are never treated as duplicates and are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept; duplicate rows get the same result."""
    flag_documents = partial(
        flag_contamination, benchmark=read_table(spark, folder, "benchmark")
    )
    return _apply_row_filter(
        docs,
        ["doc_id", "text"],
        lambda df: flag_documents(df).filter("NOT contaminated"),
    )


def keep_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents sampled for the mixture, using the existing ``topic`` column if present.

    A null source, language or topic is treated as its own category. Duplicate rows get the same result.
    """
    required_columns = [
        "doc_id",
        "text",
        "source",
        "lang",
        *["topic"] * ("topic" in AliasedInput(docs)),
    ]
    return _apply_row_filter(
        docs,
        required_columns,
        lambda df: explode_sampled_copies(apply_production_mixture(df)),
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``size``, ``byte_offset``, ``shard`` and ``slot`` to every row, overwriting columns with those names."""
    return assign_shards(docs, NUM_SHARDS)


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], folder: str
) -> DataFrame:
    """Run the stages on the folder's documents, writing each result to shared storage and reading it back."""
    docs = read_table(spark, folder, "documents")
    for _, stage in stages:
        docs = settle(stage(spark, docs, folder))
    return docs


def _apply_row_filter(
    docs: DataFrame,
    required_columns: list[str],
    row_filter: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Filter on ``required_columns``, preserving the input columns even if the filter's output reuses their names."""
    source = AliasedInput(docs)
    return source.finish(
        row_filter(
            source.rows.withColumns({name: source[name] for name in required_columns})
        )
    )
