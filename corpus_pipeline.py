"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallscope.llm import stages

STAGES = [
    ("quality_rules", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("decontamination", stages.keep_uncontaminated),
    ("mixing", stages.keep_mixture),
    ("sharding", stages.place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents in ``sf_dir`` that pass all stages, with their shard and slot assignments."""
    return stages.run_stages(spark, STAGES, sf_dir)
