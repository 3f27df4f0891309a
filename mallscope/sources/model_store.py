"""Versioned model storage. A model directory retains every version, and a pointer file identifies the current one."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from mallscope.sources.files import Location

CURRENT_VERSION_POINTER = "current"


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save a new version, then update the pointer, so an interrupted save leaves the previous version active."""
    version = f"{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
    root = Location(spark, model_dir)
    model.save((root / version).path)
    (root / CURRENT_VERSION_POINTER).write_text(version)


def get_current_version(spark: SparkSession, model_dir: str) -> str:
    """Return the name of the current model version."""
    pointer = Location(spark, model_dir) / CURRENT_VERSION_POINTER
    if not pointer.exists():
        raise FileNotFoundError(f"no model has been saved in {model_dir}")
    return pointer.read_text().strip()


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the current model version."""
    return PipelineModel.load(
        (Location(spark, model_dir) / get_current_version(spark, model_dir)).path
    )
