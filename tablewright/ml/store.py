"""Saving and loading models together with their preprocessing stages.

Each save creates a numbered version directory under the model's location, and the latest complete version is the
current model. A failed save therefore leaves the previous version active, and a concurrent job never loads a
partially written model.
"""

import json
import time
import uuid
from fnmatch import filter as matching

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.folders import (
    copy,
    list_directory,
    is_complete,
    mark_complete,
    validate_output_directory,
)
from tablewright.sources.tables import create_local_dataframe
from tablewright.workspace import scratch_path

_VERSION_DIGITS = 6
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS


def save_model(spark: SparkSession, model: PipelineModel, location: str) -> None:
    """Save ``model`` as the latest version at ``location``, which must be new or contain only model versions."""
    versions = validate_output_directory(spark, location, [_VERSION_GLOB])
    next_version = int(versions[-1].removeprefix("v")) + 1 if versions else 1
    version_dir = f"{location}/v{next_version:0{_VERSION_DIGITS}}"
    model.save(version_dir)
    mark_complete(spark, version_dir)


def load_model(spark: SparkSession, location: str) -> PipelineModel:
    """Load the latest complete version at ``location``, or a specific one if ``location`` is a version directory."""
    version_dirs = [
        f"{location}/{name}"
        for name in matching(list_directory(spark, location), _VERSION_GLOB)
    ]
    for version_dir in [*reversed(version_dirs), location]:
        if is_complete(spark, version_dir):
            return PipelineModel.load(version_dir)
    raise FileNotFoundError(f"{location} holds no completely saved model.")


def publish_model(spark: SparkSession, model: PipelineModel, location: str) -> None:
    """Write ``model`` directly to ``location``, so ``PipelineModel.load`` can read it in Python or on the JVM.

    All stages must be built into Spark, and the location must be new or contain only a published model. The new
    stages are copied alongside the existing ones and the metadata that references them is overwritten last, so the
    previous model stays active until the new one is complete.
    """
    custom_stages = [
        type(stage).__name__
        for stage in model.stages
        if not type(stage).__module__.startswith("pyspark.")
    ]
    if custom_stages:
        raise ValueError(f"Spark alone cannot load {', '.join(custom_stages)}.")
    validate_output_directory(spark, location, ["metadata", "stages"])
    staging_dir = scratch_path(spark, "published-model")
    model.save(staging_dir)
    copy(spark, f"{staging_dir}/stages", f"{location}/stages")
    (new_part,), old_parts = (
        matching(list_directory(spark, f"{path}/metadata"), "part-*")
        for path in (staging_dir, location)
    )
    copy(
        spark,
        f"{staging_dir}/metadata/{new_part}",
        f"{location}/metadata/{old_parts[0] if old_parts else new_part}",
    )


def assemble_stage(
    spark: SparkSession,
    kind: type[Model],
    params: dict[str, object],
    tables: dict[str, DataFrame],
    **extra_metadata: object,
) -> Model:
    """Construct a built-in Spark model of class ``kind`` from the ``tables`` that make up its saved format.

    Spark can only construct a model from existing data by loading it, so the tables and metadata are first written
    to the shared scratch directory.
    """
    location = scratch_path(spark, "stage")
    metadata = build_stage_metadata(spark, kind, params, **extra_metadata)
    create_local_dataframe(spark, [(metadata,)], "value string").coalesce(1).write.text(
        f"{location}/metadata"
    )
    for name, table in tables.items():
        table.write.parquet(f"{location}/{name}")
    return kind.load(location)


def build_stage_metadata(
    spark: SparkSession,
    kind: type[Model],
    params: dict[str, object],
    **extra_metadata: object,
) -> str:
    """Return the metadata JSON that Spark expects for a saved model of class ``kind``."""
    return json.dumps(
        {
            "class": f"{kind.__module__.replace('pyspark', 'org.apache.spark')}.{kind.__name__}",
            "timestamp": round(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": f"{kind.__name__}_{uuid.uuid4().hex[-12:]}",
            "paramMap": params,
            "defaultParamMap": {},
            **extra_metadata,
        }
    )
