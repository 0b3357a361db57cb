"""Versioned storage for fitted models, so retraining never overwrites a model in use."""

import uuid

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from tallyhouse.sources.files import Folder


def _list_versions(directory: Folder) -> list[int]:
    return [int(name) for name in directory.names() if name.isdecimal()]


def save_model(spark: SparkSession, model: MLWritable, model_dir: str) -> None:
    """Save ``model`` as the next version in ``model_dir``. The version is visible only once fully written."""
    directory = Folder(spark, model_dir)
    staging_dir = f"draft-{uuid.uuid4().hex}"
    model.save(f"{directory.path}/{staging_dir}")
    directory.move(staging_dir, str(max(_list_versions(directory), default=0) + 1))


def get_latest_model_path(spark: SparkSession, model_dir: str) -> str:
    """Return the path of the latest model version in ``model_dir``."""
    directory = Folder(spark, model_dir)
    versions = _list_versions(directory)
    if not versions:
        raise FileNotFoundError(f"no stored model in {model_dir}")
    return f"{directory.path}/{max(versions)}"
