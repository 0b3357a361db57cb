"""Spark session setup and helpers for shared storage, caching and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI and tests. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            # Recording a Python call site for every expression makes wide plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(extra_conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under ``results`` in the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/results/{uuid.uuid4().hex}"
    )


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under ``scratch`` in the shared directory for the job's temporary data."""
    return f"{get_shared_dir(spark)}/scratch/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so the result survives executor loss.

    Unlike a checkpoint, Parquet allows column pruning on later reads and gives Spark size statistics.
    """
    path = new_scratch_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit, as micro-batches require. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
