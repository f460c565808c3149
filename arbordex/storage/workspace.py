"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

A result that is written there outlives any executor, starts a fresh lineage and has true size
statistics, which is what iterative jobs and plans with several readers need.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from arbordex.session import default_settings
from arbordex.storage import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_SESSION_FOLDER_VARIABLE = "ARBORDEX_LOCAL_SESSION_DIR"

# Shuffle files are never reread once a table is written, so free their disk space immediately.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    Only a local session may leave it unset. The fallback is a temporary folder, deleted on
    application exit, under `ARBORDEX_LOCAL_SESSION_DIR` if set or else the warehouse directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    local_dir = os.environ.get(LOCAL_SESSION_FOLDER_VARIABLE)
    return _application_folder(
        spark, local_dir or spark.conf.get("spark.sql.warehouse.dir")
    )


def new_location(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for output with no explicit location."""
    return filesystem.join_path(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def scratch_location(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the enclosing `scratch_scope` or application exits."""
    return filesystem.join_path(_scratch_folder(spark), uuid.uuid4().hex)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet at a `scratch_location` and read it back to avoid recomputation."""
    return _written(rows, scratch_location(rows.sparkSession))


def materialize_with_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows`, counting all rows, or those matching `where`, during the write."""
    observation = Observation()
    count = F.count("*") if where is None else count_if(where)
    materialized = materialize(rows.observe(observation, count.alias("rows")))
    return materialized, observation.get["rows"]


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step` and delete its intermediate tables."""
    path = scratch_location(spark)
    with scratch_scope(spark):
        return _written(step(), path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up tables this thread materializes in the context, to bound a stream's disk usage."""
    with filesystem.temporary_folder(spark, _scratch_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _written(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with default_settings(spark, _SHUFFLE_CLEANUP_CONFIG):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(filesystem.escape_glob(path))


def _scratch_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _application_folder(spark, shared_folder(spark))


def _application_folder(spark: SparkSession, parent: str) -> str:
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_folders:
        _application_folders[key] = filesystem.make_temp_folder(spark, parent)
    return _application_folders[key]
