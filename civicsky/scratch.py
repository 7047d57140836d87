"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicsky.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar["ScratchScope | None"] = ContextVar(
    "scratch_scope", default=None
)


class ScratchScope:
    """Context manager that deletes its scratch folders on exit, even after an exception.

    A DataFrame that reads them must be consumed inside the scope or passed to `keep`. Folders
    created outside any scope are retained, since a lazily evaluated result may still need them.
    """

    def __enter__(self) -> Self:
        self._folders: list[Folder] = []
        self._outer = _current_scope.get()
        _current_scope.set(self)
        return self

    def __exit__(self, *_) -> None:
        _current_scope.set(self._outer)
        for folder in self._folders:
            folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` in the enclosing scope so that the result outlives this one."""
        _current_scope.set(self._outer)
        try:
            return materialize(rows)
        finally:
            _current_scope.set(self)


def releases_scratch(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediates.

    Use this when the intermediates are much larger than the result.
    """

    @wraps(plan)
    def wrapper(*args, **kwargs) -> DataFrame:
        with ScratchScope() as scope:
            return scope.keep(plan(*args, **kwargs))

    return wrapper


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's folder in the checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="civicsky-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/civicsky-{sc.applicationId}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is deleted when the innermost `ScratchScope`, if any, exits."""
    path = f"{get_application_folder(spark)}/{prefix}-{uuid4().hex}"
    if scope := _current_scope.get():
        scope._folders.append(Folder(spark, path))
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch folder as Parquet and return a DataFrame that reads them back.

    Unlike a cache, the result survives executor loss, and Spark knows its size when planning joins.
    """
    folder = new_scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with its row count, without a second scan."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]
