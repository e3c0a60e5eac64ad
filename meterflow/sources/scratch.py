"""Materialization of intermediate results to shared storage, so they survive executor loss."""

import functools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from meterflow.errors import MeterflowError
from meterflow.sources.folders import Location, TemporaryFolder

# Delta encoding compresses sorted IDs and timestamps to a few bits per row.
_SCRATCH_FORMAT = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs in one process may leave it unset. It then uses the application's own
    folder under ``spark.local.dir``, which Spark removes when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise MeterflowError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = f"file://{SparkFiles.getRootDirectory()}"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Compute ``rows`` once, write it to a scratch table with the given Parquet ``options``, and read it back.

    The table is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is none.
    """
    return _store(rows, _scope.get(), **options)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Also works as a decorator."""
    temp_folders: list[TemporaryFolder] = []
    token = _scope.set(temp_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in temp_folders:
            folder.remove()


def keeps_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate scratch tables."""

    @functools.wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_scope = _scope.get()
        with scratch_scope():
            return _store(step(*args, **kwargs), caller_scope)

    return wrapper


def _store(
    rows: DataFrame, scope: list[TemporaryFolder] | None, **options: str
) -> DataFrame:
    spark = rows.sparkSession
    folder = TemporaryFolder(get_shared_folder(spark))
    if scope is not None:
        scope.append(folder)
    path = str(folder / "rows")
    rows.write.options(**_SCRATCH_FORMAT, **options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
