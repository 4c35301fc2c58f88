"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from topicsieve.sources import paths
from topicsieve.sources.tables import read_parquet

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="topicsieve-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``."""
    app_dir = f"topicsieve-{spark.sparkContext.applicationId}"
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/{app_dir}/{prefix}-{uuid.uuid4().hex}"
    if scope := _scope.get():
        scope.callback(paths.remove_own_folder, spark, path)
    return path


def scoped_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value until the enclosing ``scratch_scope`` exits. Callers must check its size."""
    broadcast_var = spark.sparkContext.broadcast(value)
    if scope := _scope.get():
        scope.callback(broadcast_var.destroy)
    return broadcast_var


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Free this scope's scratch paths and broadcasts on exit, invalidating dependent DataFrames."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table so that it is computed once, and read it back.

    Besides truncating the lineage, this gives Spark accurate size statistics: a join broadcasts
    the table if it is below the broadcast threshold, and can split skewed partitions otherwise.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return read_parquet(df.sparkSession, df.schema, path)
