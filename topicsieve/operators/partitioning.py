"""Repartitioning to increase parallelism for small but compute-intensive inputs."""

from pyspark.sql import DataFrame

# At or above this input size per core, Spark creates enough tasks without a repartition.
SUFFICIENT_BYTES_PER_CORE = 8 * 2**20
MIN_BYTES_PER_TASK = 16 * 2**10


def _estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of ``df`` without triggering a job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A few compressed files produce only a few scan tasks. Large inputs already have enough tasks
    and are not shuffled.
    """
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = _estimate_source_bytes(df)
    n_tasks = min(n_cores, n_bytes // MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and n_bytes < n_cores * SUFFICIENT_BYTES_PER_CORE
        else df
    )
