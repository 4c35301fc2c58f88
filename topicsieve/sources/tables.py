"""Helpers for reading and writing plain Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline
from pyspark.sql.types import StructType

from topicsieve.schemas import TABLE_SCHEMAS
from topicsieve.sources.paths import literal


def get_table_path(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str, **options
) -> DataFrame:
    return spark.read.schema(schema).options(**options).parquet(*map(literal, paths))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the standard tables from ``<base_dir>/<name>.parquet``."""
    return read_parquet(spark, TABLE_SCHEMAS[name], get_table_path(base_dir, name))


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the output table at ``path`` and return a DataFrame that reads it back."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return read_parquet(df.sparkSession, df.schema, path).select(*df.columns)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(1).select(inline(array().cast(f"array<struct<{schema}>>"))).limit(0)
    )
