"""Keyed JSON outputs, where each file holds a single object mapping ids to records."""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    lag,
    lead,
    lit,
    regexp_replace,
    to_json,
    when,
)

from topicsieve.functions import strict_json
from topicsieve.functions.names import to_folder_name
from topicsieve.sources import paths

RECORDS_PER_FILE = 10_000


def write_keyed_json(
    df: DataFrame,
    path: str,
    *,
    file_by: Sequence[str],
    key: str,
    record: Column,
    order_by: str,
) -> None:
    """Overwrite ``path`` with one file per ``file_by`` value, each in its own partition directory.

    The JSON object is streamed one member per line and never built in memory. Each file is written
    by a single task, so ``file_by`` must split the rows into groups of bounded size.
    """
    members_df = df.select(
        *[to_folder_name(col(name).cast("string")).alias(name) for name in file_by],
        col(order_by).alias("position"),
        concat(strict_json.quote(col(key)), lit(": "), to_json(record)).alias("member"),
    )
    # Fix the partition count so Spark doesn't coalesce many small, slow-to-open files into one task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members_df = members_df.repartition(num_partitions, *file_by)
    file_window = Window.partitionBy(*file_by).orderBy("position")
    prefix = when(lag("position").over(file_window).isNull(), "{\n").otherwise("")
    suffix = when(lead("position").over(file_window).isNull(), "\n}").otherwise(",")
    lines_df = members_df.withColumn("member", concat(prefix, "member", suffix))
    (
        lines_df.sortWithinPartitions(*file_by, "position")
        .drop("position")
        .write.mode("overwrite")
        .options(maxRecordsPerFile=0, partitionOverwriteMode="static")
        .partitionBy(*file_by)
        .text(path)
    )


def write_named_keyed_json(
    df: DataFrame,
    output_dir: str,
    *,
    name: Column,
    key: str,
    record: Column,
    order_by: str,
) -> None:
    """Write one ``<name>.json`` file per value of ``name`` directly under ``output_dir``."""
    spark = df.sparkSession
    staging_dir = f"{output_dir}/_writing-{uuid.uuid4().hex}"
    named_df = df.withColumn("name", regexp_replace(name, r"[\p{Cntrl}/:]", "_"))
    write_keyed_json(
        named_df,
        staging_dir,
        file_by=["name"],
        key=key,
        record=record,
        order_by=order_by,
    )
    for partition in paths.list_names(spark, staging_dir):
        (part_file,) = paths.list_names(spark, f"{staging_dir}/{partition}")
        file_name = unquote(partition.removeprefix("name="))
        paths.rename(
            spark,
            f"{staging_dir}/{partition}/{part_file}",
            f"{output_dir}/{file_name}.json",
        )
    paths.remove_own_folder(spark, staging_dir)
