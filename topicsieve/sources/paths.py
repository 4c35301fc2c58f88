"""Filesystem helpers for any Hadoop URI, covering operations Spark's readers and writers lack."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, raising an error if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def from_uri(uri: str) -> str:
    """Normalize a file URI reported by Spark to the format ``get_qualified_path`` returns."""
    return re.sub(r"\A(\w+):///", r"\1:/", unquote(uri))


def list_input_files(df: DataFrame) -> list[str]:
    """Return the sorted paths of a DataFrame's input files."""
    return sorted(map(from_uri, df.inputFiles()))


def get_input_files_df(df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each input file as a DataFrame, built entirely in the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uri_dataset = spark._jsparkSession.createDataset(uris, string_encoder)
    file_path = regexp_replace("value", r"\A(\w+):///", "$1:/").alias("file_path")
    return DataFrame(uri_dataset.toDF(), spark).select(file_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if the path already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, failing if the target already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a randomly named temporary directory created by this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)
