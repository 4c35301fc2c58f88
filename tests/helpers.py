"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicsieve.schemas import TABLE_SCHEMAS


def at(minutes: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_arrow_table(schema: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table from records, filling missing keys with null.

    ``schema`` is either a table name in ``TABLE_SCHEMAS`` or a DDL string.
    """
    spark_schema = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark, schema: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column_by_key(df: DataFrame, key: str, column: str) -> dict:
    records = rows(df.select(key, column))
    values = {row[key]: row[column] for row in records}
    assert len(values) == len(records), f"{key} is not unique"
    return values


def read_parquet_rows(sf_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{sf_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, sf_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table_name} AS FROM '{sf_dir}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def same_value(left, right) -> bool:
    """Return whether two values are equal, allowing a small tolerance for floats."""
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-13)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(same_value, left, right))
    return False


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    actual = rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)

    def sort_key(row: dict) -> list[str]:
        return [
            str(row[name])
            for name in sorted(row)
            if not isinstance(row[name], float | list)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatched = [
            name
            for name in actual_row
            if not same_value(actual_row[name], expected_row[name])
        ]
        assert not mismatched, f"{mismatched} differ:\n{actual_row}\n{expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
