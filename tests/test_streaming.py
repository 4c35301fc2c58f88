"""Tests for stream stops, restarts and batch replay, using synthetic input batches."""

import shutil

import pyarrow.parquet as pq
import pytest
from topicsieve.plans.collections import adds_to_entries
from topicsieve.sources.table_set import TableSet
from topicsieve.streaming import articles, search
from .helpers import at, rows


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/output"


def test_compaction_limits_folder_count_across_appends(spark, output):
    for batch_id in range(1, 10):
        tables = TableSet(spark, output)
        staged = tables.stage("ids", spark.range(batch_id, batch_id + 1, 1, 1))
        tables.commit(
            replace={"ids": tables.extended("ids", staged, "id bigint", merge_every=2)}
        )
        assert len(tables.folders["ids"]) == batch_id.bit_count()
    stored_df = TableSet(spark, output).read("ids", "id bigint")
    assert sorted(row["id"] for row in rows(stored_df)) == list(range(1, 10))
