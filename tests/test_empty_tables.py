"""Tests that jobs with multiple write steps handle empty input tables."""

import pyarrow.parquet as pq
import pytest

from topicsieve.queries import articles, collections, ingest, learning, search, topics
from topicsieve.schemas import TABLE_SCHEMAS

from .helpers import make_arrow_table


@pytest.mark.parametrize(
    "query",
    [
        articles.article_etl,
        ingest.qa_ingest_reload,
        ingest.qa_ingest_keyed_reload,
        collections.collection_reembed,
        search.ann_search,
        topics.topic_export_reingest,
        learning.mesh_suggestion,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    for name in TABLE_SCHEMAS:
        pq.write_table(make_arrow_table(name, []), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).isEmpty()
