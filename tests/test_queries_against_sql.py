"""Check that queries return exactly the same rows as their reference SQL."""

import re

import pytest

from topicsieve.operators.block_join import BROADCAST_BYTES_CONF, TILE_ROWS_CONF
from topicsieve.operators.embedding import Embedder
from topicsieve.operators.search import evaluate_self_retrieval
from topicsieve.queries import (
    embedding,
    embedding_sql,
    search,
    search_sql,
    topics,
)
from topicsieve.sources.tables import read_table

from .helpers import assert_same_rows, rows, run_sql, settings


def test_self_retrieval_is_exact_with_growing_candidate_pools(spark, sf_dir):
    result = evaluate_self_retrieval(
        read_table(spark, sf_dir, "qa_records"), Embedder(), first_pool_rows=12
    )
    assert_same_rows(result, run_sql(embedding_sql.QUESTION_SELF_RETRIEVAL_SQL, sf_dir))


def test_cell_search_preserves_tie_breaking_and_rounding(spark, sf_dir):
    with settings(spark, {BROADCAST_BYTES_CONF[0]: "0", TILE_ROWS_CONF[0]: "4"}):
        result = rows(search.files_to_search(spark, sf_dir))
    assert_same_rows(result, run_sql(search_sql.FILES_TO_SEARCH, sf_dir))
