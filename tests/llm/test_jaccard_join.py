import random

import pytest

from topicsieve.llm import queries
from topicsieve.llm.components import connected_components
from topicsieve.llm.jaccard_join import jaccard_join

from ..helpers import settings, read_parquet_rows
from .brute_force import compute_jaccard_components
from .made_up import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    collect_sorted_tuples,
    words,
)


def make_near_duplicates() -> list[tuple]:
    """Build a large cluster near the threshold, a chain of overlapping texts, and many short, similar texts."""
    rng, word_lists = random.Random(0), []
    for _ in range(150):
        doc_words = words(70, seed=1)[: rng.randint(62, 70)]
        for _ in range(rng.randrange(3)):
            doc_words[rng.randrange(len(doc_words))] = rng.choice(words(6, seed=2))
        word_lists.append(doc_words)
    word_lists += [words(200, seed=3)[start : start + 60] for start in range(0, 140, 3)]
    word_lists += [rng.choices("ab", k=rng.randint(1, 14)) for _ in range(150)]
    rng.shuffle(word_lists)
    return [
        (doc_id, " ".join(doc_words)) for doc_id, doc_words in enumerate(word_lists)
    ]


def test_query_matches_brute_force(spark, sf_dir):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_parquet_rows(sf_dir, "documents")
    )
    assert collect_sorted_tuples(
        queries.jaccard_components(spark, sf_dir)
    ) == compute_jaccard_components(docs, 3, "0.9")


@pytest.mark.parametrize(
    "width, threshold, counter_bits", [(3, "0.9", 16), (5, "0.6", 2)]
)
def test_components_are_exact_with_small_tiles_and_any_order(
    spark, width, threshold, counter_bits
):
    docs = make_near_duplicates()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        result = jaccard_join(
            documents(spark, docs), width, float(threshold), 4000, counter_bits
        )
    assert collect_sorted_tuples(result.components()) == compute_jaccard_components(
        docs, width, threshold
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    letters = "a b c d e f g h i j k l"
    boundary_docs = [(10, letters), (11, letters[2:].upper()), (12, letters[:-4])]
    docs = [
        *EDGE_CASE_DOCUMENTS[:-2],
        *boundary_docs,
        (13, LONG_TEXT + " end"),
        *EDGE_CASE_DOCUMENTS[-2:],
    ]
    docs_df = documents(spark, docs, "prefix", "digest", "root")
    result = jaccard_join(docs_df, 3, 0.9, counter_bits=12)
    expected = compute_jaccard_components(docs, 3, "0.9")
    assert collect_sorted_tuples(result.components()) == expected
    assert [row[2] for row in expected[11:15]] == [10, 10, 12, 7]
    expected_representatives = dict.fromkeys(
        doc for doc, row in zip(docs, expected) if row[0] == row[2]
    )
    assert result.representatives().columns == docs_df.columns
    assert collect_sorted_tuples(result.representatives(), "doc_id", "text") == list(
        expected_representatives
    )


def test_empty_input(spark):
    assert jaccard_join(documents(spark, []), counter_bits=4).components().isEmpty()


def test_connected_components_handles_long_paths(spark):
    shuffled_nodes = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (7, 7),
        (200, 200),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_tuples(components_df) == [(n, 0) for n in range(1, 41)] + [
        (n, 100) for n in range(101, 140)
    ]
