import hashlib
import random

import pytest

from topicsieve.llm import queries
from topicsieve.llm.suffix_dedup import SuffixIndex, remove_repeats

from ..helpers import read_parquet_rows
from .brute_force import remove_repeated_spans
from .made_up import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_prose,
    collect_sorted_tuples,
)

RESULT_COLUMNS = ("doc_id", "spans", "kept")


def make_small_alphabet_docs(n_docs: int) -> list[tuple]:
    """Build documents with many random repeats, overlaps, null bytes and two-byte characters."""
    rng = random.Random(0)
    texts = (
        "".join(rng.choices("aa\x00é", k=rng.randrange(80))) for _ in range(n_docs)
    )
    return list(enumerate(texts))


def test_query_matches_brute_force(spark, sf_dir):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_parquet_rows(sf_dir, "documents")
    )
    byte_sizes = [len((text or "").encode()) for _, text in docs]
    assert collect_sorted_tuples(queries.repeated_passages(spark, sf_dir)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for size, (doc_id, spans, kept_bytes) in zip(
            byte_sizes, remove_repeated_spans(docs, 100)
        )
    ]


@pytest.mark.parametrize("length, batches", [(1, 1), (12, 3)])
def test_removes_dense_repeats(spark, length, batches):
    docs = make_small_alphabet_docs(100)
    result_df = remove_repeats(documents(spark, docs[::-1]), length, batches)
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == remove_repeated_spans(
        docs, length
    )


def test_index_merges_levels_and_matches_across_blocks_and_batches(spark, tmp_path):
    docs = make_small_alphabet_docs(100)
    actual = []
    levels = []
    batches = [docs[start : start + 20] for start in (80, 0, 60, 20, 40)]
    for batch in batches:
        index = SuffixIndex(spark, str(tmp_path), length=11, block_rows=16)
        actual += collect_sorted_tuples(
            index.add(documents(spark, batch)), *RESULT_COLUMNS
        )
        levels.append(list(index.levels()))
    assert actual == remove_repeated_spans(
        [doc for batch in batches for doc in batch], 11
    )
    assert levels == [[1], [2], [1, 2], [4], [1, 4]]


def test_edge_case_rows_and_min_length_boundary(spark):
    boundary_docs = [
        (10, f"[{LONG_TEXT[-99:]}]"),
        (11, f"({LONG_TEXT[-100:]})"),
        (12, LONG_TEXT[9:] + "!"),
    ]
    docs = [*EDGE_CASE_DOCUMENTS[:-2], *boundary_docs, *EDGE_CASE_DOCUMENTS[-2:]]
    expected = {
        row[0]: row for row in remove_repeated_spans(list(dict.fromkeys(docs)), 100)
    }
    docs_df = documents(spark, docs, "spans", "kept", "start")
    actual = collect_sorted_tuples(remove_repeats(docs_df), *RESULT_COLUMNS, "start")
    assert actual == [(*expected[doc_id], "own") for doc_id, _ in docs]
    assert [expected[doc_id][2] for doc_id in (8, 11, 12)] == [
        b"x",
        b"()",
        b"!",
    ] and not expected[10][1]


def test_empty_input(spark):
    assert remove_repeats(documents(spark, []), batches=2).isEmpty()


def test_adding_same_batch_twice_is_idempotent(spark, tmp_path):
    text = generate_prose(60, seed=5)
    batch_df = documents(spark, [(1, text), (2, text)])
    for _ in range(2):
        index = SuffixIndex(spark, str(tmp_path))
        assert collect_sorted_tuples(index.add(batch_df), "doc_id", "kept") == [
            (1, text.encode()),
            (2, b""),
        ]
        assert list(index.levels()) == [1]


def test_uncommitted_batch_is_reprocessed_on_retry(spark, tmp_path, monkeypatch):
    text = generate_prose(60, seed=5)
    index = SuffixIndex(spark, str(tmp_path))
    uncommitted_df = documents(spark, [(1, text)])
    other_df = documents(spark, [(2, text)])
    with monkeypatch.context() as patcher:
        patcher.setattr(SuffixIndex, "_commit", lambda *_: None)
        index.add(uncommitted_df)
    assert collect_sorted_tuples(index.add(other_df), "doc_id", "kept") == [
        (2, text.encode())
    ]
    assert collect_sorted_tuples(index.add(uncommitted_df), "doc_id", "kept") == [
        (1, b"")
    ]
