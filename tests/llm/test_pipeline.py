from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from topicsieve.llm import bpe
from topicsieve.llm.queries import TABLES

from ..helpers import make_arrow_table
from .made_up import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_corrupted_text,
    generate_prose,
    collect_sorted_tuples,
)


def run_pipeline(spark, input_dir, docs: list[tuple]):
    records = [
        {"doc_id": doc_id, "text": text, "source": "web"} for doc_id, text in docs
    ]
    pq.write_table(
        make_arrow_table(TABLES["documents"], records), input_dir / "documents.parquet"
    )
    return corpus_pipeline.run(spark, str(input_dir))


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {n: generate_prose(100, n) for n in range(20)}
    longer_duplicate = clean_texts[0].replace(" ", "  ")
    near_duplicate = clean_texts[1] + " One more."
    extra_docs = [
        (20, longer_duplicate),
        (21, near_duplicate),
        (22, generate_corrupted_text(0)),
        (23, None),
        (5, clean_texts[5]),
    ]
    result_df = run_pipeline(spark, tmp_path, [*clean_texts.items(), *extra_docs])
    doc_counts = Counter(
        collect_sorted_tuples(
            bpe.decode(result_df, bpe.Tokenizer.load()), "doc_id", "decoded"
        )
    )
    expected_docs = [*list(clean_texts.items())[1:], (20, longer_duplicate)]
    assert list(doc_counts) == [
        (doc_id, text.encode()) for doc_id, text in expected_docs
    ]
    assert Counter(doc_counts.values()) == {1: 10, 2: 10}


def test_each_stage_handles_edge_case_rows_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS, "kept", "digest", "n_tokens")
    *filtered_dfs, encoded_df = (
        run_stage(spark, docs_df, "") for _, run_stage in corpus_pipeline.STAGES
    )
    assert all(df.columns == docs_df.columns for df in filtered_dfs)
    quality_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")]
        for df in filtered_dfs
    )
    assert quality_ids == [7, 9, 9, 2**40, None]
    assert exact_dedup_ids == [-5, 3, 4, 5, 6, 7, 8, 9, None]
    assert near_dedup_ids == [-5, 1, 2, 3, 5, 6, 7, 8, 9, None]
    assert set(mixed_ids) == {doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS}
    token_counts = collect_sorted_tuples(encoded_df, "doc_id", "n_tokens")
    assert [(doc_id, n_tokens > 0) for doc_id, n_tokens in token_counts] == [
        (doc_id, bool(text)) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]


def test_empty_input(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).isEmpty()
