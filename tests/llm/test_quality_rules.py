import random

import pytest

from topicsieve.llm import quality_rules, queries
from topicsieve.llm.quality_rules import LabelModel, Rule

from ..helpers import make_df, read_parquet_rows
from .brute_force import compute_base_counts
from .made_up import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_corrupted_text,
    generate_prose,
    collect_sorted_tuples,
)

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_expected_base_row(doc_id: int | None, text: str | None) -> tuple:
    counts = compute_base_counts(text)
    return doc_id, *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0]


def test_query_has_exact_counts_and_agrees_with_labels(spark, sf_dir):
    actual = collect_sorted_tuples(
        queries.rule_verdicts(spark, sf_dir),
        "doc_id",
        *BASE_COUNT_COLUMNS,
        "base_failed",
        "kept",
    )
    expected = [
        compute_expected_base_row(d["doc_id"], d["text"])
        for d in read_parquet_rows(sf_dir, "documents")
    ]
    assert [row[:-1] for row in actual] == sorted(expected)
    assert not any(base_failed and kept for *_, base_failed, kept in actual)
    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(sf_dir, "labels")
    }
    label_matches = [
        kept == labels[doc_id]
        for doc_id, *_, base_failed, kept in actual
        if doc_id in labels and not base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_edge_case_rows(spark):
    assessed_df = quality_rules.assess_quality(documents(spark, EDGE_CASE_DOCUMENTS))
    actual = collect_sorted_tuples(
        assessed_df, "doc_id", *BASE_COUNT_COLUMNS, "base_failed"
    )
    assert actual == [compute_expected_base_row(*doc) for doc in EDGE_CASE_DOCUMENTS]


def test_filter_drops_low_quality_documents_and_tolerates_one_failed_rule(spark):
    repeated_line_text = "\n".join(
        f"{generate_prose(30, seed)}\nOh no." for seed in range(6)
    )
    good_docs = (
        [(n, generate_prose(120, n)) for n in range(30)]
        + [(30, repeated_line_text)] * 2
        + [(None, generate_prose(60, 0))]
    )
    bad_docs = [(40 + n, generate_corrupted_text(n)) for n in range(8)] + [
        (50, None),
        (51, generate_prose(49, 1)),
    ]
    docs_df = documents(spark, good_docs + bad_docs, "kept", "n_words", "quality")
    assert collect_sorted_tuples(
        quality_rules.filter_by_quality(docs_df)
    ) == collect_sorted_tuples(docs_df.filter("ifnull(doc_id, 0) < 40"))


def test_single_class_corpus_is_entirely_kept_or_dropped(spark):
    clean_df = documents(
        spark, [(n, generate_prose(50 + 20 * n, n)) for n in range(20)]
    )
    assert quality_rules.filter_by_quality(clean_df).count() == 20
    assert quality_rules.filter_by_quality(
        documents(spark, [(n, generate_corrupted_text(n)) for n in range(20)])
    ).isEmpty()


def test_learns_rule_accuracies_without_labels(spark):
    accuracies = {"a": 0.98, "b": 0.9, "c": 0.9, "d": 0.8, "e": 0.6}
    rng = random.Random(0)
    true_labels = [rng.random() < 0.7 for _ in range(5000)]
    votes = [
        {
            name: int(label == (rng.random() < accuracy))
            for name, accuracy in accuracies.items()
        }
        for label in true_labels
    ]
    counts_df = make_df(spark, "a int, b int, c int, d int, e int", votes).selectExpr(
        "*", "1 AS one"
    )
    rules = tuple(
        Rule(name, name, "one", good=(1, 1), tolerated=(1, 1)) for name in accuracies
    )
    model = LabelModel.fit(counts_df, rules, prior_weight=0)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)


def test_empty_input(spark):
    assert quality_rules.assess_quality(documents(spark, [])).isEmpty()
