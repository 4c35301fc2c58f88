import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from topicsieve.llm import compression_classifier, queries, toxicity
from topicsieve.llm.supervision import Calibration, sample_labelled_examples, sigmoid

from ..helpers import make_df, read_parquet_rows
from .made_up import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_corrupted_text,
    generate_prose,
    collect_sorted_tuples,
    words,
)


def make_labels_df(spark, pairs):
    return make_df(
        spark, "doc_id long, label int", [{"doc_id": n, "label": y} for n, y in pairs]
    )


@pytest.mark.parametrize(
    "query, label, fold, folds, cutoff",
    [
        (queries.toxicity_scores, "toxic", 1, 3, 0.7),
        (queries.quality_scores, "quality", 0, 5, 0.3),
    ],
)
def test_held_out_accuracy(spark, sf_dir, query, label, fold, folds, cutoff):
    large_sf_dir = sf_dir.removesuffix("sf0.01") + "sf0.1"
    actual = collect_sorted_tuples(query(spark, large_sf_dir))
    docs = read_parquet_rows(large_sf_dir, "documents")
    assert [row[0] for row in actual] == sorted(doc["doc_id"] for doc in docs)
    for doc_id, held_out, score, predicted in actual:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= cutoff)
    true_labels = {
        row["doc_id"]: row[label] for row in read_parquet_rows(large_sf_dir, "labels")
    }
    for class_label in (0, 1):
        predictions = [
            pred
            for n, held_out, _, pred in actual
            if held_out and true_labels.get(n) == class_label
        ]
        assert predictions.count(class_label) > 0.9 * len(predictions)


@pytest.mark.parametrize("fit", [toxicity.fit, compression_classifier.fit])
def test_handles_edge_case_rows_and_empty_training_set(spark, fit):
    docs = documents(
        spark, EDGE_CASE_DOCUMENTS, "score", "label", "passages", "measures"
    )
    model = fit(docs, make_labels_df(spark, [(n, n % 2) for n in range(10)]))
    actual = collect_sorted_tuples(model.score(docs), "doc_id", "score", "label")
    assert [(n, label) for n, _, label in actual] == [
        (n, "own") for n, _ in EDGE_CASE_DOCUMENTS
    ]
    assert all(0 < score < 1 for _, score, _ in actual)
    assert (
        actual[1][1] == actual[2][1] and actual[9][1] == actual[10][1] == actual[11][1]
    )
    assert model.score(documents(spark, [])).isEmpty()
    untrained_model = fit(documents(spark, []), make_labels_df(spark, []))
    assert {
        row[1]
        for row in collect_sorted_tuples(untrained_model.score(docs), "doc_id", "score")
    } == {0.5}


def test_sampled_examples_are_capped_and_deduplicated(spark):
    docs = documents(
        spark,
        [(n, generate_prose(30, min(n, 20))) for n in [*range(40), 0]] + [(None, "x")],
    )
    edge_case_labels = [(0, 0), (0, 1), (1, None), (2, 7)]
    labels_df = make_labels_df(spark, [(n, 0) for n in range(3, 40)] + edge_case_labels)
    actual = collect_sorted_tuples(
        sample_labelled_examples(docs, labels_df, 100), "label", "text"
    )
    expected = [(0, generate_prose(30, n).encode()) for n in range(3, 21)] + [
        (1, generate_prose(30, 0).encode())
    ]
    assert sorted(actual) == sorted(expected)
    assert 1 <= sample_labelled_examples(docs, labels_df, 5).count() <= 5


def test_calibration_recovers_a_logistic_curve():
    rng = np.random.default_rng(0)
    features = rng.normal(50, 10, (20_000, 1))
    true_probs = sigmoid(0.3 * (features[:, 0] - 55))
    calibration = Calibration.fit(features, rng.random(len(true_probs)) < true_probs)
    assert calibration.probabilities(features) == pytest.approx(true_probs, abs=0.02)


def brute_force_maximal_segments(
    scores: list[float], start: int, end: int
) -> list[tuple]:
    """Find the highest-scoring segment, then recurse on the ranges to its left and right."""
    spans = [(first, last) for first in range(start, end) for last in range(first, end)]
    best = max(spans, key=lambda span: sum(scores[span[0] : span[1] + 1]), default=None)
    if not best or (score := sum(scores[best[0] : best[1] + 1])) <= 0:
        return []
    left = brute_force_maximal_segments(scores, start, best[0])
    right = brute_force_maximal_segments(scores, best[1] + 1, end)
    return [*left, (*best, pytest.approx(score)), *right]


@settings(deadline=None)
@given(st.sets(st.integers(0, 49)), st.integers(0, 1000))
def test_find_maximal_segments_matches_brute_force(positions, seed):
    gains = dict(
        zip(
            sorted(positions),
            np.random.default_rng(seed).uniform(1.1, 5, len(positions)),
        )
    )
    scores = [gains.get(position, 0) - 1 for position in range(50)]
    actual = toxicity.find_maximal_segments(list(gains), list(gains.values()), 1)
    assert actual == brute_force_maximal_segments(scores, 0, 50)


def test_finds_every_toxic_passage_in_long_text(spark):
    # Synthetic insults. The last is unseen in training and shares only its stem with the others.
    insults = ["Zorkhead!", "zorkface", "wuggly", "zorkbrain"]
    toxic_docs = [
        (n, f"{generate_prose(50, n)} {insults[n % 3]} {insults[(n + 1) % 3]}")
        for n in range(30)
    ]
    clean_docs = [(n, generate_prose(50, n)) for n in range(30, 250)]
    labels_df = make_labels_df(spark, [(n, int(n < 30)) for n in range(250)])
    model = toxicity.fit(documents(spark, toxic_docs + clean_docs), labels_df)
    toxic_text = f"{insults[0]} so {insults[2]} {LONG_TEXT} {insults[3]} {insults[3]}"
    scored_df = model.score(documents(spark, [(0, toxic_text), (1, LONG_TEXT)]))
    (_, toxic_score, passages), (_, clean_score, _) = collect_sorted_tuples(
        scored_df, "doc_id", "score", "passages"
    )
    assert [passage[:2] for passage in passages] == [(0, 2), (110_003, 110_004)]
    assert toxic_score > 0.7 and clean_score < 0.1


def test_compression_classifier_separates_corrupted_text_from_prose(spark):
    docs = documents(
        spark,
        [
            (n, generate_corrupted_text(n) if n % 3 == 0 else generate_prose(120, n))
            for n in range(300)
        ],
    )
    labels_df = make_labels_df(spark, [(n, min(n % 3, 1)) for n in range(200)])
    model = compression_classifier.fit(docs, labels_df)
    held_out_scores = collect_sorted_tuples(model.score(docs), "doc_id", "score")[200:]
    assert all((score > 0.5) == (n % 3 > 0) for n, score in held_out_scores)


def test_duplicate_doc_ids_yield_one_example_per_label(spark):
    texts = [generate_prose(30, n) for n in range(50)]
    docs = documents(spark, [(1, text) for text in texts])
    examples_df = sample_labelled_examples(
        docs, make_labels_df(spark, [(1, 1)]), max_examples=5
    )
    assert collect_sorted_tuples(examples_df, "label", "text") == [
        (1, min(texts).encode())
    ]


def test_compression_savings_are_additive_across_parts_of_long_text():
    # The low-quality text is synthetic gibberish built from a different set of syllables.
    bad_text = " ".join(words(60_000, 1, "zx qk wy hj kz xq".split())).encode()
    good_text = LONG_TEXT.encode()
    trained_dicts = (
        compression_classifier._train_dictionary([text[-100_000:]], 2**15, 3)
        for text in (bad_text, good_text)
    )
    dictionaries = compression_classifier.CompressionDictionaries(*trained_dicts, 3)
    good_part = good_text[: 2**14]
    bad_part = bad_text[: 2**17]
    texts = [good_part, bad_part, good_part + bad_part, bad_part + good_part]
    savings = dictionaries.measure(texts)[:, 0] * np.sqrt([len(text) for text in texts])
    assert savings[2:] == pytest.approx([savings[0] + savings[1]] * 2)
    assert savings[0] > 0 > savings[2]
