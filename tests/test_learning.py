from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, md5, when

from topicsieve.operators import projection
from topicsieve.operators.decision_model import predict_decisions
from topicsieve.operators.heading_suggestion import suggest_headings
from topicsieve.operators.relevance import predict_relevance
from topicsieve.plans.compact_vectors import compress_vectors, reduce_vectors
from topicsieve.queries import learning as queries
from topicsieve.schemas import MODEL_KEY
from topicsieve.sources.tables import read_table

from . import made_up
from .brute_force import (
    group_records,
    headings,
    held_out,
    load_vectors_by_model,
    usable,
)
from .helpers import collect_column_by_key, make_df, rows, read_parquet_rows

TAGGED_VECTOR_SCHEMA = (
    "entry_id bigint, model_name string, vector_length int, embedding array<float>"
)


def collect_by_entry_id(df) -> dict[int, dict]:
    return {row["entry_id"]: row for row in rows(df)}


def make_tagged_vectors_df(spark, vectors):
    return make_df(
        spark,
        TAGGED_VECTOR_SCHEMA,
        [
            {
                "entry_id": n,
                "model_name": "m",
                "vector_length": len(v),
                "embedding": list(v),
            }
            for n, v in enumerate(vectors)
        ],
    )


def test_vector_compression(spark, sf_dir):
    results = collect_by_entry_id(queries.vector_compression(spark, sf_dir))
    groups = load_vectors_by_model(sf_dir)
    assert len(results) == sum(len(ids) for ids, _ in groups.values())
    for (_, vector_length), (ids, points) in groups.items():
        codes = [results[n]["code"] for n in ids]
        reconstructed = np.array([results[n]["restored"] for n in ids])
        errors = ((points - reconstructed) ** 2).sum(axis=1)
        np.testing.assert_allclose(
            [results[n]["squared_error"] for n in ids], errors, atol=1e-12
        )
        assert {len(code) for code in codes} == {vector_length // 4}
        assert errors.sum() <= 0.15 * (points**2).sum()
        assert len(set(zip(map(bytes, points), codes))) == len(set(map(bytes, points)))
        assert len(set(zip(codes, map(bytes, reconstructed)))) == len(set(codes))


def test_compression_is_lossless_for_small_inputs_of_any_dimension(
    spark, tmp_path, either_strategy
):
    vectors = [[1.5], [0.0] * 6, [1.0, 2.0, 3.0, 4.0, 5.0, 2.0**100], [0.0] * 6]
    results = collect_by_entry_id(
        compress_vectors(make_tagged_vectors_df(spark, vectors), str(tmp_path))
    )
    assert [results[n]["restored"] for n in range(4)] == vectors
    assert [len(results[n]["code"]) for n in range(4)] == [1, 2, 2, 2]


def test_dimensionality_reduction_matches_svd(spark, sf_dir):
    results = collect_by_entry_id(queries.embedding_reduction(spark, sf_dir))
    groups = load_vectors_by_model(sf_dir)
    assert len(results) == sum(len(ids) for ids, _ in groups.values())
    for ids, points in groups.values():
        centred = points - points.mean(axis=0)
        expected = centred @ np.linalg.svd(centred, full_matrices=False).Vh[:16].T
        reduced = np.array([results[n]["reduced"] for n in ids])
        signs = np.sign((reduced * expected).sum(axis=0))
        np.testing.assert_allclose(reduced * signs, expected, atol=1e-9)
        expected_residuals = (centred**2).sum(axis=1) - (expected**2).sum(axis=1)
        np.testing.assert_allclose(
            [results[n]["residual"] for n in ids], expected_residuals, atol=5.1e-7
        )
        assert len(set(map(bytes, reduced))) <= len(set(map(bytes, points)))


def test_saved_projection_applies_to_new_queries(spark, tmp_path, either_strategy):
    vectors = [[1.0, 1.0], [3.0, 1.0], [5.0, 1.0], [7.0]]
    results = collect_by_entry_id(
        reduce_vectors(make_tagged_vectors_df(spark, vectors), str(tmp_path))
    )
    assert [results[n]["reduced"] for n in range(4)] == [[-2, 0], [0, 0], [2, 0], [0]]
    projection_df = spark.read.parquet(f"{tmp_path}/projection")
    (query,) = rows(
        projection.project(
            make_tagged_vectors_df(spark, [[4.0, 3.0]]), projection_df, MODEL_KEY
        )
    )
    assert (query["reduced"], query["residual"]) == ([1, 2], 0)


def test_decision_classifier_outperforms_majority_class_baseline(spark, sf_dir):
    records = {
        record["record_id"]: record
        for record in read_parquet_rows(sf_dir, "qa_records")
    }
    predictions = rows(queries.decision_classifier(spark, sf_dir))
    assert sorted(row["record_id"] for row in predictions) == sorted(records)
    for row in predictions:
        record = records[row["record_id"]]
        decision = (record["final_decision"] or "").strip().lower()
        assert row["decision"] == (
            decision if decision in ("yes", "no", "maybe") else None
        )
        assert row["held_out"] == held_out(record["doc_id"])
        assert row["predicted"] in ("yes", "no", "maybe") and 0 < row["confidence"] <= 1
    labelled_by_held_out = group_records(
        [row for row in predictions if row["decision"]], "held_out"
    )
    ((majority_class, _),) = Counter(
        row["decision"] for row in labelled_by_held_out[False]
    ).most_common(1)
    accuracy = np.mean(
        [row["decision"] == row["predicted"] for row in labelled_by_held_out[True]]
    )
    assert (
        accuracy
        >= np.mean(
            [row["decision"] == majority_class for row in labelled_by_held_out[True]]
        )
        + 0.15
    )


def test_held_out_labels_do_not_leak_into_training(spark, sf_dir):
    records_df = read_table(spark, sf_dir, "qa_records")
    masked_decision = when(md5("doc_id") < "4", "no").otherwise(col("final_decision"))
    before, after = (
        collect_column_by_key(predict_decisions(df), "record_id", "predicted")
        for df in (records_df, records_df.withColumn("final_decision", masked_decision))
    )
    assert before == after


def test_decision_classifier_keeps_rare_terms_in_large_vocabulary(spark):
    common_terms = " ".join(f"w{n}" for n in range(70_000))
    examples = (
        [(common_terms, "yes")] * 3 + [("rare", "no")] * 2 + [("usual", "yes")] * 4
    )
    records = [
        made_up.record(n, "b", q, final_decision=a) for n, (q, a) in enumerate(examples)
    ]
    records += [made_up.record(20, "b", "rare"), made_up.record(21, "b", "unheard")]
    result_df = predict_decisions(make_df(spark, "qa_records", records))
    predictions = collect_column_by_key(result_df, "record_id", "predicted")
    assert (predictions[20], predictions[21]) == ("no", "yes")


@pytest.mark.parametrize("decision", [None, "yes", "maybe"])
def test_decision_classifier_handles_single_class_or_no_labels(spark, decision):
    records = [made_up.record(n, "b", None, final_decision=decision) for n in range(2)]
    for row in rows(predict_decisions(make_df(spark, "qa_records", records))):
        assert row["predicted"] == (decision or "yes") and 0 < row["confidence"] <= 1


def test_suggestions_outperform_most_frequent_headings_baseline(spark, sf_dir):
    entries = [
        e
        for e in read_parquet_rows(sf_dir, "collection_entries")
        if usable(e["embedding"])
    ]
    train_entries = [e for e in entries if headings(e) and not held_out(e["doc_id"])]
    test_entries = [e for e in entries if headings(e) and held_out(e["doc_id"])]
    heading_counts = Counter(
        heading for entry in train_entries for heading in headings(entry)
    )
    rows_by_entry = group_records(
        rows(queries.mesh_suggestion(spark, sf_dir)), "entry_id"
    )
    suggested = {
        n: {row["heading"] for row in entry_rows}
        for n, entry_rows in rows_by_entry.items()
    }
    assert set(rows_by_entry) == {e["entry_id"] for e in entries} - {
        e["entry_id"] for e in train_entries
    }
    assert all(
        sorted(row["suggestion_rank"] for row in entry_rows) == [1, 2, 3]
        for entry_rows in rows_by_entry.values()
    )
    assert all(
        len(entry_headings & heading_counts.keys()) == 3
        for entry_headings in suggested.values()
    )
    top_headings = {heading for heading, _ in heading_counts.most_common(3)}
    precision_at_3 = (
        np.mean([len(suggested[e["entry_id"]] & headings(e)) for e in test_entries]) / 3
    )
    assert (
        precision_at_3
        >= np.mean([len(top_headings & headings(e)) for e in test_entries]) / 3 + 0.15
    )


def make_small_labelled_df(spark):
    entries = [
        made_up.entry(
            0, [1.0, 0.0], doc_id="b", meta={"meshes": '["Rest", "rest", "Tea", ""]'}
        ),
        made_up.entry(1, [1.0, 0.0]),
        made_up.entry(2, [1.0, 0.0, 0.0]),
        made_up.entry(3, None),
    ]
    return make_df(spark, "collection_entries", entries)


def test_suggestions_use_fallback_without_labelled_neighbours(spark):
    suggestions = rows(suggest_headings(make_small_labelled_df(spark)))
    assert sorted((row["entry_id"], row["heading"]) for row in suggestions) == [
        (entry_id, heading) for entry_id in (1, 2) for heading in ("rest", "tea")
    ]


def test_relevance_model_is_accurate_and_calibrated(spark, sf_dir):
    entries = [
        e
        for e in read_parquet_rows(sf_dir, "collection_entries")
        if usable(e["embedding"])
    ]
    labels = {e["entry_id"]: headings(e) for e in entries}
    scored_entries = [
        e for e in entries if held_out(e["doc_id"]) or not labels[e["entry_id"]]
    ]
    rows_by_topic = group_records(
        rows(queries.topic_relevance_model(spark, sf_dir)), "topic_id"
    )
    n_checked = 0
    for topic in read_parquet_rows(sf_dir, "topics"):
        topic_rows, heading = rows_by_topic[topic["topic_id"]], topic["mesh_heading"]
        vector_length = (
            heading is not None
            and usable(topic["embedding"])
            and len(topic["embedding"])
        )
        candidate_ids = [
            e["entry_id"]
            for e in scored_entries
            if len(e["embedding"]) == vector_length
        ]
        expected = {
            n: heading.lower() in labels[n] if labels[n] else None
            for n in candidate_ids
        }
        assert {row["entry_id"]: row["relevant"] for row in topic_rows} == expected
        pos_probs, neg_probs = (
            np.array(
                [
                    row["probability"]
                    for row in topic_rows
                    if row["relevant"] is relevant
                ]
            )
            for relevant in (True, False)
        )
        if min(len(pos_probs), len(neg_probs)) >= 30:
            n_checked += 1
            baseline_squared_error = (
                len(pos_probs) * len(neg_probs) / (len(pos_probs) + len(neg_probs))
            )
            assert (
                np.searchsorted(np.sort(neg_probs), pos_probs).mean() / len(neg_probs)
                >= 0.9
            )
            assert ((1 - pos_probs) ** 2).sum() + (
                neg_probs**2
            ).sum() <= 0.7 * baseline_squared_error
    assert n_checked


def test_relevance_model_handles_little_or_no_training_data(spark, either_strategy):
    topic_specs = [
        ("REST", [0.0, 1.0]),
        ("unused", [0.0, 1.0]),
        ("Rest", [0.0] * 3),
        (None, [1.0, 0.0]),
    ]
    topics = [
        {"topic_id": n, "mesh_heading": h, "embedding": v}
        for n, (h, v) in enumerate(topic_specs)
    ]
    result_df = predict_relevance(
        make_df(spark, "topics", topics), make_small_labelled_df(spark)
    )
    probabilities = collect_column_by_key(result_df, "topic_id", "probability")
    assert (
        probabilities.keys() == {0, 1, 2}
        and 1 > probabilities[0] > probabilities[2] > probabilities[1] > 0
    )
