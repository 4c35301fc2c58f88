"""Tests for the embedder and its models, using mocked service responses and a stub ONNX model."""

import io
import json
import sys
import threading
import time
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql.functions import sort_array, spark_partition_id

from topicsieve.models import hashing, service
from topicsieve.models.configured import load_configured_model
from topicsieve.models.encoder import TextEncoder, hash_token_indices
from topicsieve.models.hashing import HashingModel
from topicsieve.models.onnx import OnnxModel
from topicsieve.operators import encoder_training
from topicsieve.operators.embedding import Embedder
from topicsieve.queries import embedding as queries
from topicsieve.queries.ingest_sql import QA_RETRIEVAL_TEXT_SQL

from .brute_force import group_records, hash_embedding
from .helpers import (
    collect_column_by_key,
    make_df,
    get_physical_plan,
    rows,
    run_sql,
    settings,
    read_parquet_rows,
)


def texts(spark, values):
    return make_df(
        spark,
        "id int, text string",
        [{"id": n, "text": t} for n, t in enumerate(values)],
    )


class ScriptedModel:
    """Fake model that records its calls and simulates the failure mode named by each input text."""

    name, vector_length = "scripted", 2

    def __init__(self):
        self.calls = []

    def embed(self, batch):
        self.calls.append(batch)
        if "raises" in batch:
            raise ConnectionError("refused")
        if "hangs" in batch:
            threading.Event().wait(5)
        invalid_vectors = {"none": None, "short": [1], "nan": [1, np.nan]}
        invalid_vectors |= {"flaky": None} if len(self.calls) < 3 else {}
        return [invalid_vectors.get(text, [len(text), 1]) for text in batch]


def test_hashing_model():
    unicode_text = "İx ΟΔΟΣ Σ e\N{COMBINING ACUTE ACCENT} 患者 ²Ⅷ"
    samples = ["b a a", "A  b_a", "", "?!", unicode_text, "w " * 9999]
    vectors = HashingModel().embed(samples).astype(np.float32).tolist()
    assert vectors == [hash_embedding(sample) for sample in samples]
    assert vectors[0] == vectors[1] and vectors[2] == [0] * 64


def test_token_pattern_matches_unicode_letters_and_numbers():
    printable_chars = "".join(
        c for c in map(chr, range(sys.maxunicode)) if c.isprintable()
    )
    assert hashing.TOKEN_PATTERN.findall(printable_chars) == regex.findall(
        r"[\p{L}\p{N}]+", printable_chars
    )


def test_embedder_deduplicates_texts_and_limits_batch_size():
    model = ScriptedModel()
    Embedder(model).vectors([f"text {n % 120}" for n in range(240)] + [None])
    assert [len(call) for call in model.calls] == [50, 50, 20]


@pytest.mark.parametrize("bad", ["raises", "hangs", "none", "short", "nan"])
def test_failing_text_is_attempted_three_times_without_failing_batch(bad):
    model = ScriptedModel()
    vectors = (
        Embedder(model, retry_wait=0, timeout=0.3).vectors(["good", bad]).to_pylist()
    )
    assert vectors == [[4, 1], None]
    assert Counter(text for call in model.calls for text in call)[bad] == 3


def test_call_count_and_runtime_are_bounded_when_model_hangs():
    model = ScriptedModel()
    start_time = time.monotonic()
    model.embed = lambda batch: model.calls.append(batch) or threading.Event().wait(10)
    vectors = Embedder(model, retry_wait=0, timeout=0.2).vectors(
        [f"text {n}" for n in range(50)]
    )
    assert vectors.null_count == 50 and len(model.calls) == Embedder.calls_per_task
    assert time.monotonic() - start_time < 2 * Embedder.attempts * 0.2 + 0.5


def test_timeout_applies_per_text_for_slow_model():
    model = ScriptedModel()
    model.embed = lambda batch: time.sleep(0.1 * len(batch)) or [[1, 2]] * len(batch)
    vectors = Embedder(model, retry_wait=0, timeout=0.6).vectors(
        [f"text {n}" for n in range(12)]
    )
    assert vectors.to_pylist() == [[1, 2]] * 12


def test_retry_succeeds_on_third_attempt():
    assert Embedder(ScriptedModel(), retry_wait=0).vectors(["flaky"]).to_pylist() == [
        [5, 1]
    ]


def test_documents_are_stripped_and_validated_but_queries_are_not(spark):
    df = texts(spark, [" hello ", " abcd\n", None, "raises"])
    embedder = Embedder(ScriptedModel(), retry_wait=0)

    def collect_outcomes(result_df):
        return [
            (row["status"], row["embedding"]) for row in rows(result_df.orderBy("id"))
        ]

    too_short = ("too_short", None)
    failed = ("failed", None)
    documents_df = embedder.documents(df, "text")
    assert collect_outcomes(documents_df) == [
        ("embedded", [5, 1]),
        too_short,
        too_short,
        failed,
    ]
    assert collect_outcomes(embedder.queries(df, "text")) == [
        ("embedded", [7, 1]),
        ("embedded", [6, 1]),
        failed,
        failed,
    ]


def test_embedding_udf_runs_once_per_plan_and_respects_max_tasks(spark):
    embedded_df = Embedder(max_tasks=2).documents(texts(spark, ["hello"] * 9), "text")
    assert (
        get_physical_plan(embedded_df.filter("status = 'embedded'")).count(
            "ArrowEvalPython"
        )
        == 1
    )
    assert embedded_df.rdd.getNumPartitions() == 2


def test_service_protocol(monkeypatch):
    response_bodies = {
        "ok": '{"embedding": [1, 2]}',
        "error": '{"error": "x"}',
        "html": "<p>",
        "list": "[]",
    }

    def fake_urlopen(request, timeout):
        payload = json.loads(request.data)
        assert (request.get_method(), request.full_url) == (
            "POST",
            "http://example.invalid/",
        )
        assert timeout == 30
        assert payload.keys() == {"model", "prompt"} and payload["model"] == "m"
        if payload["prompt"] == "slow":
            raise TimeoutError
        return io.BytesIO(response_bodies[payload["prompt"]].encode())

    monkeypatch.setattr(service.request, "urlopen", fake_urlopen)
    model = service.ServiceModel("http://example.invalid/", "m", 2)
    assert model.embed([*response_bodies, "slow"]) == [[1, 2], None, None, None, None]


def encode_protobuf(*fields: tuple[int, int | bytes]) -> bytes:
    def encode_varint(number: int) -> bytes:
        high_bits, low_bits = divmod(number, 128)
        return (
            bytes([low_bits + 128]) + encode_varint(high_bits)
            if high_bits
            else bytes([low_bits])
        )

    return b"".join(
        (
            encode_varint(tag * 8) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(tag * 8 + 2) + encode_varint(len(value)) + value
        )
        for tag, value in fields
    )


@pytest.fixture
def onnx_folder(tmp_path) -> str:
    """Write an ONNX model whose single Gather node maps token n to the n-th of three unit vectors."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "a": 1, "b": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    def encode_value_info(name: bytes, element_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    node = encode_protobuf(
        (1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    embedding_table = encode_protobuf(
        (1, 3), (1, 3), (2, 1), (8, b"table"), (9, np.eye(3, dtype="<f4").tobytes())
    )
    io_fields = (11, encode_value_info(b"input_ids", 7)), (
        12,
        encode_value_info(b"states", 1),
    )
    graph = encode_protobuf((1, node), (2, b"lookup"), (5, embedding_table), *io_fields)
    (tmp_path / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    return str(tmp_path)


def test_onnx_model_does_not_truncate_long_texts(onnx_folder):
    model = OnnxModel(onnx_folder, "lookup", 3, max_tokens=4, windows_per_run=2)
    vectors = model.embed(["a " * 9 + "b " * 12, "b", ""])
    np.testing.assert_allclose(vectors, [[0, 0.6, 0.8], [0, 0, 1], [0, 0, 0]])


def load_retrieval_texts(sf_dir: str) -> dict[int, str]:
    return {
        row["record_id"]: row["rag_text"]
        for row in run_sql(QA_RETRIEVAL_TEXT_SQL, sf_dir)
    }


def test_embeds_corpus_with_configured_model(spark, sf_dir, onnx_folder):
    model_config = {"kind": "onnx", "location": onnx_folder, "name": "lookup"}
    model_config |= {"vectorLength": 3, "maxTasks": 2}
    with settings(
        spark, {f"spark.topicsieve.model.{k}": str(v) for k, v in model_config.items()}
    ):
        vectors = collect_column_by_key(
            queries.embed_with_model(spark, sf_dir), "record_id", "embedding"
        )
    model = OnnxModel(onnx_folder, "lookup", 3)
    assert vectors == {
        record_id: pytest.approx(model.embed([text])[0]) if len(text) >= 5 else None
        for record_id, text in load_retrieval_texts(sf_dir).items()
    }


def test_trains_default_model_when_none_is_configured(spark, sf_dir):
    vectors = collect_column_by_key(
        queries.embed_with_model(spark, sf_dir), "record_id", "embedding"
    )
    norms = {key: vector and np.linalg.norm(vector) for key, vector in vectors.items()}
    assert norms == {
        record_id: (
            pytest.approx(float(any(map(str.isalnum, text))))
            if len(text) >= 5
            else None
        )
        for record_id, text in load_retrieval_texts(sf_dir).items()
    }


def test_default_model_embeds_document_versions_as_nearest_neighbours(spark, sf_dir):
    vectors = collect_column_by_key(
        queries.embed_with_model(spark, sf_dir), "record_id", "embedding"
    )
    doc_id_by_record = {
        r["record_id"]: r["doc_id"] for r in read_parquet_rows(sf_dir, "qa_records")
    }
    doc_id_by_vector = {
        tuple(vector): doc_id_by_record[n]
        for n, vector in sorted(vectors.items())
        if vector
    }
    points = np.array(list(doc_id_by_vector))
    doc_ids = np.array(list(doc_id_by_vector.values()))
    nearest = (points @ points.T - 2 * np.eye(len(points))).argmax(axis=1)
    has_revisions = (doc_ids[:, None] == doc_ids).sum(axis=1) > 1
    assert (
        has_revisions.sum() >= 20
        and np.mean((doc_ids[nearest] == doc_ids)[has_revisions]) >= 0.8
    )


@pytest.mark.parametrize("kind", ["onnx", "unheard-of"])
def test_rejects_invalid_model_config(spark, kind):
    with settings(spark, {"spark.topicsieve.model.kind": kind}), pytest.raises(
        ValueError
    ):
        load_configured_model(spark)


def test_token_hashing_matches_between_training_and_inference(spark):
    samples = ["Étude of β-blockers, 18 µg", "患者 a_b A"]
    hashed_df = texts(spark, samples).withColumn(
        "rows", encoder_training.token_rows("text", 1000)
    )
    actual = collect_column_by_key(
        hashed_df.withColumn("rows", sort_array("rows")), "text", "rows"
    )
    assert actual == {sample: hash_token_indices(sample, 1000) for sample in samples}


def test_encoder_learns_cooccurring_tokens(spark, tmp_path):
    pairs = [
        {"short_text": f"ask{n % 20}", "long_text": f"tell{n % 20} x{n}"}
        for n in range(4000)
    ]
    pairs_df = make_df(spark, "short_text string, long_text string", pairs)
    trained = encoder_training.train_encoder(pairs_df)
    trained.save(spark, f"{tmp_path}/encoder")
    loaded = TextEncoder.load(spark, f"{tmp_path}/encoder")
    query_vectors, doc_vectors = (
        loaded.embed([f"{word}{n}" for n in range(20)]) for word in ("ask", "tell")
    )
    assert loaded.name == trained.name
    assert list((query_vectors @ doc_vectors.T).argmax(axis=1)) == list(range(20))


@pytest.mark.parametrize("n_pairs, n_filled", [(1, 1), (200, 4)])
def test_small_training_set_is_split_across_shards(
    spark, monkeypatch, n_pairs, n_filled
):
    pairs = [{"short_text": f"ask{n}", "long_text": f"tell{n}"} for n in range(n_pairs)]
    partition_sizes = []
    original_train_epoch = encoder_training._train_epoch

    def spy_train_epoch(shards, weights):
        partition_sizes.extend(
            row["count"] for row in rows(shards.groupBy(spark_partition_id()).count())
        )
        return original_train_epoch(shards, weights)

    monkeypatch.setattr(encoder_training, "_train_epoch", spy_train_epoch)
    pairs_df = make_df(spark, "short_text string, long_text string", pairs)
    encoder_training.train_encoder(pairs_df, epochs=1)
    assert (len(partition_sizes), sum(partition_sizes)) == (n_filled, n_pairs)


def test_encoder_training_is_independent_of_partitioning(spark):
    pairs = [
        {"short_text": f"ask{n % 20}", "long_text": f"tell{n % 20} x{n}"}
        for n in range(900)
    ]
    pairs_df = make_df(spark, "short_text string, long_text string", pairs)
    model_names = set()
    for n_partitions in ("2", "5"):
        config_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.execution.arrow.maxRecordsPerBatch",
        )
        with settings(spark, dict.fromkeys(config_keys, n_partitions)):
            repartitioned_df = pairs_df.repartition(int(n_partitions))
            model_names.add(
                encoder_training.train_encoder(
                    repartitioned_df, epochs=2, pairs_per_shard=400
                ).name
            )
    assert len(model_names) == 1


def test_trained_encoder_outperforms_baseline_on_held_out_questions(spark, sf_dir):
    scores = group_records(rows(queries.train_text_embedder(spark, sf_dir)), "model")
    top1_hits = {
        model: sum(row["n_first"] for row in model_rows)
        for model, model_rows in scores.items()
    }
    assert top1_hits["trained"] > top1_hits["stand_in"]
