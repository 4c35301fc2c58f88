"""Tests for the QA ingest jobs. All files, records and service responses are synthetic."""

import json

import pytest

from topicsieve.operators import qa_files, qa_records
from topicsieve.operators.embedding import Embedder
from topicsieve.operators.qa_records import ReplyLog
from topicsieve.plans import ingest_files
from topicsieve.plans.ingest_records import ingest_records, resume_ingest
from topicsieve.plans.search import search_text
from topicsieve.schemas import QA_COLUMNS, QA_LIST_COLUMNS
from topicsieve.sources.files import read_qa_files
from topicsieve.sources.store import CollectionStore, ModelMismatchError

from .brute_force import hash_embedding
from .helpers import (
    assert_same_rows,
    at,
    collect_column_by_key,
    make_df,
    get_physical_plan,
    rows,
)
from .made_up import SelectivelyFailingModel, make_qa_file, record

EDGE_CASE_FILE = r"""{
  "full": {"QUESTION": " Does \"rest\" help? \\", "CONTEXTS": ["We asked.", null, ""],
           "MESHES": [12, true, {"z": " x", "a": [1.5]}, "[1]"], "YEAR": 2001, "year": "no",
           "LONG_ANSWER": "{}", "final_decision": false, "notes": {"QUESTION": "inner"}},
  "typed": {"QUESTION": ["a"], "LONG_ANSWER": {}, "CONTEXTS": "[\"a\"]", "LABELS": {},
            "YEAR": null},
  "twice": {"QUESTION": "first"}, "gone": {"QUESTION": "first"},
  "twice": {"QUESTION": "lost", "QUESTION": "second"}, "gone": null,
  "text": "{\"QUESTION\": \"no record\"}", "list": [{}], "": {}
}"""
DEFAULTS = {name: [] if name in QA_LIST_COLUMNS else "" for name in QA_COLUMNS}


@pytest.fixture
def store(spark, tmp_path) -> CollectionStore:
    return CollectionStore(spark, f"{tmp_path}/store")


def make_qa_files_df(spark, *files: dict):
    return make_df(spark, "qa_files", list(files))


def make_question_records(**questions: str) -> dict:
    return {doc_id: {"QUESTION": question} for doc_id, question in questions.items()}


def test_parses_records_from_edge_case_file(spark):
    parsed_df = qa_files.parse_qa_files(
        make_qa_files_df(spark, make_qa_file(1, EDGE_CASE_FILE), make_qa_file(2, {}))
    )
    full_record = {
        "doc_id": "full",
        "question": ' Does "rest" help? \\',
        "contexts": ["We asked.", None, ""],
        "meshes": ["12", "true", '{"z":" x","a":[1.5]}', "[1]"],
        "pub_year": "2001",
        "long_answer": "{}",
        "final_decision": "false",
    }
    duplicate_key_record = {"doc_id": "twice", "question": "second"}
    expected = [full_record, duplicate_key_record, {"doc_id": "typed"}, {"doc_id": ""}]
    assert_same_rows(
        parsed_df.select("doc_id", *QA_COLUMNS), [DEFAULTS | row for row in expected]
    )
    assert "Python" not in get_physical_plan(parsed_df)


def test_parsing_preserves_number_literals(spark):
    text = '{"a": {"QUESTION": 12345678.5, "YEAR": 1e400, "MESHES": [0.0001, [1.0]]}}'
    (row,) = rows(
        qa_files.parse_qa_files(make_qa_files_df(spark, make_qa_file(1, text)))
    )
    assert (row["question"], row["pub_year"]) == ("12345678.5", "1e400")
    assert row["meshes"] == ["0.0001", "[1.0]"]


def test_parses_files_with_long_numbers_long_keys_and_deep_nesting(spark):
    digits = "7" * 1200
    key = "k" * 60_000
    nested = "[" * 20_000 + '{"a":" b"}' + "]" * 20_000
    texts = [
        '{"a": {"QUESTION": "Why?", "extra": %s, "YEAR": %s}}' % (digits, digits),
        '{"b": {"QUESTION": "Why?", "extra": %s, "MESHES": [%s, 2, "x"]}}'
        % (nested, nested),
        '{"%s": {"QUESTION": "Why?", "%s": {"a": 1}, "YEAR": {}}, "c": null}'
        % (key, key),
        nested,
        nested[1:],
    ]
    files_df = make_qa_files_df(
        spark, *[make_qa_file(n, text) for n, text in enumerate(texts)]
    )
    statuses = dict(enumerate(["ok", "ok", "ok", "not_object", "malformed"]))
    assert (
        collect_column_by_key(qa_files.validate_files(files_df), "file_id", "status")
        == statuses
    )
    records_df = qa_files.select_records(qa_files.parse_qa_files(files_df)).select(
        "doc_id", *QA_COLUMNS
    )
    overrides = {
        "a": {"pub_year": digits},
        "b": {"meshes": [nested, "2", "x"]},
        key: {},
    }
    base_record = DEFAULTS | {"question": "Why?"}
    assert_same_rows(
        records_df,
        [
            base_record | {"doc_id": doc_id} | values
            for doc_id, values in overrides.items()
        ],
    )


def test_schema_profile_compares_long_field_names_exactly(spark):
    values = {
        "null": None,
        "boolean": True,
        "number": 1,
        "string": "#",
        "array": [],
        "object": {},
    }
    prefix = "k" * 60_000
    fields = {prefix + json_type: value for json_type, value in values.items()} | {
        "YEAR": 1
    }
    texts = [json.dumps({"a": fields, "b": None}), '{"c": {"YEAR": 2}}']
    files_df = make_qa_files_df(
        spark, *[make_qa_file(n, text) for n, text in enumerate(texts)]
    )
    present_fields = rows(
        qa_files.profile_schema(files_df).filter("json_type != 'absent'")
    )
    actual = {
        (row["field_name"], row["json_type"]): row["n_records"]
        for row in present_fields
    }
    assert actual == {(prefix + json_type, json_type): 1 for json_type in values} | {
        ("YEAR", "number"): 2
    }


def test_zero_byte_file_is_reported_as_empty(spark, tmp_path):
    for name, content in {"full 100%.json": "{}", "empty é.json": ""}.items():
        (tmp_path / name).write_text(content)
    validated_df = qa_files.validate_files(
        read_qa_files(spark.read, str(tmp_path), "c")
    )
    assert sorted(
        collect_column_by_key(validated_df, "file_id", "status").values()
    ) == ["empty", "ok"]


def test_validation_counts_keys_and_quarantines_invalid_files(spark, tmp_path):
    contents = [
        EDGE_CASE_FILE,
        "{}",
        None,
        " \n",
        "{'a': {}}",
        "{} x",
        EDGE_CASE_FILE[:99],
        "[{}]",
        "null",
    ]
    files_df = make_qa_files_df(
        spark, *[make_qa_file(n, content) for n, content in enumerate(contents)]
    )
    report = (
        ingest_files.validate_qa_files(files_df, str(tmp_path))
        .orderBy("file_id")
        .collect()
    )
    statuses = ["empty"] * 2 + ["malformed"] * 3 + ["not_object"] * 2
    assert [row[2:] for row in report] == [
        ("ok", 7, 2, 4, 1, 2),
        ("ok", 0, 0, 0, 0, 0),
        *[(status, *[None] * 5) for status in statuses],
    ]
    quarantined = collect_column_by_key(
        spark.read.parquet(f"{tmp_path}/quarantine"), "file_id", "unreadable_text"
    )
    assert quarantined == dict(enumerate(contents[2:], 2))


def test_schema_profile_distinguishes_json_strings_from_objects(spark):
    profile_df = qa_files.profile_schema(
        make_qa_files_df(spark, make_qa_file(1, EDGE_CASE_FILE))
    )
    answers_df = profile_df.filter("field_name = 'LONG_ANSWER'")
    assert collect_column_by_key(answers_df, "json_type", "n_records") == {
        "string": 1,
        "object": 1,
        "absent": 2,
    }


def test_file_ingest_keeps_earliest_upload_and_is_idempotent(spark, store, tmp_path):
    files_df = make_qa_files_df(
        spark,
        make_qa_file(1, make_question_records(a="sent later"), minute=9),
        make_qa_file(2, make_question_records(a="sent first"), minute=5),
        make_qa_file(3, make_question_records(a="Hm"), minute=0),
        make_qa_file(4, make_question_records(a="elsewhere"), "other"),
        make_qa_file(5, make_question_records(b="refuse this")),
        make_qa_file(6, "{cut"),
    )
    embedder = Embedder(SelectivelyFailingModel("refuse"), retry_wait=0)
    for _ in range(2):
        result_df = ingest_files.ingest_qa_files(
            files_df, store, embedder, str(tmp_path)
        )
        expected = {1: "duplicate", 2: "added", 3: "too_short", 4: "added", 5: "failed"}
        assert collect_column_by_key(result_df, "file_id", "outcome") == expected
        assert (
            collect_column_by_key(
                spark.read.json(f"{tmp_path}/records"), "file_id", "outcome"
            )
            == expected
        )
        assert store.tables.version == 1
    (stored_entry,) = rows(store.entries("c"))
    assert stored_entry["doc_text"] == "sent first\n\n"
    assert stored_entry["embedding"] == hash_embedding("sent first")
    assert (stored_entry["meta"]["id"], stored_entry["meta"]["contexts"]) == ("a", "[]")


def test_bulk_ingest_writes_at_most_1000_records_per_file(spark, store, tmp_path):
    bulk_file = make_qa_file(
        1, {str(n): {"QUESTION": f"question {n}"} for n in range(12_000)}
    )
    ingest_files.ingest_qa_files(
        make_qa_files_df(spark, bulk_file), store, Embedder(max_tasks=1), str(tmp_path)
    )
    line_counts = [
        len(path.read_text().splitlines()) for path in tmp_path.glob("records/*.json")
    ]
    assert sum(line_counts) == 12_000 and max(line_counts) == 1000


def test_restart_does_not_reembed_stored_documents(spark, store, tmp_path):
    old_file = make_qa_file(1, make_question_records(a="old question"))
    new_file = make_qa_file(2, make_question_records(b="new question"))
    ingest_files.ingest_missing_records(
        make_qa_files_df(spark, old_file), store, Embedder(), str(tmp_path)
    )
    failing_embedder = Embedder(SelectivelyFailingModel("old"), retry_wait=0)
    assert (
        ingest_files.ingest_missing_records(
            make_qa_files_df(spark, old_file, new_file),
            store,
            failing_embedder,
            str(tmp_path),
        )
        == 1
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").isEmpty()


def test_reingest_reuses_stored_embeddings(spark, store, tmp_path):
    old_file = make_qa_file(1, make_question_records(a="old question"))
    new_file = make_qa_file(2, make_question_records(a="other", b="new question"))
    ingest_files.ingest_qa_files(
        make_qa_files_df(spark, old_file), store, Embedder(), str(tmp_path)
    )
    failing_embedder = Embedder(SelectivelyFailingModel("old"), retry_wait=0)
    files_df = make_qa_files_df(spark, old_file, new_file)
    results = rows(
        ingest_files.ingest_qa_files(files_df, store, failing_embedder, str(tmp_path))
    )
    assert sorted(row["outcome"] for row in results) == ["added", "added", "duplicate"]
    assert all(row["embedding"] == hash_embedding(row["rag_text"]) for row in results)


def test_ingest_and_search_reject_mismatched_model(spark, store, tmp_path):
    files_df = make_qa_files_df(
        spark, make_qa_file(1, make_question_records(a="about rest", b="about tea"))
    )
    ingest_files.ingest_missing_records(files_df, store, Embedder(), str(tmp_path))
    hits = rows(search_text(store, "c", " ABOUT tea", Embedder()))
    assert [(hit["doc_id"], hit["distance"]) for hit in hits] == [("b", 0), ("a", 1)]
    other_embedder = Embedder(SelectivelyFailingModel("-", name="other"))
    assert search_text(store, "unknown", "tea", other_embedder).isEmpty()
    with pytest.raises(ModelMismatchError):
        search_text(store, "c", "tea", other_embedder)
    with pytest.raises(ModelMismatchError):
        ingest_files.ingest_qa_files(files_df, store, other_embedder, str(tmp_path))


RECORDS = [
    record(1, "é", "older version"),
    record(2, "é", 'Naïve "question"', contexts=["x", None]),
    record(2, "é", 'Naïve "question"', contexts=["x", None]),
    record(3, "failing", "older version"),
    record(4, "failing", "no good reply"),
    record(5, "short", "Hm"),
]


def replies(spark):
    calls = [(1, 1, 10), (2, 1, 30_001), (2, 3, 10), (2, 2, 30_000)]
    calls += [(3, 1, 10), (4, 4, 10), (5, 1, 1)]
    reply_rows = [
        {
            "reply_id": n,
            "record_id": record_id,
            "attempt": attempt,
            "latency_ms": latency,
        }
        | {
            "called_at": at(n),
            "http_status": 200,
            "reply_body": f'{{"embedding": [{attempt}]}}',
        }
        for n, (record_id, attempt, latency) in enumerate(calls)
    ]
    return make_df(spark, "embedding_replies", reply_rows * 2)


def test_keyed_ingest_writes_latest_versions_and_reports_rejected_records(
    spark, store, tmp_path
):
    records_df = make_df(spark, "qa_records", RECORDS)
    reply_log = ReplyLog(replies(spark))
    for n_new in (1, 0):
        result = ingest_records(records_df, store, reply_log, str(tmp_path))
        assert (result.n_read, result.n_written) == (3, n_new)
        (output_file,) = tmp_path.glob("collections/collection_name=c/*/part-*")
        ((key, saved_record),) = json.loads(output_file.read_bytes()).items()
        assert (
            key,
            saved_record["doc_id"],
            saved_record["embedding"],
            saved_record["YEAR"],
        ) == ("é", "é", [2], "")
        assert "Naïve".encode() in output_file.read_bytes()
        rejected = collect_column_by_key(
            spark.read.parquet(f"{tmp_path}/rejected"), "doc_id", "status"
        )
        assert rejected == {"failing": "failed", "short": "too_short"}
    assert collect_column_by_key(store.entries(), "doc_id", "doc_text") == {
        "é": 'Naïve "question"\nx'
    }


def test_ingest_outcome_counts_reconcile(spark):
    counts_df = qa_records.count_ingest_outcomes(
        make_df(spark, "qa_records", RECORDS), replies(spark)
    )
    assert set(counts_df.collect()) == {
        (name, 6, 1, 2, 1, 1, 1) for name in ("c", None)
    }


def test_resume_ingest_retries_previously_failed_records(spark, store, tmp_path):
    def run_ingest(fail_on: str) -> dict:
        embedder = Embedder(SelectivelyFailingModel(fail_on), retry_wait=0)
        result_df = resume_ingest(
            make_df(spark, "qa_records", RECORDS), store, embedder, str(tmp_path)
        )
        return collect_column_by_key(result_df, "doc_id", "outcome")

    assert run_ingest("reply") == {
        "é": "added",
        "failing": "failed",
        "short": "too_short",
    }
    assert run_ingest("question") == {
        "é": "stored",
        "failing": "added",
        "short": "too_short",
    }
    assert collect_column_by_key(store.entries(), "doc_id", "source_id") == {
        "é": 2,
        "failing": 4,
    }
