import json
import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from topicsieve.operators import collections, qa_files
from topicsieve.operators.embedding import Embedder
from topicsieve.plans import collections as jobs
from topicsieve.queries.collections import collection_export
from topicsieve.schemas import QA_COLUMNS
from topicsieve.sources import paths
from topicsieve.sources.files import read_collection_dump, read_qa_files
from topicsieve.sources.store import CollectionStore, ModelMismatchError

from .brute_force import (
    group_records,
    hash_embedding,
    restore_record,
    assign_unique_ids,
    wanted_id,
)
from .helpers import (
    assert_same_rows,
    at,
    collect_column_by_key,
    make_df,
    get_physical_plan,
    rows,
    settings,
    read_parquet_rows,
)
from .made_up import INVALID_VECTORS, SelectivelyFailingModel, add, entry, record

CATALOG = [
    {
        "collection_name": "c",
        "model_name": "m",
        "vector_length": 2,
        "created_at": at(0),
    },
    {
        "collection_name": "twin",
        "model_name": "m",
        "vector_length": 2,
        "created_at": at(0),
    },
    {"collection_name": "unsized", "model_name": "m", "created_at": at(0)},
]
ENTRIES = [
    entry(1, [1.0, 0.0]),
    entry(2, None, doc_text="Hm"),
    entry(3, [0.0, 1.0], "twin", doc_id="d1"),
    entry(4, [1.0], "uncatalogued"),
]


@pytest.fixture
def store(spark, tmp_path) -> CollectionStore:
    source_dir = f"{tmp_path}/given 100% [a]"
    make_df(spark, "collection_entries", ENTRIES).repartition(2).write.parquet(
        f"{source_dir}/entries"
    )
    make_df(spark, "collection_catalog", CATALOG).write.parquet(f"{source_dir}/catalog")
    return CollectionStore.adopt(
        spark, f"{tmp_path}/store", f"{source_dir}/entries", f"{source_dir}/catalog"
    )


def reopen_store(store: CollectionStore) -> CollectionStore:
    return CollectionStore.open(store.spark, store.tables.root)


def make_entries_df(spark, *adds: dict):
    return jobs.adds_to_entries(make_df(spark, "entry_adds", list(adds)))


def test_missing_stores_and_collections(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError):
        CollectionStore.open(spark, f"{tmp_path}/nowhere")
    with pytest.raises(LookupError):
        store.entries("unknown")
    assert store.entries("unknown", must_exist=False).isEmpty()
    assert (
        store.entries("unsized").isEmpty()
        and store.entries("uncatalogued").count() == 1
    )


def test_append_applies_validation_rules_in_order_and_is_idempotent(
    spark, store, tmp_path
):
    cases = [
        (add(1, None, "new", "x"), "no_id"),
        (add(2, "a", "new", "y", []), "bad_vector"),
        (add(3, "a", "new", None), "wrong_model"),
        (add(4, "a", "new", "z", [1.0]), "added"),
        (add(5, "b", "new", "x", [1.0]), "wrong_model"),
        (add(6, "b", "new", "z"), "wrong_length"),
        (add(7, "d1"), "exists"),
        (add(8, "", sent_at=at(99)), "duplicate"),
        (add(9, ""), "added"),
        (add(10, "a", "unsized", "x", [1.0]), "wrong_model"),
        (add(11, "a", "unsized", "m", [1.0] * 3), "added"),
    ]
    adds_df = make_df(spark, "entry_adds", [row for row, _ in cases] * 2)
    outcomes_df = jobs.append_entries(adds_df, store, str(tmp_path))
    assert collect_column_by_key(outcomes_df, "add_id", "outcome") == {
        row["add_id"]: outcome for row, outcome in cases
    }
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 8
    jobs.append_entries(adds_df, reopen_store(store), str(tmp_path))
    store = reopen_store(store)
    assert store.tables.version == 2
    assert len(collect_column_by_key(store.entries(), "entry_id", "doc_id")) == 7
    vector_lengths = collect_column_by_key(
        store.catalog(), "collection_name", "vector_length"
    )
    assert vector_lengths == {"c": 2, "twin": 2, "unsized": 3, "new": 1}


def test_rejected_or_failed_write_leaves_store_unchanged(spark, store):
    for mismatched_add in (add(1, "x", model="other"), add(1, "x", embedding=[1.0])):
        with pytest.raises(ModelMismatchError):
            store.add(make_entries_df(spark, mismatched_add))
    failing_df = make_entries_df(spark, add(1, "x")).withColumn(
        "source_id", expr("1 div (add_id - 1)")
    )
    with pytest.raises(PySparkException):
        store.add(failing_df)
    assert reopen_store(store).entries().count() == len(ENTRIES)


def test_stale_writer_fails_on_commit_conflict(spark, store):
    stale_store = reopen_store(store)
    store.add(make_entries_df(spark, add(1, "x")))
    with pytest.raises(FileExistsError):
        stale_store.add(make_entries_df(spark, add(2, "x")))


def test_drop_allows_name_reuse_and_compaction_preserves_remaining_entries(
    spark, store, tmp_path
):
    store.drop("c")
    with pytest.raises(LookupError):
        store.drop("c")
    store.add(make_entries_df(spark, add(1, "d1", model="other", embedding=[1.0])))
    entries_before = rows(store.entries())
    assert {e["doc_text"] for e in entries_before} == {
        "text of 3",
        "text of 4",
        "text of add 1",
    }
    store.compact()
    copy_root = shutil.copytree(store.tables.root, f"{tmp_path}/copy")
    copied_df = CollectionStore.open(spark, copy_root).entries()
    assert_same_rows(copied_df, entries_before)
    assert all("/copy/" in file for file in copied_df.inputFiles())


def test_drop_marks_only_managed_files_unused_and_reads_without_join(spark, store):
    store.add(make_entries_df(spark, add(1, "x"), add(2, "y", "twin")).coalesce(1))
    files_before = paths.list_input_files(store.entries())
    store.drop("c")
    entries_df = reopen_store(store).entries()
    assert "Join" not in get_physical_plan(entries_df) and entries_df.count() == 3
    unused_files = [
        file for file in store.tables.unused_files() if "/catalog/" not in file
    ]
    assert unused_files == [file for file in files_before if "/given " not in file]
    assert all(paths.exists(spark, file) for file in files_before)


def test_add_rejects_empty_vectors_and_logs_length_mismatches(spark, store, caplog):
    vectors = [[1.0, 0.0], [0.0, 1.0], [1.0, 2.0, 3.0], [], None]
    adds = [add(n, f"x{n}", embedding=vector) for n, vector in enumerate(vectors)]
    assert store.add(make_entries_df(spark, *adds)) == 3
    assert (
        "2 entries have no vector" in caplog.text and "1 vectors differ" in caplog.text
    )


def test_merge_creates_one_collection_per_model_and_is_idempotent(store):
    for _ in range(2):
        (merged,) = rows(jobs.merge_collections(store))
        assert (merged["entry_id"], merged["texts_differ"]) == (1, True)
        assert merged["all_collections"] == ["c", "twin"]
    assert collect_column_by_key(store.entries("merged_m_2"), "doc_id", "doc_text") == {
        "d1": "text of 1"
    }
    assert store.entries().count() == len(ENTRIES) + 1


def test_reembedding_is_atomic_and_resumable(store):
    def reembed(fail_on: str):
        embedder = Embedder(SelectivelyFailingModel(fail_on), retry_wait=0)
        return jobs.reembed_collections(reopen_store(store), embedder, files_per_step=1)

    entries_before = rows(store.entries())
    with pytest.raises(jobs.IncompleteReembeddingError):
        reembed("of 3")
    assert_same_rows(reopen_store(store).entries(), entries_before)
    outcomes = collect_column_by_key(reembed("of 1"), "entry_id", "outcome")
    assert outcomes == {1: "moved", 2: "dropped", 3: "moved", 4: "moved"}
    vectors = collect_column_by_key(
        reopen_store(store).entries(), "entry_id", "embedding"
    )
    assert vectors == {n: hash_embedding(f"text of {n}") for n in (1, 3, 4)}
    model_keys = (
        reopen_store(store).catalog().select("model_name", "vector_length").collect()
    )
    assert model_keys == [("token-hash-64", 64)] * 4


def test_inventory_counts_vectors_by_status(spark):
    vectors = [*INVALID_VECTORS, [0.0], [0.0, 0.0]]
    entries_df = make_df(
        spark, "collection_entries", [*map(entry, range(5, 99), vectors), ENTRIES[3]]
    )
    inventory_df = collections.build_inventory(
        entries_df, make_df(spark, "collection_catalog", CATALOG)
    )
    assert {row[:2]: row[4:9] for row in inventory_df.collect()} == {
        ("c", True): (7, 2, 3, 1, 1),
        ("twin", True): (0, 0, 0, 0, 0),
        ("unsized", True): (0, 0, 0, 0, 0),
        ("uncatalogued", False): (1, 0, 0, 0, 1),
    }


def test_reconcile_classifies_each_document_state(spark):
    texts = {
        "d1": "text\xa0of\n1",
        "d2": "Text of 2",
        "d3": "",
        "lost": "long enough",
        "tiny": "?",
    }
    records = [
        record(n, doc_id, text) for n, (doc_id, text) in enumerate(texts.items())
    ]
    entries = [
        entry(1, None),
        entry(2, None),
        entry(3, None, doc_text=None),
        entry(4, None),
    ]
    result_df = collections.reconcile_entries(
        make_df(spark, "qa_records", records),
        make_df(spark, "collection_entries", entries),
    )
    assert collect_column_by_key(result_df, "doc_id", "state") == {
        "d1": "same",
        "d2": "outdated",
        "d3": "outdated",
        "d4": "no_source",
        "lost": "missing",
        "tiny": "too_short",
    }


def exported(entries: list[dict]) -> list[dict]:
    expected = []
    for name, members in group_records(entries, "collection_name").items():
        members.sort(key=lambda member: (member["added_at"], member["entry_id"]))
        export_ids = assign_unique_ids(
            [wanted_id(member, position) for position, member in enumerate(members, 1)]
        )
        expected += [
            {"entry_id": member["entry_id"], "collection_name": name}
            | {"export_position": position, "export_id": export_id}
            | restore_record(member["meta"])
            for position, (member, export_id) in enumerate(zip(members, export_ids), 1)
        ]
    return expected


def test_export(spark, sf_dir):
    expected = exported(read_parquet_rows(sf_dir, "collection_entries"))
    assert_same_rows(collection_export(spark, sf_dir), expected)


@pytest.mark.parametrize("names", [[], ["", "007", "a/b=c 100%"]])
def test_dump_preserves_collection_names(spark, tmp_path, names):
    entries = [entry(n, None, name) for n, name in enumerate(names)]
    jobs.export_collections(
        make_df(spark, "collection_entries", entries), str(tmp_path)
    )
    files = rows(read_collection_dump(spark, f"{tmp_path}/collections"))
    assert sorted(file["collection_name"] for file in files) == names


def test_read_collection_dump_rejects_non_dump_files(spark, tmp_path):
    (tmp_path / "set.json").write_text("{}")
    with pytest.raises(PySparkException, match="name the collection"):
        read_collection_dump(spark, str(tmp_path)).collect()


def test_dump_preserves_order_on_spill_and_round_trips(spark, tmp_path):
    meta = {
        "id": 'a"\n',
        "question": "Q\\ é🙂",
        "contexts": '["x", null]',
        "meshes": "p, q",
    }
    entries = [
        entry(n, None, meta=meta if n % 3 else None, added_at=at(-n))
        for n in range(100)
    ]
    entries_df = make_df(spark, "collection_entries", entries)
    expected = exported(entries)
    jobs.export_collections(entries_df, str(tmp_path), records_per_file=10)
    with settings(spark, {"spark.sql.windowExec.buffer.in.memory.threshold": "2"}):
        jobs.export_collections(
            entries_df.repartition(4), str(tmp_path), records_per_file=40
        )
    parts = [
        json.loads(path.read_bytes()) for path in sorted(tmp_path.glob("*/*/*/part-*"))
    ]
    assert [len(part) for part in parts] == [40, 40, 20]
    assert [key for part in parts for key in part] == [
        row["export_id"] for row in expected
    ]
    parsed_df = qa_files.parse_qa_files(
        read_qa_files(spark.read, f"{tmp_path}/collections", "c")
    )
    assert_same_rows(
        parsed_df.select(col("doc_id").alias("export_id"), *QA_COLUMNS),
        [{name: row[name] for name in ("export_id", *QA_COLUMNS)} for row in expected],
    )
