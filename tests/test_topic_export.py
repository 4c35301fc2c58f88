import json
import re
from pathlib import Path

import pytest

from topicsieve.plans import topic_export
from topicsieve.plans.selection_table import SelectionTable
from topicsieve.queries import topics as queries
from topicsieve.queries.ingest_sql import QA_INGEST_SQL
from topicsieve.schemas import QA_COLUMNS
from topicsieve.sources.store import CollectionStore

from . import made_up
from .brute_force import (
    BruteForceIndex,
    file_label,
    group_records,
    hash_embedding,
    restore_record,
    assign_unique_ids,
    usable,
    wanted_id,
)
from .helpers import (
    assert_same_rows,
    collect_column_by_key,
    make_df,
    run_sql,
    read_parquet_rows,
)


@pytest.fixture(scope="module")
def exported(sf_dir) -> list[dict]:
    index = BruteForceIndex(read_parquet_rows(sf_dir, "collection_entries"), "entry_id")
    records = []
    for topic in read_parquet_rows(sf_dir, "topics"):
        hits = index.ranked(topic["embedding"], 3000)
        base_ids = [wanted_id(entry, rank) for rank, (_, entry) in enumerate(hits, 1)]
        records += [
            {
                "topic_id": topic["topic_id"],
                "file_label": file_label(topic["topic_text"]),
            }
            | {
                "hit_rank": rank,
                "export_id": export_id,
                "renamed": export_id != base_id,
                "distance": distance,
            }
            | entry
            | restore_record(entry["meta"])
            for rank, ((distance, entry), base_id, export_id) in enumerate(
                zip(hits, base_ids, assign_unique_ids(base_ids)), 1
            )
        ]
    return records


def assert_has_rows(result_df, expected: list[dict]) -> None:
    columns = result_df.columns
    assert_same_rows(
        result_df, [{name: row[name] for name in columns} for row in expected]
    )


def test_topic_datasets_match_brute_force(spark, sf_dir, exported):
    assert_has_rows(queries.topic_datasets(spark, sf_dir), exported)


def test_manifest_matches_brute_force(spark, sf_dir, exported):
    records_by_topic = dict(group_records(exported, "topic_id"))
    expected = []
    labels = [records[0]["file_label"] for records in records_by_topic.values()]
    for topic in read_parquet_rows(sf_dir, "topics"):
        topic_records, label = records_by_topic.get(topic["topic_id"], []), file_label(
            topic["topic_text"]
        )
        skip_reason = "no_hits" if usable(topic["embedding"]) else "no_vector"
        expected.append(
            {
                "topic_id": topic["topic_id"],
                "file_label": label,
                "outcome": "exported" if topic_records else skip_reason,
                "n_records": len(topic_records),
                "n_renamed": sum(record["renamed"] for record in topic_records),
                "label_clash": bool(topic_records) and labels.count(label) > 1,
            }
        )
    assert_same_rows(queries.topic_export_manifest(spark, sf_dir), expected)


def test_reingest_matches_brute_force(spark, sf_dir, exported):
    expected = []
    for record in exported:
        parts = [record["question"], *record["contexts"], record["long_answer"]]
        text = "\n".join(part for part in parts if part is not None).strip()
        text_preserved = (
            record["doc_text"] is not None
            and text.split() == record["doc_text"].split()
        )
        expected.append(
            {
                "topic_id": record["topic_id"],
                "doc_id": record["export_id"],
                "rag_text": text,
                "outcome": "added" if len(text) >= 5 else "too_short",
                "text_kept": text_preserved,
            }
        )
    assert_same_rows(queries.topic_export_reingest(spark, sf_dir), expected)


def test_end_to_end_pipeline_matches_brute_force(spark, sf_dir):
    def strip_list_items(value):
        return (
            [item and item.strip() for item in value]
            if isinstance(value, list)
            else value
        )

    added_rows = [
        row for row in run_sql(QA_INGEST_SQL, sf_dir) if row["outcome"] == "added"
    ]
    index = BruteForceIndex(added_rows, "collection_name", "doc_id")
    expected = []
    for topic in read_parquet_rows(sf_dir, "topics"):
        hits = index.ranked(hash_embedding(topic["topic_text"]), 3000, decimals=6)
        export_ids = assign_unique_ids([record["doc_id"] for _, record in hits])
        expected += [
            {
                "topic_id": topic["topic_id"],
                "file_label": file_label(topic["topic_text"]),
            }
            | {"hit_rank": rank, "export_id": export_id, "distance": distance}
            | {
                name: strip_list_items(record[name])
                for name in ("collection_name", *QA_COLUMNS)
            }
            for rank, ((distance, record), export_id) in enumerate(
                zip(hits, export_ids), 1
            )
        ]
    assert_same_rows(queries.files_to_topic_datasets(spark, sf_dir), expected)


def test_export_writes_one_ordered_file_per_topic_with_hits(spark, tmp_path):
    entries = [
        made_up.entry(n, [float(-n)], meta={"id": "a"} if n else None) for n in range(4)
    ]
    make_df(spark, "collection_entries", entries).write.parquet(f"{tmp_path}/entries")
    store = CollectionStore.adopt(spark, f"{tmp_path}/store", f"{tmp_path}/entries")
    texts = [
        "Cold: a",
        "Cold: b",
        "???",
        None,
        "100%=é[x]",
        "🙂" * 100,
        "\0",
        "Skipped",
    ]
    topics = [
        {"topic_id": n, "topic_text": text, "embedding": [-9.0]}
        for n, text in enumerate(texts)
    ]
    topics[-1]["embedding"] = None
    export = topic_export.export_topic_datasets(
        store, make_df(spark, "topics", topics), f"{tmp_path}/runs"
    )
    assert re.fullmatch(r"[0-9]{8}_[0-9]{6}", Path(export.run_folder).name)
    files = sorted(Path(export.datasets_folder).glob("[!.]*"))
    labels = ["Cold", "Cold", "", "default_query", "100%=é[x]"]
    assert [file.name for file in files[:5]] == [
        f"topic{n}_{label}.json" for n, label in enumerate(labels)
    ]
    assert len(files) == 7
    for file in files:
        dataset = json.loads(file.read_bytes())
        assert list(dataset) == ["a", "a_1", "a_2", "4"]
        assert " ".join(dataset["4"]) == (
            "QUESTION CONTEXTS LABELS MESHES YEAR reasoning_required_pred reasoning_free_pred "
            "final_decision LONG_ANSWER"
        )
    manifest = collect_column_by_key(
        spark.read.json(f"{export.run_folder}/manifest"), "topic_id", "outcome"
    )
    assert manifest == dict.fromkeys(range(7), "exported") | {7: "no_vector"}


def test_export_raises_when_store_is_missing(spark, tmp_path):
    store = CollectionStore(spark, str(tmp_path))
    topics_df = make_df(spark, "topics", [])
    with pytest.raises(FileNotFoundError):
        topic_export.export_topic_datasets(store, topics_df, str(tmp_path))


def test_entries_are_partitioned_by_nearest_topic(spark, tmp_path):
    topics_df = make_df(spark, "topics", made_up.make_edge_case_topics())
    entries_df = make_df(spark, "collection_entries", made_up.make_tied_entries())
    assert (
        topic_export.split_by_topic(topics_df, entries_df, str(tmp_path)).count()
        == entries_df.count()
    )
    partition_dirs = {path.name for path in tmp_path.glob("entries/topic=*")}
    assert partition_dirs == {f"topic={name}" for name in (0, 1, 3, 4, "unassigned")}


def test_update_reports_entries_entering_and_leaving_top_k(spark, tmp_path):
    def entries(**positions: float):
        rows = [
            made_up.entry(n, [x], doc_id=doc_id)
            for n, (doc_id, x) in enumerate(positions.items())
        ]
        return make_df(spark, "collection_entries", rows)

    topics_df = make_df(spark, "topics", [{"topic_id": 1, "embedding": [0.0]}])
    table = SelectionTable(spark, str(tmp_path), k=3)
    table.update(topics_df, entries(far=3, near=1, middle=2))
    changes_df = table.update(topics_df, entries(tied=2, nearest=0), generation=1)
    actual = set(changes_df.select("doc_id", "movement", "hit_rank").collect())
    assert actual == {("nearest", "entered", 1), ("far", "left", 3)}
    assert table.update(topics_df, entries(tied=2, nearest=0), generation=1).isEmpty()
    stored_df = SelectionTable(spark, str(tmp_path)).read()
    assert collect_column_by_key(stored_df, "hit_rank", "doc_id") == {
        1: "nearest",
        2: "near",
        3: "middle",
    }
