"""End-to-end CLI tests that run against synthetic input files on disk."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from topicsieve.cli import main

from . import made_up
from .helpers import make_arrow_table


@pytest.fixture
def call(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the stdout lines."""

    def run_cli(command: str, *extra_args: str) -> list[str]:
        main(
            [arg.replace("~", str(tmp_path)) for arg in command.split()]
            + list(extra_args)
        )
        return capsys.readouterr().out.splitlines()

    return run_cli


@pytest.fixture
def inputs(spark, tmp_path) -> Path:
    questions = {
        "1": {"QUESTION": "Does rest help?"},
        "2": {"QUESTION": "Is tea safe?"},
    }
    files = {
        "xml/deep/a.xml": made_up.FULL_ARTICLE.encode(),
        "xml/b.xml": b"<article>\xff",
        "qa/set.json": json.dumps(questions, indent=2).encode(),
        "topics.txt": b"Tea: is it safe\n\nRest: does it help\n",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    records = [made_up.record(1, "a", "Does rest help?", long_answer="Rest helps.")]
    pq.write_table(
        make_arrow_table("qa_records", records), tmp_path / "records.parquet"
    )
    adds = [made_up.add(1, "x", "n", meta={"question": "Is tea safe?"})]
    pq.write_table(make_arrow_table("entry_adds", adds), tmp_path / "adds.parquet")
    return tmp_path


def test_article_commands_read_xml_directory(call, inputs):
    call("convert-articles ~/xml ~/out --legacy")
    (output_file,) = inputs.glob(
        "out/converted/area=articles/*=case_report_series/*.json"
    )
    assert json.loads(output_file.read_text())["pmc_id"] == "J-1"
    call("watch-articles ~/xml ~/watched ~/checkpoint")
    assert len(list(inputs.glob("watched/converted/area=*/*/*.json"))) == 2
    call("merge-articles ~/xml ~/current")
    assert list(inputs.glob("current/articles/*/category_partition=case_report_series"))
    assert call("ingest-articles ~/xml ~/store papers ~/out") == [
        '{"outcome":"added","count":1}'
    ]


def test_qa_ingest_search_export_and_drop(call, inputs):
    assert call("ingest ~/qa ~/store ~/out --collection qa") == [
        '{"outcome":"added","count":2}'
    ]
    hits = [json.loads(line) for line in call("search ~/store qa", "is TEA safe")]
    assert [(hit["hit_rank"], hit["meta"]["id"]) for hit in hits] == [
        (1, "2"),
        (2, "1"),
    ]
    (run_dir,) = call(
        "export-topics ~/store ~/topics.txt ~/runs --size 1 --collection qa"
    )
    (tea_file,) = Path(run_dir).glob("datasets/*_Tea.json")
    assert json.loads(tea_file.read_text())["2"]["QUESTION"] == "Is tea safe?"
    call("build-index ~/store ~/index")
    (hit,) = map(
        json.loads, call("search ~/store qa --index ~/index --hits 1", "is TEA safe")
    )
    assert (hit["doc_id"], hit["meta"]["question"]) == ("2", "Is tea safe?")
    (run_dir,) = call(
        "export-topics ~/store ~/topics.txt ~/ann --collection qa --index ~/index"
    )
    assert list(
        json.loads((Path(run_dir) / "datasets" / tea_file.name).read_text())
    ) == ["2", "1"]
    (collection_json,) = call("list-collections ~/store")
    assert json.loads(collection_json)["n_searchable"] == 2 and not call(
        "list-unused ~/store"
    )
    call("drop-collection ~/store qa")
    assert call("list-collections ~/store") == []
    assert any("/entries/" in path for path in call("list-unused ~/store"))


def test_build_datasets_and_streaming_ingest(call, inputs):
    (run_dir,) = call("build-datasets ~/qa ~/topics.txt ~/store ~/out --collection qa")
    assert len(list(Path(run_dir).glob("datasets/*.json"))) == 2
    call("watch-qa ~/qa ~/store ~/watched ~/checkpoint --collection live")
    assert len(call("list-collections ~/store")) == 2


def test_store_maintenance(call, inputs):
    assert call("ingest-keyed ~/records.parquet ~/store ~/out") == [
        "wrote 1 of 1 documents"
    ]
    assert call("resume ~/records.parquet ~/store ~/out") == [
        '{"outcome":"stored","count":1}'
    ]
    assert call("append ~/adds.parquet ~/store ~/out") == [
        '{"outcome":"added","count":1}'
    ]
    for command in ("reembed", "merge-collections", "compact"):
        call(f"{command} ~/store")
    call("dump ~/store ~/dump --collection merged_token-hash-64_64")
    (part_file,) = inputs.glob("dump/collections/*/*/part-*")
    assert len(json.loads(part_file.read_text())) == 2
    call("restore ~/dump ~/second-store ~/out")
    (collection,) = map(json.loads, call("list-collections ~/second-store"))
    assert (collection["collection_name"], collection["n_entries"]) == (
        "merged_token-hash-64_64",
        2,
    )


def test_reload_skips_existing_documents_and_rejects_invalid_input(call, inputs):
    saved_doc = {
        "doc_id": "a",
        "QUESTION": "Why?",
        "rag_text": "Why?",
        "embedding": [0.5, 1],
    }
    doc_without_vector = saved_doc | {"doc_id": "short", "embedding": []}
    (inputs / "lines.json").write_text(
        "\n".join(map(json.dumps, [saved_doc, doc_without_vector]))
    )
    (inputs / "keyed.json").write_text(
        json.dumps({"a": saved_doc, "b": saved_doc}, indent=2)
    )
    assert call("reload ~/lines.json ~/store m --collection c") == ["wrote 1 documents"]
    assert call("reload ~/keyed.json ~/store m --collection c --keyed") == [
        "wrote 1 documents"
    ]
    with pytest.raises(PySparkException, match="name the collection"):
        call("reload ~/lines.json ~/other-store m")
    with pytest.raises(PySparkException, match="unreadable"):
        call("reload ~/lines.json ~/other-store m --collection c --keyed")


def test_extend_index_includes_appended_entries(call, inputs):
    request = {"request_id": 1, "collection_name": "n", "embedding": [1.0, 1.0]}
    pq.write_table(
        make_arrow_table("search_requests", [request]), inputs / "requests.parquet"
    )
    call("resume ~/records.parquet ~/store ~/out")
    call("build-index ~/store ~/index")
    call("append ~/adds.parquet ~/store ~/out")
    call("extend-index ~/store ~/index")
    call("search-index ~/index ~/requests.parquet ~/hits")
    (hit,) = pq.read_table(inputs / "hits").to_pylist()
    assert (hit["doc_id"], hit["distance"]) == ("x", 1)


def test_query_command_runs_named_query(call, inputs, sf_dir):
    call("query search.nearest_documents", sf_dir, f"{inputs}/result")
    assert pq.read_table(inputs / "result").num_rows == 5


def test_train_writes_encoder(call, inputs):
    call("train ~/records.parquet ~/encoder --articles ~/xml")
    assert (inputs / "encoder/_SUCCESS").exists()


def test_missing_store_raises_error(call, inputs):
    with pytest.raises(FileNotFoundError):
        call("export-topics ~/nowhere ~/topics.txt ~/runs")
