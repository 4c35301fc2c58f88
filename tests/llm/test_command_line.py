from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from topicsieve.llm.cli import main

from .made_up import generate_corrupted_text, generate_prose


@pytest.fixture
def new_path(tmp_path):
    counter = count()
    return lambda: str(tmp_path / f"table-{next(counter)}")


@pytest.fixture
def table(new_path):
    def write_table(**columns) -> str:
        pq.write_table(pa.table(columns), path := new_path())
        return path

    return write_table


@pytest.fixture
def run(spark, new_path):
    def run_command(command: str, input_path: str, *options: str) -> str:
        main([command, input_path, output_path := new_path(), *options])
        return output_path

    return run_command


def read(path: str, column: str = "text") -> list:
    return pq.read_table(path).sort_by("doc_id")[column].to_pylist()


def test_commands_chain_from_raw_documents_to_tokens_and_back(table, run):
    text_a = generate_prose(200, 1)
    text_b = generate_prose(200, 2)
    texts = [
        text_a,
        text_a.replace(" ", "\t"),
        f"{text_a} More.",
        text_b,
        generate_corrupted_text(3),
        None,
    ]
    docs_path = table(doc_id=range(6), text=texts, source=["web"] * 6)
    deduped_path = run(
        "drop-near-copies", run("drop-copies", run("filter-quality", docs_path))
    )
    mixed_path = run(
        "mix",
        deduped_path,
        "--weights",
        table(source=["web"], weight=[1]),
        "--share",
        "2",
    )
    decoded = read(run("decode", run("encode", mixed_path)), "decoded")
    assert decoded == [text.encode() for text in (text_a, text_a, text_b, text_b)]


def test_removes_spans_seen_in_previous_runs(table, run, new_path):
    passage = generate_prose(40, 1)
    index_args = ("--index", new_path())
    first_path = run(
        "cut-repeats", table(doc_id=[2], text=[f"{passage}é"]), *index_args
    )
    second_path = run(
        "cut-repeats", table(doc_id=[1], text=[f"({passage}è)"]), *index_args
    )
    assert read(first_path) + read(second_path) == [f"{passage}é", "(�)"]


def test_score_commands_score_every_document(table, run):
    docs_path = table(
        doc_id=range(20),
        text=[
            generate_prose(60, n) if n % 2 else generate_corrupted_text(n)
            for n in range(20)
        ],
    )
    label_args = "--labels", table(doc_id=range(20), label=[0, 1] * 10)
    for scorer, options in {
        "quality": label_args,
        "toxicity": label_args,
        "language": (),
    }.items():
        scores = read(run(f"score-{scorer}", docs_path, *options), "score")
        assert len(scores) == 20 and None not in scores


def test_extracts_main_text_from_html(table, run):
    html = f"<nav><a href=/>Home</a></nav><article><p>{generate_prose(40, 1)}</p></article>"
    assert read(run("extract-text", table(doc_id=[1], html=[html]))) == [
        generate_prose(40, 1)
    ]


def test_rejects_existing_output_path_before_modifying_index(spark, table, tmp_path):
    docs_path = table(doc_id=[1], text=["one"])
    with pytest.raises(FileExistsError):
        main(["drop-copies", docs_path, docs_path, "--index", str(tmp_path / "index")])
    assert not (tmp_path / "index").exists()
