import json
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from topicsieve.functions.article_fields import CORRECTED_RULES, LEGACY_RULES
from topicsieve.operators.embedding import Embedder
from topicsieve.plans.articles import ArticleTable, convert_articles, ingest_articles
from topicsieve.queries import articles as queries
from topicsieve.sources.files import read_article_files
from topicsieve.sources.store import CollectionStore

from . import dom_articles as dom
from . import made_up
from .brute_force import BruteForceIndex, group_records, hash_embedding
from .helpers import (
    make_arrow_table,
    assert_same_rows,
    collect_column_by_key,
    make_df,
    rows,
    read_parquet_rows,
)


@pytest.fixture(scope="module")
def folder(spark, sf_dir, tmp_path_factory) -> str:
    """Return a directory of the input tables, with synthetic edge-case articles appended."""
    path = tmp_path_factory.mktemp("articles")
    edge_case_files = made_up.article_files(made_up.EDGE_CASE_ARTICLES, first_id=10**6)
    for name, extra_rows in {
        "article_files": edge_case_files,
        "topics": [],
        "qa_records": [],
    }.items():
        table = make_arrow_table(name, read_parquet_rows(sf_dir, name) + extra_rows)
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def files(folder) -> list[dict]:
    """Return the article files in upload order, each with its parse status and root element."""
    records = read_parquet_rows(folder, "article_files")
    for file in records:
        file["status"], file["root"] = dom.parse_article_root(file["xml_text"])
    return sorted(records, key=lambda file: (file["uploaded_at"], file["file_id"]))


@pytest.fixture(scope="module")
def readable(files) -> list[dict]:
    return [file | dom.corrected(file["root"]) for file in files if file["root"]]


@pytest.fixture(scope="module")
def current(readable) -> list[dict]:
    return list({a["pmc_id"]: a for a in readable if a["pmc_id"] is not None}.values())


def pick(record: dict, *fields: str) -> dict:
    return {field: record[field] for field in fields}


def make_article_files_df(spark, xml_texts, first_id: int = 0):
    return make_df(spark, "article_files", made_up.article_files(xml_texts, first_id))


def test_legacy_and_corrected_rules_on_known_article(spark, tmp_path):
    files_df = make_article_files_df(spark, [made_up.FULL_ARTICLE])
    common_fields = {
        "file_id": 0,
        "category": ["Case Report/Series"],
        "category_partition": "case_report_series",
    }
    assert rows(convert_articles(files_df, str(tmp_path), LEGACY_RULES))[
        0
    ] == common_fields | {
        "pmc_id": "J-1",
        "title": ["On", "water"],
        "authors": ["Doe, Sam", ""],
        "publication_date": None,
        "body_text": "Water (H O) is wet.\n\n\n\np < 0.05",
    }
    assert rows(convert_articles(files_df, str(tmp_path), CORRECTED_RULES))[
        0
    ] == common_fields | {
        "pmc_id": "PMC1",
        "title": "On wet water",
        "authors": ["Doe, Sam", "Water Group"],
        "publication_date": date(2024, 4, 2),
        "body_text": "Water (H2O) is wet.\n\nNote\n\np < 0.05\n\nDeep text.",
    }


def test_rerun_overwrites_output_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    convert_articles(
        make_article_files_df(spark, [made_up.FULL_ARTICLE]), str(tmp_path)
    )
    convert_articles(
        make_article_files_df(spark, [made_up.article(pmc="P"), "<cut"]), str(tmp_path)
    )
    (output_file,) = tmp_path.glob("converted/area=articles/*/*.json")
    assert output_file.parent.name == "category_partition=unknown"
    assert json.loads(output_file.read_text()) == {"file_id": 0, "pmc_id": "P"}
    quarantine_files = tmp_path.glob("converted/area=quarantine/*/*.json")
    assert [json.loads(path.read_text()) for path in quarantine_files] == [
        {
            "file_id": 1,
            "file_path": "1.xml",
            "status": "malformed",
            "unreadable_text": "<cut",
        }
    ]
    assert (tmp_path / "notes.txt").exists()


def test_write_error_fails_the_job(spark, tmp_path):
    (tmp_path / "taken").write_text("")
    with pytest.raises(Py4JJavaError):
        convert_articles(
            make_article_files_df(spark, [made_up.FULL_ARTICLE]), f"{tmp_path}/taken"
        )


def test_reads_xml_files_using_declared_encoding(spark, tmp_path):
    (tmp_path / "xml").mkdir()
    for declared_encoding, codec in {
        "ISO-8859-1": "latin-1",
        "UTF-16": "utf-16",
        "none": "latin-1",
    }.items():
        text = (
            f'<?xml version="1.0" encoding="{declared_encoding}"?>'
            + made_up.article(pmc=f"é {declared_encoding}")
        )
        (tmp_path / "xml" / f"{declared_encoding}.xml").write_bytes(text.encode(codec))
    converted_df = convert_articles(
        read_article_files(spark.read, f"{tmp_path}/xml"), str(tmp_path)
    )
    assert {row["pmc_id"] for row in rows(converted_df)} == {"é ISO-8859-1", "é UTF-16"}


def test_row_tag_splits_multi_article_files(spark, tmp_path):
    inner = made_up.article(pmc="Inner")
    first = made_up.article(pmc="A", body=inner)
    second = made_up.article(pmc="B")
    article_set = f"<set>{first}<!-- {inner} --><group>{second}{second}</group></set>"
    files_df = make_article_files_df(
        spark,
        [article_set, second, "<set/>", article_set.replace("article>", "paper>")],
    )
    for row_tag, expected in {
        "article": "0A 0B 0B 1B",
        "paper": "3A 3B 3B",
        None: "1B",
    }.items():
        actual = rows(convert_articles(files_df, str(tmp_path), row_tag=row_tag))
        assert (
            sorted(f"{row['file_id']}{row['pmc_id']}" for row in actual)
            == expected.split()
        )


def test_external_entities_are_not_resolved(spark, tmp_path):
    (tmp_path / "outside.txt").write_text("leaked")
    doctype = f'<!DOCTYPE article SYSTEM "a.dtd" [<!ENTITY x SYSTEM "{tmp_path}/outside.txt">]>'
    text = doctype + made_up.article(body="<p>a&x;&ndash;b</p>")
    (converted,) = rows(
        convert_articles(make_article_files_df(spark, [text]), str(tmp_path))
    )
    assert converted["body_text"] == "a\N{EN DASH}b"


@pytest.mark.parametrize(
    ("query", "rules"),
    [(queries.article_etl, dom.legacy), (queries.article_etl_corrected, dom.corrected)],
)
def test_conversion(spark, folder, readable, query, rules):
    expected = [pick(file, "file_id") | rules(file["root"]) for file in readable]
    assert_same_rows(query(spark, folder), expected)


def test_validation(spark, folder, files):
    fields = ["pmc_id", "category", "title", "authors", "publication_date", "body_text"]
    expected = []
    for file in files:
        extracted = file["root"] and dom.corrected(file["root"])
        report = {
            "missing_fields": extracted
            and [name for name in fields if extracted[name] is None],
            "n_bytes": len((file["xml_text"] or "").encode()),
        }
        expected.append(pick(file, "file_id", "file_path", "status") | report)
    assert_same_rows(queries.article_file_validation(spark, folder), expected)


def test_schema_profile(spark, folder, readable):
    def walk(node, path: str):
        yield {"path": path, "node": node}
        for child in filter(dom.is_element, node.childNodes):
            yield from walk(child, f"{path}/{child.tagName}")

    elements = [
        element for file in readable for element in walk(file["root"], "article")
    ]
    expected = []
    for path, path_elements in group_records(elements, "path").items():
        nodes = [element["node"] for element in path_elements]
        attribute_names = {name for node in nodes for name in node.attributes.keys()}
        parents = [node for node in nodes if any(map(dom.is_element, node.childNodes))]
        expected.append(
            {
                "element_path": path,
                "n_files": len({node.ownerDocument for node in nodes}),
                "n_elements": len(nodes),
                "max_repeats": max(Counter(node.parentNode for node in nodes).values()),
                "n_mixed": sum(bool(dom.runs(node)) for node in parents),
                "attribute_names": sorted(
                    n for n in attribute_names if n.split(":")[0] != "xmlns"
                ),
            }
        )
    assert_same_rows(queries.article_schema_profile(spark, folder), expected)


def test_identifiers(spark, folder, readable):
    identifiers = [
        {
            "file_id": file["file_id"],
            "id_position": position,
            "id_type": node.getAttribute("pub-id-type") or None,
            "id_value": dom.text(node),
        }
        for file in readable
        for position, node in enumerate(dom.meta(file["root"], "article-id"), 1)
    ]
    expected = [
        row | {"n_files": len({other["file_id"] for other in group})}
        for group in group_records(identifiers, "id_type", "id_value").values()
        for row in group
    ]
    assert_same_rows(queries.article_identifiers(spark, folder), expected)


def test_categories(spark, folder, readable):
    legacy_articles = [dom.legacy(file["root"]) for file in readable]
    with_year = [
        a | {"year": a["publication_date"] and a["publication_date"].year}
        for a in legacy_articles
    ]
    expected = [
        {
            "category_partition": category,
            "pub_year": year,
            "n_files": len(articles),
            "n_ids": len({a["pmc_id"] for a in articles} - {None}),
            "n_with_body": sum(bool(a["body_text"]) for a in articles),
            "body_chars": sum(len(a["body_text"] or "") for a in articles),
        }
        for (category, year), articles in group_records(
            with_year, "category_partition", "year"
        ).items()
    ]
    assert_same_rows(queries.article_categories(spark, folder), expected)


def test_contributors(spark, folder, current):
    author_rows = [
        a | {"author": name} for a in current for name in set(a["authors"] or [])
    ]
    expected = []
    for author, articles in group_records(author_rows, "author").items():
        dates = [a["publication_date"] for a in articles if a["publication_date"]]
        expected.append(
            {
                "author": author,
                "n_articles": len(articles),
                "n_first": sum(a["authors"][0] == author for a in articles),
                "categories": sorted({a["category_partition"] for a in articles}),
                "first_date": min(dates, default=None),
                "last_date": max(dates, default=None),
            }
        )
    assert_same_rows(queries.article_contributors(spark, folder), expected)


def test_paragraphs(spark, folder, readable):
    expected = [
        pick(a, "file_id") | p for a in readable for p in dom.paragraphs(a["root"])
    ]
    assert_same_rows(queries.article_paragraphs(spark, folder), expected)


def test_extraction_audit(spark, folder, readable):
    expected = []
    for category, articles in group_records(readable, "category_partition").items():
        counts = Counter()
        for corrected in articles:
            legacy = dom.legacy(corrected["root"])
            legacy_title = (
                None if legacy["title"] is None else " ".join(legacy["title"])
            )
            counts.update(
                n_files=1,
                n_other_id=int(legacy["pmc_id"] != corrected["pmc_id"]),
                n_other_title=int(legacy_title != corrected["title"]),
                n_other_authors=int(legacy["authors"] != corrected["authors"]),
                n_lost_date=int(
                    bool(corrected["publication_date"])
                    and not legacy["publication_date"]
                ),
                n_lost_body=int(
                    bool(corrected["body_text"]) and not legacy["body_text"]
                ),
                old_body_chars=len(legacy["body_text"] or ""),
                new_body_chars=len(corrected["body_text"] or ""),
            )
        expected.append({"category_partition": category, **counts})
    assert_same_rows(queries.article_extraction_audit(spark, folder), expected)


def test_latest_merge(spark, folder, current):
    result_df = queries.article_latest_merge(spark, folder)
    assert_same_rows(
        result_df, [pick(article, *result_df.columns) for article in current]
    )


def test_merge_upserts_across_partitions_and_ignores_stale_and_replayed_batches(
    spark, tmp_path
):
    def make_batch(file_id: int, subject: str):
        article_xml = made_up.article(pmc="P", subjects=[subject])
        return make_article_files_df(spark, [article_xml, "<article/>"], file_id)

    for file_id, subject in [
        (10, "Old"),
        (20, "New"),
        (0, "Late"),
        (20, "New"),
        (10, "Old"),
    ]:
        ArticleTable(spark, str(tmp_path)).merge(make_batch(file_id, subject))
    table = ArticleTable(spark, str(tmp_path))
    assert collect_column_by_key(table.read(), "file_id", "category_partition") == {
        20: "new"
    }
    assert collect_column_by_key(
        table.set_aside(), "file_id", "status"
    ) == dict.fromkeys([1, 11, 21], "no_id")
    assert all("category_partition=new/" in file for file in table.read().inputFiles())
    table.compact()
    assert collect_column_by_key(table.read(), "file_id", "category_partition") == {
        20: "new"
    }
    assert len(table.read().inputFiles()) == 1


def test_ingest(spark, folder, current):
    expected = []
    for article in current:
        text = f"{article['title'] or ''}\n{article['body_text'] or ''}".strip()
        outcome = {"embedding": hash_embedding(text), "outcome": "added"}
        if len(text) < 5:
            outcome = {"embedding": None, "outcome": "too_short"}
        metadata = pick(
            article, "pmc_id", "file_id", "category_partition", "publication_date"
        )
        expected.append(metadata | {"doc_text": text} | outcome)
    assert_same_rows(queries.article_ingest(spark, folder), expected)


def test_ingest_deduplicates_articles_and_stores_metadata(spark, tmp_path):
    store = CollectionStore(spark, f"{tmp_path}/store")
    for _ in range(2):
        duplicates_df = make_article_files_df(spark, [made_up.FULL_ARTICLE] * 2)
        result_df = ingest_articles(
            duplicates_df, store, "articles", Embedder(), str(tmp_path)
        )
        assert collect_column_by_key(result_df, "pmc_id", "outcome") == {
            "PMC1": "added"
        }
    (stored,) = rows(store.entries("articles"))
    assert (stored["doc_id"], stored["source_id"]) == ("PMC1", 1)
    assert stored["meta"]["category"] == "case_report_series"
    assert stored["meta"]["publication_date"] == "2024-04-02"
    assert collect_column_by_key(store.catalog(), "model_name", "vector_length") == {
        "token-hash-64": 64
    }


def test_passage_search(spark, folder, current):
    passages = [
        pick(article, "pmc_id") | p | {"embedding": hash_embedding(p["paragraph_text"])}
        for article in current
        for p in dom.paragraphs(article["root"])
        if len(p["paragraph_text"].strip()) >= 5
    ]
    exact_index = BruteForceIndex(passages, "pmc_id", "paragraph_no")
    expected = []
    for topic in read_parquet_rows(folder, "topics"):
        best_by_article = {}
        for distance, p in exact_index.ranked(
            hash_embedding(topic["topic_text"]), decimals=6
        ):
            hit = pick(p, "pmc_id", "paragraph_no", "paragraph_text") | {
                "distance": distance
            }
            best_by_article.setdefault(
                p["pmc_id"], hit | {"hit_rank": len(best_by_article) + 1}
            )
        expected += [
            pick(topic, "topic_id") | hit for hit in list(best_by_article.values())[:5]
        ]
    assert_same_rows(queries.article_passage_search(spark, folder), expected)


def test_links_qa_documents_to_articles_by_pmid(spark, folder, readable):
    article_columns = [
        "file_id",
        "pmc_id",
        "title",
        "category_partition",
        "publication_date",
    ]
    by_pmid = group_records(
        [a | {"pmid": dom.extract_article_id(a["root"], "pmid")} for a in readable],
        "pmid",
    )
    records = read_parquet_rows(folder, "qa_records")
    expected = []
    for collection, doc_id in group_records(records, "collection_name", "doc_id"):
        matches = by_pmid[doc_id] if doc_id else []
        expected.append(
            {"collection_name": collection, "doc_id": doc_id, "n_files": len(matches)}
            | (
                pick(matches[-1], *article_columns)
                if matches
                else dict.fromkeys(article_columns)
            )
        )
    assert any(row["n_files"] for row in expected)
    assert_same_rows(queries.qa_article_link(spark, folder), expected)
