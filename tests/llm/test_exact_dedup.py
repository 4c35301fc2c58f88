import hashlib
import re
import shutil

from pyspark.sql.functions import col

from topicsieve.llm import queries, queries_sql
from topicsieve.llm.exact_dedup import DigestIndex

from ..helpers import assert_same_rows, get_physical_plan, run_sql
from .made_up import LONG_TEXT, documents, collect_sorted_tuples

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql(spark, sf_dir):
    result_df = queries.exact_duplicates(spark, sf_dir)
    assert_same_rows(result_df, run_sql(queries_sql.EXACT_DUPLICATES, sf_dir))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_deduplicates_edge_case_rows(spark, tmp_path):
    pairs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (5, "a\tb"),
        (6, "é"),
        (6, "é"),
    ]
    pairs += [
        (7, LONG_TEXT),
        (8, LONG_TEXT + "."),
        (8, "ab"),
        (9, "a\u00a0b"),
        (None, "ab "),
    ]
    docs = documents(spark, pairs, "digest", "kept")
    index = DigestIndex(spark, f"{tmp_path}/it's")
    result_df = index.add(docs)
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == [
        *[
            (1, 3, 3, False),
            (2, 3, 3, False),
            (3, 3, 3, True),
            (4, 4, 4, True),
            (5, 4, 4, False),
        ],
        *[
            (6, 6, 2, False),
            (6, 6, 2, True),
            (7, 7, 1, True),
            (8, 4, 4, False),
            (8, 8, 1, True),
        ],
        *[(9, 9, 1, True), (None, 4, 4, False)],
    ]
    assert (
        collect_sorted_tuples(result_df, "doc_id", "text_sha256")[0][1]
        == hashlib.sha256().hexdigest()
    )
    deduped_df = index.keep_new(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        pairs[n] for n in (2, 3, 5, 7, 8, 10)
    ]


def test_deduplicates_new_batch_against_persisted_index(spark, tmp_path):
    DigestIndex(spark, str(tmp_path), buckets=3).add(
        documents(spark, [(5, "old"), (6, "other")])
    )
    spark.sql(f"DROP TABLE {DigestIndex(spark, str(tmp_path)).table}")
    new_batch_df = documents(spark, [(1, "o l d"), (2, "new"), (3, "new")])
    for _ in range(2):
        index = DigestIndex(spark, str(tmp_path))
        actual = collect_sorted_tuples(index.add(new_batch_df), *RESULT_COLUMNS)
        assert actual == [(1, 5, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
        assert (index.buckets, index.entries().count()) == (3, 3)


def test_ignores_uncommitted_files_from_killed_append(spark, tmp_path):
    docs = documents(spark, [(1, "one"), (2, "one"), (3, "two")])
    expected = collect_sorted_tuples(
        DigestIndex(spark, f"{tmp_path}/whole", buckets=3).add(docs), *RESULT_COLUMNS
    )
    index = DigestIndex(spark, f"{tmp_path}/killed", buckets=3)
    # Simulate output files from completed tasks whose job never committed.
    uncommitted_dir = tmp_path / "killed/digests/_temporary/0/task_1_0001_m_000000"
    shutil.copytree(
        tmp_path / "whole/digests",
        uncommitted_dir,
        ignore=shutil.ignore_patterns("[_.]*"),
    )
    assert collect_sorted_tuples(index.add(docs), *RESULT_COLUMNS) == expected
    assert index.entries().count() == 2


def test_copy_compacts_to_one_file_per_bucket_and_preserves_entries(spark, tmp_path):
    index = DigestIndex(spark, f"{tmp_path}/grown", buckets=2)
    for start_id in (0, 20):
        index.add(
            documents(spark, [(n, f"text {n}") for n in range(start_id, start_id + 30)])
        )
    for _ in range(2):
        index_copy = index.copy_to(f"{tmp_path}/copy", buckets=3)
    assert [len(idx.entries().inputFiles()) for idx in (index, index_copy)] == [4, 3]
    assert sorted(index_copy.entries().collect()) == sorted(index.entries().collect())
    assert collect_sorted_tuples(
        index_copy.add(documents(spark, [(99, "text 7")])), *RESULT_COLUMNS
    ) == [(99, 7, 1, False)]


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    assert index.add(documents(spark, [])).isEmpty()
    batch_df = spark.range(9).select(
        col("id").cast("string").cast("binary").alias("digest")
    )
    plan = get_physical_plan(index.unseen(batch_df))
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_query_checks_shorter_duplicates_against_populated_index(
    spark, tmp_path, monkeypatch
):
    pairs = [(1, "ab"), (2, "c"), (3, "a   b"), (4, "a b  ")]
    documents(spark, pairs).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    removed_counts = []
    original_unseen = DigestIndex.unseen

    def spy_unseen(index, texts):
        removed_counts.append(texts.count() - original_unseen(index, texts).count())
        return original_unseen(index, texts)

    monkeypatch.setattr(DigestIndex, "unseen", spy_unseen)
    actual = collect_sorted_tuples(
        queries.exact_duplicates(spark, str(tmp_path)), *RESULT_COLUMNS
    )
    assert actual == [
        (1, 3, 3, False),
        (2, 2, 1, True),
        (3, 3, 3, True),
        (4, 3, 3, False),
    ]
    assert removed_counts == [0, 1]
