import random

import pytest
from pyspark.sql.functions import count, lit

from topicsieve.operators import export_ids
from topicsieve.operators.grouping import (
    first_per_key,
    last_per_key,
    number_rows,
    top_k,
    with_key_total,
)

from .brute_force import group_records, assign_unique_ids
from .helpers import (
    assert_same_rows,
    collect_column_by_key,
    make_df,
    get_physical_plan,
    settings,
)


@pytest.fixture(scope="module")
def skewed() -> list[dict]:
    """Return skewed records with a hot key, a null key and one value shared by half the rows."""
    rng = random.Random(0)
    keys = rng.choices(["hot", "a", "b", None], [9, 1, 1, 1], k=1500)
    records = [
        {"key": k, "value": rng.choice([5, n % 40]), "id": n}
        for n, k in enumerate(keys)
    ]
    return sorted(records, key=lambda row: (row["value"], row["id"]))


@pytest.fixture
def table(spark, skewed):
    return make_df(spark, "key string, value int, id bigint", skewed).repartition(5)


def compute_expected_row_numbers(skewed: list[dict]) -> list[dict]:
    groups = group_records(skewed, "key").values()
    return [row | {"n": n} for group in groups for n, row in enumerate(group, 1)]


def test_first_and_last_per_key(table, skewed):
    groups = group_records(skewed, "key").values()
    assert_same_rows(
        first_per_key(table, ["key"], ["value", "id"]), [g[0] for g in groups]
    )
    last_df = last_per_key(table, ["key"], ["value", "id"], n=count("*"))
    assert_same_rows(last_df, [g[-1] | {"n": len(g)} for g in groups])


@pytest.mark.parametrize("k", [3, 200])
def test_top_k(table, skewed, k):
    expected = [row for row in compute_expected_row_numbers(skewed) if row["n"] <= k]
    assert_same_rows(top_k(table, ["key"], ["value", "id"], k, "n"), expected)


def test_small_top_k_applies_partial_limit_before_shuffle(table):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_k(table, ["key"], ["id"], 3)
    )


def test_rows_are_numbered_across_range_partitions(spark, table, skewed):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            number_rows(table, ["key"], ["value", "id"], "n"),
            compute_expected_row_numbers(skewed),
        )


def test_key_total(table, skewed):
    group_sizes = {
        key: len(group) for key, group in group_records(skewed, "key").items()
    }
    totals = collect_column_by_key(
        with_key_total(table, ["key"], lit(1), "id"), "id", "key_total"
    )
    assert totals == {row["id"]: group_sizes[row["key"]] for row in skewed}


def test_assign_unique_ids_adds_suffix_on_collision():
    assert assign_unique_ids(["a", "a", "a_1"]) == ["a", "a_1", "a_1_1"]
    assert assign_unique_ids(["a_1", "a", "a"]) == ["a_1", "a", "a_2"]


@pytest.mark.parametrize(
    "assign",
    [
        export_ids.assign_in_small_groups,
        lambda *args: export_ids.assign(*args, rows_per_chunk=7),
    ],
    ids=["small groups", "any size"],
)
def test_export_ids_match_sequential_reference(spark, assign):
    rng = random.Random(0)
    suffixes = [
        "_1",
        "_1",
        "_1",
        "_2",
        "_2",
        "_3",
        "_5",
        "_10",
        "_0",
        "_01",
        "_",
        "1",
        "_1\n",
    ]
    records = []
    for group in range(400):
        stems = rng.sample(
            ["a", "7", "_", "b\n", "é", "a_" + "9" * 20], rng.randint(1, 2)
        )
        suffix_counts = rng.choices([0, 0, 1, 2, 3], k=rng.choice([1, 4, 12, 60]))
        requested_ids = [
            rng.choice(stems) + "".join(rng.choices(suffixes, k=n))
            for n in suffix_counts
        ]
        records += [
            {
                "name": str(group),
                "place": position,
                "wanted_id": requested_id,
                "export_id": assigned_id,
            }
            for position, (requested_id, assigned_id) in enumerate(
                zip(requested_ids, assign_unique_ids(requested_ids)), 1
            )
        ]
    requests_df = make_df(spark, "name string, place bigint, wanted_id string", records)
    assert_same_rows(assign(requests_df, "name", "place"), records)


def test_ids_unaffected_by_duplicates_are_assigned_in_parallel(spark, monkeypatch):
    requested_ids = ["doc", "doc", *[f"doc_{n}" for n in range(1, 2000)]]
    records = [
        {
            "name": "c",
            "place": position,
            "wanted_id": requested_id,
            "export_id": assigned_id,
        }
        for position, (requested_id, assigned_id) in enumerate(
            zip(requested_ids, assign_unique_ids(requested_ids)), 1
        )
    ]
    sequential_inputs = []
    original_fn = export_ids._too_late
    monkeypatch.setattr(
        export_ids,
        "_too_late",
        lambda df, key: sequential_inputs.append(df) or original_fn(df, key),
    )
    requests_df = make_df(spark, "name string, place bigint, wanted_id string", records)
    assert_same_rows(
        export_ids.assign(requests_df, "name", "place", rows_per_chunk=100), records
    )
    assert sequential_inputs[0].count() <= 2
