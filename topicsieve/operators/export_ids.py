"""Assign unique keys to exported records.

The rule is sequential. In position order within a group, a row gets its preferred id if that is
unused, otherwise that id with the first unused suffix of _1, _2, ... So ``a, a, a_1`` become
``a, a_1, a_1_1``, while ``a_1, a, a`` become ``a_1, a, a_2``.

Both public functions read the preferred id from ``wanted_id`` and add ``export_id``.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
)
from pyspark.sql.types import StringType, StructField, StructType

from topicsieve.operators.grouping import with_running_total
from topicsieve.sources.scratch import materialize

ROWS_PER_CHUNK = 100_000

_SUFFIX_PATTERN = r"_([1-9][0-9]{0,17})\z"


def assign_in_small_groups(rows: DataFrame, group: str, position: str) -> DataFrame:
    """Assign ids sequentially, one task per group. For groups of bounded size, such as top-k."""

    def assign_group_ids(group_rows: pa.Table) -> pa.Table:
        group_rows = group_rows.sort_by(position)
        assigned_ids, last_suffix = {}, Counter()
        for preferred_id in group_rows["wanted_id"].to_pylist():
            candidate_id = preferred_id
            while candidate_id in assigned_ids:
                last_suffix[preferred_id] += 1
                candidate_id = f"{preferred_id}_{last_suffix[preferred_id]}"
            assigned_ids[candidate_id] = None
        return group_rows.append_column(
            "export_id", pa.array(list(assigned_ids), pa.string())
        )

    schema = StructType([*rows.schema, StructField("export_id", StringType())])
    return rows.groupBy(group).applyInArrow(assign_group_ids, schema)


def assign(
    rows: DataFrame, group: str, position: str, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Assign the same ids as the sequential rule for groups of any size, even with skewed ids.

    ``a, a_1, a_2, ...`` are slots 0, 1, 2, ... of the id ``a``. Each row that prefers ``a`` has a
    zero-based occurrence index, ``turn``. Its slot is that index plus the number of slots *skipped*
    so far because another id took them first. Both are running totals, computed in parallel. Only
    contested slots, which a duplicate may reach before the row that prefers that exact id, are
    resolved sequentially.

    Ids can only collide if they share a stem (the id without numeric suffixes), so rows with a
    unique stem bypass collision handling. ``rows`` is read three times.
    """
    stems = rows.select(
        group, position, "wanted_id", _strip_numeric_suffixes("wanted_id")
    )
    shared_stems = stems.groupBy(group, "stem").count().filter(col("count") > 1)
    collision_candidates = stems.join(
        materialize(shared_stems, "shared-stems"), [group, "stem"], "left_semi"
    )
    collision_candidates = materialize(collision_candidates, "rivals")
    occurrences = materialize(
        _count_id_occurrences(collision_candidates, group, position, rows_per_chunk),
        "turns",
    )
    occurrence_idx = col("turn")
    suffix_candidates = occurrences.filter(col("slot").isNull()).select(
        group, "id", position, (col("seen") - 1).alias("turn"), lit(0).alias("skips")
    )
    suffix_candidates = suffix_candidates.filter(
        (occurrence_idx > 0) | col("id").rlike(_SUFFIX_PATTERN)
    )
    skips = _find_skipped_suffixes(occurrences, group, rows_per_chunk).groupBy(
        group, "id", "turn"
    )
    skips = materialize(skips.agg(count("*").alias("skips")), "skips")
    # A skip has a null position, so it sorts before the row with the same occurrence index.
    slots = with_running_total(
        suffix_candidates.unionByName(skips, allowMissingColumns=True),
        [group, "id"],
        floor(occurrence_idx / rows_per_chunk),
        ["turn", position],
        col("skips"),
    ).withColumn("slot", occurrence_idx + col("running_total"))
    suffixed = slots.filter(col(position).isNotNull() & (col("slot") > 0)).select(
        group, position, concat_ws("_", "id", "slot").alias("export_id")
    )
    joined = rows.join(materialize(suffixed, "suffixed"), [group, position], "left")
    return joined.withColumn("export_id", coalesce("export_id", "wanted_id"))


def _strip_numeric_suffixes(id_col: str) -> Column:
    """Return the id's ``stem``: the id with all trailing numeric suffixes removed."""
    return regexp_replace(id_col, r"(?:_[0-9]++)++\z", "").alias("stem")


def _count_id_occurrences(
    rows: DataFrame, group: str, position: str, rows_per_chunk: int
) -> DataFrame:
    """Key each row by its preferred ``id``, and add a claim row for each suffixed id.

    For example, ``a_2`` also claims ``slot`` 2 of ``a``. ``seen`` is the running count of rows that
    prefer ``id`` up to that position, and ``n_turns`` is their total count.
    """
    preferred_id = col("wanted_id")
    claims = rows.filter(preferred_id.rlike(_SUFFIX_PATTERN)).select(
        group,
        position,
        regexp_replace(preferred_id, _SUFFIX_PATTERN, "").alias("id"),
        regexp_extract(preferred_id, _SUFFIX_PATTERN, 1).try_cast("long").alias("slot"),
    )
    id_rows = rows.select(group, position, preferred_id.alias("id"))
    occurrences = with_running_total(
        id_rows.unionByName(claims, allowMissingColumns=True),
        [group, "id"],
        floor(col(position) / rows_per_chunk),
        [position],
        col("slot").isNull().cast("int"),
    )
    occurrences = occurrences.withColumnsRenamed(
        {"running_total": "seen", "key_total": "n_turns"}
    )
    return occurrences.filter(col("n_turns") > 0)


def _number_claims(
    claims: DataFrame, key: list[str], name: str, rows_per_chunk: int
) -> DataFrame:
    """Add column ``name``, a zero-based row number within each ``key``, ordered by slot."""
    chunk = floor(col("slot") / rows_per_chunk)
    numbered = with_running_total(claims, key, chunk, ["slot"], lit(1))
    return numbered.select(*claims.columns, (col("running_total") - 1).alias(name))


def _find_skipped_suffixes(
    occurrences: DataFrame, group: str, rows_per_chunk: int
) -> DataFrame:
    """Return one row per skipped slot: its ``id`` and the ``turn`` from which suffixes shift by one.

    Each claim causes one skip. If it precedes the duplicate that would reach its slot, that slot is
    skipped. Otherwise the claim is late, and the claiming id skips its own slot 0, which is taken.
    """
    # An id that occurs once and is not a slot of another id never needs a suffix.
    may_need_suffix = (col("n_turns") > 1) | col("id").rlike(_SUFFIX_PATTERN)
    slot_key = [group, "id", "slot"]
    claims = occurrences.filter(col("slot").isNotNull() & may_need_suffix).groupBy(
        *slot_key
    )
    claims = materialize(claims.agg(F.min("seen").alias("seen")), "claims")
    late_claims = materialize(
        _too_late(_find_contested_claims(claims, group, rows_per_chunk), group),
        "late-claims",
    )
    displaced_ids = late_claims.select(group, concat_ws("_", "id", "slot"), lit(0))
    skipped = (
        claims.join(late_claims, slot_key, "left_anti")
        .select(*slot_key)
        .union(displaced_ids)
    )
    skipped = _number_claims(skipped, [group, "id"], "earlier", rows_per_chunk)
    return skipped.select(group, "id", (col("slot") - col("earlier")).alias("turn"))


def _find_contested_claims(
    claims: DataFrame, group: str, rows_per_chunk: int
) -> DataFrame:
    """Return the claims that may be late (their slot is already taken), with their ``lag``.

    ``lag`` is how far the duplicates would be past the slot if no lower claim were late. Each late
    claim reduces that distance by one, so only the first ``lag + 1`` claims per lag can be late.
    """
    ranked = _number_claims(claims, [group, "id"], "lower", rows_per_chunk)
    lagging = ranked.withColumn("lag", expr("seen + lower - slot")).filter("lag >= 0")
    lagging = _number_claims(lagging, [group, "id", "lag"], "alike", rows_per_chunk)
    return lagging.filter("alike <= lag").select(
        group, "id", "slot", "lag", _strip_numeric_suffixes("id")
    )


def _too_late(contested: DataFrame, group: str) -> DataFrame:
    def filter_late_claims(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_stem_key = current_id = None
        for batch in batches:
            is_late = []
            for group_value, base_id, slot, lag, stem in zip(
                *batch.to_pydict().values()
            ):
                if current_stem_key != (group_value, stem):
                    current_stem_key = (group_value, stem)
                    current_id = None
                    displaced_ids = set()
                if current_id != base_id:
                    current_id = base_id
                    lag_threshold = -int(base_id in displaced_ids)
                is_late.append(lag > lag_threshold)
                if is_late[-1]:
                    lag_threshold += 1
                    displaced_ids.add(f"{base_id}_{slot}")
            yield batch.filter(pa.array(is_late))

    # An id sorts before its suffixed variants, so it is resolved before they are.
    sorted_claims = contested.repartition(group, "stem").sortWithinPartitions(
        group, "stem", "id", "slot"
    )
    return sorted_claims.mapInArrow(filter_late_claims, sorted_claims.schema)
