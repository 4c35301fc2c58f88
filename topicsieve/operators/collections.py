"""Validation, merging and reporting for vector collection entries and their catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from topicsieve.functions.metadata import headings, restore_record, preferred_export_id
from topicsieve.functions.qa import answer, retrieval_text, year_number
from topicsieve.functions.text import is_embeddable, words_digest
from topicsieve.functions.vectors import is_usable
from topicsieve.operators import export_ids
from topicsieve.operators.grouping import first_per_key, semi_join, number_rows
from topicsieve.operators.partitioning import spread
from topicsieve.operators.qa_records import last_versions
from topicsieve.schemas import ADD_ORDER, DOCUMENT_KEY, ENTRY_ORDER, MODEL_KEY
from topicsieve.sources.scratch import materialize


def get_compatible_entries(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join entries to their collection's model tag, keeping valid vectors of the tagged length."""
    tags = catalog.select("collection_name", *MODEL_KEY).dropna()
    is_compatible = is_usable("embedding") & (size("embedding") == col("vector_length"))
    return entries.join(tags, "collection_name").filter(is_compatible)


def build_inventory(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each collection's model tag, size, and counts of searchable and invalid entries."""
    entry_counts = entries.groupBy(
        "collection_name",
        coalesce(array_size("embedding"), lit(0)).alias("length"),
        is_usable("embedding").alias("usable"),
    ).agg(count("*").alias("n"), F.max("added_at").alias("added_at"))
    status = (
        when(col("length") == 0, "no_vector")
        .when(~col("usable"), "not_finite")
        .when(col("length") != col("vector_length"), "wrong_length")
        .otherwise("searchable")
    )
    statuses = ("no_vector", "not_finite", "wrong_length", "searchable")
    return (
        entry_counts.join(
            catalog.withColumn("in_catalog", lit(True)), "collection_name", "full"
        )
        .fillna({"in_catalog": False, "n": 0})
        .groupBy("collection_name", "in_catalog", *MODEL_KEY)
        .agg(
            F.sum("n").alias("n_entries"),
            *[
                F.sum(when(status == s, col("n")).otherwise(0)).alias(f"n_{s}")
                for s in statuses
            ],
            F.max("added_at").alias("last_added_at"),
        )
    )


def _resolve_model_tags(adds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve each collection's model and vector length from the catalog or first compatible add."""
    valid_adds = adds.dropna(subset=["doc_id", "model_name"]).filter(
        is_usable("embedding")
    )
    candidate_tags = valid_adds.select(
        "collection_name",
        col("model_name").alias("model"),
        size("embedding").alias("length"),
        *ADD_ORDER,
    )
    compatible_tags = (
        first_per_key(candidate_tags, ["collection_name", "model"], ADD_ORDER)
        .join(catalog, "collection_name", "left")
        .withColumn("model_name", coalesce("model_name", "model"))
        .withColumn("vector_length", coalesce("vector_length", "length"))
        .filter(col("model_name") == col("model"))
    )
    tags = first_per_key(compatible_tags, ["collection_name"], ADD_ORDER)
    return tags.select("collection_name", *MODEL_KEY)


def with_validation_error(adds: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``fault``: 'no_id', 'bad_vector', 'wrong_model' or 'wrong_length'; null if valid."""
    expected_tags = tags.select("collection_name", *MODEL_KEY).toDF(
        "collection_name", "model", "length"
    )

    def is_mismatch(actual: Column, expected_col: str) -> Column:
        return ~coalesce(actual == col(expected_col), lit(False))

    error = (
        when(col("doc_id").isNull(), "no_id")
        .when(~is_usable("embedding"), "bad_vector")
        .when(is_mismatch(col("model_name"), "model"), "wrong_model")
        .when(is_mismatch(size("embedding"), "length"), "wrong_length")
    )
    return adds.join(expected_tags, "collection_name", "left").select(
        *adds.columns, error.alias("fault")
    )


def classify_adds(adds: DataFrame, entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per add request with its ``outcome``.

    The outcome is the validation error, if any. Otherwise it is 'exists' (the stored entry is
    kept), 'duplicate' (an earlier add is kept) or 'added'.
    """
    validated = with_validation_error(
        adds, materialize(_resolve_model_tags(adds, catalog), "tags")
    )
    valid_adds = validated.filter(col("fault").isNull()).select(
        *DOCUMENT_KEY, *ADD_ORDER
    )
    existing_keys = (
        semi_join(entries, adds, DOCUMENT_KEY).select(*DOCUMENT_KEY).distinct()
    )
    first_adds = (
        first_per_key(valid_adds, DOCUMENT_KEY, ADD_ORDER)
        .join(existing_keys.withColumn("is_stored", lit(True)), DOCUMENT_KEY, "left")
        .select(*DOCUMENT_KEY, "is_stored", col("add_id").alias("first_add_id"))
    )
    outcome = (
        when(col("is_stored"), "exists")
        .when(col("add_id") == col("first_add_id"), "added")
        .otherwise("duplicate")
    )
    return (
        validated.join(materialize(first_adds, "first-adds"), DOCUMENT_KEY, "left")
        .select(*adds.columns, coalesce("fault", outcome).alias("outcome"))
        .dropDuplicates(["add_id"])
    )


def merge_by_model(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Merge collections that share a model and vector length, keeping the first entry per id."""
    compatible_entries = get_compatible_entries(entries, catalog).select(
        *MODEL_KEY,
        "doc_id",
        *ENTRY_ORDER,
        col("collection_name").alias("source_collection"),
        "doc_text",
        "embedding",
        "meta",
        unhex(sha2("doc_text", 256)).alias("text_digest"),
    )
    merged = first_per_key(
        compatible_entries,
        [*MODEL_KEY, "doc_id"],
        ENTRY_ORDER,
        all_collections=sort_array(collect_set("source_collection")),
        texts_differ=coalesce(F.min("text_digest") != F.max("text_digest"), lit(False)),
    )
    return merged.drop("text_digest")


def reconcile_entries(records: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each document's ``state``: 'same', 'outdated', 'missing', 'too_short' or 'no_source'."""
    latest_records = last_versions(
        spread(records).withColumn("text", retrieval_text()),
        is_embeddable("text").alias("embeddable"),
        words_digest("text").alias("sent_words"),
    )
    stored = entries.select(
        *DOCUMENT_KEY, *ENTRY_ORDER, words_digest("doc_text").alias("words")
    )
    state = (
        when(col("record_id").isNull(), "no_source")
        .when(col("entry_id").isNull() & ~col("embeddable"), "too_short")
        .when(col("entry_id").isNull(), "missing")
        .when(col("words") == col("sent_words"), "same")
        .otherwise("outdated")
    )
    joined = latest_records.join(
        first_per_key(stored, DOCUMENT_KEY, ENTRY_ORDER), DOCUMENT_KEY, "full"
    )
    return joined.select(*DOCUMENT_KEY, "record_id", "entry_id", state.alias("state"))


def build_export_records(entries: DataFrame) -> DataFrame:
    """Convert each entry to a QA record with its position and a unique key in its collection."""
    id_fields = struct(col("meta.id"), col("meta.doc_id")).alias("meta")
    numbered = number_rows(
        entries.select("collection_name", *ENTRY_ORDER, id_fields),
        ["collection_name"],
        ENTRY_ORDER,
        "export_position",
    )
    base_cols = ["entry_id", "collection_name", "export_position"]
    preferred_ids = numbered.select(
        *base_cols, preferred_export_id(col("export_position")).alias("wanted_id")
    )
    assigned_ids = export_ids.assign(
        preferred_ids, "collection_name", "export_position"
    )
    records = assigned_ids.join(entries.select("entry_id", "meta"), "entry_id")
    return records.select(*base_cols, "export_id", *restore_record())


def profile_headings(entries: DataFrame) -> DataFrame:
    """Return entry, document, collection and answer counts and the year range per subject heading."""
    meta_fields = struct("meta.meshes", "meta.final_decision", "meta.year").alias(
        "meta"
    )
    parsed = spread(entries.select(*DOCUMENT_KEY, meta_fields)).withColumns(
        {
            "answer": answer(col("meta.final_decision")),
            "year": year_number(col("meta.year")),
        }
    )
    return (
        parsed.withColumn("heading", explode(headings()))
        .groupBy("heading")
        .agg(
            count("*").alias("n_entries"),
            count_distinct("doc_id").alias("n_documents"),
            count_distinct("collection_name").alias("n_collections"),
            count("answer").alias("n_answered"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
