"""Parse, validate and profile QA files, each a JSON object mapping document ids to records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode_outer,
    from_json,
    inline,
    lit,
    struct,
    transform,
    when,
)

from topicsieve.functions import oversized_json, strict_json
from topicsieve.functions.qa import columns_with_defaults
from topicsieve.functions.text import ASCII_WHITESPACE
from topicsieve.operators.partitioning import spread
from topicsieve.schemas import QA_FILE_FIELDS, QA_LIST_COLUMNS


def _parse_json_files(files: DataFrame) -> DataFrame:
    """Replace ``json_text`` with ``status``, the file's ``members`` and ``unreadable_text``.

    The Python fallback parser is added to the plan only if an initial scan finds a file that may
    exceed Spark's size limits. Members then also have ``fields``, which is null for files that
    Spark parsed itself.
    """
    text = col("json_text")
    is_parsed = col("members").isNotNull()
    members = strict_json.parse_object(text)
    is_valid = strict_json.is_valid(text)
    parsed_df = spread(files).withColumn("members", members)
    parsed_df = parsed_df.withColumn("json_text", when(~is_parsed, text))
    oversized = oversized_json.may_exceed_limits(text)
    if not files.filter(oversized & members.isNull()).isEmpty():
        parsed_df = parsed_df.withColumn(
            "again", oversized_json.read_again(when(oversized, text))
        )
        null_fields = lit(None).cast(oversized_json.FIELDS_TYPE)
        spark_members = transform(
            "members", lambda member: member.withField("fields", null_fields)
        )
        parsed_df = parsed_df.withColumn(
            "members", coalesce(spark_members, "again.members")
        )
        is_valid = coalesce("again.is_valid", is_valid)
    status = (
        when(is_parsed, "ok")
        .when(text.isNull() | ~text.rlike(f"[^{ASCII_WHITESPACE}]"), "empty")
        .when(is_valid, "not_object")
        .otherwise("malformed")
    )
    result_df = parsed_df.withColumns(
        {"status": status, "unreadable_text": when(~is_parsed, text)}
    )
    return result_df.drop("json_text", "again")


def _is_record(member: Column) -> Column:
    return strict_json.json_type(member["value"]) == "object"


def _explode_records(files: DataFrame) -> DataFrame:
    """Explode to one row per ``record``; a file without records yields one null ``record``."""
    parsed_df = _parse_json_files(files)
    records = explode_outer(F.filter("members", _is_record)).alias("record")
    # Rebalance before further processing so that a bulk file's records don't skew one partition.
    return parsed_df.select(*parsed_df.drop("members").columns, records).hint(
        "rebalance"
    )


def parse_qa_files(files: DataFrame, *, embedded: bool = False) -> DataFrame:
    """Return one typed row per record, plus one row with a null ``doc_id`` per non-'ok' file.

    Duplicate keys keep their last value, and non-object values are skipped. Missing, null and
    wrongly typed fields default to '' or []; unknown fields are dropped. Set ``embedded`` for
    files written by an ingest, whose records also contain ``rag_text`` and ``embedding``.
    """
    record, values = col("record"), col("values")

    def parse_field(name: str) -> Column:
        if name == "embedding":
            return from_json(strict_json.plain_text(values[name]), "array<float>")
        parser = (
            strict_json.list_texts
            if name in QA_LIST_COLUMNS
            else strict_json.scalar_text
        )
        return parser(values[name])

    field_map = QA_FILE_FIELDS | {
        name: name for name in ("rag_text", "embedding") if embedded
    }
    return (
        _explode_records(files)
        .filter(record.isNotNull() | (col("status") != "ok"))
        .withColumn("values", strict_json.fields(record["value"], field_map))
        .withColumns(
            {"doc_id": record["name"]} | {name: parse_field(name) for name in field_map}
        )
        .withColumns(columns_with_defaults())
        .drop("record", "values")
    )


def select_records(parsed_df: DataFrame) -> DataFrame:
    """Keep only the record rows from the output of ``parse_qa_files``."""
    return parsed_df.filter(col("doc_id").isNotNull()).drop("status", "unreadable_text")


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's parse status and, for 'ok' files, counts of its keys and value types."""

    def count_members(predicate) -> Column:
        return array_size(F.filter("members", predicate)).cast("long")

    n_keys = array_size("members").cast("long")
    n_records = count_members(_is_record)
    n_nulls = count_members(lambda member: member["value"].isNull())
    return _parse_json_files(files).select(
        "file_id",
        "file_path",
        "status",
        n_keys.alias("n_keys"),
        count_members(lambda member: member["repeated"]).alias("n_repeated_keys"),
        n_records.alias("n_records"),
        n_nulls.alias("n_null_records"),
        (n_keys - n_records - n_nulls).alias("n_other_values"),
        "unreadable_text",
    )


def profile_schema(files: DataFrame) -> DataFrame:
    """Count records and files by field name and JSON type, including missing known fields."""
    known_fields = list(QA_FILE_FIELDS.values())

    def describe_field(name: Column, json_type: Column) -> Column:
        return struct(name.alias("field_name"), json_type.alias("json_type"))

    records_df = _explode_records(files)
    present_fields = transform(
        strict_json.members(col("record.value")),
        lambda field: describe_field(
            field["name"], strict_json.json_type(field["value"])
        ),
    )
    if "fields" in records_df.schema["record"].dataType.names:
        present_fields = coalesce("record.fields", present_fields)
    missing_names = array_except(lit(known_fields), "fields.field_name")
    missing_fields = transform(
        missing_names, lambda name: describe_field(name, lit("absent"))
    )
    return (
        records_df.select("file_id", present_fields.alias("fields"))
        .select("file_id", inline(concat("fields", missing_fields)))
        .groupBy(
            "field_name",
            "json_type",
            col("field_name").isin(known_fields).alias("is_known"),
        )
        .agg(count("*").alias("n_records"), count_distinct("file_id").alias("n_files"))
    )
