"""Pieces shared by the ``*_sql`` modules.

Those modules state query results a second time, as plain DuckDB SQL over the same tables. The SQL
compares everything with everything and is meant for small data: the tests check the jobs
against it.
"""

WHITESPACE_CHARS = (
    r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
QA_SELECT_LIST = (
    "question, contexts, long_answer, context_labels, meshes, pub_year, "
    "reasoning_required_pred, reasoning_free_pred, final_decision"
)


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def words(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+')"


def embeddable(text: str) -> str:
    return f"coalesce(length({strip(text)}) >= 5, false)"


def lines(items: str) -> str:
    """The non-null items of a list, one per line."""
    return f"coalesce(list_aggregate({items}, 'string_agg', chr(10)), '')"


def answer(text: str) -> str:
    return f"if(lower({strip(text)}) IN ('yes', 'no', 'maybe'), lower({strip(text)}), NULL)"


def year(text: str) -> str:
    return f"if(regexp_full_match({text}, '[0-9]{{4}}'), try_cast({text} AS INT), NULL)"


def usable(vector: str) -> str:
    finite = f"list_filter({vector}, lambda number: isfinite(number))"
    return f"coalesce(len({vector}) > 0 AND len({finite}) = len({vector}), false)"


def squared_distance(left: str, right: str) -> str:
    square = "lambda pair: pow(pair[1]::DOUBLE - pair[2]::DOUBLE, 2)"
    return f"list_sum(list_transform(list_zip({left}, {right}), {square}))"


def hashed_vector(text: str) -> str:
    """The stand-in model's vector."""
    slots = rf"""list_transform(regexp_extract_all(lower({text}), '[\pL\pN]+'),
        lambda token: ('0x' || left(md5(token), 8))::BIGINT % 128)"""
    counts = f"""list_transform([{slots}], lambda slots: list_transform(range(64), lambda place:
        len(list_filter(slots, lambda slot: slot = place))::DOUBLE
        - len(list_filter(slots, lambda slot: slot = place + 64))))"""
    return f"""list_transform({counts}, lambda counts: list_transform(counts, lambda n:
        (n / greatest(sqrt(list_dot_product(counts, counts)), 1))::FLOAT))[1]"""


def decode_list(text: str, separator: str = "NULL") -> str:
    stripped = f"lambda item: {strip('item')}"
    return f"""CASE
        WHEN {text} IS NULL THEN []
        WHEN json_type(try_cast({text} AS JSON)) = 'ARRAY'
            THEN list_transform(json_extract_string(try_cast({text} AS JSON), '$[*]'), {stripped})
        WHEN contains({text}, {separator}::VARCHAR) THEN list_filter(
            list_transform(string_split({text}, {separator}), {stripped}), lambda item: item <> '')
        ELSE [{strip(text)}] END"""


PASSAGE = lines("list_concat(contexts, [coalesce(long_answer, '')])")
RETRIEVAL_TEXT = strip(f"coalesce(question, '') || chr(10) || {PASSAGE}")
UNSTRIPPED_TEXT = (
    f"concat(question, chr(10), {lines('contexts')}, chr(10), long_answer)"
)

DECODED_MESHES = decode_list("meta.meshes", "','")
DECODED_RECORD = f"""
    coalesce(meta.question, '') AS question,
    {decode_list("meta.contexts", "chr(10)")} AS contexts,
    coalesce(meta.long_answer, '') AS long_answer,
    {decode_list("meta.labels")} AS context_labels,
    {DECODED_MESHES} AS meshes,
    coalesce(meta.year, '') AS pub_year,
    coalesce(meta.reasoning_required_pred, '') AS reasoning_required_pred,
    coalesce(meta.reasoning_free_pred, '') AS reasoning_free_pred,
    coalesce(meta.final_decision, '') AS final_decision"""

ENTRY_HEADINGS_CTE = f"""entry_headings AS (
    SELECT DISTINCT entry_id, lower(mesh) AS heading
    FROM (SELECT entry_id, unnest({DECODED_MESHES}) AS mesh FROM collection_entries)
    WHERE mesh <> '')"""

DELIVERIES_CTE = f"""deliveries AS (SELECT DISTINCT *, {RETRIEVAL_TEXT} AS rag_text FROM qa_records),
last_versions AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (
        PARTITION BY collection_name, doc_id ORDER BY sent_at DESC, record_id DESC) = 1)"""

CLASSIFIED_REPLIES_CTE = f"""parsed_replies AS (
    SELECT DISTINCT *, try_cast(reply_body AS JSON) -> '$.embedding' AS listed
    FROM embedding_replies),
judged_replies AS (
    SELECT *, try_cast(try_cast(listed AS DOUBLE[]) AS FLOAT[]) AS embedding,
        coalesce(http_status = 200 AND latency_ms <= 30000 AND {usable("embedding")}
            AND regexp_full_match(listed, '\\[[-+0-9.eE,]+\\]'), false) AS good
    FROM parsed_replies),
reply_vectors AS (
    SELECT record_id, attempt, embedding FROM judged_replies
    WHERE good AND attempt BETWEEN 1 AND 3
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY attempt, reply_id) = 1)"""


def _text_field(name: str) -> str:
    scalar = f"json_type(record, '$.{name}') NOT IN ('ARRAY', 'OBJECT')"
    return f"coalesce(if({scalar}, record ->> '$.{name}', NULL), '')"


def _list_field(name: str) -> str:
    return f"if(json_type(record, '$.{name}') = 'ARRAY', record ->> '$.{name}[*]', [])"


FILE_RECORDS_CTE = f"""file_members AS (
    SELECT file_id, collection_name, uploaded_at, member.key AS doc_id, member.value AS record,
        member.type AS value_type, count(*) OVER (PARTITION BY file_id, member.key) AS n_written
    FROM qa_files, json_each(try_cast(json_text AS JSON)) AS member
    WHERE json_type(try_cast(json_text AS JSON)) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY file_id, member.key ORDER BY member.id DESC) = 1),
file_records AS (
    SELECT file_id, collection_name, uploaded_at, doc_id,
        {_text_field("QUESTION")} AS question,
        {_list_field("CONTEXTS")} AS contexts,
        {_text_field("LONG_ANSWER")} AS long_answer,
        {_list_field("LABELS")} AS context_labels,
        {_list_field("MESHES")} AS meshes,
        {_text_field("YEAR")} AS pub_year,
        {_text_field("reasoning_required_pred")} AS reasoning_required_pred,
        {_text_field("reasoning_free_pred")} AS reasoning_free_pred,
        {_text_field("final_decision")} AS final_decision
    FROM file_members WHERE value_type = 'OBJECT')"""

INGESTED_CTE = f"""{FILE_RECORDS_CTE},
ingested AS (
    SELECT file_id, collection_name, doc_id, {QA_SELECT_LIST}, rag_text,
        if(long_enough, {hashed_vector("rag_text")}, []) AS embedding,
        CASE WHEN NOT long_enough THEN 'too_short'
            WHEN row_number() OVER (PARTITION BY collection_name, doc_id, long_enough
                ORDER BY uploaded_at, file_id) = 1 THEN 'added'
            ELSE 'duplicate' END AS outcome
    FROM (SELECT *, {UNSTRIPPED_TEXT} AS rag_text, {embeddable(UNSTRIPPED_TEXT)} AS long_enough
        FROM file_records))"""

CLASSIFIED_ADDS_CTE = f"""adds AS (
    SELECT DISTINCT *, doc_id IS NOT NULL AND {usable("embedding")} AS sound FROM entry_adds),
adds_with_model AS (
    SELECT adds.*, vector_length, coalesce(tag.model_name,
        arg_min(adds.model_name, (sent_at, add_id))
            FILTER (sound AND adds.model_name IS NOT NULL)
            OVER (PARTITION BY collection_name)) AS model
    FROM adds LEFT JOIN collection_catalog tag USING (collection_name)),
adds_with_fault AS (
    SELECT *, CASE WHEN doc_id IS NULL THEN 'no_id'
        WHEN NOT sound THEN 'bad_vector'
        WHEN model_name IS NULL OR model_name <> model THEN 'wrong_model'
        WHEN len(embedding) <> coalesce(vector_length,
            arg_min(len(embedding), (sent_at, add_id)) FILTER (sound AND model_name = model)
                OVER (PARTITION BY collection_name)) THEN 'wrong_length'
        WHEN EXISTS (FROM collection_entries e
            WHERE e.collection_name = a.collection_name AND e.doc_id = a.doc_id) THEN 'exists'
        END AS fault
    FROM adds_with_model a),
judged_adds AS (
    SELECT *, coalesce(fault, if(row_number() OVER (PARTITION BY collection_name, doc_id, fault
        ORDER BY sent_at, add_id) = 1, 'added', 'duplicate')) AS outcome
    FROM adds_with_fault)"""
