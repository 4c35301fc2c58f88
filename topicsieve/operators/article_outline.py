"""Parse journal XML (JATS) into one nested row per file.

Spark's XML functions are unsuitable here: ``from_xml`` loses the order of text and inline markup,
and ``xpath`` fails the task on a malformed file or a missing DTD. Instead, tasks parse each file
once and extract the relevant elements unchanged. All rules for deriving fields from them are Column
expressions in ``functions.article_fields``.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from html.entities import html5
from itertools import chain
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicsieve.functions.text import ASCII_WHITESPACE
from topicsieve.operators.partitioning import spread

FILES_PER_BATCH = 256


def parse_xml(content: str | bytes) -> Element:
    """Parse XML without namespace processing or DTD fetching. Named entities resolve as in HTML5."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    parser.SkippedEntityHandler = lambda name, _: builder.data(
        html5.get(f"{name};", "")
    )
    parser.Parse(content, True)
    return builder.close()


def _find_by_path(element: Element, *tags: str) -> list[Element]:
    matches = [element]
    for tag in tags:
        matches = [child for parent in matches for child in parent.findall(tag)]
    return matches


def _find_in_article_meta(root: Element, *tags: str) -> list[Element]:
    return _find_by_path(root, "front", "article-meta", *tags)


def _full_text(element: Element) -> str:
    return "".join(element.itertext()).strip(ASCII_WHITESPACE)


def _text_fragments(element: Element) -> list[str]:
    fragments = [element.text, *[child.tail for child in element]]
    return [
        stripped
        for fragment in fragments
        if fragment and (stripped := fragment.strip(ASCII_WHITESPACE))
    ]


def _extract_text(element: Element) -> dict:
    return {"runs": _text_fragments(element), "text": _full_text(element)}


def _extract_first_text(elements: list[Element]) -> dict | None:
    return _extract_text(elements[0]) if elements else None


def _extract_ids(root: Element) -> list[dict]:
    ids = _find_in_article_meta(root, "article-id")
    return [
        {"id_type": element.get("pub-id-type"), "value": _extract_text(element)}
        for element in ids
    ]


def _extract_subjects(root: Element) -> list[dict]:
    groups = _find_in_article_meta(root, "article-categories", "subj-group")
    return [
        _extract_text(subject)
        for group in groups[:1]
        for subject in group.findall("subject")
    ]


def _extract_title(root: Element) -> dict | None:
    return _extract_first_text(
        _find_in_article_meta(root, "title-group", "article-title")
    )


def _extract_group_name(collab: Element) -> str:
    """Return a group author's text, excluding its member list."""
    fragments, stack = [], [collab]
    while stack:
        if isinstance(node := stack.pop(), str):
            fragments.append(node)
        elif node.tag != "contrib-group":
            for child in reversed(node):
                stack += [child.tail or "", child]
            stack.append(node.text or "")
    return "".join(fragments).strip(ASCII_WHITESPACE)


def _extract_contributors(root: Element) -> list[dict]:
    return [
        {
            "surname": _extract_first_text(
                _find_by_path(contributor, "name", "surname")
            ),
            "given_names": _extract_first_text(
                _find_by_path(contributor, "name", "given-names")
            ),
            "group_name": next(
                map(_extract_group_name, contributor.findall("collab")), None
            ),
        }
        for contributor in _find_in_article_meta(root, "contrib-group", "contrib")
    ]


def _extract_dates(root: Element) -> list[dict]:
    return [
        {
            part: _extract_first_text(date.findall(part))
            for part in ("year", "month", "day")
        }
        for date in _find_in_article_meta(root, "pub-date")
    ]


def _extract_top_level_paragraphs(root: Element) -> list[dict]:
    """Return the paragraphs that are direct children of the body."""
    return [
        {"runs": _text_fragments(paragraph)}
        for paragraph in _find_by_path(root, "body", "p")
    ]


def _extract_paragraphs(root: Element) -> list[dict]:
    """Return the non-empty, outermost body paragraphs, each with its innermost section."""
    paragraphs = []
    stack = [(body, 0, None) for body in reversed(root.findall("body"))]
    while stack:
        element, depth, title = stack.pop()
        if element.tag == "sec":
            depth, title = depth + 1, next(
                map(_full_text, element.findall("title")), None
            )
        if element.tag != "p":
            stack += [(child, depth, title) for child in reversed(element)]
        elif text := _full_text(element):
            paragraphs.append(
                {"section_depth": depth, "section_title": title, "paragraph_text": text}
            )
    return paragraphs


def _count_element_paths(root: Element) -> list[dict]:
    """Count the file's elements, grouped by their path from the root."""
    path_stats = []
    stack = [(root.tag, [(None, root)])]
    while stack:
        path, parent_child_pairs = stack.pop()
        parents, elements = zip(*parent_child_pairs)
        children_by_path = {}
        for element in elements:
            for child in element:
                children_by_path.setdefault(f"{path}/{child.tag}", []).append(
                    (element, child)
                )
        stack += children_by_path.items()
        path_stats.append(
            {
                "element_path": path,
                "n_elements": len(elements),
                "max_repeats": (
                    max(Counter(parents).values()) if len(parents) > 1 else 1
                ),
                "n_mixed": sum(
                    1
                    for element in elements
                    if len(element) and _text_fragments(element)
                ),
                "attributes": list(
                    {name for element in elements for name in element.keys()}
                ),
            }
        )
    return path_stats


# ``runs`` holds an element's direct text nodes; ``text`` also includes its descendants' text.
_TEXT_SCHEMA = "struct<runs: array<string>, text: string>"

_PART_EXTRACTORS = {
    "ids": (_extract_ids, f"array<struct<id_type: string, value: {_TEXT_SCHEMA}>>"),
    "subjects": (_extract_subjects, f"array<{_TEXT_SCHEMA}>"),
    "article_title": (_extract_title, _TEXT_SCHEMA),
    "contributors": (
        _extract_contributors,
        f"array<struct<surname: {_TEXT_SCHEMA}, given_names: {_TEXT_SCHEMA}, group_name: string>>",
    ),
    "dates": (
        _extract_dates,
        f"array<struct<year: {_TEXT_SCHEMA}, month: {_TEXT_SCHEMA}, day: {_TEXT_SCHEMA}>>",
    ),
    "lead_paragraphs": (
        _extract_top_level_paragraphs,
        "array<struct<runs: array<string>>>",
    ),
    "paragraphs": (
        _extract_paragraphs,
        "array<struct<section_depth: int, section_title: string, paragraph_text: string>>",
    ),
    "elements": (
        _count_element_paths,
        "array<struct<element_path: string, n_elements: bigint, max_repeats: bigint, "
        "n_mixed: bigint, attributes: array<string>>>",
    ),
}


def _iter_outermost_elements(root: Element, tag: str) -> Iterator[Element]:
    stack = [root]
    while stack:
        if (element := stack.pop()).tag == tag:
            yield element
        else:
            stack += reversed(element)


def _parse_outlines(
    content: bytes | None, parts: Sequence[str], row_tag: str | None
) -> list[dict]:
    text = None if content is None else content.decode(errors="replace")
    if not text or not text.strip(ASCII_WHITESPACE):
        return [{"status": "empty", "unreadable_text": text}]
    try:
        # Use the declared encoding only if the file is not valid UTF-8.
        root = parse_xml(text if text.encode() == content else content)
    except (expat.ExpatError, LookupError, ValueError):
        return [{"status": "malformed", "unreadable_text": text}]
    articles = (
        _iter_outermost_elements(root, row_tag)
        if row_tag
        else [root] * (root.tag == "article")
    )
    outlines = [
        {"status": "ok"} | {part: _PART_EXTRACTORS[part][0](article) for part in parts}
        for article in articles
    ]
    return outlines or [{"status": "not_article", "unreadable_text": text}]


def extract_article_outlines(
    files_df: DataFrame, parts: Sequence[str], row_tag: str | None = None
) -> DataFrame:
    """Replace ``xml_text`` with a ``status`` column and the requested article parts.

    ``status`` is 'ok', 'empty', 'malformed' or 'not_article'. A file that is not 'ok' has null
    parts and keeps its text in ``unreadable_text``. Also supports streaming DataFrames.

    Each file is treated as one article unless ``row_tag`` is given, in which case it produces one
    row per outermost element with that tag.
    """
    passthrough_schema = files_df.drop("xml_text").schema
    part_ddls = [f"{part} {_PART_EXTRACTORS[part][1]}" for part in parts]
    outline_schema = StructType.fromDDL(
        ", ".join(["status string, unreadable_text string", *part_ddls])
    )
    arrow_schema = to_arrow_schema(outline_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), FILES_PER_BATCH):
                chunk = batch.slice(start, FILES_PER_BATCH)
                parsed_files = [
                    _parse_outlines(content, parts, row_tag)
                    for content in chunk["xml_text"].to_pylist()
                ]
                file_indices = [
                    i for i, outlines in enumerate(parsed_files) for _ in outlines
                ]
                columns = [
                    chunk[name].take(file_indices) for name in passthrough_schema.names
                ]
                columns += pa.RecordBatch.from_pylist(
                    list(chain(*parsed_files)), arrow_schema
                ).columns
                yield pa.record_batch(
                    columns, names=passthrough_schema.names + outline_schema.names
                )

    binary_df = files_df.withColumn("xml_text", files_df["xml_text"].cast("binary"))
    return spread(binary_df).mapInArrow(
        parse_batches, StructType(passthrough_schema.fields + outline_schema.fields)
    )
