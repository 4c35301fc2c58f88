"""DOM-based reference implementation of article parsing, independent of the library's code."""

import re
from datetime import date
from xml.dom import minidom
from xml.parsers.expat import ExpatError

XML_WHITESPACE = " \t\r\n"


def parse_article_root(xml_text):
    if not (xml_text or "").strip(XML_WHITESPACE):
        return "empty", None
    try:
        root = minidom.parseString(xml_text).documentElement
    except ExpatError:
        return "malformed", None
    return ("ok", root) if root.tagName == "article" else ("not_article", None)


def is_element(node) -> bool:
    return node.nodeType == node.ELEMENT_NODE


def is_text_node(node) -> bool:
    return node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)


def select(node, path: str) -> list:
    tag, _, subpath = path.partition("/")
    matches = [
        child for child in node.childNodes if is_element(child) and child.tagName == tag
    ]
    return (
        [element for match in matches for element in select(match, subpath)]
        if subpath
        else matches
    )


def meta(root, path: str) -> list:
    return select(root, f"front/article-meta/{path}")


def runs(node) -> list[str]:
    delimited = "".join(
        c.data if is_text_node(c) else "\0" * is_element(c) for c in node.childNodes
    )
    return [
        run.strip(XML_WHITESPACE)
        for run in delimited.split("\0")
        if run.strip(XML_WHITESPACE)
    ]


def own_text(node) -> str:
    return " ".join(runs(node))


def get_raw_text(node, without=None) -> str:
    if is_text_node(node):
        return node.data
    return "".join(
        get_raw_text(c, without) for c in node.childNodes if c.nodeName != without
    )


def text(node) -> str:
    return get_raw_text(node).strip(XML_WHITESPACE)


def find_ancestors(node, tag: str) -> list:
    parent = node.parentNode
    return (
        [parent] * (parent.nodeName == tag) + find_ancestors(parent, tag)
        if parent
        else []
    )


def parse_valid_date(node, get_text):
    parts = [
        get_text(element)
        for tag in ("year", "month", "day")
        for element in select(node, tag)[:1]
    ]
    if len(parts) < 3 or not all(re.fullmatch("[0-9]+", part) for part in parts):
        return None
    try:
        return date(*map(int, parts))
    except (ValueError, OverflowError):
        return None


def extract_name_parts(contrib, get_text) -> list[str]:
    name_nodes = (
        select(contrib, "name/surname")[:1] + select(contrib, "name/given-names")[:1]
    )
    return [get_text(node) for node in name_nodes]


def extract_category_fields(root, get_text) -> dict:
    groups = meta(root, "article-categories/subj-group")
    subjects = (
        [get_text(subject) for subject in select(groups[0], "subject")]
        if groups
        else []
    )
    slug = re.sub(
        r"[ \t\r\n/]+", "_", re.sub(r"[\[\]]", "", ", ".join(subjects))
    ).lower()
    return {"category": subjects or None, "category_partition": slug or "unknown"}


def first(values):
    return next((value for value in values if value is not None), None)


def extract_article_id(root, id_type: str):
    id_nodes = meta(root, "article-id")
    return first(
        text(node) for node in id_nodes if node.getAttribute("pub-id-type") == id_type
    )


def legacy(root) -> dict:
    contribs = meta(root, "contrib-group/contrib")
    lead_paragraphs = select(root, "body/p")
    return extract_category_fields(root, own_text) | {
        "pmc_id": first(map(own_text, meta(root, "article-id")[1:])),
        "title": first(map(runs, meta(root, "title-group/article-title"))),
        "authors": [
            ", ".join(extract_name_parts(contrib, own_text)) for contrib in contribs
        ]
        or None,
        "publication_date": first(
            parse_valid_date(node, own_text) for node in meta(root, "pub-date")[:1]
        ),
        "body_text": (
            "\n\n".join(map(own_text, lead_paragraphs)) if lead_paragraphs else None
        ),
    }


def paragraphs(root) -> list[dict]:
    all_paragraphs = [
        p for body in select(root, "body") for p in body.getElementsByTagName("p")
    ]
    outer_paragraphs = [
        p for p in all_paragraphs if text(p) and not find_ancestors(p, "p")
    ]
    return [
        {
            "paragraph_no": paragraph_no,
            "section_depth": len(find_ancestors(p, "sec")),
            "section_title": first(
                text(title)
                for sec in find_ancestors(p, "sec")[:1]
                for title in select(sec, "title")
            ),
            "paragraph_text": text(p),
        }
        for paragraph_no, p in enumerate(outer_paragraphs, 1)
    ]


def corrected(root) -> dict:
    authors = []
    for contrib in meta(root, "contrib-group/contrib"):
        if name_parts := extract_name_parts(contrib, text):
            authors.append(", ".join(name_parts))
        elif collabs := select(contrib, "collab"):
            authors.append(
                get_raw_text(collabs[0], without="contrib-group").strip(XML_WHITESPACE)
            )
    return extract_category_fields(root, text) | {
        "pmc_id": extract_article_id(root, "pmc"),
        "title": first(map(text, meta(root, "title-group/article-title"))),
        "authors": authors or None,
        "publication_date": first(
            parse_valid_date(node, text) for node in meta(root, "pub-date")
        ),
        "body_text": "\n\n".join(p["paragraph_text"] for p in paragraphs(root)) or None,
    }
