"""Brute-force reference implementations of the library's logic, independent of its code."""

import hashlib
import json
import math
from collections import defaultdict

import numpy as np
import regex

from .helpers import read_parquet_rows


def hash_embedding(text: str) -> list[float]:
    counts = np.zeros(64)
    for token in regex.findall(r"[\p{L}\p{N}]+", text.lower()):
        token_hash = int(hashlib.md5(token.encode()).hexdigest()[:8], 16)
        counts[token_hash % 64] += -1 if token_hash // 64 % 2 else 1
    norm = math.sqrt(counts @ counts) or 1
    return (counts / norm).astype(np.float32).tolist()


def usable(vector) -> bool:
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def distance(left, right) -> float:
    return float(((np.array(left, float) - np.array(right, float)) ** 2).sum())


def group_records(records, *key_columns: str) -> dict:
    groups = defaultdict(list)
    for record in records:
        key = tuple(record[column] for column in key_columns)
        groups[key if len(key_columns) > 1 else key[0]].append(record)
    return groups


class BruteForceIndex:
    """Exact nearest-neighbor index over each row's ``embedding``, with ties broken by key."""

    def __init__(self, records, *key: str):
        self.records = defaultdict(list)
        for record in sorted(
            records, key=lambda record: [record[column] for column in key]
        ):
            if usable(record["embedding"]):
                self.records[len(record["embedding"])].append(record)
        self.matrices = {
            dimension: np.array([record["embedding"] for record in group], float)
            for dimension, group in self.records.items()
        }

    def ranked(self, vector, limit=None, decimals=None) -> list[tuple[float, dict]]:
        if not usable(vector) or len(vector) not in self.matrices:
            return []
        distances = ((self.matrices[len(vector)] - np.array(vector, float)) ** 2).sum(
            axis=1
        )
        if decimals is not None:
            distances = distances.round(decimals)
        order = np.argsort(distances, kind="stable")[:limit]
        return [(float(distances[i]), self.records[len(vector)][i]) for i in order]


class RawJsonNumber(bytes):
    """A JSON number literal with its original formatting preserved."""


def parse_strict_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    def parse_raw_number(literal: str) -> RawJsonNumber:
        return RawJsonNumber(literal.encode())

    return json.loads(
        text,
        parse_constant=reject_constant,
        parse_int=parse_raw_number,
        parse_float=parse_raw_number,
    )


def compact_json(value) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(compact_json, value))}]"
    if isinstance(value, dict):
        return "{%s}" % ",".join(
            f"{compact_json(k)}:{compact_json(v)}" for k, v in value.items()
        )
    return (
        value.decode()
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def item_to_text(item):
    return item if item is None or isinstance(item, str) else compact_json(item)


def restore_list(text: str | None, separator: str | None = None) -> list:
    if text is None:
        return []
    try:
        parsed = parse_strict_json(text)
    except ValueError:
        parsed = None
    if isinstance(parsed, list):
        return [
            item.strip() if isinstance(item, str) else item_to_text(item)
            for item in parsed
        ]
    if separator and separator in text:
        return [part.strip() for part in text.split(separator) if part.strip()]
    return [text.strip()]


def restore_record(meta: dict | None) -> dict:
    meta = meta or {}
    text_fields = [
        "question",
        "long_answer",
        "reasoning_required_pred",
        "reasoning_free_pred",
    ]
    return {
        field: meta.get(field) or "" for field in [*text_fields, "final_decision"]
    } | {
        "pub_year": meta.get("year") or "",
        "contexts": restore_list(meta.get("contexts"), "\n"),
        "context_labels": restore_list(meta.get("labels")),
        "meshes": restore_list(meta.get("meshes"), ","),
    }


def headings(entry: dict) -> set[str]:
    return {mesh.lower() for mesh in restore_record(entry["meta"])["meshes"] if mesh}


def held_out(doc_id: str) -> bool:
    return hashlib.md5(doc_id.encode()).hexdigest()[0] in "0123"


def wanted_id(entry: dict, position: int) -> str:
    meta = entry["meta"] or {}
    return meta.get("id") or meta.get("doc_id") or str(position)


def assign_unique_ids(base_ids: list[str]) -> list[str]:
    assigned_ids = {}
    for base_id in base_ids:
        candidates = (
            f"{base_id}_{suffix}" if suffix else base_id
            for suffix in range(len(base_ids) + 1)
        )
        assigned_ids[
            next(candidate for candidate in candidates if candidate not in assigned_ids)
        ] = None
    return list(assigned_ids)


def file_label(text: str | None) -> str:
    words = (text or "").split()
    return (
        "".join(c for c in words[0] if c not in '\\/*?:"<>|')[:100]
        if words
        else "default_query"
    )


def load_vectors_by_model(sf_dir: str) -> dict[tuple, tuple[list[int], np.ndarray]]:
    """Return ids and vectors by (model, dimension) for entries that match their catalog tag."""
    tags = {
        row["collection_name"]: (row["model_name"], row["vector_length"])
        for row in read_parquet_rows(sf_dir, "collection_catalog")
    }
    groups = defaultdict(dict)
    for entry in read_parquet_rows(sf_dir, "collection_entries"):
        model, dimension = tags.get(entry["collection_name"], (None, None))
        if (
            model is not None
            and usable(entry["embedding"])
            and len(entry["embedding"]) == dimension
        ):
            groups[model, dimension][entry["entry_id"]] = entry["embedding"]
    return {
        tag: (list(vectors), np.array(list(vectors.values())))
        for tag, vectors in groups.items()
    }
