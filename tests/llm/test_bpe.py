import hashlib
import random
import struct

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from topicsieve.llm import bpe, queries

from ..helpers import make_df, read_parquet_rows
from .made_up import EDGE_CASE_DOCUMENTS, documents, collect_sorted_tuples


def make_tiktoken_encoder(tokenizer: bpe.Tokenizer):
    ranks = {token.encode("latin-1"): rank for token, rank in tokenizer.ranks.items()}
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer.load()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return make_tiktoken_encoder(tokenizer)


@settings(deadline=None, max_examples=300)
@given(st.text(" \n\t'sdtheré1=.\u00a0\x1c\x85\u3000日本\U0001f642") | st.text())
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, text):
    ids = tokenizer.encode([text.encode()])
    assert ids.to_pylist() == [expected_ids(text)]
    assert tokenizer.decode(ids).to_pylist() == [text.encode()]


def test_splitting_matches_tiktoken_for_all_assigned_code_points(
    tokenizer, expected_ids
):
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x110000)))
    )
    texts = [f"{char}'s {char}1" for char in assigned_chars]
    actual = tokenizer.encode([text.encode() for text in texts]).to_pylist()
    assert [text for text, ids in zip(texts, actual) if ids != expected_ids(text)] == []


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_for_random_vocabularies(seed):
    rng, tokens = random.Random(seed), [b"a", b"b"]
    while len(tokens) < 24:
        tokens = list(
            dict.fromkeys([*tokens, rng.choice(tokens) + rng.choice(tokens[:6])])
        )
    tokens = [bytes([byte]) for byte in range(256)] + tokens[2:]
    tokenizer = bpe.Tokenizer({token: rank for rank, token in enumerate(tokens)})
    texts = ["".join(rng.choices("aab", k=length)) for length in range(100)]
    actual = tokenizer.encode([text.encode() for text in texts]).to_pylist()
    assert actual == list(map(make_tiktoken_encoder(tokenizer), texts))


def test_encodes_very_long_word_in_linear_time(tokenizer, expected_ids):
    (ids,) = tokenizer.encode([b"a" * 10**6]).to_pylist()
    assert ids == expected_ids("a" * 1000) * 1000


def test_edge_case_rows_round_trip(spark, tokenizer, expected_ids):
    encoded_df = bpe.encode(
        documents(spark, EDGE_CASE_DOCUMENTS, "token_ids", "decoded"), tokenizer
    )
    actual = collect_sorted_tuples(
        bpe.decode(encoded_df, tokenizer), "doc_id", "token_ids", "decoded", "key"
    )
    pairs = [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert actual == [
        (doc_id, expected_ids(text), text.encode(), "own") for doc_id, text in pairs
    ]
    assert bpe.encode(documents(spark, []), tokenizer).isEmpty()


def test_invalid_token_ids_decode_to_null(spark, tokenizer):
    id_lists = [None, [], [64], [64, None], [-1], [50_256]]
    records = [{"n": n, "token_ids": ids} for n, ids in enumerate(id_lists)]
    decoded_df = bpe.decode(
        make_df(spark, "n int, token_ids array<int>", records), tokenizer
    )
    assert [row[1] for row in collect_sorted_tuples(decoded_df, "n", "decoded")] == [
        b"",
        b"",
        b"a",
        None,
        None,
        None,
    ]


def test_round_trip_query_returns_expected_digests(spark, sf_dir, expected_ids):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = expected_ids(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = [
        build_expected_row(d["doc_id"], d["text"] or "")
        for d in read_parquet_rows(sf_dir, "documents")
    ]
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, sf_dir)) == sorted(
        expected
    )
