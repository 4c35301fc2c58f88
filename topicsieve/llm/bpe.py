"""Byte-level BPE encoding and decoding using a token ranks file.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes. The encoder therefore does not need to run merges over the text. It takes the
longest token at each position, found with an Aho-Corasick automaton, and backtracks while that
token is incompatible with the previous one. Each position is abandoned at most once, so encoding
takes linear time.

Null text is treated as empty and has no tokens; a null list of ids decodes to empty bytes. Rows are
processed independently, so null ids and duplicate rows are preserved and empty input gives empty
output. Output columns replace existing columns with the same name. Special tokens are treated as
ordinary text. Letters and digits follow Unicode 16, as in tiktoken; characters added in later
versions are split like symbols.
"""

import base64
import hashlib
import os
import re
import struct
from collections.abc import Callable, Mapping
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from topicsieve.llm.batches import (
    limit_arrow_batches,
    to_list_array,
    share,
    with_text_fields,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The published pre-tokenization pattern for this vocabulary. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits that the regex package recognizes but that are not in Unicode 16.
_NEWER_UNICODE_RANGES = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4"
    r"\ua7dd\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959"
    r"\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb"
    r"\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    r"\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    r"\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    r"\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de"
    r"\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    r"\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
# The leading range is a prefilter that lets Latin, Greek and Cyrillic text skip the lookbehind.
_NEWER_UNICODE_RE = re.compile(rf"[\u0530-\U0010ffff](?<=[{_NEWER_UNICODE_RANGES}])")

MAX_CACHE_ENTRIES = 2**18
MAX_CACHE_KEY_LENGTH = 64


class _BoundedCache(dict):
    """Memoizes a function for short keys, evicting all entries when the cache is full."""

    def __init__(self, compute_fn: Callable):
        super().__init__()
        self.compute = compute_fn

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class Tokenizer:
    """Byte-level BPE tokenizer. Tokens are stored as Latin-1 strings so the automaton can match them."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a file with one base64 token and rank per line, by default from ``TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb"
        ) as file:
            lines = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def __getstate__(self) -> dict:
        """Serialize only the ranks and pattern. Each worker builds its own automaton and caches."""
        return {"ranks": self.ranks, "pattern": self.pattern}

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        encode_piece = self._ids_of_piece.__getitem__
        pretokenize = self._pieces
        packed = [
            b"".join(map(encode_piece, pretokenize(text.decode(errors="replace"))))
            for text in texts
        ]
        return to_list_array(
            np.frombuffer(b"".join(packed), "<i4"), [len(ids) // 4 for ids in packed]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        flat_ids = pc.list_flatten(ids)
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._bytes_of_id))
        )
        tokens = self._bytes_of_id.take(pc.if_else(in_range, flat_ids, None))
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return pc.binary_join(to_list_array(tokens, lengths), b"")

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or not _NEWER_UNICODE_RE.search(text):
            return self.pattern.findall(text)
        masked_text = _NEWER_UNICODE_RE.sub("\N{REPLACEMENT CHARACTER}", text)
        return [
            text[slice(*match.span())] for match in self.pattern.finditer(masked_text)
        ]

    @cached_property
    def _bytes_of_id(self) -> pa.BinaryArray:
        tokens_by_id = {
            rank: token.encode("latin-1") for token, rank in self.ranks.items()
        }
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self.ranks:
            automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _next_shorter(self) -> dict[str, str]:
        """Map each multi-byte token to its longest proper prefix in the vocabulary."""
        return {
            token: next(
                token[:-trim]
                for trim in range(1, len(token))
                if token[:-trim] in self.ranks
            )
            for token in self.ranks
            if len(token) > 1
        }

    @cached_property
    def _compatible(self) -> _BoundedCache:
        return _BoundedCache(self._stay_apart)

    @cached_property
    def _ids_of_piece(self) -> _BoundedCache:
        return _BoundedCache(self._encode_piece)

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether BPE-encoding the pair's bytes reproduces the pair; '' means no token."""
        parts = list(pair[0] + pair[1])
        get_rank = self.ranks.get
        no_merge_rank = float("inf")
        while len(parts) > 1:
            ranks = [
                get_rank(left + right, no_merge_rank)
                for left, right in zip(parts, parts[1:])
            ]
            if (min_rank := min(ranks)) == no_merge_rank:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == [token for token in pair if token]

    def _encode_piece(self, piece: str) -> bytes:
        text = piece.encode().decode("latin-1")
        ranks = self.ranks
        tokens = [text] if text in ranks else self._backtrack(text)
        return struct.pack(f"<{len(tokens)}i", *[ranks[token] for token in tokens])

    def _backtrack(self, text: str) -> list[str]:
        compatible = self._compatible
        longest_prefix = self._next_shorter
        # Longest token starting at each position; "" marks the end of the text and None a dead end.
        longest_match: list[str | None] = [""] * (len(text) + 1)
        for last_pos, token in self._automaton.iter(text):
            longest_match[last_pos + 1 - len(token)] = token
        tokens, pos, token = [""], 0, longest_match[0]
        while token:
            end = pos + len(token)
            if longest_match[end] is not None and compatible[tokens[-1], token]:
                tokens.append(token)
                pos, token = end, longest_match[end]
                continue
            while len(token) == 1:
                longest_match[pos] = None
                token = tokens.pop()
                pos -= len(token)
            token = longest_prefix[token]
        return tokens[1:]


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize the full ``text`` of each row, adding ``token_ids`` and ``n_tokens`` without a shuffle."""
    broadcast_tokenizer = share(docs.sparkSession, tokenizer)

    def encode_texts(texts: list[bytes]) -> dict:
        ids = broadcast_tokenizer.value.encode(texts)
        return {"token_ids": ids, "n_tokens": ids.value_lengths()}

    return with_text_fields(
        docs, "text", encode_texts, "n_tokens long, token_ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, null if any id is null or unknown."""
    limit_arrow_batches(encoded.sparkSession)
    broadcast_tokenizer = share(encoded.sparkSession, tokenizer)

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(ids)

    return encoded.withColumn("decoded", decode_udf("token_ids"))


def audit_round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode each text in one task, adding digests instead of the full results.

    Adds ``n_tokens``, ``ids_sha256`` (computed over the ids as little-endian 32-bit integers) and
    ``decoded_sha256``.
    """
    broadcast_tokenizer = share(docs.sparkSession, tokenizer)

    def compute_digests(texts: list[bytes]) -> dict:
        ids = broadcast_tokenizer.value.encode(texts)
        ids_per_doc = np.split(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1]
        )
        decoded = broadcast_tokenizer.value.decode(ids).to_pylist()
        return {
            "n_tokens": ids.value_lengths(),
            "ids_sha256": [
                hashlib.sha256(doc_tokens).hexdigest() for doc_tokens in ids_per_doc
            ],
            "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in decoded],
        }

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return with_text_fields(docs, "text", compute_digests, schema)
