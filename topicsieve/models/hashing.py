"""A baseline feature-hashing model that needs no weights or external service."""

import hashlib
import re

import numpy as np

TOKEN_PATTERN = re.compile(r"[^\W_]+")
MAX_CACHED_WORDS = 500_000


class _WordHashCache(dict):
    """Maps a word to one byte per token: its vector index, plus 64 if its sign is negative."""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        digests = (
            hashlib.md5(t.encode(), usedforsecurity=False)
            for t in TOKEN_PATTERN.findall(word)
        )
        self[word] = buckets = bytes(
            int(digest.hexdigest()[:8], 16) % 128 for digest in digests
        )
        return buckets


class HashingModel:
    """Signed feature hashing of lowercased tokens (Weinberger et al., ICML 2009), L2-normalized.

    The vectors are deterministic, which makes job output verifiable. They capture lexical
    overlap, not semantic similarity.
    """

    name = "token-hash-64"
    vector_length = 64

    def __init__(self):
        self._slots = _WordHashCache()

    def embed(self, texts: list[str]) -> np.ndarray:
        buckets_by_text = [
            b"".join(map(self._slots.__getitem__, text.lower().split()))
            for text in texts
        ]
        flat_indices = np.repeat(
            np.arange(len(texts)) * 128, [len(buckets) for buckets in buckets_by_text]
        )
        flat_indices += np.frombuffer(b"".join(buckets_by_text), np.uint8)
        counts = np.bincount(flat_indices, minlength=len(texts) * 128).reshape(
            -1, 2, 64
        )
        vectors = counts[:, 0] - counts[:, 1]
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
