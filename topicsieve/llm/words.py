"""Vectorized executor-side tokenization of text batches into byte offsets and 64-bit hashes."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

WHITE_SPACE = b" \t\n\x0b\x0c\r"
WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to uint64 values."""
    shifted = values >> np.uint64(30)
    values = values ^ shifted
    values *= _MIX_MULTIPLIERS[0]
    values ^= np.right_shift(values, np.uint64(27), out=shifted)
    values *= _MIX_MULTIPLIERS[1]
    values ^= np.right_shift(values, np.uint64(31), out=shifted)
    return values


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def positions_in_segments(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment, given the segment lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment as int64 or float64. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, but several times faster on short integer arrays."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose n-th element is ``data[n:n + 8]`` read as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the indices of the bytes after which a word starts or ends."""
    buffer = data - np.uint8(9)
    is_whitespace = buffer <= 4
    is_whitespace |= np.equal(data, 32, out=buffer.view(bool))
    return np.flatnonzero(
        np.not_equal(is_whitespace[1:], is_whitespace[:-1], out=buffer.view(bool)[1:])
    )


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace, in input order.

    Word ``n`` is ``data[starts[n]:ends[n]]``, and text ``t`` has the words from ``bounds[t]`` to
    ``bounds[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        boundaries = _find_word_boundaries(self.data)
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(
            self.starts, counts_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        lengths = self._lengths
        hashes = mix64(self._heads)
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
        # Fast path: most long words end in their second chunk and need no per-chunk expansion.
        long_idx = np.flatnonzero(lengths > 8)
        hashes[long_idx] += self._part_hashes(long_idx, np.array([8]))
        long_idx = long_idx[lengths[long_idx] > 16]
        n_extra_chunks = (lengths[long_idx] - 9) >> 3
        chunk_hashes = self._part_hashes(
            np.repeat(long_idx, n_extra_chunks),
            8 * (positions_in_segments(n_extra_chunks) + 2),
        )
        hashes[long_idx] += np.add.reduceat(
            chunk_hashes, counts_to_offsets(n_extra_chunks)[:-1]
        )
        return mix64(hashes)

    def first_bytes(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` (at most 8) of each word as a little-endian uint64."""
        return self._heads & _LOW_BYTE_MASKS[min(n_bytes, 8)]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every n-gram of ``size`` words within a text."""
        n_windows = max(len(self.starts) - size + 1, 0)
        ngram_hashes = self.hashes[:n_windows].copy()
        for offset in range(1, size):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes += self.hashes[offset : offset + n_windows]
        start_idx = np.flatnonzero(self.owners[:n_windows] == self.owners[size - 1 :])
        return start_idx, mix64(ngram_hashes[start_idx])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return segment_sums(values, self.bounds)

    @cached_property
    def _lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def _heads(self) -> np.ndarray:
        return self._read(self.starts, self._lengths)

    def _part_hashes(
        self, word_idx: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        chunks = self._read(
            self.starts[word_idx] + byte_offsets, self._lengths[word_idx] - byte_offsets
        )
        return mix64(mix64(chunks) + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        chunks = sliding_uint64_view(self.data)[starts]
        chunks &= _LOW_BYTE_MASKS.take(lengths, mode="clip")
        return chunks
