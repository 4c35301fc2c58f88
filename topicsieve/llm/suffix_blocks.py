"""Executor-side suffix sampling and duplicate detection over sorted blocks of suffixes.

A window is a substring of ``length`` bytes, and a head is a k-mer one third as long. A window's
anchor is the position of its minimizer, the head with the lowest hash. Identical windows have their
anchor at the same offset, so sampling the suffixes at anchors is enough to find every duplicate
(Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015). Each suffix is
truncated at the end of its last window. Its left context, the window bytes preceding the anchor, is
stored reversed in the ``before`` column.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from topicsieve.llm.batches import iter_row_slices
from topicsieve.llm.words import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    run_start_mask,
    mix64,
)

WINDOWS_PER_STEP = 2**17
BLOCK_ROWS = 2**15
_POSITION_BITS = 20

# Origin of a suffix: an unchanged index level, a level being merged, or the incoming batch.
RESTING, MERGING, NEW = range(3)
# A row's ``kind`` is ``suffix`` (anchored at ``start``), ``span`` (a duplicate range from ``start``
# to ``end``) or ``open`` (an unresolved window at ``start``, with its bytes in column ``suffix``).
ROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "suffix": pa.binary(),
        "before": pa.binary(),
        "origin": pa.int32(),
    }
)
PRECEDENCE_COLUMNS = ("origin", "doc_id", "text_hash", "start")


def head_length(length: int) -> int:
    return max(1, length // 3)


def _build_record_batch(
    kind: str, source: pa.RecordBatch, indices: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a batch of ``kind`` rows, taking the document keys from ``source`` at ``indices``."""
    columns |= {name: source[name].take(indices) for name in ("doc_id", "text_hash")}
    columns["kind"] = pa.repeat(kind, len(indices))
    arrays = [
        columns.get(field.name, pa.nulls(len(indices), field.type))
        for field in ROW_SCHEMA
    ]
    return pa.record_batch(arrays, ROW_SCHEMA)


def _matrix_to_binary(matrix: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Convert a byte matrix to a binary array, truncating row ``i`` to ``lengths[i]`` bytes."""
    data = matrix[
        np.arange(matrix.shape[1], dtype=np.int32) < lengths.astype(np.int32)[:, None]
    ]
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _binary_to_matrix(
    strings: pa.BinaryArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded byte matrix with one row per string, and the string lengths."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(strings), width), np.uint8)
    mask = np.arange(width, dtype=np.int32) < lengths[:, None]
    matrix[mask] = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return matrix, lengths


@dataclass(frozen=True)
class Anchors:
    """Anchors in ``data``, the concatenated texts of ``docs``, with their first and last windows."""

    docs: pa.RecordBatch
    data: np.ndarray
    doc: np.ndarray
    doc_start: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray


class AnchorSampler:
    """Finds anchors using a rolling hash and a sliding-window minimum over bounded-size chunks."""

    def __init__(self, length: int):
        if not 0 < length <= 2**_POSITION_BITS - WINDOWS_PER_STEP:
            raise ValueError(
                "the length of a repeat must be positive and under a megabyte"
            )
        self.length = length
        self.head = head_length(length)
        size = WINDOWS_PER_STEP + length
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
        self.powers = np.cumprod(np.full(size + 1, GOLDEN_RATIO_64))[1:]
        self.inverse_powers = np.cumprod(np.full(size, inverse))
        self.places = np.arange(size, dtype=np.uint64)

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Anchors]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"]):
                yield from self._anchors_in(batch[row_slice])

    def _anchors_in(self, docs: pa.RecordBatch) -> Iterator[Anchors]:
        texts = docs["text"].to_pylist()
        padding = bytes(self.length)
        data = np.frombuffer(b"".join([padding, *texts, padding]), np.uint8)
        bounds = self.length + counts_to_offsets([len(text) for text in texts])
        for start in range(bounds[0], bounds[-1] - self.length + 1, WINDOWS_PER_STEP):
            minimizers = self._lowest_heads(
                data[start : start + WINDOWS_PER_STEP + self.length - 1]
            )
            first_window = np.flatnonzero(run_start_mask(minimizers))
            last_window = np.append(first_window[1:], len(minimizers)) - 1
            positions = start + (
                minimizers[first_window].view(np.int64) & (2**_POSITION_BITS - 1)
            )
            doc_idx = np.searchsorted(bounds[1:-1], positions, side="right")
            first_window = np.maximum(start + first_window, bounds[doc_idx])
            last_window = np.minimum(
                start + last_window, bounds[doc_idx + 1] - self.length
            )
            if (in_bounds := first_window <= last_window).any():
                fields = (
                    doc_idx,
                    bounds[doc_idx],
                    positions,
                    first_window,
                    last_window,
                )
                yield Anchors(docs, data, *(values[in_bounds] for values in fields))

    def _lowest_heads(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimizer hash, with its position packed into the low bits."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self.head :] - prefix_sums[: -self.head]
        hashes *= self.inverse_powers[: len(hashes)]
        hashes &= ~np.uint64(2**_POSITION_BITS - 1)
        hashes |= self.places[: len(hashes)]
        n_covered = 1
        heads_per_window = self.length - self.head + 1
        while n_covered < heads_per_window:
            step = min(n_covered, heads_per_window - n_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered += step
        return hashes


def head_routes(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``route`` shuffle keys such that every anchor with a duplicate head shares a key.

    The key is the hash of the head. To avoid skew from frequent heads, identical heads within a
    block share a salted key, and only one of them is also emitted under the unsalted key.
    """
    sampler = AnchorSampler(length)

    def hash_heads(anchors: Anchors) -> pa.RecordBatch:
        heads = sliding_window_view(anchors.data, sampler.head)[anchors.place]
        anchor_rows = anchors.docs.select(["doc_id", "text_hash"]).take(anchors.doc)
        anchor_rows = anchor_rows.append_column(
            "start", pa.array(anchors.place - anchors.doc_start)
        )
        hashes = mix64(heads @ sampler.powers[: sampler.head])
        return anchor_rows.append_column("route", pa.array(hashes.view(np.int64)))

    for block in _rebatch_into_blocks(
        map(hash_heads, sampler.anchors(batches)), 4 * BLOCK_ROWS
    ):
        order = np.argsort(block["route"].to_numpy())
        is_group_start = run_start_mask(block["route"].to_numpy()[order])
        yield block.take(np.sort(order[is_group_start]))
        representative = np.empty_like(order)
        has_duplicate = np.empty_like(is_group_start)
        representative[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
        has_duplicate[order] = ~(is_group_start & np.append(is_group_start[1:], True))
        salted_route = sum(
            block[name].to_numpy() for name in ("route", "text_hash", "start")
        )[representative]
        yield block.set_column(3, "route", pa.array(salted_route)).filter(has_duplicate)


def sample_suffixes(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the sampled suffixes of sorted documents, limited to ``starts`` if that column exists.

    A suffix that duplicates an earlier one in the same chunk is emitted directly as a span.
    """
    for anchors in AnchorSampler(length).anchors(batches):
        start = anchors.place - anchors.doc_start
        is_selected = np.ones(len(start), bool)
        if "starts" in anchors.docs.column_names:
            start_lists = anchors.docs["starts"]
            parent_idx = np.repeat(
                np.arange(len(start_lists)), start_lists.value_lengths()
            )
            allowed_keys = pa.array(parent_idx << 32 | start_lists.flatten().to_numpy())
            is_selected = pc.is_in(anchors.doc << 32 | start, allowed_keys).to_numpy(
                zero_copy_only=False
            )
        doc_idx, start, positions = (
            anchors.doc[is_selected],
            start[is_selected],
            anchors.place[is_selected],
        )
        before_len, suffix_len = (
            positions - anchors.first[is_selected],
            anchors.last[is_selected] + length - positions,
        )
        windows = sliding_window_view(anchors.data, length)
        suffix = _matrix_to_binary(windows[positions], suffix_len)
        before = _matrix_to_binary(windows[positions - length][:, ::-1], before_len)

        before_ids, suffix_ids = (
            pc.dictionary_encode(array).indices.to_numpy() for array in (before, suffix)
        )
        unique_idx = np.sort(
            np.unique(
                before_ids.astype(np.int64) << 32 | suffix_ids, return_index=True
            )[1]
        )
        columns = {"suffix": suffix.take(unique_idx), "before": before.take(unique_idx)}
        yield _build_record_batch(
            "suffix",
            anchors.docs,
            doc_idx[unique_idx],
            start=start[unique_idx],
            **columns,
        )
        doc_idx, start, end = (
            np.delete(array, unique_idx)
            for array in (doc_idx, start - before_len, start + suffix_len)
        )
        opens_span = run_start_mask(doc_idx)
        opens_span[1:] |= start[1:] > end[:-1]
        closes_span = np.roll(opens_span, -1)
        yield _build_record_batch(
            "span",
            anchors.docs,
            doc_idx[opens_span],
            start=start[opens_span],
            end=end[closes_span],
        )


def _rebatch_into_blocks(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch into blocks of ``n_rows`` to ``2 * n_rows`` rows. The last block may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), n_rows):
            pending.append(batch[start : start + n_rows])
            if sum(map(len, pending)) >= n_rows:
                yield pa.concat_batches(pending)
                pending = []
    if pending:
        yield pa.concat_batches(pending)


def _common_prefix_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix (LCP) with the previous row."""
    mismatches = np.ones((len(matrix), matrix.shape[1] + 1), bool)
    np.not_equal(matrix[1:], matrix[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(1).astype(np.int32)


def merge_scan(
    length: int, block_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan existing and new suffixes in merged sort order, one block at a time.

    Yields spans for new windows that duplicate an earlier one, and the suffixes of the merged
    level. Rows sharing a block's first or last head may continue in adjacent blocks, so their
    unmatched windows are yielded as ``open`` rows.
    """
    head_len = head_length(length)
    offsets = np.arange(length - head_len + 1, dtype=np.int32)[:, None]
    for block in _rebatch_into_blocks(batches, block_rows):
        suffix, suffix_len = _binary_to_matrix(block["suffix"], length)
        before, before_len = _binary_to_matrix(block["before"], length - head_len)
        start = block["start"].to_numpy()
        origin = block["origin"].to_numpy()
        lcp = _common_prefix_lengths(suffix)
        window_mask = (offsets <= before_len) & (offsets >= length - suffix_len)
        is_repeated = _find_repeated_windows(block, lcp, before, window_mask, length)
        is_unmatched = window_mask & ~is_repeated

        run_edges = np.diff(
            (is_repeated & (origin == NEW)).T, axis=1, prepend=False, append=False
        )
        row_idx, offset = np.nonzero(run_edges)
        row_idx, run_start, run_end = row_idx[::2], offset[::2], offset[1::2]
        positions = start[row_idx]
        yield _build_record_batch(
            "span",
            block,
            row_idx,
            start=positions - run_end + 1,
            end=positions - run_start + length,
        )

        row_idx = np.flatnonzero((origin != RESTING) & is_unmatched.any(0))
        columns = {
            name: block[name].take(row_idx) for name in ("start", "suffix", "before")
        }
        yield _build_record_batch("suffix", block, row_idx, **columns)

        head_ids = np.cumsum(lcp < head_len)
        boundary_rows = np.flatnonzero((head_ids == 1) | (head_ids == head_ids[-1]))
        for rows in np.array_split(boundary_rows, len(boundary_rows) // 1024 + 1):
            windows = sliding_window_view(
                np.hstack((before[rows, ::-1], suffix[rows])), length, 1
            )
            local_idx, offset = np.nonzero(is_unmatched[:, rows].T)
            window_bytes = _matrix_to_binary(
                windows[local_idx, length - head_len - offset],
                np.full(len(local_idx), length),
            )
            row_idx, positions = rows[local_idx], start[rows[local_idx]] - offset
            yield _build_record_batch(
                "open",
                block,
                row_idx,
                start=positions,
                suffix=window_bytes,
                origin=origin[row_idx],
            )


def _find_repeated_windows(
    block: pa.RecordBatch,
    lcp: np.ndarray,
    before: np.ndarray,
    window_mask: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return an ``[offset, row]`` mask of the windows that duplicate an earlier window.

    Each window starts ``offset`` bytes before its row's anchor. Identical windows share an LCP
    interval both in suffix order (for the bytes from the anchor onwards) and in ``before`` order
    (for the bytes preceding it).
    """
    before_order = pc.sort_indices(block["before"]).to_numpy()
    before_lcp = _common_prefix_lengths(before[before_order])
    precedence_order = pc.sort_indices(
        block, [(name, "ascending") for name in PRECEDENCE_COLUMNS]
    ).to_numpy()
    before_rank = np.argsort(before_order)
    precedence_rank = np.argsort(precedence_order)
    longest_match = np.maximum(lcp, np.append(lcp[1:], 0))
    is_repeated = np.zeros_like(window_mask)
    bits = len(block).bit_length()
    for offset, has_window in enumerate(window_mask):
        rows = np.flatnonzero(has_window & (longest_match >= length - offset))
        suffix_interval = np.cumsum(lcp < length - offset)[rows]
        before_interval = np.cumsum(before_lcp < offset)[before_rank[rows]]
        window_keys = np.sort(
            (suffix_interval << bits | before_interval) << bits | precedence_rank[rows]
        )
        duplicate_keys = window_keys[~run_start_mask(window_keys >> bits)]
        is_repeated[offset, precedence_order[duplicate_keys & (2**bits - 1)]] = True
    return is_repeated
