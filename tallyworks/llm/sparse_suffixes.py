"""Executor-side steps of the sparse suffix array: selecting suffixes and comparing them once sorted.

A window is a sequence of ``min_words`` words, and a head is a shorter n-gram. A window's anchor is the start of its
minimiser, the head with the smallest hash (Roberts et al., 2004). The minimiser depends only on the window's words, so
identical windows have their anchors at the same offset, and only suffixes that start at anchors need to be sorted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyworks.llm.batches import (
    to_byte_strings,
    parent_indices,
    concat_ranges,
    run_offsets,
    split_words,
)
from tallyworks.llm.corpus import KEY

ANCHOR_TYPE = "struct<head: long, position: int, n_before: int, n_after: int>"
SUFFIXES_SCHEMA = "doc_id long, doc_hash long, position int, bucket long, is_split boolean, before string, suffix string"
MATCHES_SCHEMA = """
    doc_id long, doc_hash long, start int, end int, is_later boolean,
    undecided array<struct<digest: binary, start: int>>
"""

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_ROWS_PER_BATCH = 5_000


@dataclass(frozen=True)
class RepeatConfig:
    """Minimum length of a repeated passage, and the approximate maximum suffixes per head that a task compares."""

    min_words: int = 50
    bucket_rows: int = 2048

    @property
    def head_words(self) -> int:
        """Head length in words: long enough to make chance matches rare, short enough to keep about 1 in 20 suffixes."""
        return max(1, self.min_words // 5)

    @property
    def offsets(self) -> int:
        """Number of possible anchor offsets within a window."""
        return self.min_words - self.head_words + 1


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def select_anchors(docs: pa.RecordBatch, config: RepeatConfig) -> pa.RecordBatch:
    """Return each text's key, ``n_words`` and ``anchors``, with the words their windows cover on each side as counts."""
    words, doc_offsets = split_words(docs["text"])
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_byte_strings(words.dictionary)), np.uint64
    )
    padded = np.append(
        hashes[words.indices.to_numpy()], np.zeros(config.head_words, np.uint64)
    )
    head_hashes = np.zeros(len(words), np.uint64)
    for offset in range(config.head_words):
        head_hashes = (
            head_hashes * _HASH_MULTIPLIER + padded[offset : offset + len(words)]
        )

    # Pack the position into the low 32 bits, so ties go to the leftmost head and the minimum carries its position.
    minimisers = _sliding_minimum(
        head_hashes & ~_LOW_32_MASK | np.arange(len(words), dtype=np.uint64),
        config.offsets,
    )
    window_starts = concat_ranges(
        doc_offsets[:-1], np.maximum(np.diff(doc_offsets) - config.min_words + 1, 0)
    )
    window_anchors = (minimisers[window_starts] & _LOW_32_MASK).astype(np.int64)
    runs = run_offsets(window_anchors)
    anchors = window_anchors[runs[:-1]]
    first_start = window_starts[runs[:-1]]
    last_start = window_starts[runs[1:] - 1]

    list_offsets = np.searchsorted(anchors, doc_offsets)
    extents = (
        anchors - doc_offsets[parent_indices(list_offsets)],
        anchors - first_start,
        last_start + config.min_words - anchors,
    )
    fields = [
        head_hashes[anchors].view(np.int64),
        *(values.astype(np.int32) for values in extents),
    ]
    anchor_structs = pa.StructArray.from_arrays(
        fields, ["head", "position", "n_before", "n_after"]
    )
    columns = [
        *docs.select(KEY).columns,
        np.diff(doc_offsets),
        pa.ListArray.from_arrays(list_offsets, anchor_structs),
    ]
    return pa.record_batch(columns, [*KEY, "n_words", "anchors"])


def extract_suffixes(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Emit one ``SUFFIXES_SCHEMA`` row per anchor, truncated to the words that its windows cover.

    Every suffix word is followed by a space, so that sorting keeps suffixes with the same leading words adjacent.
    """
    anchors = docs["anchors"].flatten()
    doc_indices = pc.list_parent_indices(docs["anchors"]).to_numpy()
    extents = [
        anchors.field(name).to_numpy().tolist()
        for name in ("position", "n_before", "n_after")
    ]

    def iter_contexts() -> Iterator[tuple[bytes, bytes]]:
        texts = to_byte_strings(docs["text"])
        current_index = None
        words = []
        for doc_index, position, n_before, n_after in zip(
            doc_indices.tolist(), *extents
        ):
            if doc_index != current_index:
                current_index = doc_index
                words = texts[doc_index].split()
            yield b" ".join(words[position - n_before : position]), b" ".join(
                words[position : position + n_after]
            ) + b" "

    metadata = docs.select(KEY).take(doc_indices)
    for name in ("position", "bucket", "is_split"):
        metadata = metadata.append_column(name, anchors.field(name))
    for batch_index, contexts in enumerate(batched(iter_contexts(), _ROWS_PER_BATCH)):
        before, suffix = (
            pa.array(texts, pa.binary()).view(pa.string()) for texts in zip(*contexts)
        )
        rows = metadata.slice(batch_index * _ROWS_PER_BATCH, len(contexts))
        yield rows.append_column("before", before).append_column("suffix", suffix)


def _word_matrix(
    texts: pa.Array, width: int, backwards: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of 1-based word ids with one row per text, and each text's word count."""
    words, offsets = split_words(texts)
    row = parent_indices(offsets)
    index = np.arange(len(words))
    matrix = np.zeros((len(texts), width), np.int32)
    matrix[row, offsets[row + 1] - 1 - index if backwards else index - offsets[row]] = (
        words.indices.to_numpy() + 1
    )
    return matrix, np.diff(offsets)


def _classify_windows(
    suffixes: pa.RecordBatch, config: RepeatConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks for whether each window belongs to its suffix, is repeated, and has an earlier occurrence.

    The masks are indexed by sorted suffix and by the number of words before the anchor. Right extension compares
    adjacent rows: two suffixes share their first n words if every adjacent pair between them does. Left extension
    refines those groups one word at a time, so it also finds matches between non-adjacent rows.
    """
    after, n_after = _word_matrix(
        suffixes["suffix"], config.min_words + 1, backwards=False
    )
    before, n_before = _word_matrix(suffixes["before"], config.offsets, backwards=True)
    lcp_lengths = np.append(
        0, ((after[1:] == after[:-1]) & (after[1:] > 0)).argmin(axis=1)
    )
    sort_keys = [
        suffixes[name].fill_null(0).to_numpy()
        for name in ("position", "doc_hash", "doc_id")
    ]
    rows = np.lexsort(
        [*sort_keys, suffixes["doc_id"].is_null().to_numpy(zero_copy_only=False)]
    )
    rows = rows[
        np.append(
            True, (np.diff([column[rows] for column in sort_keys]) != 0).any(axis=0)
        )
    ]

    owned_mask, repeated_mask, later_mask = np.zeros(
        (3, len(suffixes), config.offsets), bool
    )
    left_groups = np.zeros(len(rows), np.int64)
    vocab_size = int(before.max()) + 1
    for n_left in range(config.offsets):
        n_right = config.min_words - n_left
        right_groups = np.cumsum(lcp_lengths < n_right)
        has_window = n_after[rows] >= n_right
        window_rows = rows[has_window]
        group_keys = right_groups[window_rows] * len(suffixes) + left_groups[has_window]
        _, first_indices, group_ids, sizes = np.unique(
            group_keys, return_index=True, return_inverse=True, return_counts=True
        )
        owned_mask[window_rows, n_left] = True
        repeated_mask[window_rows, n_left] = sizes[group_ids] > 1
        later_mask[window_rows, n_left] = first_indices[group_ids] != np.arange(
            len(window_rows)
        )
        can_extend = n_before[rows] > n_left
        rows = rows[can_extend]
        left_groups = np.unique(
            left_groups[can_extend] * vocab_size + before[rows, n_left],
            return_inverse=True,
        )[1]
    return owned_mask, repeated_mask, later_mask


def _digest_undecided_windows(
    suffixes: pa.RecordBatch, window_mask: np.ndarray, config: RepeatConfig
) -> pa.ListArray:
    """Return, per suffix, the ``digest`` and ``start`` of each window selected by the mask."""
    digests = []
    for before, suffix, row_mask in zip(
        to_byte_strings(suffixes["before"]),
        to_byte_strings(suffixes["suffix"]),
        window_mask,
    ):
        words = (left_words := before.split()) + suffix.split()
        starts = (len(left_words) - np.flatnonzero(row_mask)).tolist()
        digests += [
            xxhash.xxh3_128_digest(b" ".join(words[start : start + config.min_words]))
            for start in starts
        ]
    row, n_left = np.nonzero(window_mask)
    fields = [
        pa.array(digests, pa.binary()),
        (suffixes["position"].to_numpy()[row] - n_left).astype(np.int32),
    ]
    offsets = np.searchsorted(row, np.arange(len(suffixes) + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["digest", "start"])
    )


def extend_matches(
    suffixes: pa.RecordBatch, config: RepeatConfig
) -> Iterator[pa.RecordBatch]:
    """Emit ``MATCHES_SCHEMA`` rows for complete buckets of sorted suffixes.

    All windows of a suffix contain its head, so its repeated windows form one contiguous span, as do those with an
    earlier occurrence. When a head is split across buckets, a window's first occurrence in this bucket may not be its
    first overall, so it is emitted as ``undecided``.
    """
    owned_mask, repeated_mask, later_mask = _classify_windows(suffixes, config)
    undecided_mask = (
        owned_mask
        & ~later_mask
        & suffixes["is_split"].to_numpy(zero_copy_only=False)[:, None]
    )
    has_undecided = undecided_mask.any(axis=1)
    undecided = _digest_undecided_windows(
        suffixes.filter(has_undecided), undecided_mask[has_undecided], config
    )
    names = [*KEY, "start", "end", "is_later", "undecided"]
    null_span = [
        pa.nulls(len(undecided), dtype)
        for dtype in (pa.int32(), pa.int32(), pa.bool_())
    ]
    yield pa.record_batch(
        [*suffixes.select(KEY).filter(has_undecided).columns, *null_span, undecided],
        names,
    )

    for is_later, window_mask in (
        (False, repeated_mask & ~later_mask),
        (True, later_mask),
    ):
        rows = np.flatnonzero(window_mask.any(axis=1))
        position = suffixes["position"].to_numpy()[rows]
        start = position - (config.offsets - 1 - window_mask[rows, ::-1].argmax(axis=1))
        end = position - window_mask[rows].argmax(axis=1) + config.min_words
        span = [
            start.astype(np.int32),
            end.astype(np.int32),
            pa.repeat(is_later, len(rows)),
        ]
        keys = suffixes.select(KEY).take(rows).columns
        yield pa.record_batch(
            [*keys, *span, pa.nulls(len(rows), undecided.type)], names
        )
