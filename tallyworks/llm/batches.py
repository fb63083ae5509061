"""Arrow and NumPy helpers for executor-side code. Ragged data is represented as a flat array plus offsets."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"

CHUNK_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def balanced_slices(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into slices of roughly equal weight. Excluding its last item, no slice exceeds ``limit``."""
    prefix_sums = lengths_to_offsets(weights)
    num_slices = max(1, -(-prefix_sums[-1] // limit))
    starts = np.searchsorted(
        prefix_sums[:-1], np.arange(num_slices) * (prefix_sums[-1] / num_slices)
    )
    return [
        slice(start, end)
        for start, end in pairwise([*starts.tolist(), len(weights)])
        if start < end
    ]


def release_memory() -> None:
    """Release unused Arrow and NumPy memory to the OS. Python workers outlive their tasks and would retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def chunk_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of roughly ``limit`` bytes of ``text`` to bound a task's memory usage."""
    for batch in batches:
        for row_slice in balanced_slices(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]
    release_memory()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric key so that no key spans two batches. Group sizes must be bounded."""
    buffered = None
    for batch in filter(len, batches):
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        last_group_start = run_offsets(buffered[key].to_numpy())[-2]
        if last_group_start:
            yield buffered[:last_group_start]
            buffered = buffered[last_group_start:]
    if buffered is not None:
        yield buffered


def stream_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group rows sorted by a numeric key, streaming each group as batch slices. Groups may be of any size."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch[key].to_numpy()))
    )
    return (group for _, group in groupby(chunks, lambda chunk: chunk[key][0].as_py()))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null texts to a flat byte buffer and its offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 ``bytes``, whose ``split`` and ``lower`` recognize only ASCII whitespace and letters."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from a UTF-8 byte buffer and its offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII separators. Return a flat, dictionary-encoded word array and each text's offset in it."""
    data, offsets = to_byte_buffer(texts)
    in_word = (~byte_lookup_table(separators))[data]
    can_start_word = np.concatenate(([True], ~in_word))
    can_start_word[offsets] = True
    starts = np.flatnonzero(in_word & can_start_word[:-1])
    can_end_word = np.concatenate((~in_word, [True]))
    can_end_word[offsets] = True
    ends = np.flatnonzero(in_word & can_end_word[1:]) + 1
    return from_byte_buffer(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode(), np.searchsorted(starts, offsets)
