"""Cached encoding for tokenizers that encode words independently. Each distinct word is encoded once per task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.batches import from_byte_buffer, to_byte_buffer

MAX_CACHE_BYTES = 64 << 20


class WordEncoder:
    """Splits texts into words and caches their token ids. Once the cache is full, new words are encoded once per batch.

    ``is_boundary`` returns, for each pair of adjacent bytes, whether the two sides can be encoded independently.
    """

    def __init__(
        self,
        is_boundary: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.ListArray],
    ):
        self._may_cut = is_boundary
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids."""
        data, offsets = to_byte_buffer(texts)
        boundary_mask = np.zeros(len(data) + 1, bool)
        boundary_mask[1:-1] = self._may_cut(data)
        boundary_mask[offsets] = True
        word_offsets = np.flatnonzero(boundary_mask)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Hashing the batch's words and probing with the cache is cheaper than hashing the larger cache each time.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = (
            pa.concat_arrays([self._ids, self._encode_words(new_words)])
            if len(new_words)
            else self._ids
        )
        if self._words.nbytes + ids.nbytes < MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)
