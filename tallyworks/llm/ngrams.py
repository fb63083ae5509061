"""Hashed n-gram indicators of texts. This runs inside tasks, and hashes each distinct word of a batch once.

A text is read twice over: as its words, with their case and punctuation, and as their shapes. ``Hello,`` has the shape
``Aa,``, ``WIN!!!`` has ``A!``, and a word that repeats the one before it has a shape of its own. Shapes carry what was
learned about shouting, markup or stuttering over to words and languages that no labelled text has.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from tallyworks.llm.batches import (
    to_byte_strings,
    from_byte_buffer,
    lengths_to_offsets,
    parent_indices,
    to_byte_buffer,
    split_words,
)

# Each byte's class in a shape: capital, other letter or non-ASCII, digit, or else the byte itself.
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
)
_REPEATED_WORD_MARKER = np.uint64(1)

# 2 ** 64 over the golden ratio. The high bits of a product with it are well mixed.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_strings(spellings: pa.Array, seed: int) -> np.ndarray:
    return np.fromiter(
        (xxhash.xxh64_intdigest(word, seed) for word in to_byte_strings(spellings)),
        np.uint64,
    )


def word_shapes(spellings: pa.Array) -> pa.Array:
    """The shape of each non-empty word: the classes of its bytes, with each run of one class cut to one."""
    data, offsets = to_byte_buffer(spellings)
    classes = _BYTE_CLASSES[data]
    opens_run = np.diff(classes, prepend=classes[:1]) != 0
    opens_run[offsets[:-1]] = True
    return from_byte_buffer(classes[opens_run], lengths_to_offsets(opens_run)[offsets])


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word between ASCII whitespace, end to end, and the number of the text that it is in."""
    words, offsets = split_words(texts)
    return _hash_strings(words.dictionary, 0)[words.indices.to_numpy()], parent_indices(
        offsets
    )


def hash_ngrams(
    tokens: np.ndarray, text: np.ndarray, longest: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``longest``, a hash of every n consecutive hashed tokens of one text, and that text's number."""
    hashes = tokens * _HASH_MULTIPLIER
    for skip in range(min(longest, len(tokens))):
        if skip:
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> np.uint64(29)) ^ tokens[skip:]
            ) * _HASH_MULTIPLIER
        in_one_text = text[skip:] == text[: len(hashes)]
        yield hashes[in_one_text], text[skip:][in_one_text]


def extract_hashed_features(
    texts: pa.Array, word_order: int, shape_order: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, as rising numbers below ``2 ** bits``, end to end, and their offsets."""
    words, offsets = split_words(texts)
    spelling = words.indices.to_numpy()
    text = parent_indices(offsets)
    outlines = word_shapes(words.dictionary).dictionary_encode()
    shape_tokens = _hash_strings(outlines.dictionary, 1)[outlines.indices.to_numpy()][
        spelling
    ]
    shape_tokens[1:][
        (spelling[1:] == spelling[:-1]) & (text[1:] == text[:-1])
    ] = _REPEATED_WORD_MARKER

    readings = (_hash_strings(words.dictionary, 0)[spelling], word_order), (
        shape_tokens,
        shape_order,
    )
    found = (
        owner << bits | (hashes >> np.uint64(64 - bits)).view(np.int64)
        for tokens, order in readings
        for hashes, owner in hash_ngrams(tokens, text, order)
    )
    pairs = np.concatenate([np.empty(0, np.int64), *found])
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return (pairs & (2**bits - 1)).astype(np.int32), np.searchsorted(
        pairs, np.arange(len(texts) + 1) << bits
    )
