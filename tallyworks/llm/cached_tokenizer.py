"""Caching wrapper for a ``tokenizers`` tokenizer that encodes each distinct word only once per task."""

import os
import re
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyworks.llm.batches import from_byte_buffer, lengths_to_offsets, to_byte_buffer
from tallyworks.llm.word_encoder import WordEncoder

_TEXTS_PER_BATCH = 32
_WORDS_PER_TEXT = 64


def _byte_level_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the byte-level pre-tokenizer always splits, regardless of context.

    These lie between a visible character and a space or newline, and between a letter and a period or comma.
    """
    left, right = data[:-1], data[1:]
    is_visible = (left > 0x20) & (left < 0x7F)
    is_visible[1:] |= (left[:-1] >= 0xC3) & (left[:-1] <= 0xDF)
    is_letter = (left >= ord("a")) & (left <= ord("z"))
    is_space = (right == ord(" ")) | (right == ord("\n"))
    is_punct = (right == ord(".")) | (right == ord(","))
    return is_visible & is_space | is_letter & is_punct


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer splits at ``_byte_level_boundaries`` and its tokens reproduce the input bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or re.search(r"[^!-~]|[.,]", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. A byte-level vocabulary uses one character per byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _tokenize(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    lengths, id_chunks = [], [np.empty(0, np.int32)]
    for batch in batched(texts.to_numpy(zero_copy_only=False), _TEXTS_PER_BATCH):
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        lengths += map(len, ids)
        id_chunks.append(np.fromiter(chain.from_iterable(ids), np.int32))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), np.concatenate(id_chunks)
    )


def _tokenize_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Tokenize words in far fewer calls than ``_tokenize`` by concatenating them where the tokenizer always splits."""
    data, offsets = to_byte_buffer(words)
    split_mask = ~_byte_level_boundaries(data)[offsets[1:-1] - 1]
    split_mask[::_WORDS_PER_TEXT] = True
    ids = _tokenize(
        tokenizer, from_byte_buffer(data, offsets[np.r_[True, split_mask, True]])
    ).values
    return pa.ListArray.from_arrays(
        np.searchsorted(lengths_to_offsets(token_bytes[ids.to_numpy()]), offsets), ids
    )


class CachedTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level tokenizers encode words independently, so their ids are cached per word. Others encode the full text.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = None
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if _is_plain_byte_level(self._tokenizer):
            encode_words = partial(
                _tokenize_words, self._tokenizer, _token_byte_lengths(self._tokenizer)
            )
            self._by_word = WordEncoder(_byte_level_boundaries, encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of token ids."""
        return (
            self._by_word.encode(texts)
            if self._by_word
            else _tokenize(self._tokenizer, texts)
        )
