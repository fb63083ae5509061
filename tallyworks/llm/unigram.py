"""SentencePiece encoding and decoding with the Unigram algorithm (Kudo, 2018).

A text is segmented into the pieces with the highest total log score. A trie finds the candidate pieces at every
position, and the Viterbi algorithm selects the best path, vectorised over all uncached words in a batch. Encoding is
map-only: there is no shuffle, and only the vocabulary is broadcast.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyworks.llm.batches import (
    CHUNK_BYTES,
    balanced_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_byte_buffer,
    segment_sums,
    chunk_by_text_bytes,
)
from tallyworks.llm.corpus import select_keyed_texts
from tallyworks.llm.double_array import DoubleArrayTrie
from tallyworks.llm.word_encoder import WordEncoder

WHITESPACE_MARKER = "▁"

# SentencePiece's conventions for scoring an out-of-vocabulary character and for decoding an unknown id.
UNKNOWN_PENALTY = 10.0
UNKNOWN_TEXT = " ⁇ "

# The lattice needs many times the memory of its text, so encoding uses smaller chunks than other operators.
_ENCODE_BATCH_BYTES = 1 << 20

# A vectorised step costs about this many scalar steps, so the last few segments are finished one at a time.
_FEW_STRETCHES = 8
_LISTED_CHARS = 1024

# Extra spaces and the code points below the surrogate range. A model that leaves this unchanged needs no normaliser.
_NORMALISER_PROBE = (
    "a  " + "".join(map(chr, range(1, 0xD800))).replace(WHITESPACE_MARKER, "") + " "
)


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary indexed by id. ``surfaces`` holds each piece's bytes, with whitespace markers replaced by spaces.

    Matching on surfaces rather than marked text preserves a literal marker in the input through byte fallback.
    Without byte fallback, all ``byte_ids`` are the unknown id. ``normaliser`` is set only if the model normalises text.
    """

    trie: DoubleArrayTrie
    surfaces: pa.Array
    scores: np.ndarray
    lengths: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    adds_space: bool
    pieces_cross_words: bool
    normaliser: SentencePieceProcessor | None

    def word_encoder(self) -> WordEncoder:
        """Create a word encoder with an empty cache."""
        return WordEncoder(self._opens_word, self._encode_words)

    def encode(
        self, texts: pa.Array, encoder: WordEncoder | None = None
    ) -> pa.ListArray:
        """Encode non-null texts as token ids. Share a ``word_encoder`` across batches to reuse its cache."""
        ids = (encoder or self.word_encoder()).encode(self._normalised(texts))
        return (
            self._with_unknowns_merged(ids) if self.unknown_id in self.byte_ids else ids
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each non-null list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown_id
        )
        pieces = pa.LargeListArray.from_arrays(
            lengths_to_offsets(ids.value_lengths().to_numpy()),
            self.surfaces.take(valid_ids),
        )
        joined = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))
        if not self.adds_space:
            return joined
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, ""),
            joined,
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self.normaliser is not None:
            normalised = pa.array(
                map(self.normaliser.normalize, texts.to_pylist()), pa.large_string()
            )
            return pc.replace_substring(normalised, WHITESPACE_MARKER, " ")
        if self.adds_space:
            return pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return texts

    def _with_unknowns_merged(self, ids: pa.ListArray) -> pa.ListArray:
        flat_ids = ids.flatten().to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        is_unknown = flat_ids == self.unknown_id
        keep_mask = np.ones(len(flat_ids), bool)
        keep_mask[1:] = ~(is_unknown[1:] & is_unknown[:-1]) | (
            np.diff(parent_indices(offsets)) != 0
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets], flat_ids[keep_mask]
        )

    def _opens_word(self, data: np.ndarray) -> np.ndarray:
        is_space = data == ord(" ")
        return is_space[1:] & ~is_space[:-1] & (not self.pieces_cross_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, word_byte_offsets = to_byte_buffer(words)
        char_byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        word_char_offsets = np.searchsorted(char_byte_offsets, word_byte_offsets)
        lattice, segment_offsets = self._lattice(
            data,
            char_byte_offsets[:-1],
            np.repeat(word_byte_offsets[1:], np.diff(word_char_offsets)),
        )
        last_chars, pieces = self._best_path(lattice, segment_offsets)

        is_unknown = pieces == self.unknown_id
        token_counts = np.where(is_unknown, np.diff(char_byte_offsets)[last_chars], 1)
        ids = np.repeat(pieces, token_counts)
        ids[ids == self.unknown_id] = self.byte_ids[
            data[
                concat_ranges(
                    char_byte_offsets[last_chars[is_unknown]], token_counts[is_unknown]
                )
            ]
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts)[
                np.searchsorted(last_chars, word_char_offsets)
            ],
            ids,
        )

    def _lattice(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the lattice and find the segment offsets, which are the boundaries that no piece crosses.

        Each row lists the pieces that end at one character, longest first, with -1 where there is no match.
        """
        lattice = np.full((len(starts), self.lengths.max()), -1, np.int32)
        lattice[:, -1] = self.unknown_id
        char_ends = np.arange(1, len(starts) + 1)
        max_ends = char_ends.copy()
        for first_chars, pieces in self.trie.prefixes(data, starts, ends):
            lengths = self.lengths[pieces]
            lattice[first_chars + lengths - 1, -lengths] = pieces
            max_ends[first_chars] = first_chars + lengths
        return lattice, np.append(
            0, char_ends[np.maximum.accumulate(max_ends) == char_ends]
        )

    def _best_path(
        self, lattice: np.ndarray, segment_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last character index and the id of each piece on the Viterbi path, in text order.

        All segments advance together, one character per vectorised step, until only the longest few remain.
        """
        starts = segment_offsets[:-1]
        sizes = np.diff(segment_offsets)
        scores = np.append(self.scores, -np.inf)
        # The best score up to each character, with an extra slot before each segment for its empty prefix.
        best_scores = np.zeros(len(lattice) + len(sizes))
        best_pieces = np.empty(len(lattice), np.int32)
        active, depth = np.arange(len(sizes)), 0
        while len(active) > _FEW_STRETCHES:
            positions = starts[active] + depth
            slots = positions + active + 1
            width = min(depth + 1, lattice.shape[1])
            candidates = lattice[positions, -width:]
            path_scores = (
                scores[candidates] + best_scores[slots[:, None] + np.arange(-width, 0)]
            )
            best_indices = np.arange(len(active)), path_scores.argmax(axis=1)
            best_scores[slots], best_pieces[positions] = (
                path_scores[best_indices],
                candidates[best_indices],
            )
            depth += 1
            active = active[sizes[active] > depth]
        for segment in active:
            remaining = slice(starts[segment] + depth, segment_offsets[segment + 1])
            start_slot = starts[segment] + segment
            best_pieces[remaining] = np.fromiter(
                _iter_best_pieces(
                    lattice[remaining], scores, best_scores[start_slot:][: depth + 1]
                ),
                np.int32,
            )

        on_path = np.zeros(len(lattice), bool)
        positions = segment_offsets[1:] - 1
        while len(positions):
            on_path[positions] = True
            positions = positions - self.lengths[best_pieces[positions]]
            unfinished = positions >= starts
            positions = positions[unfinished]
            starts = starts[unfinished]
        return np.flatnonzero(on_path), best_pieces[on_path]


def _iter_best_pieces(
    lattice: np.ndarray, scores: np.ndarray, prefix_scores: np.ndarray
) -> Iterator[int]:
    """Yield the best piece ending at each remaining character of a segment, given the best scores of its prefix."""
    width = lattice.shape[1]
    recent_scores = deque([0.0] * width + prefix_scores[-width:].tolist(), maxlen=width)
    for start in range(0, len(lattice), _LISTED_CHARS):
        chunk = lattice[start : start + _LISTED_CHARS]
        for candidates, candidate_scores in zip(chunk.tolist(), scores[chunk].tolist()):
            path_scores = list(map(add, candidate_scores, recent_scores))
            recent_scores.append(max(path_scores))
            yield candidates[path_scores.index(recent_scores[-1])]


def _to_log_scores(raw_scores: np.ndarray) -> np.ndarray:
    """Convert all-integer scores (merge ranks) to log probabilities using Zipf's law; return others unchanged."""
    if np.any(raw_scores != np.rint(raw_scores)):
        return raw_scores
    weights = 1 / np.arange(1, len(raw_scores) + 1)
    return np.log(weights / weights.sum())


def load_model(path: str) -> UnigramModel:
    """Load a SentencePiece model file.

    Encoding is lossless if the model has byte fallback and does not normalise. Otherwise the model's normalisation
    rules are applied first, and each run of out-of-vocabulary characters becomes one unknown id.

    BPE models can be loaded too. Their ids decode as usual, but encoding selects pieces with the Unigram algorithm
    rather than by applying the merges.
    """
    processor = SentencePieceProcessor(model_file=path)
    pieces = [
        processor.id_to_piece(piece_id)
        for piece_id in range(processor.get_piece_size())
    ]
    byte_ids = np.array(
        [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    normalised = processor.normalize(_NORMALISER_PROBE).replace(WHITESPACE_MARKER, " ")

    surfaces = [piece.replace(WHITESPACE_MARKER, " ").encode() for piece in pieces]
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(pieces))
        if not any(check(piece_id) for check in special_checks)
    ]
    overrides = {
        piece_id: b""
        for piece_id in range(len(pieces))
        if processor.is_control(piece_id)
    }
    overrides |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)} | {
        processor.unk_id(): UNKNOWN_TEXT.encode()
    }

    # Single-precision scores sum exactly in double precision, so ties do not depend on summation order.
    scores = np.zeros(len(pieces), np.float32)
    lengths = np.ones(len(pieces), np.int64)
    scores[normal_ids] = _to_log_scores(
        np.array([processor.get_score(piece_id) for piece_id in normal_ids])
    )
    scores[processor.unk_id()] = scores.min() - UNKNOWN_PENALTY
    lengths[normal_ids] = [len(pieces[piece_id]) for piece_id in normal_ids]
    return UnigramModel(
        trie=DoubleArrayTrie.build(
            {surfaces[piece_id]: piece_id for piece_id in normal_ids}
        ),
        surfaces=pa.array(
            [
                overrides.get(piece_id, surface)
                for piece_id, surface in enumerate(surfaces)
            ],
            pa.large_binary(),
        ),
        scores=scores.astype(np.float64),
        lengths=lengths,
        byte_ids=byte_ids,
        unknown_id=processor.unk_id(),
        adds_space=normalised.startswith(" "),
        pieces_cross_words=any(
            b" " in surfaces[piece_id].lstrip(b" ") for piece_id in normal_ids
        ),
        normaliser=(
            None if normalised.removeprefix(" ") == _NORMALISER_PROBE else processor
        ),
    )


def encode_documents(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Encode each document, returning ``doc_id``, ``ids``, ``n_tokens``, ``n_byte_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text. A null or empty text has no ids. Ties between
    segmentations are broken in favour of the longer last piece.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_byte = np.isin(np.arange(len(model.surfaces)), model.byte_ids)
        encoder = model.word_encoder()
        is_byte[model.unknown_id] = False
        for chunk in chunk_by_text_bytes(batches, _ENCODE_BATCH_BYTES):
            ids = model.encode(chunk["text"], encoder)
            offsets = ids.offsets.to_numpy().astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": ids,
                    "n_tokens": np.diff(offsets),
                    "n_byte_tokens": segment_sums(
                        is_byte[ids.values.to_numpy()], offsets
                    ),
                    "round_trip": pc.equal(
                        model.decode(ids), chunk["text"].cast(pa.large_binary())
                    ),
                }
            )

    schema = "doc_id long, ids array<int>, n_tokens long, n_byte_tokens long, round_trip boolean"
    return select_keyed_texts(docs).drop("doc_hash").mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    A null or empty array decodes to an empty string. Control ids are skipped, null or out-of-range ids become
    ``UNKNOWN_TEXT``, and fallback bytes that are not valid UTF-8 become U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in balanced_slices(
                batch["ids"].value_lengths().to_numpy(), CHUNK_BYTES
            ):
                texts = model.decode(batch["ids"][row_slice]).cast(pa.binary())
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    ids = F.coalesce(F.col("ids").cast("array<long>"), F.array()).alias("ids")
    decoded = encoded.select(F.col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, "doc_id long, text binary"
    )
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))
