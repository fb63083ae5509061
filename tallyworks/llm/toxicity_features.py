"""Dense features for the toxicity model. Runs on executors and processes each distinct word once per batch."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.batches import (
    WHITESPACE,
    byte_lookup_table,
    parent_indices,
    to_byte_buffer,
    split_words,
    segment_sums,
)

# Common English insults and obscenities. These match even when there is too little labelled data to learn them.
SEED_LEXICON = """
    arsehole asshole assholes bastard bastards bitch bitches bullshit crap cretin cunt dickhead disgusting douchebag
    dumb dumbass filth fool fuck fucker fucking garbage idiot idiots imbecile jackass jerk loser losers moron morons
    motherfucker pathetic prick scum scumbag shit slut stupid trash twat ugly vermin wanker whore worthless
""".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves you're youre you'll you've u ur
    du dich dir dein deine euch tu toi ton tes vous votre tú tus usted ustedes vosotros
""".split()

# A lexicon holds whole words, and stems of these lengths followed by an asterisk. Each term has a strength.
STEM_LENGTHS = (4, 5, 6, 7)
WEAK, STRONG = 1, 2

SECOND_PERSON_WINDOW = 4

_LEXICONS = ("any", "seed", "strong_word", "weak_word", "strong_stem", "weak_stem")
FEATURES = (
    *(
        f"{lexicon}_{measure}"
        for lexicon in _LEXICONS
        for measure in ("hits", "density")
    ),
    "n_words",
    "second_person_rate",
    "second_person_proximity",
    "addressed_hits",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
)

_SEPARATORS = WHITESPACE + b'",/:;<>?()[]{}|'
_EDGE_PUNCTUATION = string.punctuation + "«»‘’“”…¡¿"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_REPEATED_LETTERS = "|".join(letter * 3 for letter in string.ascii_lowercase)


def _deobfuscate(token: str) -> str:
    """Normalise an obfuscated token such as ``1d10t``, ``$cum``, ``m.o.r.o.n`` or ``looooser``."""
    letters = filter(
        str.isalpha, token.rstrip(_EDGE_PUNCTUATION).translate(_LEETSPEAK_TABLE)
    )
    return re.sub(r"(.)\1\1++", r"\1", "".join(letters))


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: ``tokens`` index the distinct words, each with a normalised form and two flags."""

    tokens: np.ndarray
    offsets: np.ndarray
    plain: pa.Array
    obfuscated: np.ndarray
    shouted: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize, lowercase and deobfuscate non-null texts."""
        words, offsets = split_words(texts, _SEPARATORS)
        vocab = words.dictionary.cast(pa.string())
        lowered = pc.utf8_lower(vocab)
        trimmed = pc.utf8_trim(lowered, _EDGE_PUNCTUATION)
        has_mixed_chars = _to_numpy_mask(pc.utf8_is_lower(trimmed)) & ~_to_numpy_mask(
            pc.utf8_is_alpha(pc.replace_substring(trimmed, "'", ""))
        )
        is_obfuscated = has_mixed_chars | _to_numpy_mask(
            pc.match_substring_regex(lowered, rf"^\$[a-z]|{_REPEATED_LETTERS}")
        )
        deobfuscated = pa.array(
            map(_deobfuscate, lowered.filter(is_obfuscated).to_pylist()), pa.string()
        )
        is_all_caps = _to_numpy_mask(pc.utf8_is_upper(vocab)) & (
            pc.binary_length(trimmed).to_numpy() > 2
        )
        return cls(
            words.indices.to_numpy(),
            offsets,
            pc.replace_with_mask(trimmed, is_obfuscated, deobfuscated),
            is_obfuscated,
            is_all_caps,
        )

    def stems(self) -> list[pa.Array]:
        """Return the stem term of every distinct word for each stem length, or null where the word is too short."""
        lengths = pc.utf8_length(self.plain)
        return [
            pc.if_else(
                pc.greater_equal(lengths, n),
                pc.utf8_replace_slice(self.plain, n, 1 << 31, "*"),
                None,
            )
            for n in STEM_LENGTHS
        ]


def count_terms(texts: pa.Array, is_toxic: np.ndarray) -> pa.RecordBatch:
    """Count the ``documents`` that contain each word and stem, and how many of them are ``toxic``."""
    words = Words.of(texts)
    doc_indices = parent_indices(words.offsets)
    count_batches = []
    for terms in (words.plain, *words.stems()):
        encoded = terms.dictionary_encode()
        term_ids = (
            encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[words.tokens]
        )
        pairs = np.sort((term_ids << 32 | doc_indices)[term_ids >= 0])
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        term_occurrences = (pairs >> 32, (pairs >> 32)[is_toxic[pairs & 0xFFFFFFFF]])
        doc_freqs = [
            np.bincount(ids, minlength=len(encoded.dictionary))
            for ids in term_occurrences
        ]
        count_batches.append(
            pa.record_batch(
                [encoded.dictionary, *doc_freqs], ["term", "documents", "toxic"]
            )
        )
    return pa.concat_batches(count_batches)


def _distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in the same document."""
    distance = np.full(len(positions), np.inf)
    for shift in (-1, 0) if len(targets) else ():
        nearest = targets.take(np.searchsorted(targets, positions) + shift, mode="clip")
        gap = np.where(
            doc_indices[nearest] == doc_indices[positions],
            np.abs(nearest - positions),
            np.inf,
        )
        distance = np.minimum(distance, gap)
    return distance


def dense_features(
    texts: pa.Array, terms: pa.Array, strengths: np.ndarray
) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text using the learned lexicon. A text without words has no hits."""
    words = Words.of(texts)
    doc_indices = parent_indices(words.offsets)
    n_words = np.diff(words.offsets)
    data, byte_offsets = to_byte_buffer(texts)

    def lookup_strength(candidates: pa.Array) -> np.ndarray:
        return np.append(strengths, 0)[
            pc.index_in(candidates, terms).fill_null(-1).to_numpy()
        ]

    def count_hits(vocab_mask: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices[vocab_mask[words.tokens]], minlength=len(texts))

    def word_rate(vocab_mask: np.ndarray) -> np.ndarray:
        return count_hits(vocab_mask) / np.maximum(n_words, 1)

    def byte_rate(chars: str) -> np.ndarray:
        positions = np.flatnonzero(byte_lookup_table(chars.encode())[data])
        return np.diff(np.searchsorted(positions, byte_offsets)) / np.maximum(
            np.diff(byte_offsets), 1
        )

    is_seed = _to_numpy_mask(pc.is_in(words.plain, pa.array(SEED_LEXICON)))
    word_strength = lookup_strength(words.plain)
    stem_strength = np.max([lookup_strength(stems) for stems in words.stems()], axis=0)
    is_offensive = is_seed | (word_strength == STRONG) | (stem_strength == STRONG)
    lexicon_masks = (
        is_offensive,
        is_seed,
        word_strength == STRONG,
        word_strength >= WEAK,
        stem_strength == STRONG,
        stem_strength >= WEAK,
    )

    is_second_person = _to_numpy_mask(pc.is_in(words.plain, pa.array(SECOND_PERSON)))
    hit_positions = np.flatnonzero(is_offensive[words.tokens])
    distance = _distance_to_nearest(
        hit_positions, np.flatnonzero(is_second_person[words.tokens]), doc_indices
    )
    proximity = np.zeros(len(texts))
    np.maximum.at(proximity, doc_indices[hit_positions], 1 / np.maximum(distance, 1))

    features = {
        "n_words": n_words,
        "second_person_rate": word_rate(is_second_person),
        "second_person_proximity": proximity,
        "addressed_hits": segment_sums(
            distance <= SECOND_PERSON_WINDOW,
            np.searchsorted(hit_positions, words.offsets),
        ),
        "capital_rate": byte_rate(string.ascii_uppercase),
        "shouted_word_rate": word_rate(words.shouted),
        "punctuation_rate": byte_rate(string.punctuation),
        "exclamation_rate": byte_rate("!?"),
        "obfuscation_rate": word_rate(words.obfuscated),
        "obfuscated_hits": count_hits(words.obfuscated & is_offensive),
    }
    for name, vocab_mask in zip(_LEXICONS, lexicon_masks, strict=True):
        features |= {
            f"{name}_hits": (hits := count_hits(vocab_mask)),
            f"{name}_density": hits / np.maximum(n_words, 1),
        }
    return np.column_stack([features[name] for name in FEATURES])
