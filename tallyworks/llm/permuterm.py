"""Find words at edit distance 1 using a sorted permuterm index (Garfield, 1976).

Each word gets a terminator and is expanded into all its rotations: ``cart`` gives ``cart$``, ``art$c``, ``rt$ca``,
``t$car`` and ``$cart``. Rotating the edited character to the end and dropping it leaves a prefix: ``t$ca`` for the r.
In sorted order, that prefix's range starts with the deletion (``t$ca`` is ``cat``), and the rotations that are one
character longer are the substitutions (``t$cas`` is ``cast``).

Each rotation is therefore indexed under two keys: itself, and itself without its last character. Sorting groups the
entries by key, and a single scan finds each entry's neighbour count and best-ranked neighbour in its group. Group size
is bounded by the alphabet size plus one, however similar the words are, and word pairs are never materialized.
"""

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Neither byte occurs in UTF-8.
TERMINATOR = b"\xff"
_DIGEST_MARK = b"\xfe"

# Longer prefixes and suffixes are replaced by a digest, so cost is linear rather than quadratic in word length.
_MAX_LITERAL_LENGTH = 32

# Entry roles: the key is the full rotation, or omits a character that starts or continues a run of equal characters.
WHOLE, SKIPS_FIRST, SKIPS_REPEAT = range(3)

_ENTRY_SCHEMA = pa.schema(
    {"prefix": pa.binary(), "role": pa.int8(), "rank": pa.int64()}
)
_ENTRIES_PER_BATCH = 100_000


def _prefix_digests(characters: Iterable[str]) -> Iterator[bytes]:
    """Yield a digest for each prefix longer than ``_MAX_LITERAL_LENGTH``."""
    hasher = blake2b(digest_size=16)
    for length, character in enumerate(characters, 1):
        hasher.update(character.encode())
        if length > _MAX_LITERAL_LENGTH:
            yield _DIGEST_MARK + hasher.digest()


def rotations(word: str) -> Iterator[tuple[bytes, int]]:
    """Yield the (prefix, role) index entries for a word."""
    length = len(word)
    literal_lengths = range(min(len(word), _MAX_LITERAL_LENGTH) + 1)
    prefixes = [word[:n].encode() for n in literal_lengths]
    suffixes = [word[length - n :].encode() for n in literal_lengths]
    if length > _MAX_LITERAL_LENGTH:
        prefixes += _prefix_digests(word)
        suffixes += _prefix_digests(reversed(word))
    for split_at, suffix in enumerate(reversed(suffixes)):
        yield suffix + TERMINATOR + prefixes[split_at], WHOLE
        if split_at:
            is_repeat = split_at > 1 and word[split_at - 1] == word[split_at - 2]
            yield suffix + TERMINATOR + prefixes[split_at - 1], (
                SKIPS_REPEAT if is_repeat else SKIPS_FIRST
            )


def _generate_rotation_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    words = (
        pair
        for batch in batches
        for pair in zip(batch["word"].to_pylist(), batch["rank"].to_pylist())
    )
    entries = (
        (prefix, role, rank) for word, rank in words for prefix, role in rotations(word)
    )
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_ENTRY_SCHEMA)


def build_permuterm_index(words: DataFrame) -> DataFrame:
    """Return the ``prefix``, ``role`` and ``rank`` of every index entry, range-partitioned and sorted by prefix."""
    entries = words.select("word", "rank").mapInArrow(
        _generate_rotation_batches, "prefix binary, role tinyint, rank long"
    )
    return entries.repartitionByRange("prefix").sortWithinPartitions("prefix", "rank")


def find_similar_words(words: DataFrame) -> DataFrame:
    """Return each word's ``rank``, neighbour count (``n_near``) and lowest neighbour rank (``best_rank``).

    Words and ranks must be unique and non-null. Two words are neighbours if they differ by one inserted, deleted or
    substituted code point, and words without neighbours are omitted. Deleting any character from a run of equal
    characters gives the same word, so only the first is counted.
    """
    role = F.col("role")
    frame_bounds = (Window.unboundedPreceding, Window.unboundedFollowing)
    prefix_window = (
        Window.partitionBy("prefix").orderBy("rank").rowsBetween(*frame_bounds)
    )
    aggregates = {
        "members": F.count("*"),
        "shorter": F.count_if(role == WHOLE),
        "longer": F.count_if(role == SKIPS_FIRST),
        "first": F.first("rank"),
        "second": F.nth_value("rank", 2),
    }
    entries = build_permuterm_index(words).withColumns(
        {name: agg.over(prefix_window) for name, agg in aggregates.items()}
    )
    deletion_count = F.when(role == SKIPS_FIRST, F.col("shorter")).otherwise(0)
    neighbour_count = F.when(role == WHOLE, F.col("longer")).otherwise(
        F.expr("members - shorter - 1") + deletion_count
    )
    return (
        entries.filter("members > 1")
        .groupBy("rank")
        .agg(
            F.sum(neighbour_count).alias("n_near"),
            F.min(F.expr("if(rank = first, second, first)")).alias("best_rank"),
        )
    )
