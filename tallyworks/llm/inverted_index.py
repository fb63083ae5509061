"""A persistent positional inverted index with phrase and proximity search.

Each input partition is indexed in segments of a few megabytes. Word positions run across a whole segment, and each
term has one row per segment with its delta-encoded positions. Building the index therefore needs no shuffle, and the
postings of frequent words are spread over all segments instead of skewing one task.

Each row also lists the words that follow its term in that segment. A search routes a phrase only to the segments that
contain its rarest bigram, which is far more selective than a single word, and fetches only the posting lists those
phrases need. Within a segment, candidate starts are the rarest term's positions minus its offset in the phrase. They
are filtered against the other posting lists, rarest first. A task holds one segment's posting lists in memory while
streaming its phrases.
"""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    to_byte_strings,
    balanced_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_words,
    stream_groups,
    chunk_by_text_bytes,
)
from tallyworks.llm.corpus import (
    KEY,
    is_broadcastable,
    broadcast_if_small,
    select_keyed_texts,
)
from tallyworks.operators.ranking import sort_and_number_rows
from tallyworks.sources.folders import is_write_complete
from tallyworks.sources.tables import MARK_SUCCESS_CONFIG_KEY, checkpoint

SEGMENT_BYTES = 8 << 20

_CANDIDATES_PER_BATCH = 1 << 20

# A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z is lower-cased.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Sentinel term whose row lists a segment's documents; its gaps are their word counts.
_DIRECTORY_TERM = ""

# A following word is stored as its masked CRC-32. The wildcard matches any following word, or none.
_FOLLOWER_MASK = (1 << 24) - 1
_ANY_FOLLOWER = -1

_POSTINGS_SCHEMA = "segment long, term string, gaps array<int>, followers array<int>, doc_id array<long>, doc_hash array<long>"
_MATCHES_SCHEMA = (
    "doc_id long, doc_hash long, phrase string, start long, end long, extra_words long"
)


def extract_words(text: Column) -> Column:
    """Tokenise text into words using the same rules as the index."""
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(_WORD),
        0,
    )


def _build_postings_batch(
    segment: int, terms: pa.Array, gaps: pa.Array, followers: pa.Array, keys: list
) -> pa.RecordBatch:
    columns = [
        pa.repeat(segment, len(terms)),
        terms.cast(pa.string()),
        gaps,
        followers,
        *keys,
    ]
    return pa.record_batch(columns, ["segment", "term", "gaps", "followers", *KEY])


def _position_gaps(term_ids: np.ndarray) -> pa.Array:
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
    offsets = lengths_to_offsets(np.bincount(term_ids))
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    return pa.ListArray.from_arrays(offsets, gaps)


def _build_follower_lists(term_ids: np.ndarray, vocab: pa.Array) -> pa.Array:
    hashes = (
        np.fromiter(map(zlib.crc32, to_byte_strings(vocab)), np.int64) & _FOLLOWER_MASK
    )
    bigrams = np.sort(term_ids[:-1] << 32 | hashes[term_ids[1:]])
    bigrams = bigrams[np.diff(bigrams, prepend=-1) != 0]
    return pa.ListArray.from_arrays(
        np.searchsorted(bigrams, np.arange(len(vocab) + 1) << 32),
        bigrams.astype(np.int32),
    )


def _invert_segment(segment: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words, doc_offsets = split_words(pc.ascii_lower(docs["text"]), _SEPARATORS)
    directory_columns = np.diff(doc_offsets).astype(np.int32), *(
        docs[name] for name in KEY
    )
    lengths, *keys = (
        pa.ListArray.from_arrays([0, len(docs)], values) for values in directory_columns
    )
    yield _build_postings_batch(
        segment, pa.array([_DIRECTORY_TERM]), lengths, pa.nulls(1, lengths.type), keys
    )

    term_ids = words.indices.to_numpy().astype(np.int64)
    null_keys = [pa.nulls(len(words.dictionary), pa.list_(pa.int64()))] * len(KEY)
    yield _build_postings_batch(
        segment,
        words.dictionary,
        _position_gaps(term_ids),
        _build_follower_lists(term_ids, words.dictionary),
        null_keys,
    )


def _phrase_filter_keys(phrases: DataFrame, slop: int) -> DataFrame:
    """Return each phrase's filter keys (``sign``) and how many must be probed to miss no match (``enough``).

    The keys are bigram hashes, and each inserted word breaks one bigram. If ``slop`` insertions could break them all,
    unigrams are used instead.
    """
    use_bigrams = F.size("words") - 1 > slop
    tokens = phrases.withColumn("words", F.split("phrase", " ")).select(
        "*", F.posexplode("words").alias("at", "term")
    )
    follower_hash = (
        F.crc32(F.get("words", F.col("at") + 1)).bitwiseAND(_FOLLOWER_MASK).cast("int")
    )
    ngrams = tokens.withColumn(
        "follower", F.when(use_bigrams, follower_hash).otherwise(_ANY_FOLLOWER)
    )
    n_required = F.when(use_bigrams, slop + 1).otherwise(1).alias("enough")
    return ngrams.filter("follower IS NOT NULL").select(
        "phrase", F.xxhash64("term", "follower").alias("sign"), n_required
    )


class _Segment:
    """A subset of one segment's posting lists, packed into a single sorted array of ``term_id << 32 | position``."""

    def __init__(self, posting_lists: pa.RecordBatch):
        self.terms = posting_lists["term"]
        gaps = posting_lists["gaps"]
        self.sizes = gaps.value_lengths().to_numpy().astype(np.int64)
        self.offsets = lengths_to_offsets(self.sizes)
        prefix_sums = lengths_to_offsets(gaps.flatten().to_numpy())
        shifts = (np.arange(len(gaps)) << 32) - prefix_sums[self.offsets[:-1]]
        self.postings = np.append(
            prefix_sums[1:] + np.repeat(shifts, self.sizes), len(gaps) << 32
        )

        directory_idx = pc.index(self.terms, _DIRECTORY_TERM).as_py()
        self.documents = pa.record_batch(
            {name: posting_lists[name][directory_idx].values for name in KEY}
        )
        self.doc_offsets = np.append(0, self.positions(np.array([directory_idx])))

    def search(self, phrases: pa.Array, slop: int) -> Iterator[pa.RecordBatch]:
        """Yield phrase matches in bounded batches with schema ``_MATCHES_SCHEMA``."""
        words = pc.split_pattern(phrases, " ")
        term_ids = (
            pc.index_in(words.flatten(), self.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        lengths = words.value_lengths().to_numpy()
        for length in np.unique(lengths):
            phrase_idx = np.flatnonzero(lengths == length)
            term_matrix = term_ids[
                lengths_to_offsets(lengths)[phrase_idx, None] + np.arange(length)
            ]
            has_all_terms = (term_matrix >= 0).all(axis=1)
            for matches in self.find(term_matrix[has_all_terms], slop):
                yield self._in_documents(
                    phrases.take(phrase_idx[has_all_terms][matches[:, 0]]),
                    length,
                    *matches.T[1:],
                )

    def _in_documents(
        self, phrases: pa.Array, length: int, start: np.ndarray, end: np.ndarray
    ) -> pa.RecordBatch:
        """Convert matches to document-relative word offsets, dropping those that cross a document boundary."""
        doc_idx = np.searchsorted(self.doc_offsets, start, side="right") - 1
        span_columns = [
            start - self.doc_offsets[doc_idx],
            end - self.doc_offsets[doc_idx],
            end - start - length,
        ]
        columns = [*self.documents.take(doc_idx).columns, phrases, *span_columns]
        matches = pa.record_batch(
            columns, [*KEY, "phrase", "start", "end", "extra_words"]
        )
        return matches.filter(end <= self.doc_offsets[doc_idx + 1])

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated positions of the given terms."""
        return (
            self.postings[concat_ranges(self.offsets[term_ids], self.sizes[term_ids])]
            & 0xFFFFFFFF
        )

    def next_position(
        self, term_ids: np.ndarray, min_position: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_position``, or a value far past the segment if none."""
        return self.postings[
            np.searchsorted(self.postings, (term_ids << 32) + min_position)
        ] - (term_ids << 32)

    def find(self, term_ids: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield (phrase index, start, end) rows for equal-length phrases, given as a matrix of term ids."""
        rarity_order = np.argsort(self.sizes[term_ids], axis=1, kind="stable")
        rarest_terms = term_ids[np.arange(len(term_ids)), rarity_order[:, 0]]
        for chunk in balanced_slices(
            self.sizes[rarest_terms] * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            phrase_idx = chunk.start + parent_indices(
                lengths_to_offsets(self.sizes[rarest_terms[chunk]])
            )
            starts = (
                self.positions(rarest_terms[chunk]) - rarity_order[phrase_idx, 0]
            )[:, None] - np.arange(slop + 1)
            candidates = np.sort((phrase_idx[:, None] << 32 | starts)[starts >= 0])
            phrase_idx, start = np.divmod(
                candidates[np.diff(candidates, prepend=-1) != 0], 1 << 32
            )
            for offsets in rarity_order.T[1:]:
                min_position = start + offsets[phrase_idx]
                in_range = (
                    self.next_position(
                        term_ids[phrase_idx, offsets[phrase_idx]], min_position
                    )
                    <= min_position + slop
                )
                phrase_idx = phrase_idx[in_range]
                start = start[in_range]
            yield self._in_order(term_ids, phrase_idx, start, slop)

    def _in_order(
        self, term_ids: np.ndarray, phrase_idx: np.ndarray, start: np.ndarray, slop: int
    ) -> np.ndarray:
        """Keep the candidates whose words occur in order within ``slop``. Every word must already be in range."""
        if not slop:
            return np.column_stack((phrase_idx, start, start + term_ids.shape[1]))
        end = start
        for offset, column in enumerate(term_ids.T):
            end = self.next_position(column[phrase_idx], end) + 1
            within_slop = end - start - offset - 1 <= (slop if offset else 0)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
            end = end[within_slop]
        return np.column_stack((phrase_idx, start, end))


def _search_segments(
    batches: Iterator[pa.RecordBatch], slop: int
) -> Iterator[pa.RecordBatch]:
    """Yield matches from rows grouped by segment. Posting lists (null ``phrase``) must precede a segment's phrases."""
    for segment_batches in stream_groups(batches, "segment"):
        posting_batches, segment = [], None
        for batch in segment_batches:
            if list_count := batch["phrase"].null_count:
                posting_batches.append(batch[:list_count])
            if list_count < len(batch):
                segment = segment or _Segment(pa.concat_batches(posting_batches))
                yield from segment.search(batch["phrase"][list_count:], slop)


@dataclass(frozen=True)
class PositionalIndex:
    """An index stored in ``folder``. It can be searched repeatedly without the source texts."""

    spark: SparkSession
    folder: str

    def postings(self) -> DataFrame:
        """Read the stored postings. A partially written index is rejected because searching it would miss matches."""
        if not is_write_complete(self.spark, self.folder):
            raise FileNotFoundError(f"{self.folder} holds no finished index.")
        return self.spark.read.schema(_POSTINGS_SCHEMA).parquet(self.folder)

    def documents(self) -> DataFrame:
        """Return the key and ``n_words`` of each indexed row."""
        docs = (
            self.postings()
            .filter(F.col("term") == _DIRECTORY_TERM)
            .select(F.inline(F.arrays_zip(*KEY, "gaps")))
        )
        return docs.select(*KEY, F.col("gaps").cast("long").alias("n_words"))

    def probes(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Pair each ``phrase`` with every candidate ``segment`` that contains one of its rarest filter keys."""
        valid_phrases = (
            phrases.select("phrase")
            .filter(~F.array_contains(F.split("phrase", " "), ""))
            .distinct()
        )
        phrase_keys = _phrase_filter_keys(checkpoint(valid_phrases), slop)
        follower = F.explode(F.array_append("followers", _ANY_FOLLOWER))
        index_keys = (
            self.postings()
            .withColumn("follower", follower)
            .withColumn("sign", F.xxhash64("term", "follower"))
        )
        lookup_keys = broadcast_if_small(phrase_keys.select("sign").distinct())
        key_segments = checkpoint(
            index_keys.select("sign", "segment").join(lookup_keys, "sign", "left_semi")
        )

        key_counts = phrase_keys.join(
            checkpoint(key_segments.groupBy("sign").count()), "sign", "left"
        )
        rarest_keys = sort_and_number_rows(
            key_counts, [F.zeroifnull("count"), "sign"], by=["phrase"]
        ).filter("position <= enough")
        return (
            rarest_keys.join(key_segments, "sign")
            .select("segment", "phrase")
            .distinct()
        )

    def _lists_for(self, probes: DataFrame) -> DataFrame:
        """Fetch the posting lists for the probes' terms, also filtering by segment if the join keys can be broadcast.

        Terms are joined on their hash because it has a fixed width. The search tasks compare the actual terms.
        """
        term_hash = F.xxhash64("term").alias("term_hash")
        terms = probes.withColumn(
            "term", F.explode(F.array_append(F.split("phrase", " "), _DIRECTORY_TERM))
        )
        segment_terms = checkpoint(terms.select("segment", term_hash).distinct())
        lookup_keys = (
            F.broadcast(segment_terms)
            if is_broadcastable(segment_terms)
            else broadcast_if_small(segment_terms.select("term_hash").distinct())
        )
        posting_lists = self.postings().drop("followers").select("*", term_hash)
        return posting_lists.join(lookup_keys, lookup_keys.columns, "left_semi").drop(
            "term_hash"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find every occurrence of each ``phrase``, given as words from ``extract_words`` joined by single spaces.

        A match is the phrase's words in order, within one document, with at most ``slop`` other words among them.
        The shortest match at each start position is returned as the document's key, ``phrase``, ``start`` and ``end``
        word offsets, and ``extra_words`` (0 for an exact match). Null or empty phrases match nothing, phrases are
        deduplicated, and a row that was indexed twice matches twice.

        Each posting list is shuffled once to a single task, whose memory does not grow with the number of phrases.
        """
        probes = checkpoint(self.probes(phrases, slop))
        combined = self._lists_for(probes).unionByName(probes, allowMissingColumns=True)
        partitioned = combined.repartition("segment").sortWithinPartitions(
            "segment", F.col("phrase").isNotNull()
        )
        return partitioned.mapInArrow(
            partial(_search_segments, slop=slop), _MATCHES_SCHEMA
        )


def build_index(
    docs: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
) -> PositionalIndex:
    """Index every word of every row and write to ``folder``, which must not exist yet. Null texts have no words."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment = TaskContext.get().partitionId() << 32
        for segment, chunk in enumerate(
            chunk_by_text_bytes(batches, segment_bytes), first_segment
        ):
            yield from _invert_segment(segment, chunk)

    postings = select_keyed_texts(docs).mapInArrow(index_partition, _POSTINGS_SCHEMA)
    # Parquet v2 delta-encodes integers, which stores sorted values compactly.
    postings.write.options(
        **{MARK_SUCCESS_CONFIG_KEY: "true", "parquet.writer.version": "v2"}
    ).parquet(folder, compression="zstd")
    return PositionalIndex(docs.sparkSession, folder)
