"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonring search (Qin and Xiao, 2018).

A fingerprint is treated as a ring of m bit segments. If two fingerprints are within Hamming distance t, there is a
segment from which every chain of l consecutive segments differs in at most ``l * t / m`` bits. With m = t + 1 the
first segment of that chain must match exactly, so it serves as the shuffle key. Longer chains then prune the candidate
pairs within each bucket, and the full Hamming distance is computed only for the remaining pairs.

Oversized buckets are split recursively before the search. Their fingerprints share one segment, so the same principle
applies to the ring of remaining bits. Fingerprints are distinct, so splitting terminates, and no match is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    to_byte_strings,
    parent_indices,
    run_offsets,
    chunk_by_text_bytes,
    rebatch_by_key,
)
from tallyworks.llm.components import find_component_roots, contract_to_stars
from tallyworks.llm.corpus import (
    KEY,
    broadcast_if_small,
    select_keyed_rows,
    select_keyed_texts,
    materialize,
    exclude_documents,
)
from tallyworks.operators.joins import semi_join
from tallyworks.operators.rows import first_row_per_key
from tallyworks.sources.tables import checkpoint

_BITS = 64
_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in words, maximum Hamming distance for a match, and maximum rows per bucket."""

    shingle_words: int = 3
    max_distance: int = 3
    bucket_rows: int = 512

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance < _BITS
            or self.bucket_rows < 1
        ):
            raise ValueError(f"Out of range: {self}")

    @property
    def segments(self) -> int:
        """Minimum number of segments that guarantees near-duplicates share at least one."""
        return self.max_distance + 1

    def budget(self, chain_length: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of the given length."""
        return chain_length * self.max_distance // self.segments


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's key and 64-bit ``fingerprint``, whose bits are those set in over half of its shingle hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than ``shingle_words`` forms a single
    shingle. Null texts and texts with no words have fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_bytes(batches):
            packed = b"".join(
                _fingerprint(text, shingle_words)
                for text in to_byte_strings(chunk["text"])
            )
            yield chunk.select(KEY).append_column(
                "fingerprint", pa.array(np.frombuffer(packed, np.int64))
            )

    return select_keyed_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id long, doc_hash long, fingerprint long"
    )


def _low_bits(value: Column, bits: int) -> Column:
    return value if bits == _BITS else value.bitwiseAND((1 << bits) - 1)


def _start_chains(df: DataFrame, width: int, segments: int) -> DataFrame:
    """Emit one row per segment, with ``ring`` rotated to start at that segment and the segment hashed into ``bucket``."""
    ring_size = width * segments
    ring_bits = _low_bits(F.col("ring"), ring_size)
    high_bits = F.col("ring").bitwiseXOR(ring_bits)
    rotations = [
        _low_bits(
            F.shiftrightunsigned(ring_bits, shift).bitwiseOR(
                F.shiftleft(ring_bits, ring_size - shift)
            ),
            ring_size,
        ).bitwiseOR(high_bits)
        for shift in range(width, ring_size, width)
    ]
    rotated = df.select(
        "fingerprint",
        "bucket",
        F.posexplode(F.array("ring", *rotations)).alias("start", "ring"),
    )
    bucket = F.xxhash64("bucket", "start", _low_bits(F.col("ring"), width))
    return rotated.select(
        "fingerprint", "ring", bucket.alias("bucket"), F.lit(width).alias("width")
    )


def _build_bounded_buckets(
    distinct_fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Assign fingerprints to size-bounded buckets so that every matching pair is a candidate in at least one."""
    df = distinct_fingerprints.select(
        "fingerprint", F.col("fingerprint").alias("ring"), F.lit(0).alias("bucket")
    )
    remaining_bits, bounded_dfs = _BITS, []
    while True:
        width = remaining_bits // config.segments
        df = _start_chains(df, width, config.segments)
        remaining_bits = remaining_bits - width
        oversized = broadcast_if_small(
            df.groupBy("bucket")
            .count()
            .filter(F.col("count") > config.bucket_rows)
            .select("bucket")
        )
        if remaining_bits < config.segments or oversized.isEmpty():
            return reduce(DataFrame.unionByName, bounded_dfs, df)
        bounded_dfs.append(df.join(oversized, "bucket", "left_anti"))
        rows_to_split = df.join(oversized, "bucket", "left_semi")
        df = checkpoint(
            rows_to_split.withColumn("ring", F.shiftrightunsigned("ring", width))
        )


def candidate_pairs(
    buckets: np.ndarray, rings: np.ndarray, widths: np.ndarray, config: SimHashConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that share a bucket and pass every chain filter. Rows must be sorted by bucket."""
    lengths = range(2, config.segments)
    chains = [
        rings & ((np.uint64(1) << (length * widths).astype(np.uint64)) - np.uint64(1))
        for length in lengths
    ]
    bucket_offsets = run_offsets(buckets)
    rows = np.arange(len(buckets))
    remaining_in_bucket = bucket_offsets[1:][parent_indices(bucket_offsets)] - rows - 1
    for gap in count(1):
        rows = rows[remaining_in_bucket[rows] >= gap]
        left = rows
        for length, chain in zip(lengths, chains):
            left = left[
                np.bitwise_count(chain[left] ^ chain[left + gap])
                <= config.budget(length)
            ]
        yield left, left + gap
        if not len(rows):
            return


def _link_buckets(
    batches: Iterator[pa.RecordBatch], config: SimHashConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        fingerprints = batch["fingerprint"].to_numpy()
        rings = batch["ring"].to_numpy().view(np.uint64)
        edges = []
        for pair_indices in candidate_pairs(
            batch["bucket"].to_numpy(), rings, batch["width"].to_numpy(), config
        ):
            pairs = fingerprints[np.stack(pair_indices)]
            edges.append(
                pairs[
                    :,
                    np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                    <= config.max_distance,
                ]
            )
        yield pa.record_batch(
            list(contract_to_stars(*np.hstack(edges))), ["node", "parent"]
        )


def group_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``component_id``, ``component_size`` (in rows) and ``is_first``.

    Near-duplicates are grouped into connected components. ``component_id`` is the smallest ``doc_id`` in the
    component, and is null only if all ids are null. That document is flagged ``is_first``, with ties broken by text
    hash. Texts with no words have fingerprint 0 and are matched like any other. Fingerprints are deduplicated before
    the search and each task emits a spanning forest of its edges, so no component is ever expanded into all its pairs.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, config.shingle_words), "fingerprints"
    )
    buckets = _build_bounded_buckets(
        checkpoint(fingerprints.select("fingerprint").distinct()), config
    )
    sorted_buckets = buckets.repartition("bucket").sortWithinPartitions("bucket")
    roots = find_component_roots(
        sorted_buckets.mapInArrow(
            partial(_link_buckets, config=config), "node long, parent long"
        )
    )
    with_roots = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = checkpoint(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *KEY)
    components = checkpoint(
        members.groupBy("root").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("component_size")
        )
    )
    return members.join(components, "root").select(
        *KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per component, with all columns: its first document, even if that row is duplicated."""
    grouped = group_near_duplicates(docs, config).filter("component_size > 1")
    duplicate_keys = checkpoint(
        grouped.groupBy(*KEY, "is_first").count().filter("not is_first or count > 1")
    )
    duplicated_first_rows = semi_join(
        select_keyed_rows(docs),
        broadcast_if_small(duplicate_keys.filter("is_first")),
        KEY,
    )
    deduplicated = first_row_per_key(
        duplicated_first_rows, KEY, [F.xxhash64(F.col("doc").cast("string"))]
    )
    return exclude_documents(docs, duplicate_keys).union(deduplicated.select("doc.*"))
