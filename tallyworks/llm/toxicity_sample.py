"""Downweight near-duplicate texts so they do not bias the toxicity model, without dropping any labelled rows.

Otherwise every word of a toxic text that was duplicated a thousand times would look toxic. Everything here runs on the
size-limited training sample, so the window partitions and the broadcast are bounded too.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.batches import run_offsets, chunk_by_text_bytes
from tallyworks.llm.components import find_component_roots
from tallyworks.llm.ngrams import hash_ngrams, hash_words
from tallyworks.sources.tables import checkpoint

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

_HASHES = 64
_HASHES_PER_BAND = 4
_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 32, size=_HASHES, dtype=np.uint32) | 1
)


def _compute_minhash_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each text's MinHash signature. Texts shorter than one shingle use their text hash in every position."""
    for chunk in chunk_by_text_bytes(batches, 1 << 20):
        signatures = np.repeat(chunk["text_hash"].to_numpy()[:, None], _HASHES, axis=1)
        for hashes, doc_indices in list(
            hash_ngrams(*hash_words(chunk["text"]), SHINGLE_WORDS)
        )[SHINGLE_WORDS - 1 :]:
            shingles = (hashes >> np.uint64(32)).astype(np.uint32)
            starts = run_offsets(doc_indices)[:-1]
            for column, multiplier in enumerate(_MULTIPLIERS):
                signatures[doc_indices[starts], column] = np.minimum.reduceat(
                    shingles * multiplier, starts
                ).view(np.int32)
        signature_array = pa.ListArray.from_arrays(
            np.arange(0, signatures.size + 1, _HASHES), signatures.ravel()
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "signature": signature_array})


def _find_duplicate_clusters(sample: DataFrame) -> DataFrame:
    """Return ``doc_id``, cluster id (``family``) and cluster ``size`` for texts that have near duplicates.

    LSH banding generates candidate pairs, which are then filtered by signature similarity.
    """
    texts = sample.select("doc_id", "text", F.hash("text").alias("text_hash"))
    signatures = checkpoint(
        texts.mapInArrow(
            _compute_minhash_signatures, "doc_id long, signature array<int>"
        )
    )
    band_starts = range(1, _HASHES, _HASHES_PER_BAND)
    band = F.explode(
        F.array(
            *(
                F.xxhash64(F.lit(start), F.slice("signature", start, _HASHES_PER_BAND))
                for start in band_starts
            )
        )
    )
    min_node = F.min("node").over(Window.partitionBy("band")).alias("parent")
    candidates = signatures.select(
        F.col("doc_id").alias("node"), band.alias("band")
    ).select("node", min_node)

    pairs = (
        candidates.filter("parent < node")
        .distinct()
        .join(signatures.toDF("node", "own"), "node")
    )
    n_matches = F.size(
        F.filter(
            F.zip_with("own", "other", lambda a, b: a == b), lambda is_match: is_match
        )
    )
    edges = pairs.join(signatures.toDF("parent", "other"), "parent").filter(
        n_matches >= MIN_SIMILARITY * _HASHES
    )
    members = (
        find_component_roots(edges)
        .selectExpr("explode(array(node, root)) AS doc_id", "root AS family")
        .distinct()
    )
    return checkpoint(
        members.withColumn("size", F.count("*").over(Window.partitionBy("family")))
    )


def downweight_near_duplicates(sample: DataFrame) -> DataFrame:
    """Add a ``weight`` and the words to train on (``own_words``) to every row of a materialised sample with unique ids.

    Weights sum to 1 within each near-duplicate cluster. Words shared by most of a cluster are attributed only to its
    first document, and the other members keep only their remaining words.
    """
    clustered = sample.join(
        F.broadcast(_find_duplicate_clusters(sample)), "doc_id", "left"
    )
    words = F.split("text", r"\s+")
    cluster_words = clustered.filter("size > 1").select(
        "family", "size", F.explode(F.array_distinct(words)).alias("word")
    )
    majority_words = (
        cluster_words.groupBy(cluster_words.columns).count().filter("2 * count > size")
    )
    shared_words = checkpoint(
        majority_words.groupBy("family").agg(F.collect_list("word").alias("shared"))
    )

    is_duplicate = F.coalesce(F.col("family") != F.col("doc_id"), F.lit(False))
    remaining_words = F.array_join(
        F.array_except(words, F.coalesce("shared", F.array())), " "
    )
    duplicates = (
        clustered.filter(is_duplicate)
        .join(shared_words, "family", "left")
        .withColumn("own_words", remaining_words)
        .drop("shared")
    )
    combined = (
        clustered.filter(~is_duplicate)
        .withColumn("own_words", F.col("text"))
        .unionByName(duplicates)
    )
    return combined.select(
        *sample.columns, "own_words", (1 / F.coalesce("size", F.lit(1))).alias("weight")
    )
