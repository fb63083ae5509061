"""Storage format for a tokenized corpus: range-coded blocks of token ids, sorted by ascending ``doc_id``.

``packs`` contains one Parquet file per ``doc_id`` range, so Spark handles commits and task retries as for any table.
Each row is a pack: a group of complete documents, their token counts, and their token ids as one ``range_coder``
block (or several for a very long document). ``parts`` stores each file's global token offset and is written last.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    to_byte_strings,
    lengths_to_offsets,
    chunk_by_text_bytes,
)
from tallyworks.llm.cached_tokenizer import CachedTokenizer
from tallyworks.llm.corpus import sanitized_text
from tallyworks.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
    ids_checksum,
)
from tallyworks.operators.joins import broadcast_if_small

_PACKS_SCHEMA = "part int, offset long, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<binary>"
_POSITIONS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"

# Packs are large and already compressed. Small row groups let a file be split across tasks, each loading only a little.
_PACK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class TokenFormat:
    """End-of-document token id, maximum token ids per block, and target bytes of input text per file."""

    end_id: int
    block_ids: int = MAX_BLOCK_IDS
    text_bytes_per_file: int = 256 << 20


def _stored_lengths(docs: pa.RecordBatch) -> np.ndarray:
    return docs["ids"].value_lengths().to_numpy().astype(np.int64) + 1


def _rebatch_into_blocks(
    batches: Iterable[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Regroup documents into the largest batches that fit in one block. An oversized document gets its own batch."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while (
            n_docs := max(
                1,
                np.searchsorted(np.cumsum(_stored_lengths(buffer)), block_ids, "right"),
            )
        ) < len(buffer):
            yield buffer[:n_docs]
            buffer = buffer[n_docs:]
    if buffer is not None:
        yield buffer


def _compress_pack(
    docs: pa.RecordBatch, offset: int, token_format: TokenFormat
) -> pa.RecordBatch:
    """Compress consecutive documents into one pack that starts at token ``offset`` within its file."""
    ids = np.insert(
        docs["ids"].flatten().to_numpy(),
        np.cumsum(docs["ids"].value_lengths()),
        token_format.end_id,
    )
    blocks = np.split(
        ids, range(token_format.block_ids, len(ids), token_format.block_ids)
    )
    return pa.record_batch(
        {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "offset": [offset],
            "n_ids": [len(ids)],
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "lengths": [_stored_lengths(docs)],
            "blocks": [list(map(encode_block, blocks))],
        }
    )


def _decompress_pack(pack: pa.RecordBatch) -> pa.RecordBatch:
    ids = np.concatenate(
        list(map(decode_block, to_byte_strings(pack["blocks"].flatten())))
    )
    offsets = lengths_to_offsets(pack["lengths"].flatten().to_numpy())
    if offsets[-1] != len(ids):
        raise CorruptBlockError(
            "The blocks do not hold as many ids as their documents have."
        )
    return pa.record_batch(
        {
            "doc_id": pack["doc_ids"].flatten(),
            "start": offsets[:-1] + pack["start"][0].as_py(),
            "n_tokens": np.diff(offsets),
            "ids_crc32": np.fromiter(
                map(ids_checksum, np.split(ids, offsets[1:-1])), np.int64
            ),
            "ids": pa.ListArray.from_arrays(offsets, ids),
        }
    )


def _range_partition_and_sort(docs: DataFrame, text_bytes_per_file: int) -> DataFrame:
    """Range-partition and sort the rows, using a partition count that is a multiple of the default parallelism."""
    df = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_waves = (df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (
        text_bytes_per_file * parallelism
    ) + 1
    sort_keys = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    return df.repartitionByRange(
        n_waves * parallelism, *sort_keys
    ).sortWithinPartitions(*sort_keys)


def _read_packs(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(_PACKS_SCHEMA)
        .parquet(f"{path}/packs")
        .withColumn("file", F.col("_metadata.file_name"))
    )


def _read_packs_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read packs with their global ``start`` offset. The query fails if ``parts`` does not match the files on disk."""
    packs = _read_packs(spark, path)
    parts = spark.read.schema("file string, before long").parquet(f"{path}/parts")
    mismatch_error = F.raise_error(
        F.concat(
            "file", F.lit(f" was moved, or the last write to {path} did not finish.")
        )
    )
    missing_files = parts.join(
        packs.select("file").distinct(), "file", "left_anti"
    ).select("file")
    joined = packs.join(broadcast_if_small(parts), "file", "left").unionByName(
        missing_files, allowMissingColumns=True
    )
    return joined.withColumn(
        "start", F.coalesce(F.col("before") + F.col("offset"), mismatch_error)
    )


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, token_format: TokenFormat
) -> None:
    """Tokenize every row using a ``tokenizers`` JSON file and write the token ids to ``path``.

    The directory must not already contain token files. A null or empty text is stored as just the end-of-document
    token. Duplicate rows are kept and written adjacently. Rows that share a ``doc_id`` are ordered by text hash, and
    null ids sort last.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = CachedTokenizer(tokenizer_json)
        offset = 0
        encoded = (
            chunk.set_column(1, "ids", tokenizer.encode(chunk["text"]))
            for chunk in chunk_by_text_bytes(batches)
        )
        for pack_docs in _rebatch_into_blocks(encoded, token_format.block_ids):
            pack = _compress_pack(pack_docs, offset, token_format)
            offset += pack["n_ids"][0].as_py()
            yield pack

    packs = _range_partition_and_sort(
        docs, token_format.text_bytes_per_file
    ).mapInArrow(encode_partition, _PACKS_SCHEMA)
    packs.write.options(**_PACK_WRITE_OPTIONS).parquet(f"{path}/packs")
    parts = (
        _read_packs(docs.sparkSession, path)
        .groupBy("part", "file")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    preceding_parts = Window.orderBy("part").rangeBetween(Window.unboundedPreceding, -1)
    parts.withColumn(
        "before", F.zeroifnull(F.sum("n_ids").over(preceding_parts))
    ).write.parquet(f"{path}/parts")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` and ``ids``.

    The end-of-document token is included. Reading fails on a corrupt block, a missing file or an incomplete write.
    Pass ``with_ids=False`` to validate the files: every block is still decoded, but the token ids are not returned.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents in (
            _decompress_pack(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        ):
            yield documents if with_ids else documents.drop_columns("ids")

    schema = f"{_POSITIONS_SCHEMA}, ids array<int>" if with_ids else _POSITIONS_SCHEMA
    return (
        _read_packs_with_offsets(spark, path)
        .select("start", "doc_ids", "lengths", "blocks")
        .mapInArrow(decode_partition, schema)
    )
