"""Test range coder round trips and compare token files with the tokenizers library."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tallyworks.llm import queries
from tallyworks.llm.cached_tokenizer import CachedTokenizer
from tallyworks.llm.corpus import resolve_tokenizer_path
from tallyworks.llm.range_coder import (
    MAX_BLOCK_IDS,
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tallyworks.llm.token_files import TokenFormat, read_token_files, write_token_files
from tallyworks.sources.tables import write_table
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)


@pytest.fixture(
    scope="module", params=[queries.BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"]
)
def both_tokenizers(request):
    path = resolve_tokenizer_path(request.param)
    return CachedTokenizer(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


def bits_per_id(ids) -> float:
    block = encode_block(np.array(ids))
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 70_000), min_size=1, max_size=300),
        max_size=5,
    )
)
@settings(deadline=None)
def test_blocks_round_trip_independently(blocks):
    encoded = [encode_block(np.array(ids)) for ids in blocks]
    assert [encode_block(np.array(ids)) for ids in blocks[::-1]] == encoded[::-1]
    assert [decode_block(block).tolist() for block in encoded[::-1]] == blocks[::-1]


@pytest.mark.parametrize("length", [999, 1000, 1001, 2999, 300_001])
def test_blocks_of_varying_length_round_trip_within_entropy_bound(length):
    ids = np.minimum(np.random.default_rng(length).zipf(1.3, length), 50_000)
    probabilities = np.unique_counts(ids).counts / length
    entropy = -probabilities @ np.log2(probabilities)
    vocabulary_overhead = 16 * len(probabilities) / length
    assert bits_per_id(ids) < entropy + vocabulary_overhead + 0.5


def test_each_context_order_meets_compression_target():
    rng = np.random.default_rng(0)
    order0_ids = rng.choice(64, 4096, p=[0.37, *[0.01] * 63])
    order1_ids = np.tile(rng.permutation(64), 64)
    order2_ids = np.tile([value for n in range(1, 33) for value in (0, n)], 64)
    assert bits_per_id(order0_ids) < 5.3
    assert bits_per_id(order1_ids) < 0.7
    assert bits_per_id(order2_ids) < 0.7
    assert bits_per_id(rng.integers(0, 50_000, 4096)) < 21


def test_block_size_and_id_limits():
    assert bits_per_id([0] * (MAX_BLOCK_IDS - 1) + [1]) < 0.1
    assert bits_per_id([MAX_ID, 0])
    assert bits_per_id(np.arange(MAX_BLOCK_IDS)) < 22
    for ids in ([], [-1], [MAX_ID + 1], [0] * (MAX_BLOCK_IDS + 1)):
        with pytest.raises(ValueError):
            encode_block(np.array(ids, int))


def test_detects_corrupt_and_truncated_blocks():
    block = encode_block(np.arange(40) % 7)
    # Corrupt the block deliberately: flip a bit in each byte in turn, then truncate at every length.
    bit_flipped = [
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupted in [*bit_flipped, *(block[:end] for end in range(len(block)))]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupted)


@given(
    st.lists(
        st.lists(
            st.sampled_from([*"a'sé .,\n\t1東\u00a0\u0085\u2003😀", "<|endoftext|>"])
        ).map("".join)
    )
)
@settings(deadline=None, max_examples=200)
def test_word_cache_does_not_change_token_ids(both_tokenizers, texts):
    cached, reference = both_tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert cached.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize(
    "rows, block_ids",
    [
        ([(5, "# the end id is a token too #"), *EDGE_CASE_DOCUMENTS[:-1]], 64),
        (EDGE_CASE_DOCUMENTS, 20_000),
        ([], 64),
    ],
)
def test_edge_case_and_empty_inputs_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer_path, rows, block_ids
):
    write_token_files(
        documents(spark, rows), str(tmp_path), tokenizer_path, TokenFormat(2, block_ids)
    )
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    reference = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, [*reference.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert sorted(((row.doc_id, row.ids) for row in stored), key=str) == sorted(
        expected, key=str
    )
    assert [row.doc_id for row in stored] == sorted(
        (row[0] for row in rows), key=lambda n: (n is None, n or 0)
    )
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.ids) for row in stored),
    ][:-1]


def test_rejects_incomplete_write_and_existing_output_path(
    spark, tmp_path, tokenizer_path
):
    for name in ("old", "new"):
        write_token_files(
            documents(spark, [(1, name)]),
            f"{tmp_path}/{name}",
            tokenizer_path,
            TokenFormat(end_id=2),
        )
    write_table(spark.read.parquet(f"{tmp_path}/new/packs"), f"{tmp_path}/old/packs")
    with pytest.raises(PySparkException, match="did not finish"):
        read_token_files(spark, f"{tmp_path}/old").collect()
    with pytest.raises(PySparkException, match="already exists"):
        write_token_files(
            documents(spark, []),
            f"{tmp_path}/new",
            tokenizer_path,
            TokenFormat(end_id=2),
        )


def test_detects_missing_file(spark, tmp_path, tokenizer_path):
    write_token_files(
        documents(spark, [(n, "text") for n in range(20)]),
        str(tmp_path),
        tokenizer_path,
        TokenFormat(2),
    )
    missing_file = max((tmp_path / "packs").glob("part-*"))
    missing_file.unlink()
    with pytest.raises(PySparkException, match=missing_file.name):
        read_token_files(spark, str(tmp_path)).collect()


def test_sample_corpus_matches_reference(
    spark, sample_dir, sample_documents, tokenizer_path
):
    reference = Tokenizer.from_file(tokenizer_path)
    expected = []
    start = 0
    for doc_id, text in sorted(sample_documents):
        ids = [*reference.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (
                doc_id,
                start,
                len(ids),
                zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids)),
            )
        )
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_file_round_trip(spark, sample_dir).collect()))
        == expected
    )
