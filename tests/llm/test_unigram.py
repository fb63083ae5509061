"""Test Unigram encoding against brute force and the SentencePiece library, and check round trips."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tallyworks.llm import queries, unigram, word_encoder
from tallyworks.llm.corpus import resolve_tokenizer_path
from tallyworks.llm.double_array import DoubleArrayTrie
from tallyworks.llm.unigram import (
    UNKNOWN_TEXT,
    decode_documents,
    encode_documents,
    load_model,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, to_multiset, documents, make_text


@pytest.fixture(scope="module")
def model():
    return load_model(resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )


def write_unigram_model(
    path, scores: dict[str, float], byte_fallback: bool = True, rules: str = "identity"
) -> str:
    """Write a synthetic Unigram model in SentencePiece's protobuf format and return its path."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2]) + encode_varint(len(payload)) + payload

    def encode_piece(text: str, score: float, kind: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    trainer_spec = encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    whitespace_flags = b"\x18\x01\x20" + bytes([rules != "identity"]) + b"\x28\x01"
    normalizer_spec = encode_field(
        3,
        SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
        + whitespace_flags,
    )
    path.write_bytes(b"".join(pieces) + trainer_spec + normalizer_spec)
    return str(path)


@given(
    st.sets(
        st.binary(min_size=1, max_size=3) | st.text("ab", min_size=1).map(str.encode)
    ),
    st.data(),
)
@settings(deadline=None)
def test_trie_finds_exactly_the_matching_keys_at_every_position(keys, data):
    entries = {key: key_id for key_id, key in enumerate(keys)}
    text = b"".join(
        data.draw(
            st.lists(st.sampled_from([*sorted(keys), b"a", b"\xff", b"\0"]), max_size=8)
        )
    )
    starts = np.arange(len(text))
    ends = np.full(len(text), len(text))
    steps = DoubleArrayTrie.build(entries).prefixes(
        np.frombuffer(text, np.uint8), starts, ends
    )
    actual = sorted(pair for step in steps for pair in zip(*step))
    assert actual == sorted(
        (i, key_id)
        for key, key_id in entries.items()
        for i in starts
        if text.startswith(key, i)
    )


@pytest.mark.parametrize("alphabet", ["abé", "abé▁"])
@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc", "nmt_nfkc_cf"])
def test_unigram_encode_and_decode_match_sentencepiece(
    tmp_path, alphabet, byte_fallback, rules
):
    rng = random.Random(1)
    pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices(alphabet, k=rng.randint(1, 4)))
        for _ in range(70)
    }
    scores = {piece: -rng.randint(1, 40) / 4 for piece in sorted(pieces | {"▁"})}
    path = write_unigram_model(tmp_path / "unigram.model", scores, byte_fallback, rules)
    charsets = ("aabbé  ж\n", "aabbeé  жж\nAＢ\u0301")
    texts = [
        "".join(rng.choices(charset, k=rng.randint(0, 40)))
        for charset in charsets
        for _ in range(500)
    ]
    unigram_model = load_model(path)
    reference = SentencePieceProcessor(path)
    ids = unigram_model.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert unigram_model.decode(ids).cast(pa.string()).to_pylist() == list(
        map(reference.decode, ids.to_pylist())
    )


@pytest.mark.parametrize("few_stretches", [0, 1, unigram._FEW_STRETCHES, 10**6])
def test_long_unsplittable_runs_match_sentencepiece(
    tmp_path, monkeypatch, few_stretches
):
    monkeypatch.setattr(unigram, "_FEW_STRETCHES", few_stretches)
    rng = random.Random(2)
    pieces = {"".join(rng.choices("aé", k=rng.randint(1, 6))) for _ in range(60)} | {
        "▁",
        "aa",
        "aé",
        "éa",
        "éé",
    }
    path = write_unigram_model(
        tmp_path / "unigram.model",
        {piece: -rng.randint(1, 12) / 4 for piece in sorted(pieces)},
    )
    texts = [
        "".join(rng.choices("aé", k=size))
        for size in (5000, *range(30), 1023, 1024, 1025)
    ] + ["a" * 3000]
    assert load_model(path).encode(
        pa.array(texts)
    ).to_pylist() == SentencePieceProcessor(path).encode(texts)


def test_lossy_model_flags_texts_that_do_not_round_trip(spark, tmp_path):
    lossy_model = load_model(
        write_unigram_model(
            tmp_path / "lossy.model", {"▁": -2.5, "a": -1.5}, False, "nmt_nfkc"
        )
    )
    encoded_df = encode_documents(
        documents(spark, [(1, "a a"), (2, "ａ\t a"), (3, "aжж"), (4, None)]),
        lossy_model,
    )
    assert {
        row.doc_id: (row.ids, row.n_byte_tokens, row.round_trip)
        for row in encoded_df.collect()
    } == {
        1: ([3, 4, 3, 4], 0, True),
        2: ([3, 4, 3, 4], 0, False),
        3: ([3, 4, 0], 0, False),
        4: ([], 0, True),
    }


def test_encoding_picks_highest_scoring_segmentation(model, library):
    def find_best_score(text: str) -> float:
        candidates = [
            (library.piece_to_id(text[:end]), end) for end in range(1, len(text) + 1)
        ]
        scores = (
            model.scores[piece_id] + find_best_score(text[end:])
            for piece_id, end in candidates
            if piece_id != library.unk_id()
        )
        return max(scores, default=-np.inf) if text else 0.0

    texts = ["unbelievably", "a  b c", "ciónmente,", "Schönheit 42", "the the"]
    for text, ids in zip(texts, model.encode(pa.array(texts)).to_pylist()):
        assert model.scores[ids].sum() == find_best_score(f" {text}".replace(" ", "▁"))


@given(st.lists(st.text() | st.text(" ▁\na𝔘"), max_size=5))
@settings(deadline=None)
def test_arbitrary_text_round_trips(model, texts):
    decoded = model.decode(model.encode(pa.array(texts, pa.string())))
    assert [text.decode() for text in decoded.to_pylist()] == texts


@pytest.mark.parametrize("cache_bytes", [0, 200, word_encoder.MAX_CACHE_BYTES])
def test_word_cache_preserves_token_ids_across_batches(model, monkeypatch, cache_bytes):
    monkeypatch.setattr(word_encoder, "MAX_CACHE_BYTES", cache_bytes)
    cached_encoder = model.word_encoder()
    for batch in (
        pa.array([make_text(seed, 5, vocabulary=30), ""]) for seed in range(20)
    ):
        assert model.encode(batch, cached_encoder) == model.encode(batch)


def test_out_of_vocabulary_character_falls_back_to_bytes(model, library):
    ids = model.encode(pa.array(["a𝔘"]))[0].as_py()
    assert library.id_to_piece(ids) == ["▁a", "<0xF0>", "<0x9D>", "<0x94>", "<0x98>"]


def test_edge_case_documents_round_trip(spark, model):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "a" * 20_000)]
    encoded_df = encode_documents(documents(spark, rows), model)
    assert to_multiset(encoded_df, "round_trip") == {(True,): len(rows)}
    expected_df = documents(spark, [(doc_id, text or "") for doc_id, text in rows])
    assert to_multiset(
        decode_documents(encoded_df, model), "doc_id", "text"
    ) == to_multiset(expected_df, "doc_id", "text")
    assert encode_documents(documents(spark, []), model).count() == 0


def test_decode_handles_null_control_and_invalid_ids(spark, model, library):
    world_id = library.piece_to_id("▁world")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (1, None),
        (2, [1, world_id, 2]),
        (3, [world_id, None, 10**6]),
        (4, [lead_byte_id]),
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model
    )
    assert dict(decoded_df.collect()) == {
        1: "",
        2: "world",
        3: "world" + 2 * UNKNOWN_TEXT,
        4: "�",
    }


def test_sentencepiece_decodes_encoded_sample_corpus(
    spark, sample_dir, sample_documents, library
):
    rows = queries.sentencepiece_ids(spark, sample_dir).collect()
    assert {row.doc_id: library.decode(row.ids) for row in rows} == dict(
        sample_documents
    )
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
    assert all(
        row.n_byte_tokens == sum(map(library.is_byte, row.ids)) for row in rows[:50]
    )
