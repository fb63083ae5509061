"""End-to-end pipeline tests on synthetic documents. The insults and the credential are made up for these tests."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyworks.llm.corpus import resolve_tokenizer_path
from tallyworks.llm.queries import PIECE_MODEL
from tallyworks.operators.rows import literal_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_retains_documents,
    documents,
    make_text,
)


def write_inputs(spark, input_dir, rows, labels, items) -> str:
    documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    literal_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    literal_table(spark, items, "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = [(n, make_text(100 + n, 300)) for n in range(150)]
    toxic = [
        (n, f"{make_text(100 + n, 150)} you stupid idiot {make_text(900 + n, 150)}")
        for n in range(200, 260)
    ]
    duplicates = [(300, clean[0][1]), (301, clean[1][1].upper().replace(" ", "\n"))]
    contaminated = (
        310,
        f"{make_text(20, 100)} {make_text(21, 12)} {make_text(22, 100)}",
    )
    secret, masked = (
        (320, f"{make_text(23, 100)} {suffix}")
        for suffix in ("password=hunter2hunter2", "[REDACTED]")
    )
    deduplicated_edge_cases = [
        (9001, None),
        *{row for row in EDGE_CASE_DOCUMENTS if (row[1] or "").strip()},
    ]
    rows = [*clean, *toxic, *duplicates, contaminated, secret, *EDGE_CASE_DOCUMENTS]
    labels = [(n, 0) for n, _ in clean[:120]] + [(n, 1) for n, _ in toxic[:45]]

    input_dir = write_inputs(spark, tmp_path, rows, labels, [(1, make_text(21, 30))])
    encoded = corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out").collect()

    expected = {
        "toxicity": [*clean, *duplicates, contaminated, secret, *EDGE_CASE_DOCUMENTS],
        "near_duplicates": [*clean, contaminated, secret, *deduplicated_edge_cases],
        "decontamination": [*clean, secret, *deduplicated_edge_cases],
        "secret_scan": [*clean, masked, *deduplicated_edge_cases],
    }
    for stage, expected_rows in expected.items():
        assert_retains_documents(
            spark.read.parquet(f"{tmp_path}/out/{stage}"),
            documents(spark, []),
            expected_rows,
        )
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    decoded = [(row.doc_id, tokenizer.decode(row.ids) or None) for row in encoded]
    assert sorted(decoded, key=str) == sorted(expected["secret_scan"], key=str)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_tables_and_single_null_row(spark, tmp_path, rows):
    assert corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, rows, [], [])
    ).count() == len(rows)
