"""Test index search and contamination reports against a brute-force scan of every text."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from tallyworks.llm import corpus, queries
from tallyworks.llm.corpus import read_corpus_table
from tallyworks.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    index_documents,
)
from tallyworks.llm.inverted_index import PositionalIndex, build_index
from tallyworks.operators.rows import literal_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_retains_documents,
    to_multiset,
    documents,
    make_text,
)

BENCHMARK_ITEMS = [
    (2, make_text(50, 14)),
    (10, make_text(50, 11)),
    (10, make_text(50, 11)),
    (3, "two, words"),
    (4, "?!"),
    (5, None),
    (None, "ÉTÉ ÉtÉ"),
]
CONTAMINATED_DOCS = [
    (1, f"start {make_text(50, 14).upper()} end"),
    (1, f"start {make_text(50, 14).upper()} end"),
    (2, make_text(50, 10).replace(" ", "_-\n") + " " + make_text(50, 10)),
    (None, "ÉtÉ ÉTÉ"),
]
CLEAN_DOCS = [
    (3, make_text(50, 9)),
    (4, "été été"),
    (5, "two"),
    (6, "words"),
    (7, "two other words"),
]


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_report(rows, items) -> list[tuple]:
    """Return ``doc_id``, word count, matched word count and matched benchmark item IDs for each row."""
    ngram_index, report = defaultdict(set), []
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(words) - 9, min(len(words), 1))):
            ngram_index[tuple(words[i : i + 10])].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hits = [
            (i, n)
            for n in lengths
            for i in range(len(words) - n + 1)
            if tuple(words[i : i + n]) in ngram_index
        ]
        item_ids = {
            item_id for i, n in hits for item_id in ngram_index[tuple(words[i : i + n])]
        } - {None}
        report.append(
            (
                doc_id,
                len(words),
                len({i + k for i, n in hits for k in range(n)}),
                tuple(sorted(item_ids)),
            )
        )
    return report


def reference_match_end(
    words: list[str], phrase: list[str], start: int, slop: int
) -> int | None:
    remaining = iter(enumerate(words[start : start + len(phrase) + slop], start + 1))
    ends = [
        next((end for end, word in remaining if word == term), None) for term in phrase
    ]
    return ends[-1] if words[start] == phrase[0] else None


def make_benchmark_df(spark, items):
    return literal_table(spark, items, "item_id long, text string")


@pytest.mark.parametrize("slop, batch_rows", [(0, 4), (2, 4), (2, 100)])
def test_search_finds_every_match_across_segments_and_batches(
    spark, tmp_path, slop, batch_rows
):
    spark = spark.newSession()
    rng = random.Random(slop)
    texts = {
        n: rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randint(0, 30))
        for n in range(60)
    }
    phrases = {" ".join(rng.choices("abcdez", k=rng.randint(1, 4))) for _ in range(60)}
    docs = documents(spark, [(n, " ".join(words)) for n, words in texts.items()])
    index = build_index(docs, f"{tmp_path}/index", segment_bytes=200)
    phrases_df = literal_table(
        spark, [(phrase,) for phrase in [*phrases, *phrases, "", None]], "phrase string"
    )
    expected = Counter(
        (n, phrase, start, end, end - start - len(phrase.split()))
        for n, words in texts.items()
        for phrase in phrases
        for start in range(len(words))
        if (end := reference_match_end(words, phrase.split(), start, slop))
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    assert (
        to_multiset(
            index.search(phrases_df, slop),
            "doc_id",
            "phrase",
            "start",
            "end",
            "extra_words",
        )
        == expected
    )


def test_report_matches_reference_when_benchmark_terms_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    items = [(n, f"the {make_text(n, 300)}") for n in range(400)]
    rows = [
        (n, f"{make_text(1000 + n, 40)} the {make_text(n, n % 20)}")
        for n in range(0, 400, 3)
    ]
    report = measure_contamination(
        index_documents(documents(spark, rows)), make_benchmark_df(spark, items)
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in report
    ]
    assert sorted(actual) == reference_report(rows, items)


@pytest.mark.parametrize("slop", [0, 2])
def test_common_word_phrases_probe_few_segments(spark, tmp_path, slop):
    # Nearly every word occurs in every segment, so pruning by a phrase's rarest word would still probe most segments.
    docs = documents(
        spark, [(n, make_text(n, 500, vocabulary=1000)) for n in range(200)]
    )
    index = build_index(docs, f"{tmp_path}/index", segment_bytes=35_000)
    phrases = literal_table(
        spark,
        [(make_text(n, 10, vocabulary=1000),) for n in range(195, 1195)],
        "phrase string",
    )
    segment_count = index.postings().select("segment").distinct().count()
    assert (
        segment_count >= 20
        and index.probes(phrases, slop).count() < 0.002 * 1000 * segment_count
    )
    assert to_multiset(index.search(phrases, slop), "doc_id", "start") == {
        (n, 0): 1 for n in range(195, 200)
    }


def test_build_index_does_not_overwrite_existing_table(spark, tmp_path):
    docs = documents(spark, CLEAN_DOCS)
    table_path = f"{tmp_path}/documents"
    docs.write.parquet(table_path)
    with pytest.raises(AnalysisException, match="already exists"):
        build_index(docs, table_path)
    assert spark.read.parquet(table_path).count() == len(CLEAN_DOCS)


def test_searching_incomplete_index_raises(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(FileNotFoundError, match="no finished index"):
        measure_contamination(
            PositionalIndex(spark, str(tmp_path)),
            make_benchmark_df(spark, BENCHMARK_ITEMS),
        )


def test_report_handles_edge_case_documents_and_items(spark):
    rows = CONTAMINATED_DOCS + CLEAN_DOCS + EDGE_CASE_DOCUMENTS
    report = measure_contamination(
        index_documents(documents(spark, rows)),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        slop=1,
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in report
    )
    assert actual == Counter(reference_report(rows, BENCHMARK_ITEMS))
    assert [(row.n_near, row.contaminated) for row in report if row.doc_id == 7] == [
        (3, False)
    ]


def test_drops_only_contaminated_documents(spark):
    docs = documents(spark, CONTAMINATED_DOCS + CLEAN_DOCS + EDGE_CASE_DOCUMENTS)
    clean = CLEAN_DOCS + [
        row for row in EDGE_CASE_DOCUMENTS if tokenize(row[1]) != ["two", "words"]
    ]
    assert_retains_documents(
        drop_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS)), docs, clean
    )


def test_handles_empty_benchmark_or_corpus(spark):
    docs = documents(spark, CLEAN_DOCS)
    assert to_multiset(
        measure_contamination(index_documents(docs), make_benchmark_df(spark, [])),
        "n_hit",
    ) == {(0,): len(CLEAN_DOCS)}
    assert (
        drop_contaminated(
            documents(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )


def test_benchmark_overlap_matches_reference_on_sample_corpus(
    spark, sample_dir, sample_documents
):
    items = (
        read_corpus_table(spark, sample_dir, "benchmark")
        .select("item_id", "text")
        .collect()
    )
    expected = Counter()
    for doc_id, n_words, n_hit, item_ids in reference_report(sample_documents, items):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected[doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0] += 1
    assert any(row[-1] for row in expected)
    assert (
        to_multiset(queries.benchmark_overlap(spark, sample_dir).drop("n_near"), "*")
        == expected
    )
