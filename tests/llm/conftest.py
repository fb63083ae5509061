import pytest

from tallyworks.llm.corpus import read_corpus_table
from tests.llm.support import Document


@pytest.fixture(scope="session")
def sample_documents(spark, sample_dir) -> list[Document]:
    return [
        tuple(row)
        for row in read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]


@pytest.fixture(scope="session")
def sample_labels(spark, sample_dir) -> dict:
    return {
        row.doc_id: row
        for row in read_corpus_table(spark, sample_dir, "labels").collect()
    }
