import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def corpus_texts(corpus_rows) -> dict[int, str]:
    return {doc_id: row["text"] for doc_id, row in corpus_rows.items()}
