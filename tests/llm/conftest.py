from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, make_documents_table


@pytest.fixture(scope="session")
def corpus_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the sample documents plus edge-case documents with negative IDs."""
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = make_documents_table(
        EDGE_CASE_TEXTS,
        doc_id=range(-len(EDGE_CASE_TEXTS), 0),
        lang=[None] * len(EDGE_CASE_TEXTS),
    )
    sample = pq.read_table(f"{small_dir}/documents.parquet").cast(DOCUMENT_SCHEMA)
    pq.write_table(
        pa.concat_tables([sample[:100], edge_cases, sample[100:]]),
        output_dir / "documents.parquet",
    )
    return str(output_dir)
