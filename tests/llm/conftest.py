"""Data directory fixtures for the corpus operator tests."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpus

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def _folder(data_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write 40 high-quality and 40 low-quality documents, plus license notices and edge cases."""
    notices = [
        "CC BY",
        "cc-by_CC\nby",
        "acc by é all Rights, reserved",
        "General Public Licenses",
    ]
    high_quality = map(corpus.prose, range(100, 140))
    low_quality = map(corpus.junk, range(40))
    texts = [*high_quality, *low_quality, *notices, *corpus.EDGE_CASE_TEXTS]
    sources = [("b", "a", None, "é")[i % 4] for i in range(len(texts))]
    return _folder(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=corpus.table(texts, sources=sources),
        labels=pa.table(
            {"doc_id": range(82), "quality": [1] * 40 + [0] * 40 + [None, 7]},
            LABELS_SCHEMA,
        ),
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with empty corpus tables."""
    return _folder(
        tmp_path_factory.mktemp("empty-corpus"),
        documents=corpus.table([]),
        labels=LABELS_SCHEMA.empty_table(),
        embeddings=EMBEDDINGS_SCHEMA.empty_table(),
    )
