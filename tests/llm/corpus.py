"""Builders for small test documents. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postpulse.llm.words import WORD

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wé zo ßa".split()


def words(seed: int, n: int) -> list[str]:
    """Generate ``n`` random words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def prose(seed: int, n_words: int = 120) -> str:
    """Generate text with one sentence of up to 20 words per line."""
    tokens = words(seed, n_words)
    sentences = (
        " ".join(tokens[i : i + 20]).capitalize() + "." for i in range(0, n_words, 20)
    )
    return "\n".join(sentences)


def junk(seed: int) -> str:
    """Generate low-quality text with one of four defects, selected by ``seed``."""
    tokens = words(seed, 120)
    return (
        " ".join(word + "$%#&*"[len(word) % 5] * 3 for word in tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " | ".join(tokens),
        " ".join(word for word in tokens[:4] for _ in range(30)),
    )[seed % 4]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "Two words",
    "É é x y\u0085z \x00 \x1c 😀 中文。",
    "a a a a a a a a",
    "same line\nsame line\nsame line\r\n \n \nother #1 <b> & 5% | $*",
    "  leading  and   trailing   　 ",
    "it's <|endoftext|>  <|startoftext|>\n\n <s> they'll ΟΔΟΣ é ́",
    "x" * 3000,
    prose(1),
    prose(1),
]
# Exceeds the size of a single batch.
LONG_TEXT = "\n".join([prose(2, 2000)] * 200)


def table(
    texts: Sequence[str | None], ids: Iterable | None = None, sources: Iterable = ()
) -> pa.Table:
    """Build an Arrow table of documents; by default, IDs start at 0 and sources are null."""
    nulls = [None] * len(texts)
    doc_ids = list(range(len(texts)) if ids is None else ids)
    columns = doc_ids, texts, nulls, list(sources) or nulls, nulls
    return pa.table(dict(zip(DOCUMENTS_SCHEMA.names, columns)), DOCUMENTS_SCHEMA)


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], **columns: Iterable
) -> DataFrame:
    """Build documents with ``table`` and return them as a DataFrame."""
    return spark.createDataFrame(table(texts, **columns))


def split(text: str | None) -> list[str]:
    """Tokenize text into words, treating null as empty."""
    return re.findall(WORD, text or "")


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}
