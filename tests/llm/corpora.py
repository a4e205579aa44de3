"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "\x00nul\x00 \x1c\x1f\x85\xa0\u2003\u2028 other spaces",
    "ÀÉÎ İstanbul ΟΔΟΣ ǅ ﬁ \u212a e\u0301 \u0301alone ß",
    "😀 👩‍👩‍👧 𝒳 日本語のテキスト \ufeffmark",
    "it's they'RE 'll '' 12345 ½ ٣ ...!!!",
]

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = (
    *(
        "key",
        "node",
        "count",
        "word",
        "size",
        "rate",
        "digest",
        "id",
        "vector",
        "with.dot",
    ),
    *("_fields", "_KEY", "_key_", "_place", "_kinds", "_hits", "_winner"),
    *("_law", "_count", "_first"),
)


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of random pseudo-words and English stop words."""
    rng = random.Random(seed)
    syllables = "ba ne ri to mu sel kan dor vi pha len gu".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice("the of and to in is that for".split())
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(
        generate_word() + ("." if i % 12 == 11 else "") for i in range(words)
    )


def make_documents(texts, source: str = "web") -> list[tuple]:
    """Build rows for the documents table, with sequential IDs starting at 0."""
    return [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to ``folder`` and return its path. Omitted tables are empty."""
    for name, fields in _SCHEMAS.items():
        rows = [dict(zip(fields, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), folder / f"{name}.parquet"
        )
    return str(folder)


def read_corpus_rows(folder: str, name: str) -> list[tuple]:
    """Read a corpus table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order for multiset comparison."""
    return sorted(map(tuple, rows), key=repr)
