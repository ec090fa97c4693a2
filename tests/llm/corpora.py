"""Small test corpora. All texts are synthetic, including the edge cases and corrupted ones."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bidsift.specifications import Specifications

SYLLABLES = "ba de ki lo mu na pe ri so tu vé zü".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "A",
    "two words",
    " Two\x0bWORDS ",
    "two\xa0words",
    "ÉCOLE école ΟΔΟΣ İi",
    "é ́x",
    "日本語のテキスト、 句読点。",
    "👩‍👩‍👧 🙂",
    "nul\x00byte \x1c\x85   　x",
    "it's they're we'll 'tis ''ve",
    "a   b \n\n  c\t\td  ",
    "12,345.678 ½",
    "<|endoftext|>",
    "x <|endoftext|> y.<|endoftext|>\n<|startoftext|><|endof",
    "<s> </s> <unk> <0x41>",
    "▁ marked▁ ▁▁ word",
    "a" * 700,
    "=" * 333,
    " " * 75 + "indented",
    "ha " * 400,
]
# Column names that the operators use internally.
CLASHING_COLUMNS = """doc_key row kept n_rows score held_out ids queue position host path rule stem shingle component_id
    _lane rank query term group n p value item secrets lot""".split()


def generate_prose(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_prose(rng, 1)
    return " ".join(words)


def generate_tokenizer_edge_cases(rng: random.Random, n_texts: int) -> list[str]:
    """Generate short texts by concatenating fragments that tokenizers treat specially."""
    fragments = [
        *"  \n\t'.,<|>ab1é▁\xa0 　日🙂",
        "   ",
        "'s",
        "'re",
        "'ll",
        "the",
        "ing",
        "aaaa",
        "<|endoftext|>",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(n_texts)
    ]


def with_edge_case_rows(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Give ``texts`` and ``EDGE_CASE_TEXTS`` non-sequential ids, then add duplicate rows, a duplicate id and null ids."""
    rows = [
        ((-1) ** i * i * 7, text) for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    return [
        *rows,
        rows[0],
        rows[0],
        (rows[1][0], "another text"),
        (None, rows[2][1]),
        (None, "no id"),
        (None, None),
    ]


def make_documents(
    spark: SparkSession,
    rows: Sequence[tuple],
    sources: Sequence[str | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame from (id, text) rows, with extra columns to expose name collisions."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(sources or [None] * len(rows), pa.string()),
    }
    return with_clashing_columns(spark.createDataFrame(pa.table(columns)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("clash")))


def split_words(text: str | None) -> list[bytes]:
    """Split text into words as the operators do, using ASCII-only lowercasing and whitespace."""
    return (text or "").encode().lower().split()


def id_sort_key(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def extract_terms(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def run_specification(name: str, corpus_dir: str) -> Counter:
    """Run a SQL specification against a corpus directory and return its rows as a multiset."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
        )
    return Counter(connection.sql(Specifications().statement(name)).fetchall())
