"""Synthetic documents and helpers for the text operator tests."""

import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, added as unrelated input columns to test for name collisions.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "key",
    "group",
    "member",
    "size",
    "tile",
    "line_no",
    "count",
    "dropped",
    "leaked",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "a",
    "ÉTÉ İstanbul Straße ΟΔΟΣ",
    "no\u00a0break\u2003space \u00a0  \x1c \x00",
    "日本語のテキスト 🙂🙂",
    "x" * 70_000,
]


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def is_similar(left: set, right: set, threshold: float) -> bool:
    """Return whether two sets are non-empty and have a Jaccard similarity of at least ``threshold``."""
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def prose(rng: Random, length: int, vocab_size: int = 3_000) -> list[str]:
    """Generate random words with highly skewed frequencies and varying lengths."""
    return [
        f"w{int(vocab_size ** rng.random())}" * rng.choice([1, 1, 1, 4])
        for _ in range(length)
    ]


def apply_random_edits(
    rng: Random, original: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``original`` with random word substitutions, insertions and deletions."""
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randint(0, 1)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return edited


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, extra string columns and ``CONFLICTING_COLUMNS`` in up to three partitions."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ("text", *extra_columns)),
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )
