"""Helpers for building small document DataFrames. All text here is synthetic test data."""

import random
import string

from pyspark.sql import DataFrame

from tests.support.tables import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
LONG_TEXT = " ".join(f"word{i % 997}" for i in range(70_000))

# Null and duplicate ids, duplicate rows, and null, empty, blank, non-ASCII and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "the same few words"),
    (4, "the same few words"),
    (4, "another text under the same id"),
    (None, "a text without an id"),
    (None, "the same few words"),
    (None, None),
    (-(2**63), "ÉTÉ İstanbul ΟΔΟΣ 東京 🙂 \x00"),
    (2**63 - 1, LONG_TEXT),
]

# Names the operators use for internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "place",
    "salt",
    "digest",
    "length",
    "group",
    "rank",
    "count",
    "document",
    "label",
    "features",
    "probability",
    "a.b",
)


def create_docs_df(spark, rows) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return create_df(spark, DOCS_SCHEMA, rows).repartition(3)


def create_docs_from_texts(spark, texts) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return create_docs_df(spark, list(enumerate(texts)))


def add_conflicting_columns(docs_df: DataFrame, *output_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `output_columns`, each with its own name as its value."""
    return docs_df.selectExpr(
        "*",
        *(f"'{name}' as `{name}`" for name in (*CONFLICTING_COLUMNS, *output_columns)),
    )


def assert_conflicting_columns_preserved(rows) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_random_words(
    rng: random.Random, count: int, letters=string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
