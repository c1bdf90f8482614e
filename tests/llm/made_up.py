"""Synthetic test documents and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from newsdwell.specs import load_spec_sql

Document = tuple[int | None, str | None]

# Names that the operators use for their own columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = "block others packed id row kept score hits items ids n_words node version fingerprint a.b".split()


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi tré nu sa vi do ßu pe ra en".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choices(["", ",", "."], [12, 1, 1])[0] for word in words)


def replace_words(text: str, positions: Iterable[int], prefix: str = "edit") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def make_edge_case_documents(long_doc_words: int = 12_000) -> list[Document]:
    """Return documents with nulls, blank and very long texts, and duplicate rows, IDs and texts."""
    duplicate_row_text = generate_text(70, -1)
    shared_text = generate_text(90, 9001)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\t "),
        (None, shared_text),
        (None, None),
        (9003, duplicate_row_text),
        (9003, duplicate_row_text),
        (9004, generate_text(60, 9002)),
        (9004, generate_text(65, 9003)),
        (-5, shared_text),
        (2**40, shared_text),
        (9005, generate_text(long_doc_words, 9004)),
        (9006, "x" * 3000),
        (9007, "nul\0 byte \U0001f600 漢字 ΟΔΟΣ İi é    　 end\x1f \x85 ."),
    ]


def documents(spark: SparkSession, rows: list[Document]) -> DataFrame:
    """Create a documents DataFrame with a ``place`` row index and extra columns to test name collisions."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "place": pa.array(range(len(rows)), pa.int64()),
    }
    table = pa.table(
        columns
        | {name: pa.repeat("extra", len(rows)) for name in CONFLICTING_COLUMN_NAMES}
    )
    return spark.createDataFrame(table).coalesce(2)


def collect_sorted_by_place(df: DataFrame) -> list[dict]:
    assert len(set(df.columns)) == len(df.columns)
    return df.toArrow().sort_by("place").to_pylist()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, size: int = 5) -> list[tuple[str, ...]]:
    words = split_words((text or "").lower())
    return [
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    ]


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def run_duckdb_query(name: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        return connection.sql(load_spec_sql(name)).to_arrow_table()
