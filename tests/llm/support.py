"""Synthetic documents and shared helpers for the operator tests."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import rows_of, create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Synthetic texts that tend to break tokenisers and offset calculations.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n",
    "One",
    "ÉCOLE École école İstanbul \u212a",
    "😀 a\u00a0b\u2028c \x00 \x1c 𝒳",
    "line one.\r\nline two.\r\n",
]


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def collect_column(df: DataFrame, column: str, sort_key: str = "doc_id") -> list:
    """Collect a column's values, ordered by `sort_key`."""
    return [row[column] for row in sorted(rows_of(df), key=lambda row: row[sort_key])]


def read_sample_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds are unlikely to share a phrase."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuv", k=5)) for _ in range(n_words)
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", lower_ascii(text))


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
