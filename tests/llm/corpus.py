"""Synthetic test documents and brute-force reference helpers."""

import random
import re
from collections.abc import Iterable, Sequence
from zlib import crc32

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.tables import SCHEMAS
from tillhouse.specification import build_sql_query

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  ÀÉ İstanbul ΣΑΣ no break\x1c\x85 é ́x\x00y  ",
    "it's we'll 12345 3.14 中文字符 😀👩‍👩‍👧 <|endoftext|> a<|startoftext|>b",
    "line\r\nline\r\n\n\nline\n  \n  \nlast  ",
    "a a a a",
]

# Column names that the operators use internally.
HELPER_COLUMN_NAMES = (
    "row key node parent first leader serial draw labels terms content page family facts judgement"
    " variant words seeds leads numbers number word ids plan rate hash turns cells _salt _place"
).split()


def prose(seed: int, length: int = 120) -> str:
    """Generate synthetic text that shares no phrase with text from another seed."""
    return " ".join(generate_words(seed, length))


def generate_words(seed: int, length: int) -> list[str]:
    choices = random.Random(seed).choices
    syllables = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
    return ["".join(choices(syllables, k=size)) for size in choices([2, 3], k=length)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` rows."""
    records = [
        (doc_id, text, "en", source[0] if source else "web", text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return table(spark, "documents", records)


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        spark.createDataFrame(rows, SCHEMAS[name]).toArrow()
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*HELPER_COLUMN_NAMES, *extra_columns)}
    )


def assert_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in HELPER_COLUMN_NAMES} == {"mine"}


def reference_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node id in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return [int(find_root(node)) for node in range(n_nodes)]


def run_specification(query_name: str, folder: str, table_name: str) -> list[tuple]:
    """Run the named reference query on one corpus table in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: crc32(text.encode()), ["TEXT"], "BIGINT"
        )
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(build_sql_query(query_name)).fetchall()
