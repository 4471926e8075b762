"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünï cödé 𝒳 字\x00\x1c\x85 ﻿x",
    "\n\nA  a\tA\n",
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns whose names could conflict with an operator's."""
    column_names = ["row", "text_key", "odd.name", *extra_columns]
    return table(spark, "doc_id bigint, text string", rows).withColumns(
        dict.fromkeys(column_names, lit("mine"))
    )


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Number ``texts`` and the edge-case texts from 0, then append two copies of the first row, one with a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[0][1])]


def generate_words(seed: int, num_words: int, vocabulary: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(num_words)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
