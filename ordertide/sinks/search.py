"""Bulk-load files for a search index."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, to_json

from ordertide.operators.decode import build_token_documents
from ordertide.sinks.tables import SavedTable
from ordertide.workspace import create_append_writer


def index_lines(
    lines: DataFrame, index: str, timestamp_ms: int, out_dir: str
) -> DataFrame:
    """Write each line's document to ``out_dir/bulk`` and save null lines to ``out_dir/null_lines``."""
    SavedTable(lines.sparkSession, f"{out_dir}/null_lines").save(
        lines.where("line IS NULL")
    )
    documents = build_token_documents(lines, timestamp_ms)
    write_documents(documents, index, f"{out_dir}/bulk")
    return documents


def write_documents(documents: DataFrame, index: str, path: str) -> None:
    """Append each ``doc`` as newline-delimited JSON: an action line without an ID, then the source.

    Both lines are written as a single row, so they are never split across files.
    """
    action = json.dumps({"index": {"_index": index}}, separators=(",", ":"))
    create_append_writer(
        documents.select(concat(lit(f"{action}\n"), to_json("doc")))
    ).text(path)
