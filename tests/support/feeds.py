"""Test helpers: an appendable file-backed log, synthetic message builders, and a fake key-value store."""

from __future__ import annotations

import json
import os
import time
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ordertide.functions import cdc
from ordertide.functions.time import local_instant
from ordertide.sources.stored import SCHEMAS, StoredLog
from tests.support import wire
from tests.support.made_up import write_table
from tests.support.plain import LINK_MEMBERS


class AppendableLog:
    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        table: str = "change_log",
        **options: str,
    ):
        self._folder = folder / table
        self._folder.mkdir(parents=True)
        self._table = table
        self._files = 0
        self.stored = StoredLog(spark, str(self._folder), SCHEMAS[table], options)

    def add(self, rows: Iterable[tuple]) -> AppendableLog:
        self._files += 1
        path = self._folder / f"{self._files}.parquet"
        write_table(path, self._table, rows)
        # The file stream source orders files by modification time, so each file needs a distinct one.
        os.utime(path, (time.time() + self._files,) * 2)
        return self

    def stream(self) -> DataFrame:
        return self.stored.stream()

    def read(self) -> DataFrame:
        return self.stored.read()


class FakeOverwriteStore:
    """In-memory fake connector that applies puts in arrival order, overwriting existing cells."""

    def __init__(self) -> None:
        self.puts = []
        self.cells = {}

    def write(self, puts_df: DataFrame) -> None:
        for put in puts_df.collect():
            self.puts.append(put)
            self.cells |= {
                (put.store_name, put.row_key, put.col_family, name): v
                for name, v in put.cells.items()
            }


def make_change(
    offset: int,
    at: str | datetime,
    msg: bytes | None = b"",
    topic: str = "a",
    partition: int = 0,
) -> tuple:
    """Build a change-log row with ``at`` as both event and arrival time. Strings are parsed as local time."""
    ts = local_instant(at) if isinstance(at, str) else at
    return topic, partition, offset, ts, ts, None, msg


def make_row_change(
    offset: int,
    trail_rba: int,
    operation: int,
    key: str,
    trail_seq: int = 0,
    **values: str | None,
) -> tuple:
    """Build a change-log row for the source row ``key``. ``c1="x"`` sets the column with index 1."""
    columns = [
        wire.encode_column(int(name[1:]), new=value) for name, value in values.items()
    ]
    fields = {"key_columns": [wire.encode_column(0, new=key)], "value_columns": columns}
    body = wire.encode(
        cdc.RECORD_TYPE,
        trail_seq=trail_seq,
        trail_rba=trail_rba,
        operation_type=operation,
        **fields,
    )
    return make_change(offset, "2020-01-15", body)


def make_new_order(offset: int, at: str, trade_id: str) -> tuple:
    body = {"OPERATION_TYPE__": "I", "DATA__": {"TRADE_ID": trade_id}}
    return "orders", 0, offset, local_instant(at), local_instant(at), json.dumps(body)


def link(offset: int, at: str, trade_id: str) -> tuple:
    body = dict.fromkeys(LINK_MEMBERS, "1") | {"TRADE_ID": trade_id}
    return "links", 0, offset, local_instant(at), local_instant(at), json.dumps(body)
