"""Generate small edge-case tables for tests. All data, including the corrupt payloads, is synthetic.

Values are drawn from small ranges to force key collisions, timestamp ties and combinations of edge cases.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ordertide.functions import cdc
from ordertide.functions.time import local_instant
from ordertide.sources.stored import SCHEMAS
from tests.support import wire
from tests.support.plain import LINK_MEMBERS, salted_key

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_PARTITIONS = [("crm01", 31)] * 5 + [
    ("crm01", 3),
    ("crm02", 31),
    ("crm03", 0),
    ("CRM01", 31),
    ("crm01 x", 1),
]
_DAYS = [
    "01-06",
    "01-14",
    "01-15",
    "01-16",
    "01-27",
    "01-31",
    "02-01",
    "02-09",
    "02-10",
    "02-11",
    "02-16",
]
_MILLIS = [
    0,
    1,
    -1,
    60_000,
    119_999,
    120_000,
    -120_000,
    1_800_000,
    1_800_001,
    7_200_000,
    43_200_000,
]
_MALFORMED_JSON = [
    None,
    "",
    "null",
    "7",
    "[{}]",
    "{}",
    "{} {}",
    "{'A':1}",
    '{"A":NaN}',
    '{"A":1,}',
    "a\nb",
]
_TIMES = ["2020-02-10 08:00:00"] * 6 + [
    "2020-01-31 23:59:59",
    "2020-02-30 10:00:00",
    "2020-02-10 24:00:00",
    "2020-02-10 08:00:00\n",
    "2020-02-10T08:00",
    "on 2020-02-10",
    "2020-03-08 02:30:00",
    "2020/02/10",
    "",
]
_EDGE_CASE_VALUES = [
    "null",
    '""',
    '" 11"',
    '"é中"',
    "1.50",
    "-0",
    "true",
    '[1, {"a": [[[2.50]], "],"]}]',
    '"{x"',
]
_FEES = [
    "12.50",
    '"12.5"',
    "12.500",
    "-0.07",
    "1e2",
    "12345678901234567.89",
    "1234567890123456789",
    '"n/a"',
]


def write_table(path: Path, name: str, rows: Iterable[tuple]) -> None:
    """Write ``rows`` as one Parquet file with the schema of table ``name``."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    generator = _RowGenerator(seed)
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, getattr(generator, name)())


class _RowGenerator(random.Random):
    def change_log(self):
        return self._log(_PARTITIONS, 500, self._key_and_record)

    def checkpoint_log(self):
        def make_checkpoint():
            position = {
                "begin_trans_trail_seq": self.choice([1, 2, 2**32 - 1]),
                "begin_trans_trail_rba": self.choice([-1, 5]),
            }
            return [
                self._damaged(
                    wire.encode(
                        cdc.CHECKPOINT_TYPE,
                        source=self.choice(["a", "a", "b", ""]),
                        **position,
                    )
                )
            ]

        return self._log([("marks", 0), ("marks", 1)], 120, make_checkpoint)

    def table_log(self):
        def make_change():
            extra_key = self.choice(['"CREW"', '"crew "', '"\\u0043REW"'])
            row = self._object(
                {"TRADE_ID": self._trade()},
                f"{extra_key}:{self.choice([*_EDGE_CASE_VALUES, '1e999', '{}'])}",
            )
            row = self.choice([row] * 8 + [json.dumps(row), "[]"])
            text = self._body(
                {
                    "TABLE_NAME": self.choice(['"WORK"', '"work"', '"null"', "7"]),
                    "ROW_DATA": row,
                }
            )
            return [
                (
                    None
                    if text is None
                    else text.encode().replace("中".encode(), b"\xe4\xb8\xed\xa0\x80")
                )
            ]

        return self._log([("fulfilment", 0), ("fulfilment", 1)], 200, make_change)

    def relation_log(self):
        def make_link():
            members = {
                "TRADE_ID": self._trade(),
                "PROVINCE_CODE": self.choice(['"11"', "11", '"31"']),
                "IS_OUTER_ORDER": self.choice(['"1"', "1", '"0"']),
                "OUTER_ORDER_ID": self._trade(),
                "SYS_CODE": self.choice(['"APP"', '"MALL"']),
            }
            return [self._body(members)]

        return self._log([("links", 0), ("links", 1), ("links2", 0)], 400, make_link)

    def action_log(self):
        return self._feed(
            "actions", "ACTION", ['"0"', '"0"', "0", '"1"', "0.0"], "TABLE_DATA"
        )

    def standard_log(self):
        return self._feed(
            "standard", "OPERATION_TYPE__", ['"I"'] * 5 + ['"U"', '"i"'], "DATA__"
        )

    def token_lines(self):
        lines = [
            None,
            "",
            ",",
            ",,,",
            "a",
            "x,y,x,,",
            ",a,,b",
            " a,A,é",
            "a,\n",
            ",".join(map(str, range(3000))),
        ]
        return enumerate(lines + lines)

    def cell_puts(self):
        values = ["", "null", "1", "2", "7", "APP"]
        puts = [
            (put_id, *self._cell(), self.choice(values), self._time())
            for put_id in range(400)
        ]
        return puts + self.sample(puts, 30)

    def cell_requests(self):
        def make_lookup_key():
            return [
                self.choice([part] * 20 + [None, f"{part} "]) for part in self._cell()
            ]

        return [
            (
                request_id,
                *make_lookup_key(),
                self.choice([None, self._time(), self._time()]),
            )
            for request_id in range(300)
        ]

    def consumer_offsets(self):
        groups = ["day_counter", "insert_counter", "manual_replay"]
        offsets = [-1, 10, 11, 40, 90, 10**12]
        times = [local_instant("2020-02-01"), local_instant("2020-02-02")]
        partitions = [*set(_PARTITIONS), ("gone", 0)]
        return [
            (
                self.choice(groups),
                *self.choice(sorted(partitions)),
                self.choice(offsets),
                self.choice(times),
            )
            for _ in range(30)
        ]

    def partition_catalog(self):
        return [
            ("crm01", 31, "a", "ORD.TRADE_HEAD"),
            ("crm01", 3, "a", None),
            ("crm02", 31, "b", "ORD.STOCK"),
            ("crm02", 3, "b", "ORD.TRADE_HEAD"),
        ]

    def source_columns(self):
        return [
            ("ORD.TRADE_HEAD", 0, "TRADE_ID", "integer", True),
            ("ORD.TRADE_HEAD", 5, "STATUS", "text", False),
            ("ORD.STOCK", 1, "COUNTED_AT", "time", False),
            ("ORD.STOCK", 5, "PRICE", "decimal", False),
        ]

    def _time(self) -> datetime:
        return local_instant(f"2020-{self.choice(_DAYS)}") + timedelta(
            milliseconds=self.choice(_MILLIS)
        )

    def _log(
        self, partitions: list, size: int, make_payload: Callable[[], list]
    ) -> list[tuple]:
        rows, offsets = [], dict.fromkeys(partitions, 9)
        for arrived_at in sorted(self._time() for _ in range(size)):
            partition = self.choice(partitions)
            offsets[partition] += self.choice([1, 1, 1, 2, 9])
            delay = timedelta(
                seconds=self.choice([0] * 8 + [-1, 120, 3_720, 3 * 86_400])
            )
            rows.append(
                (
                    *partition,
                    offsets[partition],
                    arrived_at - delay,
                    arrived_at,
                    *make_payload(),
                )
            )
        rows += self.choices(rows, k=size // 10)
        return self.sample(rows, len(rows))

    def _damaged(self, body: bytes) -> bytes | None:
        return self.choice(
            [body] * 14 + [None, b"", body[:-1], body + wire.field(31, 1), b'{"A":1}']
        )

    def _column(self, index: int, values: list) -> bytes:
        sides = self.choice([["new"], ["old", "new"], ["old", "new"], ["old"]])
        name = self.choice(["", "", "STATUS", "N"])
        return wire.encode_column(
            index, name, **{side: self.choice(values) for side in sides}
        )

    def _key_and_record(self) -> list:
        trail_rba = self.randrange(-20, 100)
        position = {
            "source": self.choice(["a", "a", "a", "b", ""]),
            "trail_seq": self.choice([1, 2**32 - 1]),
            "trail_rba": trail_rba,
            "csn": "c",
            "operation_time": self.choice(_TIMES),
        }
        images = ["NEW", "PAID", "", None, b"\xff\xe4"]
        record = wire.encode(
            cdc.RECORD_TYPE,
            **position,
            xid=self.choice([f"{position['trail_seq']}.{trail_rba // 3}"] * 9 + [""]),
            trans_seq=self.choice([trail_rba % 3] * 9 + [0]),
            trans_flag=self.choice([trail_rba % 3] * 6 + [3]),
            operation_type=self.choice([5, 5, 10, 10, 10, 10, 3, 7]),
            table_name=self.choice(["ORD.TRADE_HEAD"] * 6 + ["ORD.STOCK", b"\xff"]),
            key_columns=[
                self._column(0, ["1"] * 6 + ["2", "7", None])
                for _ in range(self.choice([1] * 6 + [0, 2]))
            ],
            value_columns=[
                self._column(self.choice([1, 5, 5, 9]), images)
                for _ in range(self.randrange(4))
            ],
        )
        key = wire.encode(
            cdc.KEY_TYPE, **position | self.choice([{}, {}, {"csn": "stale"}])
        )
        return [self._damaged(key), self._damaged(record)]

    def _trade(self) -> str:
        trade_id = self.choice([1, self.randrange(60), self.randrange(60)])
        return self.choice([f'"{trade_id}"', f'"{trade_id}"', f"{trade_id}"])

    def _object(self, members: dict[str, str], *extra_members: str) -> str:
        parts = list(extra_members)
        for name, value in members.items():
            for _ in range(self.choice([1] * 24 + [0, 2])):
                raw_value = self.choice([value] * 20 + [self.choice(_EDGE_CASE_VALUES)])
                raw_name = self.choice(
                    [name] * 20 + [f"\\u{ord(name[0]):04x}{name[1:]}"]
                )
                parts.append(f'"{raw_name}"{self.choice([":", ":", " : "])}{raw_value}')
        template = self.choice(["{%s}", "{%s}", " {\n%s }\t"])
        separator = self.choice([",", " , "])
        return template % separator.join(self.sample(parts, len(parts)))

    def _body(self, members: dict[str, str]) -> str | None:
        text = self._object(members)
        return self.choice(
            [text] * 25 + [text[:-3], f"{text}x", self.choice(_MALFORMED_JSON), None]
        )

    def _feed(
        self, topic: str, code_member: str, codes: list[str], row_member: str
    ) -> list[tuple]:
        def make_order():
            members = {
                "TRADE_ID": self._trade(),
                "ORDER_TIME": json.dumps(self.choice(_TIMES)),
                "PROVINCE_CODE": self.choice(
                    ['"11"', '"11"', "11", '"31"', '"1"', '"11\\n"']
                ),
                "TRADE_TYPE_CODE": self.choice(['"100"', '"100"', "300", '"110"']),
                "NET_TYPE_CODE": self.choice(['"40"', '"40"', '"CP"', '"cp"']),
                "STATUS": '"NEW"',
                "FEE": self.choice(_FEES),
                "REMARK": self.choice(
                    ["null", '"say \\"FEE\\":1.50, null"', '{"a": null, "FEE": 0.10}']
                ),
            }
            row = self._object(members)
            row = self.choice(
                [row] * 6 + [json.dumps(row)] * 6 + [json.dumps(row[:-3]), f"[{row}]"]
            )
            return [self._body({code_member: self.choice(codes), row_member: row})]

        return self._log([(topic, 0), (topic, 1), (f"{topic}2", 0)], 300, make_order)

    def _cell(self) -> tuple[str, str, str, str]:
        family = self.choice(["F1"] * 5 + ["F2"])
        relation_key = self.choice(
            [salted_key(self.choice("127"), "APP"), "10|", "10f", "90|é", ""]
        )
        return self.choice(
            [
                (
                    "order_relation",
                    relation_key,
                    family,
                    self.choice([*LINK_MEMBERS, "NOTE"]),
                ),
                ("order_relation", salted_key("1", "APP"), "F1", "TRADE_ID"),
                (
                    "day_count",
                    f"crm01-3-202001{self.randrange(10, 22)}",
                    family,
                    "DAY_CNT",
                ),
                (
                    "hour_count",
                    "crm01-31-2020011500",
                    family,
                    self.choice(["HOUR_CNT", "DAY_CNT"]),
                ),
                (self.choice(["", "a/b=c"]), "k", family, "q"),
            ]
        )
