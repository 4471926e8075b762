"""Test column expressions on hand-written values. The malformed inputs are synthetic."""

import json
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, expr, lit, struct

from ordertide.functions import time
from ordertide.functions.json import extract_json_members
from ordertide.functions.json_text import drop_null_members
from ordertide.functions.keys import salted_row_key
from ordertide.functions.text import decode_text, token_map
from ordertide.functions.time import local_instant
from ordertide.operators.orders import STANDARD_FEED, validate_orders, unwrap_orders
from tests.support import plain
from tests.support.compare import assert_rows

DEEPLY_NESTED_JSON = "[" * 200 + '1.10, "]"' + "]" * 200
# Injection payloads that try to close and reopen the JSON wrapper they are parsed in.
JSON_INJECTION_TEXTS = [
    '{"A": 1}],"x":[1',
    '{"A": 1}],"body":[{"A": 2}',
    '{"A": 1}],"body is whole":true} x',
    '{"A": 1},{"A": "seal"}],"x":[1',
    '{"A": 1},{"A": "seal"}]}',
]
JSON_TEXTS = [
    *JSON_INJECTION_TEXTS,
    '{"A": 1.50, "B": "x"}',
    '{"A": 12345678901234567.89, "B": 1E400}',
    '{"A":\n-0\n, "B": 0}',
    '{"A": 1, "A": null, "\\u0042": false}',
    '{"A": null, "A": "\\ud83d\\ude00 \\"null\\"", "B": "null"}',
    f'{{"B": {DEEPLY_NESTED_JSON} , "A": {{"A": 2}}, "C": null}}',
    '{"a": 1, "Z": {"A": 1}, "": "\\\\"}',
    json.dumps({"B": 'x\\"' * 50_000, "A": [0.5] * 20_000}),
    " { } ",
    *(
        None,
        "",
        " ",
        "null",
        '"{}"',
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "{'A': 1}",
        "{A: 1}",
    ),
    *(
        '{"A": 01}',
        '{"A": NaN}',
        '{"A": 1,}',
        '{"A": 1, "Z": "\\q"}',
        '{"A": 1, "Z": [1,,2]}',
        '{"A": "\t"}',
    ),
]


def assert_expression_results(spark, data_type, expression, expected):
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {data_type}"
    )
    assert_rows(input_df.select("value", expression), expected.items())


def test_json_extraction_is_strict_and_preserves_value_formatting(spark):
    parsed = {text: plain.members(text) for text in JSON_TEXTS}
    expected = {
        text: None if body is None else (body.get("A"), body.get("B"))
        for text, body in parsed.items()
    }
    for decimals in ([], ["A"]):
        assert_expression_results(
            spark,
            "string",
            expr(extract_json_members("value", ["A", "B"], decimals=decimals)),
            expected,
        )


def test_rejects_json_injection_in_encoded_order_row(spark):
    bodies = [
        (json.dumps({"OPERATION_TYPE__": "I", "DATA__": text}),)
        for text in JSON_INJECTION_TEXTS
    ]
    validated_df = validate_orders(
        spark.createDataFrame(bodies, "msg string"), STANDARD_FEED, ["A"]
    )
    assert {row.reason for row in validated_df.collect()} == {"no_order_row"}


def test_fuzzed_order_parsing_matches_python_reference(spark, odd_tables):
    rng = random.Random(0)
    fields = ["TRADE_ID", "FEE"]
    originals = [row.msg for row in plain.table(odd_tables, "standard_log") if row.msg]
    expected = {}
    for text in rng.choices(originals, k=20_000):
        index = rng.randrange(len(text))
        text = (
            text[:index]
            + rng.choice(["", *'{}[]",:\\-0.e '])
            + text[index + rng.randrange(3) :]
        )
        body = plain.members(text)
        order = plain.members((body or {}).get("DATA__"))
        expected[text] = (
            text,
            body is None,
            None if order is None else (*map(order.get, fields), body["DATA__"]),
        )
    log_df = spark.createDataFrame([(text,) for text in expected], "msg string")
    order_expr = (
        f"if(inner_row IS NULL, NULL, struct(inner_row.*, {STANDARD_FEED.order_row()}))"
    )
    assert_rows(
        unwrap_orders(log_df, STANDARD_FEED, fields).selectExpr(
            "msg", "body IS NULL", order_expr
        ),
        expected.values(),
    )


def test_drop_null_members_preserves_other_members_verbatim(spark):
    objects = [(text,) for text in JSON_TEXTS if plain.members(text) is not None]
    result_df = spark.createDataFrame(objects, "value string").selectExpr(
        "value", drop_null_members("value")
    )
    for text, cleaned in result_df.collect():
        non_null_members = {
            name: raw
            for name, raw in plain.parse_raw_members(text).items()
            if raw != "null"
        }
        assert plain.parse_raw_members(cleaned) == non_null_members


def test_local_time_conversions_ignore_session_dst_transitions(spark):
    texts = [
        "2020-03-08 02:30:00",
        "2020-03-08 07:30:00",
        "2020-11-01 01:30:00",
        "1969-12-31 23:59:59",
    ]
    expected = {
        local_instant(text): (text, text[:10], int(text[11:13])) for text in texts
    }
    parts = struct(
        time.format_timestamp("value", time.TIMESTAMP_FORMAT),
        time.local_day("value"),
        time.local_hour("value"),
    )
    assert_expression_results(spark, "timestamp", parts, expected)
    assert_expression_results(
        spark,
        "string",
        time.parse_local_time("value"),
        {text: local_instant(text) for text in texts},
    )


def test_malformed_or_out_of_range_timestamps_parse_to_null(spark):
    texts = [
        "2020-02-30 00:00:00",
        "2020-2-3 04:05:06",
        "2020-02-03 04:05:60",
        "0000-01-01 00:00:00",
        "2020-02-03",
        "",
    ]
    assert_expression_results(
        spark, "string", time.parse_local_time("value"), dict.fromkeys([*texts, None])
    )


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    expected_ends = {
        local_instant("2020-01-15 10:00"): local_instant("2020-01-15 10:02"),
        local_instant("2020-01-15 09:59:59.999"): local_instant("2020-01-15 10:00"),
        local_instant("1960-01-01 00:01"): local_instant("1960-01-01 00:02"),
    }
    assert_expression_results(
        spark, "timestamp", time.window_end("value"), expected_ends
    )
    with pytest.raises(ValueError, match="positive length"):
        time.window_end("value", timedelta(0))


def test_subtract_month_clamps_to_month_end(spark):
    assert_expression_results(
        spark,
        "string",
        time.subtract_month("value"),
        {"2020-03-31": "2020-02-29", "2020-01-15": "2019-12-15"},
    )


def test_salted_key_prefix_is_derived_from_hash_suffix(spark):
    key = salted_row_key("value", lit("S"))
    assert_expression_results(
        spark, "string", key, {"0": "10cSb6589fc6ab0dc82cf12099d1c2d40ab994e8410c"}
    )


def test_token_map_drops_only_trailing_empty_tokens(spark):
    expected = {
        "a,b,a,,": {"a": "a7", "b": "b7"},
        ",a": {"": "7", "a": "a7"},
        ",,": {},
        "": {"": "7"},
    }
    assert_expression_results(spark, "string", token_map(col("value"), 7), expected)


def test_non_utf8_decoding_replaces_invalid_bytes(spark):
    body = col("value")
    expected = {
        "订单".encode("gbk"): ("订单", True),
        b"a\xff": ("a�", False),
        None: (None, None),
    }
    assert_expression_results(spark, "binary", decode_text(body, "GBK"), expected)
