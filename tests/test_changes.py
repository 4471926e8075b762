"""Test the CDC plans against brute-force reference implementations."""

import re
from collections import Counter
from itertools import pairwise

from ordertide.functions import cdc
from ordertide.plans import changes, health
from ordertide.streaming.changes import TableMirror
from tests.support import plain, wire
from tests.support.compare import assert_rows
from tests.support.feeds import AppendableLog, make_row_change
from tests.support.plain import day, group_by, decode_image, message, row_id

TRADES = "ORD.TRADE_HEAD"


def flat(decoded, message_type):
    if decoded is None:
        return [False] + [None] * len(message_type)
    values = decoded.values()
    return [
        True,
        *([tuple(c.values()) for c in v] if isinstance(v, list) else v for v in values),
    ]


def read_new_orders(tables):
    return [
        r
        for r in plain.records(tables)
        if (r.topic, r.partition_id, r.operation_type) == ("crm01", 31, 5)
    ]


def read_row_changes(tables):
    row_changes = (
        c
        for c in plain.read_changes(tables)
        if c.key_columns and c.operation_type in (3, 5, 10)
    )
    return [((c.source, c.table_name, row_id(c)), c) for c in row_changes]


def column_names(tables):
    return {
        (c.table_name, c.column_index): c.column_name
        for c in plain.table(tables, "source_columns")
    }


def test_decoded_records_match_protobuf_runtime(spark, tables):
    expected = [
        (*message(row), *flat(wire.decode(cdc.RECORD_TYPE, row.msg), cdc.RECORD_TYPE))
        for row in plain.table(tables, "change_log")
    ]
    assert_rows(changes.decode_cdc_records(spark, tables), expected)


def test_validates_keys_against_records(spark, tables):
    shared_fields = ["source", "trail_seq", "trail_rba", "csn", "operation_time"]
    expected = []
    for row in plain.table(tables, "change_log"):
        key, record = wire.decode(cdc.KEY_TYPE, row.msg_key), wire.decode(
            cdc.RECORD_TYPE, row.msg
        )
        if row.msg_key is not None:
            fields_match = (
                key
                and record
                and all(key[name] == record[name] for name in shared_fields)
            )
            expected.append((*message(row), *flat(key, cdc.KEY_TYPE), fields_match))
    assert_rows(changes.decode_cdc_keys(spark, tables), expected)


def test_decodes_capture_checkpoints(spark, tables):
    expected = [
        (
            *message(row),
            row.ts,
            *flat(wire.decode(cdc.CHECKPOINT_TYPE, row.msg), cdc.CHECKPOINT_TYPE),
        )
        for row in plain.table(tables, "checkpoint_log")
    ]
    assert_rows(changes.decode_capture_checkpoints(spark, tables), expected)


def test_checkpoint_health_compares_consecutive_checkpoints(spark, tables):
    directions = {}
    daily_positions = {}
    source_positions = {}
    for row in plain.deduplicate_and_sort(plain.table(tables, "checkpoint_log")):
        checkpoint = wire.decode(cdc.CHECKPOINT_TYPE, row.msg)
        if checkpoint and checkpoint["source"]:
            key, previous = (checkpoint["source"], day(row.ts)), source_positions.get(
                checkpoint["source"]
            )
            current = (
                checkpoint["begin_trans_trail_seq"],
                checkpoint["begin_trans_trail_rba"],
            )
            directions.setdefault(key, []).append(
                previous and (current > previous) - (current < previous)
            )
            source_positions[checkpoint["source"]] = daily_positions[key] = current
    expected = [
        (*key, len(d), d.count(1), d.count(0), d.count(-1), *daily_positions[key])
        for key, d in directions.items()
    ]
    assert_rows(health.capture_checkpoint_health(spark, tables), expected)


def test_checkpoint_lag_counts_changes_replayed_on_restart(spark, tables):
    by_position = group_by(
        plain.records(tables), lambda r: (r.source, r.trail_seq, r.trail_rba)
    )
    published = group_by(
        ((*key, min(r.ts for r in rows)) for key, rows in by_position.items()),
        lambda item: item[0],
    )
    expected = []
    for row in plain.deduplicate_and_sort(plain.table(tables, "checkpoint_log")):
        if (checkpoint := wire.decode(cdc.CHECKPOINT_TYPE, row.msg)) and checkpoint[
            "source"
        ]:
            start = (
                checkpoint["begin_trans_trail_seq"],
                checkpoint["begin_trans_trail_rba"],
            )
            times = [
                ts
                for _, seq, rba, ts in published[checkpoint["source"]]
                if ts <= row.ts and (seq, rba) >= start
            ]
            lag = (
                plain.to_epoch_millis(row.ts) - plain.to_epoch_millis(min(times))
                if times
                else None
            )
            expected.append(
                (*message(row), row.ts, checkpoint["source"], *start, len(times), lag)
            )
    assert_rows(health.capture_checkpoint_lag(spark, tables), expected)


def test_counts_new_orders_per_day(spark, tables):
    counts = Counter(day(record.ts) for record in read_new_orders(tables))
    assert_rows(
        changes.daily_insert_count(spark, tables),
        [("crm01", *item) for item in counts.items()],
    )


def test_new_order_running_totals_per_ingestion_window(spark, tables):
    counts = Counter(
        (day(r.ts), plain.window_end(r.arrived_at, 180))
        for r in read_new_orders(tables)
    )
    expected = [
        (
            date,
            end,
            cnt,
            sum(
                n
                for (other_date, other_end), n in counts.items()
                if other_date == date and other_end <= end
            ),
        )
        for (date, end), cnt in counts.items()
    ]
    assert_rows(changes.ingestion_window_totals(spark, tables), expected)


def test_counts_records_by_operation_type(spark, tables):
    counts = Counter(
        (r.topic, r.table_name, day(r.ts), r.operation_type)
        for r in plain.records(tables)
    )
    expected = [(*key, "I" if key[3] == 5 else "O", cnt) for key, cnt in counts.items()]
    assert_rows(changes.cdc_operation_mix(spark, tables), expected)


def test_validates_partitions_against_catalog(spark, tables):
    catalog = {
        (row.topic, row.partition_id): row.table_name
        for row in plain.table(tables, "partition_catalog")
    }
    expected = []
    for partition, records in group_by(
        plain.records(tables), lambda r: message(r)[:2]
    ).items():
        for name, rows in group_by(records, lambda r: r.table_name).items():
            catalog_table = catalog.get(partition)
            insert_cnt = sum(r.operation_type == 5 for r in rows)
            expected.append(
                (
                    *partition,
                    name,
                    catalog_table,
                    name == catalog_table,
                    len(rows),
                    insert_cnt,
                    len(rows) / len(records),
                )
            )
    assert_rows(changes.partition_table_check(spark, tables), expected)


def test_capture_delay_percentiles_are_within_rank_error(spark, tables):
    timestamped_records = (
        r for r in plain.records(tables) if plain.local_time(r.operation_time)
    )
    groups = group_by(timestamped_records, lambda r: (r.topic, day(r.ts)))
    rows = changes.approx_capture_delay(spark, tables).collect()
    assert sorted((row.topic, row.day) for row in rows) == sorted(groups)
    for row in rows:
        records = groups[row.topic, row.day]
        delays = sorted(
            plain.to_epoch_millis(r.ts)
            - plain.to_epoch_millis(plain.local_time(r.operation_time))
            for r in records
        )
        n = len(delays)
        assert (row.row_cnt, row.max_ms) == (n, delays[-1])
        for quantile, value in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            assert value in [
                d
                for rank, d in enumerate(delays, 1)
                if abs(rank - quantile * n) <= 0.01 * n + 1
            ]


def test_classifies_rows_as_new_resent_or_duplicate(spark, tables):
    original_messages = {message(change) for change in plain.read_changes(tables)}
    records_with_source = (record for record in plain.records(tables) if record.source)
    expected = []
    for key, rows in group_by(
        records_with_source, lambda r: (r.topic, day(r.ts))
    ).items():
        messages = set(map(message, rows))
        inserts = [message(r) for r in rows if r.operation_type == 5]
        counts = (
            len(rows) - len(messages),
            len(messages - original_messages),
            len(messages & original_messages),
        )
        expected.append(
            (
                *key,
                len(rows),
                *counts,
                len(inserts) - len(original_messages.intersection(inserts)),
            )
        )
    assert_rows(changes.cdc_resent_changes(spark, tables), expected)


def test_complete_transactions_require_contiguous_sequence_in_trail_order(
    spark, tables
):
    expected = []
    for key, rows in group_by(
        (c for c in plain.read_changes(tables) if c.xid),
        lambda c: (c.source, c.xid, c.csn),
    ).items():
        flags = [3] if len(rows) == 1 else [0, *[1] * (len(rows) - 2), 2]
        is_complete = [(c.trans_seq, c.trans_flag) for c in rows] == list(
            enumerate(flags)
        )
        distinct_counts = len({c.table_name for c in rows}), len(
            {message(c)[:2] for c in rows}
        )
        expected.append(
            (
                *key,
                len(rows),
                *distinct_counts,
                min(c.ts for c in rows),
                max(c.ts for c in rows),
                is_complete,
            )
        )
    assert_rows(changes.cdc_transactions(spark, tables), expected)


def test_column_changes(spark, tables):
    names, expected = column_names(tables), []
    for change in plain.read_changes(tables):
        for column in change.value_columns if change.operation_type == 10 else []:
            old = decode_image(column, "old")
            new = decode_image(column, "new")
            if column["new_have"] and not (column["old_have"] and old == new):
                name = column["name"] or names.get((change.table_name, column["index"]))
                change_key = (
                    change.source,
                    change.trail_seq,
                    change.trail_rba,
                    change.table_name,
                    row_id(change),
                )
                expected.append(
                    (*change_key, column["index"], name, column["old_have"], old, new)
                )
    assert_rows(changes.cdc_column_changes(spark, tables), expected)


def test_validates_columns_against_data_dictionary(spark, tables):
    types = {
        (c.table_name, c.column_index): c.data_type
        for c in plain.table(tables, "source_columns")
    }
    validators = {
        "integer": re.compile("-?[0-9]+").fullmatch,
        "decimal": re.compile(r"-?[0-9]+(\.[0-9]+)?").fullmatch,
        "time": plain.local_time,
    }
    observations_by_column = {}
    for record in plain.records(tables):
        for column in record.key_columns + record.value_columns:
            observations_by_column.setdefault(
                (record.table_name, column["index"]), []
            ).append((record.ts, decode_image(column, "new")))
    names, expected = column_names(tables), []
    for key, observations in observations_by_column.items():
        times, values = zip(*observations)
        is_valid = validators.get(types.get(key), lambda value: True)
        invalid_cnt = sum(value is not None and not is_valid(value) for value in values)
        expected.append(
            (
                *key,
                names.get(key),
                types.get(key),
                len(observations),
                invalid_cnt,
                min(times),
            )
        )
    assert_rows(changes.cdc_dictionary_check(spark, tables), expected)


def test_status_history(spark, tables):
    histories = {}
    for change in plain.read_changes(tables):
        images = [None] + [
            decode_image(c, "new") for c in change.value_columns if c["index"] == 5
        ]
        status = {3: "DELETED", 5: images[-1], 10: images[-1]}.get(
            change.operation_type
        )
        if change.table_name == TRADES and status is not None:
            periods = histories.setdefault((change.source, row_id(change)), [])
            if not periods or periods[-1][0] != status:
                periods.append((status, plain.local_time(change.operation_time)))
    expected = [
        (
            *trade_key,
            version,
            *period,
            next_period and next_period[1],
            next_period is None,
        )
        for trade_key, periods in histories.items()
        for version, (period, next_period) in enumerate(pairwise([*periods, None]), 1)
    ]
    assert_rows(changes.trade_status_history(spark, tables), expected)


def test_detects_before_image_mismatches(spark, tables):
    state, expected = {}, []
    for key, change in read_row_changes(tables):
        last_values = {} if change.operation_type == 5 else state.get(key, {})
        for index, column in {c["index"]: c for c in change.value_columns}.items():
            if (
                column["old_have"]
                and index in last_values
                and last_values[index] != decode_image(column, "old")
            ):
                change_key = change.source, change.trail_seq, change.trail_rba, index
                expected.append(
                    (
                        *change_key,
                        *key[1:],
                        last_values[index],
                        decode_image(column, "old"),
                    )
                )
            if column["new_have"]:
                last_values[index] = decode_image(column, "new")
        state[key] = {} if change.operation_type == 3 else last_values
    assert_rows(changes.cdc_before_image_breaks(spark, tables), expected)


def test_mirror_matches_changes_applied_in_trail_order(spark, tables):
    mirror = {}
    for key, change in read_row_changes(tables):
        old_values = mirror.pop(key, [{}])[0]
        new_values = {
            c["index"]: decode_image(c, "new")
            for c in change.value_columns
            if c["new_have"]
        }
        if change.operation_type != 3:
            values = (
                new_values if change.operation_type == 5 else old_values | new_values
            )
            mirror[key] = values, change.trail_seq, change.trail_rba
    assert_rows(
        changes.cdc_current_rows(spark, tables),
        [(*key, *row) for key, row in mirror.items()],
    )


def test_mirror_merges_late_changes_without_restoring_deleted_rows(spark, tmp_path):
    log = AppendableLog(spark, tmp_path, maxFilesPerTrigger="1")
    log.add(
        [
            make_row_change(0, 30, cdc.DELETE, "gone"),
            make_row_change(1, 40, cdc.UPDATE, "kept", c1="new"),
        ]
    )
    log.add(
        [
            make_row_change(2, 10, cdc.INSERT, "gone", c1="x"),
            make_row_change(3, 20, cdc.INSERT, "kept", c1="old", c2=None),
        ]
    )
    log.add([make_row_change(4, 40, cdc.UPDATE, "kept", c3="only in the resent copy")])
    mirror_df = TableMirror(spark, f"{tmp_path}/job").drain(log.stream())
    assert_rows(
        mirror_df.select("row_id", "column_values", "trail_rba"),
        [("kept", {1: "new", 2: None}, 40)],
    )


def test_hot_row_counts_are_within_error_bounds(spark, tables):
    exact_counts = Counter(
        (r.source, r.table_name, row_id(r))
        for r in plain.records(tables)
        if r.key_columns
    )
    total = exact_counts.total()
    actual = {
        tuple(row[:3]): row for row in changes.hot_source_rows(spark, tables).collect()
    }
    assert actual.keys() >= {
        key for key, cnt in exact_counts.items() if cnt >= total / 1000
    }
    for key, row in actual.items():
        assert (
            exact_counts[key] >= total / 2000 >= abs(row.approx_cnt - exact_counts[key])
        )
        assert row.total_cnt == total


def test_republishes_inserts_with_named_columns(spark, tables):
    names, expected = column_names(tables), []
    for record in plain.records(tables):
        if (record.operation_type, record.table_name) == (5, TRADES):
            fields = {
                c["name"]
                or names.get((TRADES, c["index"]), f"COL_{c['index']}"): decode_image(
                    c, "new"
                )
                for c in record.key_columns + record.value_columns
                if decode_image(c, "new") is not None
            }
            expected.append(
                (*message(record), fields, {"OPERATION_TYPE__": "I", "DATA__": fields})
            )
    published = changes.republish_inserts_as_json(spark, tables).collect()
    assert_rows(
        [(*row[:4], plain.parse_json(row.payload)) for row in published], expected
    )
