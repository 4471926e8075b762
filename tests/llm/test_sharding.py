from collections import Counter

import pytest
import xxhash
from pyspark.errors import AnalysisException

from ordertide.llm import plans
from ordertide.llm.sharding import build_slot_table, with_shards, write_shards
from tests.llm.corpus import documents, with_edge_case_rows
from tests.support.compare import assert_rows


def hash_to_slot(key, n_slots):
    return (
        int.from_bytes(xxhash.xxh64_digest(str(key).encode(), 42), signed=True)
        % n_slots
    )


def test_slot_table_is_balanced_and_independent_of_shard_order():
    slot_table = build_slot_table(range(37), 10_007)
    assert set(Counter(slot_table).values()) == {270, 271}
    assert slot_table == build_slot_table([*reversed(range(37)), 3], 10_007)


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_slot_table(range(32), 65_537)
    after = build_slot_table(set(range(32)) - {5}, 65_537)
    assert sum(old not in (new, 5) for old, new in zip(before, after)) < 0.01 * 65_537


@pytest.mark.parametrize(
    "shards, size", [([], 7), ([0], 1), ([0], 49), (range(8), 7), ([0], 2**31 - 1)]
)
def test_build_slot_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_slot_table(shards, size)


def test_sample_documents_are_sharded_by_hash_slot(spark, given_tables, given_rows):
    slot_table = build_slot_table(plans.SHARDS, 65_537)
    row_slots = [
        (row, hash_to_slot(row["doc_id"], 65_537)) for row in given_rows("documents")
    ]
    expected = [
        (row["doc_id"], slot, slot_table[slot], len(row["text"].encode()))
        for row, slot in row_slots
    ]
    assert_rows(plans.document_shards(spark, given_tables), expected)


def test_write_shards_round_trips_edge_case_rows_and_rejects_overwrite(spark, tmp_path):
    rows = with_edge_case_rows(["first", "long " * 400_000])
    slot_table = build_slot_table([2, 4, 9], 101)
    sharded = with_shards(documents(spark, rows, ["slot", "SHARD"]), [2, 4, 9], 101)
    slots = [
        hash_to_slot(text if doc_id is None else doc_id, 101) for doc_id, text in rows
    ]
    expected = [
        (*row, "mine", "mine", "mine", slot, slot_table[slot])
        for row, slot in zip(rows, slots)
    ]
    assert_rows(write_shards(sharded, str(tmp_path / "shards")), expected)
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded, str(tmp_path / "shards"))


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert (
        write_shards(
            with_shards(documents(spark, []), [0], 7), str(tmp_path / "shards")
        ).collect()
        == []
    )
