"""Tests for key counting and weight aggregation. All texts are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ordertide.llm import tallies
from ordertide.llm.batches import sizes_to_offsets
from ordertide.llm.tallies import KeyWeights, count_keys, sum_weights
from tests.llm.corpus import documents, table

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_byte_key_extractor(most_batch_bytes=4 << 20):
    """Return an extractor that emits one key per byte (``c`` is 0) and rejects batches over ``most_batch_bytes``."""

    def extract_keys(texts):
        if texts.get_total_buffer_size() > most_batch_bytes:
            raise ValueError(f"a batch of {texts.get_total_buffer_size()} bytes")
        encoded = texts.cast(pa.binary()).to_pylist()
        byte_values = np.frombuffer(b"".join(encoded), np.uint8)
        return byte_values.astype(np.int64) - ord("c"), sizes_to_offsets(
            [len(text) for text in encoded]
        )

    return extract_keys


def test_large_partition_is_split_into_small_arrow_batches(spark):
    docs = spark.range(4_000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('cd', 1500 + int(id % 2)) AS text"
    )
    counts = count_keys(docs, make_byte_key_extractor(), col("doc_id") % 2 == 0)
    assert sorted(counts.collect()) == [
        (0, 6_002_000, 3_000_000),
        (1, 6_002_000, 3_000_000),
    ]
    model = KeyWeights(
        make_byte_key_extractor(),
        counts.selectExpr("key", "seen", "double(key) AS weight"),
    )
    sums = sum_weights(docs, ["doc_id"], [model], shared_keys=2)
    assert sorted(sums.collect()) == [
        (doc_id, 1_500 + doc_id % 2) for doc_id in range(4_000)
    ]


def test_summing_uses_little_memory_beyond_broadcast_weights(spark, monkeypatch):
    monkeypatch.setattr(tallies, "per_text", lambda compute, return_type: compute)
    weights = spark.range(1_000_000).selectExpr(
        "id AS key", "1L AS seen", "double(id) AS weight"
    )
    compute = tallies._sum_frequent_weights(
        [KeyWeights(make_byte_key_extractor(), weights)], [0]
    )
    texts = pa.array(["c" * 1_500 + "d" * size for size in range(1_000)])
    tracemalloc.start()
    try:
        sums = compute(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sums.field("model_0").to_pylist() == [
        {"weight": size, "rare": []} for size in range(1_000)
    ]
    # The keys and weights alone take 16 MB.
    assert peak_bytes < 40e6


@pytest.mark.parametrize("shared_keys", [0, 1, 2, 5])
def test_sums_do_not_depend_on_which_keys_are_broadcast(spark, shared_keys):
    rows = [(1, 8, 1e3), (-2, 2, 1.0), (2, 1, 1e4), (-1, 16, 10.0), (0, 4, 100.0)]
    model = KeyWeights(
        make_byte_key_extractor(),
        table(spark, "key bigint, seen bigint, weight double", rows),
    )
    docs = documents(spark, [(1, "abcde"), (2, "ccc"), (3, "a" + "b" * 15 + "d" * 7)])
    assert sorted(sum_weights(docs, ["doc_id"], [model], shared_keys).collect()) == [
        (1, 11_111),
        (2, 300),
        (3, 7_151),
    ]


@pytest.mark.parametrize("chosen", [None, "32m"])
def test_restores_session_batch_size_after_failure(spark, chosen):
    if chosen:
        spark.conf.set(MAX_BATCH_BYTES_KEY, chosen)
    try:
        with pytest.raises(Exception, match="a batch of"):
            count_keys(
                documents(spark, [(1, "abc")]),
                make_byte_key_extractor(most_batch_bytes=0),
                lit(True),
            )
        assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) == chosen
    finally:
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
