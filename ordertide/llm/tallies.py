"""Counts keys across a corpus and sums per-key weights for each text, at any key cardinality.

A bounded number of the most frequent keys are broadcast. The remaining keys are joined, and because
they are all rare, that join has no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from ordertide.llm.batches import per_text, chunk_by_size, small_batches, chunk_texts
from ordertide.llm.frames import (
    compute_frequency_threshold,
    spread,
    text,
    with_struct_fields,
)
from ordertide.operators.keyed import aggregate
from ordertide.workspace import stage

# Returns a flat array of the texts' 64-bit keys, and the per-text offsets. Each text must have at least one key.
KeyExtractor = Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]
# Bounds memory use: there can be one key per byte of text, and each lookup needs several 8-byte values.
_LOOKUP_BYTES = 256 << 10


@dataclass(frozen=True)
class KeyWeights:
    """A key extractor and a staged ``table`` of ``key``, ``seen`` and weight columns for every key in the corpus."""

    keys_of: KeyExtractor
    table: DataFrame

    @property
    def names(self) -> list[str]:
        return [name for name in self.table.columns if name not in ("key", "seen")]


def count_keys(
    docs: DataFrame, keys_of: KeyExtractor, is_training: Column
) -> DataFrame:
    """Return a staged table of counts per ``key`` in all texts (``seen``) and in training texts (``trained``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"])
        ):
            keys, offsets = keys_of(rows["text"])
            training_mask = np.repeat(
                rows["is_training"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            for in_training in (True, False):
                unique_keys, key_counts = np.unique(
                    keys[training_mask == in_training], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "key": unique_keys,
                        "seen": key_counts,
                        "trained": key_counts * in_training,
                    }
                )

    texts = spread(docs).select(text().alias("text"), is_training.alias("is_training"))
    counts = texts.mapInArrow(
        count_partition, "key bigint, seen bigint, trained bigint"
    )
    with small_batches(docs.sparkSession):
        return stage(
            aggregate(counts, ["key"], seen="sum(seen)", trained="sum(trained)")
        )


def sum_weights(
    docs: DataFrame,
    keep_cols: Sequence[str],
    models: Sequence[KeyWeights],
    shared_keys: int,
) -> DataFrame:
    """Return each row's ``keep_cols`` and the sum of each weight column over the keys in its text."""
    thresholds = [
        compute_frequency_threshold(model.table, shared_keys) for model in models
    ]
    numbered = spread(docs).select(
        *keep_cols, "text", monotonically_increasing_id().alias("row_no")
    )
    with small_batches(docs.sparkSession):
        rows = sums = stage(
            with_struct_fields(
                numbered, _sum_frequent_weights(models, thresholds)
            ).drop("text")
        )
    total_exprs = []
    for i, (model, threshold) in enumerate(zip(models, thresholds)):
        rare_keys = rows.selectExpr("row_no", f"explode(model_{i}.rare) AS key")
        weighted = rare_keys.join(
            model.table.where(col("seen") < threshold if threshold else lit(False)),
            "key",
        )
        rare_sums = aggregate(
            weighted, ["row_no"], **{name: f"sum({name})" for name in model.names}
        )
        sums = sums.join(rare_sums, "row_no", "left")
        total_exprs += [
            f"model_{i}.{name} + coalesce({name}, 0) AS {name}" for name in model.names
        ]
    return sums.selectExpr(*keep_cols, *total_exprs)


def _sum_frequent_weights(
    models: Sequence[KeyWeights], thresholds: Sequence[int]
) -> Column:
    """Per text and model, sum the weights of keys that meet the frequency threshold and list the rest as ``rare``."""
    sum_fns = [
        partial(
            _sum_known_weights,
            model.keys_of,
            _broadcast_frequent_weights(model, threshold),
        )
        for model, threshold in zip(models, thresholds)
    ]
    schemas = (
        {**dict.fromkeys(model.names, pa.float64()), "rare": pa.list_(pa.int64())}
        for model in models
    )
    result_type = pa.struct(
        {f"model_{i}": pa.struct(schema) for i, schema in enumerate(schemas)}
    )

    def sum_batch(texts: pa.StringArray) -> pa.Array:
        chunks = (
            texts[chunk]
            for chunk in chunk_by_size(
                pc.binary_length(texts).to_numpy(), _LOOKUP_BYTES
            )
        )
        sums = [
            pa.StructArray.from_arrays([fn(chunk) for fn in sum_fns], result_type.names)
            for chunk in chunks
        ]
        return pa.concat_arrays(sums)

    return per_text(sum_batch, result_type)


def _broadcast_frequent_weights(model: KeyWeights, threshold: int) -> Broadcast:
    """Broadcast the frequent keys and their weights, sorted so that workers need not build their own hash tables."""
    frequent = (
        model.table.where(col("seen") >= threshold)
        .select("key", *model.names)
        .toArrow()
        .sort_by("key")
    )
    # Append a sentinel row of zeros that all rare keys map to.
    known_keys, *weights = (
        np.append(column.to_numpy(), 0) for column in frequent.columns
    )
    return model.table.sparkSession.sparkContext.broadcast(
        (known_keys, dict(zip(model.names, weights)))
    )


def _sum_known_weights(
    keys_of: KeyExtractor, shared: Broadcast, texts: pa.StringArray
) -> pa.Array:
    known_keys, weights = shared.value
    keys, offsets = keys_of(texts)
    unique_keys, codes = np.unique(keys, return_inverse=True)
    sentinel_index = len(known_keys) - 1
    indices = np.searchsorted(known_keys[:sentinel_index], unique_keys)
    indices[known_keys[indices] != unique_keys] = sentinel_index
    sums = [
        np.add.reduceat(column[indices][codes], offsets[:-1])
        for column in weights.values()
    ]
    rare_positions = np.flatnonzero((indices == sentinel_index)[codes])
    rare_keys = pa.ListArray.from_arrays(
        np.searchsorted(rare_positions, offsets), keys[rare_positions]
    )
    return pa.StructArray.from_arrays([*sums, rare_keys], [*weights, "rare"])
