"""Helpers for processing Arrow batches in small chunks to bound per-task memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from ordertide.llm.frames import text

_CHUNK_BYTES = 2 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to about one chunk. Oversized texts are not split.

    By default, a batch of texts takes tens of megabytes, which each task holds both off-heap in the JVM and in Python.
    """
    previous_limit = spark.conf.get(_MAX_BATCH_BYTES_CONF, None)
    spark.conf.set(_MAX_BATCH_BYTES_CONF, _CHUNK_BYTES)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_MAX_BATCH_BYTES_CONF)
        else:
            spark.conf.set(_MAX_BATCH_BYTES_CONF, previous_limit)


def per_text(
    func: Callable[[pa.StringArray], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to the text column as a chunked Arrow UDF, producing one ``return_type`` value per row."""

    @arrow_udf(from_arrow_type(return_type))
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[chunk]).cast(return_type)
            for texts in batches
            for chunk in chunk_texts(texts)
        )

    # Mark as nondeterministic so the optimizer does not evaluate it twice, for a filter and for the projection.
    return apply_in_chunks.asNondeterministic()(text())


def chunk_texts(texts: pa.Array) -> list[slice]:
    """Return slices of about 2 MB each, without splitting individual texts."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return consecutive slices whose item sizes sum to at most ``target_size``, excluding each slice's last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return [
        slice(start, end)
        for start, end in pairwise(run_bounds(offsets // target_size).tolist())
    ]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_bounds(sorted_values)[:-1]]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of ``(i, j)`` for every ``starts[i] <= j < ends[i]``."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - sizes_to_offsets(sizes)[:-1], sizes
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the numeric column ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = run_bounds(keys)[-2]
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
