"""Extract the main text of web pages by removing the lines each shares with its nearest page on the same host.

Pages are range-partitioned by address into evenly sized slices, regardless of host size. Consecutive
pages that contain the same article or are empty form a run, so the nearest different article is on one
of the two pages bordering that run. The first pass finds runs of any length from addresses and hashes.
The second pass scans each slice in order, with a run's bordering pages replicated to it wherever the
scan would not reach them in time. Slice boundaries therefore do not affect the result, and no task
holds a whole run in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    get,
    lag,
    last,
    lit,
    lower,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ordertide.llm.batches import chunk_texts
from ordertide.llm.frames import json_literal
from ordertide.llm.html_lines import Outline, outline
from ordertide.llm.page_template import (
    article_hashes,
    extract_article_lines,
    is_same_article,
    find_shared_lines,
)
from ordertide.operators.skew import lookup_join, estimate_size_bytes
from ordertide.workspace import stage

# Captures the host without "www.", and the path with its query string.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?i:www\.)?([^/?#\s]*)([^#\s]*)"
_SLICE_BYTES = 32 << 20
_SAMPLES_PER_SLICE = 32
# Slice boundaries are literals in the query plan. Beyond this limit, slices grow in size instead.
_MAX_SLICES = 20_000
_OUTPUT_BATCH_CHARS = 4 << 20
# A row's role relative to the page at its sort position. Replicas sort before the page itself.
_BEFORE, _AFTER, _OWN = range(3)
_RUN_BATCH_SIZE = 10_000
_FINGERPRINTS_SCHEMA = pa.schema(
    {
        "slice": pa.int32(),
        "place": pa.string(),
        "article": pa.int64(),
        "shown": pa.list_(pa.int64()),
    }
)
_RUNS_SCHEMA = pa.schema(
    {
        "slice": pa.int32(),
        "article": pa.int64(),
        **dict.fromkeys(["before", "start", "borrower", "end", "after"], pa.string()),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "partner_id": pa.int64(),
        "n_lines": pa.int64(),
        "n_shared": pa.int64(),
    }
)


def extract_main_text(pages: DataFrame, slices: int | None = None) -> DataFrame:
    """Return ``(page_id, url, text, partner_id, n_lines, n_shared)`` for every ``(page_id, url, html)`` row.

    ``text`` is the article's blocks separated by blank lines. Each page is diffed against a partner. The
    candidates are the nearest non-empty page on each side with the same host and a different article. The
    one with the longer common path prefix is chosen, with ties going to the earlier page. ``n_shared`` is
    how many of the page's ``n_lines`` align with the partner. Pages without a partner or a URL are
    extracted from their markup alone. Null or empty HTML produces empty text. Duplicate rows get identical
    results, and other columns are ignored. ``slices`` only affects partitioning.
    """
    url = coalesce("url", lit(""))
    host = lower(regexp_extract(url, _URL_PATTERN, 1))
    path = regexp_extract(url, _URL_PATTERN, 2)
    address = concat_ws(
        " ", host, path, coalesce(col("page_id").cast("string"), lit(""))
    )
    sanitized = pages.selectExpr(
        "page_id",
        "make_valid_utf8(url) AS url",
        "make_valid_utf8(coalesce(html, '')) AS html",
    )
    with_address = sanitized.withColumn("address", address)

    boundaries = _sample_slice_boundaries(
        with_address, slices or _estimate_slice_count(pages)
    )
    sort_key = concat_ws(" ", "address", F.hex(xxhash64("url", "html")))
    sliced = with_address.withColumns(
        {"slice": _find_slice_index(boundaries), "place": sort_key}
    ).drop("address")
    num_slices = max(len(boundaries), 1)

    fingerprints = sliced.select("slice", "place", "html").mapInArrow(
        _compute_fingerprints, from_arrow_schema(_FINGERPRINTS_SCHEMA)
    )
    sorted_fingerprints = fingerprints.repartitionById(
        num_slices, "slice"
    ).sortWithinPartitions("place")
    replication_plan = stage(
        _plan_page_replication(
            stage(
                sorted_fingerprints.mapInArrow(_runs, from_arrow_schema(_RUNS_SCHEMA))
            ),
            num_slices,
        )
    )
    replicas = lookup_join(
        sliced.drop("slice"), replication_plan, ["place"], "inner"
    ).distinct()
    with_replicas = sliced.withColumn("role", lit(_OWN)).unionByName(
        replicas, allowMissingColumns=True
    )
    sorted_pages = with_replicas.repartitionById(
        num_slices, "slice"
    ).sortWithinPartitions(coalesce("borrower", "place"), "role")

    return sorted_pages.mapInArrow(
        lambda batches: _to_record_batches(_extract_articles(_parse_pages(batches))),
        from_arrow_schema(_RESULT_SCHEMA),
    )


def _estimate_slice_count(pages: DataFrame) -> int:
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    return min(
        max(2 * parallelism, estimate_size_bytes(pages) // _SLICE_BYTES), _MAX_SLICES
    )


def _sample_slice_boundaries(pages: DataFrame, slices: int) -> list[str]:
    """Return each slice's lower bound: the minimum address, then evenly spaced sampled addresses."""
    row_count, min_address = pages.agg(count("*"), F.min("address")).first()
    if not row_count:
        return []
    sample = pages.select("address").sample(
        min(1.0, slices * _SAMPLES_PER_SLICE / row_count), seed=0
    )
    addresses = sorted(row.address for row in sample.collect())
    return sorted({min_address, *addresses[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]})


def _find_slice_index(boundaries: list[str]) -> Column:
    """Binary search for the last slice that starts at or before the row's address."""
    lower_bounds = _string_array_literal(boundaries)
    steps = lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length() + 1))]
    )
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(lower_bounds, index + step) <= col("address"), index + step
        ).otherwise(index),
    )


def _string_array_literal(addresses: list[str]) -> Column:
    return json_literal(addresses, "array<string>")


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    return (
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in chunk_texts(batch["html"])
    )


def _compute_fingerprints(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in _pieces(batches):
        for row in rows:
            row["article"], row["shown"] = article_hashes(outline(row["html"]))
        yield pa.RecordBatch.from_pylist(rows, _FINGERPRINTS_SCHEMA)


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fingerprints = (
        fingerprint for batch in batches for fingerprint in batch.to_pylist()
    )
    runs = (
        run
        for _, slice_rows in groupby(fingerprints, itemgetter("slice"))
        for run in _find_runs_in_slice(slice_rows)
    )
    return (
        pa.RecordBatch.from_pylist(rows, _RUNS_SCHEMA)
        for rows in batched(runs, _RUN_BATCH_SIZE)
    )


def _find_runs_in_slice(fingerprints: Iterable[dict]) -> Iterator[dict]:
    """Yield runs that touch a slice boundary, or whose ``borrower`` is not adjacent to the page after the run.

    The ``borrower`` receives the replicas. It is the run's first page with the article as its main content;
    other pages may merely contain it. Empty pages never end a run, and also form their own runs with a
    null article.
    """
    open_runs: dict[int | None, dict] = {}
    previous_key = last_non_empty = None
    for fingerprint in fingerprints:
        sort_key = fingerprint["place"]
        line_hashes = set(fingerprint["shown"])
        for article_hash in open_runs.keys() - line_hashes if line_hashes else ():
            run = open_runs.pop(article_hash)
            if (
                run["before"] is None
                or run.get("borrower", previous_key) != previous_key
            ):
                yield run | {"after": sort_key}
        for article_hash in line_hashes or [None]:
            if article_hash not in open_runs:
                open_runs[article_hash] = {
                    "slice": fingerprint["slice"],
                    "article": article_hash,
                    "before": last_non_empty,
                    "start": sort_key,
                }
            open_runs[article_hash]["end"] = sort_key
        open_runs[fingerprint["article"]].setdefault("borrower", sort_key)
        previous_key = sort_key
        last_non_empty = sort_key if line_hashes else last_non_empty
    yield from open_runs.values()


def _plan_page_replication(runs: DataFrame, slices: int) -> DataFrame:
    """Return ``(slice, borrower, role, place)`` for each page a run needs that its slice scan would not reach in time."""
    non_empty_bounds = (
        runs.where("article IS NOT NULL")
        .groupBy("slice")
        .agg(F.min("start"), F.max("end"))
    )
    first_keys, last_keys = {}, {}
    for slice_index, first_key, last_key in non_empty_bounds.collect():
        first_keys[slice_index], last_keys[slice_index] = first_key, last_key
    # Sort key of the nearest non-empty page before and after each slice, or "" if there is none.
    previous_keys = [""] * slices
    next_keys = [""] * slices
    for slice_index in range(1, slices):
        previous_keys[slice_index] = last_keys.get(
            slice_index - 1, previous_keys[slice_index - 1]
        )
        next_keys[~slice_index] = first_keys.get(
            slices - slice_index, next_keys[-slice_index]
        )

    def find_run_neighbour(
        side_col: str, slice_neighbours: list[str], boundary_col: str, order: Column
    ) -> Column:
        """Find the page on one side of a run that may span slices. An article has at most two rows per slice here."""
        window = Window.partitionBy("article").orderBy(order)
        adjacent_key = coalesce(
            side_col, get(_string_array_literal(slice_neighbours), col("slice"))
        )
        is_continuation = lag(boundary_col).over(window).eqNullSafe(adjacent_key)
        return last(when(~is_continuation, adjacent_key), ignorenulls=True).over(window)

    touches_boundary = col("before").isNull() | col("after").isNull()
    boundary_runs = runs.where(touches_boundary).select(
        "slice",
        "borrower",
        when(
            col("before").isNull(),
            find_run_neighbour("before", previous_keys, "end", asc("start")),
        ).alias("earlier"),
        find_run_neighbour("after", next_keys, "start", desc("start")).alias("later"),
    )
    run_neighbours = boundary_runs.union(
        runs.where(~touches_boundary).selectExpr("slice", "borrower", "NULL", "after")
    )
    unpivoted = run_neighbours.selectExpr(
        "slice",
        "borrower",
        f"stack(2, {_BEFORE}, earlier, {_AFTER}, later) AS (role, place)",
    )
    return unpivoted.where("borrower IS NOT NULL AND place != ''")


@dataclass(frozen=True)
class _Page:
    page_id: int | None
    url: str | None
    host: str
    path: str
    outline: Outline
    # Number of identical input rows this page represents.
    rows: int
    # Replicated neighbours of the run that starts at this page, keyed by role.
    lent: dict[int, _Page]


def _parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[_Page]:
    rows = chain.from_iterable(_pieces(batches))
    replicas = {}
    group_key = itemgetter("page_id", "url", "place", "html", "role")
    for (page_id, url, sort_key, html, role), duplicates in groupby(rows, group_key):
        host, path, _ = sort_key.split(" ", 2)
        if role == _OWN:
            yield _Page(
                page_id,
                url,
                host,
                path,
                outline(html),
                sum(1 for _ in duplicates),
                replicas,
            )
            replicas = {}
        else:
            replicas[role] = _Page(page_id, url, host, path, outline(html), 0, {})


def _extract_articles(pages: Iterable[_Page]) -> Iterator[dict]:
    run_neighbours: dict[int | None, tuple[_Page | None, _Page | None]] = {}
    last_non_empty = None
    for page, next_page in pairwise(chain(pages, [None])):
        article_hash, line_hashes = article_hashes(page.outline)
        before, after = run_neighbours.get(article_hash, (last_non_empty, None))
        if line_hashes:
            run_neighbours = {
                line_hash: run_neighbours.get(line_hash, (last_non_empty, None))
                for line_hash in line_hashes
            }
            last_non_empty = page
        before, after = run_neighbours[article_hash] = page.lent.get(
            _BEFORE, before
        ), page.lent.get(_AFTER, after)

        partner = _select_partner(page, before, after or next_page)
        shared_lines = (
            find_shared_lines(page.outline, partner.outline) if partner else set()
        )
        result = {
            "page_id": page.page_id,
            "url": page.url,
            "text": "\n\n".join(
                line.text for line in extract_article_lines(page.outline, shared_lines)
            ),
            "partner_id": partner and partner.page_id,
            "n_lines": len(page.outline.lines),
            "n_shared": len(shared_lines),
        }
        yield from (result for _ in range(page.rows))


def _select_partner(page: _Page, *neighbours: _Page | None) -> _Page | None:
    same_host = (
        other for other in neighbours if other and page.host and other.host == page.host
    )
    candidates = (
        other
        for other in same_host
        if other.outline.lines and not is_same_article(page.outline, other.outline)
    )
    return max(
        candidates,
        key=lambda other: len(commonprefix([page.path, other.path])),
        default=None,
    )


def _to_record_batches(results: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    rows, batch_chars = [], 0
    for result in results:
        rows.append(result)
        batch_chars += len(result["text"]) + 1_000
        if batch_chars >= _OUTPUT_BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)
            rows, batch_chars = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)
