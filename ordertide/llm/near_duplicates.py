"""Near-duplicate detection: a self-join of documents on the Jaccard similarity of their word shingles.

1. Exact duplicates are collapsed into one row per text, with a MinHash signature.
2. Texts with a matching signature band go to the same LSH bucket. Large buckets are split into parts,
   and each pair of parts forms a comparison tile, so that no task holds more than two parts.
3. Within each tile, Bayesian pruning on the signatures keeps only the texts that have a likely match.
4. Only those texts are fetched, and their candidate pairs are verified exactly.
5. The verified pairs (links) are grouped into clusters by connected components.

Pairs are only materialized inside a task, which emits one row per text: its link count and one text
it is connected to. Counting the links in a cluster of near-duplicates is still quadratic in the
cluster size. Deduplication avoids that cost by skipping pairs that are already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordertide.llm.batches import (
    expand_ranges,
    per_text,
    run_bounds,
    chunk_by_size,
    chunk_texts,
    rebatch_by_group,
)
from ordertide.llm.frames import join_on_text_key, spread, text, text_key, unpack_row
from ordertide.llm.minhash import MinHashConfig
from ordertide.operators.graph import connected_components, min_connected_nodes
from ordertide.operators.keyed import aggregate
from ordertide.operators.skew import lookup_join
from ordertide.workspace import stage

_SKETCH_TYPE = pa.struct({"n_shingles": pa.int64(), "signature": pa.binary()})
_BANDED_COLUMNS = ["text_key", "places", "band", "bucket"]
# A text with more shingles than this occupies multiple slots in a part.
_SHINGLES_PER_SLOT = 1_000
_PAIR_BATCH_SIZE = 250_000
# A tile compares either one part with itself, or its left part with its right part.
_ALONE, _LEFT, _RIGHT = range(3)


def cluster_near_duplicates(
    docs: DataFrame, search: MinHashConfig = MinHashConfig(), part_size: int = 1_000
) -> DataFrame:
    """Return ``(doc_id, class_id, n_links)`` for every ``(doc_id, text)`` input row.

    Text is lowercased and tokenized on whitespace. ``n_links`` counts the other rows whose similarity
    meets the threshold, including identical texts and duplicate rows. A cluster is a connected component
    of those links, and ``class_id`` is its smallest non-null id. Null or blank text has no shingles and
    therefore no links. Other columns are ignored. ``part_size``, the number of texts per bucket part,
    only affects partitioning.
    """
    sketches = _compute_sketches(docs, search)
    texts = _deduplicate_texts(sketches)
    links = _links(
        docs,
        texts,
        _build_comparison_tiles(_assign_lsh_buckets(texts, search), part_size),
        search,
    )
    linked_texts = _summarize_linked_texts(texts, links)
    return lookup_join(
        sketches.select("doc_id", "text_key"), linked_texts, ["text_key"]
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, search: MinHashConfig = MinHashConfig(), part_size: int = 1_000
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` cluster, with all its columns.

    The first pass only compares texts within each part. It splits large buckets in two different ways,
    which connects nearly all of a large cluster. The second pass compares only the texts outside a
    bucket's largest cluster with the rest of that bucket.
    """
    texts = _deduplicate_texts(_compute_sketches(docs, search))
    parts = stage(_split_buckets(_assign_lsh_buckets(texts, search), part_size))
    part_assignments = expr(
        "explode(if(parts > 1, array(part, parts + pmod(xxhash64(text_key), parts)), array(part)))"
    )
    links = _links(
        docs,
        texts,
        _explode_to_tiles(parts.withColumn("part", part_assignments), "array(part)"),
        search,
    )
    large_buckets = parts.where("parts > 1").select(*_BANDED_COLUMNS)
    if not large_buckets.isEmpty():
        links = links.union(
            _links(
                docs,
                texts,
                _build_comparison_tiles(
                    _mark_largest_clusters(large_buckets, links), part_size
                ),
                search,
            )
        )
    joined = join_on_text_key(docs, _summarize_linked_texts(texts, links))
    representatives = joined.where("leads AND row.doc_id <=> class_id").dropDuplicates(
        ["text_key"]
    )
    return unpack_row(joined.where("leads IS NULL").unionByName(representatives))


def _compute_sketches(docs: DataFrame, search: MinHashConfig) -> DataFrame:
    def sketch_batch(texts: pa.StringArray) -> pa.Array:
        shingle_sets = search.shingle_sets(texts)
        signatures = [
            signature.tobytes() for signature in search.signatures(shingle_sets)
        ]
        return pa.StructArray.from_arrays(
            [list(map(len, shingle_sets)), signatures], fields=_SKETCH_TYPE.fields
        )

    sketches = spread(docs).select(
        "doc_id",
        text_key().alias("text_key"),
        per_text(sketch_batch, _SKETCH_TYPE).alias("sketch"),
    )
    return stage(sketches.select("doc_id", "text_key", "sketch.*"))


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    non_empty = sketches.where("n_shingles > 0")
    return stage(
        aggregate(
            non_empty,
            ["text_key", "n_shingles", "signature"],
            copies="count(*)",
            doc_id="min(doc_id)",
        )
    )


def _assign_lsh_buckets(texts: DataFrame, search: MinHashConfig) -> DataFrame:
    """Assign each text to one bucket per band. Two ``settled`` texts in a bucket need not be compared."""
    band_bytes = 2 * search.band_rows
    bucket_sql = (
        f"xxhash64(band, substring(signature, 1 + band * {band_bytes}, {band_bytes}))"
    )
    return texts.selectExpr(
        "text_key",
        f"ceil(n_shingles / {_SHINGLES_PER_SLOT}) AS places",
        f"posexplode(transform(sequence(0, {search.bands - 1}), band -> {bucket_sql})) AS (band, bucket)",
        "false AS settled",
    )


def _mark_largest_clusters(bucketed: DataFrame, links: DataFrame) -> DataFrame:
    """Mark the texts in each bucket's largest cluster, according to ``links``, as ``settled``."""
    members = stage(bucketed.join(_find_components(links), "text_key", "left"))
    cluster_sizes = aggregate(
        members.where("component IS NOT NULL"), ["bucket", "component"], size="count(*)"
    )
    largest_clusters = stage(
        aggregate(
            cluster_sizes, ["bucket"], largest="max(struct(size, component)).component"
        )
    )
    joined = lookup_join(members, largest_clusters, ["bucket"])
    return joined.selectExpr(
        *_BANDED_COLUMNS, "(component = largest) IS TRUE AS settled"
    )


def _split_buckets(bucketed: DataFrame, part_size: int) -> DataFrame:
    """Assign each text a ``part`` out of its bucket's ``parts``; the first ``open_parts`` hold the unsettled texts.

    Buckets with a single text are dropped.
    """
    slots_sql = f"least(places, {part_size})"
    bucket_stats = aggregate(
        bucketed,
        ["bucket"],
        size="count(*)",
        open_parts=f"ceil(sum(if(settled, 0, {slots_sql})) / {part_size})",
        settled_parts=f"ceil(sum(if(settled, {slots_sql}, 0)) / {part_size})",
    )
    hash_sql = "hash(text_key, bucket)"
    return lookup_join(
        bucketed, stage(bucket_stats.where("size > 1")), ["bucket"], "inner"
    ).selectExpr(
        *bucketed.columns,
        "open_parts",
        "open_parts + settled_parts AS parts",
        f"if(settled, open_parts + pmod({hash_sql}, settled_parts), pmod({hash_sql}, open_parts)) AS part",
    )


def _build_comparison_tiles(bucketed: DataFrame, part_size: int) -> DataFrame:
    """Build tiles that cover every pair in a bucket, except pairs where both texts are settled."""
    return _explode_to_tiles(
        _split_buckets(bucketed, part_size).where("open_parts > 0"),
        "sequence(0, if(settled, open_parts, parts) - 1)",
    )


def _explode_to_tiles(parts: DataFrame, other_parts_sql: str) -> DataFrame:
    """Return one row per text and tile, pairing the text's part with each part in the array ``other_parts_sql``."""
    return parts.selectExpr("*", f"explode({other_parts_sql}) AS other").selectExpr(
        "text_key",
        "band",
        "xxhash64(bucket, least(part, other), greatest(part, other)) AS tile",
        f"CASE WHEN part = other THEN {_ALONE} WHEN part < other THEN {_LEFT} ELSE {_RIGHT} END AS side",
    )


def _links(
    docs: DataFrame, texts: DataFrame, tiles: DataFrame, search: MinHashConfig
) -> DataFrame:
    """Prune and verify the pairs in ``tiles``, and return a staged ``(text_key, anchor, links)`` table."""
    with_signatures = _partition_by_tile(
        tiles.join(texts.select("text_key", "copies", "signature"), "text_key")
    )
    candidates = stage(
        with_signatures.mapInArrow(
            partial(_filter_candidate_rows, search), with_signatures.schema
        )
    )
    candidate_texts = lookup_join(
        docs.select(text_key().alias("text_key"), text().alias("text")),
        stage(candidates.select("text_key").distinct()),
        ["text_key"],
        "left_semi",
    ).dropDuplicates(["text_key"])
    with_text = _partition_by_tile(candidates.join(candidate_texts, "text_key"))
    return stage(
        with_text.mapInArrow(
            partial(_verify_candidate_pairs, search),
            "text_key binary, anchor binary, links bigint",
        )
    )


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.where("text_key != anchor").selectExpr("text_key AS a", "anchor AS b")
    return connected_components(edges).withColumnRenamed("node", "text_key")


def _summarize_linked_texts(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(text_key, class_id, n_links, leads)`` for texts with at least one exact or near duplicate."""
    members = stage(
        texts.join(
            aggregate(links, ["text_key"], links="sum(links)"), "text_key", "left"
        )
        .where("copies > 1 OR links > 0")
        .join(_find_components(links), "text_key", "left")
        .selectExpr(
            "text_key",
            "doc_id",
            "coalesce(component, text_key) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    representatives = stage(
        aggregate(
            members,
            ["component"],
            leader="min(struct(doc_id IS NULL, doc_id, text_key))",
        )
    )
    return stage(
        lookup_join(members, representatives, ["component"]).selectExpr(
            "text_key",
            "leader.doc_id AS class_id",
            "n_links",
            "text_key = leader.text_key AS leads",
        )
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "side")


def _iter_candidate_pairs(
    search: MinHashConfig, tiles: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the candidate pairs that pass pruning, in batches of bounded size."""
    bounds = run_bounds(tiles["tile"].to_numpy())
    side = tiles["side"].to_numpy()
    tile_end = np.repeat(bounds[1:], np.diff(bounds))
    right_start = tile_end - np.repeat(
        np.add.reduceat(side == _RIGHT, bounds[:-1]), np.diff(bounds)
    )
    candidate_start = np.choose(side, [np.arange(len(side)) + 1, right_start, tile_end])
    signatures = np.frombuffer(
        b"".join(tiles["signature"].to_pylist()), np.uint16
    ).reshape(len(side), -1)
    for chunk in chunk_by_size(tile_end - candidate_start, _PAIR_BATCH_SIZE):
        left, right = expand_ranges(candidate_start[chunk], tile_end[chunk])
        left, right = search.first_met(
            signatures, tiles["band"].to_numpy(), left + chunk.start, right
        )
        yield search.promising(signatures, left, right)


def _filter_candidate_rows(
    search: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_group(batches, "tile"):
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in _iter_candidate_pairs(search, tiles):
            is_candidate[left] = is_candidate[right] = True
        yield tiles.filter(is_candidate)


def _verify_candidate_pairs(
    search: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify pairs exactly and yield, per text and tile, its linked row count and the first text in its component."""
    chunks = (batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"]))
    for tiles in rebatch_by_group(chunks, "tile"):
        shingle_sets = search.shingle_sets(tiles["text"])
        left, right = map(np.concatenate, zip(*_iter_candidate_pairs(search, tiles)))
        is_similar = np.zeros(len(left), bool)
        for start, end in pairwise(run_bounds(tiles["tile"].to_numpy())):
            tile_pairs = slice(*np.searchsorted(left, [start, end]))
            is_similar[tile_pairs] = search.are_similar(
                shingle_sets[start:end],
                left[tile_pairs] - start,
                right[tile_pairs] - start,
            )
        left = left[is_similar]
        right = right[is_similar]
        copy_counts = tiles["copies"].to_numpy()
        link_counts = np.bincount(left, copy_counts[right], len(tiles)) + np.bincount(
            right, copy_counts[left], len(tiles)
        )
        keys = tiles["text_key"]
        anchors = keys.take(min_connected_nodes(len(tiles), left, right))
        yield pa.record_batch(
            {"text_key": keys, "anchor": anchors, "links": link_counts.astype(np.int64)}
        ).filter(link_counts > 0)
