import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ordertide.llm import near_duplicates, plans
from ordertide.llm.minhash import MinHashConfig
from ordertide.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import documents, generate_words, with_edge_case_rows, split_words
from tests.support.compare import assert_rows


def brute_force_clusters(rows):
    tokenized = [split_words((text or "").lower()) for _, text in rows]
    shingles = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    degrees = Counter()
    clusters = [{n} for n in range(len(rows))]
    for (a, left), (b, right) in combinations(enumerate(shingles), 2):
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            intersection_size = len(left & right)
            if 5 * intersection_size >= 4 * (
                len(left) + len(right) - intersection_size
            ):
                degrees.update((a, b))
                merged = clusters[a] | clusters[b]
                for member in merged:
                    clusters[member] = merged
    ids = [doc_id for doc_id, _ in rows]
    return [
        (
            ids[n],
            min((ids[m] for m in clusters[n] if ids[m] is not None), default=None),
            degrees[n],
        )
        for n in range(len(rows))
    ]


def apply_edits(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    variants = [
        apply_edits(generate_words(1, 120), seed, seed % 4) for seed in range(40)
    ]
    chain = [
        " ".join(generate_words(2, 400)[start : start + 100])
        for start in range(0, 80, 8)
    ]
    at_threshold = [" ".join(generate_words(3, 104)[:size]) for size in (104, 84, 67)]
    long_pair = [apply_edits(generate_words(4, 200_000), seed, 50) for seed in range(2)]
    return with_edge_case_rows(
        [*variants, *chain, *at_threshold, *long_pair, "ONE", "a a", "a a a", "", None]
    )


def test_sample_clusters_match_brute_force(spark, given_tables, given_rows):
    expected = brute_force_clusters(
        [(row["doc_id"], row["text"]) for row in given_rows("documents")]
    )
    assert any(degree for *_, degree in expected)
    assert_rows(plans.near_duplicate_classes(spark, given_tables), expected)


def test_splitting_bucket_into_tiles_preserves_all_edges(spark, rows, as_if_large):
    docs = documents(spark, rows, ["class_id", "signature", "tile"])
    assert_rows(cluster_near_duplicates(docs, part_size=6), brute_force_clusters(rows))


@pytest.mark.parametrize("part_size", [1, 1_000])
def test_deduplication_keeps_min_id_row_per_cluster_with_all_columns(
    spark, rows, part_size
):
    docs = documents(spark, rows, ["class_id", "leads"])
    deduplicated = drop_near_duplicates(docs, part_size=part_size)
    canonical_ids = {cluster_id for _, cluster_id, _ in brute_force_clusters(rows)}
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated,
        [(*row, *["mine"] * 5) for row in set(rows) if row[0] in canonical_ids],
    )


def test_deduplicating_large_bucket_assigns_each_text_to_two_tiles_per_band(
    spark, monkeypatch
):
    def links_spy(docs, texts, tiles, search):
        tile_row_counts.append(tiles.count())
        return original_links(docs, texts, tiles, search)

    original_links = near_duplicates._links
    tile_row_counts = []
    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    docs = documents(
        spark, [(n, f"{' '.join(generate_words(1, 50))}{' ' * n}") for n in range(300)]
    )
    assert_rows(drop_near_duplicates(docs, part_size=15).select("doc_id"), [(0,)])
    assert tile_row_counts == [300 * 2 * MinHashConfig().bands, 0]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("shared, survivors", [(160, 500), (180, 500), (80, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    config = MinHashConfig()
    rng = np.random.default_rng(0)
    n_exclusive = (200 - shared) // 2
    unions = rng.integers(0, 2**64, (500, 200), np.uint64)
    signatures = config.signatures(
        [*unions[:, n_exclusive:], *unions[:, :-n_exclusive]]
    )
    assert (
        len(config.promising(signatures, np.arange(500), np.arange(500, 1000))[0])
        == survivors
    )


def test_pruning_cutoff_matches_integrated_posterior():
    config = MinHashConfig(tolerance=1e-3)
    similarity = np.linspace(0, 1, 200_001)

    def posterior(matches):
        density = similarity**matches * (1 - similarity) ** (64 - matches)
        return density[similarity >= 0.8].sum() / density.sum()

    min_matches = config.least_matches(64)
    assert posterior(min_matches - 1) < 1e-3 <= posterior(min_matches)
