"""Connected components and root finding, each in a logarithmic number of staged iterations."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ordertide.operators.keyed import aggregate
from ordertide.operators.skew import is_broadcastable, lookup_join
from ordertide.workspace import stage

# Serialize this module's functions with each task so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pointer jumps per iteration when the pointer table is broadcastable, since extra joins then add no shuffle.
_MAX_BROADCAST_ITERATIONS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each endpoint of the undirected edges ``(a, b)``.

    A component is identified by one of its nodes. Each iteration merges every node into the
    minimum-hash node in its neighbourhood. Reseeding the hash each time shrinks the graph by a
    constant factor regardless of topology (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). The neighbourhood includes all nodes reachable within the same Arrow
    batch of edges, which avoids a long tail of iterations over very few edges.
    """
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(stage(_min_hash_neighbors(edges, seed=len(mappings))))
        edges = stage(_contract_edges(edges, mappings[-1]))

    components = mappings[0]
    for mapping in mappings[1:]:
        label_lookup = mapping.selectExpr("node AS component", "component AS merged")
        joined = lookup_join(components, label_lookup, ["component"])
        components = joined.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
        if not is_broadcastable(label_lookup):
            components = stage(components)
    return components


def find_roots(parents: DataFrame) -> DataFrame:
    """Add ``root`` and ``hops`` to ``(node, parent)``; both are null if no root is reachable.

    Uses pointer jumping: each iteration advances every unresolved node to its target's target, at
    least doubling the distance covered. While any unresolved node can reach a root, the nearest one
    resolves in the next iteration. Nodes remaining after an iteration without progress are
    therefore on a cycle or lead into one.
    """
    unresolved = stage(
        parents.selectExpr("*", "parent AS root", "1L AS hops", "false AS arrived")
    )
    pointers = unresolved
    resolved: list[DataFrame] = []
    previous_count = None
    unresolved_count = unresolved.count()
    while unresolved_count and unresolved_count != previous_count:
        for _ in range(_MAX_BROADCAST_ITERATIONS if is_broadcastable(pointers) else 1):
            unresolved = _jump_pointers(unresolved, pointers)
        updated = stage(unresolved)
        resolved.append(updated.where("arrived"))
        unresolved = updated.where("NOT arrived")
        pointers = reduce(DataFrame.unionByName, resolved[:-1], updated)
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
    return pointers.selectExpr(
        "node",
        "parent",
        "if(arrived, root, NULL) AS root",
        "if(arrived, hops, NULL) AS hops",
    )


def min_connected_nodes(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's component, given in-memory edges ``(a[i], b[i])``."""
    labels = np.arange(num_nodes)
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _min_hash_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    hashed = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
    )
    candidate_labels = hashed.mapInArrow(
        _label_batch_components, edges.selectExpr("a AS node", "a AS offer").schema
    )
    return aggregate(
        candidate_labels,
        ["node"],
        component=f"min(struct(xxhash64({seed}, offer), offer)).offer",
    )


def _label_batch_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the minimum-hash node of its connected component within each batch."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices] = np.concatenate([batch["hash_a"], batch["hash_b"]])
        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[endpoints.indices], 2)
        nodes = endpoints.dictionary.take(hash_order)
        yield pa.record_batch(
            {"node": nodes, "offer": nodes.take(min_connected_nodes(len(nodes), a, b))}
        )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in "ab":
        label_lookup = mapping.selectExpr(
            f"node AS {endpoint}", f"component AS new_{endpoint}"
        )
        edges = lookup_join(edges, label_lookup, [endpoint])
    cross_component_edges = edges.where("new_a != new_b")
    return cross_component_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def _jump_pointers(unresolved: DataFrame, pointers: DataFrame) -> DataFrame:
    next_pointers = pointers.selectExpr(
        "node AS root", "struct(root, hops, arrived) AS onward"
    )
    return lookup_join(unresolved, next_pointers, ["root"]).selectExpr(
        "node",
        "parent",
        "coalesce(onward.root, root) AS root",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.arrived, true) AS arrived",
    )
