"""Test the relation plans against brute-force reference implementations."""

from collections import Counter
from itertools import groupby, pairwise

from ordertide.plans import relations
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.plain import group_by


def state(link):
    return link.province_code, link.is_outer_order, link.outer_order_id


def get_current_links(tables, outer_order_flag):
    links = plain.current_links(tables)
    return [
        link
        for link in links
        if link.is_outer_order == outer_order_flag
        and link.trade_id
        and link.outer_order_id
    ]


def test_index_stores_latest_link_by_salted_key(spark, odd_tables):
    expected = [
        (
            plain.salted_key(link.trade_id, link.sys_code),
            link.trade_id,
            *state(link),
            link.sys_code,
        )
        for link in plain.current_links(odd_tables)
    ]
    assert_rows(relations.order_relation_index(spark, odd_tables), expected)


def test_forwards_put_for_each_window_with_newer_link(spark, tables):
    latest_ranks, puts = {}, {}
    ranked = enumerate(plain.deduplicate_and_sort(plain.links(tables)))
    for batch_end, rank, link in sorted(
        (plain.window_end(link.arrived_at, 30), rank, link) for rank, link in ranked
    ):
        key = plain.salted_key(link.trade_id, link.sys_code)
        if rank > latest_ranks.get(key, -1):
            latest_ranks[key], puts[batch_end, key] = rank, {
                name: vars(link)[name.lower()] for name in plain.LINK_MEMBERS
            }
    expected = [(*key, "order_relation", "F1", cells) for key, cells in puts.items()]
    assert_rows(relations.forward_row_puts(spark, tables), expected)


def test_write_batches_count_puts_keys_and_rejects(spark, odd_tables):
    arrival_counts = Counter(
        plain.window_end(row.arrived_at, 30)
        for row in plain.table(odd_tables, "relation_log")
    )
    puts = group_by(
        plain.links(odd_tables), lambda link: plain.window_end(link.arrived_at, 30)
    )
    expected = [
        (
            end,
            len(puts[end]),
            len({(link.trade_id, link.sys_code) for link in puts[end]}),
            count - len(puts[end]),
        )
        for end, count in arrival_counts.items()
    ]
    assert_rows(relations.relation_write_batches(spark, odd_tables), expected)


def test_merge_is_idempotent(spark, odd_tables, tmp_path):
    first = relations.merge_relation_index(spark, odd_tables, str(tmp_path)).collect()
    second = relations.merge_relation_index(spark, odd_tables, str(tmp_path)).collect()
    assert {"inserted", "updated", "kept"} <= {row.outcome for row in first}
    assert {row.outcome for row in second} == {"unchanged", "kept"}
    assert_rows([row[:4] for row in second], [row[:4] for row in first])


def test_history_has_one_version_per_link_change(spark, odd_tables, as_if_large):
    expected = []
    for key, links in group_by(
        plain.deduplicate_and_sort(plain.links(odd_tables)),
        lambda x: (x.trade_id, x.sys_code),
    ).items():
        versions = [next(run) for _, run in groupby(links, state)]
        for version_number, (link, next_link) in enumerate(
            pairwise([*versions, None]), 1
        ):
            expected.append(
                (
                    *key,
                    version_number,
                    *state(link),
                    link.ts,
                    next_link and next_link.ts,
                )
            )
    assert_rows(relations.relation_link_history(spark, odd_tables), expected)


def test_reverse_index_ranks_trades_within_each_order(spark, odd_tables, as_if_large):
    outer_links = (
        link
        for link in plain.current_links(odd_tables)
        if link.is_outer_order == "1" and link.outer_order_id
    )
    expected = []
    for order, links in group_by(outer_links, lambda link: link.outer_order_id).items():
        trades = group_by(links, lambda link: link.trade_id)
        for rank, trade in enumerate(sorted(trades), 1):
            expected.append(
                (
                    order,
                    trade,
                    sorted(link.sys_code for link in trades[trade]),
                    rank,
                    len(trades),
                )
            )
    assert_rows(relations.outer_order_index(spark, odd_tables), expected)


def test_order_groups_match_connected_components(spark, tables):
    component_by_node = {}
    for link in get_current_links(tables, "1"):
        edge = ("trade", link.trade_id), ("order", link.outer_order_id)
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        larger |= smaller
        component_by_node |= dict.fromkeys(smaller, larger)
    expected = []
    for component in {
        id(component): component for component in component_by_node.values()
    }.values():
        trades = sorted(
            node_id for node_type, node_id in component if node_type == "trade"
        )
        expected += [
            (trade, trades[0], len(trades), len(component) - len(trades))
            for trade in trades
        ]
    assert_rows(relations.linked_order_groups(spark, tables), expected)


def test_chains_resolve_to_root_or_are_flagged_cyclic(spark, tables):
    parents = {
        link.trade_id: link.outer_order_id for link in get_current_links(tables, "0")
    }
    expected = []
    for trade, parent in parents.items():
        visited, node = set(), trade
        while node in parents and node not in visited:
            visited.add(node)
            node = parents[node]
        expected.append(
            (
                trade,
                parent,
                *(
                    (None, None, True)
                    if node in visited
                    else (node, len(visited), False)
                ),
            )
        )
    assert_rows(relations.order_chain_roots(spark, tables), expected)
