"""Test the tree, chain and connected component operators against plain Python traversals."""

import random

import pytest

from martkeeper.operators import components, hierarchy
from martkeeper.operators.components import connected_components
from martkeeper.operators.hierarchy import Forest, find_descendants, follow_chains
from martkeeper.sources.workspace import end_pass
from tests.support import assert_rows_equal, table


def make_pointer_graph(seed: int) -> dict[int, int | None]:
    """Build a graph with a deep chain, a high-degree node, dangling pointers, a self-loop and a cycle with branches."""
    rng = random.Random(seed)
    pointers = {
        0: None,
        **{node: node - 1 for node in range(1, 70)},
        70: 70,
        71: 999,
        72: None,
    }
    pointers |= {node: 100 + (node + 1) % 20 for node in range(100, 120)}
    for node in range(200, 320):
        pointers[node] = rng.choice(
            [5, rng.choice(list(pointers)), rng.randrange(200, 330)]
        )
    return pointers


def follow_pointers(pointers: dict, node) -> list:
    path = []
    while node in pointers and node not in path:
        path.append(node)
        node = pointers[node]
    return path


@pytest.mark.parametrize("seed", [1, 2])
def test_forest_placements_and_subtree_counts_match_reference(spark, seed):
    parents = make_pointer_graph(seed)
    rng = random.Random(seed)
    node_items = {(rng.choice(list(parents)), rng.randrange(150)) for _ in range(250)}
    paths = {node: follow_pointers(parents, node) for node in parents}
    forest = Forest.of(table(spark, "id int, parent_id int", parents.items()))

    def get_expected_placement(node):
        last_node = paths[node][-1]
        if parents[last_node] in parents:
            return (
                "in_cycle" if parents[last_node] == node else "under_cycle",
                None,
                None,
            )
        return (
            "rooted" if parents[last_node] is None else "orphaned",
            last_node,
            len(paths[node]) - 1,
        )

    def get_expected_counts(node):
        subtree = {descendant for descendant, path in paths.items() if node in path}
        return len(subtree), len(
            {item for node_id, item in node_items if node_id in subtree}
        )

    assert_rows_equal(
        forest.placements(), [(node, *get_expected_placement(node)) for node in parents]
    )
    counts_df = forest.subtree_counts(table(spark, "id int, item int", node_items))
    assert_rows_equal(
        counts_df, [(node, *get_expected_counts(node)) for node in parents]
    )


@pytest.mark.parametrize("length", [1, 2, 3, 4, 5, 8, 9])
def test_orphaned_chain_is_not_classified_as_cycle(spark, length):
    forest = Forest.of(
        table(
            spark, "id int, parent_id int", [(node, node - 1) for node in range(length)]
        )
    )
    assert_rows_equal(
        forest.placements(), [(node, "orphaned", 0, node) for node in range(length)]
    )


def test_find_descendants_respects_scope_and_handles_root_in_cycle(
    spark, many_partitions
):
    trees = {"a": make_pointer_graph(3), "b": make_pointer_graph(4)}
    roots = {"a": {2, 40}, "b": {105}}
    rows = [
        (day, node, parent, node in roots[day])
        for day, tree in trees.items()
        for node, parent in tree.items()
    ]
    expected = [
        (day, node, min(depths))
        for day, node, _, _ in rows
        if (
            depths := [
                depth
                for depth, ancestor in enumerate(follow_pointers(trees[day], node))
                if ancestor in roots[day]
            ]
        )
    ]
    assert_rows_equal(
        find_descendants(
            table(spark, "day string, id int, parent_id int, is_root boolean", rows),
            ["day"],
        ),
        expected,
    )


def test_traversal_depth_is_not_limited(spark):
    chain_df = spark.range(3_000).selectExpr(
        "id", "id - 1 AS parent_id", "id + 1 AS next_id", "id = 0 AS is_root"
    )
    expected = [(node, node) for node in range(3_000)]
    assert_rows_equal(find_descendants(chain_df), expected)
    assert_rows_equal(
        follow_chains(chain_df.withColumnRenamed("is_root", "is_start")), expected
    )


def test_duplicate_items_in_deep_chain_are_not_propagated_to_every_ancestor(
    spark, monkeypatch
):
    pass_row_counts = []

    def end_pass_spy(df, pass_no):
        pass_row_counts.append((df := end_pass(df, pass_no)).count())
        return df

    monkeypatch.setattr(hierarchy, "end_pass", end_pass_spy)
    chain_df = spark.range(1_000).selectExpr(
        "id", "nullif(id - 1, -1) AS parent_id", "id DIV 2 AS item"
    )
    counts_df = Forest.of(chain_df.drop("item")).subtree_counts(
        chain_df.drop("parent_id")
    )
    assert_rows_equal(
        counts_df, [(node, 1_000 - node, 500 - node // 2) for node in range(1_000)]
    )
    assert max(pass_row_counts) <= 1_000


def test_follow_chains_stops_at_missing_and_visited_nodes(spark):
    pointers = make_pointer_graph(5)
    start_nodes = {69, 30, 70, 71, 110, 250}
    rows = [
        (node, next_node, node in start_nodes) for node, next_node in pointers.items()
    ]
    paths = [follow_pointers(pointers, start) for start in start_nodes]
    expected = [
        (node, min(path.index(node) for path in paths if node in path))
        for node in set().union(*paths)
    ]
    assert_rows_equal(
        follow_chains(table(spark, "id int, next_id int, is_start boolean", rows)),
        expected,
    )


def test_connected_components_with_edges_across_many_tasks(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(components, "_LINKS_PER_TASK", 100)
    rng = random.Random(6)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2_000, neighbor) for neighbor in range(1_900, 2_100)),
        (7, 7),
        (None, 1),
    ]
    edges += [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(220)]

    groups: list[set] = []
    for edge in filter(lambda edge: None not in edge, edges):
        overlapping = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert_rows_equal(
        connected_components(table(spark, "a int, b int", edges)), expected
    )
