"""Traversal of trees and chains of any depth using pointer doubling.

Every node has at most one pointer, to its parent or its successor. Each pass self-joins the pointers, doubling
the distance they cover: a depth of a million takes twenty passes, where a recursive query takes a million.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.operators.joins import lookup_join
from martkeeper.operators.merge import union_batches
from martkeeper.operators.ordered import SortedGroups
from martkeeper.sources.workspace import checkpoint, end_pass


def _build_ancestor_paths(
    nodes: DataFrame, scope: Sequence[str], lap_cycles: bool
) -> list[DataFrame]:
    """Return every node's ancestor path after each pass. Paths in entry ``k`` contain up to ``2**k`` nodes.

    A path ends at ``top``, ``depth`` steps up, and ``above`` is that node's parent. It is ``done`` once there is
    no such parent, and ``lowest`` is the minimum id on it. With ``lap_cycles``, non-terminating paths are
    extended until each is long enough to enter its cycle and traverse it fully.
    """
    initial_exprs = [
        "id",
        "id AS top",
        "0L AS depth",
        "parent_id AS above",
        "id AS lowest",
        "parent_id IS NULL AS done",
    ]
    frontier = checkpoint(nodes.selectExpr(*scope, *initial_exprs))
    passes = [frontier]
    finished_paths = []
    max_depth = -1
    while True:
        continuations = passes[-1].selectExpr(
            *scope, "id AS above", "struct(top, depth, above, lowest, done) AS rest"
        )
        extended_paths = lookup_join(
            frontier.where("NOT done"), continuations, [*scope, "above"]
        ).selectExpr(
            *scope,
            "id",
            "coalesce(rest.top, top) AS top",
            "depth + coalesce(rest.depth + 1, 0) AS depth",
            "IF(rest IS NULL, above, rest.above) AS above",
            "least(lowest, rest.lowest) AS lowest",
            "coalesce(rest.done, true) AS done",
        )
        # Finished paths are already materialized, so each pass writes only the paths it extended.
        finished_paths.append(frontier.where("done"))
        frontier = end_pass(extended_paths, len(passes))
        passes.append(union_batches(*finished_paths, frontier))

        max_length = 2 ** (len(passes) - 1)
        num_unfinished, max_depth = frontier.selectExpr(
            "count_if(NOT done)", f"max(IF(done, depth, {max_depth}))"
        ).first()
        if not num_unfinished:
            return passes
        # Any unfinished acyclic path must lead into a finished path of nearly the maximum length.
        only_cycles_left = max_depth < max_length - 2
        if only_cycles_left and (not lap_cycles or max_length >= num_unfinished):
            return passes


def find_descendants(nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the roots in ``nodes`` (scope, id, parent_id, is_root) and all their descendants, with ``depth``.

    Nodes must be unique by scope and id. Parents are resolved within the same scope.
    """
    # Make roots the only nodes with a null parent, so a path that ends with a null parent has reached a root.
    pruned_nodes = nodes.where("is_root OR parent_id IS NOT NULL")
    pruned_nodes = pruned_nodes.withColumn(
        "parent_id", F.expr("IF(is_root, NULL, parent_id)")
    )
    paths = _build_ancestor_paths(pruned_nodes, scope, lap_cycles=False)[-1]
    return paths.where("above IS NULL").selectExpr(
        *scope, "id", "CAST(depth AS int) AS depth"
    )


@dataclass(frozen=True)
class Forest:
    """A parent-child hierarchy that may contain missing parents and cycles."""

    passes: list[DataFrame]

    @classmethod
    def of(cls, nodes: DataFrame) -> "Forest":
        """Build the ancestor paths for ``nodes`` (id, parent_id), which must be unique by id."""
        return cls(_build_ancestor_paths(nodes, (), lap_cycles=True))

    def placements(self) -> DataFrame:
        """Return each id's ``status`` (rooted, orphaned, in_cycle or under_cycle), and ``top`` and ``depth`` if any."""
        return lookup_join(self.passes[-1], self._cycle_members(), ["id"]).selectExpr(
            "id",
            """CASE WHEN above IS NULL THEN 'rooted' WHEN done THEN 'orphaned'
                    WHEN cycle IS NOT NULL THEN 'in_cycle' ELSE 'under_cycle' END AS status""",
            "IF(done, top, NULL) AS top",
            "CAST(IF(done, depth, NULL) AS int) AS depth",
        )

    def subtree_counts(self, node_items: DataFrame) -> DataFrame:
        """Count the ``nodes`` and distinct ``items`` in each id's subtree. Nodes in a cycle share one subtree.

        ``node_items`` must have distinct rows (id, item). Each row adds 1 at its node, and 1 is subtracted at the
        lowest common ancestor of an item's consecutive occurrences in preorder. The sum over any subtree then
        counts each item once.
        """
        cycle_members = checkpoint(self._cycle_members())
        if cycle_members.isEmpty():
            return self._tree_counts(node_items)
        nodes_and_items = (
            self.passes[0]
            .select("id")
            .unionByName(node_items, allowMissingColumns=True)
        )
        count_exprs = F.expr("count_if(item IS NULL) AS nodes"), F.expr(
            "count(DISTINCT item) AS items"
        )
        cycle_counts = (
            lookup_join(nodes_and_items, self._cycle_reached(), ["id"], "inner")
            .groupBy("cycle")
            .agg(*count_exprs)
        )
        trees = Forest.of(
            self.passes[0]
            .selectExpr("id", "above AS parent_id")
            .join(cycle_members, "id", "left_anti")
        )
        return trees._tree_counts(node_items).unionByName(
            lookup_join(cycle_members, cycle_counts, ["cycle"]).drop("cycle")
        )

    def _tree_counts(self, node_items: DataFrame) -> DataFrame:
        """Compute ``subtree_counts`` for an acyclic forest."""
        subtree_sizes = self._summed_upward(
            self.passes[0].selectExpr("id", "1L AS value")
        ).withColumnRenamed("value", "nodes")
        tree_items = checkpoint(
            lookup_join(
                node_items, self.passes[-1].select("id", "top"), ["id"], "inner"
            )
        )
        duplicate_keys = tree_items.groupBy("top", "item").count().where("count > 1")
        shared_items = checkpoint(
            lookup_join(tree_items, duplicate_keys, ["top", "item"], "left_semi")
        )
        increments = tree_items.selectExpr("id", "1L AS value")
        if not shared_items.isEmpty():
            increments = increments.union(
                self._meeting_points(shared_items, subtree_sizes).selectExpr(
                    "id", "-1L"
                )
            )
        item_counts = self._summed_upward(increments).withColumnRenamed(
            "value", "items"
        )
        return (
            self.passes[0]
            .select("id")
            .join(subtree_sizes, "id")
            .join(item_counts, "id", "left")
            .fillna(0, ["items"])
        )

    def _summed_upward(self, values: DataFrame) -> DataFrame:
        """Sum ``value`` over each id's subtree, including the ids of missing parents."""
        for iteration, paths in enumerate(self.passes[:-1], 1):
            with_ancestors = lookup_join(
                values, paths.where("NOT done").select("id", "above"), ["id"]
            )
            contributions = with_ancestors.withColumn(
                "id", F.expr("explode(array(id, above))")
            ).where("id IS NOT NULL")
            values = end_pass(
                contributions.groupBy("id").agg(F.expr("sum(value) AS value")),
                iteration,
            )
        return values

    def _meeting_points(
        self, shared_items: DataFrame, subtree_sizes: DataFrame
    ) -> DataFrame:
        """Find the lowest common ancestor of each pair of consecutive occurrences of an item in a tree's preorder."""
        jump_tables = self._preorder_jumps(subtree_sizes)
        positions = checkpoint(
            lookup_join(
                shared_items, jump_tables[-1].selectExpr("id", "back AS place"), ["id"]
            )
        )
        pairs = (
            SortedGroups.of(positions, ["top", "item"], ["place"])
            .with_previous("before", F.col("place"))
            .rows
        )
        # Binary lifting: move the later node up while it still follows the earlier one. Its parent is then the LCA.
        cursors = pairs.where("before IS NOT NULL").selectExpr(
            "id", "place - before AS lead"
        )
        for iteration, jump_table in enumerate(reversed(jump_tables[:-1]), 1):
            jump_exprs = (
                "IF(back < lead, above, id) AS id",
                "IF(back < lead, lead - back, lead) AS lead",
            )
            cursors = end_pass(
                lookup_join(cursors, jump_table, ["id"]).selectExpr(*jump_exprs),
                iteration,
            )
        return lookup_join(cursors, jump_tables[0], ["id"]).selectExpr("above AS id")

    def _preorder_jumps(self, subtree_sizes: DataFrame) -> list[DataFrame]:
        """Build the jump tables for binary lifting.

        Entry ``k`` holds each node's ancestor ``2**k`` steps up (``above``) and its preorder distance (``back``).
        """
        children = checkpoint(
            self.passes[0].select("id", "above").join(subtree_sizes, "id")
        )
        siblings = (
            SortedGroups.of(children, ["above"], ["id"])
            .with_running_sum("through", F.col("nodes"))
            .rows
        )
        jump_tables = [
            checkpoint(
                siblings.selectExpr("id", "above", "through - nodes + 1 AS back")
            )
        ]
        while len(jump_tables) < len(self.passes):
            continuations = jump_tables[-1].selectExpr(
                "id AS above", "struct(above, back) AS rest"
            )
            doubled = lookup_join(jump_tables[-1], continuations, ["above"])
            doubled = doubled.selectExpr(
                "id", "rest.above", "back + coalesce(rest.back, 0) AS back"
            )
            jump_tables.append(end_pass(doubled, len(jump_tables)))
        return jump_tables

    def _cycle_members(self) -> DataFrame:
        """Return the nodes that lie on a cycle, each with that cycle's minimum id as ``cycle``."""
        cyclic_paths = self.passes[-1].where("NOT done")
        reached_ids = cyclic_paths.selectExpr("above AS id").distinct()
        return cyclic_paths.selectExpr("id", "lowest AS cycle").join(
            reached_ids, "id", "left_semi"
        )

    def _cycle_reached(self) -> DataFrame:
        cyclic_paths = self.passes[-1].where("NOT done")
        cycles = cyclic_paths.selectExpr("id AS above", "lowest AS cycle")
        return lookup_join(
            cyclic_paths.select("id", "above"), cycles, ["above"]
        ).select("id", "cycle")


def follow_chains(nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the ``nodes`` (scope, id, next_id, is_start) reachable from a start node, with the minimum ``hops``.

    Nodes must be unique by scope and id. A chain ends at a missing or already visited node.
    """
    node_keys = [*scope, "id"]
    chains = checkpoint(
        nodes.selectExpr(*node_keys, "next_id", "IF(is_start, 0L, NULL) AS hops")
    )
    iteration, max_hops = 0, 0
    while max_hops == 2**iteration - 1:
        continuations = chains.selectExpr(
            *scope, "id AS next_id", "struct(next_id) AS ahead"
        )
        updates = lookup_join(chains, continuations, [*scope, "next_id"]).selectExpr(
            *scope,
            f"""inline(array(
                    struct(id, ahead.next_id AS next_id, hops),
                    IF(ahead IS NULL OR hops IS NULL, NULL,
                       struct(next_id AS id, NULL AS next_id, hops + {2**iteration} AS hops))))""",
        )
        merged = updates.where("id IS NOT NULL").groupBy(*node_keys)
        merged = merged.agg(
            F.expr("max(next_id) AS next_id"), F.expr("min(hops) AS hops")
        )
        iteration += 1
        chains = end_pass(merged, iteration)
        (max_hops,) = chains.selectExpr("max(hops)").first()
    return chains.where("hops IS NOT NULL").selectExpr(
        *node_keys, "CAST(hops AS int) AS hops"
    )
