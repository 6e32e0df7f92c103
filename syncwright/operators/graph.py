"""Load order and cycles of dependency graphs, as iterative DataFrame jobs.

Edges run from a child to the parent it references.  Two shapes occur:

* table graphs from foreign keys, where a table may have many parents; levels
  are found by peeling ready nodes one frontier at a time and cycles by
  min-label colouring of strongly connected components;
* row graphs such as referral links, where each row has at most one parent but
  chains can be very long; levels and cycles use pointer jumping, so the
  number of rounds grows with the logarithm of the chain length.

Every round's state is cut from its lineage with a reliable checkpoint in the
session's checkpoint folder, and every loop has a round limit that raises.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


class GraphError(RuntimeError):
    """An iteration did not converge within its round limit."""


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def clean_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct (child, parent) edges whose ends are both nodes.

    ``nodes`` has column ``node``; ``edges`` has ``child`` and ``parent``.
    """
    n = nodes.select(F.col("node")).distinct()
    e = edges.select("child", "parent").where(
        F.col("child").isNotNull() & F.col("parent").isNotNull()).distinct()
    e = e.join(n.withColumnRenamed("node", "child"), "child", "left_semi")
    return e.join(n.withColumnRenamed("node", "parent"), "parent", "left_semi")


def peel_levels(nodes: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Parents-first level of every node: 0 without parents, else 1 + the
    highest parent level; null for nodes on or below a cycle.

    Each round takes the nodes levelled in the previous round, counts how
    many of each child's parents are now placed, and levels the children whose
    parents are all placed.
    """
    # No path has more steps than there are nodes.
    max_rounds = max_rounds or nodes.count() + 2
    e = _cut(clean_edges(nodes, edges))
    indeg = e.groupBy("child").agg(F.count(F.lit(1)).alias("indeg"))
    state = (nodes.select("node").distinct()
             .join(indeg.withColumnRenamed("child", "node"), "node", "left")
             .select("node", F.coalesce("indeg", F.lit(0)).alias("indeg"),
                     F.lit(0).cast("bigint").alias("placed"),
                     F.when(F.coalesce("indeg", F.lit(0)) == 0, F.lit(0)).alias("level")))
    state = _cut(state)
    level = 0
    while True:
        frontier = state.where(F.col("level") == level).select(F.col("node").alias("parent"))
        gained = (e.join(frontier, "parent", "left_semi").groupBy("child")
                  .agg(F.count(F.lit(1)).alias("gain")).withColumnRenamed("child", "node"))
        nxt = state.join(gained, "node", "left").select(
            "node", "indeg", (F.col("placed") + F.coalesce("gain", F.lit(0))).alias("placed"),
            "level")
        nxt = nxt.withColumn("level", F.when(
            F.col("level").isNull() & (F.col("placed") == F.col("indeg")), F.lit(level + 1))
            .otherwise(F.col("level")))
        state = _cut(nxt)
        level += 1
        if state.where(F.col("level") == level).isEmpty():
            break
        if level > max_rounds:
            raise GraphError(f"levels did not settle in {max_rounds} rounds")
    return state.select("node", F.col("level").cast("int").alias("level"))


def cycle_components(nodes: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Nodes on a cycle with their component: the smallest node mutually
    reachable with them.  A self-edge is a cycle.

    Nodes without an incoming or an outgoing edge cannot lie on a cycle and
    are trimmed first.  The rest is split into strongly connected components
    by colouring: every node takes the smallest label that reaches it, the
    node holding its own label is the component's root, and the component is
    what reaches the root backwards within that colour.
    """
    # No path has more steps than there are nodes.
    max_rounds = max_rounds or nodes.count() + 2
    e = _cut(clean_edges(nodes, edges))
    live = e.select(F.col("child").alias("node")).union(e.select(F.col("parent").alias("node")))
    live = _cut(live.distinct())
    for _ in range(max_rounds):
        has_out = e.select(F.col("child").alias("node")).distinct()
        has_in = e.select(F.col("parent").alias("node")).distinct()
        keep = live.join(has_out, "node", "left_semi").join(has_in, "node", "left_semi")
        keep = _cut(keep)
        e2 = (e.join(keep.withColumnRenamed("node", "child"), "child", "left_semi")
              .join(keep.withColumnRenamed("node", "parent"), "parent", "left_semi"))
        e2 = _cut(e2)
        if keep.count() == live.count():
            live, e = keep, e2
            break
        live, e = keep, e2
    else:
        raise GraphError("trimming did not settle")

    result = None
    rest, rest_edges = live, e
    for _ in range(max_rounds):
        if rest.isEmpty():
            break
        color = _cut(rest.select("node", F.col("node").alias("color")))
        for _ in range(max_rounds):
            incoming = (rest_edges.join(color.withColumnRenamed("node", "child"), "child")
                        .groupBy("parent").agg(F.min("color").alias("c_in"))
                        .withColumnRenamed("parent", "node"))
            nxt = color.join(incoming, "node", "left").select(
                "node", F.least("color", F.coalesce("c_in", F.col("color"))).alias("color"))
            nxt = _cut(nxt)
            changed = nxt.join(color.withColumnRenamed("color", "old"), "node").where(
                F.col("color") != F.col("old"))
            color = nxt
            if changed.isEmpty():
                break
        else:
            raise GraphError("colouring did not settle")
        mark = _cut(color.where(F.col("node") == F.col("color")))
        colored_edges = (rest_edges
                         .join(color.withColumnRenamed("node", "child")
                               .withColumnRenamed("color", "c_child"), "child")
                         .join(color.withColumnRenamed("node", "parent")
                               .withColumnRenamed("color", "c_parent"), "parent")
                         .where(F.col("c_child") == F.col("c_parent")))
        colored_edges = _cut(colored_edges)
        for _ in range(max_rounds):
            # Labels flow from child to parent, so a colour class is what its
            # root reaches; the root's component is the part of the class that
            # reaches the root back: children of marked parents, repeatedly.
            grown = (colored_edges.join(mark.withColumnRenamed("node", "parent"), "parent",
                                        "left_semi")
                     .select(F.col("child").alias("node"), F.col("c_child").alias("color")))
            nxt = _cut(mark.unionByName(grown).distinct())
            if nxt.count() == mark.count():
                mark = nxt
                break
            mark = nxt
        else:
            raise GraphError("component search did not settle")
        found = mark.select("node", F.col("color").alias("component"))
        result = found if result is None else result.unionByName(found)
        result = _cut(result)
        rest = _cut(rest.join(found, "node", "left_anti"))
        rest_edges = _cut(rest_edges.join(found.withColumnRenamed("node", "child"), "child", "left_anti")
                          .join(found.withColumnRenamed("node", "parent"), "parent", "left_anti"))
    if result is None:
        return nodes.select(F.col("node"), F.col("node").alias("component")).limit(0)
    sizes = result.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    selfs = e.where(F.col("child") == F.col("parent")).select(F.col("child").alias("node"))
    on_cycle = (result.join(sizes, "component")
                .join(selfs.withColumn("_self", F.lit(True)), "node", "left")
                .where((F.col("size") > 1) | F.col("_self").isNotNull()))
    return on_cycle.select("node", "component")


def _pointer_state(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Initial pointer-jumping state: (node, anc, dist, low)."""
    n = nodes.select("node").distinct()
    p = parents.select("node", "parent").where(F.col("parent").isNotNull())
    p = p.join(n.withColumnRenamed("node", "parent"), "parent", "left_semi").dropDuplicates(["node"])
    return (n.join(p, "node", "left")
            .select("node", F.col("parent").alias("anc"),
                    F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1))
                    .cast("bigint").alias("dist"),
                    F.col("node").alias("low")))


def jump_pointers(nodes: DataFrame, parents: DataFrame) -> tuple[DataFrame, int]:
    """Pointer jumping over a graph where each node has at most one parent.

    Returns the state after enough rounds for every chain to reach its root
    or enter its cycle: ``anc`` is null once the root is reached (``dist`` is
    then the depth); otherwise ``anc`` lies on the cycle below which the node
    hangs and ``low`` is the smallest node of that cycle when the node is on it.
    """
    state = _cut(_pointer_state(nodes, parents))
    total = state.count()
    rounds = max(1, math.ceil(math.log2(max(total, 2)))) + 1
    for _ in range(rounds):
        nxt = state.alias("a").join(
            state.select(F.col("node").alias("b_node"), F.col("anc").alias("b_anc"),
                         F.col("dist").alias("b_dist"), F.col("low").alias("b_low")),
            F.col("a.anc") == F.col("b_node"), "left")
        nxt = nxt.select(
            "node",
            F.when(F.col("anc").isNull(), F.lit(None)).otherwise(F.col("b_anc")).alias("anc"),
            F.when(F.col("anc").isNull(), F.col("dist"))
            .otherwise(F.col("dist") + F.col("b_dist")).alias("dist"),
            F.when(F.col("anc").isNull(), F.col("low"))
            .otherwise(F.least("low", "b_low")).alias("low"))
        state = _cut(nxt)
        if state.where(F.col("anc").isNotNull()).isEmpty():
            break
    return state, rounds


def chain_levels(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Depth of every node below its root; null on or below a cycle."""
    state, _ = jump_pointers(nodes, parents)
    return state.select("node", F.when(F.col("anc").isNull(), F.col("dist"))
                        .cast("int").alias("level"))


def chain_cycles(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Nodes on a cycle with the smallest node of their cycle.

    After enough doubling rounds the far ancestor of every unresolved node
    lies on a cycle, and every cycle node is the far ancestor of some node,
    so the cycle nodes are exactly those far ancestors.
    """
    state, _ = jump_pointers(nodes, parents)
    cyc = state.where(F.col("anc").isNotNull()).select(F.col("anc").alias("node")).distinct()
    return state.join(cyc, "node", "left_semi").select("node", F.col("low").alias("component"))


def ancestors(links: DataFrame, start: DataFrame) -> DataFrame:
    """The nodes of ``start`` and all they lead to, with the fewest links from any start, from 1.

    links has one row per node with at most one parent; parents that are no node lead
    nowhere.  Every round doubles how far each node sees, so a chain takes as many rounds
    as its length has binary digits.  A round that finds no new node is the last: whatever
    lies farther would lead there by a shorter way.
    """
    nodes = links.select("node").where(F.col("node").isNotNull())
    jump = links.join(nodes.withColumnRenamed("node", "parent"), "parent", "left_semi").select("node", "parent")
    jump = _cut(jump.where(F.col("node").isNotNull()).distinct())
    found = _cut(start.join(nodes, "node", "left_semi").distinct().withColumn("distance", F.lit(1).cast("bigint")))
    step, size = 1, found.count()
    while True:
        farther = found.join(jump, "node").select(F.col("parent").alias("node"), (F.col("distance") + step).alias("distance"))
        found = _cut(found.unionByName(farther).groupBy("node").agg(F.min("distance").alias("distance")))
        reached = found.count()
        if reached == size:
            return found
        size, step = reached, 2 * step
        far = jump.select(F.col("node").alias("parent"), F.col("parent").alias("farther"))
        jump = _cut(jump.join(far, "parent").select("node", F.col("farther").alias("parent")).distinct())


def below_marked(links: DataFrame) -> DataFrame:
    """Whether a node or any on its chain of parents is marked: node, parent, marked, found.

    links holds node, parent and marked, one row per node.  Parents that are no node end a
    chain.  Every round doubles how far a node sees, and one that finds nothing new is the
    last: whatever lies farther from a marked node has a parent that it would have found.
    """
    state = _cut(links.select("node", "parent", "marked", F.col("parent").alias("ahead"), F.col("marked").alias("found")))
    size = state.where("found").count()
    while True:
        seen = state.where("ahead IS NOT NULL").select(F.col("ahead").alias("node")).distinct()
        far = state.join(seen, "node", "left_semi").select(F.col("node").alias("ahead"), F.col("ahead").alias("farther"),
                                                           F.col("found").alias("found_ahead"))
        # Nodes that are settled stay out of the join, or the many without a parent would meet in one task.
        is_open = F.col("ahead").isNotNull() & ~F.col("found")
        moved = state.where(is_open).join(far, "ahead", "left").select(
            "node", "parent", "marked", F.col("farther").alias("ahead"), F.coalesce("found_ahead", F.lit(False)).alias("found"))
        state = _cut(state.where(~is_open).unionByName(moved))
        reached = state.where("found").count()
        if reached == size:
            return state.drop("ahead")
        size = reached


def load_order(nodes: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """The single parents-first load order: repeatedly the smallest (byte
    order) unplaced node whose parents are all placed; when none is ready,
    all remaining nodes in order.  Positions run from 1 without gaps.

    A node that is larger than all it does not lead to comes after all of these, and
    before all it leads to.  Within both parts, their largest node does the same.  So a
    node's place follows from its path: the largest of itself and its ancestors, then the
    largest of those that this one leads to, and so on to the node itself.  Sorted paths
    give the order.  A path is that of the parent placed last, without the nodes smaller
    than the child, and the child.  There are as many rounds as levels of nodes.
    """
    # No path has more steps than there are nodes.
    max_rounds = max_rounds or nodes.count() + 2
    e = _cut(clean_edges(nodes, edges))
    parents = e.groupBy(F.col("child").alias("node")).agg(F.count(F.lit(1)).alias("waits"))
    root = F.col("waits").isNull()
    state = _cut(nodes.select("node").distinct().join(parents, "node", "left").select(
        "node", F.coalesce("waits", F.lit(0)).alias("waits"), F.when(root, F.array("node")).alias("path"),
        F.when(root, F.lit(0)).alias("level")))
    level = 0
    while not (frontier := state.where(F.col("level") == level)).isEmpty():
        if level > max_rounds:
            raise GraphError(f"load order did not settle in {max_rounds} rounds")
        gained = (e.join(frontier.select(F.col("node").alias("parent"), F.col("path").alias("_path")), "parent")
                  .groupBy(F.col("child").alias("node")).agg(F.count(F.lit(1)).alias("_gain"), F.max("_path").alias("_last")))
        level += 1
        # The latest parent's path stands for the node's own until all parents are placed.
        state = state.join(gained, "node", "left").select(
            "node", (F.col("waits") - F.coalesce("_gain", F.lit(0))).alias("waits"), F.greatest("path", "_last").alias("path"), "level")
        ready = F.col("level").isNull() & (F.col("waits") == 0)
        own = F.concat(F.filter("path", lambda n: n > F.col("node")), F.array("node"))
        state = _cut(state.select("node", "waits", F.when(ready, own).otherwise(F.col("path")).alias("path"),
                                  F.when(ready, F.lit(level)).otherwise(F.col("level")).alias("level")))
    placed = F.col("level").isNotNull()
    return _numbered(state.select("node", (~placed).alias("late"), F.when(placed, F.col("path")).alias("path")), ["late", "path", "node"])


def _numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """Each node with its position from 1 in the given order, counted within sorted partitions first."""
    place = F.monotonically_increasing_id()  # the partition's number, then 33 bits for the row's
    rows = _cut(df.orderBy(*order).select("node", place.alias("_place"))).select(
        "node", F.shiftright("_place", 33).alias("_part"), F.col("_place").bitwiseAND((1 << 33) - 1).alias("_nth"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return rows.join(F.broadcast(starts), "_part").select("node", (F.col("_start") + F.col("_nth") + 1).cast("int").alias("position"))
