"""Graphs over links between rows: where successor chains end, and connected groups.

Two graph shapes occur in drawing data:

* single-successor graphs: every node has at most one outgoing link (a
  revision's ``superseded_by``, a client's ``parent_client_id``).  Chains are
  resolved by pointer jumping: every round each unresolved node jumps to where
  its target points, so a chain of length d is resolved in about log2(d) rounds.
  Nodes that never reach an end lie on, or lead into, a cycle; those are
  resolved separately (cycle members found by repeated jumping, each cycle's
  least node found by connected components, then distances measured by the
  same jumping with the cycle nodes as ends).
* undirected graphs: connected components by the large-star / small-star
  method (Kiveris et al., "Connected Components in MapReduce and Beyond",
  2014), O(log^2 n) rounds of a join and a partial aggregation each.

Every round is a DataFrame join and aggregation that Spark shuffles by node, and
its result is checkpointed to the shared checkpoint folder, so the plan stays
one round deep and a lost executor costs one round's recomputation.  No node's
neighbourhood or chain is ever gathered into one task: per-node minima are
aggregated partially before the shuffle, so a hub node with a third of all
edges costs one row per task.  The driver only sees row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.session import checkpoint_root

# Large-star / small-star needs O(log^2 n) rounds; this many rounds is far past
# any graph that fits on a cluster, so reaching it means a bug, not a big graph.
MAX_COMPONENT_ROUNDS = 400


def _cut(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and end its lineage there."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


# --------------------------------------------------------------------------- connected components


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a node to the least node of that node's neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("_m"))
    least = least.select("u", F.least("u", "_m").alias("m"))
    return both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the least of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Components of the undirected graph with ``edges`` (columns ``u``, ``v``).

    Returns ``node``, ``component`` (the least node of its component) and
    ``size`` for every node that has at least one edge to another node.  Self
    links are ignored.  Node values may be of any orderable type.
    """
    current = edges.where(F.col("u") != F.col("v")).select("u", "v")
    current = _cut(spark, current.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    for _ in range(MAX_COMPONENT_ROUNDS):
        current = _cut(spark, _small_star(_large_star(current)))
        # A star forest: every edge runs from a node to a root that has no edge
        # to a smaller node.  Then each root is its component's least node.
        roots = current.select(F.col("v").alias("u")).distinct()
        if current.join(roots, "u", "left_semi").isEmpty():
            break
    else:
        raise RuntimeError(f"connected components did not converge in {MAX_COMPONENT_ROUNDS} rounds")
    sizes = current.groupBy(F.col("v").alias("component")).agg((F.count(F.lit(1)) + 1).alias("size"))
    leaves = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = sizes.select(F.col("component").alias("node"), "component")
    return leaves.unionByName(roots).join(sizes, "component").select("node", "component", "size")


# --------------------------------------------------------------------------- single-successor chains


def _jump(spark: SparkSession, state: DataFrame) -> DataFrame:
    """Pointer-jump ``state`` (node, ptr, hops, end) until no more nodes reach an end.

    A row with ``end`` set is resolved: ``end`` is the last node of its chain and
    ``hops`` the links to it.  An unresolved row's ``ptr`` is the node ``hops``
    links ahead.  Each round an unresolved row takes over its ``ptr`` row's
    pointer, so its jump doubles.  While some unresolved node leads to an end,
    every round resolves at least one more node; when a round resolves none,
    every node left leads into a cycle.
    """
    state = _cut(spark, state)
    pending = state.where(F.col("end").isNull()).count()
    while pending:
        ahead = state.select(
            F.col("node").alias("_t"), F.col("ptr").alias("_tp"), F.col("hops").alias("_th"), F.col("end").alias("_te")
        )
        moved = (
            state.where(F.col("end").isNull())
            .join(ahead, F.col("ptr") == F.col("_t"))
            .select(
                "node",
                F.when(F.col("_te").isNull(), F.col("_tp")).alias("ptr"),
                (F.col("hops") + F.col("_th")).alias("hops"),
                F.col("_te").alias("end"),
            )
        )
        state = _cut(spark, state.where(F.col("end").isNotNull()).unionByName(moved))
        left = state.where(F.col("end").isNull()).count()
        if left == pending:
            break
        pending = left
    return state


def _start(links: DataFrame, is_end) -> DataFrame:
    """Initial jump state: ends point at themselves with 0 hops, others one link ahead."""
    return links.select(
        "node",
        F.when(~is_end, F.col("nxt")).alias("ptr"),
        F.when(is_end, F.lit(0)).otherwise(F.lit(1)).alias("hops"),
        F.when(is_end, F.col("node")).alias("end"),
    )


def _cycle_members(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Nodes on a cycle, given ``links`` (node, nxt) in which every node leads into one.

    The set of nodes reached after 2^k links shrinks as k grows and stops
    shrinking exactly when it holds only cycle nodes.
    """
    reach = _cut(spark, links.select("node", F.col("nxt").alias("ptr")))
    seen = reach.select("ptr").distinct().count()
    while True:
        ahead = reach.select(F.col("node").alias("_t"), F.col("ptr").alias("_tp"))
        reach = _cut(spark, reach.join(ahead, F.col("ptr") == F.col("_t")).select("node", F.col("_tp").alias("ptr")))
        now = reach.select("ptr").distinct().count()
        if now == seen:
            return reach.select(F.col("ptr").alias("node")).distinct()
        seen = now


def resolve_chains(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Follow single-successor links to where each chain stops.

    ``links`` has one row per node: ``node`` and ``nxt``, the node it links to
    or NULL.  Every non-NULL ``nxt`` must be a node of ``links``; drop or NULL
    dangling links first.  Returns per node:

    * ``final``: the last node of its chain, or the least node of the cycle the
      chain runs into;
    * ``hops``: links followed until the chain ends, or until a node is
      reached a second time (the tail into the cycle plus the cycle's length);
    * ``cyclic``: whether the chain runs into a cycle;
    * ``depth``: links from the node to ``final``.
    """
    links = _cut(spark, links.select("node", "nxt"))
    state = _jump(spark, _start(links, F.col("nxt").isNull()))
    acyclic = state.where(F.col("end").isNotNull()).select(
        "node", F.col("end").alias("final"), "hops", F.lit(False).alias("cyclic"), F.col("hops").alias("depth")
    )
    looping = links.join(state.where(F.col("end").isNull()).select("node"), "node", "left_semi")
    looping = _cut(spark, looping)
    if looping.isEmpty():
        return acyclic

    members = _cut(spark, _cycle_members(spark, looping))
    cycle_links = looping.join(members, "node", "left_semi")
    components = connected_components(spark, cycle_links.select(F.col("node").alias("u"), F.col("nxt").alias("v")))
    # A node linking to itself is a cycle of one.
    cycles = (
        members.join(components, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"), F.coalesce("size", F.lit(1)).alias("size"))
    )
    cycles = _cut(spark, cycles)

    # Tail length: jump with every cycle node as an end.
    on_cycle = looping.join(cycles.select("node", F.lit(True).alias("_on")), "node", "left")
    tails = _jump(spark, _start(on_cycle, F.col("_on").isNotNull()))
    entry = cycles.select(F.col("node").alias("end"), "component", "size")
    tails = tails.join(entry, "end").select("node", F.col("hops").alias("tail"), "component", "size")

    # Distance to the cycle's least node: cut that node's own link, then jump.
    at_least = looping.join(cycles.where(F.col("node") == F.col("component")).select("node", F.lit(True).alias("_m")), "node", "left")
    to_least = _jump(spark, _start(at_least, F.col("_m").isNotNull())).select("node", F.col("hops").alias("depth"))

    cyclic = tails.join(to_least, "node").select(
        "node",
        F.col("component").alias("final"),
        (F.col("tail") + F.col("size")).cast("int").alias("hops"),
        F.lit(True).alias("cyclic"),
        "depth",
    )
    return acyclic.unionByName(cyclic)
