"""Weighted PageRank: the stationary distribution of a random walk over a weighted graph.

Teleportation is uniform, so the ranks are proportional to the x that solves x = c + damping * P'x,
for any constant c. Each iteration is therefore one join and one sum, with no global total to
collect in between. The edges of a supernode are split across relay nodes, and so across tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrow.session import (
    SHUFFLE_PARTITIONS,
    cached,
    materialize,
    shuffle_partitions,
    with_settings,
)

# Relay 0 is the original node.
NODE = ["id", "relay"]
EDGES_PER_RELAY = 1_000_000
MIN_EDGES_PER_TASK = 30_000
STEPS_PER_CHECKPOINT = 6
ADAPTIVE = "spark.sql.adaptive.enabled"


def walk_shares(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``id`` in ``nodes``. The scores sum to 1.

    With probability ``damping`` the walk follows one of the ``edges`` from ``src`` to ``dst``, in
    proportion to ``weight``. Otherwise, and from a dangling node, it teleports to a random node.
    Iteration stops once the total (L1) error of the scores is within about ``tolerance``.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie between 0 and 1, and the tolerance must be positive"
        )
    transitions = materialize(_build_transitions(nodes, edges, damping))
    num_edges, num_relay_edges = transitions.agg(
        F.count("*"), F.count_if(F.col("relay") > 0)
    ).first()
    # A fixed partition count keeps each iteration's output co-partitioned with the cached edges.
    num_partitions = min(
        num_edges // MIN_EDGES_PER_TASK + 1, shuffle_partitions(nodes.sparkSession)
    )
    session = with_settings(
        nodes.sparkSession, {SHUFFLE_PARTITIONS: num_partitions, ADAPTIVE: "false"}
    )
    # A plan runs in the session of its leftmost input.
    session_nodes = session.range(0).union(nodes.select("id"))
    ranks = session_nodes.selectExpr("id", "0L AS relay", "1D AS share")
    # Each transition scales the error by the damping factor. One via a relay takes two iterations.
    contraction = damping ** (
        STEPS_PER_CHECKPOINT // 2 if num_relay_edges else STEPS_PER_CHECKPOINT
    )
    with cached(transitions.repartition(num_partitions, *NODE)) as cached_transitions:
        teleport, error = 1 - damping, 2.0 if cached_transitions.count() else 0.0
        while error > tolerance:
            previous_ranks = ranks
            for _ in range(STEPS_PER_CHECKPOINT):
                ranks = _step(ranks, cached_transitions, teleport)
            ranks = materialize(ranks)
            residual, teleport = _compute_residual_and_teleport(previous_ranks, ranks)
            error = 2 * residual * contraction / (1 - contraction)
    node_ranks = ranks.where(F.col("relay") == 0)
    return node_ranks.select(
        "id", (F.col("share") / node_ranks.agg(F.sum("share")).scalar()).alias("score")
    )


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Compute the transition probability (``chance``) from each node to ``dst``, ``dst_relay``.

    Each original node also gets a self-loop row with its teleport probability in ``jumps``.
    """
    positive_edges = edges.where(F.col("weight") > 0).selectExpr(
        "src AS id", "dst", "weight"
    )
    self_loops = nodes.selectExpr(
        "id", "0L AS relay", "id AS dst", "0L AS dst_relay", "0 AS weight"
    )
    out_weight = F.sum("weight").over(Window.partitionBy(NODE))
    is_self_loop = F.col("weight") == 0
    follow_prob = (
        F.when(out_weight == 0, 0.0).when(F.col("relay") == 0, damping).otherwise(1.0)
    )
    probabilities = {
        "chance": F.when(~is_self_loop, follow_prob * F.col("weight") / out_weight),
        "jumps": F.when(is_self_loop, 1 - follow_prob),
    }
    return (
        _split_supernodes(positive_edges)
        .unionByName(self_loops)
        .withColumns(probabilities)
        .drop("weight")
    )


def _split_supernodes(edges: DataFrame) -> DataFrame:
    """Move each supernode's outgoing edges to its relays, and add an edge from it to each relay."""
    relay_counts = edges.groupBy("id").agg(
        F.ceil(F.count("*") / EDGES_PER_RELAY).alias("relays")
    )
    relay = F.zeroifnull(F.pmod(F.xxhash64("dst"), "relays") + 1).alias("relay")
    out_edges = edges.join(
        relay_counts.where(F.col("relays") > 1), "id", "left"
    ).select("id", relay, "dst", F.lit(0).alias("dst_relay"), "weight")
    relay_weights = (
        out_edges.where(F.col("relay") > 0)
        .groupBy(NODE)
        .agg(F.sum("weight").alias("weight"))
    )
    edges_to_relays = relay_weights.selectExpr(
        "id", "0 AS relay", "id AS dst", "relay AS dst_relay", "weight"
    )
    return out_edges.unionByName(edges_to_relays)


def _step(ranks: DataFrame, transitions: DataFrame, teleport: float) -> DataFrame:
    contribution = f"coalesce(share * chance, {teleport!r}D) AS share"
    return (
        ranks.select(*NODE, "share")
        .hint("shuffle_hash")
        .join(transitions, NODE)
        .selectExpr("dst AS id", "dst_relay AS relay", contribution, "jumps")
        .groupBy(NODE)
        .agg(F.expr("sum(share) AS share"), F.expr("max(jumps) AS jumps"))
    )


def _compute_residual_and_teleport(
    previous_ranks: DataFrame, ranks: DataFrame
) -> tuple[float, float]:
    """Return the L1 residual relative to the rank sum, and the constant c that preserves that sum.

    Continuing with that c removes the slowest part of convergence, the drift of the sum.
    """
    combined = ranks.unionByName(
        previous_ranks.selectExpr(*NODE, "share AS old"), allowMissingColumns=True
    )
    node_stats = combined.groupBy(NODE).agg(
        F.sum("share").alias("share"),
        F.abs(F.sum("share") - F.zeroifnull(F.sum("old"))).alias("change"),
        F.sum(F.col("share") * F.col("jumps")).alias("jumping"),
    )
    return node_stats.agg(F.sum("change") / F.sum("share"), F.avg("jumping")).first()
