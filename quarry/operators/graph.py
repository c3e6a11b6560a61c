"""Iterative graph computations over edge DataFrames.

Both algorithms are rounds of joins and aggregates, with each round's state
written to the shared checkpoint folder so lineage stays short and a lost
executor only costs the current round. Every round ends with one aggregate,
used to test convergence; there is no round limit.

Click graphs have hubs (a portal URL clicked from millions of queries). The
random walk deals edges by query and sums them per URL where they are, so a hub
is one row a task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import global_rank
from quarry.session import checkpoint_root, scratch_dir, stored

# Numbers of left nodes start above those of all right nodes.
FIRST_LEFT = 1 << 40


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of an undirected graph.

    A component is named by its smallest node. ``left`` and ``right`` hold
    node labels of one type; self-loops and repeated edges are ignored.

    Each round first links every node's larger neighbours to the smallest
    node it sees (large star), then every node's smaller neighbours to the
    smallest of them (small star). This shortens a chain by a constant factor
    a round, so rounds grow with the logarithm of its length. A round that
    changes no edge leaves one star per component.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    high_low = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    state = high_low.distinct().checkpoint()
    seen = None
    while True:
        signature = state.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if signature == seen:
            return (
                state.select(F.col("u").alias("node"), F.col("v").alias("component"))
                .unionByName(state.select(F.col("v").alias("node"), F.col("v").alias("component")))
                .distinct()
            )
        seen = signature
        # Each edge u > v: the smallest node next to u is at most v.
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = (
            state.select(F.col("v").alias("u"), F.col("u").alias("far"))
            .join(nearest, "u")
            .select(F.col("far").alias("u"), F.col("low").alias("v"))
            .distinct()
            .checkpoint()
        )
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
        state = small.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct().checkpoint()


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Connected components of a bipartite graph, labelled by their smallest right node.

    ``edges`` has columns ``left`` and ``right``. Returns ``(left, comp)``
    and ``(right, comp)``. The rounds run on numbers instead of labels, right nodes
    first and in the order of their labels, so that the smallest number of a
    component is its smallest right node.
    """
    folder = scratch_dir(edges.sparkSession, "components")
    edges = stored(edges.select(left, right).distinct(), f"{folder}/edges")
    rights = stored(global_rank(edges.select(right).distinct(), [right], "r"), f"{folder}/rights")
    lefts = global_rank(edges.select(left).distinct(), [left], "l").withColumn("l", F.col("l") + FIRST_LEFT)
    lefts = stored(lefts, f"{folder}/lefts")
    numbers = edges.join(lefts, left).join(rights, right).select("l", "r")
    found = stored(connected_components(numbers, "l", "r"), f"{folder}/found")
    found = found.join(rights.select(F.col("r").alias("component"), F.col(right).alias("comp")), "component")
    return (
        found.join(lefts.withColumnRenamed("l", "node"), "node").select(left, "comp"),
        found.join(rights.withColumnRenamed("r", "node"), "node").select(right, "comp"),
    )


def bipartite_pagerank(
    edges: DataFrame, left: str, right: str, weight: str, damping: float = 0.85, tolerance: float = 1e-6
) -> tuple[DataFrame, DataFrame]:
    """Random-walk scores of an undirected, weighted bipartite graph.

    From a node the walk moves to a neighbour with probability proportional
    to the edge weight (with probability ``damping``), or jumps to any of the
    N nodes uniformly. Scores are the walk's stationary distribution and sum
    to 1. Returns ``(left, score)`` and ``(right, score)``.

    A round takes the right scores to the left side and back. Only right scores
    are kept between rounds: edges hold numbers instead of labels and stay
    dealt by left node, so with few right nodes no edge moves. Two steps of the
    walk shrink every error by a factor between 0 and ``damping**2``; Chebyshev's
    method uses these bounds to need about a third of the plain rounds. Rounds run until
    two plain steps change no score by more than ``tolerance`` relative to itself.
    """
    folder = scratch_dir(edges.sparkSession, "rank")
    edges = stored(edges.select(left, right, F.col(weight).cast("double").alias("w")), f"{folder}/edges")
    number = F.monotonically_increasing_id()
    rights = stored(edges.groupBy(right).agg(F.sum("w").alias("wr")).withColumn("r", number), f"{folder}/rights")
    lefts = stored(edges.groupBy(left).agg(F.sum("w").alias("wl")).withColumn("l", number), f"{folder}/lefts")
    moves = edges.join(rights, right).join(lefts, left).select("l", "r", (F.col("w") / F.col("wl")).alias("p_lr"), (F.col("w") / F.col("wr")).alias("p_rl"))
    # A checkpoint would forget how its rows are dealt; kept rows do not.
    moves = moves.repartition("l").sortWithinPartitions("l").persist(StorageLevel.MEMORY_AND_DISK)
    n = lefts.count() + rights.count()

    def arrive(inflow):
        return F.lit((1.0 - damping) / max(n, 1)) + F.lit(damping) * inflow

    most = damping**2
    stride, spread = 2 / (2 - most), most / (2 - most)
    weight_now, rounds = 1.0, 0
    scores = rights.select("r", F.lit(1.0 / max(n, 1)).alias("s"), F.lit(0.0).alias("before"))
    while True:
        at_left = arrive(F.sum(F.col("s") * F.col("p_rl")).over(Window.partitionBy("l")))
        flow = moves.join(scores.select("r", "s"), "r").select("r", (at_left * F.col("p_lr")).alias("flow"))
        walked = flow.groupBy("r").agg(arrive(F.sum("flow")).alias("walked"))
        ahead = F.lit(stride) * (F.col("walked") - F.col("s")) + F.col("s") - F.col("before")
        found = scores.join(walked, "r").select("r", (F.col("before") + F.lit(weight_now) * ahead).alias("next"), "s", "walked")
        found = stored(found, f"{folder}/round-{rounds}")
        moved = found.agg(F.max(F.abs(F.col("walked") - F.col("s")) / F.col("walked"))).first()[0]
        if moved is None or moved <= tolerance:
            break
        scores = found.select("r", F.col("next").alias("s"), F.col("s").alias("before"))
        rounds += 1
        weight_now = 1 / (1 - spread**2 * (weight_now / 4 if rounds > 1 else 1 / 2))

    s_r = found.select("r", F.col("walked").alias("s"))
    s_l = stored(moves.join(s_r, "r").groupBy("l").agg(arrive(F.sum(F.col("s") * F.col("p_rl"))).alias("s")), f"{folder}/left-scores")
    moves.unpersist()
    # The fixed point sums to 1; the last scores are rescaled to match.
    total = s_l.select("s").unionByName(s_r.select("s")).agg(F.sum("s")).first()[0]
    score = (F.col("s") / F.lit(total)).alias("score")
    return lefts.join(s_l, "l").select(left, score), rights.join(s_r, "r").select(right, score)
