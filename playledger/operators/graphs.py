"""Iterative graph algorithms built on joins and aggregations, checkpointed to shared storage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from playledger.operators.joins import join_balanced
from playledger.sources.scratch import ScratchFolder, materialize

# Number of PageRank iterations that run as one query plan between checkpoints.
CHECKPOINT_INTERVAL = 4

# Target edges per salt bucket when PageRank spreads a hub's outgoing edges across tasks.
EDGES_PER_PIECE = 10_000

# Default number of label propagation iterations for community detection.
PROPAGATION_STEPS = 6


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list; the root is a component's smallest node.

    Root nodes are omitted. Implements the alternating algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): the edge count never grows, and a long chain
    converges in a roughly logarithmic number of iterations.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    with ScratchFolder(pairs.sparkSession) as scratch:
        edges = scratch.save(edges.where(col("node") != col("root")).distinct())
        while not _is_star_forest(edges):
            edges = scratch.save(_small_star(_large_star(edges)))
        return materialize(edges)


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    root_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_balanced(edges, root_neighbours, "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    endpoint = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = join_balanced(edges, _get_min_neighbours(edges), "node")
    return joined.select(
        endpoint.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_upper_end", "node")
    )
    not_converged = (F.max("is_upper_end") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def communities(edges: DataFrame, iterations: int = PROPAGATION_STEPS) -> DataFrame:
    """Return ``(node, community)`` for ``(source, target, weight)`` edges given in both directions.

    Uses label propagation with the update rule of Barber and Clark, "Detecting network communities
    by propagating labels under constraints" (2009): a node joins the community where its edge
    weight most exceeds the expected weight, so hubs do not merge everything into one community.
    A label propagates at most one hop per iteration, regardless of graph size.
    """
    scratch = ScratchFolder(edges.sparkSession)
    edges = scratch.save(edges.withColumnRenamed("source", "node"))
    strengths = edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    nodes = scratch.save(strengths.withColumn("community", col("node")))
    edges = scratch.save(join_balanced(edges, nodes.drop("community"), "node"))

    (total_strength,) = nodes.agg(F.sum("strength")).first()
    for _ in range(iterations if total_strength else 0):
        nodes = scratch.save(_assign_best_community(nodes, edges, total_strength))
    return nodes.drop("strength")


def _assign_best_community(
    nodes: DataFrame, edges: DataFrame, total_strength: int
) -> DataFrame:
    labels = nodes.selectExpr("node AS target", "community")
    shares = nodes.groupBy("community").agg(
        (F.sum("strength") / total_strength).alias("share")
    )
    best = expr(
        "max_by(struct(share, community), (weight - strength * share, community))"
    )
    # A node never joins a community with less strength than its own. Otherwise two strongly
    # linked nodes would swap labels indefinitely.
    singleton = expr(f"struct(strength / {total_strength} AS share, node AS community)")
    return (
        join_balanced(edges, labels, "target")
        .groupBy("node", "strength", "community")
        .agg(F.sum("weight").alias("weight"))
        .transform(join_balanced, shares, "community", like=nodes)
        .groupBy("node", "strength")
        .agg(greatest(best, singleton)["community"].alias("community"))
    )


def page_rank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Compute weighted PageRank over ``(source, target, weight)`` edges from uniform scores.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``. A dangling node (one without
    outgoing edges) distributes its score uniformly to all nodes.

    Uniformly distributed mass propagates along the edges exactly as the initial scores do, so only
    the initial scores are propagated, and each iteration's uniform mass is tracked as a scalar.
    """
    scratch = ScratchFolder(edges.sparkSession)
    edges = scratch.save(edges)
    nodes = scratch.save(
        edges.select("target", "weight", lit(0))
        .union(edges.select("source", lit(0), "weight"))
        .toDF("node", "weight_in", "weight_out")
        .groupBy("node")
        .agg(
            F.sum("weight_in").alias("weight_in"),
            F.sum("weight_out").alias("weight_out"),
        )
    )
    initial_score = 1 / max(nodes.count(), 1)
    step_scores = _propagate_scores(edges, initial_score, damping, iterations, scratch)

    step_mass = dict(step_scores.groupBy("step").agg(F.sum("score")).collect())
    uniform_mass = []
    for iteration in range(iterations + 1):
        propagated = (
            mass * step_mass.get(iteration - i, 0)
            for i, mass in enumerate(uniform_mass)
        )
        uniform_mass.append(1.0 - sum(propagated))
    scale = lit(uniform_mass)[iterations - col("step")]
    received = step_scores.groupBy("node").agg(
        F.sum(scale * col("score")).alias("received")
    )
    score = zeroifnull("received") + uniform_mass[-1] * initial_score
    return nodes.join(received, "node", "left").select(
        *nodes.columns, score.alias("score")
    )


def _propagate_scores(
    edges: DataFrame, start: float, damping: float, steps: int, scratch: ScratchFolder
) -> DataFrame:
    """Return the ``score`` each ``node`` receives per ``step``, given initial scores of ``start``.

    A hub's edges are salted into ``pieces`` buckets once; only its score is replicated per bucket.
    """
    num_salts = ceil(count("*") / EDGES_PER_PIECE).alias("pieces")
    sources = edges.groupBy("source").agg(
        F.sum("weight").alias("weight_out"), num_salts
    )
    transitions = join_balanced(edges, sources, "source").select(
        col("source").alias("node"),
        pmod(xxhash64("target"), "pieces").alias("piece"),
        "target",
        (damping * col("weight") / col("weight_out")).alias("share"),
    )
    targets = sources.selectExpr("source AS target", "pieces")
    transitions = join_balanced(
        transitions, targets, "target", "left", like=edges
    ).fillna({"pieces": 1})
    # Add the null filter that joins would infer, so all uses of a step's scores reuse one shuffle.
    transitions = scratch.save(transitions).where("target IS NOT NULL")

    scores = sources.select(
        col("source").alias("node"), "pieces", lit(start).alias("score")
    )
    checkpoints = [scores.withColumn("step", lit(0)).limit(0)]
    pending = []
    for step in range(1, steps + 1):
        replicated = scores.selectExpr(
            "node", "explode(sequence(0, pieces - 1)) AS piece", "score"
        )
        contribs = transitions.join(replicated, ["node", "piece"]).groupBy(
            expr("target AS node"), "pieces"
        )
        scores = contribs.agg(F.sum(col("share") * col("score")).alias("score"))
        pending.append(scores.withColumn("step", lit(step)))
        if step % CHECKPOINT_INTERVAL == 0 or step == steps:
            checkpoints.append(scratch.save(reduce(DataFrame.union, pending)))
            scores = checkpoints[-1].where(col("step") == step)
            pending = []
    return reduce(DataFrame.union, checkpoints)
