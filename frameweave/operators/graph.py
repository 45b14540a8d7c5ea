"""Connected components of a large undirected graph, as DataFrame joins and aggregates.

Uses the alternating large-star / small-star rounds of Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (SoCC 2014).  Every round is a grouped ``min`` (partially
aggregated) and one join; no node's neighbour list is ever materialised, so
a hub with millions of edges is just a hot key for adaptive execution to
split.  The rounds converge in O(log^2 n) and end with every node pointing
straight at the smallest node of its component.  Each round is
checkpointed to the shared checkpoint folder, which cuts lineage and
survives lost executors.

To link all members of a group (for example all zips of one customer) pass
a star, each member joined to the group's smallest member, never all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from frameweave.session import ensure_checkpoint_dir

# Stop after this many rounds; far above the O(log^2 n) rounds real graphs need.
MAX_ROUNDS = 200


def _canonical(edges: DataFrame) -> DataFrame:
    """Edges as (hi, lo) with hi > lo, self-loops and repeats removed."""
    return (
        edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .where(F.col("hi") != F.col("lo"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    # Each node u links every larger neighbour to the smallest of u and its neighbours.
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    out = both.join(low, "u").where(F.col("v") > F.col("u"))
    return out.select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # Each node u links itself and its smaller neighbours to the smallest of them.
    low = e.groupBy("hi").agg(F.min("lo").alias("m"))
    linked = e.join(low, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    own = low.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    both = linked.unionByName(own)
    return both.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where(
        F.col("hi") != F.col("lo")
    ).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    # Converged when every node has at most one smaller neighbour and no
    # node is both someone's smaller neighbour and someone's larger one:
    # each component is then a star centred on its smallest node.  One
    # aggregation answers both questions.
    ends = e.select(F.col("hi").alias("node"), F.lit(1).alias("up")).unionByName(
        e.select(F.col("lo").alias("node"), F.lit(0).alias("up"))
    )
    per = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.count_if(F.col("up") == 0).alias("downs"))
    bad = per.where((F.col("ups") > 1) | ((F.col("ups") >= 1) & (F.col("downs") >= 1)))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node that has an edge with the smallest node of its component.

    ``edges`` has orderable columns ``src`` and ``dst`` (undirected; repeats
    and self-loops allowed; null endpoints ignored).  Returns ``(node,
    component)``; a node alone in its component is listed only if it has a
    self-loop, with itself as component.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    clean = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    loops = clean.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node")).distinct()
    e = _canonical(clean).checkpoint()
    for _ in range(MAX_ROUNDS):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e)).checkpoint()
    else:
        raise RuntimeError("connected components did not converge")
    labelled = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = e.select(F.col("lo").alias("node")).distinct().withColumn("component", F.col("node"))
    singles = loops.join(labelled.select("node").unionByName(roots.select("node")), "node", "left_anti").withColumn(
        "component", F.col("node")
    )
    return labelled.unionByName(roots).unionByName(singles)
