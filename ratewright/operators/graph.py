"""Property graphs as a vertex table and an edge table.

The graph is a directed multigraph: parallel edges and self-loops count.
Vertices missing from the vertex table but used by an edge get default
attributes. Everything is keyed aggregation or equi-joins; the celebrity
vertex that a tenth of all edges point at is absorbed by partial aggregation
and, in joins, by adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.session import ensure_checkpoint_dir

DEFAULT_ATTRS = ("unknown", "Missing")
STEPS_PER_CHECKPOINT = 5


def build_graph_vertices(vertices: DataFrame, edges: DataFrame, default: tuple[str, str] = DEFAULT_ATTRS) -> DataFrame:
    """One row per vertex id: ``id, attr1, attr2, is_default``.

    An id with several vertex lines takes the smallest ``(attr1, attr2)`` by
    code points. Edge endpoints without a vertex line get ``default``; empty
    attributes stay empty. Isolated vertices stay.
    """
    known = vertices.groupBy("id").agg(F.min(F.struct("attr1", "attr2")).alias("a")).select(
        "id", F.col("a.attr1").alias("attr1"), F.col("a.attr2").alias("attr2"), F.lit(False).alias("is_default")
    )
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    missing = endpoints.join(known.select("id"), "id", "left_anti").select(
        "id", F.lit(default[0]).alias("attr1"), F.lit(default[1]).alias("attr2"), F.lit(True).alias("is_default")
    )
    return known.unionByName(missing)


def graph_counts(graph_vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row ``n_vertices, n_edges``; every edge line counts.

    Both counts come from a single aggregate over the tagged union of the two
    tables, so there is one job and no join.
    """
    tagged = graph_vertices.select(F.lit(1).alias("is_v")).unionByName(edges.select(F.lit(0).alias("is_v")))
    return tagged.agg(
        F.coalesce(F.sum("is_v"), F.lit(0)).cast("bigint").alias("n_vertices"),
        F.coalesce(F.sum(1 - F.col("is_v")), F.lit(0)).cast("bigint").alias("n_edges"),
    )


def vertex_degrees(graph_vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, in_degree, out_degree`` for every vertex; parallel edges and self-loops count."""
    ends = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )
        )
    )
    every = graph_vertices.select("id", F.lit(0).alias("i"), F.lit(0).alias("o")).unionByName(ends)
    return every.groupBy("id").agg(F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"))


def pagerank(
    graph_vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, max_steps: int = 500
) -> DataFrame:
    """``id, rank``: ``1 - damping`` plus ``damping`` times what the vertices pointing here pass on.

    A vertex passes its rank on in equal parts over its outgoing edges;
    parallel edges and self-loops count each time. Ranks are not scaled to a
    fixed total. Steps are run in groups of ``STEPS_PER_CHECKPOINT``, until none
    changed a rank by more than ``tolerance`` of it.
    """
    ensure_checkpoint_dir(graph_vertices.sparkSession)
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n_out"))
    shares = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")).join(out, "src")
    shares = shares.select("src", "dst", (F.col("n") / F.col("n_out") * damping).alias("share")).checkpoint()
    base = graph_vertices.select("id", F.lit(1 - damping).alias("rank")).checkpoint()
    ranks = base.withColumn("before", F.lit(0.0))
    for _ in range(0, max_steps, STEPS_PER_CHECKPOINT):
        now = ranks.select("id", "rank")
        for _ in range(STEPS_PER_CHECKPOINT):
            passed = shares.join(now, shares["src"] == now["id"]).select(
                F.col("dst").alias("id"), (F.col("share") * F.col("rank")).alias("rank")
            )
            now = base.unionByName(passed).groupBy("id").agg(F.sum("rank").alias("rank"))
        ranks = now.join(ranks.select("id", F.col("rank").alias("before")), "id").checkpoint()
        if ranks.where(F.abs(F.col("rank") - F.col("before")) > tolerance * F.col("rank")).isEmpty():
            return ranks.select("id", "rank")
    raise RuntimeError(f"ranks did not settle in {max_steps} steps")


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest id in u's closed neighbourhood."""
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    oriented = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    linked = oriented.join(m, "u")
    out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(m.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every vertex points at most once, and only at a root."""
    stats = e.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("u").alias("nu")).first()
    if stats["n"] != stats["nu"]:
        return False
    roots_pointing = e.select(F.col("v").alias("u")).distinct().join(e.select("u"), "u", "left_semi")
    return roots_pointing.limit(1).count() == 0


def connected_components(graph_vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``id, component``: the smallest vertex id reachable ignoring direction.

    Alternates the large-star and small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which converge in
    O(log^2 n) rounds. The edge set is checkpointed to the shared folder after
    each round so lineage stays short and a lost executor costs one round.
    """
    ensure_checkpoint_dir(graph_vertices.sparkSession)
    e = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
        .distinct()
        .checkpoint()
    )
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    parent = e.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return graph_vertices.select("id").join(parent, "id", "left").select(
        "id", F.coalesce("component", "id").cast("bigint").alias("component")
    )
