"""The shape of a network: triangles, cores and distances.

Two different vertices are neighbours when at least one edge joins them, whatever
its direction or relation; repeated edges and self-loops do not matter here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ratewright.operators.graph import connected_components
from ratewright.session import ensure_checkpoint_dir, run_dir


def neighbours(edges: DataFrame) -> DataFrame:
    """``u, v`` once for every ordered pair of neighbours."""
    pairs = F.array(F.struct(F.col("src").alias("u"), F.col("dst").alias("v")), F.struct(F.col("dst").alias("u"), F.col("src").alias("v")))
    return edges.where("src <> dst").select(F.inline(pairs)).distinct()


def _degrees(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.count(F.lit(1)).alias("degree"))


def triangles(graph_vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, n_neighbours, n_triangles, clustering`` for every vertex.

    Every pair of neighbours is listed at the one with fewer neighbours (the lower
    id if equal), so even a vertex that everybody is linked to has a short list: no
    list is longer than the square root of twice the number of pairs. A triangle
    is what the lists at both ends of a pair have in common.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = neighbours(edges).checkpoint()
    degree = _degrees(links).checkpoint()
    by_end = degree.select(F.col("u").alias("v"), F.col("degree").alias("other"))
    rank, other = F.struct("degree", "u"), F.struct(F.col("other").alias("degree"), F.col("v").alias("u"))
    listed = links.join(degree, "u").join(by_end, "v").where(rank < other).select("u", "v").checkpoint()
    lists = listed.groupBy("u").agg(F.collect_list("v").alias("ends"))
    common = F.array_intersect("ends", "other_ends").alias("common")
    closed = listed.join(lists, "u").join(lists.select(F.col("u").alias("v"), F.col("ends").alias("other_ends")), "v").select("u", "v", common)

    def member(vertex: str, n: Column) -> Column:
        return F.struct(F.col(vertex).alias("id"), n.cast("long").alias("n"))

    n = F.size("common")
    corners = F.concat(F.array(member("u", n), member("v", n)), F.transform("common", lambda x: F.struct(x.alias("id"), F.lit(1).cast("long").alias("n"))))
    found = closed.where(n > 0).select(F.inline(corners)).groupBy("id").agg(F.sum("n").alias("n_triangles"))
    near, count = F.coalesce("degree", F.lit(0)), F.coalesce("n_triangles", F.lit(0))
    return (
        graph_vertices.select("id")
        .join(degree.withColumnRenamed("u", "id"), "id", "left")
        .join(found, "id", "left")
        .select(
            "id",
            near.cast("long").alias("n_neighbours"),
            count.cast("long").alias("n_triangles"),
            F.when(near >= 2, count / (near * (near - 1) / 2)).alias("clustering"),
        )
    )


def _without(links: DataFrame, gone: DataFrame) -> DataFrame:
    """Links that touch none of the ``id`` rows."""
    return links.join(gone.select(F.col("id").alias("u")), "u", "left_anti").join(gone.select(F.col("id").alias("v")), "v", "left_anti")


def _loose_ends(links: DataFrame) -> DataFrame | None:
    """``id`` of all vertices on chains that end nowhere, or None if there are none.

    Such a chain would lose one vertex after the other; its vertices have one or two
    neighbours each, so they are found together, however long it is.
    """
    thin = _degrees(links).where("degree <= 2").select(F.col("u").alias("id"), "degree").checkpoint()
    ends = thin.where("degree = 1")
    if ends.isEmpty():
        return None
    inside = links.join(thin.select(F.col("id").alias("u")), "u", "left_semi").join(thin.select(F.col("id").alias("v")), "v", "left_semi")
    chains = connected_components(thin, inside.select(F.col("u").alias("src"), F.col("v").alias("dst"))).checkpoint()
    open_chains = chains.join(ends, "id", "left_semi").select("component").distinct()
    return chains.join(open_chains, "component", "left_semi").select("id").checkpoint()


def _supported(links: DataFrame, cores: DataFrame) -> DataFrame:
    """``id, core, support``: per vertex the largest h of which it has h neighbours of core h or more, and how many it has."""
    near = links.join(cores.select(F.col("id").alias("v"), "core"), "v").groupBy("u", "core").agg(F.count(F.lit(1)).alias("n"))
    at_least = F.sum("n").over(Window.partitionBy("u").orderBy(F.desc("core")))
    levels = near.select("u", "core", "n", F.least("core", at_least).alias("h"))
    best = levels.withColumn("best", F.max("h").over(Window.partitionBy("u")))
    return best.groupBy("u").agg(F.max("best").alias("core"), F.sum(F.when(F.col("core") >= F.col("best"), F.col("n"))).alias("support")).withColumnRenamed("u", "id")


def core_numbers(graph_vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, core``: the largest k such that the vertex is in a set where all have k neighbours or more.

    Chains and trees that hang loose have core 1 and are taken off first, whole
    chains at a time. The others start with their number of neighbours. Each knows
    how many neighbours support its number; one with too few comes down to what
    they support and tells its neighbours, until none has too few. So a round
    moves only the links of vertices that come down in it. Rounds are written to the
    shared folder, so that joins are planned by their real size.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    folder = run_dir(spark, "core-numbers")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    links = neighbours(edges).checkpoint()
    linked = _degrees(links).select(F.col("u").alias("id")).checkpoint()
    while (gone := _loose_ends(links)) is not None:
        links = _without(links, gone).checkpoint()
    # Partitioned by the end that later joins use, links stay where they are.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = links.repartition(partitions, "u").sortWithinPartitions("u").persist(StorageLevel.MEMORY_AND_DISK)
    first = _degrees(links).select(F.col("u").alias("id"), F.col("degree").alias("core"), F.lit(0).cast("long").alias("support"))
    cores = written(first, "degrees")
    n = 0
    while not (weak := cores.where("support < core")).isEmpty():
        found = _supported(links.join(weak.select(F.col("id").alias("u")), "u", "left_semi"), cores)
        found = written(found.select("id", F.col("core").alias("new_core"), F.col("support").alias("new_support")), f"found-{n}")
        now = cores.join(found, "id", "left").select(
            "id", F.coalesce("new_core", "core").alias("core"), F.coalesce("new_support", "support").alias("support")
        )
        fallen = weak.join(found, "id").where("new_core < core").select(F.col("id").alias("u"), F.col("core").alias("before"), "new_core")
        told = links.join(fallen, "u").select(F.col("v").alias("id"), "before", "new_core")
        lost = told.join(now, "id").where("new_core < core and core <= before").groupBy("id").agg(F.count(F.lit(1)).alias("n_lost"))
        cores = written(now.join(lost, "id", "left").select("id", "core", (F.col("support") - F.coalesce("n_lost", F.lit(0))).alias("support")), f"cores-{n}")
        n += 1
    links.unpersist()
    known = linked.join(cores, "id", "left").select("id", F.coalesce("core", F.lit(1)).alias("core"))
    return graph_vertices.select("id").join(known, "id", "left").select("id", F.coalesce("core", F.lit(0)).cast("int").alias("core"))


def hops_from(graph_vertices: DataFrame, edges: DataFrame, start: int, out_dir: str) -> DataFrame:
    """``id, hops``: the fewest steps from ``start``, null where no chain of edges leads.

    Each step joins only the vertices reached last with the edges. Their neighbours
    are new unless they were reached in that step or the one before. Steps are
    written to ``out_dir``, so none is computed twice.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = neighbours(edges).checkpoint()
    schema = "id bigint, hops int"

    def step(n: int) -> DataFrame:
        return spark.read.schema("id bigint").parquet(f"{out_dir}/hops={n}")

    graph_vertices.where(F.col("id") == start).select("id").write.parquet(f"{out_dir}/hops=0")
    n = 0
    while not step(n).isEmpty():
        reached = links.join(step(n).withColumnRenamed("id", "u"), "u", "left_semi").select(F.col("v").alias("id")).distinct()
        for earlier in range(max(n - 1, 0), n + 1):
            reached = reached.join(step(earlier), "id", "left_anti")
        n += 1
        reached.write.parquet(f"{out_dir}/hops={n}")
    found = spark.read.schema(schema).parquet(out_dir)
    return graph_vertices.select("id").join(found, "id", "left").select("id", "hops")
