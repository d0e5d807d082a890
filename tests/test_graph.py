"""Graph completion, degrees and connected components."""

import glob
import os

import numpy as np
import pytest

from ratewright.operators import graph, network
from ratewright.plans import graph_jobs
from ratewright.session import shared_dir


def _edges(spark, pairs):
    return spark.createDataFrame([(a, b, "r") for a, b in pairs], "src bigint, dst bigint, attr string")


def union_find_components(ids, pairs):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for i in ids:
        comp.setdefault(find(i), []).append(i)
    return {i: min(members) for members in comp.values() for i in members}


def test_completion_with_duplicates_and_defaults(spark):
    vertices = spark.createDataFrame(
        [(1, "b", "x"), (1, "a", "y"), (2, "", "z"), (9, "n", "m")], "id bigint, attr1 string, attr2 string"
    )
    edges = _edges(spark, [(1, 2), (1, 2), (2, 3), (3, 3)])
    gv = {r["id"]: (r["attr1"], r["attr2"], r["is_default"]) for r in graph.build_graph_vertices(vertices, edges).collect()}
    assert gv == {1: ("a", "y", False), 2: ("", "z", False), 3: ("unknown", "Missing", True), 9: ("n", "m", False)}
    counts = graph.graph_counts(graph.build_graph_vertices(vertices, edges), edges).first()
    assert (counts["n_vertices"], counts["n_edges"]) == (4, 4)
    deg = {r["id"]: (r["in_degree"], r["out_degree"]) for r in graph.vertex_degrees(graph.build_graph_vertices(vertices, edges), edges).collect()}
    assert deg == {1: (0, 2), 2: (2, 1), 3: (2, 1), 9: (0, 0)}


def test_components_match_union_find_on_random_graphs(spark):
    rng = np.random.default_rng(11)
    for n, m in ((60, 40), (200, 150), (30, 100)):
        pairs = [(int(a), int(b)) for a, b in rng.integers(0, n, size=(m, 2))]
        pairs += [(i, i + 1) for i in range(n + 10, n + 40)]  # a long chain
        ids = sorted({x for p in pairs for x in p} | {n + 100})
        gv = spark.createDataFrame([(i, "a", "b", False) for i in ids], "id bigint, attr1 string, attr2 string, is_default boolean")
        got = {r["id"]: r["component"] for r in graph.connected_components(gv, _edges(spark, pairs)).collect()}
        assert got == union_find_components(ids, pairs)


def test_components_of_the_tables(spark, data_root):
    for tables in ("sf0.001", "odd"):
        tables_dir = os.path.join(data_root, tables)
        ids = [r["id"] for r in graph_jobs.graph_vertices(spark, tables_dir).collect()]
        pairs = [(r["src"], r["dst"]) for r in graph_jobs.edges(spark, tables_dir).collect()]
        got = {r["id"]: r["component"] for r in graph_jobs.graph_connected_components_job(spark, tables_dir).collect()}
        assert got == union_find_components(ids, pairs)


def test_pagerank_solves_its_equations(spark):
    rng = np.random.default_rng(4)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 30, (90, 2)) if a != 29] + [(1, 2), (1, 2), (40, 40)]
    n = 42
    passing = np.zeros((n, n))
    for a, b in edges:
        passing[b, a] += 1 / sum(x == a for x, _ in edges)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passing, np.full(n, 0.15))
    vertices = spark.createDataFrame([(i,) for i in range(n)], "id bigint")
    got = {r["id"]: r["rank"] for r in graph.pagerank(vertices, spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    assert [got[i] for i in range(n)] == pytest.approx(exact.tolist(), rel=1e-3)
    assert got[41] == pytest.approx(0.15) and got[40] == pytest.approx(1, rel=1e-3)


def plain_cores(ids, pairs):
    """Core numbers by taking off the vertex with the fewest neighbours, again and again."""
    near = {i: set() for i in ids}
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    cores, k = {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[v]))
        cores[v] = k
        for w in near.pop(v):
            near[w].discard(v)
    return cores


def plain_hops(ids, pairs, start):
    near = {i: set() for i in ids}
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    hops, last = dict.fromkeys(ids), {start} & near.keys()
    step = 0
    while last:
        hops |= dict.fromkeys(last, step)
        last = {w for v in last for w in near[v] if hops[w] is None}
        step += 1
    return hops


def test_cores_hops_and_triangles_of_random_graphs(spark, scratch_dir):
    rng = np.random.default_rng(7)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 40, (130, 2))]
    pairs += [(100 + i, 101 + i) for i in range(25)] + [(5, 100)]  # a long chain from the graph
    pairs += [(200 + i, 200 + (i + 1) % 12) for i in range(12)]  # a ring
    pairs += [(300 + i, 300 + j) for i in range(6) for j in range(i)]  # six that are all neighbours
    pairs += [(400, 401 + i) for i in range(20)] + [(401, 430), (430, 431)]  # a star with a longer arm
    ids = sorted({x for p in pairs for x in p} | {999})
    vertices = spark.createDataFrame([(i,) for i in ids], "id bigint")
    edges = _edges(spark, pairs)
    cores = {r["id"]: r["core"] for r in network.core_numbers(vertices, edges).collect()}
    assert cores == plain_cores(ids, pairs)
    assert (cores[110], cores[205], cores[303], cores[999]) == (1, 2, 5, 0)

    for start in (5, 999, 12345):
        folder = os.path.join(scratch_dir, str(start))
        assert {r["id"]: r["hops"] for r in network.hops_from(vertices, edges, start, folder).collect()} == plain_hops(ids, pairs, start)

    near = {i: {b for a, b in pairs + [(b, a) for a, b in pairs] if a == i and b != i} for i in ids}
    for r in network.triangles(vertices, edges).collect():
        n, t = len(near[r["id"]]), sum(b in near[a] for a in near[r["id"]] for b in near[r["id"]]) // 2
        assert (r["n_neighbours"], r["n_triangles"]) == (n, t)
        assert r["clustering"] == (None if n < 2 else pytest.approx(t / (n * (n - 1) / 2)))


def test_network_without_edges(spark, scratch_dir):
    vertices, edges = spark.createDataFrame([(1,), (2,)], "id bigint"), _edges(spark, [(1, 1)])
    assert {tuple(r) for r in network.core_numbers(vertices, edges).collect()} == {(1, 0), (2, 0)}
    assert {tuple(r) for r in network.triangles(vertices, edges).collect()} == {(1, 0, 0, None), (2, 0, 0, None)}
    assert {tuple(r) for r in network.hops_from(vertices, edges, 1, f"{scratch_dir}/hops").collect()} == {(1, 0), (2, None)}


def test_a_round_of_core_numbers_works_only_on_vertices_that_come_down(spark):
    # A ladder of twelve rungs comes down from both ends, four vertices a round.
    sides = [(i, i + 1) for i in range(11)] + [(100 + i, 101 + i) for i in range(11)]
    edges = spark.createDataFrame(sides + [(i, 100 + i) for i in range(12)], "src bigint, dst bigint")
    vertices = edges.selectExpr("src id").union(edges.selectExpr("dst id")).distinct()
    runs = f"{shared_dir(spark).removeprefix('file:')}/ratewright/core-numbers/*"
    earlier = set(glob.glob(runs))
    assert {r["core"] for r in network.core_numbers(vertices, edges).collect()} == {2}
    (run,) = set(glob.glob(runs)) - earlier
    assert [spark.read.parquet(f"{run}/found-{n}").count() for n in range(3)] == [24, 4, 4]
