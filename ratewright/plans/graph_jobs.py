"""Graph jobs over vertex and edge lines, and the follower-list count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators import graph, network
from ratewright.plans.sql_text import as_int, fields
from ratewright.session import run_dir
from ratewright.sources.graph_lines import load_edges, load_vertices
from ratewright.sources.id_lists import count_list_ids
from ratewright.sources.lines import read_table

DEFAULT_ATTRS = ("unknown", "Missing")
# The artist whom a tenth of all edges point at.
CELEBRITY = 42


def vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_vertices(read_table(spark, tables_dir, "vertex_lines"), on_error="drop")


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_edges(read_table(spark, tables_dir, "edge_lines"), on_error="drop")


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.build_graph_vertices(vertices(spark, tables_dir), edges(spark, tables_dir), DEFAULT_ATTRS)


# Valid vertices, valid edges and the completed vertex set.
GRAPH_SQL = f"""
v AS (
  SELECT {as_int('f[1]', 'BIGINT')} AS id, f[2] AS attr1, f[3] AS attr2
  FROM (SELECT {fields('line')} AS f FROM vertex_lines) WHERE len(f) >= 3 AND {as_int('f[1]', 'BIGINT')} IS NOT NULL
),
e AS (
  SELECT {as_int('f[1]', 'BIGINT')} AS src, {as_int('f[2]', 'BIGINT')} AS dst, f[3] AS attr
  FROM (SELECT {fields('line')} AS f FROM edge_lines)
  WHERE len(f) >= 3 AND {as_int('f[1]', 'BIGINT')} IS NOT NULL AND {as_int('f[2]', 'BIGINT')} IS NOT NULL
),
known AS (
  SELECT id, min({{'a': attr1, 'b': attr2}}) AS m FROM v GROUP BY id
),
gv AS (
  SELECT id, m.a AS attr1, m.b AS attr2, false AS is_default FROM known
  UNION ALL
  SELECT id, '{DEFAULT_ATTRS[0]}', '{DEFAULT_ATTRS[1]}', true
  FROM (SELECT src AS id FROM e UNION SELECT dst FROM e) WHERE id NOT IN (SELECT id FROM known)
)"""


def load_vertices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vertices(spark, tables_dir)


LOAD_VERTICES_SQL = f"WITH {GRAPH_SQL} SELECT * FROM v"


def load_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edges(spark, tables_dir)


LOAD_EDGES_SQL = f"WITH {GRAPH_SQL} SELECT * FROM e"


def build_graph_vertices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_vertices(spark, tables_dir)


BUILD_GRAPH_VERTICES_SQL = f"WITH {GRAPH_SQL} SELECT * FROM gv"


def graph_vertex_degrees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.vertex_degrees(graph_vertices(spark, tables_dir), edges(spark, tables_dir))


GRAPH_VERTEX_DEGREES_SQL = f"""
WITH {GRAPH_SQL}
SELECT gv.id,
       (SELECT count(*) FROM e WHERE e.dst = gv.id) AS in_degree,
       (SELECT count(*) FROM e WHERE e.src = gv.id) AS out_degree
FROM gv
"""


def graph_connected_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.connected_components(graph_vertices(spark, tables_dir), edges(spark, tables_dir))


def graph_pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every vertex by the vertices that point to it."""
    return graph.pagerank(graph_vertices(spark, tables_dir), edges(spark, tables_dir))


# Both directions of every pair of neighbours.
_NEIGHBOURS = f"""
{GRAPH_SQL},
n AS (SELECT src AS u, dst AS v FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst)"""


def graph_triangles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely each vertex's neighbours are linked among themselves."""
    return network.triangles(graph_vertices(spark, tables_dir), edges(spark, tables_dir))


GRAPH_TRIANGLES_SQL = f"""
WITH {_NEIGHBOURS},
near AS (SELECT u AS id, count(*) AS d FROM n GROUP BY u),
closed AS (SELECT a.u AS id, count(*) / 2 AS t FROM n a JOIN n b ON b.u = a.v JOIN n c ON c.u = b.v AND c.v = a.u GROUP BY a.u)
SELECT gv.id, coalesce(d, 0) AS n_neighbours, CAST(coalesce(t, 0) AS BIGINT) AS n_triangles,
       CASE WHEN d >= 2 THEN coalesce(t, 0) / (d * (d - 1) / 2) END AS clustering
FROM gv LEFT JOIN near ON near.id = gv.id LEFT JOIN closed ON closed.id = gv.id
"""


def graph_core_numbers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep in the network each vertex sits."""
    return network.core_numbers(graph_vertices(spark, tables_dir), edges(spark, tables_dir))


def graph_hops_job(spark: SparkSession, tables_dir: str, start: int = CELEBRITY) -> DataFrame:
    """Steps from one vertex to all others."""
    folder = f"{run_dir(spark, 'graph-hops')}/steps"
    return network.hops_from(graph_vertices(spark, tables_dir), edges(spark, tables_dir), start, folder)


GRAPH_HOPS_SQL = f"""
WITH RECURSIVE {_NEIGHBOURS.strip()},
reached(id, hops) AS (
  SELECT id, 0 FROM gv WHERE id = {CELEBRITY}
  UNION
  SELECT n.v, hops + 1 FROM reached JOIN n ON n.u = reached.id WHERE hops < 40
)
SELECT gv.id, CAST(min(hops) AS INTEGER) AS hops FROM gv LEFT JOIN reached ON reached.id = gv.id GROUP BY gv.id
"""


def graph_build_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.graph_counts(graph_vertices(spark, tables_dir), edges(spark, tables_dir))


GRAPH_BUILD_COUNT_SQL = f"""
WITH {GRAPH_SQL}
SELECT (SELECT count(*) FROM gv) AS n_vertices, (SELECT count(*) FROM e) AS n_edges
"""


def count_list_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_list_ids(read_table(spark, tables_dir, "id_list_lines"))


COUNT_LIST_IDS_SQL = f"""
SELECT CAST(coalesce(sum(len({fields('p[2]')})), 0) AS BIGINT) AS n_ids
FROM (SELECT {fields('line', ':')} AS p FROM id_list_lines) WHERE len(p) >= 2
"""
