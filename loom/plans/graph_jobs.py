"""Heavy-hitter triangle jobs over raw edge-list lines.

Every job reads the ``edge_lines`` table (``file, line_no, line``), turns each line
into at most one edge (leftmost "digits, blanks, digits" match; lines without one,
or with a number above 2^63-1, are skipped), keeps distinct undirected edges
without self-loops, and builds the requested stage of the triangle job.

The ``*_SQL`` constants state the same results in DuckDB SQL over a view named
``edge_lines``; the tests compare both engines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.operators import cores
from loom.operators import communities as M
from loom.operators import graph as G
from loom.operators import components as K
from loom.operators.pagerank import pagerank
from loom.session import checkpoint_root, cut_lineage, read_table, work_dir
from loom.sources.edges import edge_endpoints, parse_delimited_edges, parse_edge_lines, rejected_edge_lines
from loom.sources.sinks import write_csv, write_lines, write_triples

# Threshold used by the fixed-threshold triangle query when none is given.
DEFAULT_FIXED_THRESHOLD = 50


def edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_lines")


def undirected_edges(lines: DataFrame) -> DataFrame:
    """Distinct undirected edges ``(src < dst)`` from raw lines."""
    return G.canonical_edges(parse_edge_lines(lines))


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return undirected_edges(edge_lines(spark, data_dir))


# ---------------------------------------------------------------- triangle jobs


def heavy_hitter_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles of three heavy nodes (degree >= floor(sqrt(m))), as ``a < b < c``."""
    return G.HeavyGraph(graph_edges(spark, data_dir)).triangles()


def triangle_summary_of(graph: G.HeavyGraph, triangles: DataFrame | None = None) -> DataFrame:
    """One row: edges, threshold, heavy_nodes, heavy_edges, wedges, triangles.

    Heavy edges and wedges come from one aggregate of per-node heavy out-degrees;
    wedges are counted as ``sum k(k-1)/2`` without being listed.
    """
    spark = graph.edges.sparkSession
    triangles = graph.triangles() if triangles is None else triangles

    def count(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    per_node = graph.heavy_edges.groupBy("src").agg(F.count(F.lit(1)).alias("k"))
    arms = per_node.agg(
        F.struct(
            F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("heavy_edges"),
            F.coalesce(F.sum(F.col("k") * (F.col("k") - 1) / 2), F.lit(0)).cast("long").alias("wedges"),
        )
    ).scalar()
    return spark.range(1).select(
        G.edge_count(graph.edges).cast("long").alias("edges"),
        F.coalesce(graph.threshold.cast("long"), F.lit(0)).alias("threshold"),
        count(graph.heavy).cast("long").alias("heavy_nodes"),
        arms["heavy_edges"].alias("heavy_edges"),
        arms["wedges"].alias("wedges"),
        count(triangles).cast("long").alias("triangles"),
    )


def triangle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row report, written as text (one JSON line) and read back."""
    summary = triangle_summary_of(G.HeavyGraph(graph_edges(spark, data_dir)))
    path = os.path.join(work_dir(spark, "triangle_summary"), "report")
    write_lines(summary.select(F.to_json(F.struct(*summary.columns)).alias("line")), path)
    schema = "edges long, threshold long, heavy_nodes long, heavy_edges long, wedges long, triangles long"
    return spark.read.schema(schema).json(path)


TRACE_STAGES = ["edge", "degree", "heavy_node", "heavy_edge", "wedge_arm_ab", "wedge_arm_ac", "wedge", "closing_edge", "triangle"]


def triangle_trace_of(graph: G.HeavyGraph, triangles: DataFrame | None = None) -> DataFrame:
    """``(stage, a, b, c)`` rows of every stage, ordered by stage then a, b, c."""
    triangles = graph.triangles() if triangles is None else triangles
    null = F.lit(None).cast("long")

    def stage(name: str, df: DataFrame, a: str, b: str | None = None, c: str | None = None) -> DataFrame:
        return df.select(
            F.lit(name).alias("stage"),
            F.col(a).cast("long").alias("a"),
            (F.col(b).cast("long") if b else null).alias("b"),
            (F.col(c).cast("long") if c else null).alias("c"),
        )

    parts = [
        stage("edge", graph.edges, "src", "dst"),
        stage("degree", graph.degrees, "node", "degree"),
        stage("heavy_node", graph.heavy, "node"),
        stage("heavy_edge", graph.heavy_edges, "src", "dst"),
        stage("wedge_arm_ab", graph.heavy_edges, "src", "dst"),
        stage("wedge_arm_ac", graph.heavy_edges, "src", "dst"),
        stage("wedge", graph.wedges(), "a", "b", "c"),
        stage("closing_edge", graph.edges, "src", "dst"),
        stage("triangle", triangles, "a", "b", "c"),
    ]
    trace = parts[0]
    for part in parts[1:]:
        trace = trace.unionByName(part)
    return in_trace_order(trace)


def trace_lines(trace: DataFrame) -> DataFrame:
    """``stage a [b [c]]`` text lines of a trace, in its order."""
    return trace.select(
        F.concat_ws(" ", "stage", F.col("a").cast("string"), F.col("b").cast("string"), F.col("c").cast("string")).alias("line")
    )


def in_trace_order(trace: DataFrame) -> DataFrame:
    """Sorts trace rows by stage, then a, b, c."""
    order = F.array_position(F.array(*[F.lit(s) for s in TRACE_STAGES]), F.col("stage"))
    return trace.orderBy(order, "a", "b", "c")


def read_trace(spark: SparkSession, path: str) -> DataFrame:
    """A written trace in its order, which reading many text parts at once would lose."""
    parts = F.split(F.col("value"), " ")
    return in_trace_order(spark.read.text(path).select(
        F.get(parts, 0).alias("stage"), *[F.get(parts, i).cast("long").alias(n) for i, n in ((1, "a"), (2, "b"), (3, "c"))]
    ))


def triangle_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage listing, written as one ordered text report and read back."""
    trace = triangle_trace_of(G.HeavyGraph(graph_edges(spark, data_dir)))
    path = os.path.join(work_dir(spark, "triangle_trace"), "trace")
    write_lines(trace_lines(trace), path)
    return read_trace(spark, path)


def run_triangle_job(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """The whole triangle job with its outputs: triangle lines, summary report and quarantine.

    Writes ``triangles/`` (one ``a b c`` line per triangle), ``summary/`` (a
    ``key value`` text report) and ``quarantine/`` (lines that give no edge, with file and line number).
    """
    # Three outputs read the same edges: checkpoint them once (to the shared checkpoint
    # folder) so the lines are parsed and de-duplicated a single time.
    graph = G.HeavyGraph(cut_lineage(undirected_edges(lines)))
    # Heavy edges feed the wedges and the counts; at most about 2m of them.
    graph.heavy_edges = cut_lineage(graph.heavy_edges)
    paths = {name: os.path.join(out_dir, name) for name in ("triangles", "summary", "quarantine")}
    write_triples(graph.triangles(), paths["triangles"])
    triangles = read_triples(lines.sparkSession, paths["triangles"])
    summary = triangle_summary_of(graph, triangles)
    report = summary.select(
        F.explode(
            F.array(*[F.concat_ws(" ", F.lit(c), F.col(c).cast("string")) for c in summary.columns])
        ).alias("line")
    )
    write_lines(report, paths["summary"])
    keep = [c for c in ("file", "line_no", "line") if c in lines.columns]
    rejected_edge_lines(lines).select(*keep).write.mode("errorifexists").parquet(paths["quarantine"])
    return paths


def heavy_hitter_triangles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the full job into a fresh work folder and returns the triangles it wrote."""
    paths = run_triangle_job(edge_lines(spark, data_dir), work_dir(spark, "heavy_hitter_triangles"))
    return read_triples(spark, paths["triangles"])


def read_triples(spark: SparkSession, path: str) -> DataFrame:
    """Read ``a b c`` text lines back into long columns."""
    parts = F.split(F.col("value"), " ")
    return spark.read.text(path).select(*[F.get(parts, i).cast("long").alias(n) for i, n in enumerate("abc")])


# ------------------------------------------------------------ graph statistics


def edge_list_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean edge table and the quarantine, and returns the table as written."""
    paths = run_edge_cleaning(edge_lines(spark, data_dir), work_dir(spark, "edge_list_cleaning"))
    return spark.read.parquet(paths["edges"])


def run_edge_cleaning(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes the clean edge table and quarantines lines that give no edge."""
    paths = {"edges": os.path.join(out_dir, "edges"), "quarantine": os.path.join(out_dir, "quarantine")}
    undirected_edges(lines).write.parquet(paths["edges"])
    rejected_edge_lines(lines).select("file", "line_no", "line").write.parquet(paths["quarantine"])
    return paths


def delimited_edge_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two whitespace-delimited integer fields of every usable edge line."""
    return parse_delimited_edges(edge_lines(spark, data_dir), keep=("file", "line_no"))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree of every node of the distinct undirected graph."""
    return G.node_degrees(graph_edges(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connected part of every node, named by its smallest node, with its number of nodes."""
    parts = cut_lineage(K.connected_components(graph_edges(spark, data_dir)), "connected_components")
    sizes = parts.groupBy("component").agg(F.count(F.lit(1)).alias("nodes"))
    return parts.join(sizes, "component").select("node", "component", "nodes")


def graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community of every node, a group with many edges inside and few to others, named by its
    smallest node, with its number of nodes."""
    parts = cut_lineage(M.communities(graph_edges(spark, data_dir)), "graph_communities")
    sizes = parts.groupBy("community").agg(F.count(F.lit(1)).alias("nodes"))
    return parts.join(sizes, "community").select("node", "community", "nodes")


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node its triangles, and the share of its neighbour pairs that are joined."""
    edges = cut_lineage(graph_edges(spark, data_dir), "clustering_coefficients")
    counted = G.triangle_participation(G.node_degrees(edges), G.triangles(edges))
    pairs = F.col("degree") * (F.col("degree") - 1)
    return counted.withColumn("coefficient", F.when(pairs > 0, 2 * F.col("triangles") / pairs).otherwise(0.0))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each node sits in the densely knit core of the graph: the largest k for which it
    belongs to a part where every node has k neighbours."""
    return cores.core_numbers(graph_edges(spark, data_dir))


def node_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every node of the directed graph, with its numbers of links."""
    return pagerank(G.canonical_edges(parse_edge_lines(edge_lines(spark, data_dir)), directed=True))


def endpoint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node, how often it is the smaller and the larger endpoint of an edge."""
    return G.endpoint_counts(graph_edges(spark, data_dir))


def degree_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nodes by falling degree (ties by id) with the floored square-root heavy flag."""
    edges = graph_edges(spark, data_dir)
    return G.degree_ranking(G.node_degrees(edges), G.sqrt_threshold(edges))


def sigma_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean degree plus one sample deviation, floored, with its parts."""
    return G.sigma_stats(G.node_degrees(graph_edges(spark, data_dir)))


def quantile_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 90th percentile of degree (rank error 0.01)."""
    return G.quantile_stats(G.node_degrees(graph_edges(spark, data_dir)))


def heavy_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges with both endpoints heavy under the floored square-root rule."""
    return G.HeavyGraph(graph_edges(spark, data_dir)).heavy_edges


def heavy_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of heavy edges sharing their smallest node, flagged when closed."""
    graph = G.HeavyGraph(graph_edges(spark, data_dir))
    return G.mark_closed(graph.wedges(), graph.heavy_edges)


def two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths a-b-c of the symmetric heavy subgraph with a < c."""
    return G.two_hop_paths(G.HeavyGraph(graph_edges(spark, data_dir)).heavy_edges)


def heavy_triangles_sigma_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter triangles under the mean-plus-deviation threshold."""
    return G.HeavyGraph(graph_edges(spark, data_dir), rule="sigma").triangles()


def heavy_triangles_quantile_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter triangles under the approximate 90th-percentile threshold."""
    return G.HeavyGraph(graph_edges(spark, data_dir), rule="quantile").triangles()


def heavy_triangles_strict_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles where heavy means degree > floor(sqrt(m)); also written as ``a b c`` lines."""
    triangles = G.HeavyGraph(graph_edges(spark, data_dir), strict=True).triangles()
    path = os.path.join(work_dir(spark, "heavy_triangles_strict_rule"), "triangles")
    write_triples(triangles, path)
    return read_triples(spark, path)


def heavy_triangles_fixed_threshold(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_FIXED_THRESHOLD) -> DataFrame:
    """Heavy-hitter triangles for a given degree threshold."""
    return G.HeavyGraph(graph_edges(spark, data_dir), rule=int(threshold)).triangles()


def hub_triangle_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every heavy node with its degree and the number of heavy triangles it is in."""
    graph = G.HeavyGraph(graph_edges(spark, data_dir))
    return G.triangle_participation(graph.heavy, graph.triangles())


def directed_triangles_of(lines: DataFrame) -> DataFrame:
    """Directed variant: heavy by in+out degree >= sqrt(m), triangles once per middle node."""
    pairs = G.canonical_edges(parse_edge_lines(lines), directed=True)
    graph = G.HeavyGraph(pairs, rule="sqrt", floor=False)
    undirected = G.canonical_edges(
        graph.heavy_edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    )
    return G.centred_triangles(G.triangles(undirected))


def directed_heavy_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the rows as headerless CSV, replacing those of earlier runs, and returns them."""
    rows = directed_triangles_of(edge_lines(spark, data_dir))
    written = write_csv(rows, os.path.join(checkpoint_root(spark), "loom", "directed_heavy_triangles", "csv"))
    return spark.read.schema("a long, b long, c long").csv(written)


# ------------------------------------------------------------------ oracle SQL

_EDGES_SQL = r"""
WITH parsed AS (
  SELECT TRY_CAST(regexp_extract(line, '([0-9]+)[ \t]+([0-9]+)', 1) AS BIGINT) AS u,
         TRY_CAST(regexp_extract(line, '([0-9]+)[ \t]+([0-9]+)', 2) AS BIGINT) AS v
  FROM edge_lines),
edges AS (
  SELECT DISTINCT least(u, v) AS src, greatest(u, v) AS dst
  FROM parsed WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v),
deg AS (
  SELECT node, count(*) AS degree
  FROM (SELECT src AS node FROM edges UNION ALL SELECT dst AS node FROM edges) GROUP BY node),
thr AS (SELECT CAST(floor(sqrt(count(*))) AS BIGINT) AS t FROM edges)
"""

_HEAVY_SQL = """,
heavy AS (SELECT node, degree FROM deg WHERE degree {op} ({threshold})),
he AS (SELECT src, dst FROM edges
       WHERE src IN (SELECT node FROM heavy) AND dst IN (SELECT node FROM heavy)),
wedge AS (SELECT x.src AS a, x.dst AS b, y.dst AS c FROM he x JOIN he y ON x.src = y.src AND x.dst < y.dst),
tri AS (SELECT a, b, c FROM wedge WHERE EXISTS (SELECT 1 FROM he z WHERE z.src = wedge.b AND z.dst = wedge.c))
"""


def _heavy_sql(select: str, threshold: str = "SELECT t FROM thr", op: str = ">=") -> str:
    return _EDGES_SQL + _HEAVY_SQL.format(threshold=threshold, op=op) + select


HEAVY_TRIANGLES_SQL = _heavy_sql("SELECT a, b, c FROM tri")
HEAVY_TRIANGLES_STRICT_SQL = _heavy_sql("SELECT a, b, c FROM tri", op=">")
HEAVY_TRIANGLES_SIGMA_SQL = _heavy_sql(
    "SELECT a, b, c FROM tri",
    threshold="SELECT CAST(floor(avg(degree) + CASE WHEN count(*) = 1 THEN 0 ELSE stddev_samp(degree) END) AS BIGINT) FROM deg",
)
HEAVY_TRIANGLES_FIXED_SQL = _heavy_sql("SELECT a, b, c FROM tri", threshold=str(DEFAULT_FIXED_THRESHOLD))
TRIANGLE_SUMMARY_SQL = _heavy_sql(
    """SELECT (SELECT count(*) FROM edges) AS edges, (SELECT t FROM thr) AS threshold,
       (SELECT count(*) FROM heavy) AS heavy_nodes, (SELECT count(*) FROM he) AS heavy_edges,
       (SELECT count(*) FROM wedge) AS wedges, (SELECT count(*) FROM tri) AS triangles"""
)
TRIANGLE_TRACE_SQL = _heavy_sql(
    """SELECT stage, a, b, c FROM (
         SELECT 'edge' AS stage, src AS a, dst AS b, NULL::BIGINT AS c FROM edges
         UNION ALL SELECT 'degree', node, degree, NULL FROM deg
         UNION ALL SELECT 'heavy_node', node, NULL, NULL FROM heavy
         UNION ALL SELECT 'heavy_edge', src, dst, NULL FROM he
         UNION ALL SELECT 'wedge_arm_ab', src, dst, NULL FROM he
         UNION ALL SELECT 'wedge_arm_ac', src, dst, NULL FROM he
         UNION ALL SELECT 'wedge', a, b, c FROM wedge
         UNION ALL SELECT 'closing_edge', src, dst, NULL FROM edges
         UNION ALL SELECT 'triangle', a, b, c FROM tri)"""
)
HEAVY_EDGES_SQL = _heavy_sql("SELECT src, dst FROM he")
HEAVY_WEDGES_SQL = _heavy_sql(
    """SELECT a, b, c, EXISTS (SELECT 1 FROM he z WHERE z.src = wedge.b AND z.dst = wedge.c) AS closed FROM wedge"""
)
TWO_HOP_PATHS_SQL = _heavy_sql(
    """, sym AS (SELECT src AS x, dst AS y FROM he UNION SELECT dst, src FROM he)
       SELECT p.y AS a, p.x AS b, q.y AS c FROM sym p JOIN sym q ON p.x = q.x AND p.y < q.y"""
)
HUB_TRIANGLE_PARTICIPATION_SQL = _heavy_sql(
    """SELECT h.node, h.degree, count(m.node) AS triangles FROM heavy h
       LEFT JOIN (SELECT a AS node FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) m
       ON m.node = h.node GROUP BY h.node, h.degree"""
)
EDGE_LIST_CLEANING_SQL = _EDGES_SQL + "SELECT src, dst FROM edges"
NODE_DEGREES_SQL = _EDGES_SQL + "SELECT node, degree FROM deg"
CLUSTERING_COEFFICIENTS_SQL = _heavy_sql(
    """SELECT node, degree, triangles, CASE WHEN degree = 1 THEN 0.0 ELSE 2 * triangles / (degree * (degree - 1)) END AS coefficient
       FROM (SELECT h.node, h.degree, count(m.node) AS triangles FROM heavy h
             LEFT JOIN (SELECT a AS node FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) m
             ON m.node = h.node GROUP BY h.node, h.degree)""",
    threshold="0",
)
ENDPOINT_COUNTS_SQL = _EDGES_SQL + """SELECT node,
  (SELECT count(*) FROM edges e WHERE e.src = deg.node) AS src_count,
  (SELECT count(*) FROM edges e WHERE e.dst = deg.node) AS dst_count FROM deg"""
DEGREE_RANKING_SQL = _EDGES_SQL + """SELECT node, degree, degree >= (SELECT t FROM thr) AS heavy,
  row_number() OVER (ORDER BY degree DESC, node ASC) AS rank FROM deg"""
SIGMA_THRESHOLD_SQL = _EDGES_SQL + """SELECT count(*) AS nodes, avg(degree) AS mean_degree,
  CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(degree) END AS std_degree,
  CAST(floor(avg(degree) + CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(degree) END) AS BIGINT) AS threshold
  FROM deg"""
DELIMITED_EDGE_PARSE_SQL = r"""
WITH f AS (
  SELECT file, line_no,
         string_split_regex(regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g'), '[ \t\r]+') AS fields
  FROM edge_lines)
SELECT file, line_no,
       CASE WHEN regexp_full_match(fields[1], '-?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END AS u,
       CASE WHEN regexp_full_match(fields[2], '-?[0-9]+') THEN TRY_CAST(fields[2] AS BIGINT) END AS v
FROM f
WHERE len(fields) >= 2
  AND (CASE WHEN regexp_full_match(fields[1], '-?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END) IS NOT NULL
  AND (CASE WHEN regexp_full_match(fields[2], '-?[0-9]+') THEN TRY_CAST(fields[2] AS BIGINT) END) IS NOT NULL
"""
DIRECTED_HEAVY_TRIANGLES_SQL = r"""
WITH parsed AS (
  SELECT TRY_CAST(regexp_extract(line, '([0-9]+)[ \t]+([0-9]+)', 1) AS BIGINT) AS u,
         TRY_CAST(regexp_extract(line, '([0-9]+)[ \t]+([0-9]+)', 2) AS BIGINT) AS v
  FROM edge_lines),
pairs AS (SELECT DISTINCT u AS src, v AS dst FROM parsed WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v),
deg AS (SELECT node, count(*) AS degree
        FROM (SELECT src AS node FROM pairs UNION ALL SELECT dst FROM pairs) GROUP BY node),
heavy AS (SELECT node FROM deg WHERE degree >= sqrt((SELECT count(*) FROM pairs))),
hp AS (SELECT src, dst FROM pairs WHERE src IN (SELECT node FROM heavy) AND dst IN (SELECT node FROM heavy)),
sym AS (SELECT src AS x, dst AS y FROM hp UNION SELECT dst, src FROM hp)
SELECT p.y AS a, p.x AS b, q.y AS c
FROM sym p JOIN sym q ON p.x = q.x AND p.y < q.y
WHERE EXISTS (SELECT 1 FROM sym r WHERE r.x = p.y AND r.y = q.y)
"""


def edge_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file, line_no, line)`` of every edge-list line that gives no edge."""
    return rejected_edge_lines(edge_lines(spark, data_dir)).select("file", "line_no", "line")


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(degree, nodes)``: how many nodes have each degree, the shape that thresholds cut."""
    degrees = G.node_degrees(graph_edges(spark, data_dir))
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("nodes"))


EDGE_LINE_QUARANTINE_SQL = r"""
SELECT file, line_no, line FROM edge_lines
WHERE TRY_CAST(regexp_extract(line, '([0-9]+)[ \t]+([0-9]+)', 1) AS BIGINT) IS NULL
   OR TRY_CAST(regexp_extract(line, '([0-9]+)[ \t]+([0-9]+)', 2) AS BIGINT) IS NULL
"""
DEGREE_HISTOGRAM_SQL = _EDGES_SQL + "SELECT degree, count(*) AS nodes FROM deg GROUP BY degree"


def edge_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge-list file: lines, lines giving an edge, self-loops among them, lines
    giving no edge, and distinct undirected edges of the file - to find bad files
    before they are merged."""
    lines = edge_lines(spark, data_dir)
    u, v = edge_endpoints(F.col("line"))
    marked = lines.select("file", u.alias("u"), v.alias("v"))
    has_edge = F.col("u").isNotNull() & F.col("v").isNotNull()
    counts = marked.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(has_edge & (F.col("u") != F.col("v"))).alias("edge_lines"),
        F.count_if(has_edge & (F.col("u") == F.col("v"))).alias("self_loops"),
        F.count_if(~has_edge).alias("rejected"),
    )
    distinct = (
        marked.where(has_edge & (F.col("u") != F.col("v")))
        .select("file", F.least("u", "v").alias("src"), F.greatest("u", "v").alias("dst"))
        .distinct()
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("distinct_edges"))
    )
    return counts.join(distinct, "file", "left").select(
        "file", "lines", "edge_lines", "self_loops", "rejected",
        F.coalesce(F.col("distinct_edges"), F.lit(0)).alias("distinct_edges"),
    )


EDGE_FILE_REPORT_SQL = r"""
WITH p AS (
  SELECT file,
         TRY_CAST(regexp_extract(line, '([0-9]+)[ \t]+([0-9]+)', 1) AS BIGINT) AS u,
         TRY_CAST(regexp_extract(line, '([0-9]+)[ \t]+([0-9]+)', 2) AS BIGINT) AS v
  FROM edge_lines)
SELECT file, count(*) AS lines,
       count(*) FILTER (WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v) AS edge_lines,
       count(*) FILTER (WHERE u IS NOT NULL AND v IS NOT NULL AND u = v) AS self_loops,
       count(*) FILTER (WHERE u IS NULL OR v IS NULL) AS rejected,
       count(DISTINCT CASE WHEN u IS NOT NULL AND v IS NOT NULL AND u <> v THEN (least(u, v), greatest(u, v)) END) AS distinct_edges
FROM p GROUP BY file
"""
