"""Reference SQL (DuckDB dialect) stating what the jobs return, over views
named after the input tables (`articles`, `citations`, `graph_lines`, ...).

Tests run each job and its SQL on the same data and compare the results;
ranks are compared with a relative tolerance, because the order in which
contributions are summed differs between engines. The ranking recurrences
are written as recursive common table expressions, one step per recursion.
"""

from __future__ import annotations

WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
WS_CLASS = r"[ \t\n\x0B\f\r]"
INT = "'[+-]?[0-9]+'"

# Graph-file lines parsed into kind, tokens and typed fields.
PARSED_LINES = f"""
parsed AS (
  SELECT dataset, line_no, value, kind, tok,
         CASE WHEN regexp_full_match(coalesce(tok[2], ''), {INT}) THEN TRY_CAST(tok[2] AS BIGINT) END AS t1,
         CASE WHEN regexp_full_match(coalesce(tok[3], ''), {INT}) THEN TRY_CAST(tok[3] AS BIGINT) END AS t2
  FROM (
    SELECT dataset, line_no, value,
           CASE WHEN left(value, 1) = 'e' THEN 'edge' WHEN left(value, 1) = 'n' THEN 'vertex' END AS kind,
           string_split_regex(rtrim(value, {WS}), '{WS_CLASS}') AS tok
    FROM graph_lines
  )
),
file_edges AS (
  SELECT dataset, line_no, t1 AS src, t2 AS dst FROM parsed
  WHERE kind = 'edge' AND t1 IS NOT NULL AND t2 IS NOT NULL
),
file_vertices AS (
  SELECT dataset, line_no, t1 AS id, array_to_string(tok[3:], ' ') AS label FROM parsed
  WHERE kind = 'vertex' AND t1 IS NOT NULL
)"""

CORPUS_GRAPH = """
g_e AS (SELECT 0 AS k, src, dst FROM citations),
g_n AS (SELECT 0 AS k, count(*)::DOUBLE AS n FROM articles),
g_v AS (SELECT 0 AS k, article_id AS id FROM articles UNION SELECT 0, src FROM citations UNION SELECT 0, dst FROM citations),
g_label AS (SELECT 0 AS k, article_id AS id, max(title) AS label FROM articles GROUP BY article_id)"""


def file_graph(where: str = "TRUE") -> str:
    """Graph CTEs over parsed graph files, keyed by file name."""
    return f"""
{PARSED_LINES},
g_e AS (SELECT dataset AS k, src, dst FROM file_edges WHERE {where}),
g_n AS (SELECT dataset AS k, count(*)::DOUBLE AS n FROM file_vertices WHERE {where} GROUP BY dataset),
g_v AS (SELECT dataset AS k, id FROM file_vertices WHERE {where}
        UNION SELECT k, src FROM g_e UNION SELECT k, dst FROM g_e),
g_label AS (SELECT dataset AS k, id, max(label) AS label FROM file_vertices WHERE {where} GROUP BY dataset, id)"""


def ranks_cte(mode: str, name: str = "ranks", steps: int = 10, d: str = "0.85e0") -> str:
    """CTEs `w_<name>` and `<name>(k, id, rank)`: ten synchronous steps of one
    mode over the keyed graph CTEs g_e, g_n and g_v."""
    tele = "(1.0e0 - " + d + ")" if mode == "normalized" else f"((1.0e0 - {d}) / g_n.n)"
    dense_dst = "AND e.dst >= 0 AND e.dst < g_n.n" if mode == "dense" else ""
    if mode in ("standard", "normalized"):
        start = "SELECT g_v.k, g_v.id, " + ("1.0e0" if mode == "normalized" else tele) + " FROM g_v JOIN g_n USING (k)"
    elif mode == "dense":
        start = f"SELECT g_n.k, r.range AS id, {tele} FROM g_n, range(0, (SELECT max(n) FROM g_n)::BIGINT) r WHERE r.range < g_n.n"
    elif mode == "sparse":
        start = "SELECT DISTINCT g_e.k, g_e.src, 1.0e0 / g_n.n FROM g_e JOIN g_n USING (k)"
    else:
        start = f"""SELECT x.k, x.id, count(*) / any_value(g_n.n) FROM (
            SELECT g_n.k, r.range AS id FROM g_n, range(0, (SELECT max(n) FROM g_n)::BIGINT) r WHERE r.range < g_n.n
            UNION ALL SELECT DISTINCT k, src FROM g_e) x JOIN g_n USING (k) GROUP BY x.k, x.id"""
    if mode in ("standard", "normalized", "dense"):
        extra = f"UNION ALL SELECT {name}.step, {name}.k, {name}.id, 0.0e0 FROM {name} WHERE {name}.step < {steps}"
    elif mode == "self_retaining":
        extra = f"""UNION ALL SELECT {name}.step, {name}.k, {name}.id, {name}.rank FROM {name} JOIN g_n USING (k)
                   WHERE {name}.step < {steps} AND {name}.id >= 0 AND {name}.id < g_n.n"""
    else:
        extra = ""
    body = f"""
w_{name} AS (
  SELECT e.k, e.src, e.dst, 1.0e0 / o.out AS weight
  FROM g_e e JOIN (SELECT k, src, count(*) AS out FROM g_e GROUP BY k, src) o USING (k, src) JOIN g_n USING (k)
  WHERE TRUE {dense_dst}
),
{name}_steps(step, k, id, rank) AS (
  SELECT 0, * FROM ({start})
  UNION ALL
  SELECT any_value(x.step) + 1, x.k, x.id, any_value({tele}) + {d} * sum(x.c)
  FROM (
    SELECT {name}.step, {name}.k, w.dst AS id, {name}.rank * w.weight AS c
    FROM {name} JOIN w_{name} w ON w.k = {name}.k AND w.src = {name}.id WHERE {name}.step < {steps}
    {extra}
  ) x JOIN g_n USING (k)
  GROUP BY x.k, x.id
)"""
    # A recursive CTE refers to itself by its own name inside the body.
    body = body.replace(f"FROM {name} JOIN", f"FROM {name}_steps {name} JOIN").replace(
        f"FROM {name} WHERE", f"FROM {name}_steps {name} WHERE"
    )
    if mode == "normalized":
        final = f"""{name} AS (
  SELECT s.k, s.id, s.rank * t.c / t.total AS rank FROM {name}_steps s
  JOIN (SELECT k, count(*) AS c, sum(rank) AS total FROM {name}_steps WHERE step = {steps} GROUP BY k) t USING (k)
  WHERE s.step = {steps}
)"""
    else:
        final = f"{name} AS (SELECT k, id, rank FROM {name}_steps WHERE step = {steps})"
    return body + ",\n" + final


MODES = ("standard", "dense", "normalized", "sparse", "self_retaining")


def corpus_ranks(*modes: str) -> str:
    return "WITH RECURSIVE " + CORPUS_GRAPH + "," + ",".join(ranks_cte(m, f"r_{m}") for m in modes)


def _mode_union(modes) -> str:
    return " UNION ALL ".join(f"SELECT '{m}' AS mode, k, id, rank FROM r_{m}" for m in modes)


def _top(source: str, k: int, partition: str = "") -> str:
    over = f"PARTITION BY {partition} " if partition else ""
    return f"""SELECT * FROM (
  SELECT *, row_number() OVER ({over}ORDER BY rank DESC, id) AS position FROM ({source})
) WHERE position <= {k}"""


PAGERANK_STANDARD_SQL = corpus_ranks("standard") + " SELECT id, rank FROM r_standard"
PAGERANK_DENSE_SQL = corpus_ranks("dense") + " SELECT id, rank FROM r_dense"
PAGERANK_NORMALIZED_SQL = corpus_ranks("normalized") + " SELECT id, rank FROM r_normalized"
PAGERANK_SPARSE_SQL = corpus_ranks("sparse") + " SELECT id, rank FROM r_sparse"
PAGERANK_SELF_RETAINING_SQL = corpus_ranks("self_retaining") + " SELECT id, rank FROM r_self_retaining"

ALL_MODE_RANKS = corpus_ranks(*MODES) + ", all_modes AS (" + _mode_union(MODES) + ")"

RANK_SUITE_SQL = ALL_MODE_RANKS + " SELECT mode, position::INT AS position, id, rank FROM (" + _top(
    "SELECT mode, id, rank FROM all_modes", 3, "mode"
) + ")"

SORT_RANKS_SQL = corpus_ranks("standard") + """
SELECT row_number() OVER (ORDER BY rank DESC, id)::BIGINT AS position, id, rank FROM r_standard"""

TOP_K_SQL = corpus_ranks("standard") + " SELECT position::INT AS position, id, rank FROM (" + _top(
    "SELECT id, rank FROM r_standard", 3
) + ")"

TOP_K_LABELED_SQL = corpus_ranks("standard") + """
SELECT t.position::INT AS position, t.id, l.label, t.rank
FROM (""" + _top("SELECT id, rank FROM r_standard", 3) + """) t LEFT JOIN g_label l USING (id)"""

RANK_CORPUS_SQL = corpus_ranks("standard") + """
SELECT r.id, l.label, r.rank FROM r_standard r LEFT JOIN g_label l USING (id)"""

RANK_MASS_SUMMARY_SQL = ALL_MODE_RANKS + """
SELECT m.mode, coalesce(count(a.id), 0)::BIGINT AS rows, coalesce(sum(a.rank), 0.0e0) AS total,
       min(a.rank) AS min_rank, max(a.rank) AS max_rank
FROM (VALUES ('standard'), ('dense'), ('normalized'), ('sparse'), ('self_retaining')) m(mode)
LEFT JOIN all_modes a USING (mode) GROUP BY m.mode"""

COMPARE_MODES_SQL = ALL_MODE_RANKS + """
SELECT id,
  max(rank) FILTER (WHERE mode = 'standard') AS standard,
  max(rank) FILTER (WHERE mode = 'dense') AS dense,
  max(rank) FILTER (WHERE mode = 'normalized') AS normalized,
  max(rank) FILTER (WHERE mode = 'sparse') AS sparse,
  max(rank) FILTER (WHERE mode = 'self_retaining') AS self_retaining
FROM all_modes GROUP BY id"""

TOP_K_OVERLAP_SQL = ALL_MODE_RANKS + """,
tops AS (""" + _top("SELECT mode, id, rank FROM all_modes", 100, "mode") + """),
mode_order(mode, o) AS (VALUES ('standard', 1), ('dense', 2), ('normalized', 3), ('sparse', 4), ('self_retaining', 5)),
pairs AS (SELECT a.mode AS mode_a, b.mode AS mode_b FROM mode_order a JOIN mode_order b ON a.o < b.o),
sizes AS (SELECT mode, count(*) AS size FROM tops GROUP BY mode),
common AS (SELECT a.mode AS mode_a, b.mode AS mode_b, count(*) AS common FROM tops a JOIN tops b USING (id) GROUP BY ALL)
SELECT p.mode_a, p.mode_b, coalesce(c.common, 0)::BIGINT AS common,
  CASE WHEN coalesce(sa.size, 0) + coalesce(sb.size, 0) - coalesce(c.common, 0) = 0 THEN 0.0e0
       ELSE coalesce(c.common, 0) / (coalesce(sa.size, 0) + coalesce(sb.size, 0) - coalesce(c.common, 0)) END AS jaccard
FROM pairs p LEFT JOIN common c USING (mode_a, mode_b)
LEFT JOIN sizes sa ON sa.mode = p.mode_a LEFT JOIN sizes sb ON sb.mode = p.mode_b"""

RANK_CORRELATION_SQL = ALL_MODE_RANKS + """,
pairs AS (
  SELECT o.mode, o.id, s.rank AS ref, o.rank FROM all_modes o JOIN r_standard s USING (id) WHERE o.mode <> 'standard'
),
positioned AS (
  SELECT mode, rank() OVER (PARTITION BY mode ORDER BY ref) + (count(*) OVER (PARTITION BY mode, ref) - 1) / 2.0e0 AS p_ref,
         rank() OVER (PARTITION BY mode ORDER BY rank) + (count(*) OVER (PARTITION BY mode, rank) - 1) / 2.0e0 AS p_mode
  FROM pairs
),
stats AS (SELECT mode, count(*) AS ids, corr(p_ref, p_mode) AS rho, stddev_pop(p_ref) AS s1, stddev_pop(p_mode) AS s2
          FROM positioned GROUP BY mode)
SELECT m.mode, coalesce(s.ids, 0)::BIGINT AS ids,
       CASE WHEN s.ids >= 2 AND s.s1 > 0 AND s.s2 > 0 THEN s.rho END AS rho
FROM (VALUES ('dense'), ('normalized'), ('sparse'), ('self_retaining')) m(mode) LEFT JOIN stats s USING (mode)"""

RANK_HISTOGRAM_SQL = corpus_ranks("standard") + """
SELECT floor(log10(rank / ((1.0e0 - 0.85e0) / (SELECT n FROM g_n))) + 1e-12)::INT AS bucket,
       count(*)::BIGINT AS vertices, sum(rank) AS rank_sum
FROM r_standard GROUP BY ALL"""

WRITE_RANK_TABLE_SQL = ALL_MODE_RANKS + " SELECT mode, id, rank FROM all_modes"

# ------------------------------------------------------------------ graph files

FILE_MODES_XL = file_graph("dataset = 'graph_xl.txt'")


def _file_top(modes, k: int = 3) -> str:
    return (
        "WITH RECURSIVE "
        + FILE_MODES_XL
        + ","
        + ",".join(ranks_cte(m, f"r_{m}") for m in modes)
        + ", all_modes AS ("
        + _mode_union(modes)
        + """)
SELECT t.mode, t.position::INT AS position, t.id, l.label, t.rank
FROM ("""
        + _top("SELECT mode, id, rank FROM all_modes", k, "mode")
        + ") t LEFT JOIN g_label l ON l.id = t.id"
    )


RANK_GRAPH_FILE_SQL = _file_top(MODES)
RANK_BY_ALGORITHM_GROUP_SQL = _file_top(("sparse",))

RANK_ALL_DATASETS_SQL = (
    "WITH RECURSIVE "
    + file_graph()
    + ","
    + ranks_cte("standard", "r_standard")
    + """
SELECT t.k AS dataset, t.position::INT AS position, t.id, l.label, t.rank
FROM ("""
    + _top("SELECT k, id, rank FROM r_standard", 3, "k")
    + ") t LEFT JOIN g_label l ON l.k = t.k AND l.id = t.id"
)

READ_EDGES_SQL = "WITH " + PARSED_LINES + " SELECT dataset, line_no, src, dst FROM file_edges"
READ_VERTICES_SQL = "WITH " + PARSED_LINES + " SELECT dataset, line_no, id, label FROM file_vertices"
BAD_GRAPH_LINES_SQL = "WITH " + PARSED_LINES + """
SELECT dataset, line_no, value, kind FROM parsed
WHERE (kind = 'edge' AND (t1 IS NULL OR t2 IS NULL)) OR (kind = 'vertex' AND t1 IS NULL)"""

LOAD_GRAPH_TABLES_SQL = "WITH " + PARSED_LINES + """
SELECT dataset,
  count(*) FILTER (WHERE kind = 'vertex' AND t1 IS NOT NULL)::BIGINT AS vertex_rows,
  count(*) FILTER (WHERE kind = 'edge' AND t1 IS NOT NULL AND t2 IS NOT NULL)::BIGINT AS edge_rows,
  count(*) FILTER (WHERE kind IS NULL)::BIGINT AS ignored_lines,
  count(*) FILTER (WHERE (kind = 'edge' AND (t1 IS NULL OR t2 IS NULL)) OR (kind = 'vertex' AND t1 IS NULL))::BIGINT AS bad_lines
FROM parsed GROUP BY dataset"""

GRAPH_FILE_PROFILE_SQL = "WITH " + PARSED_LINES + """,
declared AS (SELECT DISTINCT dataset, id FROM file_vertices),
ends AS (SELECT dataset, src AS id FROM file_edges UNION SELECT dataset, dst FROM file_edges),
v AS (SELECT * FROM declared UNION SELECT * FROM ends),
citing AS (SELECT DISTINCT dataset, src AS id FROM file_edges),
cited AS (SELECT DISTINCT dataset, dst AS id FROM file_edges),
datasets AS (SELECT DISTINCT dataset FROM graph_lines)
SELECT d.dataset,
  (SELECT count(*) FROM file_vertices x WHERE x.dataset = d.dataset)::BIGINT AS n,
  (SELECT count(*) FROM declared x WHERE x.dataset = d.dataset)::BIGINT AS distinct_ids,
  (SELECT count(*) FROM file_edges x WHERE x.dataset = d.dataset)::BIGINT AS edges,
  (SELECT count(*) FROM file_edges x WHERE x.dataset = d.dataset AND src = dst)::BIGINT AS self_loops,
  (SELECT count(*) - count(DISTINCT (src, dst)) FROM file_edges x WHERE x.dataset = d.dataset)::BIGINT AS repeated_edges,
  (SELECT count(*) FROM ends x WHERE x.dataset = d.dataset AND (x.dataset, x.id) NOT IN (SELECT dataset, id FROM declared))::BIGINT AS undeclared,
  (SELECT count(*) FROM v x WHERE x.dataset = d.dataset AND (x.dataset, x.id) NOT IN (SELECT dataset, id FROM citing))::BIGINT AS dangling,
  (SELECT count(*) FROM declared x WHERE x.dataset = d.dataset AND (x.dataset, x.id) NOT IN (SELECT dataset, id FROM cited))::BIGINT AS uncited
FROM datasets d"""

# ------------------------------------------------------------------ corpus tables

BUILD_GRAPH_SQL = """
SELECT id, max(label) AS label FROM (
  SELECT article_id AS id, title AS label FROM articles
  UNION ALL SELECT src, NULL FROM citations UNION ALL SELECT dst, NULL FROM citations
) GROUP BY id"""

GRAPH_COUNTS_SQL = """
SELECT (SELECT count(*) FROM articles)::BIGINT AS vertex_rows, (SELECT count(*) FROM citations)::BIGINT AS edge_rows"""

VERTEX_SET = "(SELECT article_id AS id FROM articles UNION SELECT src FROM citations UNION SELECT dst FROM citations)"

OUT_DEGREES_SQL = f"""
SELECT v.id, coalesce(o.out_degree, 0)::BIGINT AS out_degree
FROM {VERTEX_SET} v LEFT JOIN (SELECT src AS id, count(*) AS out_degree FROM citations GROUP BY src) o USING (id)"""

ADJACENCY_LISTS_SQL = "SELECT src, list(dst ORDER BY dst) AS successors FROM citations GROUP BY src"

EDGE_WEIGHTS_SQL = """
SELECT c.src, c.dst, 1.0e0 / o.out AS weight
FROM citations c JOIN (SELECT src, count(*) AS out FROM citations GROUP BY src) o USING (src)"""

WITH_SELF_LINKS_SQL = EDGE_WEIGHTS_SQL + """
UNION ALL SELECT range AS src, range AS dst, 1.0e0 AS weight FROM range(0, (SELECT count(*) FROM articles))"""

PROPAGATE_SQL = """
SELECT c.dst AS id, sum((1.0e0 / (SELECT count(*) FROM articles)) / o.out) AS incoming
FROM citations c JOIN (SELECT src, count(*) AS out FROM citations GROUP BY src) o USING (src)
WHERE c.src IN (SELECT article_id FROM articles)
GROUP BY c.dst"""

CITATION_COUNTS_SQL = f"""
SELECT v.id, coalesce(c.in_degree, 0)::BIGINT AS in_degree, coalesce(c.distinct_citers, 0)::BIGINT AS distinct_citers
FROM {VERTEX_SET} v LEFT JOIN (
  SELECT dst AS id, count(*) AS in_degree, count(DISTINCT src) AS distinct_citers FROM citations GROUP BY dst
) c USING (id)"""

MOST_CITED_ARTICLES_SQL = """
SELECT t.position::INT AS position, t.id, l.label, t.in_degree::BIGINT AS in_degree FROM (
  SELECT id, in_degree, row_number() OVER (ORDER BY in_degree DESC, id) AS position
  FROM (SELECT dst AS id, count(*) AS in_degree FROM citations GROUP BY dst)
) t LEFT JOIN (SELECT article_id AS id, max(title) AS label FROM articles GROUP BY article_id) l USING (id)
WHERE t.position <= 10"""

DANGLING_ARTICLES_SQL = f"""
SELECT v.id, v.id IN (SELECT article_id FROM articles) AS has_record
FROM {VERTEX_SET} v WHERE v.id NOT IN (SELECT src FROM citations)"""

UNCITED_ARTICLES_SQL = """
SELECT a.id, coalesce(o.out_degree, 0)::BIGINT AS out_degree, coalesce(o.out_degree, 0) = 0 AS isolated
FROM (SELECT DISTINCT article_id AS id FROM articles) a
LEFT JOIN (SELECT src AS id, count(*) AS out_degree FROM citations GROUP BY src) o USING (id)
WHERE a.id NOT IN (SELECT dst FROM citations)"""

UNDECLARED_ENDPOINTS_SQL = """
SELECT id, sum(as_dst)::BIGINT AS as_dst, sum(as_src)::BIGINT AS as_src,
       any_value(id >= 0 AND id < (SELECT count(*) FROM articles)) AS in_dense_range
FROM (SELECT dst AS id, 1 AS as_dst, 0 AS as_src FROM citations UNION ALL SELECT src, 0, 1 FROM citations)
WHERE id NOT IN (SELECT article_id FROM articles) GROUP BY id"""

DUPLICATE_ARTICLE_IDS_SQL = """
SELECT article_id, count(*)::BIGINT AS records, count(DISTINCT title)::BIGINT AS distinct_titles, max(title) AS chosen_title
FROM articles GROUP BY article_id HAVING count(*) >= 2"""

PARALLEL_CITATIONS_SQL = """
SELECT src, dst, count(*)::BIGINT AS rows,
       (count(*) - count(DISTINCT (src, dst, harvested_at)))::BIGINT AS exact_repeats
FROM citations GROUP BY src, dst HAVING count(*) >= 2"""

SELF_CITATIONS_SQL = """
SELECT src AS id, count(*) FILTER (WHERE src = dst)::BIGINT AS rows, count(*)::BIGINT AS out_degree
FROM citations GROUP BY src HAVING count(*) FILTER (WHERE src = dst) > 0"""

DENSE_ID_CHECK_SQL = """
WITH n AS (SELECT count(*) AS n FROM articles),
ids AS (SELECT DISTINCT article_id AS id FROM articles)
SELECT n.n::BIGINT AS n, (SELECT count(*) FROM ids)::BIGINT AS distinct_ids,
  (SELECT min(id) FROM ids) AS min_id, (SELECT max(id) FROM ids) AS max_id,
  (n.n - (SELECT count(*) FROM ids WHERE id >= 0 AND id < n.n))::BIGINT AS missing_in_range,
  (SELECT count(*) FROM ids WHERE id < 0 OR id >= n.n)::BIGINT AS out_of_range,
  (SELECT count(*) FROM citations WHERE (src < 0 OR src >= n.n) AND dst >= 0 AND dst < n.n)::BIGINT AS edges_into_range_from_outside,
  (n.n - (SELECT count(*) FROM ids WHERE id >= 0 AND id < n.n)) = 0 AND (SELECT count(*) FROM ids WHERE id < 0 OR id >= n.n) = 0 AS holds
FROM n"""

REINDEX_DENSE_IDS_SQL = f"SELECT id, (row_number() OVER (ORDER BY id) - 1)::BIGINT AS dense_id FROM {VERTEX_SET}"

WRITE_GRAPH_TEXT_SQL = f"""
SELECT CASE WHEN t IS NULL OR t = '' THEN 'n ' || article_id ELSE 'n ' || article_id || ' ' || t END AS value
FROM (SELECT article_id, trim(regexp_replace(title, '{WS_CLASS}+', ' ', 'g')) AS t FROM articles)
UNION ALL SELECT 'e ' || src || ' ' || dst FROM citations"""

DEGREE_DISTRIBUTION_SQL = f"""
WITH v AS {VERTEX_SET},
ins AS (SELECT v.id, coalesce(c.n, 0) AS degree FROM v LEFT JOIN (SELECT dst AS id, count(*) AS n FROM citations GROUP BY dst) c USING (id)),
outs AS (SELECT v.id, coalesce(c.n, 0) AS degree FROM v LEFT JOIN (SELECT src AS id, count(*) AS n FROM citations GROUP BY src) c USING (id))
SELECT 'in' AS direction, degree::BIGINT AS degree, count(*)::BIGINT AS vertices FROM ins GROUP BY degree
UNION ALL SELECT 'out', degree::BIGINT, count(*)::BIGINT FROM outs GROUP BY degree"""

HUB_SOURCES_SQL = """
SELECT t.position::INT AS position, t.id, l.label, t.out_degree::BIGINT AS out_degree, t.distinct_targets::BIGINT AS distinct_targets
FROM (
  SELECT id, out_degree, distinct_targets, row_number() OVER (ORDER BY out_degree DESC, id) AS position
  FROM (SELECT src AS id, count(*) AS out_degree, count(DISTINCT dst) AS distinct_targets FROM citations GROUP BY src)
) t LEFT JOIN (SELECT article_id AS id, max(title) AS label FROM articles GROUP BY article_id) l USING (id)
WHERE t.position <= 10"""

DEDUPE_ARTICLES_SQL = "SELECT article_id, max(title) AS title, count(*)::BIGINT AS records FROM articles GROUP BY article_id"

CITATION_DEDUP_SQL = """
SELECT src, dst, count(*)::BIGINT AS multiplicity, min(harvested_at) AS first_harvested FROM citations GROUP BY src, dst"""

APPLY_ARTICLE_UPDATES_SQL = """
WITH base AS (SELECT article_id, max(title) AS title FROM articles GROUP BY article_id),
winners AS (
  SELECT article_id, w.d AS is_delete, w.title AS title FROM (
    SELECT article_id,
           max(struct_pack(t := changed_at, d := change = 'delete', nn := title IS NOT NULL, title := title)) AS w
    FROM article_updates GROUP BY article_id
  )
)
SELECT b.article_id, b.title FROM base b WHERE b.article_id NOT IN (SELECT article_id FROM winners)
UNION ALL SELECT article_id, title FROM winners WHERE NOT is_delete"""

STREAMING_CITATION_COUNTS_SQL = """
SELECT dst, count(*)::BIGINT AS citations, max(harvested_at) AS last_harvested FROM citations GROUP BY dst"""

STREAMING_DAILY_CITATIONS_SQL = """
SELECT CAST(timezone('UTC', harvested_at) AS DATE) AS day, dst, count(*)::BIGINT AS rows
FROM citations WHERE harvested_at IS NOT NULL GROUP BY ALL"""

# ------------------------------------------------------------------ run records

RUN_FIELDS = f"""
runs_parsed AS (
  SELECT file, line_no, value, f, len(f) AS nf,
         CASE WHEN regexp_full_match(coalesce(f[2], ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(f[2] AS DOUBLE) END AS secs
  FROM (SELECT file, line_no, value,
               string_split(replace(replace(rtrim(value, {WS}), '(', ''), ')', ''), ',') AS f
        FROM run_log_lines)
),
records AS (
  SELECT file, line_no::INT AS line_no, f[1] AS algorithm, secs AS seconds, f[3] AS dataset,
         CASE WHEN nf = 4 THEN f[4] END AS workers
  FROM runs_parsed WHERE nf IN (3, 4) AND secs IS NOT NULL
),
merged AS (
  SELECT CASE split_part(file, '/', 2) WHEN 'weak' THEN 1 WHEN 'strong' THEN 2 WHEN 'vertical' THEN 3 WHEN 'local' THEN 4 END::INT AS batch, *
  FROM records WHERE split_part(file, '/', 2) IN ('weak', 'strong', 'vertical', 'local')
)"""

READ_RUNS_SQL = "WITH " + RUN_FIELDS + " SELECT * FROM records"
STREAMING_RUN_LOG_INGEST_SQL = READ_RUNS_SQL
BAD_RUN_LINES_SQL = "WITH " + RUN_FIELDS + """
SELECT file, line_no::INT AS line_no, value FROM runs_parsed WHERE NOT (nf IN (3, 4) AND secs IS NOT NULL)"""
MERGE_RUNS_SQL = "WITH " + RUN_FIELDS + " SELECT * FROM merged"


def _pivot(labels, where: str = "TRUE") -> str:
    cells = ",\n  ".join(
        f"coalesce(arg_max(seconds, (batch, file, line_no)) FILTER (WHERE workers = '{x}'), 0.0e0) AS {x}"
        for x in labels
    )
    listed = ", ".join(f"'{x}'" for x in labels)
    return (
        "WITH "
        + RUN_FIELDS
        + f"""
SELECT algorithm,
  {cells}
FROM merged WHERE workers IN ({listed}) AND {where} GROUP BY algorithm"""
    )


SCALABILITY_TABLE_SQL = _pivot(("single", "w2_std4", "w2_std8", "w4_std4"))
WEAK_SCALING_REPORT_SQL = _pivot(("single", "w2_std4", "w3_std4", "w4_std4", "w5_std4"), "batch = 1")
STRONG_SCALING_REPORT_SQL = _pivot(("w2_std4", "w2_std8", "w4_std4", "w5_std4", "w4_std8"), "batch = 2")
VERTICAL_SCALING_REPORT_SQL = _pivot(("w2_std4", "w2_std8", "w4_std4", "w4_std8"), "batch = 3")

RUNS_SUMMARY_SQL = """
SELECT algorithm, dataset, workers, count(*)::BIGINT AS runs, min(seconds) AS min_seconds, max(seconds) AS max_seconds,
       avg(seconds) AS mean_seconds, median(seconds) AS median_seconds
FROM timings WHERE status = 'ok' GROUP BY ALL"""

LATEST = """
latest AS (
  SELECT algorithm, dataset, workers, w.run_id, w.started_at, w.seconds FROM (
    SELECT algorithm, dataset, workers,
           max(struct_pack(started_at := started_at, run_id := run_id, seconds := seconds)) AS w
    FROM timings WHERE status = 'ok' GROUP BY ALL
  )
)"""

LATEST_RUN_PER_CONFIG_SQL = "WITH " + LATEST + " SELECT * FROM latest"

SPEEDUP = LATEST + """,
speedup AS (
  SELECT l.algorithm, l.dataset, l.workers, b.seconds AS base_seconds, l.seconds, b.seconds / l.seconds AS speedup
  FROM latest l JOIN latest b ON b.algorithm = l.algorithm AND b.dataset = l.dataset AND b.workers = 'single'
  WHERE l.workers IS NOT NULL AND l.workers <> 'single'
)"""

SPEEDUP_TABLE_SQL = "WITH " + SPEEDUP + " SELECT * FROM speedup"

SCALING_EFFICIENCY_SQL = "WITH " + SPEEDUP + """
SELECT s.algorithm, s.dataset, s.workers, (c.workers * c.vcpus_per_worker)::INT AS vcpus, s.speedup,
       s.speedup / ((c.workers * c.vcpus_per_worker) / (SELECT workers * vcpus_per_worker FROM cluster_shapes WHERE label = 'single')) AS efficiency
FROM speedup s JOIN cluster_shapes c ON c.label = s.workers"""

FAILED_RUN_REPORT_SQL = """
SELECT algorithm, workers, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
       count(*) FILTER (WHERE status = 'killed')::BIGINT AS killed,
       (count(*) FILTER (WHERE status IN ('failed', 'killed'))) / count(*) AS failure_rate
FROM timings GROUP BY ALL"""

MODEL = """
train AS (
  SELECT t.algorithm, t.dataset, t.seconds AS y, 1.0e0 / (c.workers * c.vcpus_per_worker) AS x
  FROM timings t JOIN cluster_shapes c ON c.label = t.workers WHERE t.status = 'ok' AND t.seconds IS NOT NULL
),
fit AS (
  SELECT algorithm, dataset, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, count(*) AS rows,
         regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
  FROM train GROUP BY ALL HAVING min(x) < max(x)
),
model AS (
  SELECT algorithm, dataset, a, b, rows::BIGINT AS rows,
         CASE WHEN syy > 0 THEN 1 - (syy - sxy * sxy / sxx) / syy END AS r2
  FROM fit
)"""

RUNTIME_MODEL_SQL = "WITH " + MODEL + " SELECT * FROM model"

RUNTIME_FORECAST_SQL = "WITH " + MODEL + """
SELECT m.algorithm, m.dataset, c.label, (c.workers * c.vcpus_per_worker)::INT AS vcpus,
       m.a + m.b / (c.workers * c.vcpus_per_worker) AS predicted_seconds
FROM model m, cluster_shapes c"""


MONTHLY_RANK_SNAPSHOTS_SQL = (
    """WITH RECURSIVE
months AS (SELECT m.range AS k, make_timestamptz(2024 + m.range // 12, m.range % 12 + 1, 1, 0, 0, 0, 'UTC') AS cutoff
           FROM range(1, 13) m),
g_e AS (SELECT months.k, c.src, c.dst FROM citations c JOIN months ON c.harvested_at < months.cutoff),
g_n AS (SELECT months.k, (SELECT count(*) FROM articles)::DOUBLE AS n FROM months),
g_v AS (SELECT months.k, a.article_id AS id FROM articles a, months UNION SELECT k, src FROM g_e UNION SELECT k, dst FROM g_e),"""
    + ranks_cte("standard", "r_standard")
    + """
SELECT make_date(2024, k::INT, 1) AS month, position::INT AS position, id, rank FROM ("""
    + _top("SELECT k, id, rank FROM r_standard", 10, "k")
    + ")"
)


RELATED_ARTICLES_SQL = """
WITH cited AS (SELECT DISTINCT dst AS id, src FROM citations),
sizes AS (SELECT id, count(*) AS n FROM cited GROUP BY id),
pairs AS (
  SELECT a.id, b.id AS related_id, count(*) AS common
  FROM cited a JOIN cited b ON a.src = b.src AND a.id <> b.id GROUP BY a.id, b.id
),
scored AS (
  SELECT p.*, p.common / (a.n + b.n - p.common) AS score
  FROM pairs p JOIN sizes a ON a.id = p.id JOIN sizes b ON b.id = p.related_id
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY score DESC, related_id) AS INTEGER) AS position, related_id, common, score
FROM scored QUALIFY position <= 10
"""


def reference_sql() -> dict[str, str]:
    """Job name -> SQL stating its result."""
    return {
        "pagerank_standard": PAGERANK_STANDARD_SQL,
        "pagerank_dense": PAGERANK_DENSE_SQL,
        "pagerank_normalized": PAGERANK_NORMALIZED_SQL,
        "pagerank_sparse": PAGERANK_SPARSE_SQL,
        "pagerank_self_retaining": PAGERANK_SELF_RETAINING_SQL,
        "incremental_rank_refresh": PAGERANK_STANDARD_SQL,
        "rank_suite": RANK_SUITE_SQL,
        "sort_ranks": SORT_RANKS_SQL,
        "top_k": TOP_K_SQL,
        "top_k_labeled": TOP_K_LABELED_SQL,
        "rank_corpus": RANK_CORPUS_SQL,
        "rank_mass_summary": RANK_MASS_SUMMARY_SQL,
        "compare_modes": COMPARE_MODES_SQL,
        "top_k_overlap": TOP_K_OVERLAP_SQL,
        "rank_correlation": RANK_CORRELATION_SQL,
        "rank_histogram": RANK_HISTOGRAM_SQL,
        "rank_graph_file": RANK_GRAPH_FILE_SQL,
        "rank_by_algorithm_group": RANK_BY_ALGORITHM_GROUP_SQL,
        "rank_all_datasets": RANK_ALL_DATASETS_SQL,
        "read_edges": READ_EDGES_SQL,
        "read_vertices": READ_VERTICES_SQL,
        "bad_graph_lines": BAD_GRAPH_LINES_SQL,
        "load_graph_tables": LOAD_GRAPH_TABLES_SQL,
        "graph_file_profile": GRAPH_FILE_PROFILE_SQL,
        "build_graph": BUILD_GRAPH_SQL,
        "graph_counts": GRAPH_COUNTS_SQL,
        "out_degrees": OUT_DEGREES_SQL,
        "adjacency_lists": ADJACENCY_LISTS_SQL,
        "edge_weights": EDGE_WEIGHTS_SQL,
        "with_self_links": WITH_SELF_LINKS_SQL,
        "propagate": PROPAGATE_SQL,
        "citation_counts": CITATION_COUNTS_SQL,
        "most_cited_articles": MOST_CITED_ARTICLES_SQL,
        "dangling_articles": DANGLING_ARTICLES_SQL,
        "uncited_articles": UNCITED_ARTICLES_SQL,
        "undeclared_endpoints": UNDECLARED_ENDPOINTS_SQL,
        "dense_id_check": DENSE_ID_CHECK_SQL,
        "reindex_dense_ids": REINDEX_DENSE_IDS_SQL,
        "write_graph_text": WRITE_GRAPH_TEXT_SQL,
        "degree_distribution": DEGREE_DISTRIBUTION_SQL,
        "hub_sources": HUB_SOURCES_SQL,
        "streaming_article_updates": APPLY_ARTICLE_UPDATES_SQL,
        "streaming_citation_counts": STREAMING_CITATION_COUNTS_SQL,
        "streaming_daily_citations": STREAMING_DAILY_CITATIONS_SQL,
        "read_runs": READ_RUNS_SQL,
        "streaming_run_log_ingest": STREAMING_RUN_LOG_INGEST_SQL,
        "bad_run_lines": BAD_RUN_LINES_SQL,
        "merge_runs": MERGE_RUNS_SQL,
        "scalability_table": SCALABILITY_TABLE_SQL,
        "weak_scaling_report": WEAK_SCALING_REPORT_SQL,
        "strong_scaling_report": STRONG_SCALING_REPORT_SQL,
        "vertical_scaling_report": VERTICAL_SCALING_REPORT_SQL,
        "runs_summary": RUNS_SUMMARY_SQL,
        "latest_run_per_config": LATEST_RUN_PER_CONFIG_SQL,
        "speedup_table": SPEEDUP_TABLE_SQL,
        "scaling_efficiency": SCALING_EFFICIENCY_SQL,
        "failed_run_report": FAILED_RUN_REPORT_SQL,
        "runtime_model": RUNTIME_MODEL_SQL,
        "runtime_forecast": RUNTIME_FORECAST_SQL,
        "related_articles": RELATED_ARTICLES_SQL,
    }
