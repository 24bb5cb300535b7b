"""Jobs over the article corpus (`articles`, `citations`): ranks in every
mode, the tables the ranking is built from, and quality checks of the graph.

Every function takes the session and the data folder and returns a
DataFrame; the corpus graph is N = article rows, V = every article id and
citation endpoint, edges = every citation row.
"""

from __future__ import annotations

import logging
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import approx, compare, graph as g, hits, quality, topics as t
from linkrank.operators.articles import dedupe_articles
from linkrank.operators.components import connected_components
from linkrank.operators.cycles import citation_circles
from linkrank.operators.explain import explain_ranks
from linkrank.operators.ordering import sort_ranks, top_k, top_k_labeled
from linkrank.operators.pagerank import MODES, pagerank, pagerank_until_converged, propagate
from linkrank.operators.related import related_works
from linkrank.operators.skew import join_group_values
from linkrank.operators.subsets import inner_citations, last_ids
from linkrank.sources.graph_text import write_graph_text
from linkrank.sources.storage import work_path
from linkrank.sources.tables import load_corpus, read_table

log = logging.getLogger(__name__)


def ranks(spark: SparkSession, data_dir: str, mode: str = "standard", **options) -> DataFrame:
    """(`id`, `rank`) of the corpus in one mode."""
    return pagerank(load_corpus(spark, data_dir), mode, **options)


def pagerank_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten damped steps over V from the teleport value; dangling mass is lost."""
    return ranks(spark, data_dir, "standard")


def pagerank_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten steps over the ids 0..N-1 only."""
    return ranks(spark, data_dir, "dense")


def pagerank_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten steps from 1 with teleport 0.15, rescaled to mean 1."""
    return ranks(spark, data_dir, "normalized")


def pagerank_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten steps keeping only the vertices that received rank each step."""
    return ranks(spark, data_dir, "sparse")


def pagerank_self_retaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten steps in which every id 0..N-1 also passes its rank to itself."""
    return ranks(spark, data_dir, "self_retaining")


def propagate_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """One propagation round from 1/N on every article id: what each target
    receives, without damping or teleport."""
    graph = load_corpus(spark, data_dir)
    n = graph.vertex_count()
    start = graph.vertices.select("id").distinct().select("id", F.lit(1.0 / n).alias("rank"))
    return propagate(g.edge_weights(graph.edges), start)


def edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every citation row with weight 1 / out-degree of its source."""
    return g.edge_weights(load_corpus(spark, data_dir).edges)


def with_self_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted citations plus a weight-1 self-link for every id 0..N-1."""
    graph = load_corpus(spark, data_dir)
    return g.with_self_links(g.edge_weights(graph.edges), graph.vertex_count())


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """V with the deterministic title of every id."""
    return g.build_graph(load_corpus(spark, data_dir))


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article rows (N) and citation rows, as read."""
    return g.graph_counts(load_corpus(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree of every id in V."""
    return g.out_degrees(load_corpus(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted successor list of every citing id."""
    return g.adjacency_lists(load_corpus(spark, data_dir).edges)


def sorted_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard ranks with global positions, best first."""
    return sort_ranks(pagerank_standard(spark, data_dir))


def top_ranked(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k best standard ranks."""
    return top_k(pagerank_standard(spark, data_dir), k)


def top_ranked_labeled(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k best standard ranks with the title of each id."""
    graph = load_corpus(spark, data_dir)
    return top_k_labeled(pagerank(graph, "standard"), graph.vertices, k)


def rank_suite(spark: SparkSession, data_dir: str, modes=MODES, k: int = 3) -> DataFrame:
    """The k best ids of every mode, on one loaded corpus graph."""
    graph = load_corpus(spark, data_dir)
    return compare.rank_suite(graph, modes, k, n=graph.vertex_count())


def rank_corpus(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish every corpus id with its title and standard rank as a Parquet
    table at `output`, log the three best, and return the published rows."""
    graph = load_corpus(spark, data_dir)
    labelled = g.build_graph(graph).join(pagerank(graph, "standard"), "id").select("id", "label", "rank")
    output = output or work_path(spark, "corpus-ranks")
    labelled.write.mode("errorifexists").parquet(output)
    published = spark.read.parquet(output)
    for row in top_k(published, 3).collect():
        log.info("#%d %s (%s): %.6g", row["position"], row["id"], row["label"], row["rank"])
    return published


def citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree and distinct citers of every id in V."""
    return g.citation_counts(load_corpus(spark, data_dir))


def most_cited_articles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most cited ids with their titles."""
    return quality.most_cited(load_corpus(spark, data_dir), k)


def dangling_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids in V that cite nothing."""
    return quality.dangling_vertices(load_corpus(spark, data_dir))


def uncited_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article ids never cited."""
    return quality.uncited_vertices(load_corpus(spark, data_dir))


def undeclared_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation endpoints without an article record."""
    graph = load_corpus(spark, data_dir)
    return quality.undeclared_endpoints(graph, graph.vertex_count())


def dense_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether article ids are exactly 0..N-1."""
    return quality.dense_id_check(load_corpus(spark, data_dir))


def reindex_dense_ids(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Map every id in V to a gap-free dense id; writes the map (`id_map`) and
    the citations with both endpoints remapped (`citations`) under `output`,
    and returns the map."""
    graph = load_corpus(spark, data_dir)
    output = output or work_path(spark, "dense-ids")
    quality.reindex_dense_ids(graph).write.mode("errorifexists").parquet(f"{output}/id_map")
    id_map = spark.read.parquet(f"{output}/id_map")
    quality.remap_edges(graph.edges, id_map).write.mode("errorifexists").parquet(f"{output}/citations")
    return id_map


def write_corpus_text(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Export the corpus as graph text files under `output`; returns the lines."""
    articles = read_table(spark, data_dir, "articles").select("article_id", "title")
    citations = read_table(spark, data_dir, "citations").select("src", "dst")
    return write_graph_text(articles, citations, output or work_path(spark, "graph-text"))


def weak_scaling_datasets(spark: SparkSession, data_dir: str, output: str | None = None, sizes: int = 5) -> DataFrame:
    """Cut the corpus into graph files for a weak-scaling experiment: the file
    for w workers has about w / `sizes` of all citations between known articles.

    A file holds every article up to some id, with its greatest title, and the
    citations among them, so each contains the smaller ones and stands alone.
    They are written as `output/weak_<w>.txt`, each a folder of part files that
    `rank_experiment` takes as one graph. Returns (`dataset`, `value`) per line;
    the counts of each file are logged."""
    output = output or work_path(spark, "weak-scaling")
    articles = dedupe_articles(read_table(spark, data_dir, "articles").select("article_id", "title")).checkpoint()
    inner = inner_citations(articles, read_table(spark, data_dir, "citations")).checkpoint()
    files = []
    for w, last in enumerate(last_ids(articles, inner, [Fraction(w, sizes) for w in range(1, sizes + 1)]), start=1):
        held = articles.where(F.col("article_id") <= F.lit(last)), inner.where(F.col("last") <= F.lit(last))
        lines = write_graph_text(*held, f"{output}/weak_{w}.txt")
        log.info("weak_%d.txt: %d vertices, %d edges", w, held[0].count(), held[1].count())
        files.append(lines.select(F.lit(f"weak_{w}.txt").alias("dataset"), "value"))
    return reduce(DataFrame.unionByName, files)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per in-degree and per out-degree."""
    return quality.degree_distribution(load_corpus(spark, data_dir))


def hub_sources(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k ids with the longest reference lists."""
    return quality.hub_sources(load_corpus(spark, data_dir), k)


def all_mode_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(`mode`, `id`, `rank`) of the corpus in all five modes."""
    graph = load_corpus(spark, data_dir)
    return compare.rank_all_modes(graph, MODES, n=graph.vertex_count())


def rank_mass_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, total, min and max rank per mode."""
    return compare.rank_mass_summary(all_mode_ranks(spark, data_dir))


def compare_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id's rank in all five modes side by side."""
    return compare.compare_modes(all_mode_ranks(spark, data_dir))


def top_k_overlap(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Agreement of the top-k lists of every pair of modes."""
    return compare.top_k_overlap(all_mode_ranks(spark, data_dir), MODES, k)


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation of each mode with standard."""
    return compare.rank_correlation(all_mode_ranks(spark, data_dir))


def rank_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard ranks per power of ten of rank / teleport."""
    graph = load_corpus(spark, data_dir)
    n = graph.vertex_count()
    return compare.rank_histogram(pagerank(graph, "standard", n=n), n)


def rank_invariant_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail of every law the modes must keep on the corpus."""
    graph = load_corpus(spark, data_dir)
    mode_ranks = compare.rank_all_modes(graph, MODES, n=graph.vertex_count())
    return compare.rank_invariant_checks(graph, mode_ranks)


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the standard ranks."""
    return approx.approx_rank_quantiles(pagerank_standard(spark, data_dir))


def approx_distinct_citers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct citers per cited id."""
    return approx.approx_distinct_citers(read_table(spark, data_dir, "citations").select("src", "dst"))


def approx_heavy_cited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cited ids with at least one percent of all citation rows."""
    return approx.heavy_cited(read_table(spark, data_dir, "citations").select("dst"))


def approx_vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated |V| and citing ids, exact edge rows."""
    return approx.approx_vertex_count(load_corpus(spark, data_dir))



def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The islands of the citation graph, between which no rank can flow: every
    vertex with the smallest id of its `component` and its number of
    `vertices`."""
    graph = load_corpus(spark, data_dir)
    found = connected_components(graph.edges)
    placed = (
        g.vertex_ids(graph).join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component")).checkpoint()
    )
    sizes = placed.groupBy("component").agg(F.count("*").alias("vertices"))
    return join_group_values(placed, sizes, ["component"], "vertices").select("id", "component", "vertices")


def citation_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works that cite each other in circles, which a literature growing over
    time should hardly have: they show wrong references and where rank keeps
    circulating."""
    return citation_circles(read_table(spark, data_dir, "citations").select("src", "dst"))


def rank_explained(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every cited work the k citing articles that pass it the most rank, to
    show a reader why it stands where it does."""
    return explain_ranks(load_corpus(spark, data_dir), k)


def rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article the share of its converged rank that ten steps still lack;
    the largest one of the graph is logged."""
    graph = load_corpus(spark, data_dir)
    converged = pagerank_until_converged(graph).withColumnRenamed("rank", "converged_rank")
    gaps = (
        pagerank(graph, "standard")
        .join(converged, "id")
        .select("id", "rank", "converged_rank", ((F.col("converged_rank") - F.col("rank")) / F.col("converged_rank")).alias("gap"))
        .checkpoint()
    )
    log.info("largest gap after ten steps: %s", gaps.agg(F.max("gap")).first()[0])
    return gaps


def related_articles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every cited work the k works cited by most nearly the same articles,
    as reading suggestions beside the ranking."""
    return related_works(read_table(spark, data_dir, "citations").select("src", "dst"), k)


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article's score as a hub (a survey that cites important works) and
    as an authority (groundwork that good hubs cite)."""
    return hits.hubs_and_authorities(load_corpus(spark, data_dir))


def topic_reading_lists(spark: SparkSession, data_dir: str, topics=("ウイルス", "résumé", "αλφα"), k: int = 10) -> DataFrame:
    """For each topic the k most influential works as seen from the articles
    whose titles name it."""
    return t.topic_reading_lists(load_corpus(spark, data_dir), topics, k)
