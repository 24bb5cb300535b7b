"""linkrank: rank the vertices of citation and link graphs on Apache Spark.

The library reads graphs from text files or any DataFrame with `src` and
`dst` columns, derives degrees, adjacency lists and transition weights, runs
five precisely specified ten-step PageRank variants (plus converged ones),
returns the best articles with their titles, and turns experiment logs into
scalability tables. Everything runs as DataFrame jobs: joins, aggregations
and shuffles planned by Spark.

Layout:
- `linkrank.sources`: text formats, stored tables and shared storage
- `linkrank.functions`: column expressions used by the readers and writers
- `linkrank.operators`: graph tables, ranking, orderings, comparisons, reports
- `linkrank.plans`: complete jobs over a data folder, `(spark, data_dir)`
- `linkrank.streaming`: Structured Streaming versions of the feed jobs
"""

from linkrank.operators.graph import (
    Graph,
    adjacency_lists,
    build_graph,
    citation_counts,
    edge_weights,
    graph_counts,
    graph_from_tables,
    out_degrees,
    vertex_ids,
    with_self_links,
)
from linkrank.operators.compare import rank_all_modes, rank_suite
from linkrank.operators.ordering import sort_ranks, top_k, top_k_labeled, top_k_per_key, with_labels
from linkrank.operators.pagerank import (
    MODES,
    pagerank,
    pagerank_textbook,
    pagerank_until_converged,
    propagate,
)
from linkrank.sources.runs_text import bad_run_lines, read_run_files, read_runs, write_runs_csv, write_runs_text

__all__ = [
    "MODES",
    "Graph",
    "adjacency_lists",
    "bad_run_lines",
    "build_graph",
    "citation_counts",
    "edge_weights",
    "graph_counts",
    "graph_from_tables",
    "out_degrees",
    "pagerank",
    "propagate",
    "rank_all_modes",
    "rank_suite",
    "read_run_files",
    "read_runs",
    "sort_ranks",
    "top_k",
    "top_k_labeled",
    "top_k_per_key",
    "vertex_ids",
    "with_labels",
    "with_self_links",
    "write_runs_csv",
    "write_runs_text",
]
