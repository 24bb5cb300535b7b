"""Jobs that run again over changed tables, or start again after a stop."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from linkrank.operators.graph import Graph, edge_weights
from linkrank.operators.pagerank import dense_range, pagerank, sent_ranks, weighted_pairs
from linkrank.plans import graph_files
from linkrank.streaming import citations as streaming


def write_lines(spark, folder, lines):
    rows = [(name, i, value) for name, values in lines.items() for i, value in enumerate(values, 1)]
    spark.createDataFrame(rows, "dataset string, line_no long, value string").write.mode("overwrite").parquet(f"{folder}/graph_lines.parquet")


def write_corpus(spark, folder, ids, edges):
    spark.createDataFrame([(i, f"t{i}") for i in ids], "article_id long, title string").write.mode("overwrite").parquet(f"{folder}/articles.parquet")
    spark.createDataFrame(edges, "src long, dst long").withColumn("harvested_at", F.lit("2024-01-05").cast("timestamp")).write.mode("overwrite").parquet(
        f"{folder}/citations.parquet"
    )


def test_repaired_file_leaves_no_old_rows(spark, scratch):
    output = f"{scratch}/tables"
    write_lines(spark, scratch, {"a.txt": ["n 0 x", "e 0", "e 0 0"], "b.txt": ["n 0 x", "e 1"]})
    graph_files.load_graph_tables(spark, scratch, output)
    assert spark.read.parquet(f"{output}/quarantine").count() == 2
    write_lines(spark, scratch, {"a.txt": ["n 0 x", "n 1 y"]})
    graph_files.load_graph_tables(spark, scratch, output)
    assert [r.dataset for r in spark.read.parquet(f"{output}/quarantine").collect()] == ["b.txt"]
    assert spark.read.parquet(f"{output}/edges").count() == 0
    assert spark.read.parquet(f"{output}/vertices").where("dataset = 'a.txt'").count() == 2


@pytest.mark.parametrize("job", [streaming.streaming_citation_counts, streaming.streaming_daily_citations])
def test_stream_goes_on_beside_its_output(spark, scratch, job):
    source, output = f"{scratch}/in", f"{scratch}/out"
    write_corpus(spark, source, [1], [(1, 2), (3, 2)])
    assert job(spark, source, output=output).count() == 1
    write_corpus(spark, f"{scratch}/more", [1], [(1, 5)])
    for name in os.listdir(f"{scratch}/more/citations.parquet"):
        if name.startswith("part-"):
            shutil.copy(f"{scratch}/more/citations.parquet/{name}", f"{source}/citations.parquet/{name}")
    assert {r.dst for r in job(spark, source, output=output).collect()} == {2, 5}


def test_keyed_graphs_rank_like_single_ones(spark):
    edges = {"a": [(0, 1), (1, 0), (1, 9)], "b": [(0, 2), (2, 1), (1, 7), (0, 2)]}
    size = {"a": 2, "b": 3}
    vertices = spark.createDataFrame([(g, i, "") for g, n in size.items() for i in range(n)], "g string, id long, label string")
    links = spark.createDataFrame([(g, *e) for g, own in edges.items() for e in own], "g string, src long, dst long")
    keyed = {(r.g, r.id): r["rank"] for r in pagerank(Graph(vertices, links, ("g",)), "dense").collect()}
    for g in size:
        one = Graph(vertices.where(F.col("g") == g).drop("g"), links.where(F.col("g") == g).drop("g"))
        assert {i: keyed[g, i] for i in range(size[g])} == pytest.approx({r.id: r["rank"] for r in pagerank(one, "dense").collect()})
    with pytest.raises(ValueError, match="b"):
        pagerank(Graph(vertices.where("g = 'a'"), links, ("g",)), "standard")


def test_hot_source_is_weighted_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr("linkrank.operators.skew.join_group_values.__defaults__", (1000,))
    edges = spark.range(60_000).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("src"), F.col("id").alias("dst"))
    for weighted in (weighted_pairs(edges), edge_weights(edges)):
        assert weighted.count() == 60_000
        assert weighted.where("src = 7").agg(F.sum("weight")).first()[0] == pytest.approx(1)
        assert max(r["count"] for r in weighted.where("src = 7").groupBy(F.spark_partition_id()).count().collect()) < 15_000


def test_hot_source_is_spread_over_tasks(spark):
    # Half of all edge rows leave article 7. Small partitions stay apart, so
    # that the rows of each can be counted.
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    rows, parts = 480_000, int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = spark.range(rows, numPartitions=8).selectExpr("if(id % 2 = 0, 7, id) AS src", "id % 1000 AS dst", "0.5D AS weight")
    ranks = spark.range(rows).selectExpr("id", "1.0D AS rank")
    sent = sent_ranks(edges, ranks)
    spark.conf.set(coalesce, False)
    try:
        per_task = [r["count"] for r in sent.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset(coalesce)
    assert sum(per_task) == rows
    assert max(per_task) <= 1.2 * rows / 2 / parts


def test_id_ranges_of_several_graphs(spark, monkeypatch):
    monkeypatch.setattr("linkrank.operators.pagerank.RANGE_IDS", 4)
    sizes = spark.createDataFrame([("a", 10), ("b", 4), ("c", 1), ("d", 0)], "file string, n long")
    graph = Graph(sizes, spark.createDataFrame([], "file string, src long, dst long"), ("file",))
    found = sorted(map(tuple, dense_range(graph, sizes, None).collect()))
    assert found == [(file, i) for file, n in (("a", 10), ("b", 4), ("c", 1)) for i in range(n)]
