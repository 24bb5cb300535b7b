import random

from pyspark.sql import functions as F

from linkrank.operators.components import connected_components
from linkrank.operators.skew import join_group_values
from linkrank.plans import corpus


def expected_components(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def found(spark, edges, **options):
    df = spark.createDataFrame(edges, "src long, dst long")
    rows = connected_components(df, **options).collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: r.component for r in rows}


def test_chain_star_and_odd_rows(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, x) for x in range(100, 140)]
    edges = chain + star + [(5, 5), (None, 3), (7, None), (9999, 9999), (1, 0), (1, 0)]
    assert found(spark, edges) == expected_components(edges)
    assert found(spark, edges, min_hot_rows=2) == expected_components(edges)


def test_random_graphs(spark):
    rnd = random.Random(3)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(170)]
    assert found(spark, edges) == expected_components(edges)


def test_no_edges(spark):
    assert found(spark, []) == {}


def test_hot_group_is_not_sent_to_one_task(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("key"), "id")
    groups = rows.groupBy("key").agg(F.count("*").alias("size"))
    joined = join_group_values(rows, groups, ["key"], "size", min_hot_rows=100)
    assert joined.count() == 40_000
    assert joined.where("key = -1").select("size").distinct().collect()[0][0] == 20_000
    per_task = joined.where("key = -1").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_task) < 8_000


def write_corpus(spark, folder, ids, edges):
    spark.createDataFrame([(i, "") for i in ids], "article_id long, title string").write.parquet(f"{folder}/articles.parquet")
    spark.createDataFrame(edges, "src long, dst long").write.parquet(f"{folder}/citations.parquet")


def test_citation_islands(spark, scratch):
    write_corpus(spark, scratch, [0, 1, 2, 3, 3, 4], [(1, 0), (2, 9), (9, 2), (4, 4), (1, 0)])
    rows = {tuple(r) for r in corpus.citation_components(spark, scratch).collect()}
    assert rows == {(0, 0, 2), (1, 0, 2), (2, 2, 2), (9, 2, 2), (3, 3, 1), (4, 4, 1)}


def test_ranks_on_a_short_walk_are_stable(spark, scratch):
    write_corpus(spark, scratch, range(3), [(0, 1), (1, 2)])
    assert all(abs(r.gap) < 1e-9 and abs(r.converged_rank - r["rank"]) < 1e-9 for r in corpus.rank_stability(spark, scratch).collect())
    write_corpus(spark, f"{scratch}/cycle", range(2), [(0, 1), (1, 0)])
    # Every step adds 0.15 / 2 * 0.85^step, up to 1/2.
    assert all(abs(r.gap - 0.85**11) < 1e-8 for r in corpus.rank_stability(spark, f"{scratch}/cycle").collect())
