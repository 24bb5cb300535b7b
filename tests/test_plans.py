"""The physical plans are the ones meant for large inputs: built-in
expressions only, pruned scans, a partial aggregation in every ranking step
and a bounded top-k."""

import pytest
from pyspark.sql import functions as F

from linkrank.operators.graph import vertex_ids
from linkrank.operators.ordering import top_k
from linkrank.operators.pagerank import prepare_transitions, propagate_step
from linkrank.sources.tables import load_corpus


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_step_stays_in_the_jvm_and_combines_before_the_shuffle(spark, small_dir):
    graph = load_corpus(spark, small_dir)
    trans = prepare_transitions(graph.edges, (), None, None, vertex_ids(graph).select("id", F.lit(0.0).alias("weight")))
    ranks = vertex_ids(graph).select("id", F.lit(0.1).alias("rank"))
    step = propagate_step(trans, ranks).groupBy("id").agg(F.sum("c"))
    text = plan(step)
    trans.release()
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "partial_sum" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    graph = load_corpus(spark, small_dir)
    text = graph.edges._jdf.queryExecution().executedPlan().toString()
    assert "harvested_at" not in text.split("ReadSchema")[1]


def test_top_k_is_a_take_ordered(spark, small_dir):
    ranks = vertex_ids(load_corpus(spark, small_dir)).select("id", (F.col("id") % 7).cast("double").alias("rank"))
    assert "TakeOrderedAndProject" in plan(top_k(ranks, 3))


def test_top_k_per_key_limits_before_the_shuffle(spark):
    from linkrank.operators.ordering import top_k_per_key

    df = spark.range(1000).select((F.col("id") % 5).alias("k"), F.col("id"), F.rand(1).alias("rank"))
    text = plan(top_k_per_key(df, ["k"], 3))
    assert "WindowGroupLimit" in text and "Partial" in text
