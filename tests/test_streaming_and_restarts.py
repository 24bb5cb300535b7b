"""Streams over inputs split into several files, restarts, and a ranking
job stopped midway; each result must equal the one-shot batch result."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linkrank.operators.articles import apply_article_updates
from linkrank.sources.runs_text import read_runs
from linkrank.sources.tables import load_corpus
from linkrank.operators.pagerank import pagerank
from linkrank.streaming.articles import streaming_article_updates
from linkrank.streaming.citations import incremental_rank_refresh, streaming_citation_counts, streaming_daily_citations
from linkrank.streaming.runs import streaming_run_log_ingest


def split_table(src_dir, dst_dir, name, parts, keep=None):
    """Copy a table into `parts` files under a folder named like the table,
    in its row order (the order it arrives in). `keep` limits how many of the
    files are present yet."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts if keep is None else keep):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def same_rows(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_citation_counts_over_batches_and_a_restart(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    split_table(small_dir, data, "citations", 4, keep=2)
    root = os.path.join(scratch, "out")
    streaming_citation_counts(spark, data, f"{root}/t", f"{root}/c", max_files_per_trigger=1)
    split_table(small_dir, data, "citations", 4)
    got = streaming_citation_counts(spark, data, f"{root}/t", f"{root}/c", max_files_per_trigger=1)
    cit = spark.read.parquet(os.path.join(small_dir, "citations.parquet"))
    want = cit.groupBy("dst").agg(F.count("*").alias("citations"), F.max("harvested_at").alias("last_harvested"))
    assert same_rows(got.select("dst", "citations", "last_harvested"), want)


def test_daily_counts_include_late_rows(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    split_table(small_dir, data, "citations", 3)
    got = streaming_daily_citations(spark, data, max_files_per_trigger=1)
    cit = spark.read.parquet(os.path.join(small_dir, "citations.parquet")).where("harvested_at IS NOT NULL")
    want = cit.groupBy(F.to_date("harvested_at").alias("day"), "dst").agg(F.count("*").alias("rows"))
    assert same_rows(got.select("day", "dst", "rows"), want)


def test_run_log_ingest_adds_nothing_twice(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    split_table(small_dir, data, "run_log_lines", 3, keep=1)
    root = os.path.join(scratch, "ingest")
    streaming_run_log_ingest(spark, data, root, max_files_per_trigger=1)
    split_table(small_dir, data, "run_log_lines", 3)
    got = streaming_run_log_ingest(spark, data, root, max_files_per_trigger=1)
    want = read_runs(spark.read.parquet(os.path.join(small_dir, "run_log_lines.parquet")).select("file", "line_no", "value"))
    assert same_rows(got, want)
    quarantine = spark.read.parquet(f"{root}/quarantine")
    assert got.count() + quarantine.count() == spark.read.parquet(os.path.join(small_dir, "run_log_lines.parquet")).count()


def test_article_feed_out_of_order_equals_batch_merge(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    os.makedirs(data, exist_ok=True)
    shutil.copy(os.path.join(small_dir, "articles.parquet"), os.path.join(data, "articles.parquet"))
    # The feed arrives newest file first, so older changes come late.
    table = pq.read_table(os.path.join(small_dir, "article_updates.parquet")).sort_by([("changed_at", "descending")])
    folder = os.path.join(data, "article_updates.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    got = streaming_article_updates(spark, data, os.path.join(scratch, "state"), max_files_per_trigger=1)
    articles = spark.read.parquet(os.path.join(small_dir, "articles.parquet")).select("article_id", "title")
    updates = spark.read.parquet(os.path.join(small_dir, "article_updates.parquet"))
    assert same_rows(got, apply_article_updates(articles, updates))


def test_incremental_refresh_equals_full_ranking(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    os.makedirs(data, exist_ok=True)
    shutil.copy(os.path.join(small_dir, "articles.parquet"), os.path.join(data, "articles.parquet"))
    split_table(small_dir, data, "citations", 2)
    got = {r["id"]: r["rank"] for r in incremental_rank_refresh(spark, data, os.path.join(scratch, "r"), 1).collect()}
    want = {r["id"]: r["rank"] for r in pagerank(load_corpus(spark, small_dir), "standard").collect()}
    assert set(got) == set(want)
    assert all(got[i] == pytest.approx(want[i], rel=1e-9) for i in want)
