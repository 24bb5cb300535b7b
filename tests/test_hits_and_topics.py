"""Hub and authority scores and topic reading lists against plain Python."""

import random
import re

import pytest

from linkrank.operators.graph import Graph
from linkrank.operators.hits import hubs_and_authorities
from linkrank.operators.topics import topic_reading_lists
from linkrank.plans import corpus


def graph_of(spark, articles, citations):
    return Graph(spark.createDataFrame(articles, "id long, label string"), spark.createDataFrame(citations, "src long, dst long"))


def made_up_graph():
    rnd = random.Random(4)
    # A third of all rows cites work 0, and another third comes from article 1.
    edges = [(rnd.randrange(50), 0) for _ in range(70)] + [(1, rnd.randrange(60)) for _ in range(70)] + [(rnd.randrange(50), rnd.randrange(60)) for _ in range(70)]
    return edges + edges[:5] + [(3, 3)]


def plain_hits(ids, edges):
    hub = dict.fromkeys(ids, 1.0)
    for _ in range(10):
        authority, new = dict.fromkeys(ids, 0.0), dict.fromkeys(ids, 0.0)
        for s, d in edges:
            authority[d] += hub[s]
        for s, d in edges:
            new[s] += authority[d]
        hub = new
    h, a = sum(hub.values()) or 1, sum(authority.values()) or 1
    return {i: (hub[i] / h, authority[i] / a) for i in ids}


def plain_lists(articles, edges, topics, k=10):
    out, ends = set(), {}
    for s, _ in edges:
        ends[s] = ends.get(s, 0) + 1
    ids = {i for i, _ in articles} | {x for e in edges for x in e}
    for topic in topics:
        on = {i for i, title in articles if title and topic.lower() in re.findall(r"[^\W_]+", title.lower())}
        t = {i: 0.15 / len(on) if i in on else 0.0 for i in ids}
        r = dict(t)
        for _ in range(10):
            new = dict(t)
            for s, d in edges:
                new[d] += 0.85 * r[s] / ends[s]
            r = new
        best = sorted((-float(f"{x:.10e}"), i) for i, x in r.items() if x > 0)[:k]
        labels = {i: max((title for j, title in articles if j == i and title is not None), default=None) for _, i in best}
        out |= {(topic, place, i, labels[i], f"{-x:.6e}", i in on) for place, (x, i) in enumerate(best, 1)}
    return out


def listed(df):
    return {(r.topic, r.position, r.id, r.label, f"{r['rank']:.6e}", r.on_topic) for r in df.collect()}


def test_hits(spark):
    edges = made_up_graph()
    articles = [(i, "") for i in [*range(50), 90, 90]]
    want = plain_hits({*range(60), 90}, edges)
    rows = hubs_and_authorities(graph_of(spark, articles, edges)).collect()
    assert len(rows) == len({r.id for r in rows})
    ids = {i for i, _ in articles} | {x for e in edges for x in e}
    assert {r.id: (r.hub, r.authority) for r in rows} == {i: pytest.approx(want[i], rel=1e-9) for i in ids}


def test_hits_without_citations(spark):
    rows = hubs_and_authorities(graph_of(spark, [(1, None), (2, "")], [])).collect()
    assert {tuple(r) for r in rows} == {(1, 0.0, 0.0), (2, 0.0, 0.0)}


def test_lists(spark):
    edges = made_up_graph()
    titles = ["Graph RANKS", "graphs", "ranks, graph: a survey", None, "", "Étude du Résumé", "résumé_x", "no topic"]
    articles = [(i, titles[i % len(titles)]) for i in range(50)] + [(7, "another graph"), (7, None)]
    topics = ["graph", "Résumé", "missing"]
    assert listed(topic_reading_lists(graph_of(spark, articles, edges), topics)) == plain_lists(articles, edges, topics[:2])


def test_corpus_lists(spark, small_dir):
    articles = [tuple(r) for r in spark.read.parquet(f"{small_dir}/articles.parquet").select("article_id", "title").collect()]
    edges = [tuple(r) for r in spark.read.parquet(f"{small_dir}/citations.parquet").select("src", "dst").collect()]
    topics = ["ウイルス", "résumé", "αλφα"]
    named = [t for t in topics if any(title and t in re.findall(r"[^\W_]+", title.lower()) for _, title in articles)]
    assert listed(corpus.topic_reading_lists(spark, small_dir)) == plain_lists(articles, edges, named)
