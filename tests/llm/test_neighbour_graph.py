import numpy as np
import pyarrow as pa

from linkrank.llm import neighbour_graph
from linkrank.llm.neighbour_graph import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, node string"


def plain(ids, x, least):
    unit = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
    near = unit @ unit.T >= least
    np.fill_diagonal(near, False)
    component = np.array(ids)
    while True:
        lower = np.array([min([c, *component[row]]) for c, row in zip(component, near)])
        if (lower == component).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), component)}
        component = lower


def test_links_and_components_equal_brute_force(spark, monkeypatch):
    rnd = np.random.default_rng(8)
    groups = [rnd.normal(size=12) + 0.08 * rnd.normal(size=(n, 12)) for n in [2] * 20 + [7] * 10 + [150]]
    x = np.concatenate([rnd.normal(size=(500, 12)), *groups, np.repeat(rnd.normal(size=(1, 12)), 40, axis=0), 1e200 * rnd.normal(size=(1, 12))])
    x = np.concatenate([x, x[:5] * 3])
    ids = rnd.permutation(5 * len(x))[: len(x)].tolist()
    odd = [(10**6, None, ""), (10**6 + 1, [0.0] * 12, ""), (10**6 + 2, [None] * 12, ""), (10**6 + 3, [float("inf")] * 12, ""), (10**6 + 4, [1.0], "")]
    table = spark.createDataFrame([(i, v.tolist(), "") for i, v in zip(ids, x)] + odd, SCHEMA)
    monkeypatch.setattr(neighbour_graph, "BLOCK_ROWS", 60)
    found = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    want = plain(ids, x / np.abs(x).max(axis=1, keepdims=True), 0.95)
    assert len(found) == len(ids) + len(odd)
    assert sum(n for n, _ in want.values()) * 0.99 <= sum(found[i].n_links for i in ids) <= sum(n for n, _ in want.values())
    assert sum((found[i].n_links, found[i].component_id) == want[i] for i in ids) >= 0.98 * len(ids)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, *_ in odd)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_one_link_joins_two_dense_groups(spark):
    # Only the last two vectors, 18 degrees apart, link the groups. Both have
    # many nearer neighbours in their own group.
    angles = np.radians([*np.linspace(-10, -1, 40), *np.linspace(19, 28, 40), 0, 18])
    table = spark.createDataFrame([(i, [float(np.cos(a)), float(np.sin(a))], "") for i, a in enumerate(angles)], SCHEMA)
    found = near_duplicate_vectors(table).collect()
    assert {r.component_id for r in found} == {0}
    assert sorted(r.n_links for r in found) == [40] * 80 + [41] * 2


def test_finds_rare_links_of_a_large_table(spark):
    rnd = np.random.default_rng(2)
    x = rnd.normal(size=(10_000, 32))
    x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
    aside = rnd.normal(size=(40, 32))
    aside -= (aside * x[:40]).sum(axis=1, keepdims=True) * x[:40]
    aside /= np.sqrt((aside * aside).sum(axis=1, keepdims=True))
    x[40:80] = 0.951 * x[:40] + np.sqrt(1 - 0.951**2) * aside
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": pa.array(list(x))}))
    linked = {r.vec_id: r.component_id for r in near_duplicate_vectors(table).where("n_links > 0").collect()}
    assert sum(linked.get(i + 40) == i for i in range(40)) >= 39


def test_few_rows(spark):
    two = spark.createDataFrame([(4, [1.0, 0.0], ""), (3, [2.0, 0.0], "")], SCHEMA)
    assert sorted(map(tuple, near_duplicate_vectors(two).collect())) == [(3, 1, 3, True), (4, 1, 3, False)]
    assert [tuple(r) for r in near_duplicate_vectors(two.where("vec_id = 4")).collect()] == [(4, 0, 4, True)]
    assert near_duplicate_vectors(two.limit(0)).collect() == []
