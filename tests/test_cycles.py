import random

from linkrank.operators.cycles import citation_circles
from linkrank.plans import corpus


def expected_circles(edges):
    """Reachability of every id, followed link by link."""
    after = {}
    for a, b in edges:
        if a is not None and b is not None:
            after.setdefault(a, set()).add(b)
            after.setdefault(b, set())
    reach = {}
    for start in after:
        seen, todo = set(), [start]
        while todo:
            for x in after[todo.pop()] - seen:
                seen.add(x)
                todo.append(x)
        reach[start] = seen
    groups = {x: {y for y in reach[x] if x in reach[y]} | {x} for x in after}
    return {(x, min(g), len(g)) for x, g in groups.items() if len(g) > 1}


def found(spark, edges, **options):
    rows = [tuple(r) for r in citation_circles(spark.createDataFrame(edges, "src long, dst long"), **options).collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_circles_of_many_shapes(spark):
    rnd = random.Random(5)
    ring = [(100 + i, 100 + (i + 1) % 17) for i in range(17)]
    chain = [(200 + i, 201 + i) for i in range(12)]
    sparse = [(300 + rnd.randrange(150), 300 + rnd.randrange(150)) for _ in range(190)]
    hub = [(x, 500) for x in range(501, 540)] + [(500, 510), (500, 520)]
    odd = [(1, 1), (None, 2), (3, None), (4, 5), (5, 4), (4, 5), (10**12, 4), (116, 200), (211, 501)]
    edges = ring + chain + sparse + hub + odd
    want = expected_circles(edges)
    assert len({circle for _, circle, _ in want}) > 3
    assert found(spark, edges, min_hot_rows=2) == want
    assert found(spark, [(b, a) for a, b in edges]) == want


def test_no_circles(spark):
    assert found(spark, []) == set()
    assert found(spark, [(1, 2), (2, 3), (1, 3), (3, 4), (7, 7)]) == set()


def test_circles_of_the_corpus(spark, small_dir):
    edges = [tuple(r) for r in spark.read.parquet(f"{small_dir}/citations.parquet").select("src", "dst").collect()]
    assert {tuple(r) for r in corpus.citation_cycles(spark, small_dir).collect()} == expected_circles(edges)
