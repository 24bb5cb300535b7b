"""Small graphs built by the tests, with exact expected ranks worked out by
hand from the recurrences (ten steps, damping 0.85)."""

from linkrank.operators.graph import Graph

GRAPHS = {
    "mixed": (7, [(0, 1), (0, 2), (0, 2), (1, 1), (1, 2), (2, 0), (2, 3), (4, 2), (4, 5)]),
    "cycle": (3, [(0, 1), (1, 2), (2, 0)]),
    "chain": (3, [(0, 1), (1, 2)]),
    "star": (4, [(1, 0), (2, 0), (3, 0)]),
    "undeclared": (2, [(0, 1), (1, 0), (1, 9)]),
    "noedge": (3, []),
}

EXPECTED = {
    ("mixed", "standard"): {0: 0.060619405, 1: 0.066629571, 2: 0.092804528, 3: 0.060619405, 4: 0.021428571, 5: 0.030535714, 6: 0.021428571},
    ("mixed", "dense"): {0: 0.060619405, 1: 0.066629571, 2: 0.092804528, 3: 0.060619405, 4: 0.021428571, 5: 0.030535714, 6: 0.021428571},
    ("mixed", "normalized"): {0: 1.206579962, 1: 1.327960733, 2: 1.848173644, 3: 1.206579962, 4: 0.411884876, 5: 0.586935948, 6: 0.411884876},
    ("mixed", "sparse"): {0: 0.057145709, 1: 0.066410797, 2: 0.082792558, 3: 0.057145709},
    ("mixed", "self_retaining"): {0: 20.876926723, 1: 23.480305088, 2: 32.732089054, 3: 20.848801808, 4: 0.170982058, 5: 0.608556363, 6: 0.142857143},
    ("cycle", "standard"): {0: 0.277552252, 1: 0.277552252, 2: 0.277552252},
    ("cycle", "dense"): {0: 0.277552252, 1: 0.277552252, 2: 0.277552252},
    ("cycle", "normalized"): {0: 1.0, 1: 1.0, 2: 1.0},
    ("cycle", "sparse"): {0: 0.333333333, 1: 0.333333333, 2: 0.333333333},
    ("cycle", "self_retaining"): {0: 148.728121224, 1: 148.728121224, 2: 148.728121224},
    ("chain", "standard"): {0: 0.05, 1: 0.0925, 2: 0.128625},
    ("chain", "dense"): {0: 0.05, 1: 0.0925, 2: 0.128625},
    ("chain", "normalized"): {0: 0.553250346, 1: 1.023513140, 2: 1.423236515},
    ("chain", "sparse"): {},
    ("chain", "self_retaining"): {0: 0.398958135, 1: 2.572221163, 2: 10.337392091},
    ("star", "standard"): {0: 0.133125, 1: 0.0375, 2: 0.0375, 3: 0.0375},
    ("star", "dense"): {0: 0.133125, 1: 0.0375, 2: 0.0375, 3: 0.0375},
    ("star", "normalized"): {0: 2.167938931, 1: 0.610687023, 2: 0.610687023, 3: 0.610687023},
    ("star", "sparse"): {},
    ("star", "self_retaining"): {0: 5.139841814, 1: 0.299218601, 2: 0.299218601, 3: 0.299218601},
    ("undeclared", "standard"): {0: 0.166751006, 1: 0.216346144, 9: 0.166751006},
    ("undeclared", "dense"): {0: 0.166751006, 1: 0.216346144},
    ("undeclared", "normalized"): {0: 0.911070796, 1: 1.177858407, 9: 0.911070796},
    ("undeclared", "sparse"): {0: 0.169365744, 1: 0.218960883, 9: 0.169365744},
    ("undeclared", "self_retaining"): {0: 41.066358551, 1: 58.035236923, 9: 17.043878372},
    ("noedge", "standard"): {0: 0.05, 1: 0.05, 2: 0.05},
    ("noedge", "dense"): {0: 0.05, 1: 0.05, 2: 0.05},
    ("noedge", "normalized"): {0: 1.0, 1: 1.0, 2: 1.0},
    ("noedge", "sparse"): {},
    ("noedge", "self_retaining"): {0: 0.333333333, 1: 0.333333333, 2: 0.333333333},
}


def make_graph(spark, n, edges, keyed=None):
    vertices = spark.createDataFrame([(i, f"paper {i}") for i in range(n)], "id long, label string")
    edge_df = spark.createDataFrame(edges, "src long, dst long")
    return Graph(vertices, edge_df)


def brute_force(n_records, vertices, edges, mode, steps=10, d=0.85):
    """Plain-Python ranks from the recurrences, for comparison."""
    out = {}
    for s, _ in edges:
        out[s] = out.get(s, 0) + 1
    v_all = set(vertices) | {s for s, _ in edges} | {t for _, t in edges}
    dense = set(range(n_records))
    n = float(n_records)
    if mode == "standard":
        r = {v: (1 - d) / n for v in v_all}
    elif mode == "dense":
        r = {v: (1 - d) / n for v in dense}
    elif mode == "normalized":
        r = {v: 1.0 for v in v_all}
    elif mode == "sparse":
        r = {s: 1.0 / n for s in out}
    else:
        r = {}
        for v in dense | set(out):
            r[v] = ((v in dense) + (v in out)) / n
    tele = (1 - d) if mode == "normalized" else (1 - d) / n
    for _ in range(steps):
        incoming = {}
        for s, t in edges:
            if s in r and (mode != "dense" or t in dense):
                incoming[t] = incoming.get(t, 0.0) + r[s] / out[s]
        if mode == "self_retaining":
            for v in r:
                if v in dense:
                    incoming[v] = incoming.get(v, 0.0) + r[v]
        if mode in ("standard", "normalized"):
            keep = v_all
        elif mode == "dense":
            keep = dense
        else:
            keep = set(incoming)
        r = {v: tele + d * incoming.get(v, 0.0) for v in keep}
    if mode == "normalized" and r:
        scale = len(r) / sum(r.values())
        r = {v: x * scale for v, x in r.items()}
    return r
