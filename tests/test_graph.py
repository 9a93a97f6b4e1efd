"""Iterative graph operators against brute force."""

import random

from intakeflow.operators.graph import connected_components, follow_parents


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(n, f"k{rnd.randint(0, 30)}") for n in range(80) for _ in range(rnd.randint(1, 2))]
    edges += [(n, "hot") for n in range(0, 80, 9)]  # one key shared by many nodes
    got = {r.n: r.component for r in connected_components(spark.createDataFrame(edges, "n int, k string"), "n", "k").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for n, k in edges:
        a, b = find(("n", n)), find(("k", k))
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n, _ in edges:
        groups.setdefault(find(("n", n)), set()).add(n)
    want = {n: min(members) for members in groups.values() for n in members}
    assert got == want


def test_follow_parents_with_cycle_and_dangling(spark):
    rows = [
        ("t", 1, "1", None, False), ("t", 2, "2", 1, True), ("t", 3, "3", 2, True),
        ("t", 4, "4", None, True),                       # names a parent that does not exist
        ("t", 5, "5", 6, True), ("t", 6, "6", 5, True),  # a loop
    ]
    df = spark.createDataFrame(rows, "txn string, id int, name string, parent int, has_parent_ref boolean")
    got = {r.id: ("/".join(r.path), r.top, r.broken) for r in follow_parents(df, ["txn"]).collect()}
    assert got[3] == ("1/2/3", 1, False)
    assert got[1] == ("1", 1, False)
    assert got[4] == ("4", 4, True)
    assert got[5] == ("6/5", 6, True)
