"""Connected components against a union-find over the same edges."""

import os

from kerbside.operators.linkage import connected_components
from kerbside.plans.patients import linkage_edges, patient_record_linkage_components
from kerbside.sources.extracts import read_extract


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(c), len(c)) for c in comps.values() for n in c}


def test_chain_needs_several_rounds(spark):
    # A chain 1-2-3-...-8 through alternating keys, and a singleton.
    edges = [(i, f"k{i // 2}") for i in range(1, 9)] + [(i, f"j{(i + 1) // 2}") for i in range(1, 9)]
    nodes = spark.createDataFrame([(i,) for i in range(1, 10)], "node long")
    e = spark.createDataFrame(edges, "node long, key string")
    got = {r.node: (r.component_id, r.component_size) for r in connected_components(nodes, e).collect()}
    assert got == union_find(range(1, 10), edges)


def test_patient_linkage_matches_union_find(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = read_extract(spark, sf, "patients").select("patientid", "patientlinkid", "medicare_no")
    nodes = [r[0] for r in df.select("patientid").distinct().collect()]
    edges = [tuple(r) for r in linkage_edges(df).collect()]
    want = union_find(nodes, edges)
    got = {r.patientid: (r.component_id, r.component_size)
           for r in patient_record_linkage_components(spark, sf).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_long_chain_collapses_to_its_smallest_id(spark):
    # Records 0..99 linked in a shuffled chain: consecutive ids share one key.
    order = list(range(100))
    order = order[::2] + order[1::2]
    edges = [(a, f"k{i}") for i, (a, b) in enumerate(zip(order, order[1:]))] + \
            [(b, f"k{i}") for i, (a, b) in enumerate(zip(order, order[1:]))]
    nodes = spark.createDataFrame([(i,) for i in range(100)], "node long")
    got = {r.node: (r.component_id, r.component_size) for r in
           connected_components(nodes, spark.createDataFrame(edges, "node long, key string")).collect()}
    assert got == {i: (0, 100) for i in range(100)}
