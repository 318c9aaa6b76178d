"""Co-defendant networks against a union-find over the same links; code pairs against DuckDB."""

import os

import pytest

from cohortlens.plans import reference_sql as S
from cohortlens.plans import reports as R
from frames import assert_same_rows, duckdb_result


def union_find_groups(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, c in links:
        a, b = find(("d", d)), find(("c", c))
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for d, _ in links:
        members.setdefault(find(("d", d)), set()).add(d)
    out = {}
    for ds in members.values():
        if len(ds) > 1:
            for d in ds:
                out[d] = (min(ds), len(ds))
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_codefendant_groups_match_union_find(spark, data_root, sf):
    source = os.path.join(data_root, sf)
    got = {r.Defendant_ID: (r.group_id, r.group_size) for r in R.codefendant_groups(spark, source).collect()}
    links = [(r.Defendant_ID, r.CaseNumber) for r in R.load_prepared(spark, source).select("Defendant_ID", "CaseNumber").distinct().collect()]
    assert got == union_find_groups(links)


def test_components_follow_long_chains(spark):
    from cohortlens.operators.graph import connected_components

    # A path d0 - h0 - d1 - h1 - ... - d29 and a separate pair.
    links = [(f"d{i:02d}", f"h{i}") for i in range(29)] + [(f"d{i + 1:02d}", f"h{i}") for i in range(29)]
    links += [("x1", "k"), ("x2", "k")]
    df = spark.createDataFrame(links, "node string, hub string")
    got = {r.node: r.component for r in connected_components(df, "node", "hub").collect()}
    assert {v for k, v in got.items() if k.startswith("d")} == {"d00"}
    assert got["x1"] == got["x2"] == "x1"


def test_cooccurrence_matches_sql(spark, sf001):
    assert_same_rows(R.statute_cooccurrence_pairs(spark, sf001), duckdb_result(sf001, S.STATUTE_COOCCURRENCE_PAIRS_SQL))


def test_component_sizes(spark):
    from cohortlens.operators.graph import sized_components

    star = [(0, i) for i in range(1, 200)] + [(300, 301), (400, 400)]
    got = {r.node: (r.component, r.size) for r in sized_components(spark.createDataFrame(star, "a long, b long"), "a", "b").collect()}
    assert got == {i: (0, 200) for i in range(200)} | {300: (300, 2), 301: (300, 2), 400: (400, 1)}
