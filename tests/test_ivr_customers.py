"""Linked calls: against union-find in plain Python, on long chains and on rows without identifiers."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tabkit.operators.components import connected_groups
from tabkit.plans.ivr_customers import customers, ivr_customers
from tests.oracle import duckdb_result


def smallest_linked(links):
    """Each row's smallest linked row, by union-find."""
    above = {}

    def top(x):
        while above.setdefault(x, x) != x:
            above[x] = above[above[x]]
            x = above[x]
        return x

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        above[b] = a
    return {x: top(x) for x in list(above)}


@pytest.mark.parametrize("kind", ["random", "chain", "star"])
def test_groups_equal_union_find(spark, kind):
    rng = np.random.default_rng(9)
    order = rng.permutation(300).tolist()
    links = {
        "random": [tuple(map(int, rng.integers(0, 300, 2))) for _ in range(160)],
        "chain": list(zip(order[:-1], order[1:])),
        "star": [(150, i) for i in range(300)],
    }[kind]
    df = spark.createDataFrame([*links, (None, 5), (6, None)], "a int, b int")
    got = {r.member: r.group for r in connected_groups(df).collect()}
    assert got == {x: low for x, low in smallest_linked(links).items() if x != low}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_customers_equal_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    steps = duckdb_result(folder, "SELECT DISTINCT ivr_id, document_identification AS d, billing_account_id AS a FROM ivr_steps")
    links = [(r.ivr_id, r.ivr_id) for r in steps.itertuples()]
    for kind in ("d", "a"):
        named = steps[steps[kind].fillna("").str.strip() != ""]
        links += zip(named.ivr_id, named.groupby(kind).ivr_id.transform("first"))
    expected = smallest_linked(links)
    sizes = Counter(expected.values())
    got = ivr_customers(spark, folder).toPandas()
    assert got.ivr_id.is_unique
    assert dict(zip(got.ivr_id, got.customer_id)) == expected
    assert (got.calls == got.customer_id.map(sizes)).all()


def test_identifiers(spark):
    """Made-up steps: equal texts link only as the same kind of identifier, and blanks never do."""
    rows = [("1", "X", None), ("2", None, "X"), ("3", " ", ""), ("4", " ", ""), ("5", "X", "Y"), ("6", "Z", "Y"), ("6", None, None), (None, "Z", "Y")]
    steps = spark.createDataFrame(rows, "ivr_id string, document_identification string, billing_account_id string")
    got = {r.ivr_id: (r.customer_id, r.calls) for r in customers(steps).collect()}
    assert got == {"1": ("1", 3), "5": ("1", 3), "6": ("1", 3), "2": ("2", 1), "3": ("3", 1), "4": ("4", 1)}
    assert customers(steps.limit(0)).count() == 0
