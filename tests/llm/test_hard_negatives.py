"""Hard negatives against a search through all rows."""

import numpy as np
import pytest

from stratus.llm import hard_negatives as module
from stratus.llm.hard_negatives import hard_negatives
from stratus.llm.split_tree import SplitTree


def plain(rows, anchors):
    """``rows`` as ``{id: (label, vector)}``."""
    found = set()
    for anchor in anchors:
        label, vector = rows[anchor]
        scored = sorted((-int(np.dot(vector, v)), id, other) for id, (other, v) in rows.items() if id != anchor)
        for best, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 50 * -best <= 100 * -s[0] <= 95 * -best]
            found |= {(anchor, positive, rank, s[1], -best, -s[0]) for rank, s in enumerate(fitting[:3], 1)}
    return found


def made_up(kind, count=900, size=6):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 60, (count, size))
    if kind == "clusters":
        vectors = rng.normal(0, 200, (12, size))[rng.integers(12, size=count)] + rng.normal(0, 8, (count, size))
    if kind == "copies":
        vectors[: count // 3] = vectors[0]
    return {int(i): (int(rng.integers(4)), v.astype(int).tolist()) for i, v in enumerate(vectors)}


@pytest.mark.parametrize("kind", ["random", "clusters", "copies"])
def test_equals_a_search_through_all_rows(spark, monkeypatch, kind):
    monkeypatch.setattr(module, "LEAF", 40)
    monkeypatch.setattr(module, "SAMPLE", 300)
    monkeypatch.setattr(module, "HELD", 50)
    rows = made_up(kind)
    table = spark.createDataFrame([(i, *r) for i, r in rows.items()], "id long, label long, vector array<long>")
    found = hard_negatives(table.repartition(5), "id % 50 = 0").collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain(rows, range(0, 900, 50))


def test_clusters_are_passed_over():
    rows = np.array([vector for _, vector in made_up("clusters").values()], float)
    tree = SplitTree(rows, (rows**2).sum(axis=1).max(), 0.05)
    tree.measure(rows)
    own = (rows[:50] ** 2).sum(axis=1)
    reached = tree.reached(rows[:50], 0.9 * own, 1.1 * own)
    leaves, scores = tree.leaves(rows), rows[:50] @ rows.T
    query, row = np.nonzero((scores >= 0.9 * own[:, None]) & (scores <= 1.1 * own[:, None]))
    assert reached[query, leaves[row]].all() and reached.mean() < 0.5


def test_odd_rows(spark):
    rows = [
        (0, 1, [5, 5], "x"), (0, 1, [5, 5], "x"), (0, 2, [9, 9], "x"), (1, 1, [4, 4], "x"), (2, 2, [4], "x"),
        (3, None, [5, 5], "x"), (None, 1, [5, 5], "x"), (4, 1, None, "x"), (5, 1, [], "x"), (6, 2, [3, 3], None),
        (50, 3, [1, 1], "alone with its label"), (100, 4, [1, 0], "x"), (101, 4, [-1, 0], "negative score"),
    ]
    table = spark.createDataFrame(rows, "id long, label long, vector array<long>, leaf string")
    found = hard_negatives(table, "id % 50 = 0").collect()
    single = {0: (1, [5, 5]), 1: (1, [4, 4]), 2: (2, [4, 0]), 6: (2, [3, 3]), 50: (3, [1, 1]), 100: (4, [1, 0]), 101: (4, [-1, 0])}
    assert set(map(tuple, found)) == plain(single, [0, 50, 100]) and found
    assert hard_negatives(table.limit(0), "id % 50 = 0").count() == 0


def test_queries_are_not_sent_whole_to_every_task(spark):
    rows = [(i, label, vector) for i, (label, vector) in made_up("random").items()]
    index = module.build_index(spark.createDataFrame(rows, "id long, label long, vector array<long>"))
    ends = "-10000000L as low", "10000000L as high", "0L as tag"
    found = module.search(index, index.rows.where("id % 50 = 0").selectExpr("*", *ends), 5, same=True)
    assert len(found.collect()) == 90
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
