"""Hard negatives equal a search of all pairs, ties and awkward rows included."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tillwise.llm import hard_negatives as H

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string"


def brute_force(rows, anchors):
    usable = {}
    for key, vector, label, _ in rows:
        if label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            row = (str(label), [math.floor(256 * x) for x in vector])
            usable[key] = min(usable.get(key, row), row)
    found = []
    for anchor in sorted(set(anchors) & set(usable)):
        label, vector = usable[anchor]
        others = [
            (-sum(a * b for a, b in zip(vector, other, strict=True)), key, kind == label)
            for key, (kind, other) in usable.items()
            if key != anchor and len(other) == len(vector)
        ]
        others.sort()
        for positive, key, _ in [one for one in others if one[2]][:5]:
            near = [one for one in others if not one[2] and 80 * -positive <= 100 * -one[0] <= 100 * -positive][:5]
            found += [(anchor, key, rank, other, -positive, -score) for rank, (score, other, _) in enumerate(near, 1)]
    return found


@pytest.mark.parametrize("block_rows", [37, 8192])
def test_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(H, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(H, "ANCHORS_AT_ONCE", 20)
    draw = np.random.default_rng(7)
    rows = [(i, [float(x) for x in draw.normal(0, 0.3, 6).round(1)], int(draw.integers(0, 3)), "x") for i in range(400)]
    rows += [(400 + i, [0.5, -0.25, 0.0, 0.1, 0.0, 0.0], i % 2, "x") for i in range(40)]  # ties
    rows += rows[:5]
    rows += [
        (900, None, 1, ""), (901, [], 1, ""), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, ""), (903, [math.nan] * 6, 1, ""),
        (904, [math.inf] * 6, 1, ""), (905, [1.0] * 6, None, ""), (906, [0.0] * 6, 1, ""), (907, [1.0, 1.0], 1, ""), (908, [1.0, 0.9], 2, ""), (909, [1.0, 1.0], 1, ""),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    anchors = [*range(0, 440, 10), 900, 905, 906, 907, 9999]
    found = H.hard_negatives(table, spark.createDataFrame([(i,) for i in anchors], "vec_id bigint"))
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, anchors))


def test_the_search_stops_early():
    """Rows that no list has near its top are never scored."""
    vectors = np.zeros((5000, 4), np.int64)
    vectors[:, 0] = np.arange(5000)
    lists = H.SortedLists(np.arange(5000), vectors)
    scored = []
    lists.vectors = type("Counted", (np.ndarray,), {"__matmul__": lambda self, other: scored.append(len(self)) or np.asarray(self) @ other})(
        vectors.shape, np.int64, vectors
    )
    (best,) = lists.best(np.array([3, 0, 0, 0]), [H.Wanted(np.ones(5000, bool))], 5)
    assert best == [(3 * (4999 - i), 4999 - i) for i in range(5)]
    assert sum(scored) < 200


def test_lists_are_left_where_scoring_the_rest_costs_less():
    """Among evenly spread vectors of many dimensions no threshold falls soon enough to end the search."""
    vectors = np.random.default_rng(3).integers(-100, 100, (4000, 64))
    lists = H.SortedLists(np.arange(4000), vectors)
    read = []
    lists.order = type("Counted", (np.ndarray,), {"__getitem__": lambda self, at: read.append(1) or np.asarray(self)[at]})(
        vectors.shape, np.int64, np.argsort(vectors, axis=0, kind="stable")
    )
    (best,) = lists.best(vectors[0], [H.Wanted(np.ones(4000, bool))], 5)
    scores = vectors @ vectors[0]
    assert best == [(int(scores[row]), int(row)) for row in np.lexsort((np.arange(4000), -scores))[:5]]
    assert len(read) <= 2


def test_scores_too_large_for_floats(spark):
    """Scores above 2^53 that differ by less than a float can tell."""
    draw = np.random.default_rng(5)
    rows = [(i, [250_000 + int(x) / 256 for x in draw.integers(0, 3, 6)], i % 2, "x") for i in range(60)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = H.hard_negatives(table, table.filter("vec_id % 10 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, range(0, 60, 10)))


def test_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert H.hard_negatives(table, table).count() == 0
