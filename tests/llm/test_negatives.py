"""Hard negatives against plain loops over all pairs."""

import numpy as np
from pyspark.sql import functions as F

from wageline.llm import negatives


def by_loops(rows, is_anchor):
    """rows: {id: (label, whole-number vector)}"""
    out = []
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][1], rows[b][1]))
    for a in filter(is_anchor, rows):
        ranked = sorted((-score(a, i), i) for i in rows if i != a)
        for s, p in [x for x in ranked if rows[x[1]][0] == rows[a][0]][:negatives.POSITIVES]:
            near = [(t, n) for t, n in ranked if rows[n][0] != rows[a][0] and 80 * -s <= 100 * -t <= 100 * -s]
            out += [(a, p, rank, n, -s, -t) for rank, (t, n) in enumerate(near[:negatives.NEGATIVES], 1)]
    return sorted(out)


def test_negatives_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "CANDIDATES", 50)
    monkeypatch.setattr(negatives, "ANCHORS", 7)
    rnd = np.random.default_rng(5)
    centres = rnd.normal(size=(6, 13))
    rows = [(n, int(rnd.integers(0, 4)), (centres[n % 6] + rnd.normal(size=13) * 0.3).round(1).tolist()) for n in range(400)]
    rows += [(n + 400, n % 2, rows[0][2]) for n in range(30)]  # ties
    rows += [(1000, 9, [1.0] * 13), (1005, 0, []), (1010, 1, [1.0, 2.0]), (1015, 1, [300.0] * 13)]
    odd = [(5, None, [1.0]), (2000, 1, None), (2005, 1, [None]), (2010, 1, [float("nan")]), (2015, 1, [float("-inf")]), (None, 1, [1.0])]
    frame = spark.createDataFrame([(*r, 1) for r in [*rows, *odd, *rows[:40]]], "vec_id long, label int, embedding array<double>, id int")
    found = negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0).collect()
    whole = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows}
    assert sorted(map(tuple, found)) == by_loops(whole, lambda i: i % 5 == 0)
    assert negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_packed_components_come_back():
    rnd = np.random.default_rng(8)
    for top in (1, 2, 300, 1 << 20):
        vectors = rnd.integers(-top, top, (33, 19))
        planes = negatives.bit_planes(vectors)
        assert (negatives._vectors(planes)[:, :19] == vectors).all()
        assert (negatives.scores(negatives.subset_sums(vectors[:9]), planes) == vectors @ vectors[:9].T).all()
