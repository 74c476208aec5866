"""Distances between sources, against SQL and plain loops."""

import os

import duckdb
import numpy as np
import pytest

from compare import assert_same_rows
from conftest import data_dir
from wageline.llm import divergence


def by_sql(documents):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM {documents}")
    return con.sql(divergence.SOURCE_DIVERGENCE_SQL).fetchall()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_divergence_is_that_of_sql(spark, name, monkeypatch):
    monkeypatch.setattr(divergence, "SLICE_ROWS", 5000)
    found = divergence.source_divergence_query(spark, data_dir(name)).collect()
    assert_same_rows(found, by_sql(f"'{os.path.join(data_dir(name), 'documents.parquet')}'"))


def test_odd_documents(spark, tmp_path):
    rows = [("en", "a", "Tree tree É"), ("en", None, "tree-é x9y"), ("en", "", None), ("en", "b", ""), (None, "c", "12 34")] * 12
    rows += [("xx", "a", "only once"), ("xx", "b", "z" * 3_000_000 + " tree" * 9), (None, None, None)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "lang string, source string, text string, term string")
    frame.write.parquet(f"{tmp_path}/documents")
    found = divergence.source_divergence(frame).collect()
    assert_same_rows(found, by_sql(f"'{tmp_path}/documents/*.parquet'"))
    assert {(r.item, r.value) for r in found if r.lang == "xx"} == {("a", 0), ("b", 0)}
    assert divergence.source_divergence(frame.limit(0)).count() == 0


def test_pairs_are_priced_as_by_a_loop():
    rnd = np.random.default_rng(3)
    for size in (0, 1, 70, 3000):
        sides = []
        for n in (size, 900):
            ids = np.sort(rnd.choice(5000, n, replace=False))
            sides.append((ids, rnd.integers(1, 10 ** 9, n), int(rnd.integers(1, 50))))
        shares = [dict(zip(ids.tolist(), p.tolist())) for ids, p, _ in sides]
        either = shares[0].keys() | shares[1].keys()
        pairs = [[s.get(t, side[2]) for s, side in zip(shares, sides)] for t in either]
        expected = sum((p - q) ** 2 // (p + q) for p, q in pairs), len(either)
        assert divergence.price_pair(*sides) == divergence.price_pair(*sides[::-1]) == expected
