"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, duck_rows):
    def key(r):
        return tuple((x is None, str(x)) for x in r)
    left = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=key)
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=key)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), (a, b)
