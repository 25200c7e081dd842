"""Differences between known and new rows against a direct computation."""

from __future__ import annotations

import numpy as np
import pytest

from stackframe.operators.drift import drift


def _direct(known, new, number):
    a, b = ([v for v in side if v is not None] for side in (known, new))
    values = sorted({*a, *b})
    if not a or not b:
        distance = None
    elif number:
        distance = max(abs(np.mean([x <= v for x in a]) - np.mean([x <= v for x in b])) for v in values)
    else:
        distance = sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in values) / 2
    return (len(a), len(b), 1 - len(a) / len(known), 1 - len(b) / len(new), distance, sum(v not in a for v in b) / len(b) if b else None)


def test_numbers_texts_nulls_and_columns_without_values(spark):
    rng = np.random.default_rng(0)

    def rows(n, shift):
        return [(k, None if k % 7 == 0 else float(round(rng.normal(shift), 1)), None, "xyz"[rng.integers(0, 2) + (shift > 0)] if k % 5 else None, "" if k % 2 else " ") for k in range(n)]

    sides = [rows(211, 0.0), rows(97, 0.5)]
    known, new = (spark.createDataFrame(side, "id long, a double, b int, c string, d string") for side in sides)
    found = {r.feature: tuple(r)[1:] for r in drift(known, new, "id", ["a", "b"], ["c", "d"]).collect()}
    assert set(found) == set("abcd")
    for k, name in enumerate("abcd", start=1):
        want = _direct(*([r[k] for r in side] for side in sides), name in "ab")
        for got, value in zip(found[name], want, strict=True):
            assert got == value if value is None else got == pytest.approx(value, abs=1e-12)


def test_no_rows_on_one_side(spark):
    known = spark.createDataFrame([(1, 2.0)], "id long, a double")
    row = drift(known, known.limit(0), "id", ["a"], []).first()
    assert tuple(row) == ("a", 1, 0, 0.0, None, None, None)
