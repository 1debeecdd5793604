"""Scalar helpers: exact rounding, fixed-point text, ISO time, JSON layout."""

import datetime as dt
import json
import random

from riskwire.functions.jsonfmt import json_object
from riskwire.functions.numeric import fixed_point, round_half_even


def _tie_heavy(n, places, seed=7):
    rng = random.Random(seed)
    vals = [0.125, 2.675, 0.0005, 1.005, 0.0015, 2.5, 3.5, 0.5, 1234.5675, 10.005, 0.0]
    for _ in range(n):
        cents = rng.randint(0, 10_000_000)
        vals.append(cents / 10 ** (places + 1) + (5 / 10 ** (places + 1) if rng.random() < 0.5 else 0))
        vals.append(rng.uniform(0, 5000))
    return vals


def test_round_half_even_matches_python(spark):
    for places in (0, 2, 3):
        vals = _tie_heavy(3000, places)
        df = spark.createDataFrame([(v,) for v in vals], "x double")
        got = [r[0] for r in df.select(round_half_even("x", places)).collect()]
        assert got == [round(v, places) for v in vals]


def test_fixed_point_matches_python_format(spark):
    for places in (0, 2):
        vals = _tie_heavy(2000, places) + [169454.4999, 8473.5, 1e9 + 0.5]
        df = spark.createDataFrame([(v,) for v in vals], "x double")
        got = [r[0] for r in df.select(fixed_point("x", places)).collect()]
        assert got == [f"{v:.{places}f}" for v in vals]


def test_json_layout_matches_python(spark):
    # Values made up for the test, with non-ASCII text, nulls and odd doubles.
    rows = [
        ("T1", "Zürich Café 😀", 100.0, 1793577492128, True, None, 1e-05),
        ("T2", "plain", 0.01, 0, False, "x\"y\\z\n", 12345678901234567.0),
        (None, "", 2.675, -5, None, "tab\t", 0.1),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c double, d long, e boolean, f string, g double")
    got = [r[0] for r in df.select(json_object(df.columns)).collect()]
    want = [json.dumps(dict(zip(df.columns, r))) for r in rows]
    assert got == want
