"""Runs of close ids over small id buckets equal a plain sorted scan."""

from __future__ import annotations

import random

import pytest

from deskline.operators.common import gap_islands


def scan(rows, gap):
    out = []
    for g in sorted({r[0] for r in rows}):
        reach, start = None, None
        for lo, hi in sorted((lo, hi) for gg, lo, hi in rows if gg == g):
            if reach is None or lo > reach + gap:
                start = lo
            reach = hi if reach is None else max(reach, hi)
            out.append((g, lo, hi, start))
    return sorted(out)


@pytest.mark.parametrize("spans", [[0], [0, 0, 5, 40, 200]])
def test_islands_equal_sorted_scan(spark, spans):
    rng = random.Random(7)
    rows = []
    for g in ["hot", "b", "c"]:
        for _ in range(600 if g == "hot" else 50):
            lo = rng.randint(0, 3000)
            rows.append((g, lo, lo + rng.choice(spans)))
    df = spark.createDataFrame(rows, "g string, lo long, hi long")
    if spans == [0]:
        got = gap_islands(df.select("g", "lo"), "g", "lo", "lo", 10, width=64).collect()
        got = sorted((r["g"], r["lo"], r["lo"], r["island"]) for r in got)
    else:
        got = sorted((r["g"], r["lo"], r["hi"], r["island"]) for r in gap_islands(df, "g", "lo", "hi", 10, width=64).collect())
    assert got == scan(rows, 10)
