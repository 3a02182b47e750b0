"""Scalar helpers: number text, string hash, splitting, UTF-16 length."""

from __future__ import annotations

import pytest

from eventide.functions import scalars as S


@pytest.mark.parametrize("x,text", [
    (65.0, "65.0"), (1e7, "1.0E7"), (1.5e-4, "1.5E-4"), (0.001, "0.001"),
    (9999999.0, "9999999.0"), (1e23, "1.0E23"), (-0.0, "-0.0"), (0.0, "0.0"),
    (35.80018327300259, "35.80018327300259"), (-3.5, "-3.5"), (123456.789, "123456.789"),
    (0.00099, "9.9E-4"), (-1.25e-7, "-1.25E-7"),
])
def test_shortest_text(x, text):
    assert S._shortest_text(x) == text


def java_hash(s: str) -> int:
    h = 0
    b = s.encode("utf-16-be")
    for i in range(0, len(b), 2):
        h = (31 * h + int.from_bytes(b[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_split_and_length(spark):
    df = spark.createDataFrame([("a##b#",), ("#",), ("",), (" x\ty ",)], "s string")
    got = {r["s"]: r["p"] for r in df.select(
        "s", S.split_keep_leading("s", "#").alias("p")).collect()}
    assert got == {"a##b#": ["a", "", "b"], "#": [], "": [""], " x\ty ": [" x\ty "]}
    ws = df.select(S.split_keep_leading("s", S.ASCII_WHITESPACE_PATTERN).alias("p")).collect()
    assert ws[3]["p"] == ["", "x", "y"]
    n = spark.createDataFrame([("a\U0001F600b",)], "s string").select(
        S.utf16_length("s").alias("n")).first()["n"]
    assert n == 4
