"""Scalar helpers against plain-Python references on small built rows, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from vintagekit.functions import (
    digits_only_bigint, div_round_half_up, is_number_text, parse_http_date, parse_iso_instant, pipe_sha256,
    round_text_half_up,
)


def test_iso_instants(spark):
    cases = {
        "2023-01-19T07:14:33+00:00": dt.datetime(2023, 1, 19, 7, 14, 33),
        "2023-01-19 07:14:33Z": dt.datetime(2023, 1, 19, 7, 14, 33),
        "2023-01-19T07:14:33.250+02:00": dt.datetime(2023, 1, 19, 5, 14, 33, 250000),
        "2023-01-19T07:14:33": dt.datetime(2023, 1, 19, 7, 14, 33),
        "2023-01-19T07:14:33-05:30": dt.datetime(2023, 1, 19, 12, 44, 33),
        "2023-01-19": None,
        " 2023-01-19T07:14:33Z": None,
        "2023-13-19T07:14:33Z": None,
        "not a time": None,
        "2023-01-19T07:14:33+0000": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.t for r in df.select("s", parse_iso_instant("s").alias("t")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_http_dates(spark):
    cases = {
        "Mon, 25 May 2026 22:54:24 GMT": dt.datetime(2026, 5, 25, 22, 54, 24),
        "  Tue, 06 Jun 2023 09:24:45 GMT  ": dt.datetime(2023, 6, 6, 9, 24, 45),
        "Wed, 14 Jan 2026 13:30:47 UTC": dt.datetime(2026, 1, 14, 13, 30, 47),
        "Wed, 14 Jan 2026 13:30:47 +0200": dt.datetime(2026, 1, 14, 11, 30, 47),
        "Wed, 14 Jan 2026 13:30:47 -0130": dt.datetime(2026, 1, 14, 15, 0, 47),
        "Wed, 14 Jan 2026 13:30:47": dt.datetime(2026, 1, 14, 13, 30, 47),
        "Fri, 14 JAN 2026 13:30:47 gmt": dt.datetime(2026, 1, 14, 13, 30, 47),
        "14 Jan 2026 13:30:47 GMT": dt.datetime(2026, 1, 14, 13, 30, 47),
        "Wed, 31 Feb 2026 13:30:47 GMT": None,
        "Wed, 14 Foo 2026 13:30:47 GMT": None,
        "not-a-date": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_http_date("s").alias("t")).collect()}
    assert got == cases


def _half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("scale,mult", [(2, 100), (1, 100), (1, 1)])
def test_ratio_rounding_is_exact(spark, scale, mult):
    pairs = [(1, 8), (-1, 8), (5, 2000), (-5, 2000), (2, 3), (1, 3), (-2, 3), (12345678901, 7), (0, 5), (3, 0),
             (None, 4), (7, None), (1005, 100000), (-1005, 100000), (999999999999, 1)]
    df = spark.createDataFrame([(a, b) for a, b in pairs], "a bigint, b bigint")
    out = df.select("a", "b", div_round_half_up(F.col("a"), F.col("b"), scale, multiplier=mult).alias("r")).collect()
    for r in out:
        if r.a is None or r.b is None or r.b == 0:
            assert r.r is None
        else:
            assert r.r == _half_up(Decimal(mult) * Decimal(r.a) / Decimal(r.b), scale), (r.a, r.b)


def test_ratio_of_decimals(spark):
    df = spark.createDataFrame([(Decimal("52.300"), Decimal("820.100")), (Decimal("0.050"), Decimal("1.000"))],
                               "a decimal(18,3), b decimal(18,3)")
    got = [r.r for r in df.select(div_round_half_up(F.col("a"), F.col("b"), 1, multiplier=100).alias("r")).collect()]
    assert got == [Decimal("6.4"), Decimal("5.0")]


def test_numeric_text(spark):
    texts = ["2020", "2020.0", "2020.5", "-2.5", "+3", ".5", "5.", "1e3", " 42", "42 ", "", "12.3456", None,
             "99999999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", is_number_text("t").alias("ok"), round_text_half_up("t", 0).alias("r0"),
                     round_text_half_up("t", 3).alias("r3"), digits_only_bigint("t").alias("d")).collect()
    for r in rows:
        ok = r.t is not None and __import__("re").fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", r.t) is not None
        assert r.ok == ok, r.t
        if ok and len(r.t.split(".")[0].lstrip("+-")) <= 20:
            assert r.r0 == _half_up(Decimal(r.t), 0)
            assert r.r3 == _half_up(Decimal(r.t), 3)
        elif not ok:
            assert r.r0 is None
        digits = r.t is not None and r.t.isascii() and r.t.isdigit() and int(r.t) < 2 ** 63
        assert r.d == (int(r.t) if digits else None), r.t


def test_pipe_hash_matches_python(spark):
    import hashlib

    rows = [("Mont Brûlé, Valdoria", "2021S0503219", "2020.0", "6.70", "Persons"),
            ("a|b", "x", "", "1", "u"), (None, "x", "1", "2", "u")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    got = [r.h for r in df.select(pipe_sha256("a", "b", "c", "d", "e").alias("h")).collect()]
    want = [hashlib.sha256("|".join(r).encode()).hexdigest() if None not in r else None for r in rows]
    assert got == want
