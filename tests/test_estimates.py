"""Approximate distinct guests and stay-night quantiles against exact, brute-force answers."""

from __future__ import annotations

import math

import pytest
from compare import duckdb_on

from staylens.plans import monitoring
from staylens.plans.duckdb_sql import EXACT_DISTINCT_GUESTS_SQL, STAY_NIGHTS_PER_HOTEL_SQL


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_guests_within_five_percent(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {r["hotel_id"]: r for r in monitoring.approx_distinct_guests(spark, folder).collect()}
    exact = {r[0]: r for r in duckdb_on(folder).sql(EXACT_DISTINCT_GUESTS_SQL).fetchall()}
    assert set(got) == set(exact)
    for hotel, (_, bookings, guests) in exact.items():
        assert got[hotel]["bookings"] == bookings
        assert abs(got[hotel]["guests"] - guests) <= 0.05 * guests


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_night_quantiles_within_rank_error(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {r["hotel_id"]: r for r in monitoring.approx_stay_nights_quantiles(spark, folder).collect()}
    exact = {r[0]: r[1] for r in duckdb_on(folder).sql(STAY_NIGHTS_PER_HOTEL_SQL).fetchall()}
    assert set(got) == set(exact)
    for hotel, nights in exact.items():
        n = len(nights)
        assert got[hotel]["stays"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            value = got[hotel][col]
            # Ranks (1-based) at which this value sits in the sorted list.
            ranks = [i + 1 for i, v in enumerate(nights) if v == value]
            assert ranks, (hotel, col, value)
            assert min(abs(r - target) for r in ranks) <= slack, (hotel, col)
