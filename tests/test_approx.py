"""Approximate reports against exact brute-force answers, and the forecast
against a plain least-squares fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from periodmart.operators.sketches import customer_sketches
from periodmart.plans import approx, forecast
from periodmart.plans.layers import Layers


@pytest.fixture(scope="module")
def lay(spark, data_dir):
    return Layers.read(spark, f"{data_dir}/sf0.01")


def test_distinct_customers_within_three_percent(lay):
    phones = lay.curated.where("phone IS NOT NULL AND phone <> ''")
    exact = {r[0]: r[1] for r in phones.groupBy("_period").agg(F.count_distinct("phone")).collect()}
    exact[None] = phones.select("phone").distinct().count()
    got = {r[0]: r[1] for r in approx.approx_distinct_customers(customer_sketches(lay.curated)).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.03 * v, (k, got[k], v)


def test_quantiles_within_rank_error(lay):
    values = {}
    for r in lay.curated.where("amount_total IS NOT NULL").select("_period", "amount_total").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.approx_amount_quantiles(lay.curated).collect():
        xs = sorted(values[r[0]])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = max(1, int(np.floor((q - 0.01) * n))), min(n, int(np.ceil((q + 0.01) * n)))
            assert v in xs[lo - 1 : hi], (r[0], q, v)


def test_heavy_hitters_match_exact_counts(lay):
    got = {r.phone: r.records for r in approx.approx_top_customers(lay.snapshot).collect()}
    from periodmart.functions.columns import phone, trim_spaces
    from periodmart.spec import CANCELLATIONS as SPEC

    p = phone(trim_spaces(SPEC.phone_field), SPEC)
    total = lay.snapshot.count()
    exact = {r[0]: r[1] for r in lay.snapshot.select(p.alias("p")).where("p <> ''").groupBy("p").count().collect()}
    must = {k for k, v in exact.items() if v >= 0.011 * total}
    assert must <= set(got)
    for k, v in got.items():
        assert exact[k] >= 0.009 * total and abs(v - exact[k]) <= 0.001 * total


def test_heavy_hitters_from_merged_sketches(spark):
    # Made-up keys: one holds 5% of rows, one 2%, the rest are spread thin.
    rows = [("hot",)] * 5000 + [("warm",)] * 2000 + [(f"k{i % 9000}",) for i in range(90000)] + [(None,)] * 1500 + [("",)] * 1500
    df = spark.createDataFrame(rows, "phone string").withColumn("part", F.monotonically_increasing_id() % 7)
    found = approx.heavy_hitters(df, "phone", 0.01, group="part")
    got = {r.phone: r.records for r in found.collect()}
    assert set(got) == {"hot", "warm"} and abs(got["hot"] - 5000) <= 100 and abs(got["warm"] - 2000) <= 100
    assert "hashpartitioning(phone" not in found._jdf.queryExecution().toString()
    assert approx.heavy_hitters(df.limit(0), "phone", group="part").collect() == []


def test_forecast_matches_least_squares(lay):
    series = forecast.channel_series(lay.fact, lay.dim("dim_channel")).collect()
    out = {r.channel: r for r in forecast.forecast_next(
        lay.fact.sparkSession.createDataFrame(series)).collect()}
    last_t = max(r.t for r in series)
    for ch in out:
        pts = sorted((r.t, r.events) for r in series if r.channel == ch)
        if len(pts) < 2:
            continue
        b, a = np.polyfit([t for t, _ in pts], [e for _, e in pts], 1)
        assert out[ch].events_forecast == pytest.approx(max(0.0, a + b * (last_t + 1)), abs=0.01)
