"""Forecast, changes and variants on made-up figures worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from periodmart.plans import audits, forecast, reports
from periodmart.plans.layers import Layers
from periodmart.sources import landing
from tests.feeds import feed


def test_events_without_channel_are_forecast(spark):
    periods = ["2025-01", "2025-02", "2025-03"]
    facts = spark.createDataFrame([(p, "k", Decimal("2.00")) for p in periods for _ in range(5)], "_period string, sk_channel string, amount_total decimal(18,2)")
    dim = spark.createDataFrame([(p, "k", None) for p in periods], "_period string, sk_channel string, channel string")
    found = forecast.forecast_cancellations(facts, dim).collect()
    assert [(r.channel, r.forecast_period, r.events_forecast, r.amount_forecast) for r in found] == [(None, "2025-04", 5.0, Decimal("10.00"))]


def test_change_below_a_half_is_rounded_down(spark):
    rows = [("2025-01", 1000, Decimal("10000000.00")), ("2025-02", 877, Decimal("11234499.96")), ("2025-03", 1754, Decimal("0.00"))]
    kpis = spark.createDataFrame(rows, "_period string, events long, amount_total decimal(28,2)")
    found = {r._period: (r.events_change_pct, r.amount_change_pct) for r in reports.period_kpi_change(kpis).collect()}
    assert found == {"2025-01": (None, None), "2025-02": (-12.3, 12.34), "2025-03": (100.0, -100.0)}


def test_other_spelling_of_an_amount_is_no_correction(spark):
    made = [(1, "a", "10,50"), (2, "a", "10.50"), (1, "b", "3"), (2, "b", "4"), (1, "c", None), (2, "c", "1"), (2, "d", "5"),
            (1, "e", "1"), (1, "e", "2"), (2, "e", "3")]
    rows = [("2025-03", delivery, who, "05/03/2025", "10:00", None, amount) for delivery, who, amount in made]
    recs = spark.createDataFrame(rows, "period string, delivery int, TELF_CLIENTE string, FECHA string, HORA string, CLIENTE string, MONTO_TOTAL string")
    found = {r.TELF_CLIENTE: (r.previous, r.previous_amount, r.amount, r.difference) for r in audits.amount_corrections(recs).collect()}
    assert found == {"b": (1, Decimal(3), Decimal(4), Decimal(1)), "c": (1, None, Decimal(1), Decimal(1))}


def test_channel_spellings_are_grouped(spark):
    names = ["Web", "web ", "WEB", "Web", "Tienda  Norte", "tienda norte", "Kiosk", None, " "]
    curated = spark.createDataFrame([("2025-03", n) for n in names] + [("2025-04", "Web")], "_period string, channel string")
    found = sorted((r._period, r.spellings, r.rows) for r in reports.channel_variants(curated).collect())
    assert found == [("2025-03", ["Tienda  Norte", "tienda norte"], 2), ("2025-03", ["WEB", "Web", "web "], 4)]


def test_corrections_are_found_in_one_shuffle_without_sorting(spark):
    # Made-up records: one amount appears, one changes and one stays unknown.
    head = "TELF_CLIENTE\tFECHA\tHORA\tCLIENTE\tMONTO_TOTAL"
    first = ["911111111\t01/03/2025\t\tA\t", "922222222\t01/03/2025\t10:00\t\t5", "933333333\t01/03/2025\t10:00\tC\t"]
    second = ["911111111\t01/03/2025\t\tA\t7", "922222222\t01/03/2025\t10:00\t\t6", "933333333\t01/03/2025\t10:00\tC\tx"]
    files = [{"id": n, "period": "2025-03", "delivery": n, "lines": [head, *rows]} for n, rows in enumerate([first, second], 1)]
    layers = Layers(*feed(spark, files, []))
    found = audits.amount_corrections(landing.records(layers.lines, layers.catalog))
    assert sorted((r.TELF_CLIENTE, r.HORA, r.CLIENTE, r.previous_amount, r.amount) for r in found.collect()) == [
        ("911111111", None, "A", None, 7), ("922222222", "10:00", None, 5, 6),
    ]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
