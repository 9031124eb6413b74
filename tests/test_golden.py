"""The hand-worked golden feed through every layer and report (its twelve
records are made up for the tests; see ``tests/feeds.py``)."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from periodmart.plans import reports
from periodmart.plans.layers import Layers
from tests.feeds import golden


@pytest.fixture(scope="module")
def lay(spark):
    files, lines, runs = golden(spark)
    return Layers(files, lines, runs)


def test_layer_sizes(lay):
    assert lay.snapshot.count() == 12
    assert lay.history.count() == 12
    assert lay.current.count() == 9
    assert lay.curated.count() == 8


def test_curated_rows(lay):
    got = {
        (r.phone, str(r.event_date)): r
        for r in lay.curated.collect()
    }
    row3 = got[("987654321", "2025-03-05")]
    assert row3.amount_total == D("30.00") and row3.tax_id == "20111" and row3.channel == "Tienda"
    assert row3.dq_score == 3 and row3.dq_key_ok
    row4 = got[("987654321", "2025-03-06")]
    assert row4.amount_total == D("12.35") and row4.channel == "Web"
    row6 = got[("912345678", "2025-03-06")]
    assert row6.amount_total is None and str(row6.event_ts) == "2025-03-06 00:01:00"
    row7 = got[("4567890", "2025-03-07")]
    assert row7.amount_total == D("-7.25") and row7.channel is None
    assert row7.dq_phone_length is False and row7.dq_key_ok and row7.dq_score == 2
    row9 = got[(None, "2025-03-07")]
    assert row9.amount_total == D("2.00") and row9.dq_phone_present is False
    assert row9.dq_phone_length is None and row9.dq_score is None
    row10 = got[("", "2025-03-07")]
    assert row10.tax_id == "" and row10.channel == "" and row10.dq_score == 1
    row11 = got[("955555555", "None")]
    assert row11.dq_date_valid is False and row11.dq_score == 2
    row12 = got[("966666666", "2025-02-28")]
    assert row12.entity == "Alfa SAC" and row12.amount_total == D("100.00")


def test_dimension_sizes(lay):
    s = lay.star
    assert s["dim_date"].count() == 4
    assert s["dim_customer"].count() == 5
    assert s["dim_entity"].count() == 4
    assert s["dim_channel"].count() == 3
    assert s["fact"].count() == 8


def test_keys_of_row_3(lay):
    f = lay.fact.where("phone = '987654321' AND event_date = DATE'2025-03-05'").first()
    assert f.sk_date == "2ad30d010357b2e7b60481f6b211d942c15654f5be2c35a7942d26da28a88644"
    assert f.fact_id == "2116f12459c817aa82c7d3b78447e38e1dac7cb26d733f46896eb3aa53d6dd5b"


def test_reports(lay):
    s = lay.star
    prof = reports.period_profile(lay.curated).first()
    assert (prof.rows, prof.distinct_phones, str(prof.first_date), str(prof.last_date)) == (8, 6, "2025-02-28", "2025-03-07")

    top = {r.phone: r.events for r in reports.top_customers(lay.curated).collect()}
    assert top["987654321"] == 2 and len(top) == 7 and set(top.values()) == {1, 2}

    daily = {str(r.event_date): (r.events, r.amount_total) for r in reports.daily_totals(s["fact"]).collect()}
    assert daily == {
        "None": (1, D("8.00")), "2025-02-28": (1, D("100.00")), "2025-03-05": (1, D("30.00")),
        "2025-03-06": (2, D("12.35")), "2025-03-07": (3, D("-1.25")),
    }
    ch = {r.channel: (r.events, r.amount_total) for r in reports.channel_totals(s["fact"], s["dim_channel"]).collect()}
    assert ch == {"Tienda": (3, D("138.00")), "Web": (3, D("14.35")), None: (2, D("-3.25"))}

    ent = {(r.tax_id, r.entity): (r.events, r.amount_total) for r in reports.top_entities(s["fact"], s["dim_entity"]).collect()}
    assert ent == {
        ("20111", "Alfa"): (3, D("50.35")), ("20222", "Beta"): (2, D("-7.25")),
        (None, None): (2, D("6.00")), ("20111", "Alfa SAC"): (1, D("100.00")),
    }
    kpi = reports.period_kpis(s["fact"]).first()
    assert (kpi.events, kpi.amount_total, kpi.avg_ticket) == (8, D("149.10"), D("18.637500"))

    kq = reports.key_quality(lay.curated).first()
    assert (kq.total, kq.key_ok, kq.pct_key_ok) == (8, 5, 62.5)

    assert reports.duplicate_keys(lay.curated).count() == 0
    before = [(r.phone, str(r.event_date), r.repeats) for r in reports.duplicate_keys(lay.typed).collect()]
    assert before == [("987654321", "2025-03-05", 2)]

    rec = reports.reconcile_layers(lay.periods, lay.curated, s["fact"]).first()
    assert (rec.silver_rows, rec.gold_rows, rec.diff) == (8, 8, 0)
