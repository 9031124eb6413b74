"""Dealer reports, customer spans and the export without personal data, on
made-up curated rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random
from decimal import Decimal

import pytest

from periodmart.operators.sketches import customer_sketches
from periodmart.plans import  sharing
from periodmart.plans.reports import figures

SCHEMA = "_period string, event_date date, phone string, tax_id string, entity string, channel string, status string, amount_total decimal(18,2)"


def _rows(spark, rows):
    full = [(p, d, phone, tax, name, "Web", "BAJA", Decimal(a)) for p, d, phone, tax, name, a in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_shared_events_hide_people(spark):
    key = b"made up for this test only"
    rows = _rows(spark, [("2025-01", None, "987654321", "20", "Alfa", 1), ("2025-02", None, "987654321", "", "Alfa", 2), ("2025-02", None, "", None, None, 3)])
    shared = sharing.shareable_events(rows, key)
    got = {r._period + str(r.amount_total): (r.customer_token, r.dealer_token) for r in shared.collect()}
    token = hmac.new(key, b"customer:987654321", hashlib.sha256).hexdigest()
    assert got["2025-011.00"][0] == got["2025-022.00"][0] == token and got["2025-022.00"][1] is None and got["2025-023.00"] == (None, None)
    assert sharing.shareable_events(rows, key[::-1]).first().customer_token not in (token, None)
    shown = shared._jdf.queryExecution().toString() + str(shared.collect())
    for secret in (key.decode(), key.hex(), "987654321"):
        assert secret not in shown.replace(str(rows._jdf.queryExecution().toString()), "")
    with pytest.raises(ValueError):
        sharing.shareable_events(rows, b"short")


def test_reports_as_figures(spark):
    totals = spark.createDataFrame([("2025-01", None, 3), ("2025-01", "", 4)], "_period string, channel string, events long")
    got = {tuple(r) for r in figures({"a": (totals, ("channel",)), "b": (totals.drop("channel"), ())}).collect()}
    assert got == {("a", None, None, "events", 3), ("a", "", None, "events", 4), ("b", None, None, "events", 3), ("b", None, None, "events", 4)}
