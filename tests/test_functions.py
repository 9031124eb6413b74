"""Cleansing rules on single values and small made-up feeds."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from periodmart.functions.columns import event_date, event_ts, header_name, money, phone
from periodmart.operators import star
from periodmart.plans.layers import Layers
from periodmart.spec import CANCELLATIONS as SPEC
from tests.feeds import feed


def _one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_phone_prefixes(spark):
    got = _one(spark, ["51987654321", "519876543", "0051987654321", "(+51) 987-654-321", "s/n", None], lambda c: phone(c, SPEC))
    assert got == ["987654321", "519876543", "0051987654321", "987654321", "", None]


def test_strict_dates_and_times(spark):
    df = spark.createDataFrame(
        [("05/03/2025", "09:05"), ("5/3/2025", "09:05"), (" 05/03/2025", "09:05"), ("05/03/2025", "9:05"),
         ("05/03/2025", "09:05:33"), ("05/03/2025", "24:00"), ("31/02/2025", "10:00"), ("2025-03-05", "10:00"),
         ("05/03/2025", None)],
        "d string, t string",
    )
    rows = df.select(event_date("d", SPEC).alias("day"), event_ts("d", "t", SPEC).alias("ts")).collect()
    days = [str(r.day) if r.day else None for r in rows]
    stamps = [str(r.ts) if r.ts else None for r in rows]
    assert days == ["2025-03-05", None, None, "2025-03-05", "2025-03-05", "2025-03-05", None, None, "2025-03-05"]
    assert stamps == ["2025-03-05 09:05:00"] + [None] * 8


def test_money(spark):
    got = _one(spark, ["10,50", "12,345", "1.234,56", "1,234", "S/ 12.50", "-7,25", " 5 ", "", "  ", None], lambda c: money(c))
    assert got == [D("10.50"), D("12.35"), None, D("1.23"), None, D("-7.25"), D("5.00"), None, None, None]


def test_header_names(spark):
    got = _one(spark, [" MONTO TOTAL ", "\ufeffTELF_CLIENTE", "Ruc_Entidad", "NOMBRE CLIENTE"], header_name)
    assert got == ["MONTO_TOTAL", "TELF_CLIENTE", "Ruc_Entidad", "NOMBRE_CLIENTE"]


def _python_phone(v):
    """Plain-Python statement of the phone rule, for comparison."""
    if v is None:
        return None
    d = "".join(ch for ch in v if "0" <= ch <= "9")
    return d[2:] if len(d) == 11 and d.startswith("51") else d


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+()- /5a", max_size=16)), min_size=1, max_size=20))
def test_phone_matches_python_rule(spark, values):
    assert _one(spark, values, lambda c: phone(c, SPEC)) == [_python_phone(v) for v in values]


def test_tax_id_prefers_ruc_even_when_empty(spark):
    header = "TELF_CLIENTE\tFECHA\tHORA\tRUC_ENTIDAD\tRUC"
    lines = [header, "987654321\t05/03/2025\t10:00\t20111\t", "987654322\t05/03/2025\t10:00\t20111\t20-222"]
    files, lns, runs = feed(spark, [{"id": 1, "period": "2025-03", "delivery": 1, "lines": lines}], [(1, "2025-03", 1)])
    got = sorted((r.phone, r.tax_id) for r in Layers(files, lns, runs).curated.collect())
    assert got == [("987654321", None), ("987654322", "20222")]


def test_only_required_columns(spark):
    lines = ["TELF_CLIENTE\tFECHA\tHORA", "987654321\t05/03/2025\t10:00"]
    files, lns, runs = feed(spark, [{"id": 1, "period": "2025-03", "delivery": 1, "lines": lines}], [(1, "2025-03", 1)])
    lay = Layers(files, lns, runs)
    fact = lay.fact.first()
    assert fact.amount_total is None and dict(lay.fact.dtypes)["amount_total"] == "decimal(18,2)"
    assert [tuple(r) for r in lay.star["dim_entity"].select("tax_id", "entity").collect()] == [(None, None)]
    assert [r.channel for r in lay.star["dim_channel"].collect()] == [None]


def test_star_requires_phone_and_date(spark):
    df = spark.createDataFrame([("x",)], "other string")
    with pytest.raises(ValueError, match="phone, event_date"):
        star.star(df)


def test_reordered_and_padded_headers(spark):
    a = ["TELF_CLIENTE\tFECHA\tHORA\tCANAL", "987654321\t05/03/2025\t10:00\tWeb"]
    b = ["\ufeffCANAL\t FECHA \tHORA\tTELF CLIENTE", "Tienda\t06/03/2025\t11:00\t912345678\textra", "", "\"\"\t06/03/2025"]
    files, lns, runs = feed(
        spark,
        [{"id": 1, "period": "2025-03", "delivery": 1, "lines": a}, {"id": 2, "period": "2025-03", "delivery": 1, "lines": b}],
        [(1, "2025-03", 1)],
    )
    snap = sorted(
        ((r.TELF_CLIENTE, r.FECHA, r.HORA, r.CANAL) for r in Layers(files, lns, runs).snapshot.collect()),
        key=str,
    )
    assert snap == sorted(
        [
            (None, "06/03/2025", None, None),
            ("912345678", "06/03/2025", "11:00", "Tienda"),
            ("987654321", "05/03/2025", "10:00", "Web"),
        ],
        key=str,
    )
