"""A key holding a third of all records is deduplicated and counted
exactly (made-up records: one shared line written in several spellings)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from periodmart.plans import reports
from periodmart.plans.layers import Layers
from tests.feeds import feed

HEADER = "TELF_CLIENTE\tFECHA\tHORA\tMONTO_TOTAL\tCANAL"
SPELLINGS = ["955500013", "+51 955 500 013", "(51) 955-500-013", " 955500013 ", "0051955500013"]


def _norm(v):
    d = "".join(ch for ch in v if ch.isdigit())
    return d[2:] if len(d) == 11 and d.startswith("51") else d


def test_hot_phone(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        day = dt.date(2025, 3, 1) + dt.timedelta(days=rng.randrange(31))
        ph = rng.choice(SPELLINGS) if i % 3 == 0 else f"9{rng.randrange(10**8):08d}"
        rows.append(f"{ph}\t{day:%d/%m/%Y}\t{rng.randrange(24):02d}:{rng.randrange(60):02d}\t{i % 97},5\tWeb")
    files, lines, runs = feed(
        spark, [{"id": 1, "period": "2025-03", "delivery": 1, "lines": [HEADER, *rows]}], [(1, "2025-03", 1)]
    )
    lay = Layers(files, lines, runs)

    keys = {(_norm(r.split("\t")[0]), r.split("\t")[1]) for r in rows}
    assert lay.curated.count() == len(keys)
    hot = lay.curated.where(F.col("phone") == "955500013").count()
    assert hot == len({k for k in keys if k[0] == "955500013"})

    raw_keys = {(r.split("\t")[0], r.split("\t")[1]) for r in rows}
    assert lay.current.count() == len(raw_keys)

    per_phone: dict[str, int] = {}
    for phone, _ in keys:
        per_phone[phone] = per_phone.get(phone, 0) + 1
    best = min(per_phone.items(), key=lambda kv: (-kv[1], kv[0]))
    top = reports.top_customers(lay.curated, k=1).first()
    assert (top.phone, top.events) == best
