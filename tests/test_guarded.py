"""Faulty deliveries are held back.  The feed is made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from periodmart.session import fresh_folder
from periodmart.storage.guarded import guarded_load
from periodmart.storage.warehouse import Warehouse
from tests.feeds import GOLDEN_HEADER, GOLDEN_ROWS, feed


def test_faulty_deliveries_change_nothing(spark):
    lines = {1: GOLDEN_ROWS, 2: [], 3: GOLDEN_ROWS[:5], 4: GOLDEN_ROWS[:6], 5: GOLDEN_ROWS[:3]}
    files = [{"id": d, "period": "2025-03", "delivery": d, "lines": [GOLDEN_HEADER, *rows]} for d, rows in lines.items()]
    files += [
        {"id": 6, "period": "2025-03", "delivery": 6, "lines": ["TELF_CLIENTE\tHORA", "1\t10:00"]},
        {"id": 7, "period": "2025-04", "delivery": 1, "lines": [GOLDEN_HEADER]},
    ]
    feed_files, feed_lines, _ = feed(spark, files, [(1, "2025-03", 1)])
    wh = Warehouse(spark, fresh_folder(spark, "wh"))
    got = {(r[0], r[1]): tuple(r)[2:] for r in guarded_load(feed_files, feed_lines, wh).collect()}
    first, later = got["2025-03", 1][4:], got["2025-03", 4][4:]
    assert first[0] == 8 and later[0] == 3 and first != later
    assert got == {
        ("2025-03", 1): (12, None, True, [], *first), ("2025-03", 2): (0, 1, False, ["empty"], *first),
        ("2025-03", 3): (5, 1, False, ["shrunk"], *first), ("2025-03", 4): (6, 1, True, [], *later),
        ("2025-03", 5): (3, 4, True, [], *got["2025-03", 5][4:]), ("2025-03", 6): (1, 5, False, ["header", "shrunk"], *got["2025-03", 5][4:]),
        ("2025-04", 1): (0, None, False, ["empty"], 0, Decimal(0)),
    }
    assert wh.read("curated").count() == got["2025-03", 5][4]
