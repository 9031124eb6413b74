"""Stored layers: reload sequences, empty re-deliveries, header rejection,
and stopped backfills that end like uninterrupted ones.  Small
feeds here are made up for the tests (``tests/feeds.py``)."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from periodmart.plans.layers import Layers
from periodmart.plans.stored import stored_layers
from periodmart.session import fresh_folder
from periodmart.storage.backfill import Backfill, HeaderError, side_by_side
from periodmart.storage.warehouse import LAYERS, Warehouse
from tests.feeds import GOLDEN_HEADER, GOLDEN_ROWS, feed

CORE = ("snapshot", "current", "curated", "dim_date", "dim_customer", "dim_entity", "dim_channel", "fact")


def _counts(wh: Warehouse, layer: str) -> dict[str, int]:
    df = wh.read(layer)
    return {} if df is None else {r[0]: r[1] for r in df.groupBy("_period").count().collect()}


def _history_files(wh: Warehouse, run_ids: tuple[int, ...]) -> set[str]:
    marks = [f"/_run_id={r}/" for r in run_ids]
    return {f for f in wh.read("history").inputFiles() if any(m in f for m in marks)}


def _files():
    april = [GOLDEN_HEADER, *[r.replace("/03/2025", "/04/2025") for r in GOLDEN_ROWS[:6]]]
    return [
        {"id": 1, "period": "2025-03", "delivery": 1, "lines": [GOLDEN_HEADER, *GOLDEN_ROWS]},
        {"id": 2, "period": "2025-04", "delivery": 1, "lines": april},
        {"id": 3, "period": "2025-03", "delivery": 2, "lines": [GOLDEN_HEADER]},
    ]


def test_reload_keeps_both_periods_once(spark):
    files, lines, runs = feed(spark, _files(), [(1, "2025-03", 1), (2, "2025-04", 1), (3, "2025-03", 1)])
    wh = Warehouse(spark, fresh_folder(spark, "wh"))
    Backfill(files, lines, runs, wh).run()
    hist = wh.read("history")
    assert {r[0]: r[1] for r in hist.groupBy("_run_id").count().collect()} == {1: 12, 2: 6, 3: 12}
    assert _counts(wh, "snapshot") == {"2025-03": 12, "2025-04": 6}
    assert _counts(wh, "curated") == {"2025-03": 8, "2025-04": 3}
    assert _counts(wh, "fact") == {"2025-03": 8, "2025-04": 3}


def test_empty_redelivery_empties_period_but_history(spark):
    files, lines, runs = feed(spark, _files(), [(1, "2025-03", 1), (2, "2025-04", 1), (3, "2025-03", 2)])
    wh = Warehouse(spark, fresh_folder(spark, "wh"))
    Backfill(files, lines, runs, wh).run()
    assert _counts(wh, "history") == {"2025-03": 12, "2025-04": 6}
    for layer in CORE:
        assert _counts(wh, layer).get("2025-03", 0) == 0, layer
        assert _counts(wh, layer).get("2025-04", 0) > 0, layer


def test_neighbouring_runs_share_their_writes(spark, monkeypatch):
    # Made up: a re-delivery whose only record has neither phone nor date.
    bare = {"id": 4, "period": "2025-03", "delivery": 3, "lines": [GOLDEN_HEADER, "\t\t10:00\t1\t\t\tWeb"]}
    more = [{**_files()[1], "id": 4 + n, "period": f"2025-0{4 + n}"} for n in (1, 2)]
    runs = [(1, "2025-03", 1), (2, "2025-04", 1), (3, "2025-05", 1), (4, "2025-06", 1), (5, "2025-03", 3), (6, "2025-04", 2)]
    files, lines, runs = feed(spark, [*_files(), bare, *more], runs)
    written = []
    replace = Warehouse.replace_partitions
    monkeypatch.setattr(Warehouse, "replace_partitions", lambda self, layer, *a, **k: (written.append(layer), replace(self, layer, *a, **k))[1])
    wh = Warehouse(spark, fresh_folder(spark, "wh"))
    assert Backfill(files, lines, runs, wh).run() == 6
    assert written.count("curated") == written.count("fact") == 2
    assert _counts(wh, "history") == {"2025-03": 13, "2025-04": 6, "2025-05": 6, "2025-06": 6}
    assert _counts(wh, "fact") == {"2025-03": 1, "2025-05": 3, "2025-06": 3}
    for layer in ("dim_date", "dim_customer", "customer_sketch"):
        assert set(_counts(wh, layer)) == {"2025-05", "2025-06"}, layer


def test_runs_of_all_periods_take_turns():
    runs = [Row(run_id=n, period=p) for n, p in enumerate("AABACB", 1)]
    assert [[r.run_id for r in group] for group in side_by_side(runs)] == [[1, 3, 5], [2, 6], [4]]
    assert [[r.run_id for r in group] for group in side_by_side(runs, most=2)] == [[1, 3], [5], [2, 6], [4]]


def test_incremental_runs_change_only_their_period(spark):
    files, lines, runs = feed(spark, _files(), [(1, "2025-03", 1), (2, "2025-04", 1), (3, "2025-03", 2)])
    wh = Warehouse(spark, fresh_folder(spark, "wh"))
    Backfill(files, lines, runs.where("run_id <= 2"), wh).run()
    april = sorted(map(tuple, wh.read("fact", ["2025-04"]).collect()))
    Backfill(files, lines, runs, wh).run()
    assert sorted(map(tuple, wh.read("fact", ["2025-04"]).collect())) == april
    assert _counts(wh, "fact").get("2025-03", 0) == 0
    assert Backfill(files, lines, runs, wh).run() == 0


def test_bad_header_stops_before_any_write(spark):
    bad = [{"id": 1, "period": "2025-03", "delivery": 1, "lines": ["TELF_CLIENTE\tHORA\tCANAL", "1\t10:00\tWeb"]}]
    files, lines, runs = feed(spark, bad, [(1, "2025-03", 1)])
    root = fresh_folder(spark, "wh")
    wh = Warehouse(spark, root)
    with pytest.raises(HeaderError, match="file_1.tsv"):
        Backfill(files, lines, runs, wh).run()
    assert wh.writes == 0
    assert all(wh.read(layer) is None for layer in LAYERS)


def _table(wh: Warehouse, layer: str):
    df = wh.read(layer)
    cols = sorted(c for c in df.columns if c not in ("_run_id",))
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.fixture(scope="module")
def sf_stored(spark, small):
    stored = stored_layers(spark, small)
    return stored.feed, stored.wh


def test_stored_layers_equal_declared_ones(sf_stored):
    lay, wh = sf_stored
    stored = wh.read("curated").select(*lay.curated.columns)
    assert stored.exceptAll(lay.curated).count() == 0 and lay.curated.exceptAll(stored).count() == 0
    fact = wh.read("fact").select(*lay.fact.columns)
    assert fact.exceptAll(lay.fact).count() == 0 and lay.fact.exceptAll(fact).count() == 0
    cur = wh.read("current").select(*[c for c in lay.current.columns])
    assert cur.exceptAll(lay.current).count() == 0 and lay.current.exceptAll(cur).count() == 0


@pytest.fixture(scope="module")
def first_runs(spark, small):
    """The first twelve runs of the small feed (two periods re-delivered)."""
    lay = Layers.read(spark, small)
    runs = lay.runs.where("run_id <= 12")
    wh = Warehouse(spark, fresh_folder(spark, "wh"))
    Backfill(lay.files, lay.lines, runs, wh).run()
    return lay, runs, wh


def test_empty_first_run_loads(spark):
    files, lines, runs = feed(spark, _files(), [(1, "2025-03", 2), (2, "2025-04", 1)])
    wh = Warehouse(spark, fresh_folder(spark, "wh"))
    Backfill(files, lines, runs, wh).run()
    assert _counts(wh, "history") == _counts(wh, "snapshot") == {"2025-04": 6}


def test_bad_header_rejects_only_its_run(spark):
    bad = {"id": 9, "period": "2025-05", "delivery": 1, "lines": ["TELF_CLIENTE\tHORA\tCANAL", "1\t10:00\tWeb"]}
    files, lines, runs = feed(spark, [*_files(), bad], [(1, "2025-05", 1), (2, "2025-04", 1)])
    wh = Warehouse(spark, fresh_folder(spark, "wh"))
    with pytest.raises(HeaderError, match="file_9.tsv"):
        Backfill(files, lines, runs, wh).run()
    assert wh.finished_runs() == {2}
    assert _counts(wh, "fact") == {"2025-04": 3}


def test_changed_feed_is_loaded_again(spark):
    base = fresh_folder(spark, "feed")

    def store(files):
        for name, df in zip(("feed_files", "feed_lines", "load_runs"), feed(spark, files, [(1, files[0]["period"], 1)]), strict=True):
            df.write.mode("overwrite").parquet(f"{base}/{name}.parquet")

    store(_files()[:1])
    assert stored_layers(spark, base).snapshot.count() == 12
    wh = stored_layers(spark, base).wh
    assert wh.writes == 0
    store([{**_files()[0], "lines": [GOLDEN_HEADER, *GOLDEN_ROWS[:5]]}])
    assert stored_layers(spark, base).snapshot.count() == 5
