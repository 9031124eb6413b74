"""TSV landing files agree with the line-table
reader, and SQL users can query the stored layers as views.  The files hold
the made-up golden records of ``tests/feeds.py``."""

from __future__ import annotations

import datetime as dt

import pytest

from periodmart.plans.layers import Layers
from periodmart.plans.stored import register_views
from periodmart.session import fresh_folder
from periodmart.sources import landing
from periodmart.sources.delimited import period_folder, read_landing_period
from periodmart.storage.backfill import Backfill, FolderLoad, HeaderError, load_folder, load_folders
from periodmart.storage.warehouse import Warehouse
from tests.feeds import GOLDEN_HEADER, GOLDEN_ROWS, feed, golden


def _folder(root):
    folder = root / "cancellations" / "2025" / "03"
    folder.mkdir(parents=True)
    return folder


def test_tsv_folder_matches_line_table(spark, tmp_path):
    header = "\ufeff" + GOLDEN_HEADER.replace("MONTO_TOTAL", " MONTO TOTAL ")
    # A blank line is no record; lines of white space, quotation marks and a
    # repeated header are.
    odd = ["   ", "\t\t", "", '9"9\t05/03/2025\t""\t"1,5"', header, header]
    files = {"a b+c%20.tsv": [header, *GOLDEN_ROWS[:6], *odd], "b.tsv": [_reordered(GOLDEN_HEADER), *map(_reordered, GOLDEN_ROWS[6:])]}
    folder = _folder(tmp_path)
    tables = []
    for number, (name, lines) in enumerate(files.items()):
        (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
        path = f"cancellations/2025/03/{name}"
        tables.append({"id": number, "period": "2025-03", "delivery": 1, "lines": lines, "path": path})
    got = read_landing_period(spark, str(tmp_path), "cancellations", "2025-03")
    files, lines, _ = feed(spark, tables, [(1, "2025-03", 1)])
    want = landing.records(lines, landing.file_catalog(files, lines))
    cols = ["path", *want.columns[5:]]
    a = sorted((tuple(r) for r in got.select(*cols).collect()), key=str)
    b = sorted((tuple(r) for r in want.select(*cols).collect()), key=str)
    assert a == b and len(a) == 17
    assert got.where("MONTO_TOTAL = '12,345'").count() == 1


def test_landing_period_folder(spark, tmp_path):
    with pytest.raises(ValueError):
        period_folder("cancellations", "2025-13")
    with pytest.raises(FileNotFoundError):
        read_landing_period(spark, str(tmp_path), "cancellations", "2025-03")


def _reordered(line: str) -> str:
    return "\t".join(reversed(line.split("\t")))


def test_folder_with_two_header_orders_goes_through_all_layers(spark, tmp_path):
    first = [GOLDEN_HEADER, *GOLDEN_ROWS[:6]]
    second = [_reordered(x) for x in [GOLDEN_HEADER, *GOLDEN_ROWS[6:]]]
    folder = tmp_path / "cancellations" / "2025" / "03"
    folder.mkdir(parents=True)
    for name, lines in (("part a.tsv", first), ("part b.tsv", second)):
        (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = Warehouse(spark, fresh_folder(spark, "wh"))
    assert load_folder(got, str(tmp_path), "cancellations", "2025-03", dt.datetime(2025, 4, 2)) == 1
    assert load_folder(got, str(tmp_path), "cancellations", "2025-03", dt.datetime(2025, 4, 3)) == 2

    files = [{"id": i, "period": "2025-03", "delivery": 1, "lines": x} for i, x in enumerate((first, second), 1)]
    want = Warehouse(spark, fresh_folder(spark, "wh"))
    Backfill(*feed(spark, files, [(1, "2025-03", 1)]), want).run()
    assert got.read("history").count() == 24
    for layer in ("snapshot", "current", "curated", "dim_date", "dim_customer", "dim_entity", "dim_channel", "fact"):
        a, b = got.read(layer), want.read(layer)
        cols = [c for c in b.columns if c not in ("_source_file", "_ingestion_ts", "_run_id", "loaded_at")]
        assert a.columns == b.columns
        assert sorted(map(str, a.select(cols).collect())) == sorted(map(str, b.select(cols).collect())), layer


def test_folders_of_several_periods_share_their_writes(spark, tmp_path):
    # Made-up records; the third file is not among those to load.
    texts = {"2025/03/a+b.tsv": GOLDEN_ROWS, "2025/04/a+b.tsv": GOLDEN_ROWS[:5], "2025/04/other.tsv": GOLDEN_ROWS[5:]}
    for name, rows in texts.items():
        (tmp_path / "cancellations" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "cancellations" / name).write_text("\n".join([GOLDEN_HEADER, *rows]) + "\n", encoding="utf-8")
    wh = Warehouse(spark, fresh_folder(spark, "wh"))
    loads = [FolderLoad("2025-03", dt.datetime(2025, 4, 2), 7), FolderLoad("2025-04", dt.datetime(2025, 5, 2), 9, ["a+b.tsv"])]
    load_folders(wh, str(tmp_path), "cancellations", loads)
    stored = wh.read("history").groupBy("_run_id", "_source_file", "_ingestion_ts").count().collect()
    assert {(r[0], r[1], r[2].month, r[3]) for r in stored} == {
        (7, "cancellations/2025/03/a+b.tsv", 4, 12), (9, "cancellations/2025/04/a+b.tsv", 5, 5),
    }
    assert wh.finished_runs() == {7, 9}
    with pytest.raises(ValueError, match="different periods"):
        load_folders(wh, str(tmp_path), "cancellations", [loads[0], loads[0]])


def test_folder_without_required_fields_is_rejected(spark, tmp_path):
    folder = tmp_path / "cancellations" / "2025" / "03"
    folder.mkdir(parents=True)
    wh = Warehouse(spark, fresh_folder(spark, "wh"))
    with pytest.raises(FileNotFoundError):
        load_folder(wh, str(tmp_path), "cancellations", "2025-03", dt.datetime(2025, 4, 2))
    (folder / "a.tsv").write_text("TELF_CLIENTE\tFECHA\n1\t05/03/2025\n", encoding="utf-8")
    with pytest.raises(HeaderError, match="a.tsv"):
        load_folder(wh, str(tmp_path), "cancellations", "2025-03", dt.datetime(2025, 4, 2))
    assert wh.read("history") is None and wh.finished_runs() == set()


def test_layers_as_sql_views(spark):
    names = register_views(Layers(*golden(spark)), prefix="golden_")
    assert "golden_fact" in names
    row = spark.sql(
        "SELECT c.channel, count(*) AS events FROM golden_fact f "
        "LEFT JOIN golden_dim_channel c ON f.sk_channel = c.sk_channel AND c._period = f._period "
        "WHERE f._period = :p GROUP BY c.channel ORDER BY events DESC, channel NULLS LAST LIMIT 1",
        args={"p": "2025-03"},
    ).first()
    assert (row.channel, row.events) == ("Tienda", 3)
