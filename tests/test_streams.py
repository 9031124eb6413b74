"""Streams over arriving files, made up for the tests: header-only files, and
restarts in the middle of a delivery."""

from __future__ import annotations

import datetime as dt

from periodmart.streaming.jobs import CuratedLatest, FileIngest
from periodmart.streaming.landing import ARRIVAL_SCHEMA
from tests.feeds import GOLDEN_HEADER, GOLDEN_ROWS


def _arrive(spark, folder: str, file_id: int, delivery: int, rows: list[str]) -> None:
    arrived = dt.datetime(2025, 4, 1, file_id)
    lines = [(file_id, f"{file_id}.tsv", "2025-03", delivery, arrived, i, x) for i, x in enumerate([GOLDEN_HEADER, *rows], 1)]
    spark.createDataFrame(lines, ARRIVAL_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_first_files_may_hold_headers_only(spark, tmp_path):
    folder = str(tmp_path / "arrivals")
    _arrive(spark, folder, 1, 1, [])
    ingest, latest = (job(spark, folder, str(tmp_path / job.name)) for job in (FileIngest, CuratedLatest))
    ingest.run()
    latest.run()
    assert ingest.summary().collect() == []
    assert [(r.delivery, r.curated_rows) for r in latest.summary().collect()] == [(1, 0)]
    _arrive(spark, folder, 2, 1, GOLDEN_ROWS)
    ingest.run()
    latest.run()
    assert [(r.path, r.rows) for r in ingest.summary().collect()] == [("2.tsv", 12)]
    assert [(r.delivery, r.curated_rows) for r in latest.summary().collect()] == [(1, 8)]


def test_restart_inside_a_delivery_gives_the_same_rows(spark, tmp_path):
    found = []
    for name, stops in (("once", False), ("twice", True)):
        folder = str(tmp_path / name / "arrivals")
        job = CuratedLatest(spark, folder, str(tmp_path / name / "state"))
        _arrive(spark, folder, 1, 1, GOLDEN_ROWS[:5])
        if stops:
            job.run()
        _arrive(spark, folder, 2, 1, GOLDEN_ROWS[5:])
        job.run()
        found.append(sorted(map(str, job.wh.read("curated").drop("_batch").collect())))
    assert found[0] == found[1] and len(found[0]) == 8
