"""Settings that hold only while tables are written."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from periodmart.session import WRITE_SETTINGS, as_table, fresh_folder, write_settings
from periodmart.storage.warehouse import Warehouse


def _now(spark) -> dict[str, str | None]:
    return {name: spark.conf.get(name, None) for name in WRITE_SETTINGS}


def test_settings_end_with_the_last_write(spark):
    before = _now(spark)
    with pytest.raises(ValueError, match="made up"), write_settings(spark):
        with write_settings(spark):
            assert _now(spark) == WRITE_SETTINGS
        assert _now(spark) == WRITE_SETTINGS
        raise ValueError("made up for the test")
    assert _now(spark) == before


def test_tables_are_written_with_them(spark, monkeypatch):
    seen, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (seen.append(_now(spark)), write(self, *a, **k))[1])
    rows = as_table(spark.range(40).selectExpr("id", "concat('2025-0', 1 + id % 4) AS _period"), "rows")
    wh = Warehouse(spark, fresh_folder(spark, "wh"))
    wh.replace_partitions("snapshot", rows, partitions=4)
    assert seen == [WRITE_SETTINGS] * 2
    assert {r[0]: r[1] for r in wh.read("snapshot").groupBy("_period").count().collect()} == {f"2025-0{n}": 10 for n in range(1, 5)}


def test_small_files_do_not_crowd_the_large_ones_into_one_task(spark):
    path = fresh_folder(spark, "mixed")
    spark.range(0, 400_000, 1, 8).select(F.xxhash64("id").alias("n")).write.parquet(path)
    spark.range(0, 64, 1, 64).select(F.xxhash64("id").alias("n")).write.mode("append").parquet(path)
    with write_settings(spark):
        tasks = spark.read.parquet(path).groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in tasks) < 400_000
