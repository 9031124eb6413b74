"""Hard negatives against a plain ranking of all rows.  Vectors are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from periodmart.llm import hard_negatives
from periodmart.llm.hard_negatives import mine

SCHEMA = "vec_id long, embedding array<double>, label int, id string, bits string"


def _expected(rows: list[tuple], anchors: set[int], k: int = 5) -> set[tuple]:
    fine = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    kept = sorted({r[0]: r for r in rows if r[0] is not None and r[2] is not None and fine(r[1])}.values())
    ints = [[math.floor(256 * x) for x in r[1]] for r in kept]
    found = set()
    for a, anchor in enumerate(kept):
        if anchor[0] not in anchors:
            continue
        score = [sum(x * y for x, y in zip(ints[a], v, strict=False)) for v in ints]
        order = sorted(range(len(kept)), key=lambda i: (-score[i], kept[i][0]))
        for p in [i for i in order if i != a and kept[i][2] == anchor[2]][:k]:
            near = [i for i in order if kept[i][2] != anchor[2] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(anchor[0], kept[p][0], n, kept[i][0], score[p], score[i]) for n, i in enumerate(near[:k], 1)}
    return found


def _rows(size: float) -> list[tuple]:
    rng = random.Random(3)
    common = [size * rng.gauss(0, 0.3) for _ in range(11)]
    rows = []
    for i in range(300):
        vector = common if i % 3 == 0 else [size * rng.gauss(0, 0.3) for _ in range(rng.choice([11, 11, 4]))]
        rows.append((i, vector, rng.choice([0, 0, 1, 2, None]), "x", None))
    odd = [None, [], [None, 1.0], [math.nan], [math.inf, 0.0], [0.0] * 11]
    return rows + [(400 + i, v, 0, None, None) for i, v in enumerate(odd)] + [(None, common, 0, None, None), rows[30]]


@pytest.mark.parametrize("size", [1.0, 5000.0])
def test_equals_ranking_of_all_rows(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "MOST_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "TILE", 16)
    rows = _rows(size)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(r) for r in mine(table, table.where("vec_id % 10 = 0")).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, {r[0] for r in rows if r[0] is not None and r[0] % 10 == 0})


def test_lookups_give_inner_products():
    values = np.random.default_rng(1).integers(-300, 300, (40, 16))
    packed = np.frombuffer(b"".join(hard_negatives.to_planes(values.tolist(), 10, 16)), np.uint8).reshape(40, 10, 2)
    assert (hard_negatives.from_planes(packed) == values).all()
    tables = hard_negatives.subset_sums(values[:7], np.int64)
    assert (hard_negatives.scores(tables, packed) == values @ values[:7].T).all()


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine(empty, empty).collect() == []
