"""Conversation repair against a plain search for the cheapest edits.  All
turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from periodmart.llm.conversation_repair import plan_repairs, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, edits string"


def cheapest(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, audit and result of the cheapest edits, by Dijkstra's search over
    whole edit scripts; ``turns`` holds role, text and fault."""
    heap, seen = [(0, "", 0, 0, ())], set()
    wanted, behind = {0: "user", 1: "user", 2: "assistant", 3: "user"}, {"s": 1, "u": 2, "a": 3}
    while heap:
        cost, audit, at, place, out = heapq.heappop(heap)
        if (at, place) in seen:
            continue
        seen.add((at, place))
        if at == len(turns) and place in (0, 3):
            return cost, audit, list(out)
        new = wanted[place]
        steps = [(3, "I", 0, behind[new[0]], ((new, ""),))]
        if at < len(turns):
            role, text, fault = turns[at]
            steps.append((4, "D", 1, place, ()))
            if fault in ("", "truncated"):
                more = 3 * (fault == "truncated")
                steps.append((3 + more, "R", 1, behind[new[0]], ((new, text),)))
                if role[:1] == new[0] or (role[:1] == "s" and place == 0):
                    steps.append((more, "K", 1, behind[role[0]], ((role, text),)))
        for more, letter, step, to, added in steps:
            heapq.heappush(heap, (cost + more, audit + letter, at + step, to, out + added))
    raise AssertionError("no repair")


def expected(rows: list[tuple]) -> dict[int, tuple]:
    found = {}
    for conv_id in {r[0] for r in rows}:
        own = [(r[1], " " if r[2] is None else r[2], " " if r[3] is None else r[3]) for r in rows if r[0] == conv_id]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        seen, turns = set(), []
        for _, role, text in own:
            end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
            seen.add((role, text))
            turns.append((role, text, fault))
        numbers = {r[0] for r in own} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:], strict=False))
        faults = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
        cost, audit, out = cheapest(turns)
        text = "\n".join(f"{role}:{text}" for role, text in out)
        found[conv_id] = (gaps, *faults, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())
    return found


def made_up() -> list[tuple]:
    rng = random.Random(5)
    roles = ["system", "user", "assistant", "tool", None]
    texts = ["Hello.", "Why?", "cut off", "", " \n\t", None, "Ünï\x85", "No!  \n"]
    rows = []
    for conv_id in range(60):
        for _ in range(rng.randrange(1, 25)):
            text = rng.choice([*texts, f"Answer {rng.random()}.", f"open {rng.random()}"])
            rows.append((conv_id, rng.choice([None, *range(30)]), rng.choice(roles), text, "extra"))
    # Runs of one role, in which the best edits alternate for as long as they last.
    for conv_id, role, count in ((100, "user", 41), (101, "tool", 40), (102, "assistant", 39)):
        rows += [(conv_id, i, role, f"Turn {i}.", None) for i in range(count)]
    rows += [(103, 7, "user", "Again.", None)] * 30 + [(103, i, "user", "Again.", None) for i in range(30)]
    rows += [(104, 1, "user", "long " * 50_000 + ".", None), (104, 2, "assistant", "Yes.", None)]
    return rows


@pytest.mark.parametrize("chunk", [3, 1 << 14])
def test_equals_plain_search(spark, chunk):
    rows = made_up()
    got = repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5), chunk).collect()
    want = expected(rows)
    assert len(got) == len(want)
    for row in got:
        assert tuple(row)[1:] == want[row.conv_id], row.conv_id


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty).collect() == [] and plan_repairs(empty).collect() == []
