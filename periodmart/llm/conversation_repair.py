"""Cheapest repair of damaged chat conversations.

Training wants an optional system turn, then pairs of a user and an assistant
turn.  Turns can be kept, given another role, deleted or inserted, each at a
cost, and a shortest-path recursion over the turns finds the cheapest edits.

The recursion runs in parallel over chunks of a conversation.  It goes from
the last turn back, and a chunk starts from a guess of the costs behind it.
Where its neighbour's result differs from the guess by more than a constant,
the chunk runs again, until all of them agree.  With the true costs at every
turn, a trace forward picks the first edits in ASCII order among the cheapest.

The recursion sees one byte a turn.  Texts are shuffled once, to be edited.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from periodmart.llm.tables import settled

CHUNK = 1 << 14
BLANKS = " \t\n\x0b\x0c\r"

#: Costs of edits.  A truncated turn that stays adds to them.
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: A turn is 4 * role + fault, as one byte.
ROLES, FAULTS = "sua?", ("", "truncated", "blank", "duplicate")
#: What stands before a turn: nothing, a system, a user or an assistant turn.
#: NEXT is the role to insert there, and AFTER the place behind a role.
NEXT, AFTER = "uuau", {"s": 1, "u": 2, "a": 3}
#: Cost of ending at each place: a conversation ends with an assistant turn.
FINAL = (0, 2 * INSERT, INSERT, 0)


def follows(place: int, role: str) -> bool:
    return role == NEXT[place] or (role == "s" and place == 0)


@lru_cache(maxsize=1 << 16)
def options(behind: tuple[int, ...], turn: int) -> tuple[tuple[int, ...], int, tuple[tuple[str, int], ...]]:
    """One step of the recursion.

    ``behind`` holds the costs after the turn, by place.  Returns the costs
    before it, less their minimum; that minimum; and for each place the first
    of the cheapest edits up to this turn, with the place they lead to.  Edits
    are D, K, a new role in capitals or an inserted role in small letters.
    """
    role, fault = ROLES[turn >> 2], turn & 3
    extra = TRUNCATED if fault == 1 else 0

    def own(place: int) -> list[tuple[int, str, str, int]]:
        found = [(DELETE + behind[place], "D", "D", place)]
        if fault < 2:
            if follows(place, role):
                found.append((extra + behind[AFTER[role]], "K", "K", AFTER[role]))
            new = NEXT[place]
            found.append((REROLE + extra + behind[AFTER[new]], "R", new.upper(), AFTER[new]))
        return found

    best = []
    for place in range(4):
        paths, at, before = [], place, ""
        for inserted in range(4):
            audit = "I" * inserted
            paths += [(INSERT * inserted + cost, audit + letter, before + edit, to) for cost, letter, edit, to in own(at)]
            before, at = before + NEXT[at], AFTER[NEXT[at]]
        best.append(min(paths))
    least = min(b[0] for b in best)
    return tuple(b[0] - least for b in best), least, tuple((b[2], b[3]) for b in best)


def costs_before(turns: bytes, behind: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a chunk, less their minimum, from those behind it."""
    for turn in reversed(turns):
        behind = options(behind, turn)[0]
    return behind


def trace(turns: bytes, behind: tuple[int, ...], place: int) -> tuple[list[str], int]:
    """Edits for each turn of a chunk that starts at ``place``, and the place
    where it ends."""
    steps = []
    for turn in reversed(turns):
        behind, _, edits = options(behind, turn)
        steps.append(edits)
    found = []
    for edits in reversed(steps):
        edit, place = edits[place]
        found.append(edit)
    return found, place


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(T.StructType.fromDDL(ddl))


def described(rows: DataFrame) -> DataFrame:
    """Rows with the columns that put a conversation's turns in order, and the
    role and fault of each as ``code``; null roles and texts are one space."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    end = F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", 2).when(end.isin(".", "!", "?"), 0).otherwise(1)
    initial = F.left(role, F.lit(1))
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return rows.select(
        "conv_id", F.col("turn").cast("long"), role.alias("role"), F.left(text, F.lit(32)).alias("head"),
        F.unhex(F.md5(text.cast("binary"))).alias("digest"), (4 * kind + fault).cast("int").alias("code"), text.alias("text"),
    )


PLACE = ("turn", "role", "head", "digest")


def _order(*more: str) -> list:
    return [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), *PLACE[1:], *more]


def chunked(rows: DataFrame, size: int) -> DataFrame:
    """Conversations as chunks of at most ``size`` turns, a byte for each turn.
    Chunks are numbered in order and know their lowest and highest turn number
    and how many different ones they have."""
    seen = ("conv_id", "role", "head", "digest", "code")
    found = rows.groupBy(*seen, "turn").agg(F.count("*").alias("n"), F.lit(0).alias("first"))
    # A text that was seen earlier is a duplicate: its first turn number is
    # marked by grouping again, not by a join on texts that thousands may share.
    least = F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn"))["turn"]
    firsts = rows.groupBy(*seen).agg(least.alias("turn"), F.lit(0).cast("long").alias("n"), F.lit(1).alias("first"))
    both = found.unionByName(firsts).groupBy(*seen, "turn").agg(F.sum("n").alias("n"), F.max("first").alias("first"))
    both = both.repartitionByRange(*_order()).sortWithinPartitions(*_order())
    key = rows.schema["conv_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        open_chunk: dict | None = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                left, code = row["n"], row["code"]
                again = code if code & 3 == 2 else code | 3
                opening = bytes([code if row["first"] else again])
                while left:
                    if open_chunk is None or open_chunk["conv_id"] != row["conv_id"] or len(open_chunk["turns"]) == size:
                        if open_chunk is not None:
                            done.append(open_chunk)
                        place = {c: row[c] for c in ("conv_id", *PLACE)}
                        open_chunk = {**place, "chunk": number, "turns": bytearray(), "low": None, "high": None, "different": 0}
                        number += 1
                    take = min(left, size - len(open_chunk["turns"]))
                    open_chunk["turns"] += opening + bytes([again]) * (take - 1)
                    opening, left = bytes([again]), left - take
                    if row["turn"] is not None and row["turn"] != open_chunk["high"]:
                        open_chunk["high"] = row["turn"]
                        open_chunk["different"] += 1
                        if open_chunk["low"] is None:
                            open_chunk["low"] = row["turn"]
            if done:
                yield record(done)
        if open_chunk is not None:
            yield record([open_chunk])

    schema = f"conv_id {key}, turn long, role string, head string, digest binary, chunk long, turns binary, ending int, low long, high long, different long"
    arrow = arrow_schema(schema)

    def record(chunks: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{**c, "turns": bytes(c["turns"]), "ending": c["turns"][-1]} for c in chunks], schema=arrow)

    return both.mapInArrow(cut, schema)


VECTOR = "array<int>"


def converged(chunks: DataFrame) -> DataFrame:
    """chunk, ``behind`` (true costs behind it) and ``place`` (where its edits
    start) for the chunks of conversations with several."""
    run = F.arrow_udf(
        lambda turns, behind: pa.array([costs_before(t, tuple(b)) for t, b in zip(turns.to_pylist(), behind.to_pylist(), strict=True)], pa.list_(pa.int32())),
        VECTOR,
    )
    ends = F.arrow_udf(
        lambda turns, behind: pa.array(
            [[trace(t, tuple(b), p)[1] for p in range(4)] for t, b in zip(turns.to_pylist(), behind.to_pylist(), strict=True)], pa.list_(pa.int32())
        ),
        VECTOR,
    )
    guess = F.array(*map(F.lit, FINAL))
    answer = lambda behind: F.struct(behind.alias("behind"), run("turns", behind).alias("before"))
    known = settled(chunks.select("conv_id", "chunk", "turns", guess.alias("behind")).select("conv_id", "chunk", "turns", F.array(answer(F.col("behind"))).alias("answers")))

    asked, started = f"chunk long, behind {VECTOR}, open boolean", f"chunk long, behind {VECTOR}, place int"
    asked_arrow, started_arrow = arrow_schema(asked), arrow_schema(started)

    def pass_on(rows: pa.Table) -> pa.Table:
        """The costs that each chunk gets from its successor.  Where a chunk
        has not run with them yet, its latest answer is passed on as a guess."""
        rows, behind, found = rows.sort_by("chunk"), FINAL, []
        for chunk, answers in zip(reversed(rows["chunk"].to_pylist()), reversed(rows["answers"].to_pylist()), strict=True):
            told = {tuple(a["behind"]): tuple(a["before"]) for a in answers}
            found.append({"chunk": chunk, "behind": list(behind), "open": behind not in told})
            behind = told.get(behind, tuple(answers[-1]["before"]))
        return pa.Table.from_pylist(found, schema=asked_arrow)

    while True:
        wanted = settled(known.select("conv_id", "chunk", "answers").groupBy("conv_id").applyInArrow(pass_on, asked))
        if wanted.where("open").isEmpty():
            break
        more = known.join(wanted, "chunk")
        added = F.when(F.col("open"), F.concat("answers", F.array(answer(F.col("behind"))))).otherwise(F.col("answers"))
        known = settled(more.select("conv_id", "chunk", "turns", added.alias("answers")))

    def start(rows: pa.Table) -> pa.Table:
        rows, place, found = rows.sort_by("chunk"), 0, []
        for chunk, behind, leads in zip(*(rows[c].to_pylist() for c in ("chunk", "behind", "ends")), strict=True):
            found.append({"chunk": chunk, "behind": behind, "place": place})
            place = leads[place]
        return pa.Table.from_pylist(found, schema=started_arrow)

    led = known.join(wanted, "chunk").select("conv_id", "chunk", "behind", ends("turns", "behind").alias("ends"))
    return led.groupBy("conv_id").applyInArrow(start, started)


EDITED = "edits string, cost long, blank long, duplicate long, truncated long, illegal long"


def edited(turns: bytes, behind: tuple[int, ...], place: int, last: bool, before: int | None) -> dict:
    """A chunk's edits and counts; ``before`` is the turn ahead of it."""
    found, place = trace(turns, behind, place)
    codes = np.frombuffer(turns, np.uint8)
    faults, roles = codes & 3, codes >> 2
    if before is not None:
        roles = np.concatenate([[before >> 2], roles])
    pairs = 4 * roles[:-1].astype(int) + roles[1:]
    stay = sum(1 for edit, fault in zip(found, faults.tolist(), strict=True) if fault == 1 and edit[-1] != "D")
    while last and place not in (0, 3):
        found.append(NEXT[place])
        place = AFTER[NEXT[place]]
    edits = "".join(found)
    count = edits.count
    cost = DELETE * count("D") + REROLE * (count("U") + count("A")) + INSERT * (count("u") + count("a")) + TRUNCATED * stay
    fine = [4 * ROLES.index(a) + ROLES.index(b) for a, b in ("su", "ua", "au")]
    return {
        "edits": edits, "cost": cost, "blank": int((faults == 2).sum()), "duplicate": int((faults == 3).sum()),
        "truncated": int((faults == 1).sum()), "illegal": int((~np.isin(pairs, fine)).sum()),
    }


def plan_repairs(conversations: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The cheapest edits of every conversation, a row for each chunk of at
    most ``chunk`` turns, in order of ``chunk``.

    ``conversations`` needs conv_id, turn, role and text; other columns are
    ignored.  Turns stand in order of turn (null first), role and text.  A null
    role or text counts as one space, and a null conv_id is a conversation of
    its own.  A blank turn and one whose role and text were there before must
    go, repeated rows included.  ``edits`` holds for each turn D (delete), K
    (keep), U or A (make it a user or assistant turn), after a small u or a for
    each turn inserted before it; inserted turns may end it.  An empty table
    gives no rows.
    """
    mates = Window.partitionBy("conv_id").orderBy("chunk")
    linked = settled(chunked(described(conversations), chunk).select(
        "*", F.lead("chunk").over(mates).isNull().alias("last"),
        F.lag("ending").over(mates).alias("before"), F.lag("high").over(mates).alias("high_before"),
    ))
    alone = F.col("last") & F.col("before").isNull()
    several = linked.where(~alone)
    true_costs = F.array(*map(F.lit, FINAL)).alias("behind")
    ready = linked.where(alone).select("*", true_costs, F.lit(0).alias("place"))
    if not several.isEmpty():
        ready = ready.unionByName(several.join(converged(several), "chunk"))

    kind = pa.struct(list(arrow_schema(EDITED)))

    def trace_chunks(*columns: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in columns), strict=True)
        return pa.array([edited(t, tuple(b), *more) for t, b, *more in rows], kind)

    traced = F.arrow_udf(trace_chunks, EDITED)("turns", "behind", "place", "last", "before")
    # A turn number that the chunk before ended with is counted there.
    own = F.col("different") - F.coalesce((F.col("low") == F.col("high_before")).cast("long"), F.lit(0))
    return ready.select("conv_id", "chunk", *PLACE, "low", "high", own.alias("different"), traced.alias("t")).select("*", "t.*").drop("t")


def repaired_turns(conversations: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, ``position`` from 0, role and text.

    Each conversation streams through one task in order, next to its plan, and
    is never held there as a whole."""
    key = conversations.schema["conv_id"].dataType.simpleString()
    texts = described(conversations).select("conv_id", *PLACE, F.lit(None).cast("long").alias("chunk"), "text")
    plans = plan.select("conv_id", *PLACE, "chunk", F.col("edits").alias("text"))
    # A chunk's plan sorts before the text of its first turn.
    mixed = texts.unionByName(plans).repartition("conv_id").sortWithinPartitions(*_order(F.asc_nulls_last("chunk")))
    schema = f"conv_id {key}, position long, role string, text string"
    arrow = arrow_schema(schema)
    roles = {"u": "user", "a": "assistant"}

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, edits, at, position, begun = None, "", 0, 0, False
        out: list[tuple] = []

        def put(role: str, text: str) -> None:
            nonlocal position
            out.append((of, position, role, text))
            position += 1

        def insert() -> None:
            nonlocal at
            while at < len(edits) and edits[at] in roles:
                put(roles[edits[at]], "")
                at += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [()] * 4
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

        for batch in batches:
            for conv_id, role, chunk, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "chunk", "text")), strict=True):
                if not begun or conv_id != of:
                    insert()
                    of, edits, at, position, begun = conv_id, "", 0, 0, True
                if chunk is not None:
                    edits, at = edits[at:] + text, 0
                    continue
                insert()
                edit, at = edits[at], at + 1
                if edit != "D":
                    put(role if edit == "K" else roles[edit.lower()], text)
            yield flush()
        insert()
        yield flush()

    return mixed.mapInArrow(apply, schema)


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation: its turns as ``role:text``, with
    line feeds between them.  ``turns`` comes from ``repaired_turns``."""
    key = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {key}, repaired_sha256 string"
    arrow = arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, running = None, None
        for batch in batches:
            found = []
            for conv_id, position, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if position == 0:
                    if running is not None:
                        found.append({"conv_id": of, "repaired_sha256": running.hexdigest()})
                    of, running = conv_id, hashlib.sha256()
                running.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(found, schema=arrow)
        if running is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": of, "repaired_sha256": running.hexdigest()}], schema=arrow)

    return turns.mapInArrow(digest, schema)


def repair_report(conversations: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row for each conversation: missing turn numbers (``gaps``), faulty
    turns by their first fault, ``illegal`` neighbours by role, the repair's
    cost and edits (``audit``: D delete, I insert, K keep, R new role), and the
    digest of the repaired turns.  Input as for ``plan_repairs``."""
    plan = settled(plan_repairs(conversations, chunk))
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    pieces = F.array_sort(F.collect_list(F.struct("chunk", "edits")))
    audit = F.translate(F.array_join(F.transform(pieces, lambda p: p["edits"]), ""), "uaUA", "IIRR")
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("different"), F.lit(0))
    found = plan.groupBy("conv_id").agg(gaps.alias("gaps"), *(F.sum(c).alias(c) for c in counts), audit.alias("audit"))
    hashes = digests(repaired_turns(conversations, plan))
    empty = hashlib.sha256().hexdigest()
    one = found.select("*", F.lit(None).cast("string").alias("repaired_sha256"))
    none = [F.lit(None).cast(f.dataType).alias(f.name) for f in found.schema if f.name != "conv_id"]
    both = one.unionByName(hashes.select("conv_id", *none, "repaired_sha256"))
    merged = both.groupBy("conv_id").agg(*(F.max(c).alias(c) for c in both.columns[1:]))
    return merged.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(empty)))
