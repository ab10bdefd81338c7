"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by one or
more pairs of a user and an assistant turn. Rows are edited one by one: Keep
(free), Rerole to user or assistant (3), Delete (4), and Insert an empty user or
assistant turn (3). Blank rows and rows that repeat an earlier one have to go;
keeping a truncated row costs 3 more. The edits, written as their initials, are
the conversation's audit; of equally cheap ones the alphabetically least counts.

Edits are paths through a lattice: a node is a number of rows dealt with and what
the repaired conversation ends with so far. A bidirectional Dijkstra search finds
the cheapest path: a forward and a reverse heap run until no cheaper or equally
cheap crossing can follow, and the least audit among the crossings is taken.

Rows are range-partitioned in turn order, so a very long conversation spreads
over many tasks. Each task cuts its rows into stretches of at most ``STRETCH``
and solves a stretch for every state it may begin and end in; a conversation's
stretches are then chained. Only audits, not texts, meet in one place.

Null roles match no role, null texts are blank. Null turns come first. Rows of
one turn are ordered by role, then text, with a repeated row after its first
copy. An empty table gives empty results; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stored

STRETCH = 256
STRETCH_CHARS = 1 << 22
SOLID = r"[^\x20\x09-\x0D]"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# What the repaired conversation ends with: nothing yet, a system, user or assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {("s", EMPTY): SYSTEM, **{("u", state): USER for state in (EMPTY, SYSTEM, ASSISTANT)}, ("a", USER): ASSISTANT}
ORDERLY = {"su", "ua", "au"}

# One letter per row: its role's initial in lower case ('x' for other roles), in
# upper case if truncated; '!' for rows that have to go.
GONE = "!"

Path = tuple[int, str]


def _forward(rows: str, place: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    """Edits that leave a node: cost, initial, next node."""
    if place < len(rows):
        yield DELETE, "D", place + 1, state
        if rows[place] != GONE:
            extra = TRUNCATED if rows[place].isupper() else 0
            kept = AFTER.get((rows[place].lower(), state))
            if kept is not None:
                yield extra, "K", place + 1, kept
            yield REROLE + extra, "R", place + 1, ASSISTANT if state == USER else USER
    yield INSERT, "I", place, ASSISTANT if state == USER else USER


def _reverse(rows: str, place: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    """Edits that lead to a node: cost, initial, previous node."""
    for before in range(4):
        for start in (place - 1, place):
            if start >= 0:
                for cost, edit, *end in _forward(rows, start, before):
                    if end == [place, state]:
                        yield cost, edit, start, before


def cheapest_edits(rows: str, begin: int, end: int) -> Path | None:
    """The least (cost, audit) that takes ``rows`` from state ``begin`` to ``end``; None if nothing does.

    Both heaps are ordered by cost, then by rows dealt with, so every equally
    cheap way into a node is known before the node is settled.
    """
    if not rows:
        return (0, "") if begin == end else None
    found: Path | None = None
    heaps = [[(0, 0, "", begin)], [(0, -len(rows), "", end)]]
    settled: list[dict[tuple[int, int], Path]] = [{}, {}]
    while heaps[0] and heaps[1]:
        if found and all(settled) and heaps[0][0][0] + heaps[1][0][0] > found[0]:
            break
        back = int(heaps[1][0][0] < heaps[0][0][0] or not settled[1])
        cost, progress, audit, state = heapq.heappop(heaps[back])
        place = abs(progress)
        if (place, state) in settled[back]:
            continue
        settled[back][place, state] = cost, audit
        for step, edit, *node in (_reverse if back else _forward)(rows, place, state):
            longer = edit + audit if back else audit + edit
            if tuple(node) not in settled[back]:
                heapq.heappush(heaps[back], (cost + step, -node[0] if back else node[0], longer, node[1]))
            if other := settled[1 - back].get(tuple(node)):
                crossing = cost + step + other[0], other[1] + longer if back else longer + other[1]
                found = min(found or crossing, crossing)
    return found


def chain(stretches: list[dict[tuple[int, int], Path]]) -> Path:
    """The least (cost, audit) of a conversation from its stretches' paths by first and last state."""
    settled, ways = [], {EMPTY: (0, "")}
    for paths in stretches:
        onward: dict[int, Path] = {}
        for (begin, end), (cost, audit) in paths.items():
            if begin in ways:
                way = ways[begin][0] + cost, ways[begin][1] + audit
                onward[end] = min(onward.get(end, way), way)
        # What all ways share is written down once, so only their last edits are compared.
        shared = len(os.path.commonprefix([audit for _, audit in onward.values()]))
        settled.append(next(iter(onward.values()))[1][:shared])
        ways = {end: (cost, audit[shared:]) for end, (cost, audit) in onward.items()}
    cost, rest = min(ways[end] for end in (EMPTY, ASSISTANT) if end in ways)
    return cost, "".join(settled) + rest


def marked_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with ``copy`` (1 for the first of equal rows) and each row's first ``fault``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    last = F.regexp_extract("text", rf"({SOLID})[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(~F.col("text").rlike(SOLID), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    return rows.withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault)


STRETCHES = """conv_id long, part int, number int, rows string, roles string,
  blank long, duplicate long, truncated long, first_turn long, last_turn long, turns_seen long,
  paths array<struct<begin:int,end:int,cost:long,audit:string>>, turns array<struct<role:string,text:string>>"""


def _stretch(rows: list[dict], number: int, begins: tuple[int, ...]) -> dict:
    faults = [row["fault"] for row in rows]
    roles = "".join(row["role"][:1] if row["role"][:1] in ("s", "u", "a") else "x" for row in rows)
    letters = "".join(
        GONE if fault in ("blank", "duplicate") else role.upper() if fault else role
        for role, fault in zip(roles, faults, strict=True)
    )
    numbered = [row["turn"] for row in rows if row["turn"] is not None]
    found = [(begin, end, cheapest_edits(letters, begin, end)) for begin in begins for end in range(4)]
    return {
        "conv_id": rows[0]["conv_id"],
        "part": rows[0]["part"],
        "number": number,
        "rows": letters,
        "roles": roles,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "first_turn": min(numbered, default=None),
        "last_turn": max(numbered, default=None),
        "turns_seen": len(set(numbered)),
        "paths": [{"begin": b, "end": e, "cost": p[0], "audit": p[1]} for b, e, p in found if p],
        "turns": [{"role": row["role"], "text": row["text"]} for row in rows],
    }


def _solve_stretches(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in order to solved stretches. Only a task's first conversation can have begun in an earlier task."""
    rows: list[dict] = []
    number = conversations = size = 0

    def closed() -> pa.RecordBatch:
        begins = (EMPTY,) if number == 0 and conversations else (EMPTY, SYSTEM, USER, ASSISTANT)
        return pa.RecordBatch.from_pylist([_stretch(rows, number, begins)], schema=schema)

    for batch in batches:
        for row in batch.to_pylist():
            changes = bool(rows) and row["conv_id"] != rows[0]["conv_id"]
            if changes or len(rows) == STRETCH or size > STRETCH_CHARS:
                yield closed()
                number, conversations = (0, conversations + 1) if changes else (number + 1, conversations)
                rows, size = [], 0
            rows.append(row)
            size += len(row["text"])
    if rows:
        yield closed()


def applied(rows: str, audit: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Each edit with the number of rows dealt with and the state after it."""
    place = 0
    for edit in audit:
        if edit == "K":
            state = AFTER[rows[place].lower(), state]
        elif edit != "D":
            state = ASSISTANT if state == USER else USER
        place += edit != "I"
        yield edit, place, state


REPORT = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
  pieces array<struct<part:int,number:int,state:int,edits:string>>"""


def _report(conv_id: int, stretches: list[dict]) -> dict:
    """One conversation's figures, and its edits by stretch."""
    cost, audit = chain([{(p["begin"], p["end"]): (p["cost"], p["audit"]) for p in s["paths"]} for s in stretches])
    roles = "".join(s["roles"] for s in stretches)
    numbered = [s for s in stretches if s["first_turn"] is not None]
    seen = sum(s["turns_seen"] for s in numbered)
    seen -= sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:], strict=False))
    bounds, edits = [0], [[EMPTY, ""]]
    for edit, place, state in applied("".join(s["rows"] for s in stretches), audit, EMPTY):
        edits[-1][1] += edit
        if place == bounds[-1] + len(stretches[len(edits) - 1]["rows"]) and len(edits) < len(stretches):
            bounds.append(place)
            edits.append([state, ""])
    return {
        "conv_id": conv_id,
        "gaps": numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - seen if numbered else 0,
        **{fault: sum(s[fault] for s in stretches) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(roles[i : i + 2] not in ORDERLY for i in range(len(roles) - 1)),
        "cost": cost,
        "audit": audit,
        "pieces": [
            {"part": s["part"], "number": s["number"], "state": state, "edits": own}
            for s, (state, own) in zip(stretches, edits, strict=True)
        ],
    }


def _edited(turns: list[dict], rows: str, edits: str, state: int) -> list[dict]:
    """A stretch's turns after its edits."""
    kept = []
    for edit, place, after in applied(rows, edits, state):
        role = "assistant" if after == ASSISTANT else "user"
        if edit == "K":
            kept.append(turns[place - 1])
        elif edit == "R":
            kept.append({"role": role, "text": turns[place - 1]["text"]})
        elif edit == "I":
            kept.append({"role": role, "text": ""})
    return kept


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report per conversation, and the repaired turns.

    ``turns`` has ``conv_id, turn, role, text``. The report counts missing turn
    numbers (``gaps``), rows by their first fault, and neighbouring roles that must
    not follow each other (``illegal``), and holds the repair's cost and audit. The
    repaired turns come as arrays ``turns`` of role and text, to be read in the
    order of ``part, number`` within a conversation.
    """
    spark = turns.sparkSession
    order = [F.col("turn").asc_nulls_first(), F.col("role")]
    marked = marked_turns(turns)
    ranged = marked.repartitionByRange("conv_id", *order, F.substring("text", 1, 40), "copy")
    ordered = ranged.sortWithinPartitions("conv_id", *order, "text", "copy").withColumn("part", F.spark_partition_id())
    stretch_schema = _arrow_schema(spark, STRETCHES)
    solved = ordered.mapInArrow(lambda batches: _solve_stretches(batches, stretch_schema), STRETCHES)
    stretches = stored(solved, "stretches")

    small = [c for c in stretches.columns if c not in ("conv_id", "turns")]
    chained = stretches.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*small))).alias("stretches"))
    report_schema = _arrow_schema(spark, REPORT)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_report(r["conv_id"], r["stretches"]) for r in batch.to_pylist()], report_schema)

    reports = stored(chained.mapInArrow(report, REPORT), "repairs")
    pieces = reports.select("conv_id", F.inline("pieces")).withColumnRenamed("edits", "own_edits")
    joined = stretches.select("conv_id", "part", "number", "rows", "turns").join(pieces, ["conv_id", "part", "number"])
    repaired = "conv_id long, part int, number int, turns array<struct<role:string,text:string>>"
    repaired_schema = _arrow_schema(spark, repaired)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {**row, "turns": _edited(row["turns"], row["rows"], row["own_edits"], row["state"])} for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, repaired_schema)

    return reports.drop("pieces"), joined.mapInArrow(edit, repaired)


def _arrow_schema(spark, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], ddl).schema)


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written ``role:text``, one turn after the other with line feeds between.

    A conversation is hashed as its turns stream by, so its length does not matter.
    """
    schema = "conv_id long, repaired_sha256 string"
    arrow = _arrow_schema(repaired.sparkSession, schema)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, begun = None, hashlib.sha256(), False
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is not None and row["conv_id"] != current:
                    done.append({"conv_id": current, "repaired_sha256": digest.hexdigest()})
                    digest, begun = hashlib.sha256(), False
                current = row["conv_id"]
                for turn in row["turns"]:
                    digest.update(f"{chr(10) if begun else ''}{turn['role']}:{turn['text']}".encode())
                    begun = True
            yield pa.RecordBatch.from_pylist(done, arrow)
        if current is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, "repaired_sha256": digest.hexdigest()}], arrow)

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
    return ordered.mapInArrow(digests, schema)
