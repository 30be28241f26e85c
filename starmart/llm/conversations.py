"""Conversations repaired with the cheapest edits, so that user and assistant take turns.

A repaired conversation may start with a system turn, then has user and assistant turns by
turns, and ends with an assistant; or it is empty. Edits keep, rename or delete a turn or
insert an empty one. Which edits are made is one shortest path: a node is a turn and the role
last spoken, and an edge has one whole number for a weight. Its high digits are the edits'
cost. Its low digits are their letters, in the place that belongs to that turn and padded with
zeros, so that of equally cheap repairs the first by its letters has the smallest sum.

Only a few bytes per turn go through a conversation's task: turns are numbered by ranges of
their order, faults are marked by Spark, and edits find their texts by the turn's number. A
conversation with a third of all turns is therefore never held as text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.operators.keys import number_rows

RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# Letters of edits in ASCII order; 0 fills a turn's unused digits.
_LETTERS = {"D": 1, "I": 2, "K": 3, "R": 4}
_DIGIT_BITS, _TURN_DIGITS = 3, 3
_TURN_BITS = _DIGIT_BITS * _TURN_DIGITS
# Turns whose letters share one number. Longer conversations are cut into such blocks, which
# changes no result: two different ways through a block differ in its letters.
BLOCK_TURNS = 256

# Who spoke last, and what may follow.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_INITIALS = "sua?"
_FAULTS = ("", "blank", "duplicate", "truncated")
_LEGAL = {"su", "ua", "au"}
_OUT_ROWS = 20_000

_PLAN = ("number long, edits string, roles string, gaps long, blank long, duplicate long, truncated long, illegal long, "
         "cost long, audit string")
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _ways(spoken: int, turn: tuple[str, str] | None) -> Iterator[tuple[int, int, str, str]]:
    """Every way past a turn (initial, fault), or past the end (None).

    Each is who has spoken last then, the cost, the edits' letters and their roles' initials.
    """
    roles = ""
    for inserted in range(_TURN_DIGITS):
        cost, letters = INSERT * inserted, "I" * inserted
        if turn is None:
            if spoken in (_START, _ASSISTANT):
                yield _START, cost, letters, roles
        else:
            initial, fault = turn
            yield spoken, cost + DELETE, letters + "D", roles + "-"
            if fault in ("", "truncated"):
                cost += TRUNCATED if fault else 0
                if (spoken, initial) in _NEXT:
                    yield _NEXT[spoken, initial], cost, letters + "K", roles + initial
                for role in "ua":
                    if (spoken, role) in _NEXT:
                        yield _NEXT[spoken, role], cost + RENAME, letters + "R", roles + role
        roles += "a" if spoken == _USER else "u"
        spoken = _NEXT[spoken, roles[-1]]


def _digits(letters: str) -> int:
    """Letters as digits, the first one highest, zeros after the last."""
    number = 0
    for k in range(_TURN_DIGITS):
        number = number << _DIGIT_BITS | (_LETTERS[letters[k]] if k < len(letters) else 0)
    return number


def _table() -> tuple[list, list]:
    """For every turn and who spoke last: the best way to each next speaker, and what its digits mean."""
    weights, meanings = [], []
    for turn in [(initial, fault) for initial in _INITIALS for fault in _FAULTS] + [None]:
        weights.append([])
        meanings.append([])
        for spoken in range(4):
            best = {}
            for after, cost, letters, roles in _ways(spoken, turn):
                way = cost, _digits(letters), letters, roles
                best[after] = min(way, best.get(after, way))
            weights[-1].append([(after, cost, digits) for after, (cost, digits, _, _) in best.items()])
            meanings[-1].append({digits: (after, letters, roles) for after, (_, digits, letters, roles) in best.items()})
    return weights, meanings


_WEIGHTS, _MEANINGS = _table()
_PAST_END = len(_WEIGHTS) - 1


def cheapest_edits(turns: bytes) -> tuple[int, list[tuple[str, str]]]:
    """The cost of repairing a conversation, and the letters and roles' initials of the edits at each turn.

    A turn is four times its initial's place in ``_INITIALS`` plus its fault's in ``_FAULTS``.
    What is inserted after the last turn stands with it.
    """
    turns += bytes([_PAST_END])
    blocks = [turns[k:k + BLOCK_TURNS] for k in range(0, len(turns), BLOCK_TURNS)]
    costs, decided = [0] * 4, []
    for block in reversed(blocks):
        cost_place = _TURN_BITS * len(block)
        sums = [cost << cost_place for cost in costs]
        for k, turn in enumerate(reversed(block)):
            sums = [min((cost << cost_place) + (digits << _TURN_BITS * k) + sums[after] for after, cost, digits in ways)
                    for ways in _WEIGHTS[turn]]
        decided.append(sums)
        costs = [total >> cost_place for total in sums]

    edits, spoken = [], _START
    for block, sums in zip(blocks, reversed(decided), strict=True):
        letters = sums[spoken]
        for k, turn in enumerate(block, 1):
            digits = letters >> _TURN_BITS * (len(block) - k) & (1 << _TURN_BITS) - 1
            spoken, *edit = _MEANINGS[turn][spoken][digits]
            edits.append(tuple(edit))
    last = edits.pop()
    edits[-1] = edits[-1][0] + last[0], edits[-1][1] + last[1]
    return costs[_START], edits


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row of edits for each turn (conversation, number, turn, code) and one of counts for each conversation."""
    names = ["conversation", *(column.split()[0] for column in _PLAN.split(", "))]
    schema, out = None, []

    def batch() -> pa.RecordBatch:
        rows = [list(column) for column in zip(*out, strict=True)]
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, schema, strict=True)], names=names)

    def planned(conversation, first: int, turns: bytearray, places: list) -> Iterator[pa.RecordBatch]:
        cost, edits = cheapest_edits(bytes(turns))
        for k, (letters, roles) in enumerate(edits):
            out.append((conversation, first + k, letters, roles, *[None] * 7))
            if len(out) >= _OUT_ROWS:
                yield batch()
        initials = "".join(_INITIALS[turn >> 2] for turn in turns)
        faults = [sum(turn & 3 == k for turn in turns) for k in (1, 2, 3)]
        lowest, highest, distinct = places
        out.append((conversation, None, None, None, highest - lowest + 1 - distinct if distinct else 0, *faults,
                    sum(initials[k:k + 2] not in _LEGAL for k in range(len(initials) - 1)), cost, "".join(x for x, _ in edits)))

    conversation, first, turns, places = None, 0, bytearray(), [None, None, 0]
    for rows in batches:
        if schema is None:
            schema = [rows.schema.field(0).type, pa.int64(), pa.string(), pa.string(), *[pa.int64()] * 6, pa.string()]
        for name, number, place, code in zip(*[column.to_pylist() for column in rows.columns], strict=True):
            if turns and name != conversation:
                yield from planned(conversation, first, turns, places)
                turns, places = bytearray(), [None, None, 0]
            if not turns:
                conversation, first = name, number
            turns.append(code)
            if place is not None and place != places[1]:
                places = [place if places[0] is None else places[0], place, places[2] + 1]
    if turns:
        yield from planned(conversation, first, turns, places)
    if out:
        yield batch()


def _codes(role: Column, text: Column, repeated: Column) -> Column:
    """A turn's initial and first fault as one number."""
    initial = F.coalesce(*[F.when(F.startswith(role, F.lit(x)), F.lit(k)) for k, x in enumerate(_INITIALS[:-1])],
                         F.lit(len(_INITIALS) - 1))
    fault = (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), 1).when(repeated, 2)
             .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), 3).otherwise(0))
    return initial * 4 + fault


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Conversations with their faults and repairs, and the turns of the repaired ones.

    The first table has one row per conversation: its id, the counts gaps (turn numbers missing
    between its first and last), blank, duplicate, truncated (a turn counts for its first fault)
    and illegal (neighbouring turns whose roles do not follow one another), the cost and, in
    order, the letters of its edits: Keep, Rename, Delete, Insert.

    The second has conv_id, turn, role, text and edit of every turn that is kept, renamed or
    inserted; ``number`` and ``step`` give their order. Turns stand by number, null ones first,
    then by role and text. Null roles and texts count as empty. Turns without a conversation's
    id make one conversation. Other columns are left behind, whatever their names.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))])
    numbered = number_rows(rows, [F.asc("conversation"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")], "number")
    said = F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))
    marked = numbered.select("conversation", "number", "turn", said.alias("said"), _codes(
        F.col("role"), F.col("text"), F.lit(False)).alias("alone"), _codes(F.col("role"), F.col("text"), F.lit(True)).alias("again"))
    earlier = F.row_number().over(Window.partitionBy("conversation", "said").orderBy("number")) > 1
    light = marked.select("conversation", "number", "turn", F.when(earlier, F.col("again")).otherwise(F.col("alone")).alias("code"))
    kind = dict(rows.dtypes)["conversation"]
    plan = stored(light.repartition("conversation").sortWithinPartitions("conversation", "number")
                  .mapInArrow(_plan, f"conversation {kind}, {_PLAN}"), "edits")

    summary = plan.where("audit is not null").select(F.col("conversation").alias(conversation), *_COUNTS, "audit")
    edits = plan.where("number is not null").select("number", "edits", "roles")
    steps = edits.join(numbered, "number").withColumn("step", F.explode(F.sequence(F.lit(1), F.length("edits"))))
    edit = F.substring("edits", F.col("step"), F.lit(1))
    given = F.when(F.substring("roles", F.col("step"), F.lit(1)) == "u", "user").otherwise("assistant")
    repaired = steps.withColumn("edit", edit).where("edit != 'D'").select(
        F.col("conversation").alias(conversation), "number", "step", "turn",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(given).alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"), "edit")
    return summary, repaired


def digests(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 of every conversation's turns, each as role:text, with line breaks between them.

    A task reads a conversation turn by turn and holds none of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, kind = None, None, None
        for batch in batches:
            ids, kind = [], batch.schema.field(0).type
            sums = []
            for name, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if digest is not None and name == current:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        ids.append(current)
                        sums.append(digest.hexdigest())
                    current, digest = name, hashlib.sha256()
                digest.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(sums, pa.string())], names=[conversation, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], names=[conversation, "sha256"])

    lines = (repaired.select(conversation, "number", "step", F.concat("role", F.lit(":"), "text").alias("line"))
             .repartition(conversation).sortWithinPartitions(conversation, "number", "step").select(conversation, "line"))
    return lines.mapInArrow(run, f"`{conversation}` {dict(repaired.dtypes)[conversation]}, sha256 string")
