"""Repaired conversations against a search through all ways to repair them."""

import hashlib
import heapq
import random

import pytest

from starmart.llm import conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def search(turns):
    """Cost, letters and turns of the cheapest repair of (role, text, fault), by trying the cheapest way first."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at > len(turns):
            return cost, audit, list(out)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        ways = [(3, "I", at, r, (NAMES[r], "")) for r in "ua" if r in FOLLOWS[last]]
        if at == len(turns) and last in ("", "a"):
            ways.append((0, "", at + 1, last, None))
        if at < len(turns):
            role, text, fault = turns[at]
            ways.append((4, "D", at + 1, last, None))
            if fault in ("", "truncated"):
                more = 3 if fault else 0
                ways += [(more + 3, "R", at + 1, r, (NAMES[r], text)) for r in "ua" if r in FOLLOWS[last]]
                if role and role[0] in FOLLOWS[last]:
                    ways.append((more, "K", at + 1, role[0], (role, text)))
        for more, letter, to, spoken, turn in ways:
            heapq.heappush(heap, (cost + more, audit + letter, to, spoken, out + ((turn,) if turn else ())))


def with_faults(rows):
    """Turns (role, text, fault) of rows (turn, role, text), in order."""
    seen, out = set(), []
    for _, role, text in sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:])):
        words = text.strip(" \t\n\v\f\r")
        out.append((role, text, "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    return out


@pytest.mark.parametrize("block", [1, 3, 256])
def test_edits_are_the_cheapest_and_first_in_order(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    draw = random.Random(block)
    for _ in range(500):
        turns = [(draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), "x",
                  draw.choice(["", "", "", "", "blank", "duplicate", "truncated"])) for _ in range(draw.randint(1, 10))]
        codes = bytes(("sua".find(role[:1] or "?") % 4) * 4 + conversations._FAULTS.index(fault) for role, _, fault in turns)
        cost, edits = conversations.cheapest_edits(codes)
        assert (cost, "".join(letters for letters, _ in edits)) == search(turns)[:2]


@pytest.fixture(scope="module")
def talks():
    """Made-up conversations: lost, repeated, cut off, blank and null turns, one of 700 turns and one without an id."""
    draw = random.Random(9)
    lines = ["Fine.", "Why?", "cut off", "", None, " \t", "A: b.", "No!\n"]
    made = {k: [(draw.choice([None, *range(8)]), draw.choice(["user", "assistant", "system", "tool", None]), draw.choice(lines))
                for _ in range(draw.randint(1, 9))] for k in range(60)}
    made[None] = [(0, "user", "Hello."), (1, "assistant", "Hello.")]
    made[99] = [(t, "user" if t % 3 else "assistant", f"Line {t}.") for t in range(700)]
    return made


def test_repaired_conversations_equal_the_search(spark, talks):
    rows = [(k, *turn, 0, "x") for k, turns in talks.items() for turn in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, number int, edits string")
    summary, repaired = conversations.repair(frame)
    found = {r.conv_id: r for r in summary.collect()}
    sums = {r.conv_id: r.sha256 for r in conversations.digests(repaired).collect()}
    left = {}
    for r in repaired.orderBy("number", "step").collect():
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    assert found.keys() == talks.keys()
    for key, turns in talks.items():
        faulty = with_faults(turns)
        cost, audit, kept = search(faulty)
        r, places = found[key], {t for t, _, _ in turns if t is not None}
        assert (r.cost, r.audit, left.get(key, [])) == (cost, audit, kept)
        assert [r.blank, r.duplicate, r.truncated] == [sum(f == name for _, _, f in faulty) for name in ("blank", "duplicate", "truncated")]
        assert r.gaps == (max(places) - min(places) + 1 - len(places) if places else 0)
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(faulty, faulty[1:]))
        if kept:
            assert sums[key] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()


def test_no_conversations(spark):
    summary, repaired = conversations.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert summary.count() == repaired.count() == conversations.digests(repaired).count() == 0
