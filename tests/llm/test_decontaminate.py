"""Benchmark items in documents, edited ones included, against a search of every window."""

import collections
import random
import re

import pytest

from starmart.llm import decontaminate

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo") for b in ("ra", "den", "fi", "go", "li", "mo", "pe", "sta", "w", "x")]
EDITS = {"same": lambda w, k: w, "changed": lambda w, k: [*w[:k], "altered", *w[k + 1:]],
         "left out": lambda w, k: [*w[:k], *w[k + 1:]], "added": lambda w, k: [*w[:k], "more", *w[k:]]}


def prose(draw, n):
    return [draw.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def made():
    """Made-up items, and documents that hold one of them, edited or not, or none."""
    draw = random.Random(3)
    items = [(f"item{k}", " ".join(prose(draw, draw.randint(20, 45)))) for k in range(40)]
    docs, planted = [], {}
    for edit, change in EDITS.items():
        for item_id, text in items:
            words = text.split()
            passage = change(words, draw.randrange(len(words)))
            planted[len(docs)] = (edit, item_id)
            docs.append(" ".join([*prose(draw, draw.randint(0, 80)), *passage, *prose(draw, draw.randint(0, 80))]).capitalize() + ".")
    docs += [" ".join(prose(draw, 150)) for _ in range(60)]
    # A run of an item alone is no leak.
    docs += [" ".join([*prose(draw, 40), *items[0][1].split()[:8], *prose(draw, 40)])]
    return items, docs, planted


def similarity(a, b):
    a, b = [collections.Counter(zip(words, words[1:])) for words in (a, b)]
    return sum((a & b).values()) / sum((a | b).values())


def search(items, docs):
    """The highest similarity of any item-sized window that stands where a run of the item does."""
    found = {}
    for doc_id, text in enumerate(docs):
        words = re.findall(r"\w+", text.lower())
        runs = collections.defaultdict(list)
        for at in range(len(words) - 4):
            runs[tuple(words[at:at + 5])].append(at)
        for item_id, item in items:
            item = item.split()
            starts = {max(0, min(at - k, len(words) - len(item))) for k in range(len(item) - 4) for at in runs.get(tuple(item[k:k + 5]), ())}
            best = max((similarity(words[s:s + len(item)], item) for s in starts), default=0)
            if best >= decontaminate.MIN_SIMILARITY:
                found[doc_id, item_id] = best
    return found


def test_edited_items_are_found_and_nothing_else(spark, made):
    items, docs, planted = made
    got = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.find_items(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")).collect()}
    expected = search(items, docs)
    assert got.keys() <= expected.keys() and all(got[k] == pytest.approx(expected[k]) for k in got)
    # Fingerprints can miss a window that is barely similar enough.
    assert len(got) >= 0.97 * len(expected)
    hits = collections.Counter(edit for doc_id, (edit, item_id) in planted.items() if (doc_id, item_id) in got)
    assert hits["same"] == 40 and all(hits[edit] >= 36 for edit in EDITS)
    assert {(doc_id, item_id) for doc_id, item_id in got} <= {(doc_id, item_id) for doc_id, (_, item_id) in planted.items()}
