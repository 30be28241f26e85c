"""Mixed sources: shares, copies and words taken."""

import random

import pytest

from starmart.llm import mixing

SCHEMA = "doc_id long, source string, text string, size int, number string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: one large source, small ones, one without words, a null source and null texts."""
    draw = random.Random(5)
    sizes = [("big", 600), ("b", 60), ("c", 40), ("none", 3), (None, 30), ("tiny", 1)]
    rows = [(source, 0 if source == "none" else int(draw.paretovariate(1.2) * 20)) for source, n in sizes for _ in range(n)]
    return spark.createDataFrame([(k, s, None if s == "none" else " \t".join(["é,"] * n), 1, "x") for k, (s, n) in enumerate(rows)], SCHEMA)


def plain_targets(sizes, weights, most):
    """Targets by sharing the excess again and again."""
    total, full = sum(sizes.values()), {}
    while True:
        rest = [s for s in sizes if s not in full]
        weight = sum(weights[s] for s in rest)
        level = (total - sum(full.values())) / weight if weight else 0
        above = {s: most * sizes[s] for s in rest if level * weights[s] > most * sizes[s]}
        if not above:
            return full | {s: level * weights[s] for s in rest}
        full |= above


def test_sources_come_near_their_targets(docs):
    weights = mixing.cycled_weights(docs, (5, 2, 1))
    names = ["b", "big", "c", "none", "tiny", None]
    assert {r.source: r.weight for r in weights.collect()} == dict(zip(names, (5, 2, 1, 5, 2, 1), strict=True))
    rows = mixing.mix(docs, weights, keep=["size"]).collect()
    assert len(rows) == docs.count() and {r.kept["size"] for r in rows} == {1}
    sizes = {s: sum(r.size for r in rows if r.source == s) for s in names}
    targets = plain_targets(sizes, dict(zip(names, (5, 2, 1, 5, 2, 1), strict=True)), 3)
    for source in names:
        of_source = [r for r in rows if r.source == source]
        assert {r.source_size for r in of_source} == {sizes[source]}
        assert all(r.target == pytest.approx(targets[source]) and 0 <= r.copies <= 3 for r in of_source)
        taken = sum(r.copies * r.size for r in of_source)
        assert abs(taken - targets[source]) <= max(0.03 * targets[source], min(r.size for r in of_source))
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))


def test_reruns_agree_however_rows_are_dealt(docs):
    weights = mixing.cycled_weights(docs, (1,))
    def copies(rows, seed=1):
        return {r.doc_id: r.copies for r in mixing.mix(rows, weights, seed=seed).collect()}
    assert copies(docs) == copies(docs.repartition(7)) != copies(docs, seed=2)


def test_rows_are_repeated_as_often_as_the_mix_holds_them(docs):
    mixed = mixing.mix(docs, mixing.cycled_weights(docs, (5, 2, 1)))
    assert mixing.repeated(mixed).count() == sum(r.copies for r in mixed.collect())


def test_no_rows_and_no_words(spark, docs):
    none = docs.limit(0)
    assert mixing.mix(none, mixing.cycled_weights(none, (1,))).count() == 0
    wordless = docs.where("source = 'none'")
    assert {(r.size, r.target, r.copies) for r in mixing.mix(wordless, mixing.cycled_weights(wordless, (1,))).collect()} == {(0, 0.0, 0)}
