"""Dataset manifests against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from starmart.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, digest string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def grow(digests):
    """Root of a list of digests, and for each of them the digests left and right of its path."""
    paths, owners, nodes = [[] for _ in digests], [[k] for k in range(len(digests))], list(digests)
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for owner in owners[k]:
                    paths[owner].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        owners = [[o for k in run for o in owners[k]] for run in runs]
        nodes = [sha(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], paths


@pytest.fixture(scope="module")
def rows():
    """Made-up documents in sources of 1 to 30, with nulls, a repeated row and sources whose names sort by bytes."""
    sizes = {None: 3, "": 1, "Z": 2, "a": 30, "é": 4, "日本": 10}
    made = [(k * 7 % 101, source, None if k % 5 == 0 else "en", k, None if k % 4 == 0 else f"text é {k}\nmore", 1, "d")
            for k, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return [*made, made[10], (None, "a", None, None, "no id", 1, "d")]


def test_manifest_equals_a_tree_built_in_order(spark, rows):
    got = merkle.manifest(spark.createDataFrame(rows, SCHEMA), keep={"tree": F.col("n_chars")}).select(
        "doc_id", merkle.as_text(F.col("leaf")), merkle.as_text(F.col("subroot")), merkle.as_text(F.col("root")),
        merkle.proof_digest(F.col("proof")), merkle.as_text(merkle.folded(F.col("leaf"), F.col("proof"))), "tree").collect()
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(row), row[3]))
    ordered = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grow([leaf for _, _, leaf, _ in sorted(sources[s], key=lambda r: r[:3])]) for s in ordered}
    root, over = grow([trees[s][0] for s in ordered])
    expected = [(doc_id if known else None, leaf, trees[s][0], root, sha(*[a + b for a, b in path + above]), root, n_chars)
                for s, above in zip(ordered, over, strict=True)
                for (known, doc_id, leaf, n_chars), path in zip(sorted(sources[s], key=lambda r: r[:3]), trees[s][1], strict=True)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_a_changed_document_no_longer_leads_to_the_root(spark, rows):
    docs = spark.createDataFrame(rows[:20], SCHEMA)
    changed = merkle.leaf("doc_id", "source", "lang", "n_chars", F.concat("text", F.lit(" ")))
    proved = merkle.manifest(docs, keep={"changed": changed, "text": F.col("text")})
    fits = proved.select(F.col("text").isNull().alias("same"), (merkle.folded(F.col("changed"), F.col("proof")) == F.col("root")).alias("fits"))
    assert {tuple(r) for r in fits.collect()} == {(True, True), (False, False)}


@pytest.mark.parametrize("n", [0, 1])
def test_none_and_one_document(spark, rows, n):
    got = merkle.manifest(spark.createDataFrame(rows[:n], SCHEMA)).collect()
    assert [(r.doc_id, r.leaf == r.root == r.subroot, r.proof) for r in got] == [(rows[0][0], True, [])] * n
