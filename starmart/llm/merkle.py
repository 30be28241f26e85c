"""Manifests that reveal any change to a dataset: a hash tree per source and one over the sources.

Every document is a leaf. Nodes stand in runs of three, and a run's digests together make
their parent's. To build a level, each node is joined with the nodes in the other slots of
its run, and the nodes in slot 0 then emit the parents. The digests beside a leaf's path are
its proof: with them alone, one document can be checked against the root.

Joins are on a tree's number and a node's place, so a source with a third of all documents
is spread like any other. Texts are hashed where they are read and never moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import broadcast_within, stored
from starmart.operators.keys import number_rows

ARITY = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A source's number, start, size and name, the name being at most a few hundred bytes.
_SOURCE_BYTES = 512
_PROOF = "array<struct<left:binary,right:binary>>"


def _field(column: Column | str) -> Column:
    """A value with its length in bytes before it, so that no two rows are written alike."""
    value = (F.col(column) if isinstance(column, str) else column).cast("string")
    return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))


def leaf(*columns: Column | str) -> Column:
    """The digest of a row: SHA-256 of its columns' values, nulls told apart from any text."""
    return F.unhex(F.sha2(F.concat(*[_field(c) for c in columns]), 256))


def as_text(digests: Column) -> Column:
    """Digests in lower-case hexadecimal."""
    return F.lower(F.hex(digests))


def _combined(*digests: Column) -> Column:
    """The digest of digests, taken over their hexadecimal text."""
    return F.unhex(F.sha2(as_text(F.concat(*digests)), 256))


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by a proof."""
    return F.aggregate(proof, digest, lambda below, step: _combined(step.left, below, step.right))


def proof_digest(proof: Column) -> Column:
    """The digest of all digests of a proof, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: as_text(F.concat(step.left, step.right))), ""), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, place, digest, ...) with the digests left and right of theirs in the same run."""
    others = nodes.select("tree", F.col("place").alias("beside"), F.col("digest").alias("other"))
    slot = F.col("place") % ARITY
    left, right = [], []
    for shift in range(1, ARITY):
        nodes = (nodes.withColumn("beside", F.col("place") - slot + (slot + shift) % ARITY)
                 .join(others.withColumnRenamed("other", f"other{shift}"), ["tree", "beside"], "left").drop("beside"))
        wraps = slot + shift >= ARITY
        other = F.coalesce(f"other{shift}", F.lit(b""))
        left.append(F.when(wraps, other).otherwise(F.lit(b"")))
        right.append(F.when(wraps, F.lit(b"")).otherwise(other))
    return nodes.withColumns({"left": F.concat(*left), "right": F.concat(*right)}).drop(
        *[f"other{shift}" for shift in range(1, ARITY)])


def _grow(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels of trees with at most ``largest`` leaves, and the root of each tree.

    ``nodes`` has the tree, the place in it, the tree's size and the digest of each leaf. A
    tree that is down to one node keeps it unchanged while others grow.
    """
    levels = []
    while largest > 1:
        level = stored(_with_siblings(nodes), "tree-level")
        levels.append(level)
        nodes = level.where(F.col("place") % ARITY == 0).select(
            "tree", F.expr(f"place div {ARITY}").alias("place"), F.expr(f"(size + {ARITY - 1}) div {ARITY}").alias("size"),
            F.when(F.col("size") == 1, F.col("digest")).otherwise(_combined("digest", "right")).alias("digest"))
        largest = -(-largest // ARITY)
    return levels, nodes


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their proofs; ``above`` holds the steps that follow each tree's root, and its digest."""
    for level in reversed(levels):
        own = F.when(F.col("size") == 1, F.array().cast(_PROOF)).otherwise(
            F.array(F.struct("left", "right")))
        parents = above.select("tree", F.col("place").alias("parent"), "proof", "subroot")
        above = (level.withColumn("parent", F.expr(f"place div {ARITY}")).join(parents, ["tree", "parent"])
                 .withColumn("proof", F.concat(own, "proof")).drop("parent", "left", "right"))
    return above


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, source: str = "source", key: str = "doc_id",
             keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per document with its digest, its source's root, the dataset's root and its proof.

    Returns ``key``, leaf, subroot and root (binary digests), proof (a list of the digests left
    and right of the path, leaf first) and the columns named in ``keep``. Leaves stand by
    ``key`` within their source, and sources by their names' bytes; nulls come first and form a
    source of their own. Rows with the same key stand by their digests. Columns that are not
    among ``fields`` do not count, whatever their names. An empty table gives no rows.
    """
    rows = docs.select(F.col(source).alias("source"), F.col(key).alias("key"), leaf(*fields).alias("digest"),
                       F.struct(F.lit(0).alias("_"), *[c.alias(name) for name, c in (keep or {}).items()]).alias("kept"))
    # Stored first, since ranges are drawn from a reading of their own: texts are hashed once.
    numbered = number_rows(stored(rows, "leaves"), [F.asc_nulls_first("source"), F.asc_nulls_first("key"), F.asc("digest")],
                           "number", start=0)
    sources = numbered.groupBy("source").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    sources = stored(number_rows(sources, [F.asc("first")], "tree", start=0), "sources")
    count, largest = sources.agg(F.count("*"), F.max("size")).first()
    if not count:
        sources = sources.limit(0)
    named = broadcast_within(sources.withColumnRenamed("source", "name"), _SOURCE_BYTES)
    leaves = numbered.join(named, F.col("source").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "size", "digest", "key", "kept")
    levels, subroots = _grow(leaves, largest or 0)

    # The sources' roots are the leaves of the last tree.
    subroots = stored(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(count).alias("size"), "digest"),
                      "source-roots")
    top_levels, top = _grow(subroots, count)
    root = top.select("digest").first()
    none = F.array().cast(_PROOF)
    over_top = top.select("tree", "place", none.alias("proof"), F.col("digest").alias("subroot"))
    over_sources = (_descend(top_levels, over_top) if top_levels else subroots.withColumn("proof", none)).select(
        F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"))
    proved = _descend(levels, over_sources) if levels else leaves.join(over_sources, ["tree", "place"])
    return proved.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot",
                         F.lit(bytes(root[0]) if root else b"").alias("root"), "proof",
                         *[F.col("kept")[name].alias(name) for name in keep or {}])
