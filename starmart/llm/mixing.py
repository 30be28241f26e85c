"""Documents of several sources mixed to target weights by systematic sampling.

Every document of a source is expected the same number of times: the source's target over
its size. Running sums of these expectations, from one random offset per source, cross as
many whole numbers at a document as the mix holds copies of it. Documents stand by size, so
copies spread evenly over short and long ones. The offset is drawn as a set of evenly spaced
ones, of which the one whose words come closest to the target is used: a source of few
documents can hold one that is as long as its whole target.

A document's running sum is its rank times one number, and ranks come from ranges of the
order, so no task holds a source. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import broadcast_within, stored
from starmart.operators.keys import number_rows

# Expected copies are counted in parts of 2**-24, so that running sums are exact.
_PART_BITS = 24
# A source's figures and its name, the name being at most a few hundred bytes.
_SOURCE_BYTES = 512
MAX_COPIES = 3
OFFSETS = 32
SEED = 20_240_101


def n_words(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, weights: Sequence[int], source: str = "source") -> DataFrame:
    """A weight (source, weight) for each source, taken in turn by the names' code points, null last."""
    names = number_rows(docs.select(F.col(source).alias("source")).distinct(), [F.asc_nulls_last("source")], "turn", start=0)
    return names.select("source", F.element_at(F.array(*[F.lit(w) for w in weights]),
                                               (F.col("turn") % len(weights) + 1).cast("int")).alias("weight"))


def _level(sources: DataFrame) -> float:
    """Words per unit of weight, when sources give no more than their ``most`` and the rest share what is missing.

    Each round reads one row of totals; a source that once reached its most stays there.
    """
    level, full = 0.0, -1
    while True:
        reached = F.col("most") <= F.col("weight") * level
        total, held, weight, now_full = sources.agg(
            F.sum("source_size"), F.sum(F.when(reached, F.col("most"))), F.sum(F.when(~reached, F.col("weight"))),
            F.count(F.when(reached, 1))).first()
        if now_full == full or not weight:
            return level
        level, full = (total - (held or 0)) / weight, now_full


def mix(docs: DataFrame, weights: DataFrame, max_copies: int = MAX_COPIES, seed: int = SEED, text: str = "text",
        source: str = "source", key: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """How often a mix of as many words as ``docs`` has holds each document.

    ``weights`` (source, weight) gives each source's share; a null source counts as one of its
    own, and sources without a weight above 0 give nothing. No source gives more than
    ``max_copies`` times its words, nor any document more copies than that; what is then missing
    is shared among the others by weight.

    Returns ``key``, source, size (words), source_size, target (words wanted from the source),
    copies and the columns ``keep``, whatever their names, in the struct ``kept``. Null and
    wordless texts have size 0. The same rows and seed give the same mix. Repeated rows count
    each. An empty table gives no rows.
    """
    rows = docs.select(F.col(source).alias("source"), F.col(key).alias("key"), n_words(text).alias("size"),
                       F.struct(F.lit(0).alias("_"), *keep).alias("kept"))
    # Stored first, since ranges are drawn from a reading of their own: words are counted once.
    ranked = number_rows(stored(rows, "sizes"), [F.asc_nulls_last("source"), F.asc("size"), F.asc_nulls_last("key")],
                         "number", start=0)
    weighted = weights.where("weight > 0").select(F.col("source").alias("name"), "weight")
    sources = ranked.groupBy("source").agg(F.min("number").alias("first"), F.sum("size").alias("source_size"))
    sources = stored(sources.join(weighted, F.col("source").eqNullSafe(F.col("name")), "left").select(
        F.col("source").alias("name"), "first", "source_size", F.coalesce("weight", F.lit(0)).alias("weight"),
        F.when(F.col("weight") > 0, F.col("source_size") * max_copies).otherwise(0).alias("most")), "sources")

    target = F.least(F.col("most").cast("double"), F.col("weight") * _level(sources))
    parts = F.coalesce(F.round(F.try_divide(target, F.col("source_size")) * (1 << _PART_BITS)), F.lit(0)).cast("long")
    shares = sources.select("name", "first", "source_size", target.alias("target"), parts.alias("expected"),
                            F.pmod(F.xxhash64(F.lit(seed), "name"), F.lit(1 << _PART_BITS)).alias("offset"))

    def copies(offset: Column) -> Column:
        before = (F.col("number") - F.col("first")) * F.col("expected") + offset
        return F.shiftright(before + F.col("expected"), _PART_BITS) - F.shiftright(before, _PART_BITS)

    def with_shares(shares: DataFrame) -> DataFrame:
        return ranked.join(broadcast_within(shares, _SOURCE_BYTES), F.col("source").eqNullSafe(F.col("name")))

    # The words that each offset would take, and the offset whose words are closest to the target.
    offsets = [F.pmod(F.col("offset") + k * (1 << _PART_BITS) // OFFSETS, F.lit(1 << _PART_BITS)) for k in range(OFFSETS)]
    taken = with_shares(shares).groupBy("name").agg(*[F.sum(copies(o) * F.col("size")).alias(f"taken{k}") for k, o in enumerate(offsets)])
    misses = F.array(*[F.struct(F.abs(F.col(f"taken{k}") - F.col("target")).alias("miss"), o.alias("offset")) for k, o in enumerate(offsets)])
    chosen = shares.join(taken.withColumnRenamed("name", "same"), F.col("name").eqNullSafe(F.col("same"))).select(
        "name", "first", "source_size", "target", "expected", F.array_min(misses)["offset"].alias("offset"))
    return with_shares(stored(chosen, "shares")).select(
        F.col("key").alias(key), "source", "size", "source_size", "target", copies(F.col("offset")).alias("copies"), "kept")


def repeated(mixed: DataFrame) -> DataFrame:
    """The rows of a mix, each as often as the mix holds it."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
