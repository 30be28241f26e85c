"""Benchmark items that occur in documents, found by fingerprints of item-sized windows.

A window is as long as an item and its fingerprint (SimHash) has the majority bits of its
pairs of neighbouring words, so windows that resemble an item differ from its fingerprint in few
bits. An edited word breaks only two pairs, so slightly edited items are still found.
Fingerprints are cut into blocks; of two within the radius, at least one block differs
in no more bits than the radius divided by the blocks, and the index holds every such
variant of an item's blocks. All fingerprints within the radius are therefore found, and
the weighted similarity of the pairs themselves decides.

Windows are laid where a run of five words of an item occurs, in the position it has in the
item: a passage without any such run is another text that happens to use the same words.
Everything runs in Spark's own functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.plain_words import plain_words
from starmart.llm.tables import stored, texts

RUN_WORDS, PAIR_WORDS = 5, 2
MIN_SIMILARITY = 0.8
# Fingerprints of 64 bits in four blocks.
RADIUS = 15
_BLOCKS, _BLOCK_BITS = 4, 16
# Bits of the set that tells which runs can belong to an item; its size is fixed.
_FILTER_BITS = 20


def _runs(words: Column, n_words: Column, length: int) -> Column:
    """Hashes of the runs of ``length`` words; the whole sequence if it has fewer, none if it has none."""
    def run(k: Column) -> Column:
        return F.xxhash64(*[F.get(words, k + i) for i in range(length)])

    return (F.when(n_words >= length, F.transform(F.sequence(F.lit(0), n_words - length), run))
            .when(n_words > 0, F.array(F.xxhash64(F.array_join(words, " "))))
            .otherwise(F.array().cast("array<bigint>")))


def _worded(df: DataFrame, *columns: str) -> DataFrame:
    """``columns`` with the words of the text and their number."""
    split = df.select(*columns, plain_words("text").alias("plain")).select(
        *columns, F.when(F.col("plain") == "", F.array().cast("array<string>"))
        .otherwise(F.split("plain", " ")).alias("words"))
    return split.select(*columns, "words", F.size("words").alias("n_words"))


def fingerprint(pairs: Column) -> Column:
    """64 bits, each the majority of that bit over the pairs; a tie gives 0."""
    ones = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.aggregate(
        pairs, F.lit(0), lambda total, gram: total + F.getbit(gram, bit).cast("int") * 2 - 1) > 0)
    return F.aggregate(ones, F.lit(0).cast("long"), lambda bits, one: F.shiftleft(bits, 1).bitwiseOR(one.cast("long")))


def _block(bits: Column, number: int) -> Column:
    return F.shiftrightunsigned(bits, number * _BLOCK_BITS).bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1)).cast("int")


def _counted(df: DataFrame, name: str) -> DataFrame:
    """``df`` with its pairs as ``name``; repeated ones are told apart, so overlaps weigh them by their count."""
    return df.withColumn("ordered", F.array_sort("pairs")).withColumn(name, F.transform(
        "ordered", lambda gram, k: F.xxhash64(gram, k - F.array_position(F.col("ordered"), gram)))).drop("ordered", "pairs")


def _probes(gram: Column) -> list[Column]:
    """Two positions of a run in the filter."""
    mask = F.lit((1 << _FILTER_BITS) - 1)
    return [gram.bitwiseAND(mask), F.shiftrightunsigned(gram, _FILTER_BITS).bitwiseAND(mask)]


def _filter(grams: DataFrame) -> Column:
    """A constant array of 64-bit words with both positions of every item's runs set."""
    words = (grams.select(F.explode(F.array(*_probes(F.col("gram")))).alias("at"))
             .groupBy((F.shiftright("at", 6)).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).collect())
    values = [0] * (1 << _FILTER_BITS - 6)
    for row in words:
        values[row["word"]] = row["bits"]
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def find_items(docs: DataFrame, items: DataFrame, keys: tuple[str, ...] = ("doc_id",), item_id: str = "item_id",
               min_similarity: float = MIN_SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """Items (item_id, text) that occur in documents, one row per document and item.

    Returns the document's ``keys``, item_id, first_word and n_words of its most similar
    window and that similarity: the weight of the pairs in common over that of all.
    Null, empty and wordless texts match nothing. Shorter texts than five words match only
    as a whole. Repeated rows of a document give one row; the first window wins a tie.
    """
    worded = _worded(texts(items, item_id), item_id).where("n_words > 0")
    runs, pairs = [_runs(F.col("words"), F.col("n_words"), length) for length in (RUN_WORDS, PAIR_WORDS)]
    known_items = stored(worded.select(F.col(item_id).alias("item_id"), F.col("n_words").alias("size"),
                                       runs.alias("runs"), pairs.alias("pairs")), "items")
    places = stored(known_items.select("size", F.posexplode("runs").alias("place", "gram")).distinct(), "places")
    known = _filter(places)

    def may_be_item(gram: Column) -> Column:
        one, two = [F.getbit(F.get(known, F.shiftright(at, 6).cast("int")), at.bitwiseAND(F.lit(63)).cast("int")) == 1
                    for at in _probes(gram)]
        return one & two

    # Documents that may hold a run of an item, with those runs and their places.
    documents = _worded(texts(docs, *keys), *keys).withColumn("runs", runs)
    hits = F.filter(F.transform("runs", lambda gram, at: F.when(may_be_item(gram), F.struct(at.alias("at"), gram.alias("gram")))),
                    lambda hit: hit.isNotNull())
    # The row number beside them keeps Spark from working the places out again in the condition.
    suspects = stored(documents.select(*keys, "n_words", "words", hits.alias("hits"), F.monotonically_increasing_id().alias("row"))
                      .where(F.size("hits") > 0).select(*keys, "n_words", pairs.alias("pairs"), "hits", "row"), "suspects")

    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.col("n_words") - F.col("size")))
    laid = (suspects.select("row", "n_words", F.inline("hits"))
            .join(places, "gram").select("row", "size", start.alias("first_word")).distinct())
    inside = F.slice("pairs", F.col("first_word") + 1, F.greatest(F.lit(1), F.col("size") - PAIR_WORDS + 1))
    windows = stored(laid.join(suspects.drop("hits"), "row")
                     .select("row", *keys, "size", "first_word", F.least("size", "n_words").alias("n_words"),
                             inside.alias("pairs"))
                     .withColumn("bits", fingerprint(F.col("pairs"))), "windows")

    # Every variant of an item's blocks that the radius allows, against the distinct fingerprints.
    variants = F.array(*[F.lit(sum(1 << b for b in flipped)) for n in range(radius // _BLOCKS + 1)
                         for flipped in combinations(range(_BLOCK_BITS), n)])
    blocks = F.array(*[F.struct(F.lit(n).alias("block"), _block(F.col("bits"), n).alias("value")) for n in range(_BLOCKS)])
    marked = known_items.select("item_id", "size", fingerprint(F.col("pairs")).alias("item_bits"))
    # Stored, so that Spark knows its size before it chooses how to join it.
    index = stored(marked.withColumn("bits", F.col("item_bits")).select("item_id", "size", "item_bits", F.inline(blocks))
             .select("item_id", "size", "item_bits", "block", "value", F.explode(variants).alias("flipped"))
             .withColumn("value", F.col("value").bitwiseXOR(F.col("flipped"))).drop("flipped"), "index")
    near = (windows.select("size", "bits").distinct().select("size", "bits", F.inline(blocks))
            .join(index, ["size", "block", "value"])
            .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= radius)
            .select("size", "bits", "item_id").distinct())

    counted = _counted(known_items.select("item_id", "pairs"), "item_grams")
    common = F.size(F.array_intersect("grams", "item_grams"))
    similarity = common / (F.size("grams") + F.size("item_grams") - common)
    best = F.struct("similarity", (-F.col("first_word")).alias("early"), "n_words")
    return (_counted(windows, "grams").join(near, ["size", "bits"]).join(counted, "item_id")
            .withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity)
            .groupBy(*keys, "item_id").agg(F.max(best).alias("best"))
            .select(*keys, "item_id", (-F.col("best.early")).cast("long").alias("first_word"),
                    F.col("best.n_words").cast("long").alias("n_words"), "best.similarity"))
