"""Text and number rules against Python's own, edge cases, and key numbering."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions import measures, text
from starmart.operators.keys import number_rows

# Letters, digits, punctuation and white space the LGA and school names mix.
ALPHABET = "abcXYZọéÑ'-. 3b\t\r\n\x0b\x1c  "


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, s STRING")
    return [r.out for r in df.select("i", expr(F.col("s")).alias("out")).orderBy("i").collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=20), min_size=50, max_size=50))
def test_strip_and_title_case_agree_with_python(spark, values):
    stripped = _apply(spark, values, text.strip)
    assert stripped == [v.strip() for v in values]
    titled = _apply(spark, values, text.title_case)
    assert titled == [v.title() for v in values]


def test_tidy_edge_cases(spark):
    values = ["\tohafia\n", "isiala-ngwa north", "o'neil", "ward 3b", "  KA'BEDU  north ", "   ", None]
    assert _apply(spark, values, lambda c: text.title_case(text.strip(c))) == [
        "Ohafia", "Isiala-Ngwa North", "O'Neil", "Ward 3B", "Ka'Bedu  North", "", None]
    assert _apply(spark, values, text.canonical_lga)[-2:] == [None, None]


def test_months(spark):
    values = ["January", " jan ", "SEPT", "Sep", "september", "Octob", None, "dec"]
    assert _apply(spark, values, text.month_number) == [1, 1, 9, 9, 9, None, None, 12]


def test_staged_ratio_rounding(spark):
    df = spark.createDataFrame([(1, 8), (23, 40), (49, 40), (811, 40), (100, 0), (0, 0), (5, None)],
                               "a BIGINT, b BIGINT")
    got = [r.r for r in df.select(measures.staged_ratio(F.col("a"), F.col("b")).alias("r")).collect()]
    assert got == [0.12, 0.57, 1.23, 20.27, 100.0, 0.0, None]


def test_percent_labels_round_the_binary_value(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (1234.25,), (None,)], "x DOUBLE")
    got = [r.l for r in df.select(measures.percent_label(F.col("x")).alias("l")).collect()]
    assert got == ["0.2%", "0.3%", "1234.2%", None]


def test_exact_mean_is_repeatable_under_any_partitioning(spark):
    df = spark.createDataFrame([(20.01,), (20.02,)], "x DOUBLE")
    for parts in (1, 2):
        row = (df.repartition(parts).agg(F.sum(measures.hundredths(F.col("x"))).alias("h"), F.count("x").alias("n"))
               .select(measures.exact_mean_rounded(F.col("h"), F.col("n"), 2).alias("m")).first())
        assert row.m == 20.02


def test_half_up_rounding_absorbs_float_noise(spark):
    df = spark.createDataFrame([(18.85,), (0.15,), (-2.25,)], "x DOUBLE")
    got = [r.r for r in df.select(measures.round_half_up(F.col("x"), 1).alias("r")).collect()]
    assert got == [18.9, 0.2, -2.3]


def test_keys_do_not_depend_on_partitioning(spark):
    names = spark.range(0, 5000).select(F.concat(F.lit("n"), (F.col("id") * 7919 % 5000).cast("string")).alias("k"))
    expected = {f"n{i}": None for i in range(5000)}
    ordered = sorted(expected)
    for parts in (1, 7, 31):
        got = {r.k: r.key for r in number_rows(names.repartition(parts), [F.col("k").asc()], "key").collect()}
        assert got == {k: i + 1 for i, k in enumerate(ordered)}
