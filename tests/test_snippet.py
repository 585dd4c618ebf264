from pyspark.sql import functions as F

from feedscope.functions.snippet import snippet
from feedscope.operators.match import any_of, phrase, term


def snip(spark, body, match, width=32):
    df = spark.createDataFrame([(body,)], "body string")
    return df.select(snippet(F.col("body"), match.hit_phrases(), width).alias("s")).first().s


def test_hit_in_the_middle_of_a_long_body(spark):
    words = [f"w{i}" for i in range(100)]
    words[50] = "Target"
    s = snip(spark, " ".join(words), term("target"))
    assert s.startswith("...[Target] w51 ")
    assert s.endswith("w81...")


def test_keeps_case_and_punctuation_and_brackets_runs(spark):
    s = snip(spark, "Hello, Climate-Change world!", phrase("climate change"))
    assert s == "Hello, [Climate-Change] world"


def test_no_hit_starts_at_zero(spark):
    words = " ".join(f"w{i}" for i in range(40))
    s = snip(spark, words, term("absent"))
    assert s.startswith("w0 ") and s.endswith("w31...")


def test_null_or_empty_body(spark):
    assert snip(spark, None, term("x")) == ""
    assert snip(spark, "", term("x")) == ""
    assert snip(spark, " ,, ", term("x")) == ""


def test_prefers_window_with_more_distinct_phrases(spark):
    words = [f"w{i}" for i in range(120)]
    words[5] = "alpha"
    words[70] = "alpha"
    words[80] = "beta"
    s = snip(spark, " ".join(words), any_of(term("alpha"), term("beta")))
    assert s.startswith("...[alpha] w71") and "[beta]" in s


def test_end_of_body_window(spark):
    words = [f"w{i}" for i in range(40)]
    words[39] = "last"
    s = snip(spark, " ".join(words), term("last"))
    assert s.startswith("...w8 ") and s.endswith("[last]")
