import pytest
from pyspark.sql import functions as F

from feedscope.functions.text import accent_table, tokenize_text, tokens

SAMPLES = [
    "Café, BIKES!",
    "don't x86_64 e-mail",
    "a b",
    "Straße Ørsted ﬁsh ＡＢＣ",
    "Σοφός Москва 東京タワー",
    "Ünïcödé ÀÉÎÕÜ çñ İstanbul",
    "  leading, trailing.  ",
    "",
]


def test_python_rules():
    assert tokenize_text("Café, BIKES!") == ["cafe", "bikes"]
    assert tokenize_text("don't") == ["don", "t"]
    assert tokenize_text("x86_64") == ["x86", "64"]
    assert tokenize_text("e-mail") == ["e", "mail"]
    assert tokenize_text("a b") == ["a", "b"]
    assert tokenize_text("für Straße Ørsted") == ["fur", "straße", "ørsted"]
    assert tokenize_text(None) == []
    assert tokenize_text("...") == []


def test_accent_table_is_latin_only():
    src, dst = accent_table()
    assert len(src) == len(dst)
    assert "é" in src and "ñ" in src and "ç" in src
    assert "ß" not in src and "ø" not in src and "ά" not in src


@pytest.mark.parametrize("text", SAMPLES)
def test_spark_matches_python(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(tokens(F.col("t")).alias("k")).first()
    assert row.k == tokenize_text(text)


def test_null_gives_empty_list(spark):
    row = spark.createDataFrame([(None,)], "t string").select(tokens(F.col("t")).alias("k")).first()
    assert row.k == []
