from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tonelab.functions.text import n_lines, normalize, tokens


def _tokens(spark, text):
    return spark.createDataFrame([(text,)], "t string").select(tokens(F.col("t"))).first()[0]


def test_token_edge_cases(spark):
    assert _tokens(spark, '"Quoted" start') == ["quoted", "start"]
    assert _tokens(spark, "didn't") == ["didn", "t"]
    assert _tokens(spark, "a<br />b") == ["a", "br", "b"]
    assert _tokens(spark, "9/10 $5 a_b") == ["9", "10", "5", "a", "b"]
    assert _tokens(spark, "café—“ok”") == ["café—“ok”"]
    assert _tokens(spark, "") == []
    assert _tokens(spark, "?!.") == []
    assert _tokens(spark, None) == []
    assert _tokens(spark, "no break") == ["no break"]


def test_normalize_keeps_ends_and_collapses_runs(spark):
    df = spark.createDataFrame([("One    two. three, four   five-six",), ("  Hi!\t\n",)], "t string")
    got = [r[0] for r in df.select(normalize(F.col("t"))).collect()]
    assert got == ["one two three four five six", " hi "]


def test_line_counts(spark):
    texts = ["", "a", "a\n", "a\nb", "a\r\nb\r\n", "\n", "a\n\nb"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(n_lines(F.col("t"))).collect()] == [0, 1, 1, 2, 2, 1, 3]


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aZé $_\t\n.'<>/-9")), max_size=30))
def test_normalize_is_idempotent_and_case_blind(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    once, twice, upper = df.select(normalize(F.col("t")), normalize(normalize(F.col("t"))),
                                   normalize(F.upper(F.col("t")))).first()
    assert once == twice == upper
