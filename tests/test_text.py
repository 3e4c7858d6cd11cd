import pytest
from pyspark.sql import functions as F

from newsflow.functions import text as tf
from newsflow.operators.text import TextCleaner
from newsflow.plans import text as jobs
from tests import textref


@pytest.fixture(scope="module")
def lists(spark, sf01):
    cleaner = jobs.cleaner_for(spark, sf01)
    return cleaner


def test_examples(spark):
    df = spark.createDataFrame([("Café_x 12 isn't!",), ("I cannot gonna",), (None,), ("",)], "s string")
    rows = df.select(tf.normalize_text(F.col("s")).alias("n"),
                     tf.tokenize(tf.normalize_text(F.col("s"))).alias("t")).collect()
    assert rows[0].n == "café_x isnt "
    assert rows[1].t == ["i", "can", "not", "gon", "na"]
    assert rows[2].n is None and rows[2].t is None
    assert rows[3].n == "" and rows[3].t == []


def test_clean_example(spark):
    cleaner = TextCleaner(stop_words=("the", "were", "in", "say"), bases=("say", "run"),
                          exceptions={"said": "say", "running": "run"})
    df = spark.createDataFrame([("She said the teams were running in 2021",)], "s string")
    assert df.select(cleaner.clean(F.col("s"))).first()[0] == "she teams run"


def test_lemma_rules(spark):
    cleaner = TextCleaner(stop_words=(), bases=("study", "run", "goal", "hope", "found", "find"),
                          exceptions={"running": "run", "found": "find"})
    df = spark.createDataFrame([("studies",), ("running",), ("goal",), ("hoped",), ("found",), ("xyzs",)], "t string")
    got = [r[0] for r in df.select(cleaner.lemma(F.col("t"))).collect()]
    assert got == ["study", "run", "goal", "hope", "find", "xyzs"]


def test_requests_match_python(spark, sf01, lists):
    req = jobs.requests(spark, sf01)
    stops = set(lists.stop_words)
    bases = set(lists.bases)
    exc = dict(lists.exceptions)
    got = {r.request_id: r for r in req.select(
        "request_id", "search_text",
        tf.normalize_text(F.col("search_text")).alias("n"),
        lists.tokens(F.col("search_text")).alias("t"),
        lists.kept(F.col("search_text")).alias("k"),
        lists.clean_tokens(F.col("search_text")).alias("c")).collect()}
    assert len(got) > 0
    for rid, r in got.items():
        s = r.search_text
        assert r.n == textref.normalize(s), rid
        assert r.t == textref.tokenize(s), rid
        assert r.k == textref.keep(textref.tokenize(s), stops), rid
        assert r.c == textref.clean_tokens(s, stops, bases, exc), rid


def test_sentiment_and_diversity_match_python(spark, sf01, lists):
    stops, bases, exc = set(lists.stop_words), set(lists.bases), dict(lists.exceptions)
    sent = {r.request_id: (r.polarity, r.subjectivity) for r in jobs.sentiment_scores(spark, sf01).collect()}
    div = {r.request_id: r.lexical_diversity for r in jobs.lexical_diversity(spark, sf01).collect()}
    texts = {r.request_id: r.search_text for r in jobs.requests(spark, sf01).collect()}
    for rid, s in texts.items():
        toks = textref.clean_tokens(s, stops, bases, exc)
        want = textref.sentiment(toks, lists.lexicon)
        if want is None:
            assert sent[rid] == (None, None)
        else:
            assert sent[rid][0] == pytest.approx(want[0]) and sent[rid][1] == pytest.approx(want[1])
        if s is None:
            assert div[rid] is None
        else:
            n = textref.raw_count(s)
            assert div[rid] == pytest.approx(0.0 if n == 0 else len(set(toks)) / n)


def test_modifier_scales_next_word(spark):
    cleaner = TextCleaner(stop_words=(), bases=(), lexicon={"very": (0.2, 0.3, 1.3), "good": (0.7, 0.6, None),
                                                           "bad": (-0.7, 0.67, None)})
    df = spark.createDataFrame([(["very", "good", "bad"],), ([],), (["very"],)], "t array<string>")
    rows = df.select(cleaner.sentiment(F.col("t")).alias("s")).collect()
    assert rows[0].s.polarity == pytest.approx(((0.7 * 1.3) + (-0.7)) / 2)
    assert rows[0].s.subjectivity == pytest.approx(min(1.0, ((0.6 * 1.3) + 0.67) / 2))
    assert rows[1].s.polarity == 0.0 and rows[2].s.subjectivity == 0.0


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("name", ["normalize_text", "tokenize_text", "filter_tokens"])
def test_request_text_jobs_match_sql(spark, request, which, name):
    from tests.oracle import assert_same_rows
    base = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, base), base, getattr(jobs, name.upper() + "_SQL"))
