"""Figures as of a day, against direct counts over the reviews."""

import datetime as dt
import math
import os

import pytest

from tests.plain_models import PlainCorpus, tokens
from tonelab import queries
from tonelab.operators import dated
from tonelab.plans.corpus import Corpus


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def written(spark, folder):
    return {r.doc_id: r.written_at.date() for r in Corpus(spark, folder).lines.collect()}


def test_weights_know_only_earlier_days(spark, folder, written):
    plain = PlainCorpus(Corpus(spark, folder))
    expected = {}
    for doc, day in written.items():
        earlier = [d for d, other in written.items() if other < day]
        for term, tf in plain.counts[doc].items():
            if earlier:
                df = sum(term in plain.counts[d] for d in earlier)
                expected[doc, term] = tf, df, len(earlier), (1 + math.log(tf)) * math.log(len(earlier) / (1 + df))
    found = {(r.doc_id, r.term): (r.tf, r.df, r.n_docs, r.weight) for r in queries.tf_idf_as_of(spark, folder).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(v) for k, v in expected.items())


def test_distinct_words_of_any_span_of_days(spark, folder, written):
    text = {r.doc_id: r.text for r in Corpus(spark, folder).lines.collect()}
    words = {d: {w for doc, at in written.items() if at == d for w in tokens(text[doc]) if w} for d in written.values()}

    def near(found, first, last):
        exact = len(set().union(*[w for d, w in words.items() if first <= d <= last]))
        return abs(found - exact) <= max(0.03 * exact, 2)

    rows = queries.recent_vocabulary(spark, folder).collect()
    assert {r.day: r.n_reviews for r in rows} == {d: list(written.values()).count(d) for d in words}
    week, month, first = dt.timedelta(days=6), dt.timedelta(days=29), min(words)
    assert all(near(r.words_7, r.day - week, r.day) and near(r.words_30, r.day - month, r.day) and near(r.words_so_far, first, r.day)
               for r in rows)
    daily = dated.daily_words(Corpus(spark, folder).dated_lines)
    some = sorted(words)[5:60]
    assert near(dated.words_between(daily, some[0], some[-1]), some[0], some[-1])
    assert dated.words_between(daily, dt.date(1999, 1, 1), dt.date(1999, 1, 2)) == 0


def test_days_without_words(spark):
    rows = spark.createDataFrame([(dt.date(2026, 1, 1), " !"), (dt.date(2026, 1, 9), None)], "day date, text string")
    assert [tuple(r)[1:] for r in dated.recent_vocabulary(dated.daily_words(rows)).collect()] == [(1, 0, 0, 0)] * 2
