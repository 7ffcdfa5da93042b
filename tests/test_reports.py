"""Reports and predictions on the smallest folder, against the same models in plain Python."""

import os
from collections import Counter

import numpy as np
import pytest

from tests.plain_models import PlainCorpus, bayes_scores, naive_bayes, step_wise_svm, tokens
from tonelab import queries
from tonelab.plans.corpus import Corpus


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def plain(spark, folder):
    return PlainCorpus(Corpus(spark, folder))


@pytest.fixture(scope="module")
def held_out(plain):
    """True labels and both models' labels of the test part."""
    train, test = plain.split()
    x, y, new = plain.matrix(train), plain.labels(train), plain.matrix(test)
    scores = bayes_scores(naive_bayes(x, y), new)
    return test, plain.labels(test), {"naive_bayes": scores[:, 1] > scores[:, 0], "svm_sgd": new @ step_wise_svm(x, y) > 0}


def _correct(truth, predicted):
    return int((truth == predicted).sum())


def test_accuracy_and_confusion(spark, folder, held_out):
    _, truth, models = held_out
    rows = {r.model: (r.correct, r.total) for r in queries.accuracy(spark, folder).collect()}
    assert rows == {m: (_correct(truth, p), len(truth)) for m, p in models.items()}
    cells = {(r.model, r.label, r.prediction): r.n for r in queries.confusion_matrix(spark, folder).collect()}
    assert cells == {(m, a, b): int(((truth == a) & (p == b)).sum()) for m, p in models.items() for a in (0.0, 1.0) for b in (0.0, 1.0)}


def test_evaluate_models_and_vote(spark, folder, held_out):
    test, truth, models = held_out
    rows = {r.model: r for r in queries.evaluate_models(spark, folder).collect()}
    assert {m: rows[m].correct for m in models} == {m: _correct(truth, p) for m, p in models.items()}
    assert {r.total for r in rows.values()} == {len(truth)}
    votes = {r.doc_id: r for r in queries.vote(spark, folder).collect()}
    both = {d: int(a) + int(b) for d, a, b in zip(test, models["naive_bayes"], models["svm_sgd"], strict=True)}
    assert set(votes) == set(both)
    assert all(v.score - both[d] in (0, 1) and v.prediction == (v.score > 1) for d, v in votes.items())
    assert rows["vote"].correct == sum(votes[d].prediction == t for d, t in zip(test, truth, strict=True))


def test_other_evaluations(spark, folder, plain, held_out):
    train, test = plain.split()
    y, truth = plain.labels(train), plain.labels(test)

    def bayes(**how):
        scores = bayes_scores(naive_bayes(plain.matrix(train, **how), y), plain.matrix(test, **how))
        return _correct(truth, scores[:, 1] > scores[:, 0])

    w = step_wise_svm(plain.matrix(train, plain.tf_idf), y)
    assert queries.evaluate_svm_tfidf(spark, folder).first().correct == _correct(truth, plain.matrix(test, plain.tf_idf) @ w > 0)
    schemes = {r.scheme: r.correct for r in queries.evaluate_weighting_schemes(spark, folder).collect()}
    assert schemes == {"raw": bayes(weigh=lambda tf, *_: tf), "max": bayes(weigh=lambda tf, _, top: tf / top),
                       "augmented": bayes(weigh=lambda tf, _, top: 0.5 + 0.5 * tf / top), "log": bayes(),
                       "tfidf_corpus": bayes(weigh=plain.tf_idf)}
    stop = {r.word for r in Corpus(spark, folder).tables.stop_words.collect()}
    without = {d: plain.count(t, stop) for d, t in plain.text.items()}
    variants = {r.variant: r.correct for r in queries.evaluate_stop_word_removal(spark, folder).collect()}
    assert variants == {"kept": bayes(), "removed": bayes(counts=without)}
    exact = {r.model: r for r in queries.evaluate_exact_svm(spark, folder).collect()}
    assert exact["svm_sgd"].correct == _correct(truth, held_out[2]["svm_sgd"])
    assert exact["linear_svc"].total == len(truth) and exact["linear_svc"].correct > len(truth) / 2


def test_top_terms(spark, folder, plain):
    train = plain.split()[0]
    x = plain.matrix(train)
    theta = naive_bayes(x, plain.labels(train))[1]
    lift = {t: theta[1, i] - theta[0, i] for i, t in enumerate(plain.terms) if x[:, i].sum() > 0}
    rows = queries.top_terms_per_class(spark, folder).collect()
    for label, sign in ((1.0, -1), (0.0, 1)):
        expected = sorted(lift, key=lambda t: (round(sign * lift[t], 9), t))[:20]
        found = sorted((r for r in rows if r.label == label), key=lambda r: r["rank"])
        assert [r.lift for r in found] == pytest.approx([lift[t] for t in expected])
    labelled = list(plain.label)
    w = step_wise_svm(plain.matrix(labelled, plain.tf_idf), plain.labels(labelled))
    for side, order in (("positive", np.sort(w)[::-1]), ("negative", np.sort(w))):
        found = [r for r in queries.svm_top_terms(spark, folder).orderBy("rank").collect() if r.side == side]
        assert [r.weight for r in found] == pytest.approx(order[:20])
        assert [w[plain.place[r.term]] for r in found] == pytest.approx(order[:20])


@pytest.fixture(scope="module")
def tf_idf_svm(plain):
    labelled = list(plain.label)
    return step_wise_svm(plain.matrix(labelled, plain.tf_idf), plain.labels(labelled))


def test_predictions_with_corpus_frequencies_and_their_reasons(spark, folder, plain, tf_idf_svm):
    x = plain.matrix(plain.files, plain.tf_idf)
    labels = dict(zip(plain.files, (x @ tf_idf_svm > 0).astype(float), strict=True))
    assert {r.doc_id: r.prediction for r in queries.classify_unlabeled_corpus_df(spark, folder).collect()} == labels
    found = {}
    for r in queries.explain_predictions(spark, folder).orderBy("rank").collect():
        assert r.prediction == labels[r.doc_id] and r.tf == plain.counts[r.doc_id][r.term]
        found.setdefault(r.doc_id, []).append(r.contribution)
    for d, row in zip(plain.files, x, strict=True):
        parts = np.round(row * tf_idf_svm * (1 if labels[d] else -1), 6)
        assert found.get(d, []) == pytest.approx(sorted(parts[parts > 0], reverse=True)[:5], abs=2e-6)


def test_naive_bayes_share_by_batch_and_ensemble(spark, folder, plain):
    labelled = list(plain.label)
    scores = bayes_scores(naive_bayes(plain.matrix(labelled), plain.labels(labelled)), plain.matrix(plain.files))
    label = dict(zip(plain.files, (scores[:, 1] > scores[:, 0]).astype(float), strict=True))
    expected = {}
    for d in plain.files:
        n, up, unknown = expected.get(os.path.dirname(d), (0, 0, 0))
        expected[os.path.dirname(d)] = n + 1, up + int(label[d]), unknown + (not plain.counts[d])
    rows = queries.positive_share_by_batch(spark, folder).collect()
    assert {r.folder: (r.n_files, r.n_positive, r.unknown_files) for r in rows} == expected
    logistic = {r.doc_id: r for r in queries.classify_unlabeled_logistic(spark, folder).collect()}
    assert set(logistic) == set(plain.files) and all(r.prediction == (r.margin > 0) for r in logistic.values())
    for r in queries.ensemble_predictions_unlabeled(spark, folder).collect():
        assert r.naive_bayes == label[r.doc_id] and r.logistic_regression == logistic[r.doc_id].prediction
        assert r.prediction == (r.naive_bayes + r.svm_sgd + r.logistic_regression > 1)


def test_estimates(spark, folder, plain):
    def corpus(d):
        return "test" if d not in plain.label else "pos" if plain.label[d] else "neg"

    words, lengths = {}, {}
    for d, text in plain.text.items():
        own = [w for w in tokens(text) if w]
        lengths.setdefault(corpus(d), []).append(len(own))
        for name in (corpus(d), "all"):
            words.setdefault(name, set()).update(own)
    found = {r.corpus: r.distinct_words for r in queries.approx_distinct_words(spark, folder).collect()}
    assert found == pytest.approx({c: len(w) for c, w in words.items()}, rel=0.03)
    for r in queries.approx_review_length_quantiles(spark, folder).collect():
        own = np.sort(lengths[r.corpus])
        assert np.searchsorted(own, r.tokens, "left") / len(own) <= r.q <= np.searchsorted(own, r.tokens, "right") / len(own)
    frequent = {t: n for t, n in plain.df.items() if n >= 0.0075 * len(plain.text)}
    assert {r.term: r.df_estimate for r in queries.approx_document_frequencies(spark, folder).collect()} == frequent


def test_tuning_and_backtest(spark, folder, plain):
    import hashlib

    fold = {d: int(hashlib.md5(f"11:{plain.text[d]}".encode()).hexdigest()[:8], 16) % 5 for d in plain.label}

    def correct(train, test, smoothing=1.0):
        scores = bayes_scores(naive_bayes(plain.matrix(train), plain.labels(train), smoothing), plain.matrix(test))
        return _correct(plain.labels(test), scores[:, 1] > scores[:, 0])

    rows = queries.tune_naive_bayes(spark, folder).collect()
    expected = {s: sum(correct([d for d in fold if fold[d] != f], [d for d in fold if fold[d] == f], s) for f in set(fold.values()))
                for s in (0.01, 0.1, 1.0, 10.0)}
    assert {r.smoothing: r.correct for r in rows} == expected
    assert [r.smoothing for r in rows if r.chosen] == [min(expected, key=lambda s: (-expected[s], s))]
    month = {r.doc_id: r.written_at.strftime("%Y-%m") for r in Corpus(spark, folder).lines.collect()}
    months = sorted(set(month.values()))
    found = {r.month: (r.n_train, r.total, r.correct) for r in queries.monthly_backtest(spark, folder).collect()}
    assert found == {m: (sum(v < m for v in month.values()), sum(v == m for v in month.values()),
                         correct([d for d in month if month[d] < m], [d for d in month if month[d] == m])) for m in months[1:]}


def test_lexicon_labels(spark, folder, plain):
    concepts = {r.text: r.polarity for r in queries.distinct_lexicon(spark, folder).collect()}
    lengths = {len(c.split("_")) for c in concepts}
    for r in queries.classify_by_lexicon(spark, folder).collect():
        own = [w for w in tokens(plain.text[r.doc_id]) if w]
        hits = Counter(concepts.get("_".join(own[i:i + n])) for n in lengths for i in range(len(own) - n + 1))
        assert (r.n_positive, r.n_negative) == (hits["positive"], hits["negative"])
        assert r.label == plain.label.get(r.doc_id) and r.prediction == (r.n_positive > r.n_negative)
