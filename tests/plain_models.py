"""The classifiers in plain Python and NumPy, to check what the Spark jobs return."""

import hashlib
import math
import re
from collections import Counter

import numpy as np


def tokens(text):
    return re.sub(r"[\x09-\x0D !-/:-@\[-`{-~]+", " ", text or "").lower().split(" ")


class PlainCorpus:
    """All reviews of a corpus with their stem counts."""

    def __init__(self, corpus):
        stems = {r.word: r.stem for r in corpus.stems.collect()}
        self.terms = sorted(set(stems.values()))
        self.place = {t: i for i, t in enumerate(self.terms)}
        self.text = {r.doc_id: r.text for r in corpus.reviews.collect()}
        self.label = {r.doc_id: r.label for r in corpus.lines.collect()}
        self.files = sorted(set(self.text) - set(self.label))
        self.stems = {w: s for w, s in stems.items() if s != "NULL"}
        self.counts = {d: self.count(t) for d, t in self.text.items()}
        self.df = Counter(t for c in self.counts.values() for t in c)

    def count(self, text, without=()):
        return Counter(self.stems[w] for w in tokens(text) if w in self.stems and w not in without)

    def matrix(self, docs, weigh=lambda tf, term, largest: 1 + math.log(tf), counts=None):
        x = np.zeros((len(docs), len(self.terms)))
        for i, d in enumerate(docs):
            own = (counts or self.counts)[d]
            for term, tf in own.items():
                x[i, self.place[term]] = weigh(tf, term, max(own.values()))
        return x

    def tf_idf(self, tf, term, largest):
        return (1 + math.log(tf)) * math.log(len(self.text) / (1 + self.df[term]))

    def split(self, seed=11):
        def share(d):
            return int(hashlib.md5(f"{seed}:{d}".encode()).hexdigest()[:8], 16) / 2 ** 32

        return [d for d in self.label if share(d) < 0.6], [d for d in self.label if share(d) >= 0.6]

    def labels(self, docs):
        return np.array([self.label[d] for d in docs])


def naive_bayes(x, y, smoothing=1.0):
    """Log priors and thetas of both classes."""
    prior = [math.log(((y == c).sum() + smoothing) / (len(y) + 2 * smoothing)) for c in (0.0, 1.0)]
    sums = np.stack([x[y == c].sum(0) for c in (0.0, 1.0)])
    return np.array(prior), np.log((sums + smoothing) / (sums.sum(1, keepdims=True) + smoothing * x.shape[1]))


def bayes_scores(model, x):
    return x @ model[1].T + model[0]


def step_wise_svm(x, y, reg=0.01, steps=600, tol=0.001):
    z, w = 2 * y - 1, np.zeros(x.shape[1])
    for t in range(1, steps + 1):
        eta = 1 / math.sqrt(t)
        hit = z * (x @ w) < 1
        new = (1 - reg * eta) * w + eta / len(y) * (z[hit] @ x[hit])
        change, w = np.linalg.norm(new - w), new
        if t > 1 and change < tol * max(np.linalg.norm(w), 1):
            break
    return w
