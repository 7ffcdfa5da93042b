"""Long-form features of a corpus under a weighting scheme, and their split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelab.operators.split import with_part
from tonelab.operators.weighting import DEFAULT_CORPUS_SIZE, require_doc_frequencies, weigh
from tonelab.plans.corpus import Corpus


def scheme_weights(corpus: Corpus, scheme: str, reviews: DataFrame | None = None,
                   without_stop_words: bool = False, check_missing: bool = True) -> DataFrame:
    """``(doc_id, term_id, weight)`` of ``reviews`` (all reviews by default).

    ``tfidf`` uses the loaded frequency file with a corpus size of 50000 and
    fails up front, naming a stem, when a used stem has no frequency.
    ``tfidf_corpus`` counts frequencies over all labelled and unlabelled
    reviews and uses their number as the corpus size.
    """
    tf = corpus.tf if reviews is None and not without_stop_words else corpus.numbered_counts(reviews, without_stop_words)
    dfreq, n_docs = None, DEFAULT_CORPUS_SIZE
    if scheme == "tfidf":
        dfreq = corpus.loaded_doc_frequencies
        if check_missing:
            require_doc_frequencies(tf, dfreq)
    elif scheme == "tfidf_corpus":
        dfreq, n_docs = corpus.corpus_doc_frequencies, corpus.n_reviews
    return weigh(tf, corpus.vocab, scheme, dfreq, n_docs)


def labelled_split(corpus: Corpus, seed: int = 11, fraction: float = 0.6) -> DataFrame:
    """``(doc_id, label, part)`` of every labelled review."""
    return with_part(corpus.labels, seed, fraction)


def restrict(weights: DataFrame, docs: DataFrame) -> DataFrame:
    """Weights of the reviews in ``docs`` only."""
    return weights.join(docs.select("doc_id"), "doc_id", "left_semi")


def min_weight(weights: DataFrame) -> float | None:
    return weights.agg(F.min("weight")).first()[0]
