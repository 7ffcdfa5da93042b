"""The parsed inputs of one data folder, built lazily and shared by a job's steps.

Every attribute is a lazy DataFrame (or a small scalar computed on first use),
so a job that needs only the stem table never scans the reviews.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelab.operators.dated import utc_day
from tonelab.operators.frequencies import count_terms, document_frequencies
from tonelab.operators.tokens import remove_stop_words, stem_terms, tokenize
from tonelab.operators.vocabulary import build_vocabulary
from tonelab.session import materialised
from tonelab.sources.lexicon import parse_lexicon
from tonelab.sources.reviews import labelled_reviews, read_review_files, read_review_lines, unlabelled_reviews
from tonelab.sources.side_files import parse_doc_frequencies, parse_stem_pairs, read_word_list
from tonelab.sources.text_folders import read_labelled_lines, read_whole_files
from tonelab.tables import Tables, TextFileTables


class Corpus:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables = Tables(spark, folder)
        self.labelled_counts: DataFrame | None = None
        self.file_counts: DataFrame | None = None

    @cached_property
    def lines(self) -> DataFrame:
        """Labelled reviews, redeliveries collapsed."""
        return read_review_lines(self.tables.review_lines)

    @cached_property
    def labels(self) -> DataFrame:
        """``(doc_id, label)`` of the labelled reviews, read without their texts."""
        return read_review_lines(self.tables.review_lines, ("label",)).select("doc_id", "label")

    @cached_property
    def dated_lines(self) -> DataFrame:
        """Labelled reviews with ``text`` and the UTC ``day`` they were written on."""
        lines = read_review_lines(self.tables.review_lines, ("text", "written_at"))
        return lines.select("doc_id", utc_day(F.col("written_at")).alias("day"), "text")

    @cached_property
    def files(self) -> DataFrame:
        """Unlabelled review files."""
        return read_review_files(self.tables.review_files)

    @cached_property
    def reviews(self) -> DataFrame:
        """All reviews: ``(doc_id, corpus, label, text)``, hash-partitioned by ``doc_id``.

        Shuffling the text once by review spreads tokenising over the cluster
        however the input files were cut, and it is cheaper than shuffling the
        per-review term counts it replaces: every later aggregate keyed by
        review (term counts, vector packing, scoring) finds its rows already
        in place and plans no further exchange.
        """
        return self.labelled.unionByName(self.unlabelled)

    @cached_property
    def labelled(self) -> DataFrame:
        """The labelled part of ``reviews``; using it reads no files to label."""
        return labelled_reviews(self.lines)

    @cached_property
    def unlabelled(self) -> DataFrame:
        """The files to label among ``reviews``; using it reads no labelled lines."""
        return unlabelled_reviews(self.files.repartition("doc_id"))

    @cached_property
    def stems(self) -> DataFrame:
        """Accepted stem pairs."""
        return parse_stem_pairs(self.tables.stem_lines)

    @cached_property
    def vocab(self) -> DataFrame:
        return build_vocabulary(self.stems)

    @cached_property
    def numbered_stems(self) -> DataFrame:
        """Accepted pairs with the stem's vector index, written once.

        Looking up stem and index together spares the counts a shuffle of their own by stem.
        """
        return materialised(self.stems.join(self.vocab.withColumnRenamed("term", "stem"), "stem")
                            .select("word", "stem", "term_id"), "numbered-stems")

    @cached_property
    def n_terms(self) -> int:
        """Vector length: distinct stems of the stem table, ``NULL`` included."""
        return int(self.stems.select(F.count_distinct("stem")).first()[0])

    @cached_property
    def n_reviews(self) -> int:
        """Number of all reviews, labelled and unlabelled."""
        return int(self.labels.count() + self.files.count())

    def token_rows(self, reviews: DataFrame | None = None, without_stop_words: bool = False) -> DataFrame:
        rows = tokenize(self.reviews if reviews is None else reviews)
        if without_stop_words:
            rows = remove_stop_words(rows, self.tables.stop_words)
        return rows

    def term_frequencies(self, reviews: DataFrame | None = None, without_stop_words: bool = False) -> DataFrame:
        """``(doc_id, term, tf)`` over ``reviews`` (all reviews by default)."""
        return self.numbered_counts(reviews, without_stop_words, self.stems).select("doc_id", "term", "tf")

    def numbered_counts(self, reviews: DataFrame | None = None, without_stop_words: bool = False,
                        stems: DataFrame | None = None) -> DataFrame:
        """``(doc_id, term, term_id, tf)`` over ``reviews`` (all reviews by default); no ``term_id`` if ``stems`` have none."""
        if self.labelled_counts is not None and reviews is self.labelled and not without_stop_words:
            return self.labelled_counts
        if self.file_counts is not None and reviews is self.unlabelled and not without_stop_words:
            return self.file_counts
        return count_terms(stem_terms(self.token_rows(reviews, without_stop_words), stems or self.numbered_stems))

    @cached_property
    def tf(self) -> DataFrame:
        return self.term_frequencies()

    def keep_labelled_counts(self) -> Corpus:
        """Write the term counts of the labelled reviews once, for jobs that weigh them in several ways."""
        self.labelled_counts = materialised(self.numbered_counts(self.labelled), "labelled-counts")
        return self

    def keep_counts(self) -> Corpus:
        """Write the term counts once, for jobs that read them several times.

        Labelled reviews and files are kept apart, so that a job for either reads no counts of the other.
        """
        self.keep_labelled_counts()
        self.file_counts = materialised(self.numbered_counts(self.unlabelled), "file-counts")
        self.tf = self.labelled_counts.unionByName(self.file_counts).select("doc_id", "term", "tf")
        return self

    @cached_property
    def corpus_doc_frequencies(self) -> DataFrame:
        return document_frequencies(self.tf)

    @cached_property
    def loaded_doc_frequencies(self) -> DataFrame:
        return parse_doc_frequencies(self.tables.freq_lines)

    @cached_property
    def word_list(self) -> DataFrame:
        return read_word_list(self.tables.english_words)

    @cached_property
    def lexicon(self) -> DataFrame:
        return parse_lexicon(self.tables.lexicon_entries)


class TextFolder(Corpus):
    """A corpus kept as plain text files, with its side files beside them."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tables = TextFileTables(spark, folder)

    @cached_property
    def lines(self) -> DataFrame:
        return read_labelled_lines(self.spark, self.folder)

    @cached_property
    def labels(self) -> DataFrame:
        return self.lines.select("doc_id", "label")

    @cached_property
    def files(self) -> DataFrame:
        return read_whole_files(self.spark, self.folder)
