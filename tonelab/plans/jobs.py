"""Batch jobs that leave files behind: metrics, predictions, side files and quarantines.

``run`` is the classifier's command entry: the mode name is matched without
regard to case and an unknown mode is an error.  Every job writes below an
output folder it is given (or a fresh folder below the session's checkpoint
folder), refuses to overwrite an existing target, writes rejected input lines
to a quarantine beside its results, and returns its result frame.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelab.functions.hashing import holdout_hash
from tonelab.operators import dictionary, lexicon
from tonelab.operators.dated import daily_words
from tonelab.operators.naive_bayes import train_naive_bayes
from tonelab.operators.vectors import pack_vectors
from tonelab.operators.split import holdout_split
from tonelab.operators.validation import backtest, learning_curve, suspects, tune_smoothing
from tonelab.operators.weighting import require_doc_frequencies
from tonelab.plans import evaluate as ev
from tonelab.plans import predict as pr
from tonelab.plans.corpus import Corpus, TextFolder
from tonelab.plans.features import scheme_weights
from tonelab.session import materialised, scratch_path, small_tasks
from tonelab.sources import lexicon as lexicon_source
from tonelab.sources import side_files
from tonelab.sources.libsvm import read_libsvm, write_libsvm
from tonelab.sources.reviews import read_review_lines, review_line_rejects, unreadable_files
from tonelab.sources.sinks import write_pairs, write_predictions, write_words

MODES = ("evaluate", "predict", "predict_corpus_df", "dictionary")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _output(spark: SparkSession, output: str | None, name: str) -> str:
    out = output or scratch_path(spark, name)
    if path_exists(spark, out):
        raise FileExistsError(f"output folder already exists: {out}")
    return out


def quarantine(rejects: DataFrame, output: str, name: str) -> None:
    """Write rejected rows as a Parquet table under ``output/quarantine/name``."""
    rejects.write.mode("errorifexists").parquet(os.path.join(output, "quarantine", name))


def run(spark: SparkSession, mode: str, folder: str, output: str | None = None, max_steps: int = 600,
        single_file: bool = True, text_files: bool = False) -> DataFrame:
    """Run the evaluate, predict or dictionary job on the tables of ``folder``, or on its plain text files.

    ``evaluate`` writes the four hold-out metrics as a Parquet table and
    returns it.  ``predict`` trains the step-wise SVM on all labelled reviews
    with loaded TF-IDF features and writes ``(path,label)`` lines sorted by
    path; ``predict_corpus_df`` does the same with frequencies counted over
    the reviews, which it also writes in the frequency-file format.
    ``dictionary`` writes the English words that occur in all three corpora.
    """
    key = mode.strip().lower()
    if key not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {', '.join(MODES)}")
    out = _output(spark, output, key)
    corpus = TextFolder(spark, folder) if text_files else Corpus(spark, folder)
    if key == "dictionary":
        return dictionary_job(corpus, out)
    if key == "evaluate":
        metrics = ev.evaluate_models(corpus, max_steps=max_steps)
        quarantine(side_files.stem_line_rejects(corpus.tables.stem_lines), out, "stem_lines")
        metrics.write.mode("errorifexists").parquet(os.path.join(out, "metrics"))
        return spark.read.parquet(os.path.join(out, "metrics"))
    corpus.keep_counts()
    if key == "predict":
        require_doc_frequencies(corpus.tf, corpus.loaded_doc_frequencies)
        scheme = "tfidf"
    else:
        scheme = "tfidf_corpus"
    predictions = materialised(pr.classify_unlabeled(corpus, scheme, max_steps, check_missing=False), "predictions")
    quarantine(side_files.stem_line_rejects(corpus.tables.stem_lines), out, "stem_lines")
    if key == "predict":
        quarantine(side_files.freq_line_rejects(corpus.tables.freq_lines), out, "freq_lines")
    else:
        write_pairs(corpus.corpus_doc_frequencies, "term", "df", os.path.join(out, "doc_frequencies"), single_file)
    write_predictions(predictions, os.path.join(out, "predictions"), single_file)
    return predictions


def store_review_files(corpus: Corpus, output: str | None = None) -> DataFrame:
    """The unlabelled reviews; files that could not be read are listed in the quarantine."""
    out = _output(corpus.spark, output, "review_files")
    quarantine(unreadable_files(corpus.files), out, "unreadable_files")
    return corpus.files


def store_review_lines(corpus: Corpus, output: str | None = None) -> DataFrame:
    """Write the deduplicated labelled reviews as a Parquet table and return it.

    Delivered lines outside ``pos``/``neg`` folders go to the quarantine.
    """
    spark = corpus.spark
    out = _output(spark, output, "review_lines")
    quarantine(review_line_rejects(corpus.tables.review_lines), out, "review_lines")
    corpus.lines.write.mode("errorifexists").parquet(os.path.join(out, "reviews"))
    return spark.read.parquet(os.path.join(out, "reviews"))


def parse_stem_table(corpus: Corpus, output: str | None = None) -> DataFrame:
    """Quarantine rejected stem lines and write the accepted pairs back as pair lines."""
    out = _output(corpus.spark, output, "stem_pairs")
    quarantine(side_files.stem_line_rejects(corpus.tables.stem_lines), out, "stem_lines")
    write_pairs(corpus.stems, "word", "stem", os.path.join(out, "pairs"))
    return corpus.stems


def parse_frequency_file(corpus: Corpus, output: str | None = None) -> DataFrame:
    out = _output(corpus.spark, output, "doc_frequencies")
    quarantine(side_files.freq_line_rejects(corpus.tables.freq_lines), out, "freq_lines")
    return corpus.loaded_doc_frequencies


def parse_lexicon_entries(corpus: Corpus, output: str | None = None) -> DataFrame:
    out = _output(corpus.spark, output, "lexicon")
    quarantine(lexicon_source.lexicon_rejects(corpus.tables.lexicon_entries), out, "lexicon_entries")
    return corpus.lexicon


def read_lexicon_file(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Valid entries of an RDF/XML lexicon; invalid ones and broken XML go to the quarantine."""
    out = _output(spark, output, "lexicon_file")
    raw = materialised(lexicon_source.read_lexicon_xml(spark, path), "lexicon-entries")
    quarantine(raw.where("broken is not null").select("broken"), out, "broken_entries")
    entries = raw.where("broken is null")
    quarantine(lexicon_source.lexicon_rejects(entries, "about"), out, "lexicon_entries")
    return lexicon_source.parse_lexicon(entries, keep=())


def vector_export_job(corpus: Corpus, output: str | None = None) -> DataFrame:
    """Write the labelled reviews' log-count vectors as LIBSVM text files, and read them back."""
    out = _output(corpus.spark, output, "training_vectors")
    weights = scheme_weights(corpus, "log", corpus.labelled)
    vectors = pack_vectors(weights, corpus.labels, corpus.n_terms)
    with small_tasks(corpus.spark):
        write_libsvm(vectors, os.path.join(out, "vectors"))
    return read_libsvm(corpus.spark, os.path.join(out, "vectors"))


def dictionary_job(corpus: Corpus, output: str | None = None) -> DataFrame:
    """English words present in all three corpora, written one per line."""
    out = _output(corpus.spark, output, "dictionary")
    words = dictionary.build_dictionary(dictionary.common_words(dictionary.corpus_distinct_words(corpus.reviews)),
                                        corpus.word_list)
    words = materialised(words, "dictionary-words")
    write_words(words, os.path.join(out, "words"))
    return words


def stem_pairs_job(corpus: Corpus, output: str | None = None) -> DataFrame:
    """A stem table from the corpus words, written as ``word stem`` lines."""
    out = _output(corpus.spark, output, "built_stem_pairs")
    dict_words = dictionary.build_dictionary(
        dictionary.common_words(dictionary.corpus_distinct_words(corpus.reviews)), corpus.word_list)
    pairs = materialised(dictionary.build_stem_pairs(corpus.reviews, dict_words), "stem-pairs")
    write_pairs(pairs, "word", "stem", os.path.join(out, "pairs"), single_file=False)
    return pairs


def doc_frequency_job(corpus: Corpus, output: str | None = None) -> DataFrame:
    """Document frequencies over all reviews, written as ``term count`` lines."""
    out = _output(corpus.spark, output, "corpus_doc_frequencies")
    dfreq = materialised(corpus.corpus_doc_frequencies, "doc-frequencies")
    write_pairs(dfreq, "term", "df", os.path.join(out, "frequencies"))
    return dfreq


def prune_job(corpus: Corpus, output: str | None = None, polarity: str | None = None,
              min_abs_intensity: float | None = None) -> DataFrame:
    """Cut the stem table to lexicon words; optionally only strong entries of one polarity."""
    out = _output(corpus.spark, output, "pruned_stems")
    quarantine(side_files.stem_line_rejects(corpus.tables.stem_lines), out, "stem_lines")
    quarantine(lexicon_source.lexicon_rejects(corpus.tables.lexicon_entries), out, "lexicon_entries")
    entries = corpus.lexicon
    if polarity is not None or min_abs_intensity is not None:
        entries = lexicon.strong_entries(entries, polarity, min_abs_intensity or 0.0)
    pruned = materialised(lexicon.prune_stem_table(corpus.stems, entries), "pruned-stems")
    write_pairs(pruned, "word", "stem", os.path.join(out, "pairs"))
    return pruned


def labelled_folds(corpus: Corpus, folds: int, seed: int) -> DataFrame:
    """``(doc_id, label, fold)``; equal texts share a fold."""
    return corpus.lines.select("doc_id", "label", (holdout_hash(F.col("text"), seed) % folds).alias("fold"))


def tuning_job(corpus: Corpus, output: str | None = None, folds: int = 5, seed: int = 11) -> DataFrame:
    """Choose the naive Bayes smoothing by cross-validation and write the model trained with it on all reviews.

    Equal texts share a fold, so no copy of a test review is trained on.
    """
    out = _output(corpus.spark, output, "naive_bayes")
    docs = materialised(labelled_folds(corpus, folds, seed), "folds")
    weights = materialised(scheme_weights(corpus, "log", corpus.labelled), "weights")
    report = materialised(tune_smoothing(weights, docs, corpus.n_terms), "smoothings")
    chosen = report.where("chosen").first().smoothing
    model = train_naive_bayes(weights, docs, corpus.vocab, corpus.n_terms, chosen)
    model.table.write.mode("errorifexists").parquet(os.path.join(out, "model"))
    return report


def scoring_model_job(corpus: Corpus, output: str | None = None, max_steps: int = 600) -> DataFrame:
    """Train the predict job's SVM, calibrate it on hand-labelled files, save it, and label files from the saved model.

    The model is an ML pipeline: :class:`ReviewScorer`, then an isotonic
    regression of the hand-given labels on the margin.  Without a file labelled
    by hand there is no second stage and the probability is null.
    """
    out = _output(corpus.spark, output, "scoring_model")
    stages = pr.scoring_stages(corpus, max_steps)
    PipelineModel(stages).save(os.path.join(out, "model"))
    return label_with_saved_model(corpus.spark, os.path.join(out, "model"), corpus.files)


def label_with_saved_model(spark: SparkSession, path: str, files: DataFrame) -> DataFrame:
    """``(doc_id, margin, prediction, probability)`` of ``files (doc_id, text)`` from a saved model alone."""
    scored = PipelineModel.load(path).transform(files.select("doc_id", "text"))
    if "probability" not in scored.columns:
        scored = scored.withColumn("probability", F.lit(None).cast("double"))
    return scored.select("doc_id", "margin", "prediction", "probability")


def suspects_report(corpus: Corpus, folds: int = 5, seed: int = 11) -> DataFrame:
    """Labelled reviews that a model trained on the other folds labels otherwise, with its certainty."""
    docs = materialised(labelled_folds(corpus, folds, seed), "folds")
    weights = materialised(scheme_weights(corpus, "log", corpus.labelled), "weights")
    found = suspects(weights, docs, corpus.n_terms)
    return found.join(corpus.lines.select("doc_id", "text"), "doc_id").select("doc_id", "label", "text", "certainty")


def learning_curve_report(corpus: Corpus) -> DataFrame:
    """Hold-out accuracy of naive Bayes trained on growing shares of the training part."""
    return learning_curve(materialised(scheme_weights(corpus, "log", corpus.labelled), "weights"), holdout_split(corpus.labels), corpus.n_terms)


def daily_words_job(corpus: Corpus, output: str | None = None) -> DataFrame:
    """Write and return one summary per day: its reviews and a mergeable sketch of its words.

    ``words_between`` and ``recent_vocabulary`` answer for any span of days from this table alone.
    """
    out = _output(corpus.spark, output, "daily_words")
    daily_words(corpus.dated_lines).write.mode("errorifexists").parquet(os.path.join(out, "days"))
    return corpus.spark.read.parquet(os.path.join(out, "days"))


def backtest_report(corpus: Corpus) -> DataFrame:
    """Accuracy on each month's reviews of a naive Bayes model trained on all earlier months."""
    month = F.date_format("written_at", "yyyy-MM")
    dated = read_review_lines(corpus.tables.review_lines, ("label", "written_at"))
    docs = materialised(dated.where("written_at is not null").select("doc_id", "label", month.alias("month")), "months")
    return backtest(materialised(scheme_weights(corpus, "log", corpus.labelled), "weights"), docs, corpus.n_terms)
