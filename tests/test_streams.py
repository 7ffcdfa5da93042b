import os
import shutil

from pyspark.sql import functions as F

from tonelab.operators.frequencies import document_frequencies
from tonelab.plans.corpus import Corpus
from tonelab.plans.predict import FullFit
from tonelab.streaming import classify, frequencies, ingest
from tonelab.tables import table_path


def _split_by_day(spark, folder, name, column, out):
    """Rewrite a table as one file per UTC day, in day order, for a stream to pick up one by one."""
    df = spark.read.parquet(table_path(folder, name)).withColumn("_d", F.date_format(column, "yyyy-MM-dd"))
    days = [r[0] for r in df.select("_d").distinct().orderBy("_d").collect()]
    files = []
    for i, d in enumerate(days):
        tmp = os.path.join(out, f"tmp-{i:04d}")
        df.where(F.col("_d") == d).drop("_d").coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        files.append(os.path.join(tmp, part))
    return files


def test_ingest_survives_restart(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    parts = _split_by_day(spark, folder, "review_lines", F.col("ingested_at"), str(tmp_path / "days"))
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    half = len(parts) // 2
    for i, p in enumerate(parts[:half]):
        shutil.copyfile(p, os.path.join(landing, f"day-{i:04d}.parquet"))
    ingest.start_ingest(spark, landing, table, ckpt, max_files_per_trigger=3).awaitTermination()
    for i, p in enumerate(parts[half:], start=half):
        shutil.copyfile(p, os.path.join(landing, f"day-{i:04d}.parquet"))
    ingest.start_ingest(spark, landing, table, ckpt, max_files_per_trigger=3).awaitTermination()
    got = ingest.read_review_table(spark, table)
    assert got.select("doc_id").distinct().count() == got.count()
    ingest.upsert(Corpus(spark, folder).tables.review_lines, 0, table)  # a repeated batch changes nothing
    want = Corpus(spark, folder).lines
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_a_batch_writes_in_proportion_to_its_own_size(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "FAN_IN", 4)
    lines = Corpus(spark, os.path.join(data_dir, "sf0.001")).tables.review_lines
    table, written = str(tmp_path / "table"), []

    def size():
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, names in os.walk(table) for f in names)

    for nth in range(11):
        before = size()
        ingest.upsert(lines.where(F.col("line_id") % 11 == nth), nth, table)
        written.append(size() - before)
    assert written[10] < 2 * written[0]
    assert sum(written) < 3.5 * 11 * written[0]
    got, want = ingest.read_review_table(spark, table), Corpus(spark, os.path.join(data_dir, "sf0.001")).lines
    assert got.exceptAll(want.select(*got.columns)).isEmpty() and got.count() == want.count()


def test_stream_labels_equal_batch_labels(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    got = classify.classify_review_files(spark, folder, output=str(tmp_path / "out"), checkpoint=str(tmp_path / "c"))
    want = FullFit(Corpus(spark, folder), "log").naive_bayes_predictions()
    g = {r["doc_id"]: (round(r["score_0"], 8), round(r["score_1"], 8), r["prediction"]) for r in got.collect()}
    w = {r["doc_id"]: (round(r["score_0"], 8), round(r["score_1"], 8), r["prediction"]) for r in want.collect()}
    assert g == w


def test_labelling_stream_survives_restart(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    parts = _split_by_day(spark, folder, "review_files", F.col("modified_at"), str(tmp_path / "days"))
    corpus = Corpus(spark, folder)
    model = classify.store_model(corpus, str(tmp_path / "model"))
    assert classify.store_model(corpus, str(tmp_path / "model")) == model
    half = len(parts) // 2
    for some in (parts[:half], parts[half:]):
        for p in some:
            shutil.copyfile(p, os.path.join(landing, f"{os.path.basename(os.path.dirname(p))}.parquet"))
        classify.start_classifier(spark, landing, out, ckpt, model, max_files_per_trigger=20).awaitTermination()
    got = {r["doc_id"]: r["prediction"] for r in classify.read_labels(spark, out).collect()}
    assert got == {r["doc_id"]: r["prediction"] for r in FullFit(corpus, "log").naive_bayes_predictions().collect()}


def _counts(frame):
    return {tuple(r) for r in frame.collect()}


def test_frequencies_equal_a_full_recount_however_deliveries_are_cut(spark, data_dir, tmp_path):
    corpus = Corpus(spark, os.path.join(data_dir, "sf0.001"))
    state = str(tmp_path / "state")
    lines = corpus.tables.review_lines
    frequencies.start_table(corpus, state)
    noon = lines.agg(F.expr("date_trunc('DAY', percentile_approx(ingested_at, 0.5)) + INTERVAL 12 HOURS")).first()[0]
    assert frequencies.apply_deliveries(corpus, state, lines.where(F.col("ingested_at") < noon))  # half a day of the last
    assert frequencies.apply_deliveries(corpus, state, lines)
    assert not frequencies.apply_deliveries(corpus, state, lines)
    assert _counts(frequencies.update_document_frequencies(spark, corpus.folder, state)) == _counts(document_frequencies(corpus.tf))


def test_frequencies_ignore_what_a_stopped_run_left(spark, data_dir, tmp_path):
    corpus = Corpus(spark, os.path.join(data_dir, "sf0.001"))
    state = str(tmp_path / "state")
    frequencies.start_table(corpus, state)
    frequencies.apply_deliveries(corpus, state, corpus.tables.review_lines)
    commit = sorted(f for f in os.listdir(os.path.join(state, "commits")) if f.endswith(".done"))[-1]
    os.rename(os.path.join(state, "commits", commit), str(tmp_path / commit))  # as if it had stopped before its commit
    assert _counts(frequencies.update_document_frequencies(spark, corpus.folder, state)) == _counts(document_frequencies(corpus.tf))
