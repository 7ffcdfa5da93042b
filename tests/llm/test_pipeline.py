import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tonelab.llm import langid, pii
from tonelab.llm.tables import read_table


def test_stages_keep_the_columns_and_only_their_own_decisions(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, folder, "documents")
    names, before = docs.columns, docs.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path / name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == names + ["shard"] * (number == len(corpus_pipeline.STAGES) - 1)
        assert docs.count() > 0
        if name in ("language", "near_duplicates", "decontamination"):
            assert before >= docs.count() > 0.8 * before
            assert docs.select("doc_id").distinct().count() == docs.count()
        before = docs.count()


def test_documents_keep_columns_named_like_those_of_the_stages(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, folder, "documents")
    names = ("score", "lang_pred", "ambiguous", "has_letters", "row", "row_key", "_row_key", "shard", "pii", "size", "taken", "key", "target")
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id")))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    assert docs.columns == [*columns, "shard_"]
    assert docs.where(" or ".join(f"{n} is distinct from concat('{n}', doc_id)" for n in names)).isEmpty()
    found = pii.find_personal_data(docs)
    assert found.columns == [*docs.columns, "pii_"] and found.where("pii is distinct from concat('pii', doc_id)").isEmpty()


def test_language_stage_needs_its_model(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, folder, "documents")
    assert corpus_pipeline.identify_language(spark, docs, folder).count() > 0.9 * docs.count()
    monkeypatch.setattr(langid, "train", lambda labelled: langid.LanguageModel((), langid.codewords(0), np.zeros((langid.BUCKETS + 1, 1))))
    assert corpus_pipeline.identify_language(spark, docs, folder).isEmpty()


def test_run_applies_all_stages(spark, data_dir):
    found = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert found.where("shard is null or shard < 0 or shard >= 40").count() == 0 < found.count()
