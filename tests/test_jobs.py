import os

import pytest

from tests.fixtures import write_tables
from tonelab.plans import jobs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    labelled = [("train/pos/a.txt", 1, "pos", "Good, GOOD film!"), ("train/pos/a.txt", 2, "pos", "Loved the plot"),
                ("train/neg/b.txt", 1, "neg", "Bad, boring film."), ("train/neg/b.txt", 2, "neg", "bad plot")]
    files = [("test/b/2.txt", "good film"), ("test/b/10.txt", "bad film"), ("test/b/zero.txt", ""),
             ("test/b/unread.txt", None)]
    freq = ["bad 3", "bore 2", "film 4", "good 2", "love 1", "plot 2", "broken n/a"]
    return write_tables(spark, str(tmp_path_factory.mktemp("jobs")), labelled=labelled, files=files, freq_lines=freq)


def test_modes_ignore_case_and_unknown_modes_fail(spark, folder, tmp_path):
    with pytest.raises(ValueError):
        jobs.run(spark, "train", folder, str(tmp_path / "x"))
    metrics = jobs.run(spark, "EvAlUaTe", folder, str(tmp_path / "eval"), max_steps=5)
    assert sorted(r["model"] for r in metrics.collect()) == ["logistic_regression", "naive_bayes", "svm_sgd", "vote"]
    assert os.path.isdir(tmp_path / "eval" / "quarantine" / "stem_lines")


def test_predict_writes_sorted_lines_and_refuses_existing_output(spark, folder, tmp_path):
    out = str(tmp_path / "predict")
    preds = jobs.run(spark, "Predict", folder, out, max_steps=20)
    assert preds.count() == 4
    part = [f for f in os.listdir(os.path.join(out, "predictions")) if f.startswith("part-")]
    lines = open(os.path.join(out, "predictions", part[0]), encoding="utf-8").read().splitlines()
    assert [l.split(",")[0] for l in lines] == ["(test/b/10.txt", "(test/b/2.txt", "(test/b/unread.txt",
                                                 "(test/b/zero.txt"]
    assert all(l.endswith(",1.0)") or l.endswith(",0.0)") for l in lines)
    assert "(test/b/zero.txt,0.0)" in lines
    with pytest.raises(FileExistsError):
        jobs.run(spark, "predict", folder, out)


def test_predict_fails_without_writing_when_a_frequency_is_missing(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "in"), freq_lines=["bad 3"])
    out = str(tmp_path / "out")
    with pytest.raises(ValueError, match="no document frequency"):
        jobs.run(spark, "predict", folder, out)
    assert not os.path.exists(out)
