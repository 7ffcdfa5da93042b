import os
import random

import pytest

from tests.fixtures import STEM_LINES
from tonelab.operators.validation import binary_report
from tonelab.plans import jobs


@pytest.fixture
def folder(tmp_path):
    """A made-up folder with blank lines, all kinds of line ends, odd names and empty files."""
    files = {
        "train/pos/a b+c%20.txt": "Good, GOOD film!\n\nLoved the plot; good films.\r\nlast", "train/pos/empty.txt": "",
        "train/neg/é (1).txt": "Bad, boring film.\rBad bad plot... bored zzz\n", "test/batch 0/5.txt": "Good plot,\r\nloved the film\n",
        "test/batch 0/6.txt": "Boring and bad film", "test/7.txt": "", "stems.txt": "\n".join(STEM_LINES) + "\nbroken\n",
        "frequencies.txt": "".join(f"{t} {n}\n" for t, n in (("bad", 3), ("bore", 3), ("film", 5), ("good", 3), ("love", 2), ("plot", 3))),
    }
    for name, text in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8", newline="")
    return str(tmp_path / "in")


def test_jobs_run_on_the_folder(spark, folder, tmp_path):
    out = str(tmp_path / "predictions")
    found = jobs.run(spark, "predict", folder, out, text_files=True)
    assert {r.doc_id: r.prediction for r in found.collect()} == {"test/batch 0/5.txt": 1.0, "test/batch 0/6.txt": 0.0, "test/7.txt": 0.0}
    parts = [f for f in os.listdir(os.path.join(out, "predictions")) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, "predictions", parts[0]), encoding="utf-8") as lines:
        assert lines.read() == "(test/7.txt,0.0)\n(test/batch 0/5.txt,1.0)\n(test/batch 0/6.txt,0.0)\n"
    assert [r.line for r in spark.read.parquet(os.path.join(out, "quarantine", "stem_lines")).collect()] == ["broken"]
    with pytest.raises(FileExistsError):
        jobs.run(spark, "predict", folder, out, text_files=True)
    assert {r.model for r in jobs.run(spark, "evaluate", folder, text_files=True).collect()} == {
        "logistic_regression", "naive_bayes", "svm_sgd", "vote"}


def test_dictionary_from_text_files(spark, folder, tmp_path):
    with open(os.path.join(folder, "words.txt"), "w", encoding="utf-8", newline="") as words:
        words.write("film\nFilm\r\nplot\rgood \nfilm\n\nloved\nthe")
    out = str(tmp_path / "dictionary")
    assert {r.word for r in jobs.run(spark, "Dictionary", folder, out, text_files=True).collect()} == {"film", "plot"}
    assert [r.value for r in spark.read.text(os.path.join(out, "words")).collect()] == ["film", "plot"]
    with pytest.raises(FileExistsError):
        jobs.run(spark, "dictionary", folder, out, text_files=True)


def test_binary_report_counts_pairs(spark):
    pick = random.Random(6)
    rows = [(m, float(pick.random() < 0.4), float(pick.random() < 0.5), pick.randrange(12) / 7) for m in "ab" for _ in range(200)]
    rows += [("c", 1.0, 1.0, 0.5)]
    found = {r.model: r for r in binary_report(spark.createDataFrame(rows, "model string, label double, prediction double, score double")
                                               .repartition(4)).collect()}
    for m in "ab":
        up = [s for n, label, _, s in rows if n == m and label]
        down = [s for n, label, _, s in rows if n == m and not label]
        wins = sum((a > b) + (a == b) / 2 for a in up for b in down)
        assert found[m].auc == pytest.approx(wins / len(up) / len(down))
        assert found[m].tp + found[m].fn == len(up) and found[m].fp + found[m].tn == len(down)
    assert (found["c"].auc, found["c"].precision, found["c"].accuracy) == (None, 1.0, 1.0)


def test_evaluating_reads_no_files_to_label(spark, folder):
    os.rename(os.path.join(folder, "test"), os.path.join(folder, "elsewhere"))
    assert jobs.run(spark, "evaluate", folder, max_steps=3, text_files=True).count() == 4
