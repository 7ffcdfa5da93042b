"""Checking naive Bayes on reviews it was not trained on: cross-validation and a backtest in time.

A naive Bayes model is a set of sums.  The sums of all reviews outside a fold,
or before a month, follow from the sums of each fold or month, so every model
of a series comes from one pass over the training weights, and all of them score
their reviews in one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonelab.session import materialised

SMOOTHINGS = (0.01, 0.1, 1.0, 10.0)


def _sums(weights: DataFrame, docs: DataFrame, group: str) -> tuple[DataFrame, DataFrame]:
    """Per group and term the weight of each class, and per group its reviews and total weights by class."""
    per_term = materialised(
        weights.join(docs, "doc_id").groupBy(group, "term_id")
        .agg(F.sum(F.when(F.col("label") == 0.0, F.col("weight")).otherwise(0.0)).alias("s0"),
             F.sum(F.when(F.col("label") == 1.0, F.col("weight")).otherwise(0.0)).alias("s1")), "group-sums")
    totals = per_term.groupBy(group).agg(F.sum("s0").alias("t0"), F.sum("s1").alias("t1"))
    reviews = docs.groupBy(group).agg(F.count_if(F.col("label") == 0.0).alias("n0"), F.count_if(F.col("label") == 1.0).alias("n1"))
    return per_term, materialised(reviews.join(totals, group, "left").fillna(0.0, ["t0", "t1"]), "group-totals")


def _lift(s0: Column, s1: Column, t0: Column, t1: Column, smoothing: float, n_terms: int) -> tuple[Column, Column]:
    """``theta`` of both classes for a term with the sums ``s0`` and ``s1``."""
    return tuple(F.log((s + smoothing) / (t + smoothing * n_terms)) for s, t in ((s0, t0), (s1, t1)))


def _priors(n0: Column, n1: Column, smoothing: float) -> tuple[Column, Column]:
    return tuple(F.log((n + smoothing) / (n0 + n1 + 2 * smoothing)) for n in (n0, n1))


def tune_smoothing(weights: DataFrame, docs: DataFrame, n_terms: int, smoothings: tuple[float, ...] = SMOOTHINGS) -> DataFrame:
    """``(smoothing, correct, total, accuracy, chosen)`` by cross-validation over ``docs (doc_id, label, fold)``.

    Every fold is labelled by a model of all other folds.  The smoothing with
    the most correct labels is chosen, the smallest on a tie.
    """
    own, groups = _sums(weights, docs, "fold")
    whole = own.groupBy("term_id").agg(F.sum("s0").alias("a0"), F.sum("s1").alias("a1"))
    folds = Window.partitionBy()  # over one row per fold
    rest = materialised(groups.select("fold", *[(F.sum(c).over(folds) - F.col(c)).alias(c) for c in ("n0", "n1", "t0", "t1")]),
                        "other-folds")
    terms = own.join(whole, "term_id").join(rest, "fold")
    thetas = materialised(terms.select("fold", "term_id", *[
        theta.alias(f"theta_{i}_{c}") for i, s in enumerate(smoothings) for c, theta in enumerate(
            _lift(F.col("a0") - F.col("s0"), F.col("a1") - F.col("s1"), F.col("t0"), F.col("t1"), s, n_terms))]), "fold-thetas")
    dots = weights.join(docs.select("doc_id", "fold"), "doc_id").join(thetas, ["fold", "term_id"]).groupBy("doc_id").agg(*[
        F.sum(F.col("weight") * F.col(f"theta_{i}_{c}")).alias(f"d_{i}_{c}") for i in range(len(smoothings)) for c in (0, 1)])
    scored = docs.join(rest, "fold").join(dots, "doc_id", "left")
    right = []
    for i, s in enumerate(smoothings):
        score = [p + F.coalesce(F.col(f"d_{i}_{c}"), F.lit(0.0)) for c, p in enumerate(_priors(F.col("n0"), F.col("n1"), s))]
        right.append(F.count_if((score[1] > score[0]) == (F.col("label") == 1.0)).alias(f"c_{i}"))
    counts = scored.agg(F.count(F.lit(1)).alias("total"), *right)
    rows = counts.select("total", F.inline(F.array(*[
        F.struct(F.lit(s).alias("smoothing"), F.col(f"c_{i}").alias("correct")) for i, s in enumerate(smoothings)])))
    best = F.row_number().over(Window.orderBy(F.desc("correct"), "smoothing")) == 1
    return rows.select("smoothing", "correct", "total", F.try_divide(F.col("correct").cast("double"), "total").alias("accuracy"),
                       best.alias("chosen"))


def suspects(weights: DataFrame, docs: DataFrame, n_terms: int) -> DataFrame:
    """``(doc_id, label, certainty)`` of reviews that a model of all other folds labels otherwise.

    ``certainty`` is the distance between the scores of the two classes.
    Reviews without a term are left out: nothing in them speaks against their label.
    """
    own, groups = _sums(weights, docs, "fold")
    whole = own.groupBy("term_id").agg(F.sum("s0").alias("a0"), F.sum("s1").alias("a1"))
    folds = Window.partitionBy()  # over one row per fold
    rest = materialised(groups.select("fold", *[(F.sum(c).over(folds) - F.col(c)).alias(c) for c in ("n0", "n1", "t0", "t1")]),
                        "other-folds")
    theta_0, theta_1 = _lift(F.col("a0") - F.col("s0"), F.col("a1") - F.col("s1"), F.col("t0"), F.col("t1"), 1.0, n_terms)
    thetas = materialised(own.join(whole, "term_id").join(rest, "fold").select(
        "fold", "term_id", theta_0.alias("theta_0"), theta_1.alias("theta_1")), "fold-thetas")
    dots = weights.join(docs.select("doc_id", "fold"), "doc_id").join(thetas, ["fold", "term_id"]).groupBy("doc_id").agg(
        F.sum(F.col("weight") * F.col("theta_0")).alias("d0"), F.sum(F.col("weight") * F.col("theta_1")).alias("d1"))
    prior_0, prior_1 = _priors(F.col("n0"), F.col("n1"), 1.0)
    lead = (prior_1 + F.col("d1")) - (prior_0 + F.col("d0"))
    return (docs.join(rest, "fold").join(dots, "doc_id").select("doc_id", "label", lead.alias("lead"))
            .where((F.col("lead") > 0) != (F.col("label") == 1.0)).select("doc_id", "label", F.abs("lead").alias("certainty")))


#: Shares of the training part on which the learning curve's models are trained.
SHARES = (0.0625, 0.125, 0.25, 0.5, 1.0)


def learning_curve(weights: DataFrame, split: DataFrame, n_terms: int, shares: tuple[float, ...] = SHARES,
                   fraction: float = 0.6) -> DataFrame:
    """``(share, n_train, correct, total, accuracy)``: naive Bayes trained on growing shares, tested on the same reviews.

    ``split`` has ``doc_id``, ``label``, the hash ``h`` and ``part``.  Every
    share holds the ones before, so the sums of each share's new reviews give
    all models in one pass.
    """
    share = F.lit(len(shares))  # test reviews, whose sums enter no model
    for i in reversed(range(len(shares))):
        share = F.when(F.col("h") / F.lit(float(2 ** 32)) < F.lit(fraction * shares[i]), i).otherwise(share)
    new = F.when(F.col("part") == "train", share).otherwise(len(shares))
    docs = materialised(split.select("doc_id", "label", new.alias("new")), "shares")
    own, groups = _sums(weights, docs, "new")

    def upto(i: int, name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("new") <= i, F.col(name))), F.lit(0))

    totals = groups.agg(*[upto(i, c).alias(f"{c}_{i}") for i in range(len(shares)) for c in ("n0", "n1", "t0", "t1")]).first()
    thetas = []
    for i in range(len(shares)):
        lifts = _lift(upto(i, "s0"), upto(i, "s1"), F.lit(totals[f"t0_{i}"]), F.lit(totals[f"t1_{i}"]), 1.0, n_terms)
        thetas += [theta.alias(f"theta_{i}_{c}") for c, theta in enumerate(lifts)]
    thetas = materialised(own.groupBy("term_id").agg(*thetas), "share-thetas")
    test = docs.where(F.col("new") == len(shares)).select("doc_id", "label")
    dots = weights.join(test, "doc_id").join(thetas, "term_id").groupBy("doc_id").agg(*[
        F.sum(F.col("weight") * F.col(f"theta_{i}_{c}")).alias(f"d_{i}_{c}") for i in range(len(shares)) for c in (0, 1)])
    right = []
    for i in range(len(shares)):
        priors = _priors(F.lit(totals[f"n0_{i}"]), F.lit(totals[f"n1_{i}"]), 1.0)
        score = [p + F.coalesce(F.col(f"d_{i}_{c}"), F.lit(0.0)) for c, p in enumerate(priors)]
        right.append(F.count_if((score[1] > score[0]) == (F.col("label") == 1.0)).alias(f"c_{i}"))
    counts = test.join(dots, "doc_id", "left").agg(F.count(F.lit(1)).alias("total"), *right)
    rows = counts.select("total", F.inline(F.array(*[
        F.struct(F.lit(s).alias("share"), F.lit(totals[f"n0_{i}"] + totals[f"n1_{i}"]).cast("long").alias("n_train"),
                 F.col(f"c_{i}").alias("correct")) for i, s in enumerate(shares)])))
    return rows.select("share", "n_train", "correct", "total", F.try_divide(F.col("correct").cast("double"), "total").alias("accuracy"))


def backtest(weights: DataFrame, docs: DataFrame, n_terms: int) -> DataFrame:
    """Label every month's reviews by a model of all earlier months; ``docs`` is ``(doc_id, label, month)``.

    One row per month but the first: ``(month, n_train, total, correct,
    accuracy, positive_share)``.
    """
    own, groups = _sums(weights, docs, "month")
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # one row per month
    past = materialised(groups.select("month", *[F.sum(c).over(before).alias(c) for c in ("n0", "n1", "t0", "t1")])
                        .where("n0 is not null"), "past-months")
    earlier = Window.partitionBy("term_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sums = own.select("month", "term_id", *[F.coalesce(F.sum(c).over(earlier), F.lit(0.0)).alias(c) for c in ("s0", "s1")])
    theta_0, theta_1 = _lift(F.col("s0"), F.col("s1"), F.col("t0"), F.col("t1"), 1.0, n_terms)
    thetas = materialised(sums.join(past, "month").select("month", "term_id", theta_0.alias("theta_0"), theta_1.alias("theta_1")),
                          "month-thetas")
    dots = weights.join(docs.select("doc_id", "month"), "doc_id").join(thetas, ["month", "term_id"]).groupBy("doc_id").agg(
        F.sum(F.col("weight") * F.col("theta_0")).alias("d0"), F.sum(F.col("weight") * F.col("theta_1")).alias("d1"))
    prior_0, prior_1 = _priors(F.col("n0"), F.col("n1"), 1.0)
    zero = F.lit(0.0)
    positive = prior_1 + F.coalesce("d1", zero) > prior_0 + F.coalesce("d0", zero)
    return (docs.join(past, "month").join(dots, "doc_id", "left").groupBy("month")
            .agg(F.first(F.col("n0") + F.col("n1")).alias("n_train"), F.count(F.lit(1)).alias("total"),
                 F.count_if(positive == (F.col("label") == 1.0)).alias("correct"), F.avg("label").alias("positive_share"))
            .select("month", "n_train", "total", "correct", (F.col("correct") / F.col("total")).alias("accuracy"), "positive_share"))


def binary_report(scored: DataFrame) -> DataFrame:
    """``(model, tp, fp, tn, fn, accuracy, precision, recall, auc)`` from ``(model, label, prediction, score)``.

    ``auc`` is the share of pairs of a positive and a negative row in which the
    positive one scores higher, ties counting half.  It comes from counts per
    distinct score; these are accumulated inside ranges of scores and then over
    the ranges, so no pair is formed and no task sees all rows.  Scores are
    compared to nine decimals: they are sums whose last digits depend on the
    order in which Spark adds them, so equal reviews would not tie otherwise.
    """
    yes, hit = F.col("label") == 1.0, F.col("prediction") == 1.0
    cells = scored.groupBy("model").agg(F.count_if(yes & hit).alias("tp"), F.count_if(~yes & hit).alias("fp"),
                                        F.count_if(~yes & ~hit).alias("tn"), F.count_if(yes & ~hit).alias("fn"))
    levels = scored.groupBy("model", F.round("score", 9).alias("level")).agg(F.count_if(yes).alias("p"), F.count_if(~yes).alias("q"))
    levels = materialised(levels.repartitionByRange("model", "level").withColumn("part", F.spark_partition_id()), "score-levels")
    upto = Window.partitionBy("model").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = levels.groupBy("model", "part").agg(F.sum("q").alias("q")).select("model", "part", F.sum("q").over(upto).alias("start"))
    below = Window.partitionBy("model", "part").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    ranked = levels.withColumn("below", F.coalesce(F.sum("q").over(below), F.lit(0))).join(starts, ["model", "part"])
    wins = ranked.groupBy("model").agg(
        F.sum(F.col("p") * (F.coalesce("start", F.lit(0)) + F.col("below") + F.col("q") / 2)).alias("wins"))
    real = {c: F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn")}
    return cells.join(wins, "model").select(
        "model", "tp", "fp", "tn", "fn",
        F.try_divide(real["tp"] + real["tn"], real["tp"] + real["fp"] + real["tn"] + real["fn"]).alias("accuracy"),
        F.try_divide(real["tp"], real["tp"] + real["fp"]).alias("precision"),
        F.try_divide(real["tp"], real["tp"] + real["fn"]).alias("recall"),
        F.try_divide(F.col("wins"), (real["tp"] + real["fn"]) * (real["fp"] + real["tn"])).alias("auc"))
