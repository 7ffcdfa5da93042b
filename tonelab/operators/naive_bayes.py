"""Multinomial naive Bayes with additive smoothing (one by default), in closed form.

Training reads the long-form training weights once, for ``s_ct`` (weight sum
per class and term); the class totals add these sums up.  For class ``c``:
``log_prior = ln((n_c + 1) / (n + 2))`` and ``theta = ln((s_ct + 1) / (s_c + V))``
with ``V`` the vector length, so unused terms still receive a smoothed
theta.  Scoring joins a review's weights with the (vocabulary-sized) theta
table and sums per review; reviews with no term score their prior.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonelab.session import materialised

CLASSES = (0.0, 1.0)


@dataclass
class NaiveBayesModel:
    table: DataFrame          # (label, term_id, theta, log_prior)
    class_stats: DataFrame    # (label, n_c, s_c, log_prior)

    @cached_property
    def log_priors(self) -> dict[float, float]:
        return {r["label"]: r["log_prior"] for r in self.class_stats.collect()}

    @cached_property
    def thetas(self) -> DataFrame:
        """``(term_id, theta_0, theta_1)``: one row per term, written once so that Spark knows its size."""
        return materialised(self.table.groupBy("term_id").agg(
            F.max(F.when(F.col("label") == 0.0, F.col("theta"))).alias("theta_0"),
            F.max(F.when(F.col("label") == 1.0, F.col("theta"))).alias("theta_1")), "thetas")


def _classes(spark) -> DataFrame:
    return spark.createDataFrame([(c,) for c in CLASSES], "label double")


def train_naive_bayes(weights: DataFrame, docs: DataFrame, vocab: DataFrame, n_terms: int,
                      smoothing: float = 1.0) -> NaiveBayesModel:
    """Fit on ``weights (doc_id, term_id, weight)`` of the training reviews ``docs (doc_id, label)``.

    Reviews with zero vectors appear only in ``docs`` and still count in
    ``n_c`` and ``n``.  Weights that carry their review's ``label`` are not
    joined with ``docs``.
    """
    spark = docs.sparkSession
    labelled = weights if "label" in weights.columns else weights.join(docs.select("doc_id", "label"), "doc_id")
    s_ct = materialised(labelled.groupBy("label", "term_id").agg(F.sum("weight").alias("s_ct")), "class-terms")
    s_c = s_ct.groupBy("label").agg(F.sum("s_ct").alias("s_c"))
    n_c = docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    n = F.sum("n_c").over(Window.partitionBy())
    stats = (_classes(spark).join(n_c, "label", "left").join(s_c, "label", "left")
             .select("label", F.coalesce("n_c", F.lit(0)).alias("n_c"), F.coalesce("s_c", F.lit(0.0)).alias("s_c")))
    stats = stats.withColumn("log_prior", F.log((F.col("n_c") + smoothing) / (n + 2.0 * smoothing)))
    grid = vocab.select("term_id", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("label"))
    table = (grid.join(s_ct, ["label", "term_id"], "left").join(F.broadcast(stats), "label")
             .select("label", "term_id",
                     F.log((F.coalesce("s_ct", F.lit(0.0)) + smoothing) / (F.col("s_c") + F.lit(smoothing * n_terms))).alias("theta"),
                     "log_prior"))
    return NaiveBayesModel(table=table, class_stats=stats)


def naive_bayes_scores(model: NaiveBayesModel, weights: DataFrame, docs: DataFrame,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, *keep, score_0, score_1, prediction)`` for every review of ``docs``.

    The prediction is 1.0 only when ``score_1 > score_0``; an exact tie gives 0.0.
    """
    priors = model.log_priors
    sums = (weights.join(model.thetas, "term_id")
            .groupBy("doc_id")
            .agg(F.sum(F.col("weight") * F.col("theta_0")).alias("_d0"),
                 F.sum(F.col("weight") * F.col("theta_1")).alias("_d1")))
    scored = docs.select("doc_id", *keep).join(sums, "doc_id", "left")
    s0 = F.lit(priors[0.0]) + F.coalesce(F.col("_d0"), F.lit(0.0))
    s1 = F.lit(priors[1.0]) + F.coalesce(F.col("_d1"), F.lit(0.0))
    return (scored.select("doc_id", *keep, s0.alias("score_0"), s1.alias("score_1"))
            .withColumn("prediction", F.when(F.col("score_1") > F.col("score_0"), F.lit(1.0)).otherwise(F.lit(0.0))))


def top_terms_per_class(model: NaiveBayesModel, vocab: DataFrame, weights: DataFrame, docs: DataFrame,
                        k: int = 20) -> DataFrame:
    """The ``k`` terms with the highest lift for 1.0 and the lowest for 0.0.

    ``lift = theta_1 - theta_0``; only terms with a positive summed training
    weight take part.  A top-k report, so the limit is the point.
    """
    used = (weights.join(docs.select("doc_id"), "doc_id", "left_semi")
            .groupBy("term_id").agg(F.sum("weight").alias("_s")).where(F.col("_s") > 0))
    lifts = (model.thetas.join(used, "term_id", "left_semi").join(vocab, "term_id")
             .select("term", (F.col("theta_1") - F.col("theta_0")).alias("lift")))
    pos = lifts.orderBy(F.desc("lift"), F.asc("term")).limit(k).withColumn("label", F.lit(1.0))
    neg = lifts.orderBy(F.asc("lift"), F.asc("term")).limit(k).withColumn("label", F.lit(0.0))
    order = F.when(F.col("label") == 1.0, -F.col("lift")).otherwise(F.col("lift"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy(order, F.asc("term"))).cast("int")
    return pos.unionByName(neg).select("label", rank.alias("rank"), "term", "lift")
