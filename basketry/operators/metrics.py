"""Evaluation: log loss and exact AUC of probabilities, backtests and uptake of recommended lists."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.settings import TOP_K

EPSILON = 1e-15


def eval_logloss(scored: DataFrame, label: str = "reordered", probability: str = "probability") -> DataFrame:
    """One row: n and the mean of -(y ln p + (1 - y) ln(1 - p)), p clipped to [1e-15, 1 - 1e-15]."""
    p = F.least(F.greatest(F.col(probability), F.lit(EPSILON)), F.lit(1 - EPSILON))
    y = F.col(label).cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("logloss"))


def class_counts(scored: DataFrame, label: str = "reordered") -> tuple[int, int]:
    row = scored.agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("n_pos"),
        F.count(F.when(F.col(label) == 0, 1)).alias("n_neg"),
    ).first()
    return int(row["n_pos"]), int(row["n_neg"])


def auc_value(
    scored: DataFrame,
    label: str = "reordered",
    probability: str = "probability",
    counts: tuple[int, int] | None = None,
) -> float | None:
    """Exact area under the ROC curve; equal scores count one half.

    MLlib's evaluator with ``numBins=0`` builds one curve point per distinct
    score with a distributed sort, and the trapezoids between those points
    count tied positive-negative pairs as one half. NULL when a class is empty.
    ``counts`` are the rows of both classes, where they are known already.
    """
    if 0 in (counts or class_counts(scored, label)):
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    rows = scored.select(F.col(probability).cast("double").alias("score"), F.col(label).cast("double").alias("label"))
    return float(evaluator.evaluate(rows))


def eval_auc(scored: DataFrame, label: str = "reordered", probability: str = "probability") -> DataFrame:
    """One row: positives, negatives and the exact AUC."""
    n_pos, n_neg = class_counts(scored, label)
    auc = auc_value(scored, label, probability, (n_pos, n_neg))
    spark = scored.sparkSession
    return spark.createDataFrame([(n_pos, n_neg, auc)], "n_pos bigint, n_neg bigint, auc double")


def backtest_recommendations(labels: DataFrame, lists: DataFrame, k: int = TOP_K) -> DataFrame:
    """How well ranked lists predict the next basket, for every list length from 1 to ``k``.

    ``labels`` (user_id, product_id) are the products of each user's next
    basket, ``lists`` (user_id, product_id, rank) the ranked past products.
    Every user with a label counts, without a list as well. Leave out users
    that a trained scorer learned from. Without any user, users and hits are 0
    and the rates NULL.
    """
    lengths = range(1, k + 1)
    hits = [F.count(F.when(F.col("rank") <= n, 1)).alias(f"hits_{n}") for n in lengths]
    users = (
        labels.select("user_id", "product_id")
        .distinct()
        .join(lists.select("user_id", "product_id", "rank"), ["user_id", "product_id"], "left")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("bought"), *hits)
    )

    def figures(n: int) -> Column:
        own = F.col(f"hits_{n}")
        return F.struct(
            F.lit(n).alias("k"),
            F.count(F.lit(1)).alias("users"),
            F.coalesce(F.sum(own), F.lit(0)).alias("hits"),
            F.avg(own / n).alias("precision"),
            F.avg(own / F.col("bought")).alias("recall"),
            F.avg((own > 0).cast("double")).alias("hit_rate"),
        )

    return users.agg(F.array(*[figures(n) for n in lengths]).alias("figures")).select(F.inline("figures"))


def recommendation_uptake(shown: DataFrame, added: DataFrame, hours: int = 24) -> DataFrame:
    """Per UTC day and list position: products shown, and those put in the cart within ``hours`` afterwards.

    ``shown`` holds (user_id, product_id, rank, received_at), one row per
    product and showing; ``added`` (user_id, product_id, received_at). A
    showing is taken if the next later addition of its product by its user is
    near enough. Both sides meet in spans of ``hours``, an addition in its own
    span and the one before, so a user with very many requests is spread over
    many groups.
    """
    span = hours * 3_600_000_000
    keys = ["user_id", "product_id"]
    at = F.unix_micros("received_at").alias("at")
    showings = shown.select(*keys, at, F.to_date("received_at").alias("day"), "rank").withColumn("span", F.expr(f"at div {span}"))
    additions = (
        added.select(*keys, at)
        .distinct()
        .withColumn("own", F.expr(f"at div {span}"))
        .select(*keys, "at", F.explode(F.array("own", F.col("own") - 1)).alias("span"))
    )
    both = showings.unionByName(additions, allowMissingColumns=True)
    # From late to early, additions after showings of the same moment: what came before is strictly later.
    later = Window.partitionBy(*keys, "span").orderBy(F.col("at").desc(), F.col("rank").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    added_next = F.last(F.when(F.col("rank").isNull(), F.col("at")), ignorenulls=True).over(later)
    taken = F.count(F.when(F.col("next") - F.col("at") <= span, 1))
    return (
        both.withColumn("next", added_next)
        .filter(F.col("rank").isNotNull())
        .groupBy("day", "rank")
        .agg(F.count(F.lit(1)).alias("shown"), taken.alias("taken"))
        .withColumn("uptake", F.col("taken") / F.col("shown"))
    )
