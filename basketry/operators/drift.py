"""How far the features served to the model have moved from those it was trained on.

A summary holds, per feature, the number of rows, their mean and a quantile
sketch of a few kilobytes, however many rows there are. The summary of the
training rows is kept with the model, so a report reads only the rows served
since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.settings import FEATURES

SUMMARY = "feature string, rows long, mean double, sketch binary"
# Values a sketch keeps per level: shares are then off by less than 0.002.
SKETCH_SIZE = 4000
# Evenly spaced quantiles that stand for a distribution when two are compared.
_POINTS = 1000


def summarise(rows: DataFrame) -> DataFrame:
    """(feature, rows, mean, sketch) of the ten scaled features, one row each; no row when there are no rows."""
    values = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(f"{name}_scaled").cast("double").alias("value")) for name in FEATURES])
    sketch = F.kll_sketch_agg_double("value", SKETCH_SIZE)
    return rows.select(F.inline(values)).groupBy("feature").agg(F.count("*").alias("rows"), F.avg("value").alias("mean"), sketch.alias("sketch"))


def _points(summary: DataFrame, weight: int) -> DataFrame:
    ranks = F.array(*[F.lit((n + 0.5) / _POINTS) for n in range(_POINTS)])
    return summary.select("feature", F.explode(F.kll_sketch_get_quantile_double("sketch", ranks)).alias("value"), F.lit(weight).alias("weight"))


def distances(training: DataFrame, serving: DataFrame) -> DataFrame:
    """Per feature, the largest difference between the shares of values up to any point."""
    steps = _points(training, 1).union(_points(serving, -1)).groupBy("feature", "value").agg(F.sum("weight").alias("weight"))
    ahead = F.sum("weight").over(Window.partitionBy("feature").orderBy("value"))
    return steps.select("feature", F.abs(ahead).alias("ahead")).groupBy("feature").agg((F.max("ahead") / _POINTS).alias("distance"))


def drift_report(training: DataFrame, serving: DataFrame) -> DataFrame:
    """Compares two summaries: one row per feature, in model order.

    ``mean_shift`` is in training standard deviations, as the values are
    scaled. Both figures are NULL when a side has no rows.
    """
    names = training.sparkSession.createDataFrame([(n, name) for n, name in enumerate(FEATURES)], "place int, feature string")
    sides = [side.select("feature", F.col("rows").alias(f"{kind}_rows"), F.col("mean").alias(f"{kind}_mean")) for kind, side in (("training", training), ("serving", serving))]
    both = names.join(sides[0], "feature", "left").join(sides[1], "feature", "left").join(distances(training, serving), "feature", "left")
    shift = F.col("serving_mean") - F.col("training_mean")
    return both.orderBy("place").select(
        "feature",
        F.coalesce("training_rows", F.lit(0)).alias("training_rows"),
        F.coalesce("serving_rows", F.lit(0)).alias("serving_rows"),
        shift.alias("mean_shift"),
        F.when(shift.isNotNull(), F.col("distance")).alias("distance"),
    )
