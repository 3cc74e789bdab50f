"""Standard scaling of the ten model features.

The scaler is fitted once on the training set: one aggregation computes the
mean and deviation of every feature, and those twenty numbers are the only
values brought to the Spark driver. Applying it is plain column arithmetic
with the numbers as literals, so scaling stays inside generated code and
never needs a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.settings import FEATURES


@dataclass(frozen=True)
class Scaler:
    """Mean and standard deviation of each feature, in feature order."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    stds: tuple[float, ...]

    def scaled_columns(self) -> list[F.Column]:
        """``(x - mean) / std`` as ``<feature>_scaled``; 0 where std is 0."""
        columns = []
        for name, mean, std in zip(self.features, self.means, self.stds):
            if mean is None:
                value = F.lit(None).cast("double")
            elif std == 0:
                value = F.lit(0.0)
            else:
                value = (F.col(name).cast("double") - F.lit(mean)) / F.lit(std)
            columns.append(value.alias(f"{name}_scaled"))
        return columns


def scaler_statistics(train: DataFrame, population: bool = False, features=FEATURES) -> DataFrame:
    """One row per feature: position (1..), feature, mean and standard deviation.

    The deviation is the sample one (divisor n - 1) unless ``population``;
    it is 0 when there are too few rows to define it, and an empty training set
    gives a NULL mean. The features are
    stacked into (feature, value) rows and grouped by feature, so every map
    task sends one partial aggregate per feature and the generated code stays
    small however many features there are.
    """
    deviation = F.stddev_pop if population else F.stddev_samp
    stacked = train.select(*[F.col(name).cast("double").alias(name) for name in features]).unpivot(
        [], list(features), "feature", "value"
    )
    found = stacked.groupBy("feature").agg(F.avg("value").alias("mean"), deviation("value").alias("std"))
    names = train.sparkSession.createDataFrame(list(enumerate(features, 1)), "position int, feature string")
    return names.join(found, "feature", "left").select("position", "feature", "mean", F.coalesce("std", F.lit(0.0)).alias("std"))


def scaler_from_statistics(statistics: DataFrame) -> Scaler:
    """Brings the (small, one row per feature) statistics table to the driver."""
    rows = sorted(statistics.collect(), key=lambda r: r["position"])
    return Scaler(
        features=tuple(r["feature"] for r in rows),
        means=tuple(r["mean"] for r in rows),
        stds=tuple(float(r["std"] or 0.0) for r in rows),
    )


def fit_scaler(train: DataFrame, population: bool = False) -> Scaler:
    """Fits the scaler over every training row (zero-filled values included)."""
    return scaler_from_statistics(scaler_statistics(train, population))


def apply_scaler(df: DataFrame, scaler: Scaler, keep: tuple[str, ...]) -> DataFrame:
    """Keeps the given columns and adds the scaled features; never refits."""
    return df.select(*keep, *scaler.scaled_columns())


def export_scaler_params(statistics: DataFrame) -> DataFrame:
    """The scaler as a parameter table: every value stored under its own name."""
    return statistics.select(
        F.col("position").cast("int").alias("position"),
        "feature",
        "mean",
        "std",
        (F.col("std") * F.col("std")).alias("variance"),
        F.when(F.col("std") != 0, F.lit(1.0) / F.col("std")).alias("inv_std"),
    )


def scaler_from_params(params: DataFrame) -> Scaler:
    """Reads a stored parameter table back into a scaler."""
    return scaler_from_statistics(params.select("position", "feature", "mean", "std"))


def scale_from_saved_params(df: DataFrame, params: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Scales raw feature rows with a stored parameter table, NULL features as 0."""
    filled = df.fillna(0, subset=list(FEATURES))
    return apply_scaler(filled, scaler_from_params(params), keep)
