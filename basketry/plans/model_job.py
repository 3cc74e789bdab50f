"""The model refresh job: features, early-stopped training, evaluation and publication."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketry.ml import model as M
from basketry.operators.metrics import auc_value, eval_logloss
from basketry.plans.features_job import FeatureTables, build_features
from basketry.settings import SCALED
from basketry.sources.raw import RawTables

REFRESH_SCHEMA = (
    "run_id string, train_rows bigint, holdout_rows bigint, best_round int, "
    "holdout_logloss double, holdout_auc double, published boolean"
)


def split_by_user(scaled_train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows of most users, and the held-out rows of about one user in five."""
    held = M.holdout_flag("user_id")
    return scaled_train.filter(~held), scaled_train.filter(held)


def refresh_model(
    raw: RawTables, root: str, run_id: str, settings: M.ModelSettings = M.ModelSettings()
) -> tuple[DataFrame, FeatureTables, M.EarlyStopping]:
    """Rebuilds features, trains with early stopping on held-out users, evaluates
    the holdout, saves model and scaler under the run folder and only then marks
    the run current. Any failure raises before the pointer moves, so the
    previous model stays current."""
    tables, _ = build_features(raw, f"{root}/features")
    spark = tables.scaled_train.sparkSession
    # Training, evaluation and counts each read these rows, which join the labels with all features.
    train, holdout = split_by_user(tables.scaled_train.checkpoint(eager=True))
    holdout = holdout.persist()
    try:
        result = M.early_stopping(train, holdout, settings)
        scored = M.score(result.model, holdout.select("reordered", *SCALED), ("reordered",))
        logloss = eval_logloss(scored).first()["logloss"]
        auc = auc_value(scored)
        holdout_rows = holdout.count()
        train_rows = train.count()
    finally:
        holdout.unpersist()
    model_root = f"{root}/models"
    M.save_run(result.model, tables.scaler_params, model_root, run_id)
    M.loss_curve(spark, result).write.mode("errorifexists").parquet(f"{M.run_folder(model_root, run_id)}/curve")
    M.mark_current(spark, model_root, run_id)
    summary = spark.createDataFrame(
        [(run_id, train_rows, holdout_rows, result.best_round, logloss, auc, True)], REFRESH_SCHEMA
    )
    return summary, tables, result
