"""Every job with a SQL statement of its result agrees with DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from basketry import jobs
from basketry.operators import audit, catalog, companions, datasets, features, forms, history, ranking
from basketry.sources import exchange, raw
from oracle import assert_same_rows

CASES = {
    "union_order_lines": (jobs.union_order_lines, history.UNION_ORDER_LINES_SQL),
    "normalize_reordered": (jobs.normalize_reordered, history.NORMALIZE_REORDERED_SQL),
    "clean_order_gaps": (jobs.clean_order_gaps, history.CLEAN_ORDER_GAPS_SQL),
    "split_eval_sets": (jobs.split_eval_sets, history.SPLIT_EVAL_SETS_SQL),
    "prior_order_lines": (jobs.prior_order_lines, history.PRIOR_ORDER_LINES_SQL),
    "flag_order_lines": (jobs.flag_order_lines, history.FLAG_ORDER_LINES_SQL),
    "purchase_sequence": (jobs.purchase_sequence, history.PURCHASE_SEQUENCE_SQL),
    "candidate_pairs": (jobs.candidate_pairs, history.CANDIDATE_PAIRS_SQL),
    "exclude_train_orders": (jobs.exclude_train_orders, history.EXCLUDE_TRAIN_ORDERS_SQL),
    "user_order_stats": (jobs.user_order_stats, features.USER_ORDER_STATS_SQL),
    "user_basket_stats": (jobs.user_basket_stats, features.USER_BASKET_STATS_SQL),
    "user_reorder_ratio": (jobs.user_reorder_ratio, features.USER_REORDER_RATIO_SQL),
    "user_features": (jobs.user_features, features.USER_FEATURES_SQL),
    "product_features": (jobs.product_features, features.PRODUCT_FEATURES_SQL),
    "user_product_stats": (jobs.user_product_stats, features.USER_PRODUCT_STATS_SQL),
    "product_metadata": (jobs.product_metadata, catalog.PRODUCT_METADATA_SQL),
    "training_labels": (jobs.training_labels, datasets.TRAINING_LABELS_SQL),
    "training_set": (jobs.training_set, datasets.TRAINING_SET_SQL),
    "test_candidates": (jobs.test_candidates, datasets.TEST_CANDIDATES_SQL),
    "fit_scaler": (jobs.fit_scaler, datasets.FIT_SCALER_SQL),
    "export_scaler_params": (jobs.export_scaler_params, datasets.EXPORT_SCALER_PARAMS_SQL),
    "apply_scaler": (jobs.apply_scaler, datasets.APPLY_SCALER_SQL),
    "scale_population": (jobs.scale_population, datasets.SCALE_POPULATION_SQL),
    "label_first_matrix": (jobs.label_first_matrix, datasets.LABEL_FIRST_MATRIX_SQL),
    "serving_features": (jobs.serving_features, datasets.SERVING_FEATURES_SQL),
    "serving_subset": (jobs.serving_subset, datasets.SERVING_SUBSET_SQL),
    "select_model_inputs": (jobs.select_model_inputs, datasets.SERVING_SUBSET_SQL),
    "test_set": (jobs.test_set, datasets.TEST_SET_SQL),
    "top_k_products": (jobs.top_k_products, ranking.TOP_K_PRODUCTS_SQL),
    "enrich_recommendations": (jobs.enrich_recommendations, ranking.ENRICH_RECOMMENDATIONS_SQL),
    "backtest_recommendations": (jobs.backtest_recommendations, ranking.BACKTEST_RECOMMENDATIONS_SQL),
    "bought_together": (jobs.bought_together, companions.BOUGHT_TOGETHER_SQL),
    "eval_logloss": (jobs.eval_logloss, ranking.EVAL_LOGLOSS_SQL),
    "eval_auc": (jobs.eval_auc, ranking.EVAL_AUC_SQL),
    "audit_order_history": (jobs.audit_order_history, audit.AUDIT_ORDER_HISTORY_SQL),
    "table_row_counts": (jobs.table_row_counts, raw.TABLE_ROW_COUNTS_SQL),
    "feature_dataset_roundtrip": (jobs.feature_dataset_roundtrip, datasets.LABEL_FIRST_MATRIX_SQL),
    "build_features": (jobs.build_features_job, datasets.SERVING_SUBSET_SQL),
    "validate_cart_forms": (jobs.validate_cart_forms, forms.VALIDATE_CART_FORMS_SQL),
    "attach_predictions": (jobs.attach_predictions, exchange.ATTACH_PREDICTIONS_SQL),
}


@pytest.mark.parametrize("name", ["validate_cart_forms", "attach_predictions", "table_row_counts", "audit_order_history", "product_features", "bought_together"])
def test_matches_sql_on_odd_rows(spark, name):
    import os

    from paths import data_root

    folder = os.path.join(data_root(), "odd")
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), sql, folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sql, sf001)
