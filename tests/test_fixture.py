"""Operators on a ten-order history, made up for the test, whose expected values are worked out by hand.

Lines are listed per order as product:reordered. User 5000 has one prior
order (zero divisor of the reorder ratio), user 4 and product 50 have no
history, and product 40 names an aisle that does not exist. Odd rows are
added on top: an exact repeat of an order row, an order filed as 'Prior',
a line without a product and a numeric reorder flag.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from basketry.operators import catalog, datasets, features, history, metrics, ranking, scaling
from basketry.plans.features_job import FeatureTables
from basketry.settings import FEATURES
from basketry.sources import keyed, store
from basketry.sources.raw import (
    AISLES_SCHEMA,
    DEPARTMENTS_SCHEMA,
    LINES_SCHEMA,
    ORDERS_SCHEMA,
    PRODUCTS_SCHEMA,
    RawTables,
)

ORDERS = [
    (101, 1, "prior", 1, None, [(10, "false"), (20, "false")]),
    (102, 1, "prior", 2, 7.0, [(10, "true"), (30, "false")]),
    (103, 1, "prior", 3, 14.0, [(20, "TRUE"), (10, "true")]),
    (104, 1, "train", 4, 5.0, [(10, "true"), (50, "false")]),
    (201, 2, "prior", 1, None, [(10, "false"), (40, "false")]),
    (202, 2, "prior", 2, 30.0, [(40, "true")]),
    (203, 2, "test", 3, 3.0, []),
    (301, 5000, "prior", 1, None, [(20, "false")]),
    (302, 5000, "train", 2, 10.0, [(20, "true")]),
    (401, 4, "train", 1, None, [(30, "false")]),
]


@pytest.fixture(scope="module")
def raw(spark):
    order_rows = [(o, u, s, n, 0, 12, d) for o, u, s, n, d, _ in ORDERS]
    order_rows.append(order_rows[0])  # an exact repeat of an order row
    order_rows.append((901, 1, "Prior", 9, 0, 12, 1.0))  # not exactly 'prior': ignored
    prior, train = [], []
    for order_id, _, eval_set, _, _, lines in ORDERS:
        for position, (product, flag) in enumerate(lines, start=1):
            (train if eval_set == "train" else prior).append((order_id, product, position, flag))
    prior.append((901, 10, 1, "true"))
    return RawTables(
        orders=spark.createDataFrame(order_rows, ORDERS_SCHEMA),
        prior_lines=spark.createDataFrame(prior, LINES_SCHEMA),
        train_lines=spark.createDataFrame(train, LINES_SCHEMA),
        products=spark.createDataFrame(
            [(10, "Bananas", 1, 1), (20, "Milk", 2, 2), (30, "Yogurt", 2, 2), (40, "Bread", 9, 2), (50, "Apples", 1, 1)],
            PRODUCTS_SCHEMA,
        ),
        aisles=spark.createDataFrame([(1, "fruit"), (2, "chilled")], AISLES_SCHEMA),
        departments=spark.createDataFrame([(1, "produce"), (2, "dairy")], DEPARTMENTS_SCHEMA),
    )


@pytest.fixture(scope="module")
def tables(raw):
    return FeatureTables(raw)


def by_key(df, key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r.asDict() for r in df.collect()}


def test_normalize_reordered(spark):
    lines = spark.createDataFrame(
        [(1, 1, 1, v) for v in ("true", "TRUE", "True", "false", "1", "0", "yes", " true", None)], LINES_SCHEMA
    )
    got = [r["reordered"] for r in history.normalize_reordered(lines).orderBy(F.monotonically_increasing_id()).collect()]
    assert got == [1, 1, 1, 0, None, None, None, None, None]


def test_history_counts(tables):
    assert tables.history.count() == 10
    assert tables.candidate_pairs.count() == 6


def test_user_features(tables):
    got = by_key(tables.user_features, ["user_id"])
    assert set(got) == {1, 2, 5000}
    assert [got[1][f] for f in FEATURES[:6]] == [3, 21.0, 7.0, 6, 3, 0.75]
    assert [got[2][f] for f in FEATURES[:6]] == [2, 30.0, 15.0, 3, 2, 1.0]
    assert [got[5000][f] for f in FEATURES[:6]] == [1, 0.0, 0.0, 1, 1, None]


def test_product_features(tables):
    got = by_key(tables.product_features, ["product_id"])
    assert {k: [v[f] for f in FEATURES[6:]] for k, v in got.items()} == {
        10: [4, 2, 2, 1],
        20: [3, 1, 2, 1],
        30: [1, 0, 1, 0],
        40: [2, 1, 1, 1],
    }
    for row in got.values():
        assert row["prod_second_orders"] <= row["prod_first_orders"] <= row["prod_orders"]


def test_product_features_equal_window_definition(tables):
    numbered = history.purchase_sequence(tables.history)
    by_window = numbered.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("prod_orders"),
        F.count(F.when(F.col("product_seq_time") == 1, 1)).alias("prod_first_orders"),
        F.count(F.when(F.col("product_seq_time") == 2, 1)).alias("prod_second_orders"),
    )
    expected = by_key(by_window, ["product_id"])
    got = by_key(tables.product_features, ["product_id"])
    for key, row in expected.items():
        for name in ("prod_orders", "prod_first_orders", "prod_second_orders"):
            assert got[key][name] == row[name]


def test_user_product_stats(tables, raw):
    stats = features.user_product_stats(history.exclude_train_orders(tables.history, raw.orders))
    got = by_key(stats, ["user_id", "product_id"])
    assert got[(1, 10)]["up_order_count"] == 3
    assert math.isclose(got[(1, 10)]["up_avg_cart_position"], 4 / 3)
    assert (got[(2, 40)]["up_first_order_number"], got[(2, 40)]["up_last_order_number"]) == (1, 2)
    assert len(got) == 6


def test_exclude_train_orders_removes_overlapping_lines(spark, tables, raw):
    overlap = raw.orders.unionByName(
        spark.createDataFrame([(102, 1, "train", 2, 0, 12, 7.0)], ORDERS_SCHEMA)
    )
    kept = history.exclude_train_orders(tables.history, overlap)
    assert kept.filter("order_id = 102").count() == 0
    assert kept.count() == 8


def test_labels_and_training_set(tables):
    labels = sorted((r["user_id"], r["product_id"], r["reordered"]) for r in tables.labels.collect())
    assert labels == [(1, 10, 1), (1, 50, 0), (4, 30, 0), (5000, 20, 1)]
    rows = by_key(tables.training_set, ["user_id", "product_id"])
    assert rows[(4, 30)]["user_orders"] == 0 and rows[(4, 30)]["prod_orders"] == 1
    assert rows[(1, 50)]["prod_orders"] == 0


def test_stored_counts_change_no_rows(spark, raw, tables):
    # Made-up lines of a train order: one product twice, and one whose label is not a true/false word.
    more = spark.createDataFrame([(103, 10, 8, "true"), (103, 10, 9, "true"), (103, 20, 10, "maybe"), (103, None, 11, "true")], LINES_SCHEMA)
    train_order = raw.orders.filter("eval_set = 'train'").first()["order_id"]
    changed = replace(raw, train_lines=raw.train_lines.unionByName(more.withColumn("order_id", F.lit(train_order).cast("long"))))
    plain, stored = FeatureTables(changed), FeatureTables(changed, checkpoint_pairs=True)
    assert plain.labels.count() == tables.labels.count() + 3
    for name in ("labels", "pairs_history", "training_set"):
        rows = [Counter(map(tuple, getattr(some, name).collect())) for some in (plain, stored)]
        assert rows[0] == rows[1]
        assert getattr(plain, name).columns == getattr(stored, name).columns


def test_scaler(tables):
    scaler = tables.scaler
    assert scaler.features == FEATURES
    assert math.isclose(scaler.means[0], 1.75) and math.isclose(scaler.stds[0], 1.5)
    assert math.isclose(scaler.stds[5], 0.433013, rel_tol=1e-5)
    population = scaling.fit_scaler(tables.training_set, population=True)
    assert math.isclose(population.stds[0], 1.299038, rel_tol=1e-5)
    scaled = by_key(tables.scaled_train, ["user_id", "product_id"])
    assert math.isclose(scaled[(1, 10)]["user_orders_scaled"], 0.833333, rel_tol=1e-5)
    assert math.isclose(scaled[(1, 10)]["prod_reorders_scaled"], 1.305582, rel_tol=1e-5)


def test_serving_rows_and_cap(tables):
    assert tables.serving.count() == 6
    assert datasets.serving_subset(tables.serving).count() == 5


def test_select_model_inputs_names_missing_columns(tables):
    with pytest.raises(datasets.MissingColumns, match="user_orders_scaled.*prod_orders_scaled"):
        datasets.select_model_inputs(tables.serving.drop("user_orders_scaled", "prod_orders_scaled"))


def test_metadata_and_enrichment(spark, tables):
    metadata = tables.metadata
    assert metadata.count() == 4
    ranked = spark.createDataFrame([(1, 1, 40, 0.5), (1, 2, 10, 0.4)], "user_id long, rank int, product_id long, probability double")
    named = by_key(catalog.enrich_recommendations(ranked, metadata), ["product_id"])
    assert (named["40"]["product_name"], named["40"]["department"], named["40"]["aisle"]) == (
        "Unknown Product",
        "Unknown",
        "Unknown",
    )
    assert named["10"]["aisle"] == "fruit"


def test_top_k_breaks_ties_by_product_id(spark):
    scored = spark.createDataFrame([(7, p, 0.5) for p in range(12, 0, -1)], "user_id long, product_id long, probability double")
    top = ranking.top_k_products(scored).orderBy("rank").collect()
    assert [r["product_id"] for r in top] == list(range(1, 11))
    assert [r["rank"] for r in top] == list(range(1, 11))


def test_metrics(spark):
    scored = spark.createDataFrame([(1, 0.9), (0, 0.4), (1, 0.4), (0, 0.2)], "reordered int, probability double")
    loss = metrics.eval_logloss(scored).first()
    assert loss["n"] == 4 and math.isclose(loss["logloss"], 0.438905, rel_tol=1e-5)
    auc = metrics.eval_auc(scored).first()
    assert (auc["n_pos"], auc["n_neg"]) == (2, 2) and math.isclose(auc["auc"], 0.875)
    assert metrics.eval_auc(scored.filter("reordered = 1")).first()["auc"] is None


def test_upsert_replaces_same_keys(spark, tmp_path):
    root = str(tmp_path / "keyed")
    store.publish_version(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), root)
    new = spark.createDataFrame([(2, "c"), (3, "d")], "k long, v string")
    keyed.upsert(new, root, ("k",))
    first = sorted(tuple(r) for r in keyed.read_table(spark, root).collect())
    assert first == [(1, "a"), (2, "c"), (3, "d")]
    keyed.upsert(new, root, ("k",))
    assert sorted(tuple(r) for r in keyed.read_table(spark, root).collect()) == first


def test_report_text_and_order(spark):
    recs = [("1", 0.1235, "A", "d", "a"), ("2", 0.5, "B", "d", "a"), ("3", 0.0625, "C", "d", "a"), ("4", 0.5, "D", "d", "a")]
    collected = spark.createDataFrame([("r1", recs)], "request_id string, recommendations " + ranking.RECOMMENDATION_TYPE.simpleString())
    rows = ranking.recommendation_report(collected).orderBy("rank").collect()
    assert [r["product_name"] for r in rows] == ["B", "D", "A", "C"]
    assert [r["probability_text"] for r in rows] == ["0.500", "0.500", "0.123", "0.063"]


def test_normalize_reordered_can_accept_numbers(spark):
    lines = spark.createDataFrame([(1, 1, 1, v) for v in ("1", "0", "TRUE", " 1", None)], LINES_SCHEMA)
    got = [r["reordered"] for r in history.normalize_reordered(lines, accept_numeric=True).orderBy(F.monotonically_increasing_id()).collect()]
    assert got == [1, 0, 1, None, None]


def test_results_do_not_depend_on_partitioning(spark, raw):
    def rounded(rows):
        # Sums of doubles depend on the order partitions are combined in, by a last bit at most.
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)

    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for partitions in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        tables = FeatureTables(raw)
        results.append(
            (
                rounded(tables.user_features.collect()),
                rounded(tables.product_features.collect()),
                rounded(history.purchase_sequence(tables.history).collect()),
                rounded(tables.serving.collect()),
            )
        )
    spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def test_missing_or_mistyped_columns_fail_the_load(spark, tmp_path):
    from basketry.sources.raw import SchemaMismatch, read_table

    folder = tmp_path / "bad"
    spark.createDataFrame([(1, "x")], "order_id long, product_id string").write.parquet(str(folder / "order_products__prior.parquet"))
    with pytest.raises(SchemaMismatch, match="product_id is string.*add_to_cart_order is missing"):
        read_table(spark, str(folder), "order_products__prior")
    with pytest.raises(Exception):
        read_table(spark, str(folder), "products")


def test_catalog_tables_load_like_files(spark, raw):
    from basketry.sources.raw import read_table

    spark.sql("CREATE DATABASE IF NOT EXISTS basketry_load_check")
    raw.aisles.write.mode("errorifexists").saveAsTable("basketry_load_check.aisles")
    assert sorted(tuple(r) for r in read_table(spark, "basketry_load_check", "aisles", fmt="table").collect()) == [
        (1, "fruit"),
        (2, "chilled"),
    ]


def test_purchases_of_one_product_are_numbered_in_order(tables):
    rows = history.purchase_sequence(tables.history).filter("user_id = 1 and product_id = 10").collect()
    assert [row["product_seq_time"] for row in sorted(rows, key=lambda row: row["order_number"])] == [1, 2, 3]
