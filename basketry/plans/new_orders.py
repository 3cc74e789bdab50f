"""Features that follow new orders, without reading the history again.

Everything the features count is a sum or a maximum, so totals of old orders
merge with those of new ones. Each batch of orders adds three small tables:
what its users bought of each product, and the new totals of its users and of
its products. The totals of a user are their row in the latest batch that has
one. A batch counts once its commit entry is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.features import pair_history
from basketry.operators.history import history_from_lines, prior_orders
from basketry.settings import PRODUCT_FEATURES, USER_FEATURES, prepare_session
from basketry.sources import keyed, store

_ADDED_UP = {
    "user_id": ("periods", "orders", "lines", "user_products", "user_distinct_products", "reorders", "repeat_lines"),
    "product_id": PRODUCT_FEATURES,
}


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    return store.read_committed(spark, f"{root}/{name}", f"{root}/_commits")


def latest_totals(spark: SparkSession, root: str, key: str, keys: DataFrame | None = None) -> DataFrame | None:
    """The newest stored totals per ``key`` (user_id or product_id), of all or of some ``keys``."""
    rows = _stored(spark, root, key)
    if rows is None:
        return None
    if keys is not None:
        rows = rows.join(keys, key, "left_semi")
    values = [name for name in rows.columns if name not in (key, "batch_id", "attempt")]
    return rows.groupBy(key).agg(F.max_by(F.struct(*values), "batch_id").alias("last")).select(key, "last.*")


def _merged(spark: SparkSession, root: str, key: str, added: DataFrame) -> DataFrame:
    """The totals of the keys in ``added`` after adding its rows to the stored ones."""
    before = latest_totals(spark, root, key, added.select(key).distinct())
    rows = added if before is None else before.unionByName(added)
    highest = [F.max("user_orders").alias("user_orders")] if key == "user_id" else []
    return rows.groupBy(key).agg(*highest, *[F.sum(name).alias(name) for name in _ADDED_UP[key]])


def user_rows(totals: DataFrame) -> DataFrame:
    """The six features of every user with a history line, from their totals."""
    values = {"user_periods": F.col("periods"), "user_mean_days_since_prior": F.col("periods") / F.col("orders"), "user_reorder_ratio": F.try_divide("reorders", "repeat_lines")}
    others = [name for name in totals.columns if name in ("batch",)]
    return totals.filter("lines > 0").withColumns(values).select(*others, "user_id", *USER_FEATURES)


def add_orders(spark: SparkSession, root: str, batch_id: int, orders: DataFrame, lines: DataFrame) -> None:
    """Brings the feature tables below ``root`` up to date with a batch of new orders.

    ``orders`` are raw order rows, ``lines`` normalised order lines; an order
    comes with all its lines. A batch that was committed before is not added
    again; its rows of the published tables are written again, as they are now.
    """
    prepare_session(spark)
    if not store.batch_committed(spark, f"{root}/_commits", batch_id):
        attempt = store.new_attempt_name()
        write = lambda df, name: store.write_batch_output(df, f"{root}/{name}", batch_id, attempt)
        write(pair_history(history_from_lines(lines, orders)), "pairs")
        new = spark.read.parquet(f"{root}/pairs/batch_id={batch_id}/attempt={attempt}")
        earlier, pair = _stored(spark, root, "pairs"), ["user_id", "product_id"]
        if earlier is None:
            known = new.withColumn("bought", F.lit(0).cast("long"))
        else:
            bought = earlier.join(new.select("user_id").distinct(), "user_id", "left_semi").groupBy(*pair).agg(F.sum("lines").alias("bought"))
            known = new.join(bought, pair, "left").withColumn("bought", F.coalesce("bought", F.lit(0)))
        is_product = F.col("product_id").isNotNull()
        count = lambda condition: F.sum(condition.cast("long"))
        first, second = F.col("bought") == 0, (F.col("bought") < 2) & (F.col("bought") + F.col("lines") >= 2)
        of_lines = known.groupBy("user_id").agg(
            F.sum("lines").alias("lines"),
            F.coalesce(F.sum(F.when(is_product, F.col("lines"))), F.lit(0)).alias("user_products"),
            count(is_product & first).alias("user_distinct_products"),
            F.sum("reorders").alias("reorders"),
            F.sum("repeat_lines").alias("repeat_lines"),
        )
        of_orders = prior_orders(orders).groupBy("user_id").agg(
            F.max("order_number").alias("user_orders"), F.sum("days_since_prior_order").alias("periods"), F.count("*").alias("orders")
        )
        write(_merged(spark, root, "user_id", of_orders.join(of_lines, "user_id", "left").na.fill(0)), "user_id")
        of_products = known.filter(is_product).groupBy("product_id").agg(
            F.sum("lines").alias("prod_orders"), F.sum("reorders").alias("prod_reorders"), count(first).alias("prod_first_orders"), count(second).alias("prod_second_orders")
        )
        write(_merged(spark, root, "product_id", of_products), "product_id")
        store.commit_batch(spark, f"{root}/_commits", batch_id, attempt)
    for key, name, rows in (("user_id", "user_features", user_rows), ("product_id", "product_features", lambda totals: totals)):
        changed = _stored(spark, root, key).filter(F.col("batch_id") == batch_id).select(key)
        keyed.upsert(rows(latest_totals(spark, root, key, changed)), f"{root}/{name}", (key,))


def features_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """The six features of every batch's users as they were after it."""
    return user_rows(_stored(spark, root, "user_id").withColumn("batch", F.col("batch_id").cast("int")))
