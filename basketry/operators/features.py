"""User, product and user-product features over the purchase history.

Basket, reorder and product statistics all derive from one aggregate per
(user, product) pair: the number of lines, reordered lines and repeat-order
lines. Counting per pair first replaces the per-pair window the definitions
suggest (the first purchase of a pair is the pair itself, the second exists
when the pair has two lines), turns the distinct-product count into a plain
count, and lets every later group-by combine partial results map-side, so a
very popular product or a very active user never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.history import HISTORY_CTES, flag_order_lines, orders_in_set


def _pair_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("lines"),
        F.sum("reordered_flag").cast("long").alias("reorders"),
        F.count("repeat_order_flag").alias("repeat_lines"),
    ]


def pair_history(history: DataFrame) -> DataFrame:
    """Per (user_id, product_id) of the history, NULL product included:
    ``lines``, ``reorders`` (lines with reordered = 1) and ``repeat_lines``
    (lines of orders after the first)."""
    return flag_order_lines(history).groupBy("user_id", "product_id").agg(*_pair_counts())


def count_purchases(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """What ``pairs_of`` and ``labels_of`` need, counted in one pass over the lines of prior and train orders.

    Lines of train orders are counted per label as well, and marked ``train``.
    """
    train = F.col("eval_set") == "train"
    known = orders.filter(F.col("eval_set").isin("prior", "train")).select("order_id", "user_id", "order_number", train.alias("train"))
    bought = flag_order_lines(lines.join(known.dropDuplicates(["order_id", "train"]), "order_id"))
    label = F.when(F.col("train"), F.col("reordered")).alias("label")
    return bought.groupBy("user_id", "product_id", "train", label).agg(*_pair_counts())


def pairs_of(purchases: DataFrame) -> DataFrame:
    """The rows of ``pair_history``, from ``count_purchases``."""
    return purchases.filter("not train").drop("train", "label")


def labels_of(purchases: DataFrame) -> DataFrame:
    """The training labels, one row per line, from ``count_purchases``."""
    each_line = F.explode(F.sequence(F.lit(1), F.col("lines")))
    labelled = purchases.filter("train and product_id is not null")
    return labelled.select("user_id", "product_id", F.col("label").alias("reordered"), each_line).drop("col")


def user_order_stats(orders: DataFrame) -> DataFrame:
    """Per user, over distinct prior orders (with or without lines): highest
    order number, total and mean gap in days with a missing gap as 0."""
    gap = F.coalesce(F.col("days_since_prior"), F.lit(0.0))
    return (
        orders_in_set(orders, "prior", "order_id", "user_id", "order_number", "days_since_prior")
        .groupBy("user_id")
        .agg(
            F.max("order_number").alias("user_orders"),
            F.sum(gap).alias("user_periods"),
            F.avg(gap).alias("user_mean_days_since_prior"),
        )
    )


def _user_pair_totals(pairs: DataFrame) -> DataFrame:
    has_product = F.col("product_id").isNotNull()
    return pairs.groupBy("user_id").agg(
        F.coalesce(F.sum(F.when(has_product, F.col("lines"))), F.lit(0)).cast("long").alias("user_products"),
        F.count("product_id").alias("user_distinct_products"),
        F.sum("reorders").alias("reorders"),
        F.sum("repeat_lines").alias("repeat_lines"),
    )


def _reorder_ratio() -> F.Column:
    return F.try_divide(F.col("reorders").cast("double"), F.col("repeat_lines").cast("double"))


def user_basket_stats(pairs: DataFrame) -> DataFrame:
    """Per user with a history line: lines with a product and distinct products."""
    return _user_pair_totals(pairs).select("user_id", "user_products", "user_distinct_products")


def user_reorder_ratio(pairs: DataFrame) -> DataFrame:
    """Per user: reordered lines / lines of repeat orders; NULL when there are none."""
    return _user_pair_totals(pairs).select("user_id", _reorder_ratio().alias("user_reorder_ratio"))


def user_features(orders: DataFrame, pairs: DataFrame) -> DataFrame:
    """The six user features, for users with both prior orders and history lines."""
    basket = _user_pair_totals(pairs).select(
        "user_id", "user_products", "user_distinct_products", _reorder_ratio().alias("user_reorder_ratio")
    )
    return user_order_stats(orders).join(basket, "user_id", "inner").select(
        "user_id",
        "user_orders",
        "user_periods",
        "user_mean_days_since_prior",
        "user_products",
        "user_distinct_products",
        "user_reorder_ratio",
    )


def product_features(pairs: DataFrame) -> DataFrame:
    """Per product bought: lines, reordered lines, buyers (first purchases) and
    buyers with at least two purchases (second purchases)."""
    return (
        pairs.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("lines").cast("long").alias("prod_orders"),
            F.sum("reorders").cast("long").alias("prod_reorders"),
            F.count(F.lit(1)).alias("prod_first_orders"),
            F.count(F.when(F.col("lines") >= 2, F.lit(1))).alias("prod_second_orders"),
        )
    )


def user_product_stats(history_without_train: DataFrame) -> DataFrame:
    """Per (user, product): lines, first and last order number, mean cart position."""
    return (
        history_without_train.filter(F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("up_order_count"),
            F.min("order_number").alias("up_first_order_number"),
            F.max("order_number").alias("up_last_order_number"),
            F.avg("add_to_cart_order").alias("up_avg_cart_position"),
        )
    )


# DuckDB statements of the same results, used by the tests.
FEATURE_CTES = f"""{HISTORY_CTES},
order_stats AS (
  SELECT user_id, max(order_number)::INTEGER AS user_orders,
         sum(coalesce(days_since_prior, 0))::DOUBLE AS user_periods,
         avg(coalesce(days_since_prior, 0))::DOUBLE AS user_mean_days_since_prior
  FROM order_rows WHERE eval_set = 'prior' GROUP BY user_id
),
basket_stats AS (
  SELECT user_id, count(product_id)::BIGINT AS user_products,
         count(DISTINCT product_id)::BIGINT AS user_distinct_products,
         CASE WHEN count(CASE WHEN order_number > 1 THEN 1 END) = 0 THEN NULL
              ELSE sum(CASE WHEN reordered = 1 THEN 1 ELSE 0 END)::DOUBLE
                   / count(CASE WHEN order_number > 1 THEN 1 END) END AS user_reorder_ratio
  FROM history GROUP BY user_id
),
user_feats AS (
  SELECT o.user_id, o.user_orders, o.user_periods, o.user_mean_days_since_prior,
         b.user_products, b.user_distinct_products, b.user_reorder_ratio
  FROM order_stats o JOIN basket_stats b ON o.user_id = b.user_id
),
seq AS (
  SELECT product_id, reordered, row_number() OVER (PARTITION BY user_id, product_id
         ORDER BY order_number, add_to_cart_order NULLS LAST, order_id) AS n
  FROM history WHERE product_id IS NOT NULL
),
product_feats AS (
  SELECT product_id, count(*)::BIGINT AS prod_orders,
         count(CASE WHEN reordered = 1 THEN 1 END)::BIGINT AS prod_reorders,
         count(CASE WHEN n = 1 THEN 1 END)::BIGINT AS prod_first_orders,
         count(CASE WHEN n = 2 THEN 1 END)::BIGINT AS prod_second_orders
  FROM seq GROUP BY product_id
)"""

USER_ORDER_STATS_SQL = f"WITH {FEATURE_CTES} SELECT * FROM order_stats"
USER_BASKET_STATS_SQL = f"WITH {FEATURE_CTES} SELECT user_id, user_products, user_distinct_products FROM basket_stats"
USER_REORDER_RATIO_SQL = f"WITH {FEATURE_CTES} SELECT user_id, user_reorder_ratio FROM basket_stats"
USER_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT * FROM user_feats"
PRODUCT_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT * FROM product_feats"
USER_PRODUCT_STATS_SQL = f"""WITH {HISTORY_CTES}
SELECT user_id, product_id, count(*)::BIGINT AS up_order_count,
       min(order_number)::INTEGER AS up_first_order_number,
       max(order_number)::INTEGER AS up_last_order_number,
       avg(add_to_cart_order)::DOUBLE AS up_avg_cart_position
FROM history h
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders t
                  WHERE t.eval_set = 'train' AND t.user_id = h.user_id AND t.order_id = h.order_id)
GROUP BY user_id, product_id"""
