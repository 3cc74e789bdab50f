"""Products that are bought together, to suggest companions for a cart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.history import HISTORY_CTES
from basketry.settings import TOP_K


def bought_together(history: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per product, the k products with the most similar set of orders, ranked from 1.

    ``together`` counts the orders that hold both products, ``similarity`` is
    their share of the orders that hold either; ties go to the smaller partner
    id. Baskets meet in a join by order, so no basket is nested in memory, and
    each pair is counted once, then listed for both of its products.
    """
    baskets = history.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    first = baskets.withColumnRenamed("product_id", "a")
    second = baskets.withColumnRenamed("product_id", "b")
    pairs = (
        first.join(second, "order_id")
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("together"))
        .join(orders.select(F.col("product_id").alias("a"), F.col("orders").alias("orders_a")), "a")
        .join(orders.select(F.col("product_id").alias("b"), F.col("orders").alias("orders_b")), "b")
    )
    sides = F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("partner_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("partner_id")),
    )
    similarity = F.col("together") / (F.col("orders_a") + F.col("orders_b") - F.col("together"))
    order = Window.partitionBy("product_id").orderBy(F.col("similarity").desc(), F.col("partner_id").asc())
    return (
        pairs.select("together", similarity.alias("similarity"), F.inline(sides))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= F.lit(k))
        .select("product_id", "rank", "partner_id", "together", "similarity")
    )


# DuckDB statement of the same result, used by the tests.
BOUGHT_TOGETHER_SQL = f"""WITH {HISTORY_CTES},
baskets AS (SELECT DISTINCT order_id, product_id FROM history WHERE product_id IS NOT NULL),
sizes AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT x.product_id, y.product_id AS partner_id, count(*) AS together
  FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id <> y.product_id
  GROUP BY x.product_id, y.product_id
),
rated AS (
  SELECT p.*, p.together::DOUBLE / (s.n + t.n - p.together) AS similarity
  FROM pairs p JOIN sizes s ON p.product_id = s.product_id JOIN sizes t ON p.partner_id = t.product_id
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, partner_id) AS INTEGER) AS rank,
       partner_id, together, similarity
FROM rated QUALIFY rank <= {TOP_K}"""
