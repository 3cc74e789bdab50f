"""Order history: cleaning the raw tables and building the purchase-history fact table.

Every function maps DataFrames to a DataFrame. The order table may hold exact
copies of a row; copies share an ``order_id``, so deduplicating by that key is
the same as removing repeated rows and needs only a shuffle on one column.
Filters on ``eval_set`` always run before that deduplication so that they
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = (
    "user_id",
    "order_id",
    "order_number",
    "days_since_prior_order",
    "product_id",
    "add_to_cart_order",
    "reordered",
)


def union_order_lines(prior_lines: DataFrame, train_lines: DataFrame) -> DataFrame:
    """UNION ALL of both line tables by column name; nothing is changed or removed."""
    return prior_lines.unionByName(train_lines)


def normalize_reordered(lines: DataFrame, accept_numeric: bool = False) -> DataFrame:
    """Text reorder flag to 1 ('true' in any case), 0 ('false' in any case) or NULL.

    Only the exact words count: '1', '0', padded text and NULL give NULL.
    Histories that store the flag as 1/0 would then lose every label, so
    ``accept_numeric`` also reads '1' as 1 and '0' as 0.
    """
    text = F.lower(F.col("reordered").cast("string"))
    ones = ("true", "1") if accept_numeric else ("true",)
    zeros = ("false", "0") if accept_numeric else ("false",)
    flag = F.when(text.isin(*ones), F.lit(1)).when(text.isin(*zeros), F.lit(0)).cast("int")
    return lines.withColumn("reordered", flag)


def order_lines(prior_lines: DataFrame, train_lines: DataFrame) -> DataFrame:
    """Both line tables, reorder flag normalised, rows identical after that once.

    The lines are hash-partitioned by ``order_id`` before the deduplication;
    that partitioning satisfies the deduplication and the later join with the
    orders, so the largest table is shuffled exactly once.
    """
    lines = normalize_reordered(union_order_lines(prior_lines, train_lines))
    return lines.repartition("order_id").distinct()


def orders_in_set(orders: DataFrame, eval_set: str, *columns: str) -> DataFrame:
    """Distinct orders whose ``eval_set`` is exactly the given value.

    Matching is exact: 'Prior', 'prior ' and 'TRAIN' match nothing.
    """
    picked = orders.filter(F.col("eval_set") == F.lit(eval_set))
    if columns:
        picked = picked.select(*columns)
    return picked.dropDuplicates(["order_id"])


def clean_order_gaps(orders: DataFrame) -> DataFrame:
    """One row per order; the gap column renamed, a missing gap counted as 0 days."""
    return (
        orders.dropDuplicates(["order_id"])
        .withColumn("days_since_prior_order", F.coalesce(F.col("days_since_prior"), F.lit(0.0)))
        .drop("days_since_prior")
    )


def split_eval_sets(orders: DataFrame) -> DataFrame:
    """Each order labelled prior, train or test by exact match; other values drop out."""
    return (
        orders.filter(F.col("eval_set").isin("prior", "train", "test"))
        .select("order_id", "user_id", F.col("eval_set").alias("split"))
        .dropDuplicates(["order_id"])
    )


def prior_orders(orders: DataFrame) -> DataFrame:
    """Prior orders with the columns the history needs, gap NULL as 0."""
    return orders_in_set(orders, "prior", "order_id", "user_id", "order_number", "days_since_prior").select(
        "order_id",
        "user_id",
        "order_number",
        F.coalesce(F.col("days_since_prior"), F.lit(0.0)).alias("days_since_prior_order"),
    )


def prior_order_lines(orders: DataFrame, prior_lines: DataFrame, train_lines: DataFrame) -> DataFrame:
    """The purchase-history fact table: every line of every prior order.

    Lines come from both line tables, so a prior order's lines count even when
    they were filed with the train lines; lines of other orders, and lines
    whose order is missing, drop out in the inner join.
    """
    return history_from_lines(order_lines(prior_lines, train_lines), orders)


def history_from_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The history fact table from already normalised, deduplicated lines."""
    return lines.join(prior_orders(orders), "order_id", "inner").select(*HISTORY_COLUMNS)


def flag_order_lines(history: DataFrame) -> DataFrame:
    """Adds ``reordered_flag`` (1 if reordered = 1, else 0) and
    ``repeat_order_flag`` (1 if order_number > 1, else NULL)."""
    return history.withColumns(
        {
            "reordered_flag": F.when(F.col("reordered") == 1, F.lit(1)).otherwise(F.lit(0)),
            "repeat_order_flag": F.when(F.col("order_number") > 1, F.lit(1)).cast("int"),
        }
    )


def purchase_sequence(history: DataFrame) -> DataFrame:
    """Numbers each purchase of a product by a user in history order, from 1.

    Ties on ``order_number`` are broken by cart position (NULL last), then
    ``order_id``. One window per user and product: its rows are the orders of
    one customer that hold the product, of which there are at most 100.
    """
    in_order = Window.partitionBy("user_id", "product_id").orderBy(
        F.col("order_number").asc(),
        F.col("add_to_cart_order").asc_nulls_last(),
        F.col("order_id").asc(),
        F.col("reordered").asc_nulls_last(),
    )
    return history.filter(F.col("product_id").isNotNull()).select(
        *HISTORY_COLUMNS, F.row_number().over(in_order).alias("product_seq_time")
    )


def candidate_pairs(history: DataFrame) -> DataFrame:
    """Every (user_id, product_id) ever bought in prior orders, once."""
    return history.filter(F.col("product_id").isNotNull()).select("user_id", "product_id").distinct()


def exclude_train_orders(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Leakage guard: drops history lines whose (user_id, order_id) is a train order."""
    train = orders.filter(F.col("eval_set") == F.lit("train")).select("user_id", "order_id")
    return history.join(train, ["user_id", "order_id"], "left_anti")


# DuckDB statements of the same results, over the stored tables, used by the tests.
HISTORY_CTES = """
order_rows AS (SELECT DISTINCT * FROM shop_orders),
line_rows AS (
  SELECT DISTINCT order_id, product_id, add_to_cart_order,
         CAST(CASE lower(CAST(reordered AS VARCHAR)) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS INTEGER) AS reordered
  FROM (SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products__prior
        UNION ALL
        SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products__train)
),
history AS (
  SELECT o.user_id, l.order_id, o.order_number,
         coalesce(o.days_since_prior, 0)::DOUBLE AS days_since_prior_order,
         l.product_id, l.add_to_cart_order, l.reordered
  FROM line_rows l JOIN order_rows o ON l.order_id = o.order_id
  WHERE o.eval_set = 'prior'
)"""

UNION_ORDER_LINES_SQL = """
SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products__prior
UNION ALL
SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products__train"""

NORMALIZE_REORDERED_SQL = f"""
SELECT order_id, product_id, add_to_cart_order,
       CAST(CASE lower(reordered) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS INTEGER) AS reordered
FROM ({UNION_ORDER_LINES_SQL})"""

CLEAN_ORDER_GAPS_SQL = """
SELECT DISTINCT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
       coalesce(days_since_prior, 0)::DOUBLE AS days_since_prior_order
FROM shop_orders"""

SPLIT_EVAL_SETS_SQL = """
SELECT DISTINCT order_id, user_id, eval_set AS split
FROM shop_orders WHERE eval_set IN ('prior', 'train', 'test')"""

PRIOR_ORDER_LINES_SQL = f"WITH {HISTORY_CTES} SELECT * FROM history"

FLAG_ORDER_LINES_SQL = f"""WITH {HISTORY_CTES}
SELECT *, CASE WHEN reordered = 1 THEN 1 ELSE 0 END AS reordered_flag,
       CASE WHEN order_number > 1 THEN 1 END AS repeat_order_flag
FROM history"""

PURCHASE_SEQUENCE_SQL = f"""WITH {HISTORY_CTES}
SELECT *, CAST(row_number() OVER (PARTITION BY user_id, product_id
          ORDER BY order_number, add_to_cart_order NULLS LAST, order_id, reordered NULLS LAST) AS INTEGER)
          AS product_seq_time
FROM history WHERE product_id IS NOT NULL"""

CANDIDATE_PAIRS_SQL = f"""WITH {HISTORY_CTES}
SELECT DISTINCT user_id, product_id FROM history WHERE product_id IS NOT NULL"""

EXCLUDE_TRAIN_ORDERS_SQL = f"""WITH {HISTORY_CTES}
SELECT h.* FROM history h
WHERE NOT EXISTS (SELECT 1 FROM shop_orders t
                  WHERE t.eval_set = 'train' AND t.user_id = h.user_id AND t.order_id = h.order_id)"""
