"""Raw rows that feature building silently drops or changes, by problem."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.catalog import product_metadata
from basketry.operators.history import normalize_reordered, union_order_lines
from basketry.sources.raw import RawTables

PROBLEMS = (
    "unknown_eval_set",
    "missing_gap",
    "no_lines",
    "repeated_order",
    "unknown_order",
    "missing_product",
    "unknown_product",
    "unreadable_reordered",
    "repeated_line",
    "no_metadata",
)


def _problem(name: str, found: Column, copies: Column | int = 1) -> Column:
    return F.when(found, F.struct(F.lit(name).alias("problem"), (F.lit(copies) if isinstance(copies, int) else copies).cast("long").alias("copies")))


def _set_aside(rows: DataFrame, source: str, columns: list[str], *problems: Column) -> DataFrame:
    """One row per problem of each row: problem, copies, the source table and the row as JSON."""
    found = rows.select(F.explode(F.array_compact(F.array(*problems))).alias("found"), F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"))
    return found.select("found.problem", "found.copies", F.lit(source).alias("source"), "row")


def quarantine(raw: RawTables) -> DataFrame:
    """Every affected row with its problem; ``copies`` tells how many equal rows have it."""
    lines = union_order_lines(raw.prior_lines, raw.train_lines)
    others = [name for name in raw.orders.columns if name != "order_id"]
    orders = raw.orders.groupBy("order_id").agg(F.count("*").alias("_rows"), F.any_value(F.struct(*others)).alias("_row")).select("order_id", "_rows", "_row.*")
    with_lines = lines.select("order_id").distinct().withColumn("_listed", F.lit(True))
    kind = F.col("eval_set")
    of_orders = _set_aside(
        orders.join(with_lines, "order_id", "left"),
        "orders",
        raw.orders.columns,
        _problem("unknown_eval_set", ~F.coalesce(kind.isin("prior", "train", "test"), F.lit(False))),
        _problem("missing_gap", (F.col("order_number") > 1) & F.col("days_since_prior").isNull()),
        _problem("no_lines", kind.isin("prior", "train") & F.col("_listed").isNull()),
        _problem("repeated_order", F.col("_rows") > 1, F.col("_rows") - 1),
    )
    known_orders = raw.orders.select("order_id").distinct().withColumn("_order", F.lit(True))
    known_products = raw.products.select("product_id").distinct().withColumn("_product", F.lit(True))
    flagged = normalize_reordered(lines.withColumn("_text", F.col("reordered")))
    columns = [F.col("_text").alias("reordered") if name == "reordered" else name for name in lines.columns]
    of_lines = _set_aside(
        flagged.join(known_orders, "order_id", "left").join(known_products, "product_id", "left"),
        "order_lines",
        columns,
        _problem("unknown_order", F.col("_order").isNull()),
        _problem("missing_product", F.col("product_id").isNull()),
        _problem("unknown_product", F.col("product_id").isNotNull() & F.col("_product").isNull()),
        _problem("unreadable_reordered", F.col("reordered").isNull()),
    )
    repeated = normalize_reordered(lines).groupBy(*lines.columns).agg(F.count("*").alias("_rows"))
    of_repeats = _set_aside(repeated, "order_lines", lines.columns, _problem("repeated_line", F.col("_rows") > 1, F.col("_rows") - 1))
    described = product_metadata(raw.products, raw.aisles, raw.departments).select("product_id").distinct()
    of_products = _set_aside(raw.products.join(described, "product_id", "left_anti"), "products", raw.products.columns, _problem("no_metadata", F.lit(True)))
    return of_orders.union(of_lines).union(of_repeats).union(of_products)


def audit_report(quarantined: DataFrame) -> DataFrame:
    """Rows per problem, problems without any included."""
    names = quarantined.sparkSession.createDataFrame([(name,) for name in PROBLEMS], "problem string")
    found = quarantined.groupBy("problem").agg(F.sum("copies").alias("rows"))
    return names.join(found, "problem", "left").select("problem", F.coalesce("rows", F.lit(0)).alias("rows"))


# DuckDB statement of the same counts, used by the tests.
AUDIT_ORDER_HISTORY_SQL = """
WITH one_each AS (SELECT DISTINCT ON (order_id) * FROM shop_orders),
lines AS (SELECT * FROM order_products__prior UNION ALL BY NAME SELECT * FROM order_products__train),
flagged AS (
    SELECT order_id, product_id, add_to_cart_order, CASE lower(reordered) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS flag FROM lines
)
SELECT 'unknown_eval_set' AS problem, count(*) AS rows FROM one_each WHERE eval_set NOT IN ('prior', 'train', 'test')
UNION ALL SELECT 'missing_gap', count(*) FROM one_each WHERE order_number > 1 AND days_since_prior IS NULL
UNION ALL SELECT 'no_lines', count(*) FROM one_each WHERE eval_set IN ('prior', 'train') AND order_id NOT IN (SELECT order_id FROM lines)
UNION ALL SELECT 'repeated_order', count(*) - count(DISTINCT order_id) FROM shop_orders
UNION ALL SELECT 'unknown_order', count(*) FROM lines WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL SELECT 'missing_product', count(*) FROM lines WHERE product_id IS NULL
UNION ALL SELECT 'unknown_product', count(*) FROM lines WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'unreadable_reordered', count(*) FROM flagged WHERE flag IS NULL
UNION ALL SELECT 'repeated_line', (SELECT count(*) FROM flagged) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flagged))
UNION ALL SELECT 'no_metadata', count(*) FROM products
    WHERE product_id NOT IN (SELECT product_id FROM products JOIN aisles USING (aisle_id) JOIN departments USING (department_id))
"""
