"""Raw input tables: declared schemas, loading and the load audit.

The order history arrives as six tables. Each is read with a declared schema;
a missing table, a missing column or a column of another type fails the job
before any work starts, instead of silently reading NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("days_since_prior", T.DoubleType()),
    ]
)
LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.StringType()),
    ]
)
PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle_id", T.IntegerType()),
        T.StructField("department_id", T.IntegerType()),
    ]
)
AISLES_SCHEMA = T.StructType(
    [T.StructField("aisle_id", T.IntegerType()), T.StructField("aisle", T.StringType())]
)
DEPARTMENTS_SCHEMA = T.StructType(
    [T.StructField("department_id", T.IntegerType()), T.StructField("department", T.StringType())]
)
REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("raw", T.StringType()),
    ]
)
CART_FORMS_SCHEMA = T.StructType(
    [
        T.StructField("form_id", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("user_id_text", T.StringType()),
        T.StructField("product_ids_text", T.StringType()),
        T.StructField("event_type", T.StringType()),
    ]
)
ENDPOINT_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("score_text", T.StringType()),
    ]
)

# Stored table name -> declared schema. The order table is stored as
# ``shop_orders`` and called ``orders`` everywhere else.
SCHEMAS = {
    "shop_orders": ORDERS_SCHEMA,
    "order_products__prior": LINES_SCHEMA,
    "order_products__train": LINES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "aisles": AISLES_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
    "api_requests": REQUESTS_SCHEMA,
    "cart_forms": CART_FORMS_SCHEMA,
    "endpoint_scores": ENDPOINT_SCORES_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "csv": ".csv"}[fmt]
    return f"{data_dir.rstrip('/')}/{name}{suffix}"


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of a stored table, or SchemaMismatch naming every problem."""
    schema = SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"{name}.{field.name} is missing")
        elif stored[field.name] != field.dataType:
            # Timestamps may be stored with or without a zone; both read as instants.
            if not (isinstance(field.dataType, T.TimestampType) and isinstance(stored[field.name], T.TimestampNTZType)):
                problems.append(
                    f"{name}.{field.name} is {stored[field.name].simpleString()}, "
                    f"declared {field.dataType.simpleString()}"
                )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema.

    ``fmt`` is "parquet" or "csv" for files ``<data_dir>/<name>.<fmt>``, or
    "table" for a catalog table ``<data_dir>.<name>`` (``data_dir`` naming the
    database). Parquet files and catalog tables carry their own schema, which
    is checked against the declared one (metadata only). CSV files are read
    with a header and the declared schema in FAILFAST mode. Only the declared
    columns are returned, so later projections prune the scan.
    """
    if fmt == "csv":
        schema = SCHEMAS[name]
        path = table_path(data_dir, name, fmt)
        return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    if fmt == "table":
        return check_schema(spark.table(f"{data_dir}.{name}"), name)
    return check_schema(spark.read.parquet(table_path(data_dir, name, fmt)), name)


@dataclass(frozen=True)
class RawTables:
    """The six tables of the order history."""

    orders: DataFrame
    prior_lines: DataFrame
    train_lines: DataFrame
    products: DataFrame
    aisles: DataFrame
    departments: DataFrame


def load_raw_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> RawTables:
    """Load the six order-history tables by name (files or catalog tables); any
    missing table fails."""
    return RawTables(
        orders=read_table(spark, data_dir, "shop_orders", fmt),
        prior_lines=read_table(spark, data_dir, "order_products__prior", fmt),
        train_lines=read_table(spark, data_dir, "order_products__train", fmt),
        products=read_table(spark, data_dir, "products", fmt),
        aisles=read_table(spark, data_dir, "aisles", fmt),
        departments=read_table(spark, data_dir, "departments", fmt),
    )


def table_row_counts(raw: RawTables, history: DataFrame) -> DataFrame:
    """Load audit: one row per counted table with its row count.

    All six counts come from one Spark job: each table is reduced to a
    single partial count and the six one-row results are stacked.
    """

    def count_of(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")

    return (
        count_of(raw.products, "products")
        .unionByName(count_of(raw.orders, "orders"))
        .unionByName(count_of(raw.aisles, "aisles"))
        .unionByName(count_of(raw.departments, "departments"))
        .unionByName(count_of(raw.prior_lines.unionByName(raw.train_lines), "order_products"))
        .unionByName(count_of(history, "order_products_prior"))
    )


# DuckDB statement of the load audit, used by the tests.
def _table_row_counts_sql() -> str:
    from basketry.operators.history import HISTORY_CTES

    return f"""WITH {HISTORY_CTES}
SELECT 'products' AS table_name, count(*)::BIGINT AS rows FROM products
UNION ALL SELECT 'orders', count(*)::BIGINT FROM shop_orders
UNION ALL SELECT 'aisles', count(*)::BIGINT FROM aisles
UNION ALL SELECT 'departments', count(*)::BIGINT FROM departments
UNION ALL SELECT 'order_products', ((SELECT count(*) FROM order_products__prior) + (SELECT count(*) FROM order_products__train))::BIGINT
UNION ALL SELECT 'order_products_prior', count(*)::BIGINT FROM history"""


TABLE_ROW_COUNTS_SQL = _table_row_counts_sql()
