"""The product dimension: flattening it and naming recommendations.

``aisles`` and ``departments`` are small dimension tables, so the planner
broadcasts them by their measured file size; nothing here forces a broadcast
of a table whose size is not known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.settings import UNKNOWN_NAME, UNKNOWN_PRODUCT

METADATA_COLUMNS = ("product_id", "product_name", "aisle_id", "department_id", "aisle", "department")


def product_metadata(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Each product with its aisle and department names.

    A product whose aisle or department is unknown drops out. Names are kept
    exactly as stored.
    """
    return (
        products.join(aisles, "aisle_id", "inner")
        .join(departments, "department_id", "inner")
        .select(*METADATA_COLUMNS)
    )


def enrich_recommendations(ranked: DataFrame, metadata: DataFrame) -> DataFrame:
    """Adds product name, department and aisle to ranked rows.

    A product without metadata, or a NULL name, gets 'Unknown Product',
    'Unknown' and 'Unknown'; the product id becomes decimal text.
    """
    names = metadata.select("product_id", "product_name", "department", "aisle")
    return (
        ranked.join(names, "product_id", "left")
        .withColumns(
            {
                "product_id": F.col("product_id").cast("string"),
                "product_name": F.coalesce(F.col("product_name"), F.lit(UNKNOWN_PRODUCT)),
                "department": F.coalesce(F.col("department"), F.lit(UNKNOWN_NAME)),
                "aisle": F.coalesce(F.col("aisle"), F.lit(UNKNOWN_NAME)),
            }
        )
    )


# DuckDB statement of the same result, used by the tests.
PRODUCT_METADATA_SQL = """
SELECT p.product_id, p.product_name, p.aisle_id, p.department_id, a.aisle, d.department
FROM products p JOIN aisles a ON p.aisle_id = a.aisle_id
JOIN departments d ON p.department_id = d.department_id"""
