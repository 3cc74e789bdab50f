"""Scoring with a fixed linear scorer, top-k ranking and recommendation lists.

Top-k uses ``row_number`` filtered against a literal, which Spark plans as a
partial window-group limit before the shuffle and a final one after it: at
most k rows per key leave each map task, however many candidates one user
has. Lists are nested with ``collect_list`` only after that cut, so a list
never holds more than k entries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.settings import SCALED, TOP_K

# Weights and intercept of the fixed linear scorer over the ten scaled
# features in model order. The values are arbitrary; the scorer exists so
# that ranking, naming and nesting can be checked without a trained model.
FIXED_WEIGHTS = (0.3, 0.1, -0.2, 0.15, -0.1, 0.5, 0.25, 0.4, -0.15, 0.2)
FIXED_INTERCEPT = -1.0

RECOMMENDATION_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("probability", T.DoubleType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("department", T.StringType()),
            T.StructField("aisle", T.StringType()),
        ]
    )
)


def fixed_probability() -> Column:
    """sigmoid(intercept + sum of weight * scaled feature), rounded to six places."""
    margin = reduce(
        lambda acc, pair: acc + F.lit(pair[0]) * F.col(pair[1]),
        zip(FIXED_WEIGHTS, SCALED),
        F.lit(FIXED_INTERCEPT),
    )
    return F.round(F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)), 6)


def fixed_scorer(rows: DataFrame) -> DataFrame:
    """Adds ``probability`` from the fixed scorer; keeps every other column."""
    return rows.withColumn("probability", fixed_probability())


def top_k_products(scored: DataFrame, by: tuple[str, ...] = ("user_id",), k: int = TOP_K) -> DataFrame:
    """Per key, the k rows with the highest probability, ranked 1.. .

    Equal probabilities are ordered by numeric product id, so the ranking is
    reproducible. There is no threshold: a key with n candidates keeps
    min(n, k) rows.
    """
    order = Window.partitionBy(*by).orderBy(F.col("probability").desc(), F.col("product_id").asc())
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= F.lit(k))


def recommendation_lists(enriched: DataFrame, by: str = "user_id") -> DataFrame:
    """Nests ranked, named rows into one rank-ordered list per key."""
    entry = F.struct(
        F.col("rank"),
        F.col("product_id"),
        F.col("probability"),
        F.col("product_name"),
        F.col("department"),
        F.col("aisle"),
    )
    ordered = F.array_sort(F.collect_list(entry))
    return enriched.groupBy(by).agg(
        F.transform(ordered, lambda e: F.struct(*[e[name].alias(name) for name in RECOMMENDATION_TYPE.elementType.names]))
        .cast(RECOMMENDATION_TYPE)
        .alias("recommendations")
    )


def collect_recommendations(requests: DataFrame, lists: DataFrame, by: str = "user_id") -> DataFrame:
    """One row per request with its user's list; an empty list (never NULL) when there is none."""
    empty = F.array().cast(RECOMMENDATION_TYPE)
    return requests.join(lists, by, "left").withColumn(
        "recommendations", F.coalesce(F.col("recommendations"), empty)
    )


def three_decimals(probability: Column) -> Column:
    """Text with exactly three decimals, rounded from the exact binary value.

    Exact halfway values round up, as a web page's ``toFixed`` does; among
    doubles in [0, 1] only 0.0625, 0.3125, 0.5625 and 0.8125 are such values
    with an even kept digit, where half-even rounding would differ.
    """
    halfway = probability.isin(0.0625, 0.3125, 0.5625, 0.8125)
    return F.when(halfway, F.format_number(probability + F.lit(1e-9), 3)).otherwise(F.format_number(probability, 3))


def recommendation_report(collected: DataFrame) -> DataFrame:
    """One row per list element, re-sorted by probability (list order on ties) and numbered from 1."""
    indexed = F.transform(
        F.col("recommendations"),
        lambda e, i: F.struct((-e["probability"]).alias("key"), i.alias("position"), e.alias("entry")),
    )
    return (
        collected.select("request_id", F.posexplode(F.array_sort(indexed)).alias("index", "item"))
        .select(
            "request_id",
            (F.col("index") + 1).cast("int").alias("rank"),
            F.col("item.entry.product_name").alias("product_name"),
            F.col("item.entry.department").alias("department"),
            F.col("item.entry.aisle").alias("aisle"),
            three_decimals(F.col("item.entry.probability")).alias("probability_text"),
        )
    )


# DuckDB statements of the same results, used by the tests.
def _ranking_sql() -> dict[str, str]:
    from basketry.operators.catalog import PRODUCT_METADATA_SQL
    from basketry.operators.datasets import DATASET_CTES, SCALED_COLUMNS_SQL

    margin = " + ".join(f"{w} * {name}" for w, name in zip(FIXED_WEIGHTS, SCALED))
    probability = f"round(1 / (1 + exp(-({FIXED_INTERCEPT} + {margin}))), 6)"
    ctes = f"""{DATASET_CTES},
scored AS (SELECT user_id, product_id, {probability} AS probability FROM serving WHERE user_id < 5000),
ranked AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY probability DESC, product_id) AS INTEGER) AS rank,
         product_id, probability
  FROM scored
),
top AS (SELECT * FROM ranked WHERE rank <= {TOP_K}),
meta AS ({PRODUCT_METADATA_SQL}),
named AS (
  SELECT t.user_id, t.rank, CAST(t.product_id AS VARCHAR) AS product_id, t.probability,
         coalesce(m.product_name, 'Unknown Product') AS product_name,
         coalesce(m.department, 'Unknown') AS department, coalesce(m.aisle, 'Unknown') AS aisle
  FROM top t LEFT JOIN meta m ON t.product_id = m.product_id
),
train_scored AS (
  SELECT reordered AS y, {probability} AS p
  FROM (SELECT reordered, {SCALED_COLUMNS_SQL} FROM train_set, stats)
),
score_groups AS (
  SELECT p, count(*) FILTER (WHERE y = 1) AS np, count(*) FILTER (WHERE y = 0) AS nn FROM train_scored GROUP BY p
),
bought AS (SELECT DISTINCT user_id, product_id FROM labels),
full_lists AS (
  SELECT user_id, product_id, row_number() OVER (PARTITION BY user_id ORDER BY {probability} DESC, product_id) AS rank
  FROM serving
),
lengths AS (SELECT CAST(unnest(range(1, {TOP_K} + 1)) AS INTEGER) AS k),
user_hits AS (
  SELECT k, b.user_id, count(*) AS bought, count(*) FILTER (WHERE rank <= k) AS hits
  FROM lengths CROSS JOIN bought b LEFT JOIN full_lists f ON b.user_id = f.user_id AND b.product_id = f.product_id
  GROUP BY k, b.user_id
),
below AS (
  SELECT p, np, nn, coalesce(sum(nn) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM score_groups
)"""
    clipped = "least(greatest(p, 1e-15), 1 - 1e-15)"
    return {
        "top_k_products": f"WITH {ctes} SELECT user_id, rank, product_id, probability FROM top",
        "enrich_recommendations": f"WITH {ctes} SELECT * FROM named",
        "eval_logloss": f"""WITH {ctes}
SELECT count(*)::BIGINT AS n, avg(-(y * ln({clipped}) + (1 - y) * ln(1 - {clipped})))::DOUBLE AS logloss
FROM train_scored""",
        "backtest_recommendations": f"""WITH {ctes}
SELECT k, count(*) AS users, sum(hits)::BIGINT AS hits, avg(hits / k) AS precision, avg(hits / bought) AS recall,
       avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM user_hits GROUP BY k""",
        "eval_auc": f"""WITH {ctes},
totals AS (SELECT sum(np) AS n_pos, sum(nn) AS n_neg, sum(np * neg_below + 0.5 * np * nn) AS wins FROM below)
SELECT n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg,
       CASE WHEN n_pos = 0 OR n_neg = 0 THEN NULL ELSE (wins / (n_pos * n_neg))::DOUBLE END AS auc
FROM totals""",
    }


RANKING_SQL = _ranking_sql()
TOP_K_PRODUCTS_SQL = RANKING_SQL["top_k_products"]
ENRICH_RECOMMENDATIONS_SQL = RANKING_SQL["enrich_recommendations"]
EVAL_LOGLOSS_SQL = RANKING_SQL["eval_logloss"]
BACKTEST_RECOMMENDATIONS_SQL = RANKING_SQL["backtest_recommendations"]
EVAL_AUC_SQL = RANKING_SQL["eval_auc"]
