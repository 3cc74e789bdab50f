"""Exchange formats with outside systems.

* Key-value store dumps whose attributes are type-tagged, such as
  ``{"product_id": {"N": "7"}}``, imported into typed columns.
* Headerless CSV lines of serving rows in feature order, for an external
  model.
* Text scores returned by that model, attached to candidates with a status
  per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.settings import SCALED

TAGGED_ITEM = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))


def _tagged_value(items: Column, attribute: str) -> Column:
    return F.try_element_at(F.map_values(F.try_element_at(items, F.lit(attribute))), F.lit(1))


def _typed(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return text
    number = text.try_cast("decimal(38,10)")
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        whole = number == F.floor(number)
        return F.when(whole, number.try_cast(data_type))
    return text.try_cast(data_type)


def import_typed_items(dump: DataFrame, schema: T.StructType, column: str = "item") -> DataFrame:
    """One row per JSON item; each attribute's single tagged value cast to its declared type.

    Whole decimals become integers and other numbers doubles, as the declared
    type says; an absent attribute gives NULL.
    """
    items = F.from_json(F.col(column), TAGGED_ITEM)
    return dump.select(items.alias("_items")).select(
        *[_typed(_tagged_value(F.col("_items"), f.name), f.dataType).alias(f.name) for f in schema.fields]
    )


def scoring_csv_lines(serving: DataFrame) -> DataFrame:
    """One line per serving row: user id, product id, then the ten scaled values.

    Doubles are written in Java's shortest round-trip form, so parsing a
    value gives back exactly the stored double.
    """
    fields = [F.col("user_id").cast("string"), F.col("product_id").cast("string")]
    fields += [F.col(name).cast("string") for name in SCALED]
    return serving.select("user_id", "product_id", F.concat_ws(",", *fields).alias("line"))


# A finite decimal or exponent-form number: optional sign, digits with an
# optional fraction (or a fraction alone), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def attach_predictions(candidates: DataFrame, scores: DataFrame) -> DataFrame:
    """Text scores attached to the candidate pairs of the users that were scored.

    Exact repeats count once and blank scores are skipped. A user is 'ok'
    when every score is a finite number, every candidate has exactly one
    score, and no score names a non-candidate; otherwise every candidate of
    that user is 'failed' and has no probability.
    """
    text = _trimmed(F.col("score_text"))
    value = text.try_cast("double")
    rows = (
        scores.distinct()
        .filter(text != "")
        .select(
            "user_id",
            "product_id",
            F.when(text.rlike(NUMBER_PATTERN) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value).alias(
                "value"
            ),
        )
    )
    per_pair = rows.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("score_rows"),
        F.count("value").alias("numbers"),
        F.first("value", ignorenulls=True).alias("value"),
    )
    scored_users = scores.select("user_id").distinct()
    wanted = candidates.join(scored_users, "user_id", "left_semi").withColumn("candidate", F.lit(True))
    matched = wanted.join(per_pair, ["user_id", "product_id"], "full")
    problem = (
        F.col("candidate").isNull()
        | (F.coalesce(F.col("score_rows"), F.lit(0)) != 1)
        | (F.col("numbers") != F.col("score_rows"))
    )
    status = matched.groupBy("user_id").agg(F.max(problem.cast("int")).alias("failed"))
    return (
        matched.filter(F.col("candidate"))
        .join(status, "user_id", "inner")
        .select(
            "user_id",
            "product_id",
            F.when(F.col("failed") == 0, F.col("value")).alias("probability"),
            F.when(F.col("failed") == 0, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        )
    )


# DuckDB statement of the score import, used by the tests.
def _attach_predictions_sql() -> str:
    from basketry.operators.history import HISTORY_CTES

    return f"""WITH {HISTORY_CTES},
pairs AS (SELECT DISTINCT user_id, product_id FROM history WHERE product_id IS NOT NULL),
cands AS (SELECT * FROM pairs WHERE user_id IN (SELECT user_id FROM endpoint_scores)),
trimmed AS (
  SELECT user_id, product_id, regexp_replace(score_text, '^\\s+|\\s+$', '', 'g') AS t
  FROM (SELECT DISTINCT user_id, product_id, score_text FROM endpoint_scores)
),
vals AS (
  SELECT user_id, product_id,
         CASE WHEN regexp_full_match(t, '{NUMBER_PATTERN[1:-2]}') AND isfinite(TRY_CAST(t AS DOUBLE))
              THEN TRY_CAST(t AS DOUBLE) END AS v
  FROM trimmed WHERE t <> ''
),
per_pair AS (SELECT user_id, product_id, count(*) AS n, count(v) AS nv, max(v) AS v FROM vals GROUP BY user_id, product_id),
matched AS (
  SELECT coalesce(c.user_id, p.user_id) AS user_id, coalesce(c.product_id, p.product_id) AS product_id,
         c.user_id IS NOT NULL AS cand, p.n, p.nv, p.v
  FROM cands c FULL JOIN per_pair p ON c.user_id = p.user_id AND c.product_id = p.product_id
),
status AS (
  SELECT user_id, max(CASE WHEN NOT cand OR coalesce(n, 0) <> 1 OR nv <> n THEN 1 ELSE 0 END) AS failed
  FROM matched GROUP BY user_id
)
SELECT m.user_id, m.product_id, CASE WHEN s.failed = 0 THEN m.v END AS probability,
       CASE WHEN s.failed = 0 THEN 'ok' ELSE 'failed' END AS status
FROM matched m JOIN status s ON m.user_id = s.user_id WHERE m.cand"""


ATTACH_PREDICTIONS_SQL = _attach_predictions_sql()
