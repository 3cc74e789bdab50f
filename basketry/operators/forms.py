"""Web cart forms: validation and conversion into cart-event requests.

The rules follow the web form: both texts are trimmed of white space, the
user id must be ASCII digits, the product text may hold only ASCII letters,
digits, commas and white space, and product ids are the comma-separated
pieces, trimmed, without empty ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space: tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space mark, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

MISSING_USER_ID = "missing_user_id"
INVALID_USER_ID = "invalid_user_id"
INVALID_PRODUCT_IDS = "invalid_product_ids"
FORM_SOURCE = "web-app"


def trim_white_space(text: Column) -> Column:
    return F.regexp_replace(text, rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z", "")


def form_reason(user_text: Column, product_text: Column) -> Column:
    user = trim_white_space(user_text)
    products = trim_white_space(product_text)
    return (
        F.when(F.coalesce(user, F.lit("")) == "", F.lit(MISSING_USER_ID))
        .when(~user.rlike(r"^[0-9]+\z"), F.lit(INVALID_USER_ID))
        .when((products != "") & ~products.rlike(rf"^[A-Za-z0-9,{WHITE_SPACE}]+\z"), F.lit(INVALID_PRODUCT_IDS))
    )


def validate_cart_forms(forms: DataFrame) -> DataFrame:
    """Adds ``reason`` (NULL when the form is valid) and ``valid``."""
    return forms.withColumn("reason", form_reason(F.col("user_id_text"), F.col("product_ids_text"))).withColumn(
        "valid", F.col("reason").isNull()
    )


def product_list(product_text: Column) -> Column:
    """Comma-separated pieces, each trimmed, empty ones dropped, order and repeats kept."""
    pieces = F.transform(F.split(trim_white_space(product_text), ","), trim_white_space)
    return F.filter(pieces, lambda piece: piece != "")


def build_cart_events(validated: DataFrame) -> DataFrame:
    """One cart-event request per valid form: user id, products, event, UTC time text, source."""
    return validated.filter(F.col("valid")).select(
        "form_id",
        trim_white_space(F.col("user_id_text")).try_cast("bigint").alias("user_id"),
        product_list(F.col("product_ids_text")).alias("product_ids"),
        F.col("event_type").alias("event"),
        F.date_format(F.col("submitted_at"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("timestamp"),
        F.lit(FORM_SOURCE).alias("source"),
    )


def cart_request_text(events: DataFrame) -> DataFrame:
    """Adds ``request_text``: the event as a JSON object, NULL values written as null."""
    body = F.struct("user_id", "product_ids", "event", "timestamp", "source")
    return events.withColumn("request_text", F.to_json(body, {"ignoreNullFields": "false"}))


# DuckDB statement of the validation, used by the tests.
def _trimmed_sql(column: str) -> str:
    return f"regexp_replace({column}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


VALIDATE_CART_FORMS_SQL = f"""
WITH trimmed AS (
  SELECT form_id, {_trimmed_sql('user_id_text')} AS u, {_trimmed_sql('product_ids_text')} AS p FROM cart_forms
),
checked AS (
  SELECT form_id,
         CASE WHEN coalesce(u, '') = '' THEN '{MISSING_USER_ID}'
              WHEN NOT regexp_full_match(u, '[0-9]+') THEN '{INVALID_USER_ID}'
              WHEN p <> '' AND NOT regexp_full_match(p, '[A-Za-z0-9,{WHITE_SPACE}]+') THEN '{INVALID_PRODUCT_IDS}'
         END AS reason
  FROM trimmed
)
SELECT form_id, reason IS NULL AS valid, reason FROM checked"""
