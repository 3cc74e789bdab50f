"""Recommendation jobs: the ten best past products per user or per request.

A user's history list depends only on the user, so it is computed once per
user (``user_top10``) and requests are answered by joining to it; a user who
sends many requests never multiplies the scoring work. With a cart, the top
ten of (history plus cart) is the top ten of (the history's top ten plus the
cart), because the ranking is a total order on (probability, product id):
only the history's own top ten can survive, so only those join the cart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import catalog, ranking
from basketry.operators.requests import usable_requests
from basketry.operators.scaling import scale_from_saved_params
from basketry.settings import FEATURES, TOP_K
from basketry.sources import store

LIST_COLUMNS = ("rank", "product_id", "probability", "product_name", "department", "aisle")


def ranked_and_named(scored: DataFrame, metadata: DataFrame, by: tuple[str, ...], k: int = TOP_K) -> DataFrame:
    top = ranking.top_k_products(scored.select(*by, "product_id", "probability"), by, k)
    return catalog.enrich_recommendations(top, metadata)


def user_top10(serving: DataFrame, scorer, metadata: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per served user, the k best past products by the scorer, ranked and named."""
    return ranked_and_named(scorer(serving), metadata, ("user_id",), k).select("user_id", *LIST_COLUMNS)


def recommend_top10(classified: DataFrame, user_lists: DataFrame) -> DataFrame:
    """Each usable request's user list, as flat rows keyed by request and rank."""
    requests = usable_requests(classified).select("request_id", "user_id")
    return requests.join(user_lists, "user_id", "inner").select("request_id", "user_id", *LIST_COLUMNS)


def recommend_with_cart(
    classified: DataFrame,
    cart: DataFrame,
    pairs: DataFrame,
    user_features: DataFrame,
    product_features: DataFrame,
    scaler_params: DataFrame,
    scorer,
    metadata: DataFrame,
    k: int = TOP_K,
) -> DataFrame:
    """Ranks the user's past products together with the cart's products, per request.

    Raw features (NULL as 0) are scaled once with the stored scaler
    parameters and scored; each product counts once per request. Cart
    entries without a numeric product id are skipped.
    """
    requests = usable_requests(classified).select("request_id", "user_id")
    users = requests.select("user_id").distinct()

    def scored(rows: DataFrame, keep: tuple[str, ...]) -> DataFrame:
        with_features = rows.join(user_features, "user_id", "left").join(product_features, "product_id", "left")
        scaled = scale_from_saved_params(with_features.select(*keep, *FEATURES), scaler_params, keep)
        return scorer(scaled).select(*keep, "probability")

    history = scored(pairs.join(users, "user_id", "left_semi"), ("user_id", "product_id"))
    history_top = ranking.top_k_products(history, ("user_id",), k).drop("rank")
    from_history = requests.join(history_top, "user_id", "inner")
    cart_rows = cart.filter(F.col("product_id").isNotNull()).select("request_id", "user_id", "product_id").distinct()
    from_cart = scored(cart_rows, ("request_id", "user_id", "product_id"))
    candidates = from_history.unionByName(from_cart).dropDuplicates(["request_id", "product_id"])
    return ranked_and_named(candidates.select("request_id", "user_id", "product_id", "probability"), metadata, ("request_id", "user_id"), k).select(
        "request_id", "user_id", *LIST_COLUMNS
    )


def lists_for_users(spark: SparkSession, lists_table: str, user_ids: list[int]) -> DataFrame:
    """The published lists of a few users, read by key.

    The list table is written sorted by user, so the filter reaches the
    Parquet scan and skips the row groups whose user range excludes the keys.
    """
    lists = store.read_current(spark, lists_table)
    if lists is None:
        raise FileNotFoundError(f"no recommendation lists are published in {lists_table}")
    return lists.filter(F.col("user_id").isin(*user_ids)).orderBy("user_id", "rank")
