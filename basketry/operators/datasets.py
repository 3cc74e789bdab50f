"""Training, test and serving datasets built from the features.

Feature tables are attached with left joins on ``user_id`` and
``product_id``. Both feature tables are aggregates, so adaptive execution
measures their real size when their stage finishes and switches to a
broadcast join only when that size is below the broadcast threshold; a
product that holds a large share of the lines is split by the skew-join
handling otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.features import FEATURE_CTES
from basketry.operators.history import order_lines, orders_in_set
from basketry.operators.scaling import Scaler, apply_scaler
from basketry.settings import FEATURES, SCALED, SERVING_USER_CAP, USER_FEATURES


def training_labels(orders: DataFrame, prior_lines: DataFrame, train_lines: DataFrame) -> DataFrame:
    """One (user_id, product_id, reordered) row per product line of a train order.

    A negative is therefore a first purchase inside the train basket, and the
    label is NULL when the stored flag is not a true/false word.
    """
    return labels_from_lines(order_lines(prior_lines, train_lines), orders)


def labels_from_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Training labels from already normalised, deduplicated lines."""
    train = orders_in_set(orders, "train", "order_id", "user_id")
    with_product = lines.filter(F.col("product_id").isNotNull())
    return with_product.join(train, "order_id", "inner").select("user_id", "product_id", "reordered")


def attach_features(rows: DataFrame, user_features: DataFrame, product_features: DataFrame) -> DataFrame:
    """Adds the six user and four product features; absent values stay NULL."""
    return rows.join(user_features, "user_id", "left").join(product_features, "product_id", "left")


def _zero_filled(df: DataFrame, columns) -> DataFrame:
    return df.fillna(0, subset=list(columns))


def training_set(labels: DataFrame, user_features: DataFrame, product_features: DataFrame) -> DataFrame:
    """Every training label with the ten features; every NULL number, label included, is 0."""
    joined = attach_features(labels, user_features, product_features)
    return _zero_filled(joined, ("reordered", *FEATURES)).select(
        "product_id", "user_id", F.col("reordered").cast("int").alias("reordered"), *FEATURES
    )


def scaled_training_set(train: DataFrame, scaler: Scaler) -> DataFrame:
    """The training set standardised: ids and label kept, features scaled."""
    return apply_scaler(train, scaler, ("user_id", "product_id", "reordered"))


def label_first_matrix(scaled_train: DataFrame) -> DataFrame:
    """The training matrix: label first, then the ten scaled features, no ids."""
    return scaled_train.select("reordered", *SCALED)


def serving_features(pairs: DataFrame, user_features: DataFrame, product_features: DataFrame, scaler: Scaler) -> DataFrame:
    """Every historical (user, product) pair with its ten scaled features, all users."""
    joined = _zero_filled(attach_features(pairs, user_features, product_features), FEATURES)
    return apply_scaler(joined, scaler, ("user_id", "product_id"))


def serving_subset(serving: DataFrame, max_user_id: int = SERVING_USER_CAP) -> DataFrame:
    """Serving rows of users below the cap; applied after fitting and scaling."""
    return serving.filter(F.col("user_id") < F.lit(max_user_id))


class MissingColumns(ValueError):
    """Model inputs lack required columns."""


def select_model_inputs(df: DataFrame) -> DataFrame:
    """Both ids and the ten scaled features in model order; fails naming every missing column."""
    required = ("user_id", "product_id", *SCALED)
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumns("missing required columns: " + ", ".join(missing))
    return df.select(*required)


def test_candidates(orders: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each test order expanded to every product its user bought before."""
    test = orders_in_set(orders, "test", "order_id", "user_id")
    return test.join(pairs, "user_id", "inner").select("user_id", "order_id", "product_id")


def test_set_raw(candidates: DataFrame, user_features: DataFrame, product_features: DataFrame) -> DataFrame:
    """Test candidates with the ten features, every NULL as 0."""
    joined = attach_features(candidates, user_features, product_features)
    return _zero_filled(joined, FEATURES).select("user_id", "order_id", "product_id", *FEATURES)


def test_set(raw_test: DataFrame, scaler: Scaler) -> DataFrame:
    """Test rows scaled with the training scaler: ids, then the scaled features."""
    return apply_scaler(raw_test, scaler, ("user_id", "order_id", "product_id"))


# DuckDB statements of the same results, used by the tests.
def _filled(alias: str, name: str, kind: str) -> str:
    return f"coalesce({alias}.{name}, 0)::{kind} AS {name}"


_FEATURE_KINDS = dict(
    zip(FEATURES, ("INTEGER", "DOUBLE", "DOUBLE", "BIGINT", "BIGINT", "DOUBLE", "BIGINT", "BIGINT", "BIGINT", "BIGINT"))
)
_FILLED_FEATURES = ", ".join(
    _filled("u" if name in USER_FEATURES else "p", name, _FEATURE_KINDS[name]) for name in FEATURES
)
_STATS = ", ".join(
    f"avg({name}) AS m{i}, coalesce(stddev_samp({name}), 0) AS s{i}, coalesce(stddev_pop({name}), 0) AS q{i}"
    for i, name in enumerate(FEATURES)
)
SCALED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN s{i} = 0 THEN 0 ELSE ({name} - m{i}) / s{i} END AS {name}_scaled" for i, name in enumerate(FEATURES)
)
_POP_SCALED = ", ".join(
    f"CASE WHEN q{i} = 0 THEN 0 ELSE ({name} - m{i}) / q{i} END AS {name}_scaled" for i, name in enumerate(FEATURES)
)
_SCALER_ROWS = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{name}' AS feature, m{i}::DOUBLE AS mean, s{i}::DOUBLE AS std FROM stats"
    for i, name in enumerate(FEATURES)
)

DATASET_CTES = f"""{FEATURE_CTES},
labels AS (
  SELECT o.user_id, l.product_id, l.reordered
  FROM line_rows l JOIN order_rows o ON l.order_id = o.order_id
  WHERE o.eval_set = 'train' AND l.product_id IS NOT NULL
),
train_set AS (
  SELECT l.product_id, l.user_id, coalesce(l.reordered, 0)::INTEGER AS reordered, {_FILLED_FEATURES}
  FROM labels l LEFT JOIN user_feats u ON l.user_id = u.user_id
  LEFT JOIN product_feats p ON l.product_id = p.product_id
),
stats AS (SELECT {_STATS} FROM train_set),
scaler AS ({_SCALER_ROWS}),
pairs AS (SELECT DISTINCT user_id, product_id FROM history WHERE product_id IS NOT NULL),
serving_raw AS (
  SELECT c.user_id, c.product_id, {_FILLED_FEATURES}
  FROM pairs c LEFT JOIN user_feats u ON c.user_id = u.user_id
  LEFT JOIN product_feats p ON c.product_id = p.product_id
),
serving AS (SELECT user_id, product_id, {SCALED_COLUMNS_SQL} FROM serving_raw, stats),
test_orders AS (SELECT DISTINCT order_id, user_id FROM order_rows WHERE eval_set = 'test'),
test_cands AS (SELECT t.user_id, t.order_id, c.product_id FROM test_orders t JOIN pairs c ON t.user_id = c.user_id),
test_raw AS (
  SELECT c.user_id, c.order_id, c.product_id, {_FILLED_FEATURES}
  FROM test_cands c LEFT JOIN user_feats u ON c.user_id = u.user_id
  LEFT JOIN product_feats p ON c.product_id = p.product_id
)"""

_SCALED_NAMES = ", ".join(SCALED)
TRAINING_LABELS_SQL = f"WITH {DATASET_CTES} SELECT * FROM labels"
TRAINING_SET_SQL = f"WITH {DATASET_CTES} SELECT * FROM train_set"
FIT_SCALER_SQL = f"WITH {DATASET_CTES} SELECT * FROM scaler"
EXPORT_SCALER_PARAMS_SQL = f"""WITH {DATASET_CTES}
SELECT position, feature, mean, std, std * std AS variance,
       CASE WHEN std = 0 THEN NULL ELSE 1 / std END AS inv_std FROM scaler"""
APPLY_SCALER_SQL = f"WITH {DATASET_CTES} SELECT user_id, product_id, reordered, {SCALED_COLUMNS_SQL} FROM train_set, stats"
SCALE_POPULATION_SQL = f"WITH {DATASET_CTES} SELECT user_id, product_id, reordered, {_POP_SCALED} FROM train_set, stats"
LABEL_FIRST_MATRIX_SQL = f"WITH {DATASET_CTES} SELECT reordered, {SCALED_COLUMNS_SQL} FROM train_set, stats"
SERVING_FEATURES_SQL = f"WITH {DATASET_CTES} SELECT * FROM serving"
SERVING_SUBSET_SQL = f"WITH {DATASET_CTES} SELECT * FROM serving WHERE user_id < {SERVING_USER_CAP}"
TEST_CANDIDATES_SQL = f"WITH {DATASET_CTES} SELECT * FROM test_cands"
TEST_SET_SQL = f"WITH {DATASET_CTES} SELECT user_id, order_id, product_id, {SCALED_COLUMNS_SQL} FROM test_raw, stats"
