"""Named jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the raw tables
and returns the job's result as a DataFrame. Jobs that must write (datasets,
keyed tables, model runs, stream sinks) write below a workspace folder in the
session's shared checkpoint folder, one per input folder, and return what
they wrote read back from storage.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.ml import model as M
from basketry.operators import audit, catalog, companions, datasets, drift, features, forms, history, metrics, new_products, past_orders, ranking, repurchase, requests, scaling
from basketry.plans import recommend
from basketry.plans.features_job import FeatureTables, build_features, write_feature_datasets
from basketry.plans.model_job import refresh_model
from basketry.settings import FEATURES, SCALED, prepare_session, workspace
from basketry.sources import exchange, keyed, raw as raw_tables, store
from basketry.streaming import archive, cart_stream, forms_stream, requests_stream, sessions_stream

# ---- inputs -------------------------------------------------------------------------


def _raw(spark: SparkSession, data_dir: str) -> raw_tables.RawTables:
    prepare_session(spark)
    return raw_tables.load_raw_tables(spark, data_dir)


def _tables(spark: SparkSession, data_dir: str, reuse: bool = False) -> FeatureTables:
    """Feature tables; ``reuse`` checkpoints the pair aggregate for results that
    need the scaler first (fitting it is a separate Spark job)."""
    return FeatureTables(_raw(spark, data_dir), checkpoint_pairs=reuse)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified requests, checkpointed after parsing: later filters on the status would
    otherwise be pushed into the parse and repeat it."""
    prepare_session(spark)
    parsed = requests.parse_requests(raw_tables.read_table(spark, data_dir, "api_requests"))
    return requests.classify_requests(parsed).checkpoint(eager=True)


def _forms(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return raw_tables.read_table(spark, data_dir, "cart_forms")


# ---- order history --------------------------------------------------------------------


def union_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both line tables stacked by column name, every row kept as stored."""
    raw = _raw(spark, data_dir)
    return history.union_order_lines(raw.prior_lines, raw.train_lines)


def normalize_reordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stacked line with its text reorder flag as 1, 0 or NULL."""
    raw = _raw(spark, data_dir)
    return history.normalize_reordered(history.union_order_lines(raw.prior_lines, raw.train_lines))


def clean_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order, the gap renamed days_since_prior_order with NULL as 0."""
    return history.clean_order_gaps(_raw(spark, data_dir).orders)


def split_eval_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order labelled prior, train or test by exact match of eval_set."""
    return history.split_eval_sets(_raw(spark, data_dir).orders)


def prior_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase-history fact table: every line of every prior order."""
    return _tables(spark, data_dir).history


def flag_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """History lines with the reorder and repeat-order flags."""
    return history.flag_order_lines(_tables(spark, data_dir).history)


def purchase_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """History lines numbered per user and product in history order."""
    return history.purchase_sequence(_tables(spark, data_dir).history)


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (user, product) pair ever bought in prior orders, once."""
    return _tables(spark, data_dir).candidate_pairs


def exclude_train_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """History lines without those of any user's train order."""
    tables = _tables(spark, data_dir)
    return history.exclude_train_orders(tables.history, tables.raw.orders)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load audit: row counts of the raw tables and of the history."""
    return _tables(spark, data_dir).audit


def audit_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets raw rows that feature building drops or changes aside as a dataset, and counts them by problem."""
    root = f"{workspace(spark, data_dir)}/reports"
    store.write_dataset(audit.quarantine(_raw(spark, data_dir)), root, "quarantine")
    return audit.audit_report(store.read_dataset(spark, root, "quarantine"))


# ---- features -------------------------------------------------------------------------


def user_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: highest order number, total and mean gap over prior orders."""
    return features.user_order_stats(_raw(spark, data_dir).orders)


def user_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: history lines with a product and distinct products."""
    return features.user_basket_stats(_tables(spark, data_dir).pairs_history)


def user_reorder_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: reordered lines over lines of repeat orders."""
    return features.user_reorder_ratio(_tables(spark, data_dir).pairs_history)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six user features."""
    return _tables(spark, data_dir).user_features


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four product features."""
    return _tables(spark, data_dir).product_features


def user_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and product: lines, first and last order number, mean cart position."""
    tables = _tables(spark, data_dir)
    return features.user_product_stats(history.exclude_train_orders(tables.history, tables.raw.orders))


def product_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the flattened product dimension as a keyed table and reads it back."""
    tables = _tables(spark, data_dir)
    root = f"{workspace(spark, data_dir)}/tables/product_metadata"
    store.publish_version(tables.metadata, root, sort_by=("product_id",))
    return store.read_current(spark, root)


# ---- datasets and scaling -----------------------------------------------------------------


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled row per product line of a train order."""
    return _tables(spark, data_dir).labels


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training labels with the ten features, NULLs as 0."""
    return _tables(spark, data_dir).training_set


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes a training row for every line of every past order, with features as before it, and reads them back."""
    tables = _tables(spark, data_dir)
    root = f"{workspace(spark, data_dir)}/features"
    store.write_dataset(past_orders.training_history(tables.raw.orders, tables.history, tables.product_features), root, "training_history")
    return store.read_dataset(spark, root, "training_history")


def test_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test order expanded to the products its user bought before."""
    tables = _tables(spark, data_dir)
    return datasets.test_candidates(tables.raw.orders, tables.candidate_pairs)


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each feature over the training set."""
    return _tables(spark, data_dir).scaler_statistics


def apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set standardised with the fitted scaler."""
    return _tables(spark, data_dir, reuse=True).scaled_train


def label_first_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the matrix as the ``train_scaled`` dataset (replacing it) and reads it back."""
    tables = _tables(spark, data_dir, reuse=True)
    root = f"{workspace(spark, data_dir)}/features"
    store.write_dataset(tables.matrix, root, "train_scaled")
    return store.read_dataset(spark, root, "train_scaled")


def scale_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set standardised with population deviation."""
    tables = _tables(spark, data_dir, reuse=True)
    scaler = scaling.fit_scaler(tables.training_set, population=True)
    return datasets.scaled_training_set(tables.training_set, scaler)


def export_scaler_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the scaler parameter table next to the models and reads it back; a failed write fails the job."""
    tables = _tables(spark, data_dir)
    root = _model_root(spark, data_dir)
    store.write_dataset(tables.scaler_params, root, "scaler")
    return store.read_dataset(spark, root, "scaler")


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every historical pair with its ten scaled features, all users."""
    return _tables(spark, data_dir, reuse=True).serving


def serving_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving rows of users below the serving cap."""
    return _tables(spark, data_dir, reuse=True).serving_subset


def select_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving rows checked for, and projected to, the model's inputs."""
    return datasets.select_model_inputs(_tables(spark, data_dir, reuse=True).serving_subset)


def _scaled_test_rows(spark: SparkSession, data_dir: str, tables: FeatureTables) -> DataFrame:
    """Writes the raw test rows as a dataset, and returns them as read back, scaled and with their ids."""
    raw_rows = datasets.test_set_raw(
        datasets.test_candidates(tables.raw.orders, tables.candidate_pairs), tables.user_features, tables.product_features
    )
    root = f"{workspace(spark, data_dir)}/features"
    store.write_dataset(raw_rows, root, "test")
    return datasets.test_set(store.read_dataset(spark, root, "test"), tables.scaler)


def test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled test rows, scaled with the training scaler."""
    return _scaled_test_rows(spark, data_dir, _tables(spark, data_dir, reuse=True))


def write_test_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the raw test rows, and the scaled ones without ids, as two datasets; the rows of both as read back."""
    root = f"{workspace(spark, data_dir)}/features"
    store.write_dataset(_scaled_test_rows(spark, data_dir, _tables(spark, data_dir, reuse=True)).select(*SCALED), root, "test_scaled")
    plain = [F.col(name).cast("double").alias(name) for name in FEATURES]
    own = [F.col(name).alias(feature) for name, feature in zip(SCALED, FEATURES)]
    no_id = F.lit(None).cast("bigint")
    return store.read_dataset(spark, root, "test").select(F.lit("test").alias("dataset"), "user_id", "product_id", *plain).union(
        store.read_dataset(spark, root, "test_scaled").select(F.lit("test_scaled").alias("dataset"), no_id.alias("user_id"), no_id.alias("product_id"), *own)
    )


def _stored(rows: DataFrame, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Rows written once as a dataset, so that publishing them does not compute them again."""
    root = f"{workspace(spark, data_dir)}/to_publish"
    store.write_dataset(rows, root, name)
    return store.read_dataset(spark, root, name)


def _publish(spark: SparkSession, data_dir: str, rows: DataFrame, name: str, key: str) -> DataFrame:
    """Upserts rows into a keyed table and reads the published table back."""
    root = f"{workspace(spark, data_dir)}/tables/{name}"
    keyed.upsert(_stored(rows, spark, data_dir, name), root, (key,))
    return keyed.read_table(spark, root)


def publish_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes every user's six features as a table keyed by user, for lookups at request time."""
    return _publish(spark, data_dir, _tables(spark, data_dir).user_features, "user_features", "user_id")


def publish_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes every product's four features as a table keyed by product, for lookups at request time."""
    return _publish(spark, data_dir, _tables(spark, data_dir).product_features, "product_features", "product_id")


def write_user_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the statistics of every user and product pair as a dataset, replacing it, and reads it back."""
    root = f"{workspace(spark, data_dir)}/features"
    store.write_dataset(user_product_stats(spark, data_dir), root, "up_features")
    return store.read_dataset(spark, root, "up_features")


def feature_dataset_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes train_scaled and user_product_features, then reads train_scaled back."""
    tables = _tables(spark, data_dir, reuse=True)
    return write_feature_datasets(tables, f"{workspace(spark, data_dir)}/features")


def export_scoring_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the serving rows as headerless CSV lines and returns the lines."""
    lines = exchange.scoring_csv_lines(_tables(spark, data_dir, reuse=True).serving_subset)
    exports = f"{workspace(spark, data_dir)}/exports"
    store.write_dataset(lines, exports, "scoring_rows")
    written = store.read_dataset(spark, exports, "scoring_rows")
    store.export_csv_lines(written.select("line"), f"{exports}/scoring_csv")
    return written


# ---- ranking with the fixed scorer ----------------------------------------------------------


def _fixed_user_lists(spark: SparkSession, data_dir: str) -> tuple[FeatureTables, DataFrame]:
    tables = _tables(spark, data_dir, reuse=True)
    return tables, recommend.user_top10(tables.serving_subset, ranking.fixed_scorer, tables.metadata)


def top_k_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per served user, the ten best past products by the fixed scorer."""
    scored = ranking.fixed_scorer(_tables(spark, data_dir, reuse=True).serving_subset)
    return ranking.top_k_products(scored.select("user_id", "product_id", "probability")).select(
        "user_id", "rank", "product_id", "probability"
    )


def enrich_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed scorer's ten best products per user, with names."""
    return _fixed_user_lists(spark, data_dir)[1]


def _collected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with their lists; the lists are checkpointed so that the join can split a user with many requests."""
    _, lists = _fixed_user_lists(spark, data_dir)
    usable = requests.usable_requests(_requests(spark, data_dir)).select("request_id", "user_id")
    return ranking.collect_recommendations(usable, ranking.recommendation_lists(lists).checkpoint(eager=True))


def collect_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable request with its user's ranked, named list."""
    return _collected(spark, data_dir).select("request_id", "user_id", "recommendations")


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per list entry: rank, names and a three-decimal score."""
    return ranking.recommendation_report(_collected(spark, data_dir))


def eval_logloss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log loss of the fixed scorer on the training rows."""
    return metrics.eval_logloss(ranking.fixed_scorer(_tables(spark, data_dir, reuse=True).scaled_train))


def eval_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the fixed scorer on the training rows."""
    return metrics.eval_auc(ranking.fixed_scorer(_tables(spark, data_dir, reuse=True).scaled_train))


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the fixed scorer's lists predict each customer's next basket, per list length."""
    tables = _tables(spark, data_dir, reuse=True)
    lists = ranking.top_k_products(ranking.fixed_scorer(tables.serving).select("user_id", "product_id", "probability"))
    return metrics.backtest_recommendations(tables.labels, lists)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the ten products that most often share an order with it."""
    return companions.bought_together(_tables(spark, data_dir).history)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each served feature has moved from the training rows, whose summary is stored with the models."""
    tables = _tables(spark, data_dir, reuse=True)
    root = _model_root(spark, data_dir)
    store.write_dataset(drift.summarise(tables.scaled_train), root, "training_summary")
    served = drift.summarise(tables.serving).checkpoint(eager=True)
    return drift.drift_report(store.read_dataset(spark, root, "training_summary"), served)


def recommend_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products per customer that they never bought, published by user; their recall on train orders is
    stored as ``new_product_recall``, beside that of the most popular products."""
    tables = _tables(spark, data_dir)
    pairs = tables.history.filter("product_id is not null").groupBy("user_id", "product_id").agg(F.count("*").alias("times"))
    bought = _stored(pairs, spark, data_dir, "bought")
    lists = new_products.recommend_new_products(bought, tables.raw.products, new_products.learn_products(bought))
    root = f"{workspace(spark, data_dir)}/tables/new_products"
    keyed.replace_table(_stored(lists, spark, data_dir, "new_products"), root, ("user_id", "rank"))
    published = keyed.read_table(spark, root)
    compared = {"personal": published, "popular": new_products.popular_new_products(bought, tables.raw.products)}
    recall = new_products.first_purchase_recall(tables.labels.checkpoint(eager=True), bought, compared)
    store.write_dataset(recall, f"{workspace(spark, data_dir)}/reports", "new_product_recall")
    return published


def forecast_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each customer buys each past product again within 7 and 30 days; how well that ranks the
    products of train orders is stored as ``repurchase_auc``."""
    tables = _tables(spark, data_dir)
    root = f"{workspace(spark, data_dir)}/reports"
    store.write_dataset(repurchase.forecast_repurchase(tables.history, tables.raw.orders), root, "repurchase")
    forecasts = store.read_dataset(spark, root, "repurchase")
    ranked = repurchase.labelled_forecasts(forecasts, tables.labels).checkpoint(eager=True)
    store.write_dataset(metrics.eval_auc(ranked, "bought", "within_30"), root, "repurchase_auc")
    return forecasts


def measure_recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and list position, how often a shown product was put in the cart within a day."""
    lists = top_k_products(spark, data_dir).select("user_id", "product_id", "rank").checkpoint(eager=True)
    usable = requests.usable_requests(_requests(spark, data_dir))
    shown = usable.select("user_id", "received_at").join(lists, "user_id")
    added = requests.explode_cart(usable.filter(F.col("event") == "add_to_cart"), ("received_at",))
    return metrics.recommendation_uptake(shown, added.filter(F.col("product_id").isNotNull()))


# ---- requests ------------------------------------------------------------------------------


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request: envelope unwrapped, earliest arrival kept."""
    prepare_session(spark)
    return requests.parse_requests(raw_tables.read_table(spark, data_dir, "api_requests"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's status, user id and event."""
    return requests.validate_requests(_requests(spark, data_dir))


def explode_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cart entry of every usable request."""
    return requests.explode_cart(_requests(spark, data_dir))


def lookup_user_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every serving row of each usable request's user, from the ranges of the serving table that hold these users."""
    root = f"{workspace(spark, data_dir)}/tables/user_candidates"
    rows = _stored(_tables(spark, data_dir, reuse=True).serving_subset, spark, data_dir, "user_candidates")
    keyed.replace_table(rows, root, ("user_id", "product_id"))
    usable = requests.usable_requests(_requests(spark, data_dir))
    return requests.lookup_user_candidates(usable, keyed.lookup(root, usable, "user_id")).select("request_id", "user_id", "product_id")


def lookup_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product metadata of the distinct products that carts name."""
    raw = _raw(spark, data_dir)
    keys = requests.explode_cart(_requests(spark, data_dir)).select("product_id").distinct()
    root = f"{workspace(spark, data_dir)}/tables/metadata_by_product"
    metadata = catalog.product_metadata(raw.products, raw.aisles, raw.departments)
    keyed.replace_table(_stored(metadata, spark, data_dir, "metadata_by_product"), root, ("product_id",))
    return keyed.lookup(root, keys, "product_id")


def cart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw features of every cart entry with a product id, NULLs kept."""
    tables = _tables(spark, data_dir)
    cart = requests.explode_cart(_requests(spark, data_dir))
    return requests.cart_features(cart, tables.user_features, tables.product_features)


def scale_from_saved_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart features scaled with the scaler parameter table read back from storage."""
    params = export_scaler_params(spark, data_dir)
    rows = cart_features(spark, data_dir)
    return scaling.scale_from_saved_params(rows, params, ("request_id", "user_id", "product_id"))


def union_cart_and_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History candidates with scaled features plus cart rows with raw features."""
    tables = _tables(spark, data_dir, reuse=True)
    classified = _requests(spark, data_dir)
    history_rows = requests.lookup_user_candidates(requests.usable_requests(classified), tables.serving_subset)
    cart_rows = requests.cart_features(requests.explode_cart(classified), tables.user_features, tables.product_features)
    return requests.union_cart_and_history(
        history_rows.select("request_id", "user_id", "product_id", *SCALED), cart_rows
    ).select(
        "request_id",
        "user_id",
        "product_id",
        "position",
        *FEATURES,
        *SCALED,
    )


def build_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's status code, number of recommendations, logged flag and error."""
    serving = _tables(spark, data_dir, reuse=True).serving_subset
    return requests.build_responses(_requests(spark, data_dir), serving)


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log record of every logged request."""
    collected = _collected(spark, data_dir)
    return requests.enrich_events(_requests(spark, data_dir), collected).select("request_id", "record")


def assign_partition_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records with their MD5-based partition key."""
    return requests.assign_partition_key(enrich_events(spark, data_dir))


# ---- cart forms ----------------------------------------------------------------------------


def validate_cart_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cart form's validity and reason."""
    return forms.validate_cart_forms(_forms(spark, data_dir)).select("form_id", "valid", "reason")


def build_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid cart form as a cart-event request."""
    return forms.build_cart_events(forms.validate_cart_forms(_forms(spark, data_dir)))


# ---- scores from an external model -----------------------------------------------------------


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text scores of an external model attached to candidates, with a status per user."""
    pairs = _tables(spark, data_dir).candidate_pairs
    scores = raw_tables.read_table(spark, data_dir, "endpoint_scores")
    return exchange.attach_predictions(pairs, scores)


# ---- the model -------------------------------------------------------------------------------


def _model_root(spark: SparkSession, data_dir: str) -> str:
    return f"{workspace(spark, data_dir)}/models"


def _new_run_id() -> str:
    return time.strftime("run-%Y%m%dT%H%M%S", time.gmtime()) + f"-{time.time_ns() % 1_000_000:06d}"


def refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the model refresh job with a new run id and returns its summary row."""
    summary, _, _ = refresh_model(_raw(spark, data_dir), workspace(spark, data_dir), _new_run_id())
    return summary


def _current(spark: SparkSession, data_dir: str):
    """The current model run (model and scaler parameters); trains one when none exists."""
    root = _model_root(spark, data_dir)
    run = M.current_run(spark, root)
    if run is None:
        refresh(spark, data_dir)
        run = M.current_run(spark, root)
    model, params = M.load_run(spark, root, run)
    return run, model, params


def _model_tables(spark: SparkSession, data_dir: str, params: DataFrame) -> FeatureTables:
    """Feature tables scaled with the parameters saved with a model."""
    return FeatureTables(_raw(spark, data_dir), checkpoint_pairs=True, saved_scaler=scaling.scaler_from_params(params))


def train_reorder_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on the whole label-first matrix, with as many rounds as early stopping
    chose for the current model; training rows with their reorder probability."""
    best = early_stopping(spark, data_dir).filter("best").first()["round"]
    # Checks, training and scoring each read these rows, which join the labels with all features.
    rows = _tables(spark, data_dir, reuse=True).scaled_train.checkpoint(eager=True)
    model = M.train_reorder_model(datasets.label_first_matrix(rows), rounds=best)
    return M.score(model, rows, ("user_id", "product_id", "reordered"))


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current model's holdout loss per round, with the chosen round marked."""
    run, _, _ = _current(spark, data_dir)
    return spark.read.parquet(f"{M.run_folder(_model_root(spark, data_dir), run)}/curve")


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving rows with the current model's reorder probability."""
    _, model, params = _current(spark, data_dir)
    return M.score(model, _model_tables(spark, data_dir, params).serving_subset, ("user_id", "product_id"))


def score_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the current model's reorder probability."""
    _, model, params = _current(spark, data_dir)
    scaled = _scaled_test_rows(spark, data_dir, _model_tables(spark, data_dir, params))
    return M.score(model, scaled, ("user_id", "order_id", "product_id"))


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the current model with its scaler under a new run folder, marks it
    current, and scores the serving rows with the model before and after loading."""
    previous, model, params = _current(spark, data_dir)
    root = _model_root(spark, data_dir)
    run = _new_run_id()
    M.save_run(model, params, root, run)
    curve = spark.read.parquet(f"{M.run_folder(root, previous)}/curve")
    curve.write.mode("errorifexists").parquet(f"{M.run_folder(root, run)}/curve")
    M.mark_current(spark, root, run)
    reloaded, _ = M.load_run(spark, root, run)
    serving = _model_tables(spark, data_dir, params).serving_subset
    before = M.score(model, serving, ("user_id", "product_id")).withColumnRenamed("probability", "probability_before")
    after = M.score(reloaded, serving, ("user_id", "product_id")).withColumnRenamed("probability", "probability_after")
    return before.join(after, ["user_id", "product_id"], "inner")


def build_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the feature job and returns the serving rows it published."""
    _, published = build_features(_raw(spark, data_dir), f"{workspace(spark, data_dir)}/features")
    return published


# ---- recommendations with the current model ---------------------------------------------------


def _model_user_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every served user's list from the current model, published keyed by user."""
    run, model, params = _current(spark, data_dir)
    tables = _model_tables(spark, data_dir, params)
    lists = recommend.user_top10(tables.serving_subset, M.model_scorer(model), tables.metadata)
    root = _lists_table(spark, data_dir, run)
    store.publish_version(lists, root, sort_by=("user_id", "rank"))
    return store.read_current(spark, root)


def _lists_table(spark: SparkSession, data_dir: str, run: str) -> str:
    """Lists lie with the model run that made them, so a newer model never answers with old ones."""
    return f"{M.run_folder(_model_root(spark, data_dir), run)}/user_top10"


def precompute_user_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes and returns every served user's ten recommendations from the current model."""
    return _model_user_lists(spark, data_dir)


def recommend_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable request answered with its user's ten recommendations."""
    return recommend.recommend_top10(_requests(spark, data_dir), _model_user_lists(spark, data_dir))


def recommend_with_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable request answered from its user's history plus its cart."""
    _, model, params = _current(spark, data_dir)
    tables = _tables(spark, data_dir, reuse=True)
    classified = _requests(spark, data_dir)
    return recommend.recommend_with_cart(
        classified,
        requests.explode_cart(classified),
        tables.candidate_pairs,
        tables.user_features,
        tables.product_features,
        params,
        M.model_scorer(model),
        tables.metadata,
    )



# ---- streams -----------------------------------------------------------------------------------


def _user_lists_table(spark: SparkSession, data_dir: str) -> str:
    run, _, _ = _current(spark, data_dir)
    root = _lists_table(spark, data_dir, run)
    if store.current_version(spark, root) is None:
        _model_user_lists(spark, data_dir)
    return root


def _run_request_stream(spark: SparkSession, data_dir: str, answer: bool = True) -> requests_stream.RequestSinks:
    """Runs the request stream over every record available now and returns its sinks."""
    prepare_session(spark)
    lists = (lambda: _user_lists_table(spark, data_dir)) if answer else None
    name = "requests" if answer else "routing"
    sinks = requests_stream.RequestSinks(f"{workspace(spark, data_dir)}/streams/{name}")
    query = requests_stream.start_request_stream(
        spark, f"{data_dir.rstrip('/')}/api_requests.parquet", lists, sinks, available_now=True
    )
    query.awaitTermination()
    return sinks


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the request stream; every request's status code and recommendations."""
    sinks = _run_request_stream(spark, data_dir)
    return requests_stream.read_sink(spark, sinks, sinks.answers).select("request_id", "status_code", "recommendations")


def event_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the request stream; the event log's records and partition keys."""
    sinks = _run_request_stream(spark, data_dir)
    return requests_stream.read_sink(spark, sinks, sinks.event_log).select("request_id", "partition_key", "record")


def archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the request stream and the archive; every archived line with its hour folders."""
    sinks = _run_request_stream(spark, data_dir)
    root = f"{workspace(spark, data_dir)}/streams/archive"
    query = archive.start_archive(spark, sinks.event_log, sinks.commits, root, f"{root}/_checkpoint", available_now=True)
    query.awaitTermination()
    return archive.read_archive(spark, root)


def route_failed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the routing stream; every request's outcome and reason."""
    sinks = _run_request_stream(spark, data_dir, answer=False)
    return requests_stream.read_sink(spark, sinks, sinks.outcomes).select("request_id", "outcome", "reason", "raw")


def track_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the cart stream; every product in an open cart and when it was last put there."""
    root = f"{workspace(spark, data_dir)}/streams/carts"
    cart_stream.start_cart_stream(spark, f"{data_dir.rstrip('/')}/api_requests.parquet", root, available_now=True).awaitTermination()
    return cart_stream.read_carts(spark, root)


def shopping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the session stream; every shopping visit with its products and whether it led to a checkout."""
    root = f"{workspace(spark, data_dir)}/streams/sessions"
    sessions_stream.start_session_stream(spark, f"{data_dir.rstrip('/')}/api_requests.parquet", root, available_now=True).awaitTermination()
    return sessions_stream.read_sessions(spark, root)


def ingest_cart_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the cart-form stream; every form's outcome and request text."""
    prepare_session(spark)
    sinks = forms_stream.FormSinks(f"{workspace(spark, data_dir)}/streams/forms")
    query = forms_stream.start_form_stream(spark, f"{data_dir.rstrip('/')}/cart_forms.parquet", sinks, available_now=True)
    query.awaitTermination()
    return forms_stream.read_output(spark, sinks, sinks.outcomes).select("form_id", "accepted", "reason", "request_text")
