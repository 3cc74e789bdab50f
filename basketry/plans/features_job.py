"""The feature job: raw order history to feature datasets, scaler, metadata and serving rows.

``FeatureTables`` declares every intermediate result lazily from the raw
tables. The per-pair history aggregate feeds user features, product
features and candidate pairs. Where several Spark jobs read it and the training
labels (fitting the scaler and writing the outputs), one pass over the lines
counts both, and the counts are checkpointed to the shared checkpoint folder:
the lines, by far the largest table, are not read again, and a lost executor
only recomputes from that point.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from basketry.operators import catalog, datasets, features
from basketry.operators import history as history_ops
from basketry.operators.scaling import Scaler, export_scaler_params, scaler_from_statistics, scaler_statistics
from basketry.settings import SERVING_USER_CAP
from basketry.sources import keyed, store
from basketry.sources.raw import RawTables, table_row_counts


@dataclass
class FeatureTables:
    """Every derived table of the feature job, built on first use."""

    raw: RawTables
    serving_cap: int = SERVING_USER_CAP
    checkpoint_pairs: bool = False
    saved_scaler: Scaler | None = None

    @cached_property
    def lines(self) -> DataFrame:
        """Normalised, deduplicated lines of both tables, partitioned by order."""
        return history_ops.order_lines(self.raw.prior_lines, self.raw.train_lines)

    @cached_property
    def history(self) -> DataFrame:
        return history_ops.history_from_lines(self.lines, self.raw.orders)

    @cached_property
    def _purchases(self) -> DataFrame:
        return features.count_purchases(self.lines, self.raw.orders).checkpoint(eager=True)

    @cached_property
    def pairs_history(self) -> DataFrame:
        return features.pairs_of(self._purchases) if self.checkpoint_pairs else features.pair_history(self.history)

    @cached_property
    def candidate_pairs(self) -> DataFrame:
        return self.pairs_history.filter("product_id IS NOT NULL").select("user_id", "product_id")

    def _kept(self, df: DataFrame) -> DataFrame:
        """Feature tables are read by the scaler fit and again by the outputs;
        where both run, they are checkpointed after their first computation."""
        return df.checkpoint(eager=True) if self.checkpoint_pairs else df

    @cached_property
    def user_features(self) -> DataFrame:
        return self._kept(features.user_features(self.raw.orders, self.pairs_history))

    @cached_property
    def product_features(self) -> DataFrame:
        return self._kept(features.product_features(self.pairs_history))

    @cached_property
    def labels(self) -> DataFrame:
        return features.labels_of(self._purchases) if self.checkpoint_pairs else datasets.labels_from_lines(self.lines, self.raw.orders)

    @cached_property
    def training_set(self) -> DataFrame:
        return datasets.training_set(self.labels, self.user_features, self.product_features)

    @cached_property
    def scaler_statistics(self) -> DataFrame:
        return scaler_statistics(self.training_set)

    @cached_property
    def scaler(self) -> Scaler:
        """The scaler saved with a model where one is given, else fitted on the training set."""
        return self.saved_scaler or scaler_from_statistics(self.scaler_statistics)

    @cached_property
    def scaler_params(self) -> DataFrame:
        return export_scaler_params(self.scaler_statistics)

    @cached_property
    def scaled_train(self) -> DataFrame:
        return datasets.scaled_training_set(self.training_set, self.scaler)

    @cached_property
    def matrix(self) -> DataFrame:
        return datasets.label_first_matrix(self.scaled_train)

    @cached_property
    def serving(self) -> DataFrame:
        return datasets.serving_features(self.candidate_pairs, self.user_features, self.product_features, self.scaler)

    @cached_property
    def serving_subset(self) -> DataFrame:
        return datasets.serving_subset(self.serving, self.serving_cap)

    @cached_property
    def metadata(self) -> DataFrame:
        return catalog.product_metadata(self.raw.products, self.raw.aisles, self.raw.departments)

    @cached_property
    def audit(self) -> DataFrame:
        return table_row_counts(self.raw, self.history)


@dataclass(frozen=True)
class FeatureLayout:
    """Where the feature job writes, below one root folder."""

    root: str

    @property
    def datasets(self) -> str:
        return f"{self.root}/features"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"

    @property
    def scaler(self) -> str:
        return f"{self.root}/scaler"

    @property
    def metadata_table(self) -> str:
        return f"{self.root}/tables/product_metadata"

    @property
    def serving_table(self) -> str:
        return f"{self.root}/tables/user_product_features"


def build_features(
    raw: RawTables, root: str, serving_cap: int = SERVING_USER_CAP
) -> tuple[FeatureTables, DataFrame]:
    """Runs the feature job and returns its tables and the serving rows it published.

    Steps: the load audit, the training matrix ``train_scaled`` (replaced),
    the scaler parameter table, the product metadata keyed by product, and
    an upsert of the serving rows keyed by user and product. Every output is
    a replaced dataset or a new table version, so a rerun after a failure
    starts over and repeated runs publish the same rows.
    """
    tables = FeatureTables(raw, serving_cap=serving_cap, checkpoint_pairs=True)
    layout = FeatureLayout(root.rstrip("/"))
    store.write_dataset(tables.audit, layout.root, "audit")
    store.write_dataset(tables.matrix, layout.datasets, "train_scaled")
    store.write_dataset(tables.scaler_params, layout.root, "scaler")
    store.publish_version(tables.metadata, layout.metadata_table, sort_by=("product_id",))
    published = tables.serving_subset
    store.write_dataset(published, layout.datasets, "serving_rows")
    keyed.upsert(
        store.read_dataset(published.sparkSession, layout.datasets, "serving_rows"),
        layout.serving_table,
        ("user_id", "product_id"),
    )
    return tables, store.read_dataset(published.sparkSession, layout.datasets, "serving_rows")


def write_feature_datasets(tables: FeatureTables, root: str) -> DataFrame:
    """Writes ``train_scaled`` and ``user_product_features`` (each replaced) and
    reads every part file of ``train_scaled`` back for training."""
    store.write_dataset(tables.matrix, root, "train_scaled")
    store.write_dataset(tables.serving, root, "user_product_features")
    return store.read_dataset(tables.matrix.sparkSession, root, "train_scaled")
