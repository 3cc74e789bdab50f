"""Shared names, constants and session settings."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# The ten model features, in model order.
FEATURES = (
    "user_orders",
    "user_periods",
    "user_mean_days_since_prior",
    "user_products",
    "user_distinct_products",
    "user_reorder_ratio",
    "prod_orders",
    "prod_reorders",
    "prod_first_orders",
    "prod_second_orders",
)
USER_FEATURES = FEATURES[:6]
PRODUCT_FEATURES = FEATURES[6:]
SCALED = tuple(f"{name}_scaled" for name in FEATURES)

# Users with an id below this value are published to the serving table.
SERVING_USER_CAP = 5000
# Number of recommendations per user or request.
TOP_K = 10

# Defaults of the boosted-tree model: depth, step size, round limit and the
# number of rounds without holdout improvement before training stops.
MODEL_DEPTH = 7
MODEL_STEP = 0.2
MODEL_MAX_ROUNDS = 1000
EARLY_STOPPING_PATIENCE = 20

# Default texts for recommendations whose product has no metadata.
UNKNOWN_PRODUCT = "Unknown Product"
UNKNOWN_NAME = "Unknown"

# Session settings every job relies on: UTC times, and JSON objects with a
# repeated key keep the last value.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams remember every request id; their state lives on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to a session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, as named by ``spark.checkpoint.dir``.

    Jobs write their datasets, model runs and stream checkpoints below it. A
    cluster must name it (as a setting or with ``setCheckpointDir``). A local session without one gets a fresh folder of
    its own, which also becomes the session's checkpoint folder.
    """
    context = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None)
        or context.getConf().get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = _LOCAL_DIRS.get(id(spark.sparkContext))
    if path is None:
        path = tempfile.mkdtemp(prefix="basketry-")
        _LOCAL_DIRS[id(spark.sparkContext)] = path
        spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
    return path


_LOCAL_DIRS: dict[int, str] = {}


# Version of the folder layout below a workspace; a new layout starts a new
# workspace instead of reading folders written in another layout.
WORKSPACE_LAYOUT = "layout2"


def workspace(spark: SparkSession, data_dir: str) -> str:
    """Folder for the datasets and models derived from one input folder.

    A local path counts as absolute, a URI as it is, wherever the process runs.
    """
    location = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(location.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/basketry/{WORKSPACE_LAYOUT}/{digest}"
