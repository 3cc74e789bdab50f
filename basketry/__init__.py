"""Basket analytics and reorder recommendations on Spark.

The package turns grocery order history into user, product and user-product
features, builds standardised training and serving datasets, trains a
boosted-tree reorder model with MLlib, ranks the ten best products for every
customer or request, and validates, answers and archives request events with
Structured Streaming. Everything is a DataFrame transformation; the only
values that reach the Spark driver are model parameters, scaler statistics
and metrics.
"""

__all__ = ["settings"]
