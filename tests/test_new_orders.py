"""Features that follow batches of orders against one computation over all orders so far."""

from __future__ import annotations

import random

from basketry.operators import features
from basketry.operators.history import history_from_lines
from basketry.plans import new_orders
from basketry.sources import keyed

ORDERS = "order_id long, user_id long, eval_set string, order_number int, order_dow int, order_hour_of_day int, days_since_prior double"
LINES = "order_id long, product_id long, add_to_cart_order int, reordered int"


def test_tables_equal_a_full_computation_after_every_batch(spark, tmp_path):
    rng = random.Random(2)
    orders = [(user * 100 + n, user, "prior", n, 1, 1, None if n == 1 else float(rng.randrange(31))) for user in range(1, 9) for n in range(1, rng.randint(2, 9))]
    lines = [(order[0], product, place, rng.choice((0, 1, None))) for order in orders if rng.random() < 0.8 for place, product in enumerate(rng.sample([1, 2, 3, 4, 5, None], 3))]
    root = str(tmp_path)
    for batch, last in ((1, 3), (2, 6), (3, 9)):
        new = [order for order in orders if last - 3 < order[3] <= last]
        ids = {order[0] for order in new}
        arrived = spark.createDataFrame(new, ORDERS), spark.createDataFrame([line for line in lines if line[0] in ids], LINES)
        new_orders.add_orders(spark, root, batch, *arrived)
        if batch == 2:
            new_orders.add_orders(spark, root, batch, *arrived)  # delivered again
        so_far = spark.createDataFrame([order for order in orders if order[3] <= last], ORDERS)
        pairs = features.pair_history(history_from_lines(spark.createDataFrame(lines, LINES), so_far))
        users = {tuple(row) for row in features.user_features(so_far, pairs).collect()}
        assert {tuple(row) for row in keyed.read_table(spark, f"{root}/user_features").collect()} == users
        products = {tuple(row) for row in features.product_features(pairs).collect()}
        assert {tuple(row) for row in keyed.read_table(spark, f"{root}/product_features").collect()} == products
        here = {order[1] for order in new}
        found = new_orders.features_by_batch(spark, root).filter(f"batch = {batch}").drop("batch").collect()
        assert {tuple(row) for row in found} == {row for row in users if row[0] in here}
