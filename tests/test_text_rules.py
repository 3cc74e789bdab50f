"""White space and digits in request and form texts, by made-up values."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry.functions import json_text as J
from basketry.operators import forms
from basketry.operators.scaling import scaler_statistics
from basketry.settings import FEATURES


def test_digits_end_with_the_text(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("\n12",), ("",), ("１２",)], "t string")
    assert [row[0] for row in rows.select(J.digits_value(F.col("t"))).collect()] == [12, None, None, None, None]


def test_forms_trim_unicode_white_space(spark):
    texts = ["\u008512", "12\u0085", "\u300012\n", "\ufeff12", "12\u00853"]
    rows = spark.createDataFrame([(str(n), text, "1", None) for n, text in enumerate(texts)], "form_id string, user_id_text string, product_ids_text string, event_type string")
    checked = forms.validate_cart_forms(rows.withColumn("submitted_at", F.current_timestamp()))
    assert [row.valid for row in checked.orderBy("form_id").collect()] == [True, True, True, False, False]
    assert {row.user_id for row in forms.build_cart_events(checked).collect()} == {12}


def test_text_of_json_integers(spark):
    texts = ["7", "-7", str(2**63 - 1), str(2**64), "7.0", "7.5", '"7"', "null", "1e3"]
    rows = spark.createDataFrame([(text,) for text in texts], "t string").select(J.integer_text(F.try_parse_json("t")).alias("text"))
    assert [row.text for row in rows.collect()] == [*texts[:4], None, None, None, None, None]


def test_scaler_of_an_empty_training_set_has_every_feature(spark):
    empty = spark.createDataFrame([], ", ".join(f"{name} double" for name in FEATURES))
    found = scaler_statistics(empty).orderBy("position").collect()
    assert [(row.feature, row["mean"], row["std"]) for row in found] == [(name, None, 0.0) for name in FEATURES]
