"""Test that models beat their baselines on held-out rows without leaking held-out labels."""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from chargemart.learning import prediction, queries
from chargemart.learning.effects import estimate_hidden_prices
from chargemart.warehouse.clean import CHARGE
from tests.support.comparing import assert_same_rows, run_reference_sql


def hash_starts_with(keys: pd.Series, hex_digits: str) -> pd.Series:
    return keys.map(lambda key: md5(key.encode()).hexdigest()[0] in hex_digits)


def relative_rmsle(
    prices: pd.DataFrame,
    held_out: pd.Series,
    predictions: pd.DataFrame,
    prediction_col: str,
) -> float:
    """Return the RMSLE of ``prediction_col`` divided by that of a baseline: each DRG's mean training log charge."""
    keys = ["provider_ccn", "drg_code", CHARGE]
    assert sorted(predictions[keys].itertuples(index=False)) == sorted(
        prices[held_out][keys].itertuples(index=False)
    )
    train_labels = np.log(prices[~held_out][CHARGE].astype(float))
    baseline = (
        predictions["drg_code"]
        .map(train_labels.groupby(prices["drg_code"]).mean())
        .fillna(train_labels.mean())
    )
    actual = np.log(predictions[CHARGE].astype(float))
    return np.linalg.norm(
        np.log(predictions[prediction_col]) - actual
    ) / np.linalg.norm(baseline - actual)


@pytest.fixture(scope="module")
def odd_prices(spark, odd_dir):
    return spark.createDataFrame(run_reference_sql("current_prices", odd_dir))


def test_predicted_charges_beat_the_drg_mean(spark, large_dir):
    prices = run_reference_sql("current_prices", large_dir).to_pandas()
    held_out = hash_starts_with(prices["provider_ccn"], "012")
    predictions = queries.predict_charges(spark, large_dir).toPandas()
    assert relative_rmsle(prices, held_out, predictions, "predicted_charge") <= 0.9


def test_estimated_prices_beat_the_drg_mean(spark, sample_dir):
    prices = run_reference_sql("current_prices", sample_dir).to_pandas()
    held_out = hash_starts_with(prices["provider_ccn"] + "-" + prices["drg_code"], "01")
    predictions = queries.estimate_unlisted_prices(spark, sample_dir).toPandas()
    assert relative_rmsle(prices, held_out, predictions, "estimated_charge") <= 0.75


def test_high_rating_classifier_meets_auc_threshold(spark, large_dir):
    result = queries.predict_high_rating(spark, large_dir).toPandas()
    assert (
        result["provider_ccn"].is_unique
        and result["high_probability"].between(0, 1).all()
    )
    test = result[result["subset"] == "test"]
    assert test.index.equals(
        result.index[
            result["is_high"].notna() & hash_starts_with(result["provider_ccn"], "012")
        ]
    )
    is_high = test["is_high"].to_numpy(bool)
    scores = test["high_probability"].to_numpy()
    assert np.greater.outer(scores[is_high], scores[~is_high]).mean() >= 0.7


@pytest.mark.parametrize(
    ("predict", "secret", "altered", "shown_as"),
    [
        (
            prediction.predict_charges,
            CHARGE,
            f"if(md5(provider_ccn) < '3', 7, {CHARGE})",
            CHARGE,
        ),
        (
            estimate_hidden_prices,
            CHARGE,
            f"if(md5(provider_ccn || '-' || drg_code) < '2', 7, {CHARGE})",
            CHARGE,
        ),
        (
            prediction.predict_high_rating,
            "overall_rating",
            "if(md5(provider_ccn) < '3', 6 - overall_rating, overall_rating)",
            "is_high",
        ),
    ],
    ids=["charges", "hidden prices", "ratings"],
)
def test_held_out_labels_do_not_leak_into_predictions(
    odd_prices, predict, secret, altered, shown_as
):
    original = predict(odd_prices).toArrow()
    perturbed = predict(odd_prices.withColumn(secret, expr(altered))).toArrow()
    assert sorted(map(str, original.to_pylist())) != sorted(
        map(str, perturbed.to_pylist())
    )
    assert_same_rows(original.drop(shown_as), perturbed.drop(shown_as))


@pytest.mark.parametrize("training_rows", [0, 1])
def test_predicts_charges_with_empty_or_single_row_training_set(
    odd_prices, training_rows
):
    held_out = prediction.is_held_out()
    prices_df = odd_prices.where(held_out).union(
        odd_prices.where(~held_out).limit(training_rows)
    )
    predicted = prediction.predict_charges(prices_df).toPandas()["predicted_charge"]
    assert len(predicted) > 0 and np.isfinite(np.log(predicted)).all()


@pytest.mark.parametrize("drgs", [1, 7])
def test_learns_rarest_category_of_high_cardinality_feature(spark, odd_prices, drgs):
    is_rare = col("id") < 10
    overrides = {
        "provider_ccn": col("id").cast("string"),
        "ownership": when(is_rare, "rare").otherwise((col("id") % 520).cast("string")),
        "drg_code": (col("id") % drgs).cast("string"),
        CHARGE: when(is_rare, 1000).otherwise(100) * (1 + col("id") % drgs),
    }
    template_row = odd_prices.first()
    defaults = {
        field.name: lit(template_row[field.name]).cast(field.dataType)
        for field in odd_prices.schema
    }
    predictions = prediction.predict_charges(
        spark.range(12_010).withColumns(defaults | overrides)
    ).toPandas()
    assert (predictions[CHARGE] >= 1000).any()
    assert np.allclose(predictions["predicted_charge"], predictions[CHARGE], rtol=0.1)
