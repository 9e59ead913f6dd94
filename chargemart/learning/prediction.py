"""Predict charges and ratings for held-out hospitals with Spark ML."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    get,
    greatest,
    least,
    lit,
    ln,
    log1p,
    md5,
    pmod,
    when,
    xxhash64,
    zip_with,
)

from chargemart.functions.expressions import sum_or_zero
from chargemart.functions.labels import area
from chargemart.operators.joins import join_lookup
from chargemart.session import checkpoint
from chargemart.warehouse.clean import CHARGE, PAIR_KEY

# Each categorical value is hashed to two buckets, so values that collide in one remain distinguishable.
_NUM_HASH_FEATURES = 1024
_NUM_FOLDS = 10
_LEAST_CHARGE, _GREATEST_CHARGE = 0.01, 1e10


def is_held_out() -> Column:
    """Return whether a hospital is in the 3/16 holdout set. The split is hash-based, so it is stable across runs."""
    return md5("provider_ccn") < "3"


def _hash_categoricals(*columns: str) -> Column:
    return array(
        *(xxhash64(lit(f"{name}{salt}"), name) for name in columns for salt in (1, 2))
    ).alias("traits")


def _fit_pipeline(
    estimator: Estimator, train_df: DataFrame, numeric_cols: Iterable[str]
) -> PipelineModel:
    """Fit a pipeline that predicts ``label`` from ``numeric_cols`` and the hashed categoricals in ``traits``."""
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="trait_flags", numFeatures=_NUM_HASH_FEATURES
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "trait_flags"], outputCol="features"
    )
    return Pipeline(stages=[hashing_tf, assembler, estimator]).fit(train_df)


def _with_drg_stats(prices: DataFrame, *aggregations: Column) -> DataFrame:
    """Add ``log_charge``, ``log_payment``, the DRG's mean log payment and any extra per-DRG ``aggregations``."""
    log_cols = {"log_charge": ln(CHARGE), "log_payment": ln("avg_medicare_payment")}
    prices = checkpoint(
        prices.drop("drg_description", "hospital_name", "city", "run_date").withColumns(
            log_cols
        )
    )
    drg_stats = prices.groupBy("drg_code").agg(
        avg("log_payment").alias("drg_log_payment"), *aggregations
    )
    return join_lookup(prices, drg_stats, ["drg_code"])


def _build_charge_features(prices: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the features for the charge model and the names of the numeric feature columns.

    The DRG is represented by its mean Medicare payment and a target encoding of its markup at other training
    hospitals, smoothed for rare DRGs. Hospitals are assigned to folds, and the encoding uses only out-of-fold (OOF)
    charges. Leave-one-out encoding would leak the label, since a row's charge could be recovered from the DRG total.
    """
    fold = col("fold")
    train_log_charge = when(col("is_known"), col("log_charge"))
    oof_charges = [
        when(fold != fold_id, train_log_charge) for fold_id in range(_NUM_FOLDS)
    ]
    prices_with_stats = _with_drg_stats(
        prices.withColumns(
            {
                "fold": pmod(F.hash("provider_ccn"), lit(_NUM_FOLDS)),
                "is_known": ~is_held_out(),
            }
        ),
        array(*map(count, oof_charges)).alias("rows_outside"),
        array(*map(sum_or_zero, oof_charges)).alias("total_outside"),
    )
    oof_count = get("rows_outside", fold)
    oof_sum = get("total_outside", fold)
    log_payment = col("log_payment")
    drg_log_payment = col("drg_log_payment")
    log_payment_ratio = ln("avg_total_payment") - log_payment
    hospital_window = Window.partitionBy("provider_ccn")
    numeric_features = {
        "log_payment": log_payment,
        "drg_log_payment": drg_log_payment,
        "drg_log_markup": (oof_sum - oof_count * drg_log_payment) / (oof_count + 1),
        "drg_rarity": 1 / (oof_count + 1),
        "hospital_payment_level": avg(log_payment - drg_log_payment).over(
            hospital_window
        ),
        "log_total_over_medicare": coalesce(log_payment_ratio, lit(0.0)),
        "lacks_total_payment": log_payment_ratio.isNull(),
        "log_discharges": log1p("total_discharges"),
        "log_hospital_volume": log1p(F.sum("total_discharges").over(hospital_window)),
    }
    features_df = prices_with_stats.withColumns(
        {**numeric_features, "area": area(col("ruca_code"))}
    ).select(
        *PAIR_KEY,
        CHARGE,
        train_log_charge.alias("label"),
        *numeric_features,
        _hash_categoricals(
            "state", "area", "ownership", "hospital_type", "overall_rating"
        ),
    )
    return checkpoint(features_df), list(numeric_features)


def predict_charges(prices: DataFrame) -> DataFrame:
    """Return the actual and predicted charge for each DRG of the held-out hospitals.

    Fits a ridge regression of log charge on DRG, payments, volume, location, ownership and rating. If the training
    set is empty, the prediction falls back to the Medicare payment.
    """
    features_df, numeric_cols = _build_charge_features(prices)
    train_df = features_df.filter("label IS NOT NULL")
    test_df = features_df.filter("label IS NULL")
    if train_df.isEmpty():
        scored = test_df.withColumn("prediction", col("log_payment"))
    else:
        scored = _fit_pipeline(
            LinearRegression(solver="normal", regParam=1e-3), train_df, numeric_cols
        ).transform(test_df)
    predicted_charge = least(
        greatest(exp("prediction"), lit(_LEAST_CHARGE)), lit(_GREATEST_CHARGE)
    )
    return scored.select(*PAIR_KEY, CHARGE, predicted_charge.alias("predicted_charge"))


def _build_rating_features(prices: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the per-hospital features for the rating model and the names of the numeric feature columns."""
    numeric_features = {
        "charge_level": avg(col("log_charge") - col("drg_log_charge")),
        "payment_level": avg(col("log_payment") - col("drg_log_payment")),
        "log_volume": log1p(F.sum("total_discharges")),
        "log_drgs": ln(count("*")),
    }
    rating = col("overall_rating")
    is_high = col("is_high")
    hospitals = (
        _with_drg_stats(prices, avg("log_charge").alias("drg_log_charge"))
        .groupBy(
            "provider_ccn",
            "ownership",
            when(rating.between(1, 5), rating >= 4).alias("is_high"),
        )
        .agg(
            F.min("state").alias("state"),
            *(expr.alias(name) for name, expr in numeric_features.items()),
        )
    )
    subset = (
        when(is_high.isNull(), "unrated").when(is_held_out(), "test").otherwise("train")
    )
    features_df = hospitals.select(
        "provider_ccn",
        subset.alias("subset"),
        is_high,
        *numeric_features,
        _hash_categoricals("state", "ownership"),
    )
    return checkpoint(features_df), list(numeric_features)


def predict_high_rating(prices: DataFrame) -> DataFrame:
    """Predict each hospital's probability of a four- or five-star rating from its prices, volume, ownership and state.

    A logistic regression is fitted to the ``train`` hospitals; ``test`` and ``unrated`` hospitals are only scored.
    Unless the training set contains both classes, every hospital gets its Laplace-smoothed rate of high ratings.
    """
    features_df, numeric_cols = _build_rating_features(prices)
    train_df = features_df.filter("subset = 'train'").withColumn(
        "label", col("is_high").cast("double")
    )
    high_count, train_count = train_df.agg(count_if("is_high"), count("*")).first()
    if 0 < high_count < train_count:
        *feature_stages, model = _fit_pipeline(
            LogisticRegression(regParam=1e-2, tol=1e-4), train_df, numeric_cols
        ).stages
        features_df = PipelineModel(feature_stages).transform(features_df)
        # Score manually: the model references the session, which is not serializable once it has observed any metrics.
        terms = zip_with(
            vector_to_array(col("features")),
            lit(model.coefficients.toArray()),
            lambda x, w: x * w,
        )
        log_odds = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
        probability = 1 / (1 + exp(-log_odds))
    else:
        probability = lit((high_count + 1) / (train_count + 2))
    return features_df.select(
        "provider_ccn", "subset", "is_high", probability.alias("high_probability")
    )
