"""Entry points for model fitting, similarity search and record linkage on the raw tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargemart.learning import effects, peers, prediction, regression, segments
from chargemart.warehouse.models import Models


def hospital_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose current charges into a price level per hospital and a base price per DRG."""
    return effects.fit_price_effects(
        Models.of(spark, data_dir).latest_charges
    ).factors()


def estimate_unlisted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates of what hospitals charge for DRGs they don't list, tried on hidden prices beside the real ones."""
    return effects.estimate_hidden_prices(Models.of(spark, data_dir).latest_charges)


def rating_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rating tier's log price premium over Average, controlling for DRG, state and volume."""
    return regression.rating_price_regression(Models.of(spark, data_dir).current_prices)


def predict_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the charges of held-out hospitals, treating their prices as unknown."""
    return prediction.predict_charges(Models.of(spark, data_dir).current_prices)


def predict_high_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a four- or five-star rating for each hospital, including unrated ones."""
    return prediction.predict_high_rating(Models.of(spark, data_dir).current_prices)


def cluster_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospitals into five segments by volume, charge level and markup."""
    return segments.cluster_hospitals(Models.of(spark, data_dir).latest_charges)


def similar_case_mix_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five peers with a similar case mix for each hospital, as a fairer benchmark than its state."""
    return peers.case_mix_peers(Models.of(spark, data_dir).latest_charges)


def linked_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group facility ids that share phone numbers or addresses, such as re-certified or co-located hospitals."""
    return peers.linked_facilities(Models.of(spark, data_dir).raw_hospitals)
