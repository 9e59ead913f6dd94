"""Segment hospitals by pricing profile using k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
)

from chargemart.session import checkpoint
from chargemart.warehouse.clean import CHARGE

FEATURES = ("log_volume", "log_charge", "log_markup")

# Averaging identical log values leaves rounding errors of this order, which standardisation must not amplify.
_NOISE_TOLERANCE = 1e-13


def _build_hospital_profiles(prices: DataFrame) -> DataFrame:
    return prices.groupBy("provider_ccn").agg(
        log1p(F.sum("total_discharges")).alias("log_volume"),
        avg(ln(CHARGE)).alias("log_charge"),
        avg(ln(CHARGE) - ln("avg_medicare_payment")).alias("log_markup"),
    )


def _standardise_features(hospitals: DataFrame) -> DataFrame:
    """Add ``point``, an array of the features' z-scores, with 0 for constant features."""
    moments = hospitals.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    z_scores = (
        (col(name) - mean) / stddev if (stddev or 0) > _NOISE_TOLERANCE else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
    )
    return hospitals.withColumn("point", array(*z_scores))


def _nearest_centroid(centres: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the squared ``distance`` from ``point`` to the nearest centroid, and its ``segment``."""

    def distance_struct(segment: int, centre: Sequence[float]) -> Column:
        distance = sum(
            (col("point")[axis] - float(value)) ** 2
            for axis, value in enumerate(centre)
        )
        return struct(distance.alias("distance"), lit(segment).alias("segment"))

    return array_min(
        array(
            *(
                distance_struct(segment, centre)
                for segment, centre in enumerate(centres)
            )
        )
    )


def cluster_hospitals(
    prices: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster the hospitals of a cleaned run by volume, charge level and markup; return those features and segments."""
    points = _standardise_features(checkpoint(_build_hospital_profiles(prices)))
    if points.isEmpty():
        return points.select("provider_ccn", *FEATURES, lit(0).alias("segment"))
    vectors = points.select(array_to_vector(col("point")).alias("features"))
    # Use the row solver: the block solver, which Spark would choose, crashes on a single hospital.
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.02, solver="row").fit(
        vectors
    )
    centres = [
        centre
        for centre, size in zip(
            model.clusterCenters(), model.summary.clusterSizes, strict=False
        )
        if size
    ]

    # With few distinct hospitals k-means can leave clusters empty; reseed each with the point farthest from a centroid.
    while len(centres) < num_segments:
        distance, point = points.agg(
            F.max(struct(_nearest_centroid(centres)["distance"], "point"))
        ).first()[0]
        if distance <= _NOISE_TOLERANCE**2:
            break
        centres.append(point)
    return points.select(
        "provider_ccn",
        *FEATURES,
        _nearest_centroid(centres)["segment"].alias("segment"),
    )
