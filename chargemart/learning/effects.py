"""Model log charge as a hospital effect ``h`` (price level) plus a DRG effect ``d`` (base price).

The fit is least squares with an L2 penalty on ``h``, which shrinks hospitals with few charges towards the
average. Given ``d``, a hospital's ``h`` is ``sum(log charge - d) / (row count + 1)``.
Substituting this back gives a linear system in ``d`` alone, whose size is independent of the number of hospitals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, exp, lit, ln

from chargemart.errors import ConvergenceError
from chargemart.functions.expressions import sum_or_zero
from chargemart.functions.labels import surrogate_key
from chargemart.operators.joins import join_lookup
from chargemart.session import checkpoint
from chargemart.warehouse.clean import CHARGE, PAIR_KEY

_RELATIVE_ERROR = 1e-12


@dataclass(frozen=True)
class PriceEffects:
    """Fitted effects: ``h`` by ``provider_ccn`` and ``d`` by ``drg_code``, each with its ``charge_rows`` count."""

    hospitals: DataFrame
    drgs: DataFrame

    def factors(self) -> DataFrame:
        """Return the effects as multiplicative factors: relative to the average for hospitals, in dollars for DRGs."""
        hospital_factors = self.hospitals.select(
            lit("hospital"), "provider_ccn", "charge_rows", exp("h")
        )
        drg_factors = self.drgs.select(lit("drg"), "drg_code", "charge_rows", exp("d"))
        return hospital_factors.union(drg_factors).toDF(
            "kind", "code", "charge_rows", "factor"
        )

    def estimate(self, pairs: DataFrame) -> DataFrame:
        """Add an ``estimated_charge`` to each hospital-DRG pair. Unseen hospitals and DRGs get the average effect."""
        mean_drg_effect = self.drgs.agg(avg("d")).scalar()
        log_charge = coalesce("h", lit(0.0)) + coalesce("d", mean_drg_effect, lit(0.0))
        return (
            join_lookup(pairs, self.drgs.select("drg_code", "d"), ["drg_code"], "left")
            .join(self.hospitals.select("provider_ccn", "h"), "provider_ccn", "left")
            .select(*pairs.columns, exp(log_charge).alias("estimated_charge"))
        )


def _residualize_by_hospital(df: DataFrame, value_col: str) -> DataFrame:
    """Subtract each hospital's shrunk mean from ``value_col`` and sum the residuals per DRG as ``remainder``."""
    hospital_window = Window.partitionBy("provider_ccn")
    shrunk_mean = F.sum(value_col).over(hospital_window) / (
        count("*").over(hospital_window) + 1
    )
    return (
        df.withColumn("remainder", col(value_col) - shrunk_mean)
        .groupBy("drg_code")
        .agg(count("*").alias("charge_rows"), F.sum("remainder").alias("remainder"))
    )


def _solve_drg_effects(log_charges: DataFrame, max_steps: int) -> DataFrame:
    """Solve for ``d`` by conjugate gradient, preconditioned by each DRG's row count.

    All vectors are stored as DataFrame columns, and each iteration makes one pass over the data.
    """
    residual = col("residual")
    direction = col("direction")
    remainder = col("remainder")
    scaled_residual = residual / col("charge_rows")

    def sum_column(df: DataFrame, column: Column) -> float:
        return df.agg(sum_or_zero(column)).first()[0]

    initial = _residualize_by_hospital(log_charges, "log_charge").withColumnRenamed(
        "remainder", "residual"
    )
    state = checkpoint(
        initial.withColumns({"d": lit(0.0), "direction": scaled_residual})
    )
    error = initial_error = sum_column(state, residual * scaled_residual)
    for _ in range(max_steps):
        if error <= initial_error * _RELATIVE_ERROR**2:
            return state.select("drg_code", "charge_rows", "d")
        joined = join_lookup(
            log_charges, state.select("drg_code", "direction"), ["drg_code"]
        )
        state = checkpoint(
            state.join(
                _residualize_by_hospital(joined, "direction").drop("charge_rows"),
                "drg_code",
            )
        )
        step = error / sum_column(state, direction * remainder)
        state = state.withColumns(
            {"d": col("d") + step * direction, "residual": residual - step * remainder}
        )
        prev_error = error
        error = sum_column(state, residual * scaled_residual)
        state = state.withColumn(
            "direction", scaled_residual + error / prev_error * direction
        ).drop("remainder")
    raise ConvergenceError(f"the price effects did not converge in {max_steps} steps")


def fit_price_effects(prices: DataFrame, max_steps: int = 500) -> PriceEffects:
    """Fit hospital and DRG effects to a cleaned run, which has one positive charge per hospital and DRG.

    Raises ``ConvergenceError`` if the fit does not converge within ``max_steps`` iterations. About a dozen is typical.
    """
    log_charges = checkpoint(prices.select(*PAIR_KEY, ln(CHARGE).alias("log_charge")))
    # Every iteration uses a window over hospitals, so repartition once and cache to avoid repeated shuffles.
    by_hospital = (
        log_charges.repartition("provider_ccn")
        .sortWithinPartitions("provider_ccn")
        .persist()
    )
    try:
        drgs = _solve_drg_effects(by_hospital, max_steps)
    finally:
        by_hospital.unpersist()
    hospital_effect = F.sum(col("log_charge") - col("d")) / (count("*") + 1)
    hospitals = (
        join_lookup(log_charges, drgs.select("drg_code", "d"), ["drg_code"])
        .groupBy("provider_ccn")
        .agg(count("*").alias("charge_rows"), hospital_effect.alias("h"))
    )
    return PriceEffects(hospitals, drgs)


def estimate_hidden_prices(prices: DataFrame) -> DataFrame:
    """Hold out an eighth of a cleaned run's hospital-DRG pairs and estimate their charges from a fit to the rest."""
    is_held_out = surrogate_key(*map(col, PAIR_KEY)) < "2"
    prices = checkpoint(prices.select(*PAIR_KEY, CHARGE))
    return fit_price_effects(prices.filter(~is_held_out)).estimate(
        prices.filter(is_held_out)
    )
