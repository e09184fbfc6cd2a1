"""Estimate each farm's persistent moisture bias, controlling for daily regional conditions.

A daily mean is modelled as a level for the region and day plus an offset for the farm, by least
squares with a unit ridge penalty on the offsets. A plain difference from the regional average
would be biased, because farms report on different days.

Eliminating the levels leaves one linear system per region, `A offsets = b`, where for a farm
with n days

    (A v)[farm] = (n + 1) v[farm] - the sum over its days of the region's mean of v that day
    b[farm] = the sum over its days of its deviations from the region's mean moisture that day

All regions are solved together with the conjugate gradient method. The preconditioner divides by
n + 1 and centres the result, since a region's offsets have zero mean. The solver is matrix-free:
multiplying by `A` takes one aggregation by day and one by farm. The rows of `A` sum to one and are
negative off the diagonal, so the largest residual bounds the error in every offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    explode,
    lit,
    try_divide,
    zeroifnull,
)

from furrow.functions.numbers import nan_to_null
from furrow.operators.daily import filter_finite_means
from furrow.operators.relational import lookup
from furrow.session import checkpoint, materialise

_FARM_KEY = ("farm_id", "region")


def farm_moisture_offsets(
    daily_soil: DataFrame, tolerance: float = 0.005, max_steps: int = 500
) -> DataFrame:
    """Estimate each farm's `moisture_offset` to within `tolerance`.

    A negative offset means the farm is drier than its region. All offsets in a region are null if
    its values are large enough to overflow when squared.
    """
    farm_days = checkpoint(
        filter_finite_means(daily_soil).select(
            *_FARM_KEY, "date", col("reading_value_mean").alias("value")
        )
    )
    initial_state = (
        _sum_deviations(farm_days, collect_list("date").alias("dates"))
        .withColumnRenamed("deviations", "residual")
        .withColumns(dict.fromkeys(["offset", "direction", "product"], lit(0.0)))
    )
    state = _conjugate_gradient_step(initial_state)
    for _ in range(max_steps):
        if state.where(F.abs(nan_to_null(col("residual"))) > tolerance).isEmpty():
            return state.select(
                *_FARM_KEY,
                array_size("dates").cast("bigint").alias("observed_days"),
                nan_to_null(col("offset")).alias("moisture_offset"),
            )
        state = _conjugate_gradient_step(_with_matrix_vector_product(state))
    raise ArithmeticError(f"the offsets did not settle within {max_steps} steps")


def _sum_deviations(farm_days: DataFrame, *aggregates: Column) -> DataFrame:
    """Sum the deviations of each farm's `value` from the daily regional mean."""
    regional_means = farm_days.groupBy("region", "date").agg(
        avg("value").alias("level")
    )
    return (
        lookup(farm_days, regional_means, ["region", "date"], "inner")
        .groupBy(*_FARM_KEY)
        .agg(F.sum(col("value") - col("level")).alias("deviations"), *aggregates)
    )


def _with_matrix_vector_product(state: DataFrame) -> DataFrame:
    """Add the `product` of `A` and the search `direction`."""
    direction = col("direction")
    farm_days = state.select(
        *_FARM_KEY, explode("dates").alias("date"), direction.alias("value")
    )
    return state.join(_sum_deviations(farm_days), list(_FARM_KEY)).withColumn(
        "product", direction + col("deviations")
    )


def _conjugate_gradient_step(state: DataFrame) -> DataFrame:
    """Run one iteration, updating each region's offsets, residuals and search `direction`."""
    residual = col("residual")
    direction = col("direction")
    product = col("product")
    preconditioner = array_size("dates") + 1

    def weighted_dot(left: Column, right: Column) -> Column:
        return F.sum(left * right / preconditioner)

    # Expand sums over the next residual in terms of the current vectors to aggregate only once.
    sq_norm = weighted_dot(residual, residual)
    step = zeroifnull(
        try_divide(F.sum(direction * residual), F.sum(direction * product))
    )
    next_sq_norm = (
        sq_norm
        - 2 * step * weighted_dot(residual, product)
        + step * step * weighted_dot(product, product)
    )
    state = checkpoint(state)
    region_scalars = state.groupBy("region").agg(
        step.alias("step"),
        zeroifnull(try_divide(next_sq_norm, sq_norm)).alias("momentum"),
        (avg(residual / preconditioner) - step * avg(product / preconditioner)).alias(
            "centre"
        ),
        # Residuals have zero mean except for rounding error, which a centred direction cannot fix.
        (avg(residual) - step * avg(product)).alias("rounding"),
    )
    next_residual = residual - col("step") * product
    next_direction = (
        next_residual / preconditioner - col("centre") + col("momentum") * direction
    )
    return materialise(
        lookup(state, region_scalars, ["region"]).select(
            *_FARM_KEY,
            "dates",
            (next_residual - col("rounding")).alias("residual"),
            (col("offset") + col("step") * direction).alias("offset"),
            next_direction.alias("direction"),
        )
    )
