"""Temperature scaling (Guo et al., 2017): probability calibration with a single scale factor.

The mean log loss is convex in the inverse temperature (``sharpness``). One pass over the
documents brackets the minimum on a grid, then a few Newton steps refine it, one pass per step.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.functions.scores import subtract_max_score, label_to_index
from termtally.functions.vectors import constant_vector
from termtally.operators.reuse import create_literal_table, materialize

RESULT_SCHEMA = (
    "n_docs bigint, temperature double, loss_before double, loss_after double"
)
GRID_STEPS = 8
RELATIVE_TOLERANCE = 1e-9

# The sums of w, w * gap and w * gap^2 over a document's classes, with w = exp(sharpness * gap).
MOMENTS_SQL = """
    aggregate(
        transform(gaps, gap -> named_struct('gap', gap, 'w', exp(sharpness * gap))),
        array(0d, 0d, 0d),
        (m, c) -> array(m[0] + c.w, m[1] + c.w * c.gap, m[2] + c.w * c.gap * c.gap))
"""


@dataclass(frozen=True)
class _LossPoint:
    """The mean loss and its first two derivatives at one inverse temperature."""

    sharpness: float
    loss: float
    slope: float
    curvature: float


def _evaluate_loss(
    docs: DataFrame, inverse_temperatures: list[float]
) -> list[_LossPoint]:
    moments = F.col("moments")
    mean_gap = moments[1] / moments[0]
    points = (
        docs.withColumn("sharpness", F.explode(constant_vector(inverse_temperatures)))
        .withColumn("moments", F.expr(MOMENTS_SQL))
        .groupBy("sharpness")
        .agg(
            F.avg(F.log(moments[0]) - F.col("sharpness") * F.col("own_gap")),
            F.avg(mean_gap - F.col("own_gap")),
            F.avg(moments[2] / moments[0] - mean_gap * mean_gap),
        )
    )
    return [_LossPoint(*row) for row in sorted(points.collect())]


def _minimize_loss(docs: DataFrame, grid: list[_LossPoint]) -> _LossPoint:
    """Minimize loss by Newton's method, falling back to bisection if a step leaves the bracket."""
    if grid[-1].slope <= 0:
        return grid[-1]
    if grid[0].slope >= 0:
        return grid[0]
    low, high = next((a, b) for a, b in zip(grid, grid[1:]) if b.slope > 0)
    point = min(low, high, key=lambda endpoint: endpoint.loss)
    while high.sharpness - low.sharpness > RELATIVE_TOLERANCE * point.sharpness:
        step = -point.slope / point.curvature if point.curvature > 0 else float("inf")
        if abs(step) <= RELATIVE_TOLERANCE * point.sharpness:
            break
        target = point.sharpness + step
        if not low.sharpness < target < high.sharpness:
            target = (low.sharpness + high.sharpness) / 2
        (point,) = _evaluate_loss(docs, [target])
        low, high = (low, point) if point.slope > 0 else (point, high)
    return point


def fit_temperature(
    scored: DataFrame, min_temperature: float = 0.1, max_temperature: float = 1000.0
) -> DataFrame:
    """Return one row with the optimal ``temperature`` and the log loss before and after scaling.

    Only the ``n_docs`` documents whose actual class is a candidate are used.
    """
    gaps = scored.select(
        subtract_max_score(F.col("scores")).alias("gaps"),
        label_to_index(F.col("labels"), F.col("actual")).alias("own"),
    )
    docs = (
        materialize(gaps).dropna().select("gaps", F.get("gaps", "own").alias("own_gap"))
    )
    n_docs, widest_gap = docs.agg(F.count("*"), F.min(F.array_min("gaps"))).first()
    result = (0, None, None, None)
    if n_docs:
        ratio = (max_temperature / min_temperature) ** (1 / GRID_STEPS)
        grid = [ratio**step / max_temperature for step in range(GRID_STEPS)] + [
            1 / min_temperature
        ]
        points = {
            point.sharpness: point
            for point in _evaluate_loss(docs, sorted({1.0, *grid}))
        }
        unscaled = points[1.0]
        best = (
            _minimize_loss(docs, [points[value] for value in grid])
            if widest_gap
            else unscaled
        )
        result = (n_docs, 1 / best.sharpness, unscaled.loss, best.loss)
    return create_literal_table(scored.sparkSession, [result], RESULT_SCHEMA)
