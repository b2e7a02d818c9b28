"""Model evaluation as aggregates over prediction tables.

Every metric is one aggregate pass; nothing is collected row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_matrix(pred: DataFrame, actual: str = "actual", predicted: str = "predicted",
                     classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Counts by (actual, predicted) over the class grid, zero cells included, plus accuracy.

    One aggregate of conditional counts, reshaped with ``stack``: no join
    against a grid of classes is needed.
    """
    a, p = F.col(actual), F.col(predicted)
    aggs = [F.count(F.lit(1)).alias("_total"), F.count_if(a == p).alias("_hits")]
    cells = []
    for i, x in enumerate(classes):
        for j, y in enumerate(classes):
            aggs.append(F.count_if((a == x) & (p == y)).alias(f"c{i}_{j}"))
            cells.append(f"{int(x)}, {int(y)}, c{i}_{j}")
    wide = pred.agg(*aggs)
    stacked = wide.selectExpr(f"stack({len(cells)}, {', '.join(cells)}) as (actual, predicted, n)",
                              "_total", "_hits")
    return stacked.select(F.col("actual").cast("int"), F.col("predicted").cast("int"),
                          F.col("n").cast("long"),
                          F.try_divide(F.col("_hits").cast("double"), F.col("_total")).alias("accuracy"))


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, RMSE, R² (1 - SSE/SST) and mean absolute error, in one pass."""
    y, f = F.col(label), F.col(prediction)
    err = y - f
    return pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.var_pop(y) * F.count(y))).alias("r2"),
        F.avg(F.abs(err)).alias("mae"))


def nearest_centre(features: Column, centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """Index of the nearest centre (lowest index on ties) and the squared distance to it.

    ``features`` is an ``array<double>`` column.  The centres are a small
    literal (k arrays of the feature width); the distances are computed with
    array functions, so the generated code does not grow with k or the width.
    """
    lit_centres = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    dists = F.transform(lit_centres, lambda c: F.aggregate(
        F.zip_with(features, c, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v))
    best = F.array_min(dists)
    return (F.array_position(dists, best) - 1).cast("int"), best
