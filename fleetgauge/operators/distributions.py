"""Histograms, kernel density estimates (KDE) and correlations of measures."""

import itertools
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import round_even
from fleetgauge.operators.selection import all_not_null
from fleetgauge.schema import MEASURES

# Values in each cell (1/64 of a bandwidth) become one weighted point at their mean. Accurate to about 0.1%.
CELLS_PER_BANDWIDTH = 64
# Kernel cutoff in bandwidths. At this distance the kernel is about 1e-18 of its peak.
KERNEL_RADIUS = 9


class Extent(NamedTuple):
    """Summary statistics for a column: non-null count, min, max and sample standard deviation."""

    values: int
    least: float | None
    greatest: float | None
    deviation: float | None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Extent":
        return cls(
            *df.agg(
                F.count(column), F.min(column), F.max(column), F.stddev_samp(column)
            ).first()
        )

    @property
    def varies(self) -> bool:
        return self.least != self.greatest

    @property
    def axis(self) -> tuple[float, float]:
        """The (start, length) of the value range. A constant column is padded by 0.5 on each side."""
        return (
            (self.least, self.greatest - self.least)
            if self.varies
            else ((self.least or 0.0) - 0.5, 1.0)
        )


def _numbers(df: DataFrame, count: int, name: str) -> DataFrame:
    return df.sparkSession.range(0, count, numPartitions=1).select(
        F.col("id").cast("int").alias(name)
    )


def histogram(
    df: DataFrame,
    column: str,
    bins: int,
    extent: Extent | None = None,
    **conditions: Column,
) -> DataFrame:
    """Count values in equal-width bins, including empty bins. The last bin includes its upper edge.

    Each of `conditions` adds a column that counts the matching rows in each bin.
    """
    extent = extent or Extent.of(df, column)
    start, length = extent.axis
    count_aggs = {
        "entries": F.count("*"),
        **{name: F.count_if(condition) for name, condition in conditions.items()},
    }
    counts_df = (
        df.filter(F.isnotnull(column))
        .groupBy(
            F.least(
                F.floor((F.col(column) - start) / length * bins), F.lit(bins - 1)
            ).alias("bin_no")
        )
        .agg(*(agg.alias(name) for name, agg in count_aggs.items()))
    )
    bin_no = F.col("bin_no")
    return (
        _numbers(df, bins if extent.values else 0, "bin_no")
        .join(counts_df, "bin_no", "left")
        .select(
            bin_no,
            (bin_no * length / bins + start).alias("bin_start"),
            ((bin_no + 1) * length / bins + start).alias("bin_end"),
            *(F.coalesce(name, F.lit(0)).alias(name) for name in count_aggs),
        )
    )


def _kernel_density(
    df: DataFrame, column: str, extent: Extent, start: float, step: float, points: int
) -> DataFrame:
    """Evaluate a Gaussian KDE (Scott's bandwidth) on a uniform grid, omitting points beyond the kernel radius.

    A single aggregation bins the values into narrow cells, and each cell contributes only to nearby grid points.
    """
    bandwidth = extent.deviation * extent.values**-0.2
    cells_df = (
        df.filter(F.isnotnull(column))
        .groupBy(
            F.floor((F.col(column) - extent.least) / bandwidth * CELLS_PER_BANDWIDTH)
        )
        .agg(F.count("*").alias("weight"), F.avg(F.col(column) - start).alias("offset"))
    )
    offset = F.col("offset")
    radius = KERNEL_RADIUS * bandwidth
    nearby_points = F.sequence(
        F.greatest(F.floor((offset - radius) / step), F.lit(0)),
        F.least(F.ceil((offset + radius) / step), F.lit(points - 1)),
    )
    kernel = F.exp(-0.5 * ((F.col("point_no") * step - offset) / bandwidth) ** 2)
    return (
        cells_df.withColumn("point_no", F.explode(nearby_points))
        .groupBy("point_no")
        .agg(
            (
                F.sum(F.col("weight") * kernel)
                / (extent.values * bandwidth * math.sqrt(math.tau))
            ).alias("density")
        )
    )


def density_curve(
    df: DataFrame, column: str, points: int = 200, bins: int = 40
) -> DataFrame:
    """Compute a KDE curve from the column's min to its max, also scaled to a histogram with `bins` bins.

    The result is empty if there are fewer than two distinct values.
    """
    extent = Extent.of(df, column)
    start, length = extent.axis
    if extent.varies:
        density_df = _kernel_density(
            df, column, extent, start, length / (points - 1), points
        )
        curve_df = (
            _numbers(df, points, "point_no")
            .join(density_df, "point_no", "left")
            .fillna(0.0, "density")
        )
    else:
        curve_df = _numbers(df, 0, "point_no").withColumn("density", F.lit(0.0))
    return curve_df.select(
        "point_no",
        (F.col("point_no") * length / (points - 1) + start).alias(column),
        "density",
        (F.col("density") * extent.values * length / bins).alias("smoothed_entries"),
    )


def smoothed_histogram(
    df: DataFrame, column: str, bins: int, **conditions: Column
) -> DataFrame:
    """Compute a histogram and add a smoothed count from the KDE at each bin's centre."""
    extent = Extent.of(df, column)
    histogram_df = histogram(df, column, bins, extent, **conditions)
    if not extent.varies:
        return histogram_df.withColumn(
            "smoothed_entries", F.col("entries").cast("double")
        )
    bin_width = extent.axis[1] / bins
    smoothed_df = _kernel_density(
        df, column, extent, extent.least + bin_width / 2, bin_width, bins
    ).select(
        F.col("point_no").alias("bin_no"),
        (F.col("density") * extent.values * bin_width).alias("smoothed_entries"),
    )
    return histogram_df.join(smoothed_df, "bin_no", "left").fillna(
        0.0, "smoothed_entries"
    )


def correlation_matrix(
    entries: DataFrame, measures: Sequence[str] = MEASURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson correlation, to two decimals, for each ordered pair of measures.

    Each pair uses the rows where both measures are non-null, and yields null if either is constant over them.
    The upper triangle is computed in a single pass and then mirrored.
    """
    pairs = list(itertools.combinations_with_replacement(measures, 2))
    stack_args = ", ".join(
        f"{pair_no}, `{a}`, `{b}`" for pair_no, (a, b) in enumerate(pairs)
    )
    upper_triangle_df = (
        entries.filter(all_not_null(by))
        .selectExpr(*by, f"stack({len(pairs)}, {stack_args}) AS (pair_no, a, b)")
        .selectExpr(*by, "pair_no", "nvl2(b, a, null) AS x", "nvl2(a, b, null) AS y")
        .groupBy(*by, "pair_no")
        .agg(
            F.count("x").alias("pair_rows"),
            F.expr("min(x) < max(x) AND min(y) < max(y)").alias("both_vary"),
            F.expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))").alias(
                "coefficient"
            ),
        )
    )
    names = F.lit([list(pair) for pair in pairs])[F.col("pair_no")]
    return upper_triangle_df.withColumn(
        "names", F.explode(F.array_distinct(F.array(names, F.reverse(names))))
    ).select(
        *by,
        F.col("names")[0].alias("measure_a"),
        F.col("names")[1].alias("measure_b"),
        "pair_rows",
        F.when(F.col("both_vary"), round_even(F.col("coefficient"), 2)).alias(
            "correlation"
        ),
    )
