"""Statistics for a scatter plot with a regression line. Rows with a missing ``x`` or ``y`` are dropped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    explode,
    expr,
    least,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import floor_divide
from tallyhouse.operators.correlation import pearson, has_variation
from tallyhouse.operators.skew import get_shuffle_task_count
from tallyhouse.session import materialize

# Number of hash buckets used as bootstrap sampling units.
BOOTSTRAP_UNITS = 4096

_DUPLICATES_PER_ROW = 100_000


def _slope(x: str, y: str) -> Column:
    return when(has_variation(x), try_divide(covar_pop(x, y), var_pop(x)))


def linear_fit(df: DataFrame, x: str, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x`` per group. The fit is null where ``x`` is constant."""
    grouped = df.dropna(subset=[x, y]).groupBy(*keys)
    return grouped.agg(
        count("*").alias("n"),
        _slope(x, y).alias("slope"),
        (avg(y) - _slope(x, y) * avg(x)).alias("intercept"),
        F.pow(pearson(x, y), 2).alias("r2"),
    )


def scatter_bins(
    df: DataFrame, x: str, y: str, x_width: int, y_width: int
) -> DataFrame:
    """Return the row ``count`` of each non-empty bin in a 2D histogram of two integer columns."""
    bin_cols = [
        floor_divide(x, x_width).alias(f"{x}_bin"),
        floor_divide(y, y_width).alias(f"{y}_bin"),
    ]
    return df.dropna(subset=[x, y]).groupBy(*bin_cols).count()


def _aggregate_sums(df: DataFrame, key: str) -> DataFrame:
    sum_cols = [F.sum(name).alias(name) for name in ("n", "x", "y", "xx", "xy")]
    return df.groupBy(key).agg(
        *sum_cols, F.min("low").alias("low"), F.max("high").alias("high")
    )


def _number_duplicates(pairs: DataFrame) -> DataFrame:
    """Add a ``copy`` index that distinguishes duplicate rows, independent of partitioning."""
    counts = pairs.groupBy("x", "y").count()
    chunks = counts.withColumn(
        "first", explode(sequence(lit(1), "count", lit(_DUPLICATES_PER_ROW)))
    )
    # A heavily duplicated row is counted in one task, so repartition its chunks to explode them in parallel.
    chunks = chunks.filter("first = 1").union(
        chunks.filter("first > 1").repartition(
            get_shuffle_task_count(pairs.sparkSession), "first"
        )
    )
    chunk_end = least("count", col("first") + _DUPLICATES_PER_ROW - 1)
    return chunks.withColumn("copy", explode(sequence("first", chunk_end)))


def _fit_bootstrap_lines(
    pairs: DataFrame, mean_x: float, mean_y: float, resamples: int, seed: int
) -> DataFrame:
    """Fit a ``slope`` and ``intercept`` on mean-centred data for each resample in which ``x`` varies."""
    bucket = pmod(xxhash64("x", "y", "copy", lit(seed)), BOOTSTRAP_UNITS)
    centred = _number_duplicates(pairs).withColumns(
        {"unit": bucket, "x": col("x") - mean_x, "y": col("y") - mean_y}
    )
    terms = centred.selectExpr(
        "unit",
        "1 AS n",
        "x",
        "y",
        "x * x AS xx",
        "x * y AS xy",
        "x AS low",
        "x AS high",
    )
    bucket_sums = materialize(
        _aggregate_sums(terms, "unit").withColumn(
            "unit", row_number().over(Window.orderBy("unit")) - 1
        )
    )
    num_buckets = bucket_sums.count()
    draws = pairs.sparkSession.range(resamples * num_buckets).select(
        (col("id") % resamples).alias("resample"),
        pmod(xxhash64("id", lit(seed)), lit(num_buckets)).alias("unit"),
    )
    resample_sums = _aggregate_sums(
        draws.join(broadcast(bucket_sums), "unit"), "resample"
    ).filter("low < high")
    fits = resample_sums.withColumn(
        "slope", expr("try_divide(xy - x * y / n, xx - x * x / n)")
    )
    return fits.select("slope", expr("(y - slope * x) / n AS intercept"))


def confidence_band(
    df: DataFrame,
    x: str,
    y: str,
    points: int = 100,
    level: float = 0.95,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Evaluate the regression line and its bootstrap confidence band at evenly spaced points across ``x``.

    Resampling individual rows would scan the data once per resample. Instead, rows are hashed into
    `BOOTSTRAP_UNITS` buckets and reduced to the sums needed for a fit. Resampling the non-empty
    buckets gives the same variance. Buckets are assigned by a hash of the row values, so the band
    does not depend on row order or file layout.
    """
    pairs = df.dropna(subset=[x, y]).select(
        col(x).cast("double").alias("x"), col(y).cast("double").alias("y")
    )
    output_columns = ["point", x, f"fitted_{y}", f"lower_{y}", f"upper_{y}"]
    row_count, min_x, max_x, mean_x, mean_y, slope = pairs.agg(
        count("*"), F.min("x"), F.max("x"), avg("x"), avg("y"), _slope("x", "y")
    ).first()
    if slope is None:
        return pairs.select(lit(0), "x", "y", "y", "y").limit(0).toDF(*output_columns)

    fits = _fit_bootstrap_lines(pairs, mean_x, mean_y, resamples, seed)
    grid_x = min_x + (max_x - min_x) * col("point") / (points - 1)
    predicted_y = mean_y + col("intercept") + col("slope") * (grid_x - mean_x)
    bounds = percentile(predicted_y, [(1 - level) / 2, (1 + level) / 2])
    by_point = fits.withColumn(
        "point", explode(sequence(lit(0), lit(points - 1)))
    ).groupBy("point")
    return (
        by_point.agg(grid_x, mean_y + slope * (grid_x - mean_x), bounds[0], bounds[1])
        .toDF(*output_columns)
        .orderBy("point")
    )
