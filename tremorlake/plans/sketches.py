"""Approximate aggregations using fixed-size sketches, computed in one pass without shuffling input rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from tremorlake.functions.times import format_date, format_month
from tremorlake.plans.star import Star
from tremorlake.schemas import COUNT_COLUMN

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_REGISTER_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_PERCENTS = (50, 90, 99)
# Pre-merge sketches in this many groups so that no single task has to merge every partition's sketch.
_MERGE_GROUPS = 256


def estimate_distinct_events(feed: DataFrame) -> DataFrame:
    """Count delivered rows and estimate distinct ids per request day, per month and overall (``all``)."""
    daily_sketches = (
        feed.filter(col("id") != "")
        .groupBy("request_day")
        .agg(
            count("*").alias("rows"), hll_sketch_agg("id", _REGISTER_BITS).alias("ids")
        )
    )
    periods = array(format_date("request_day"), format_month("request_day"), lit("all"))
    estimate = least(hll_sketch_estimate(hll_union_agg("ids")), F.sum("rows"))
    by_period = daily_sketches.withColumn("period", explode(periods)).groupBy("period")
    return by_period.agg(
        F.sum("rows").alias("delivered_rows"), estimate.alias("distinct_ids")
    )


def estimate_country_quantiles(star: Star) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of magnitude and depth for each country."""
    fractions = [percent / 100 for percent in _PERCENTS]
    sketches = [
        percentile_approx(name, fractions, _QUANTILE_ACCURACY).alias(name)
        for name in ("mag", "depth")
    ]
    return (
        star.events("location_id", "magnitude_id")
        .groupBy("country")
        .agg(count("*").alias(COUNT_COLUMN), *sketches)
        .unpivot(["country", COUNT_COLUMN], ["mag", "depth"], "measure", "estimates")
        .select(
            "*",
            explode(map_from_arrays(lit(list(_PERCENTS)), "estimates")).alias(
                "pct", "estimate"
            ),
        )
        .select("country", "measure", "pct", COUNT_COLUMN, "estimate")
    )


def estimate_frequent_places(feed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every place that appears in at least ``min_share`` of feed rows, and none below half that threshold.

    The frequent-items sketch is sized to keep the error in ``estimated_rows`` below ``min_share / 8`` of the row count.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(32 / min_share)
    return (
        feed.filter(col("place") != "")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(place, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        # Group by a constant so that tasks with no input do not emit empty sketches, which cannot be combined.
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("rows"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
        .select("rows", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(col("count") >= 0.75 * min_share * col("rows"))
        .select(col("item").alias("place"), col("count").alias("estimated_rows"))
    )
