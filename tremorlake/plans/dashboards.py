"""Dashboard aggregations and rankings over the star schema.

Names are compared exactly: ``''``, ``NA`` and ``unknown`` are treated as ordinary values. Window functions run on
aggregated counts rather than on events, unless Spark can apply a top-N limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lag,
    least,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from tremorlake.functions.geo import grid_cell, is_valid_position
from tremorlake.functions.text import ascii_lower
from tremorlake.functions.times import format_date, day_of, format_month
from tremorlake.operators.lookup import join_lookup
from tremorlake.operators.quantiles import Quantile, aggregate_with_quantiles
from tremorlake.plans.star import Star
from tremorlake.schemas import COUNT_COLUMN, DATE_COLUMN, DIMENSIONS
from tremorlake.sources.scratch import stage

# Lower bounds, in km, of the intermediate and deep depth classes.
_INTERMEDIATE_KM, _DEEP_KM = 70, 300
# Cell sizes in degrees, finest first. Each is a power of two, so fine cells roll up exactly into coarse ones.
_ZOOM_LEVELS = (0.5, 2.0, 8.0)


def count_by(events: DataFrame, *keys: Column | str) -> DataFrame:
    return events.groupBy(*keys).agg(count("*").alias(COUNT_COLUMN))


def add_region_day_counts(star: Star) -> DataFrame:
    """Return each event with the event count for its region name and day."""
    events = stage(
        star.events("time_id", "location_id").select(
            "id", day_of("time").alias(DATE_COLUMN), "region"
        )
    )
    # Join to avoid skew: a window would send a whole day of an earthquake swarm to one task.
    with_counts = join_lookup(
        events, count_by(events, DATE_COLUMN, "region"), [DATE_COLUMN, "region"]
    )
    return with_counts.select(
        "id", format_date(DATE_COLUMN).alias("date"), "region", COUNT_COLUMN
    )


def rollup_event_counts(star: Star) -> DataFrame:
    """Count events by month, country and region, with subtotals at every level. Rolled-up columns hold ``all``."""
    group_cols = ["month", "country", "region"]
    counts = count_by(
        star.events("time_id", "location_id"), _first_of_month(), "country", "region"
    )
    levels = [
        struct(
            lit(level).alias("level"),
            *(
                (col(name) if name in group_cols[:depth] else lit("all")).alias(name)
                for name in group_cols
            ),
        )
        for depth, level in enumerate(["total", *group_cols])
    ]
    # Unlike ROLLUP, this produces a grand total row even for empty input.
    zero_total = counts.sparkSession.range(1, numPartitions=1).select(
        inline(array(levels[0])), lit(0).alias(COUNT_COLUMN)
    )
    exploded = counts.withColumn("month", format_month("month")).select(
        inline(array(*levels)), COUNT_COLUMN
    )
    return (
        exploded.union(zero_total)
        .groupBy("level", *group_cols)
        .agg(F.sum(COUNT_COLUMN).alias(COUNT_COLUMN))
    )


def rank_regions_by_month(star: Star, top_n: int = 10) -> DataFrame:
    """Return each month's top (country, region) pairs by event count. Tied pairs share a rank."""
    counts = count_by(
        star.events("time_id", "location_id"), _first_of_month(), "country", "region"
    )
    ranked = counts.withColumn(
        "region_rank",
        F.rank().over(Window.partitionBy("month").orderBy(desc(COUNT_COLUMN))),
    )
    return ranked.filter(col("region_rank") <= top_n).withColumn(
        "month", format_month("month")
    )


def count_by_country_day(star: Star) -> DataFrame:
    """Count events per country and day, zero-filling missing days between the first and last event overall."""
    counts = stage(
        count_by(
            star.events("time_id", "location_id"),
            "country",
            day_of("time").alias(DATE_COLUMN),
        )
    )
    date_range = counts.agg(sequence(F.min(DATE_COLUMN), F.max(DATE_COLUMN))).scalar()
    countries = counts.select("country").distinct().withColumn("span", date_range)
    date_spine = countries.select("country", explode("span").alias(DATE_COLUMN))
    return date_spine.join(counts, ["country", DATE_COLUMN], "left").fillna(
        {COUNT_COLUMN: 0}
    )


def compute_country_daily_trend(star: Star) -> DataFrame:
    """Return :func:`count_by_country_day` with a seven-day moving average and a running total."""
    country_window = Window.partitionBy("country").orderBy(DATE_COLUMN)
    return count_by_country_day(star).withColumns(
        {
            "avg_7d": avg(COUNT_COLUMN).over(country_window.rowsBetween(-6, 0)),
            "running_total": F.sum(COUNT_COLUMN).over(country_window),
        }
    )


def compute_country_month_share(star: Star) -> DataFrame:
    """Compute each country's share of monthly events and its growth over the previous calendar month."""
    counts = count_by(
        star.events("time_id", "location_id"), _first_of_month(), "country"
    )
    country_window = Window.partitionBy("country").orderBy("month")
    is_consecutive = lag("month").over(country_window) == add_months("month", -1)
    return counts.select(
        format_month("month").alias("month"),
        "country",
        COUNT_COLUMN,
        _share_within("month").alias("share"),
        when(is_consecutive, lag(COUNT_COLUMN).over(country_window))
        .otherwise(0)
        .alias("previous_count"),
    ).withColumn(
        "growth",
        try_divide(col(COUNT_COLUMN) - col("previous_count"), "previous_count"),
    )


def weekday_hour_heatmap(star: Star) -> DataFrame:
    """Count events per stored weekday and hour, with each hour's share of the weekday total."""
    counts = count_by(star.events("time_id"), "day_of_week", "hour")
    return counts.withColumn("weekday_share", _share_within("day_of_week"))


def build_magnitude_histogram(star: Star) -> DataFrame:
    """Build a histogram per magnitude scale, with a bin width of 0.5 and a cumulative count at or above each bin."""
    mag = col("mag")
    # FLOOR returns a bigint. A double too large for that is already a whole number.
    bin_start = when(F.abs(mag) < 2.0**52, floor(mag * 2) / 2).otherwise(mag)
    counts = (
        count_by(star.events("magnitude_id"), "mag_type", bin_start.alias("bin_start"))
        .groupBy(ascii_lower(col("mag_type")).alias("mag_scale"), "bin_start")
        .agg(F.sum(COUNT_COLUMN).alias(COUNT_COLUMN))
    )
    cumulative_window = Window.partitionBy("mag_scale").orderBy(desc("bin_start"))
    return counts.withColumn("at_or_above", F.sum(COUNT_COLUMN).over(cumulative_window))


def country_depth_profile(star: Star) -> DataFrame:
    """Count each country's events by depth class, with the exact median depth and the maximum magnitude."""
    events = stage(
        star.events("location_id", "magnitude_id").select(
            "id", "country", "depth", "mag"
        )
    )
    depth = col("depth")
    profile = aggregate_with_quantiles(
        events,
        ["country"],
        {"median_depth": Quantile("depth", 0.5)},
        count("*").alias(COUNT_COLUMN),
        count_if(depth < _INTERMEDIATE_KM).alias("shallow"),
        count_if((depth >= _INTERMEDIATE_KM) & (depth < _DEEP_KM)).alias(
            "intermediate"
        ),
        count_if(depth >= _DEEP_KM).alias("deep"),
        F.max("mag").alias("max_mag"),
    )
    return profile.select(
        "country",
        COUNT_COLUMN,
        "shallow",
        "intermediate",
        "deep",
        "median_depth",
        "max_mag",
    )


def get_strongest_events(star: Star, top_n: int = 10) -> DataFrame:
    """Return each country's top events by magnitude. Ties are broken by earliest time, then smallest id."""
    rank = row_number().over(
        Window.partitionBy("country").orderBy(desc("mag"), "time", "id")
    )
    ranked = star.events(*DIMENSIONS).select(
        "country",
        rank.alias("event_rank"),
        "id",
        "time",
        "mag",
        "mag_type",
        "depth",
        "place",
    )
    return ranked.filter(col("event_rank") <= top_n)


def compute_grid_density(star: Star) -> DataFrame:
    """Compute the event count, maximum magnitude and released energy per grid cell at three zoom levels."""
    finest_cell_deg = _ZOOM_LEVELS[0]
    # The Gutenberg-Richter energy relation, in joules.
    energy = F.pow(10.0, 1.5 * col("mag") + 4.8)
    cells = (
        star.events("location_id", "magnitude_id")
        .filter(is_valid_position())
        .withColumns(grid_cell(finest_cell_deg))
        .groupBy("lat_cell", "lon_cell")
        .agg(
            count("*").alias("events"),
            F.max("mag").alias("mag"),
            F.sum(energy).alias("energy"),
        )
        .withColumn("cell_deg", explode(lit(list(_ZOOM_LEVELS))))
    )
    scale = finest_cell_deg / col("cell_deg")
    cell_keys = [
        floor(col(name) * scale).cast("int").alias(name)
        for name in ("lat_cell", "lon_cell")
    ]
    return cells.groupBy("cell_deg", *cell_keys).agg(
        F.sum("events").alias(COUNT_COLUMN),
        F.max("mag").alias("max_mag"),
        F.sum("energy").alias("energy_joules"),
    )


def sample_events_by_country(
    star: Star, per_country: int = 50, seed: int = 0
) -> DataFrame:
    """Sample events uniformly within each country, with weights that sum to the country's event count.

    Rows are selected by a hash of the id, so the sample is deterministic regardless of row order.
    """
    events = stage(
        star.events("location_id").select("id", "country", "latitude", "longitude")
    )
    sample_window = Window.partitionBy("country").orderBy(
        xxhash64(lit(seed), "id"), "id"
    )
    sampled = events.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= per_country
    )
    weight = col(COUNT_COLUMN) / least(COUNT_COLUMN, lit(per_country))
    return sampled.join(count_by(events, "country"), "country").select(
        *events.columns, weight.alias("weight")
    )


def _first_of_month() -> Column:
    return trunc(day_of("time"), "month").alias("month")


def _share_within(partition_col: str) -> Column:
    return col(COUNT_COLUMN) / F.sum(COUNT_COLUMN).over(
        Window.partitionBy(partition_col)
    )
