"""Star schema transformations: split events into a fact table and three dimensions, and join them back."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when, zeroifnull

from tremorlake.functions.times import (
    calendar_parts,
    day_of,
    collect_distinct_days,
    is_in_days,
)
from tremorlake.operators.lookup import join_lookup
from tremorlake.operators.ordering import add_row_numbers
from tremorlake.schemas import (
    DATE_COLUMN,
    DIM_MAGNITUDE,
    DIM_TIME,
    DIMENSIONS,
    FACT,
    STAR_TABLES,
    Table,
)

KEY_ORDER = ("time", "id")
"""Sort order for assigning surrogate keys, so that daily loads produce the same keys as a single backfill."""


@dataclass(frozen=True)
class Star:
    """The four star schema tables. Foreign keys are not enforced: a fact may reference a missing or shared row.

    A table may have ``event_date``: the date shared by all of a row's events, or null if there is no single date.
    """

    tables: Mapping[Table, DataFrame]

    @classmethod
    def of(cls, read_table: Callable[[Table], DataFrame]) -> Star:
        return cls({table: read_table(table) for table in STAR_TABLES})

    def __getitem__(self, table: Table) -> DataFrame:
        return self.tables[table].drop(DATE_COLUMN)

    def dimension(self, key: str) -> DataFrame:
        """Return the dimension referenced by the foreign key ``key``, with ``id`` renamed to ``key``."""
        return self[DIMENSIONS[key]].withColumnRenamed("id", key)

    def during(self, condition: Column) -> Star:
        """Return a star with the time dimension filtered by ``condition``. Facts for other times no longer join to it.

        Tables with ``event_date`` are pruned to the matching dates, plus rows with a null date.
        """
        tables = {**self.tables, DIM_TIME: self.tables[DIM_TIME].filter(condition)}
        if dated_tables := [
            table for table, df in tables.items() if DATE_COLUMN in df.columns
        ]:
            date_filter = col(DATE_COLUMN).isNull() | is_in_days(
                DATE_COLUMN, collect_distinct_days(tables[DIM_TIME], "time")
            )
            tables |= {
                table: tables[table].filter(date_filter) for table in dated_tables
            }
        return Star(tables)

    def without_days(self, days: Iterable[date]) -> Star:
        return self.during(
            ~is_in_days(
                DATE_COLUMN if DATE_COLUMN in self.tables[DIM_TIME].columns else "time",
                days,
            )
        )

    def events(self, *keys: str) -> DataFrame:
        """Inner join the fact table to the dimensions referenced by ``keys``.

        Dimensions have as many rows as the fact table, so no broadcast hint is used.
        """
        return reduce(
            lambda joined, key: joined.join(self.dimension(key), key), keys, self[FACT]
        )


def add_fact_dates(facts: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Add ``event_date`` to facts from the time dimension, or null if no row matches."""
    return facts.join(
        time_dim.select(col("id").alias("time_id"), day_of("time").alias(DATE_COLUMN)),
        "time_id",
        "left",
    )


def add_dimension_dates(
    dimension_df: DataFrame, facts: DataFrame, key: str
) -> DataFrame:
    """Add the ``event_date`` shared by all ``facts`` referencing each dimension row, or null if there is no single date."""
    has_single_date = (F.min(DATE_COLUMN) == F.max(DATE_COLUMN)) & (
        count(DATE_COLUMN) == count("*")
    )
    dates_by_id = facts.groupBy(col(key).alias("id")).agg(
        when(has_single_date, F.min(DATE_COLUMN)).alias(DATE_COLUMN)
    )
    return dimension_df.join(dates_by_id, "id", "left")


def get_pending_events(raw: DataFrame, star: Star) -> DataFrame:
    """Return raw events for days not yet loaded into the star schema."""
    return raw.filter(~_is_on_loaded_day(star))


def get_late_events(raw: DataFrame, star: Star) -> DataFrame:
    """Return late-arriving raw events: those missing from the fact table although their day is already loaded."""
    return raw.filter(_is_on_loaded_day(star)).join(star[FACT], "id", "left_anti")


def _is_on_loaded_day(star: Star) -> Column:
    return is_in_days("time", collect_distinct_days(star[DIM_TIME], "time"))


def get_max_keys(
    star: Star, lower_bounds: Mapping[str, int] | None = None
) -> dict[str, int]:
    """Return the maximum of each surrogate key across its dimension and the fact table, or 0 if there is none.

    ``lower_bounds`` must be key values already in use. They let the scan use Parquet statistics to skip files
    that contain only smaller keys.
    """
    key_dfs = [
        star[FACT].select(*DIMENSIONS),
        *(star.dimension(key).select(key) for key in DIMENSIONS),
    ]
    if lower_bounds:
        key_dfs = [
            df.filter(
                " OR ".join(f"{key} >= {lower_bounds[key]}" for key in df.columns)
            )
            for df in key_dfs
        ]
    all_keys = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), key_dfs
    )
    return (
        all_keys.agg(*(zeroifnull(F.max(key)).alias(key) for key in DIMENSIONS))
        .first()
        .asDict()
    )


def offset_surrogate_keys(
    numbered_df: DataFrame, max_keys: Mapping[str, int]
) -> DataFrame:
    """Replace the 1-based ``number`` column with the three surrogate keys, offset by ``max_keys``."""
    return numbered_df.withColumns(
        {key: col("number") + offset for key, offset in max_keys.items()}
    ).drop("number")


def assign_surrogate_keys(events: DataFrame, star: Star) -> DataFrame:
    """Assign surrogate keys that continue the existing key sequences without gaps."""
    return offset_surrogate_keys(
        add_row_numbers(events, KEY_ORDER, "number"), get_max_keys(star)
    )


def project_star_table(events: DataFrame, table: Table) -> DataFrame:
    """Project geocoded events with surrogate keys onto one star schema table, including ``event_date``.

    Keys are assigned before the events are split, so the fact table needs no key lookup joins.
    """
    key = next(
        (key for key, dimension in DIMENSIONS.items() if dimension == table), "id"
    )
    derived_columns = calendar_parts(col("time")) if table == DIM_TIME else {}
    return events.withColumns({**derived_columns, DATE_COLUMN: day_of("time")}).select(
        col(key).alias("id"), *table.attributes, DATE_COLUMN
    )


def denormalize_star(star: Star) -> DataFrame:
    """Inner join facts to all dimensions, returning fact columns, then dimension attributes, then the three keys."""
    measures = [name for name in FACT.columns if name not in DIMENSIONS]
    attributes = [name for table in DIMENSIONS.values() for name in table.attributes]
    return star.events(*DIMENSIONS).select(*measures, *attributes, *DIMENSIONS)


def distinct_magnitudes(star: Star) -> DataFrame:
    """Deduplicate the magnitude dimension, keeping the lowest id per group and the group size as ``group_rows``."""
    groups = star[DIM_MAGNITUDE].groupBy(*DIM_MAGNITUDE.attributes)
    deduplicated_dim = groups.agg(
        F.min("id").alias("id"), count("*").alias("group_rows")
    )
    return deduplicated_dim.select(*DIM_MAGNITUDE.columns, "group_rows")


def remap_magnitude_keys(star: Star, deduplicated_dim: DataFrame) -> DataFrame:
    """Remap each fact's ``magnitude_id`` to its row in ``deduplicated_dim``, leaving unmatched keys unchanged."""
    # Join on a struct for null-safe equality, which plain columns do not provide.
    join_key = struct(*DIM_MAGNITUDE.attributes).alias("content")
    key_mapping = join_lookup(
        star.dimension("magnitude_id").select("magnitude_id", join_key),
        deduplicated_dim.select(join_key, col("id").alias("survivor"), "group_rows"),
        ["content"],
    )
    remapped_columns = {
        "old_magnitude_id": col("magnitude_id"),
        "magnitude_id": coalesce("survivor", "magnitude_id"),
        "group_rows": zeroifnull("group_rows"),
    }
    remapped_facts = (
        star[FACT]
        .join(key_mapping, "magnitude_id", "left")
        .withColumns(remapped_columns)
    )
    return remapped_facts.select(*FACT.columns, "old_magnitude_id", "group_rows")
