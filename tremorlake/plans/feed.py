"""Parse the feed's text fields into typed, validated rows.

A *fetch* is one response to the request for one day. A row is *out of window* if its time is well-formed but falls
on another day. The feed's window is end-inclusive, so an event at midnight is also returned for the previous day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tremorlake.functions.text import non_empty, parse_number, parse_time
from tremorlake.functions.times import day_of
from tremorlake.operators.constraints import Constraints
from tremorlake.schemas import (
    DOUBLE,
    FEED_COLUMNS,
    FETCH_KEYS,
    RAW,
    STRING,
    TIMESTAMP,
    Field,
    get_feed_column,
)

_PARSERS = {STRING: non_empty, DOUBLE: parse_number, TIMESTAMP: parse_time}


def get_latest_fetches(feed: DataFrame) -> DataFrame:
    """Return the rows of the latest fetch for each request day."""
    latest = feed.groupBy("request_day").agg(F.max("fetched_at").alias("fetched_at"))
    # Safe to broadcast: one small row per calendar day, regardless of feed size.
    return feed.join(broadcast(latest), list(FETCH_KEYS), "left_semi").select(
        *feed.columns
    )


def drop_out_of_window_rows(feed: DataFrame) -> DataFrame:
    """Drop out-of-window rows. Rows with a missing or malformed time are kept so the load can report them."""
    return feed.filter(~_is_out_of_window(parse_time(col("time"))))


def count_latest_fetch_rows(feed: DataFrame) -> DataFrame:
    """Count the rows of each request day's latest fetch. ``kept_rows`` excludes out-of-window rows and may be 0."""
    counts = feed.groupBy(*FETCH_KEYS).agg(
        count_if(~_is_out_of_window(parse_time(col("time")))).alias("kept_rows")
    )
    latest = counts.groupBy("request_day").agg(
        F.max(struct(*FETCH_KEYS, "kept_rows")).alias("fetch")
    )
    return latest.select("fetch.*")


def normalize(feed: DataFrame) -> DataFrame:
    """Replace the feed fields with the raw table's typed columns. Missing or malformed values become null."""
    return feed.select(*_get_passthrough_columns(feed), *_parse_columns())


def validate_feed(feed: DataFrame, keep_text: bool = False) -> DataFrame:
    """Parse the feed like :func:`normalize`, adding the out-of-window flag ``stray`` and ``violations``.

    ``violations`` lists the raw table constraints that the row fails, or is null if there are none.
    ``keep_text`` adds the original, unparsed fields in the struct ``text``.
    """
    constraints = _build_raw_constraints()
    return (
        _parse_keeping_text(
            feed.withColumn("text", struct(*FEED_COLUMNS)) if keep_text else feed
        )
        .withColumns(
            {
                "stray": _is_out_of_window(col("time")),
                "violations": when(~constraints.kept(), constraints.violations()),
            }
        )
        .drop(*map(_given, RAW.fields))
    )


def filter_valid_rows(feed: DataFrame) -> DataFrame:
    """Return the typed rows that satisfy the raw table constraints, including out-of-window rows."""
    # A filter would be pushed below the parsing, which would then run twice, and the optimiser would infer a predicate
    # for every combination of column aliases. Exploding zero or one element drops the same rows without pushdown.
    one_if_valid = explode(when(_build_raw_constraints().kept(), array(lit(1))))
    return (
        _parse_keeping_text(feed)
        .withColumn("_valid", one_if_valid)
        .select(*_get_passthrough_columns(feed), *RAW.columns)
    )


def explode_violations(validated: DataFrame) -> DataFrame:
    """Return one row for each field of the validated rows that violates a raw table constraint."""
    return validated.select("request_day", "fetched_at", "id", inline("violations"))


def _build_raw_constraints() -> Constraints:
    return Constraints(RAW.fields, text_of=lambda field: col(_given(field)))


def _parse_keeping_text(feed: DataFrame) -> DataFrame:
    text_cols = [
        non_empty(col(get_feed_column(field))).alias(_given(field))
        for field in RAW.fields
    ]
    return feed.select(*_get_passthrough_columns(feed), *_parse_columns(), *text_cols)


def _parse_columns() -> list[Column]:
    parsed_cols = {
        field.name: _PARSERS[field.type](col(get_feed_column(field)))
        for field in RAW.fields
    }
    # Whole-stage codegen fuses the 22 parsers into one method that the JVM JIT-compiles late or, above 8 KB, never. A
    # no-op lambda excludes the projection from whole-stage codegen, so Spark generates it as many small methods.
    parsed_cols["id"] = aggregate(array(), parsed_cols["id"], lambda acc, _: acc)
    return [value.alias(name) for name, value in parsed_cols.items()]


def _get_passthrough_columns(feed: DataFrame) -> list[str]:
    return [name for name in feed.columns if name not in FEED_COLUMNS]


def _given(field: Field) -> str:
    return f"_given_{field.name}"


def _is_out_of_window(event_time: Column) -> Column:
    return (day_of(event_time) != col("request_day")).eqNullSafe(True)
