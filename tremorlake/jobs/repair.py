"""Import a star schema that has no foreign key constraints, handling orphaned facts and shared dimension rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    when,
)

from tremorlake.concurrency import run_concurrently
from tremorlake.functions.times import day_of
from tremorlake.jobs.report import LoadReport
from tremorlake.operators.lookup import Lookup, join_lookup
from tremorlake.operators.ordering import add_row_numbers
from tremorlake.plans.star import Star, get_max_keys
from tremorlake.schemas import (
    DATE_COLUMN,
    DIM_TIME,
    DIMENSIONS,
    FACT,
    STAR_QUARANTINE,
    STAR_TABLES,
    Table,
)
from tremorlake.sources.scratch import stage, staged
from tremorlake.sources.warehouse import Warehouse

_log = logging.getLogger("tremorlake")


@dataclass(frozen=True)
class RepairReport(LoadReport):
    """Counts of kept, copied and quarantined rows by table name. ``rows_written`` is ``kept`` plus ``copied``."""

    kept: Mapping[str, int] = field(default_factory=dict)
    copied: Mapping[str, int] = field(default_factory=dict)
    set_aside: Mapping[str, int] = field(default_factory=dict)


def import_repaired(warehouse: Warehouse, star: Star) -> RepairReport:
    """Import a star schema, partitioned by day, with exactly one row per fact in every dimension.

    Facts with a missing dimension row, and dimension rows that no valid fact references, are quarantined per table in
    the audit layer. When facts share a dimension row, the fact with the lowest id keeps it and the others get copies
    with new surrogate keys above the source's maximum.

    The warehouse must not already contain a star schema. An interrupted import is safe to rerun.
    """
    if warehouse.table(DIM_TIME).partitions():
        raise ValueError("Cannot import into a warehouse that already has a star.")
    joined = star[FACT]
    for key in DIMENSIONS:
        joined = joined.join(
            star.dimension(key).withColumn(f"has_{key}", lit(True)), key, "left"
        )
    orphan_reasons = (
        when(col(f"has_{key}").isNull(), f"no row in {table.name}")
        for key, table in DIMENSIONS.items()
    )
    with staged(
        joined.withColumns(
            {"reason": concat_ws(", ", *orphan_reasons), DATE_COLUMN: day_of("time")}
        )
    ) as facts:
        valid_facts = facts.filter("reason = ''")
        quarantine_dfs = {
            table: _find_unreferenced_rows(star, key, valid_facts)
            for key, table in DIMENSIONS.items()
        }
        quarantine_dfs[FACT] = facts.filter("reason != ''")

        def write_quarantine(table: Table) -> int:
            warehouse.table(STAR_QUARANTINE[table]).write(quarantine_dfs[table])
            return warehouse.read(STAR_QUARANTINE[table]).count()

        quarantined_counts = dict(
            zip(
                (table.name for table in quarantine_dfs),
                run_concurrently(warehouse.spark, write_quarantine, quarantine_dfs),
            )
        )
        new_keys = stage(_assign_keys_to_copies(valid_facts, get_max_keys(star)))
        rekeyed_facts = Lookup(new_keys, ["id"]).join(valid_facts, "left")
        rekeyed_facts = rekeyed_facts.withColumns(
            {key: coalesce(f"new_{key}", key) for key in DIMENSIONS}
        )
        rekeyed_facts = stage(rekeyed_facts.repartitionByRange(DATE_COLUMN, "id"))
        dimension_dfs = {
            table: rekeyed_facts.withColumn("id", col(key))
            for key, table in DIMENSIONS.items()
        }
        warehouse.commit(
            STAR_TABLES, {**dimension_dfs, FACT: rekeyed_facts}, clustered=True
        )

        copied_counts_df = new_keys.agg(
            *(
                F.count(f"new_{key}").alias(table.name)
                for key, table in DIMENSIONS.items()
            )
        )
        fact_count = rekeyed_facts.count()
        copied_counts = {FACT.name: 0, **copied_counts_df.first().asDict()}
    kept_counts = {name: fact_count - count for name, count in copied_counts.items()}
    _log.info(
        "star repair: kept %s, copied %s, set aside %s",
        kept_counts,
        copied_counts,
        quarantined_counts,
    )
    rows_written = dict.fromkeys(copied_counts, fact_count)
    loaded_days = warehouse.days(DIM_TIME)
    return RepairReport(
        "star repair",
        rows_written,
        loaded_days,
        kept=kept_counts,
        copied=copied_counts,
        set_aside=quarantined_counts,
    ).log()


def _find_unreferenced_rows(star: Star, key: str, valid_facts: DataFrame) -> DataFrame:
    unreferenced = (
        star.dimension(key)
        .join(valid_facts.select(key).distinct(), key, "left_anti")
        .withColumnRenamed(key, "id")
    )
    return unreferenced.withColumns(
        {
            "reason": lit("no kept fact refers to it"),
            DATE_COLUMN: lit(None).cast("date"),
        }
    )


def _assign_keys_to_copies(
    valid_facts: DataFrame, max_keys: Mapping[str, int]
) -> DataFrame:
    """Return the ``id`` of each fact that needs a dimension row copied, with a ``new_<key>`` per affected dimension."""

    def find_facts_needing_copy(key: str) -> DataFrame:
        shared_keys = (
            valid_facts.groupBy(key)
            .agg(F.min("id").alias("owner"), F.count("*").alias("facts"))
            .filter("facts > 1")
        )
        return (
            join_lookup(valid_facts, shared_keys, [key])
            .filter("id != owner")
            .select("id", lit(key).alias("key"))
        )

    facts_to_rekey = (
        reduce(DataFrame.union, map(find_facts_needing_copy, DIMENSIONS))
        .groupBy("id")
        .agg(collect_set("key").alias("keys"))
    )
    new_key_columns = {
        f"new_{key}": when(array_contains("keys", key), col("number") + max_keys[key])
        for key in DIMENSIONS
    }
    return (
        add_row_numbers(facts_to_rekey, ["id"], "number")
        .withColumns(new_key_columns)
        .select("id", *new_key_columns)
    )
