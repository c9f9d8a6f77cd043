"""Skew-aware joins between a DataFrame and a lookup table aggregated from it.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. It cannot help when one
side is an aggregate on the join key, which is exactly where hot keys tend to occur.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from tremorlake.limits import BROADCAST_BYTES, GROUP_ROWS
from tremorlake.operators.membership import MAX_FILTER_KEYS, BloomFilter
from tremorlake.sources.scratch import stage

# Keys are hashed into this many slots, which bounds the salt table's size regardless of the number of hot keys.
_SALT_SLOTS = 1 << 20
_SAMPLED_ROWS_PER_HOT_KEY = 20


def can_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated uncompressed size is within the broadcast threshold."""
    row_bytes = sum(
        (_estimate_bytes(col(field.name), field.dataType) for field in df.schema),
        lit(8),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES.of(df)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Stage ``lookup_df`` so it is computed once, and join it to ``df`` as a :class:`Lookup`."""
    return Lookup(stage(lookup_df), join_keys).join(df, how)


class Lookup:
    """A materialised table with few rows per key, broadcast if small enough and otherwise joined with hot keys salted."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)
        self.is_small = can_broadcast(table)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table. Supports ``inner``, ``left``, ``left_semi`` and ``left_anti`` joins."""
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        key_hash = self._key_hash(df)
        salt_counts = stage(_estimate_salt_counts(df.select(key_hash.alias("key"))))
        if salt_counts.isEmpty():
            return df.join(self.table, self.keys, how)

        def add_salt_counts(side: DataFrame) -> DataFrame:
            side = side.withColumn("_salt_slot", pmod(key_hash, _SALT_SLOTS))
            return (
                side.join(broadcast(salt_counts), "_salt_slot", "left")
                .fillna({"_salts": 1})
                .drop("_salt_slot")
            )

        # Add the partition ID to spread duplicate rows across salts; it is stable across task retries.
        atomic_cols = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        salt = pmod(F.hash(*atomic_cols).cast("long") + spark_partition_id(), "_salts")
        salted_df = add_salt_counts(df).withColumn("_salt", salt).drop("_salts")
        all_salts = explode(sequence(lit(0), col("_salts") - 1))
        salted_lookup = (
            add_salt_counts(self.table).withColumn("_salt", all_salts).drop("_salts")
        )
        return salted_df.join(salted_lookup, [*self.keys, "_salt"], how).drop("_salt")

    def _key_hash(self, df: DataFrame) -> Column:
        return xxhash64(*(col(key).cast(df.schema[key].dataType) for key in self.keys))


class SparseLookup(Lookup):
    """A lookup for materialised inputs where most rows have no match, such as documents joined to their duplicates.

    If the table is too large to broadcast, only the rows that pass a Bloom filter on its keys are shuffled.
    If it also has too many keys for a Bloom filter, all rows are shuffled. The result is the same in each case.
    """

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        if self.is_small or (count := self.table.count()) > MAX_FILTER_KEYS:
            return super().join(df, how)
        candidates, unmatched = BloomFilter(
            self.table, self._key_hash(df), count
        ).split(df)
        joined = super().join(stage(candidates), how)
        return (
            joined
            if how in ("inner", "left_semi")
            else joined.unionByName(unmatched, allowMissingColumns=True)
        )


def _estimate_salt_counts(keys_df: DataFrame) -> DataFrame:
    """Estimate from a sample how many salts are needed for each ``key`` that has too many rows for one task."""
    max_rows = GROUP_ROWS.of(keys_df)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / max_rows)
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        keys_df.sample(fraction, seed=0)
        .groupBy("key")
        .count()
        .filter(col("count") > max_rows * fraction)
    )
    num_salts = least(
        ceil(F.max("count") / (max_rows * fraction)), lit(4 * num_partitions)
    )
    return hot_keys.groupBy(pmod("key", _SALT_SLOTS).alias("_salt_slot")).agg(
        num_salts.alias("_salts")
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        return zeroifnull(octet_length(value)).cast("long") + 16
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            16,
        )
    if isinstance(data_type, ArrayType):
        overhead = lit(24).cast("long")
        return zeroifnull(
            aggregate(
                value,
                overhead,
                lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
            )
        )
    return 8
