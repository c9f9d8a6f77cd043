"""Size thresholds at which operators switch execution strategy. They never affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """A size threshold that can be overridden through the Spark configuration property ``key``."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = Limit("spark.tremorlake.broadcastBytes", 32 << 20)
"""Maximum uncompressed size of a broadcast table, in bytes."""

GROUP_ROWS = Limit("spark.tremorlake.groupRows", 100_000)
"""Maximum number of rows per key assigned to a single task."""

BLOCK_ROWS = Limit("spark.tremorlake.blockRows", 16_384)
"""Number of rows per block in a proximity search."""
