"""Size thresholds that select between two exact strategies. They affect plans, never results.

Each can be set per session, for example ``spark.conf.set(BROADCAST_BYTES.setting, 64 << 20)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class SizeLimit:
    """A Spark session config key (``setting``) and its default value."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum stored bytes for broadcasting a lookup table; larger tables use a salted shuffle join.
BROADCAST_BYTES = SizeLimit("spark.starprep.broadcastBytes", 10 << 20)

# Maximum rows in a window group sorted by a single task; larger groups are range-partitioned.
GROUP_ROWS = SizeLimit("spark.starprep.groupRows", 100_000)

# Minimum rows that justify an additional range partition.
RANGE_ROWS = SizeLimit("spark.starprep.rangeRows", 4_000)

# Maximum distinct values for trimming a group's histogram in one task; more use Spark iterations.
TRIM_VALUES = SizeLimit("spark.starprep.trimValues", 500_000)

# Maximum edges for finding connected components in one task; larger graphs use Spark iterations.
TASK_LINKS = SizeLimit("spark.starprep.taskLinks", 200_000)

# Maximum changed rows for an append-only write to a keyed table; more may trigger a rewrite.
PATCH_ROWS = SizeLimit("spark.starprep.patchRows", 50_000)
