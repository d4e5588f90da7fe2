"""Size thresholds at which an operator switches from its fast path to a fully distributed plan.

Each limit is a session setting, so it can be tuned per cluster with ``--conf``. A limit only affects how a
result is computed, never which rows are included.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a broadcast lookup table.
BROADCAST_ROWS = Limit("spark.deedbook.broadcast.maxRows", 1_000_000)
BROADCAST_BYTES = Limit("spark.deedbook.broadcast.maxBytes", 64 * 1024 * 1024)

# Maximum on-disk input size for ranking groups without banding. Defaults to the size of one input partition.
UNBANDED_BYTES = Limit("spark.deedbook.quantiles.maxUnbandedBytes", 128 * 1024 * 1024)

# Minimum average rows per file required to write a new table without a shuffle.
FILE_ROWS = Limit("spark.deedbook.file.minRows", 25_000)

# Maximum number of pre-aggregated rows that one task processes in memory.
TASK_ROWS = Limit("spark.deedbook.task.maxRows", 500_000)

# Number of districts on each side of a tile in pairwise district searches.
TILE_ROWS = Limit("spark.deedbook.tile.rows", 1024)

# Maximum number of regression terms for solving the normal equations directly.
DIRECT_TERMS = Limit("spark.deedbook.regression.maxDirectTerms", 2048)
