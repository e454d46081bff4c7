"""Library tuning settings and the default as-of time for the predefined queries."""

import re
from datetime import datetime

from pyspark.sql import SparkSession

# Jobs take their as-of time as an argument so that runs are reproducible. The predefined
# queries default to the 2026 year-end close.
AS_OF = datetime(2027, 1, 1)

# HLL sketches with 2 ** 14 buckets estimate distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14

# Estimated ratio of in-memory size to compressed Parquet size.
PARQUET_EXPANSION = 4

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
ROWS_PER_TASK = "spark.ledgerloom.rowsPerTask"


def get_broadcast_limit_bytes(spark: SparkSession) -> int:
    """Return the in-memory size limit for a broadcast lookup table; negative if disabled.

    The limit is scaled from the session's broadcast threshold, which Spark applies to the
    compressed size.
    """
    threshold = spark.conf.get(BROADCAST_THRESHOLD).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit) * PARQUET_EXPANSION


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))
