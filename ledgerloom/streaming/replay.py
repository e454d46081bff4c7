"""Backfilling a streaming job from a stored table."""

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import settings
from ledgerloom.functions.sql import literal, literals
from ledgerloom.storage.scratch import new_scratch_path

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def replay(
    df: DataFrame,
    arrival_column: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay a table through a streaming job in roughly equal batches, ordered by `arrival_column`.

    The query is restarted for each batch and resumes from its checkpoint, as it would on an
    hourly schedule.
    """
    percentiles = literals(i / num_batches for i in range(1, num_batches + 1))
    row_count, boundaries = df.selectExpr(
        "count(*)", f"percentile_approx({arrival_column}, array({percentiles}), 100)"
    ).first()
    spark = _get_session_for_row_count(df.sparkSession, row_count)
    source_path = new_scratch_path(df.sparkSession, "inbox")
    for start, end in pairwise([None, *sorted(set(boundaries or ()))[:-1], None]):
        batch_df = (
            df if start is None else df.filter(f"{arrival_column} > {literal(start)}")
        )
        if end is not None:
            batch_df = batch_df.filter(
                f"{arrival_column} IS NULL OR {arrival_column} <= {literal(end)}"
            )
        batch_df.write.parquet(source_path, mode="append")
        start_query(
            spark.readStream.schema(df.schema).parquet(source_path)
        ).awaitTermination()


def _get_session_for_row_count(spark: SparkSession, row_count: int) -> SparkSession:
    """Return this session or a clone of it, with shuffle partitions capped to suit `row_count`.

    Adaptive query execution can't coalesce state store partitions, and each one writes files in
    every micro-batch, even if it is empty.
    """
    num_partitions = math.ceil(row_count / settings.get_rows_per_task(spark))
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    if int(spark.conf.get(_SHUFFLE_PARTITIONS)) <= num_partitions:
        return spark
    # `newSession` would lose the configs set since startup, and not all of them can be set again.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(_SHUFFLE_PARTITIONS, num_partitions)
    return session
