"""Read and write Parquet folders bucketed and sorted by a join key to avoid shuffles.

Spark only gets bucketing metadata from its catalog, so each folder is registered under a temporary
table name while it is written or opened. The caller must track the keys and the bucket count.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.functions.sql import identifier, literal
from ledgerloom.storage import files


def write_bucketed(
    df: DataFrame, folder: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write a DataFrame to a new folder, with one sorted file per bucket."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=files.qualify_path(spark, folder)
        )


def read_bucketed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a bucketed folder in any session, given the keys and bucket count used in `write_bucketed`."""
    columns = ", ".join(map(identifier, keys))
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {num_buckets} BUCKETS "
            f"LOCATION {literal(files.qualify_path(spark, folder))}"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. It is external, so its files are kept."""
    table_name = f"ledgerloom_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
