"""Stores a growing index as sorted, immutable levels (Bentley and Saxe's logarithmic method, 1980).

New rows form a level, and two levels in the same size class are merged into one in the next class.
So n rows occupy at most log2(n) + 1 levels, and each row is rewritten at most that many times.
Levels are bucketed and sorted, so a sort-merge join only needs to shuffle the other side.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.storage.buckets import read_bucketed, write_bucketed
from ledgerloom.storage.versions import Version

ROWS_PER_BUCKET = 2**22


@dataclass(frozen=True)
class LevelFamily:
    """The index levels of a `version`, sorted by `keys`. Changes take effect when it commits."""

    version: Version
    keys: Sequence[str]

    @property
    def sizes(self) -> list[int]:
        """The row count of each level, in ascending order."""
        return sorted(level["rows"] for level in self._levels.values())

    def read(self) -> list[DataFrame]:
        """Read each level as a bucketed DataFrame."""
        level_dfs = []
        for name, level in self._levels.items():
            (folder,), schema = (
                self.version.folders(name),
                self.version.read(name).schema,
            )
            level_dfs.append(
                read_bucketed(
                    self.version.spark, folder, schema, self.keys, level["buckets"]
                )
            )
        return level_dfs

    def add(self, df: DataFrame) -> None:
        """Store `df` as a new level, combining any cascading merges into a single write."""
        n_rows = df.count()
        while (name := f"level{n_rows.bit_length()}") in self._levels:
            df = df.unionByName(self.version.read(name))
            n_rows += self._levels.pop(name)["rows"]
            self.version.drop(name)
        folder = self.version.new_folder(name)
        n_buckets = self._buckets_for(n_rows)
        write_bucketed(df, folder, self.keys, n_buckets)
        self.version.adopt(name, [folder], df.schema)
        self._levels[name] = {"rows": n_rows, "buckets": n_buckets}

    @property
    def _levels(self) -> dict[str, dict[str, int]]:
        return self.version.notes.setdefault("levels", {})

    def _buckets_for(self, n_rows: int) -> int:
        conf = self.version.spark.conf
        target_buckets = max(
            n_rows // ROWS_PER_BUCKET + 1, int(conf.get("spark.sql.shuffle.partitions"))
        )
        return min(
            target_buckets, int(conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
