"""In-memory and sharded cuckoo filters (Fan, Andersen, Kaminsky and Mitzenmacher, 2014).

A filter stores a 16-bit fingerprint of each 64-bit item in one of two buckets. It has no false
negatives and a false positive rate of about 1 in 10,000. Unlike a Bloom filter, it supports
deletion.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.shipping import ship_library

ITEMS_PER_SHARD = 2**18

_SLOTS = 4
_MAX_KICKS = 200
_SHARD_SCHEMA = "shard int, n_buckets int, cells binary"


class CuckooFilter:
    """A vectorized cuckoo filter whose methods take arrays of items.

    `cells` has one row of slots per bucket, with 0 marking an empty slot.
    """

    def __init__(self, cells: np.ndarray) -> None:
        self.cells = cells

    @classmethod
    def with_room_for(cls, n_items: int) -> "CuckooFilter":
        """Create an empty filter sized for `n_items`, with a power-of-two bucket count."""
        return cls(
            np.zeros((1 << (n_items // _SLOTS).bit_length(), _SLOTS), dtype="<u2")
        )

    def contains(self, items: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the items that may be in the filter."""
        buckets, fingerprints = self._locate(items)
        slots = np.hstack(
            [self.cells[buckets], self.cells[self._other(buckets, fingerprints)]]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, items: np.ndarray) -> None:
        """Insert items. If evictions find no empty slot, all buckets grow, so no insert fails."""
        buckets, fingerprints = self._locate(items)
        rng, kicks = np.random.default_rng(0), 0
        while len(fingerprints):
            _, insert_indices = np.unique(buckets, return_index=True)
            targets = buckets[insert_indices]
            is_empty = self.cells[targets] == 0
            eviction_slots = rng.integers(is_empty.shape[1], size=len(insert_indices))
            slots = np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), eviction_slots
            )
            fingerprints[insert_indices], self.cells[targets, slots] = (
                self.cells[targets, slots],
                fingerprints[insert_indices],
            )
            buckets = self._other(buckets, fingerprints)[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
            kicks += 1
            if kicks % _MAX_KICKS == 0:
                self.cells = np.hstack([self.cells, np.zeros_like(self.cells)])

    def delete(self, items: np.ndarray) -> None:
        """Delete items. Deleting one that was never inserted may remove another's fingerprint."""
        buckets, fingerprints = self._locate(items)
        for _ in range(2):
            while (matches := self.cells[buckets] == fingerprints[:, None]).any():
                match_indices = np.flatnonzero(matches.any(axis=1))
                delete_indices = match_indices[
                    np.unique(buckets[match_indices], return_index=True)[1]
                ]
                self.cells[
                    buckets[delete_indices], matches[delete_indices].argmax(axis=1)
                ] = 0
                buckets = np.delete(buckets, delete_indices)
                fingerprints = np.delete(fingerprints, delete_indices)
            buckets = self._other(buckets, fingerprints)

    def _locate(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return items & (len(self.cells) - 1), np.maximum((items >> 48).astype("<u2"), 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ (fingerprints.astype(np.int64) * 0x5BD1E995 >> 8)) & (
            len(self.cells) - 1
        )


@dataclass(frozen=True)
class ShardedFilter:
    """A table with one cuckoo filter per shard. Items are hash-partitioned across the shards."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def build(cls, items: DataFrame, n_items: int) -> "ShardedFilter":
        """Build filters from the `item` column of about `n_items` rows, sized for twice as many."""
        n_shards = n_items // ITEMS_PER_SHARD + 1
        ship_library(items.sparkSession)

        def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            cuckoo = CuckooFilter.with_room_for(2 * len(rows))
            cuckoo.insert(np.sort(rows["item"].to_numpy()))
            return _serialize_filter(key[0].as_py(), cuckoo)

        grouped = _with_shard(items.select("item"), n_shards).groupBy("shard")
        return cls(grouped.applyInArrow(build_shard, _SHARD_SCHEMA), n_shards)

    def probe(self, rows: DataFrame, n_rows: int) -> DataFrame:
        """Return the rows whose `item` may be in the filters.

        Expects about `n_rows` rows with distinct `item` values.
        """
        columns = rows.columns
        copies = n_rows // (self.n_shards * ITEMS_PER_SHARD) + 1

        def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
            return probes.select(columns).filter(
                _deserialize_filter(shard).contains(probes["item"].to_numpy())
            )

        salted_rows = rows.withColumn("copy", F.expr(f"pmod(hash(item, 1), {copies})"))
        return self._meet(salted_rows, copies, probe_shard, rows.schema)

    def changed(self, changes: DataFrame) -> "ShardedFilter":
        """Return new filters with each `item` inserted if `arrives` is true, otherwise deleted."""

        def update_shard(
            key: tuple[pa.Scalar, ...], rows: pa.Table, shard: pa.Table
        ) -> pa.Table:
            cuckoo = _deserialize_filter(shard)
            items = rows["item"].to_numpy()
            is_insert = np.asarray(rows["arrives"], dtype=bool)
            cuckoo.delete(items[~is_insert])
            cuckoo.insert(np.sort(items[is_insert]))
            return _serialize_filter(key[0].as_py(), cuckoo)

        updates = changes.selectExpr("item", "arrives", "0 AS copy")
        return ShardedFilter(
            self._meet(updates, 1, update_shard, _SHARD_SCHEMA), self.n_shards
        )

    def _meet(self, rows: DataFrame, copies: int, func: Callable, schema) -> DataFrame:
        ship_library(rows.sparkSession)
        shards = self.shards.withColumn(
            "copy", F.expr(f"explode(sequence(0, {copies - 1}))")
        )
        grouped = _with_shard(rows, self.n_shards).groupBy("shard", "copy")
        return grouped.cogroup(shards.groupBy("shard", "copy")).applyInArrow(
            func, schema
        )


def _with_shard(rows: DataFrame, n_shards: int) -> DataFrame:
    return rows.withColumn("shard", F.expr(f"pmod(hash(item), {n_shards})"))


def _serialize_filter(shard: int, cuckoo: CuckooFilter) -> pa.Table:
    metadata_columns = [pa.array([n], pa.int32()) for n in (shard, len(cuckoo.cells))]
    return pa.table(
        [*metadata_columns, pa.array([cuckoo.cells.tobytes()])],
        ["shard", "n_buckets", "cells"],
    )


def _deserialize_filter(shard: pa.Table) -> CuckooFilter:
    if not len(shard):
        return CuckooFilter.with_room_for(0)
    cells = np.frombuffer(shard["cells"][0].as_py(), dtype="<u2")
    return CuckooFilter(cells.reshape(shard["n_buckets"][0].as_py(), -1).copy())
