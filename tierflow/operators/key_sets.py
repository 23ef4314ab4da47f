"""Semi-join or anti-join a large table against a set of keys without shuffling the table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from tierflow.functions.basics import column, alias_columns
from tierflow.operators import bloom
from tierflow.operators.incremental import MAX_FILTER_LEVEL, fits_in_memory, key_bytes
from tierflow.operators.joins import lookup_join
from tierflow.runtime.scratch import materialize, materialize_with_metrics


def key_metrics(key: str) -> dict[str, Column]:
    """Return the aggregates that `KeySet` uses to choose between a broadcast and a Bloom filter."""
    return {"keys": count(column(key)), "key_bytes": key_bytes(column(key))}


class KeySet:
    """The set of `key` values in `keys_df`, used to filter `existing_df` or any subset of it.

    The keys are broadcast if they fit in memory. Otherwise a size-bounded Bloom filter is applied
    during the scan, followed by an exact check of the rows that pass. Null is never in the set.
    Pass precomputed `key_metrics` for `keys_df` as `metrics` to avoid an extra scan.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        key: str,
        existing_df: DataFrame,
        metrics: Mapping[str, int] | None = None,
    ) -> None:
        self.key = key
        self._stored = existing_df
        key_col = column(key)
        self._keys = keys_df.select(key_col).filter(key_col.isNotNull())
        metrics = (
            metrics or self._keys.agg(*alias_columns(key_metrics(key))).first().asDict()
        )
        num_keys = metrics["keys"]
        size_bytes = metrics["key_bytes"]
        self._level = min(bloom.level_for(num_keys), MAX_FILTER_LEVEL)
        self._blocks = None
        if not fits_in_memory(size_bytes):
            self._blocks = materialize(bloom.build_filter(self._keys, key, self._level))

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        if self._blocks is None:
            return df.join(broadcast(self._keys), self.key, "left_semi")
        candidates_df = self._probed(df).filter("_passes").drop("_passes")
        return lookup_join(candidates_df, self._keys, [self.key], "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        """Return rows whose key isn't in the set, preserving partitions and order if `keeps_order`."""
        if self._blocks is None:
            return lookup_join(df, broadcast(self._keys), [self.key], "left_anti")
        if self._mistaken is None:
            return lookup_join(df, self._keys, [self.key], "left_anti")
        false_positives_df = broadcast(self._mistaken.withColumn("_spared", lit(True)))
        flagged_df = lookup_join(self._probed(df), false_positives_df, [self.key])
        return flagged_df.filter(~col("_passes") | col("_spared")).drop(
            "_passes", "_spared"
        )

    @property
    def keeps_order(self) -> bool:
        """Whether `without` can run without a shuffle."""
        return self._blocks is None or self._mistaken is not None

    @cached_property
    def _mistaken(self) -> DataFrame | None:
        """Bloom filter false positives among the existing keys, or None if too large to broadcast."""
        key_col = column(self.key)
        candidates_df = (
            self._probed(self._stored).filter("_passes").select(key_col).distinct()
        )
        unmatched_df = candidates_df.join(self._keys, self.key, "left_anti")
        false_positives_df, metrics = materialize_with_metrics(
            unmatched_df, size=key_bytes(key_col)
        )
        return false_positives_df if fits_in_memory(metrics["size"]) else None

    def _probed(self, df: DataFrame) -> DataFrame:
        return bloom.probe(
            df, self.key, broadcast(self._blocks), self._level, "_passes"
        )
