"""A persistent Bloom filter of bronze keys that grows as loads are added.

When the filter reaches capacity, a larger one is added alongside it (Almeida et al., "Scalable
Bloom filters", 2007). Each key takes 3 to 6 bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, lit

from tierflow.functions.basics import any_of, column
from tierflow.operators import bloom
from tierflow.runtime.frames import collect_bounded
from tierflow.runtime.session import configure
from tierflow.storage.layout import Layout
from tierflow.storage.rewrite import (
    finish_pending_rewrites,
    read_consistent,
    rewrite_partitions,
)
from tierflow.storage.stores import open_store

LEVEL_COL = "level"


class KeyFilter:
    """A scalable Bloom filter stored at `target`, with one filter per `level` partition."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        schema = f"{bloom.BLOCKS}, {LEVEL_COL} int"
        self.store = open_store(
            configure(spark), target, Layout({LEVEL_COL: "int"}), schema
        )

    def add(self, df: DataFrame, key: str) -> None:
        """Add a load's keys to the filter."""
        finish_pending_rewrites(self.store)
        new_key_count = df.agg(approx_count_distinct(column(key))).first()[0]
        if not new_key_count:
            return
        bits_by_level = self.store.read().groupBy(LEVEL_COL).agg(bloom.set_bits())
        max_level, set_bits = max(
            collect_bounded(bits_by_level, "levels"), default=(-1, None)
        )
        if (
            set_bits
            and bloom.level_for(bloom.keys_held(set_bits, max_level) + new_key_count)
            <= max_level
        ):
            blocks = bloom.merge_blocks(
                bloom.build_filter(df, key, max_level).union(self._blocks(max_level))
            )
            rewrite_partitions(
                self.store, [(max_level,)], blocks.withColumn(LEVEL_COL, lit(max_level))
            )
        else:
            level = max(max_level + 1, bloom.level_for(new_key_count))
            blocks = bloom.build_filter(df, key, level).withColumn(
                LEVEL_COL, lit(level)
            )
            self.store.replace([(level,)], blocks, shuffle=False)

    def screen(
        self, df: DataFrame, key: str, output_col: str = "maybe_known"
    ) -> DataFrame:
        """Add a boolean membership column, with rare false positives and no false negatives."""
        levels = self.store.layout.partitions_of(read_consistent(self.store))
        match_cols = {level: f"_in_level_{level}" for (level,) in levels}
        for level, match_col in match_cols.items():
            df = bloom.probe(df, key, self._blocks(level), level, match_col)
        in_any_level = any_of(map(col, match_cols.values()))
        return df.withColumn(output_col, in_any_level).drop(*match_cols.values())

    def _blocks(self, level: int) -> DataFrame:
        return self.store.read().filter(col(LEVEL_COL) == level).drop(LEVEL_COL)
