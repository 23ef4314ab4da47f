"""Frequent itemsets of crash conditions and their injury rate lift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_count,
    col,
    concat,
    count,
    count_if,
    grouping_id,
    lit,
    size,
    try_divide,
    when,
)

from tierflow.functions.basics import alias_columns, total
from tierflow.functions.parsing import normalize_text
from tierflow.functions.record_fields import total_injuries
from tierflow.runtime.frames import collect_bounded
from tierflow.runtime.scratch import materialize_with_metrics

CONDITIONS = (
    "collision_kind",
    "hit_and_run",
    "lighting",
    "num_units",
    "posted_speed_limit",
    "weather",
)


def frequent_conditions(
    landed: DataFrame, conditions: Sequence[str] = CONDITIONS, one_in: int = 200
) -> DataFrame:
    """Return every `column=value` itemset with support of at least `1 / one_in`, and its lift.

    Only records with a known injury count are included. A record has at most one item per column,
    so the itemsets are the cells of a cube. The cube runs over the distinct combinations, after
    pruning items below the minimum support.
    """
    combinations, metrics = materialize_with_metrics(
        landed.filter(total_injuries() >= 0)
        .groupBy(*(normalize_text(name).alias(name) for name in conditions))
        .agg(
            count("*").alias("crash_records"),
            count_if(total_injuries() > 0).alias("injury_records"),
        ),
        records=total("crash_records"),
        injured=total("injury_records"),
    )
    sum_exprs = alias_columns(
        {name: F.sum(name) for name in ("crash_records", "injury_records")}
    )
    is_frequent = col("crash_records") * one_in >= metrics["records"]

    items = combinations.unpivot(
        ["crash_records", "injury_records"], None, "name", "value"
    )
    items = items.dropna().groupBy("name", "value").agg(*sum_exprs).filter(is_frequent)
    # At most `one_in` values per column can meet the minimum support.
    frequent_items = collect_bounded(items, "frequent items", one_in * len(conditions))

    def encode_frequent_item(name: str) -> Column:
        values = [item.value for item in frequent_items if item.name == name]
        return when(col(name).isin(values), concat(lit(f"{name}="), name)).alias(name)

    itemset = array_compact(array(*conditions))
    injury_rate = col("injury_records") / col("crash_records")
    baseline_rate = try_divide(lit(metrics["injured"]), lit(metrics["records"]))
    return (
        combinations.groupBy(*map(encode_frequent_item, conditions))
        .agg(*sum_exprs)
        .cube(*conditions)
        .agg(*sum_exprs, (len(conditions) - bit_count(grouping_id())).alias("items"))
        .filter(is_frequent & (col("items") > 0) & (col("items") == size(itemset)))
        .select(
            array_join(itemset, ";").alias("pattern"),
            "items",
            "crash_records",
            "injury_records",
            try_divide(injury_rate, baseline_rate).alias("lift"),
        )
    )
