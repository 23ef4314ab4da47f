"""Street blocks with the most records, estimated with bounded-size frequent-item sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    floor,
    inline,
    spark_partition_id,
    split,
)

from tierflow.operators.placing import filter_valid_addresses
from tierflow.runtime.frames import create_small_df

# A sketch that tracks m items over N records has an error below 3.5 N / m, so m = 20 * one_in keeps
# the error under a fifth of the minimum support count, N / one_in.
TRACKED_PER_SHARE = 20
SKETCHES_PER_MERGE = 1_000


def frequent_blocks(landed: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return every block with support of at least `1 / one_in`, and none with under half that.

    Each task builds one sketch and only sketches are shuffled. They are merged in two stages, so
    that no single task has to merge the sketches of all the others.
    """
    max_items_tracked = TRACKED_PER_SHARE * one_in
    addresses = filter_valid_addresses(landed).select(concat_ws(" ", "block", "street"))
    # Spark can't merge an empty set of sketches, so always include one row with a null address.
    placeholder = create_small_df(landed.sparkSession, [(None,)], "address string")
    merge_exprs = (
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total_records").alias("total_records"),
    )
    merged_sketch = (
        placeholder.union(addresses)
        .groupBy(spark_partition_id().alias("task"))
        .agg(
            expr(f"approx_top_k_accumulate(address, {max_items_tracked})").alias(
                "sketch"
            ),
            count("address").alias("total_records"),
        )
        .groupBy(floor(col("task") / SKETCHES_PER_MERGE))
        .agg(*merge_exprs)
        .agg(*merge_exprs)
    )
    address_parts = split("item", " ", 2)
    top_items = expr(f"approx_top_k_estimate(sketch, {2 * one_in})")
    # Use the midpoint between the support that must be reported and the support that must not.
    threshold = col("total_records") * 0.75 / one_in
    return (
        merged_sketch.select("total_records", inline(top_items))
        .filter(col("item").isNotNull() & (col("count") >= threshold))
        .select(
            address_parts[1].alias("street"),
            address_parts[0].cast("int").alias("block"),
            col("count").alias("estimated_records"),
            "total_records",
        )
    )
